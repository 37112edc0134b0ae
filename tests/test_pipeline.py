"""Stored refresh, incremental merges, streaming jobs and the propensity model."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlake import Lake
from cohortlake.config import Settings
from cohortlake.plans import refresh
from cohortlake.plans.propensity import paid_conversion_propensity, propensity_features
from cohortlake.sources.raw import RAW_COLUMNS
from cohortlake.streaming import events as streams


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def lake(spark, small_dir):
    return Lake.from_folder(spark, small_dir)


def split(df, n):
    keyed = df.withColumn("_b", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns if c != "_b"]), F.lit(n)))
    return [keyed.where(F.col("_b") == i).drop("_b") for i in range(n)]


@pytest.fixture(scope="module")
def event_files(spark, scratch, lake):
    folder = tempfile.mkdtemp(prefix="event-files-", dir=scratch)
    for i, part in enumerate(split(lake.raw["raw_events"], 3)):
        part.coalesce(1).write.parquet(os.path.join(folder, f"batch_{i:03d}"))
    return os.path.join(folder, "batch_*")


def test_file_stream_ingest_is_exactly_once_across_restarts(spark, scratch, lake, event_files):
    root = tempfile.mkdtemp(prefix="ingest-", dir=scratch)
    target, checkpoint = os.path.join(root, "table"), os.path.join(root, "_checkpoint")
    streams.ingest_event_files(spark, event_files, target, checkpoint, max_files=1)
    out = streams.ingest_event_files(spark, event_files, target, checkpoint, max_files=1)
    cols = list(RAW_COLUMNS["raw_events"])
    assert rows(out.select(*cols)) == rows(lake.raw["raw_events"])
    assert out.where(F.col("ingested_at").isNull()).count() == 0


def test_propensity_scores_beat_chance_on_holdout(spark, data_root):
    lk = Lake.from_folder(spark, os.path.join(data_root, "sf0.01"), Settings())
    features = propensity_features(lk.silver_events, lk.silver_users, lk.user_exposures, lk.settings, lk.policy("raw_users"))
    scores = paid_conversion_propensity(features, lk.per_user_metrics)
    scored = scores.join(lk.per_user_metrics.select("user_id", "paid"), "user_id").where("in_holdout").collect()
    assert scored and all(0.0 <= r.score <= 1.0 for r in scored)
    positives = [r.score for r in scored if r.paid == 1]
    negatives = [r.score for r in scored if r.paid == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in positives for n in negatives)
    auc = wins / (len(positives) * len(negatives))
    assert auc >= 0.65, auc
