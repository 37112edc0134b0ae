"""Persons with several accounts, erased users, and audits that read raw events once."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlake import Lake, jobs
from cohortlake.operators.joins import JoinPolicy
from cohortlake.plans import persons, refresh
from tests.golden import ROWS
from cohortlake.sources.raw import text_schema


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def lake(spark, small_dir):
    return Lake.from_folder(spark, small_dir)


def test_persons_with_one_account_have_its_gold_values(spark, lake, small_dir):
    found = jobs.person_metrics(spark, small_dir)
    gold = lake.gold_user_metrics
    single = gold.groupBy("user_id").count().where("count = 1").select("user_id")
    alone = found.where("accounts = 1").join(single, F.col("person_id") == F.col("user_id"), "left_semi")
    same = [c for c in found.columns if c not in ("person_id", "accounts", "account_groups")]
    expected = gold.join(alone.select(F.col("person_id").alias("user_id")), "user_id", "left_semi")
    assert rows(alone.select("person_id", *same)) == rows(expected.select("user_id", *same))
    assert found.agg(F.sum("accounts")).first()[0] == gold.select("user_id").distinct().count()


def test_accounts_of_one_person_add_up(spark):
    raw = {name: spark.createDataFrame(given, text_schema(name)) for name, given in ROWS.items()}
    lk = Lake(spark, raw)
    # u2 signs up first; u1's quiz and trial come within a week of that.
    clusters = spark.createDataFrame([("u1", "u1", 2), ("u2", "u1", 2)], "user_id string, cluster_id string, cluster_size long")
    found = persons.person_metrics(
        lk.user_exposures, lk.silver_events, lk.silver_subscriptions, clusters, lk.settings, lk.policy("raw_users")
    ).collect()
    one = next(r for r in found if r.person_id == "u1")
    assert len(found) == 3 and (one.accounts, str(one.signup_at)) == (2, "2024-01-06 23:00:00")
    assert (one.exposure_group, str(one.activated_at), str(one.trial_started_at)) == (
        "quickstart_and_trial", "2024-01-07 11:59:00", "2024-01-06 23:00:00"
    )
    assert (one.retained_7d, one.paid, str(one.paid_at), one.trial_to_paid) == (1, 1, "2024-01-05", 1)


def test_long_lists_of_users_dont_shuffle_the_rows_of_others(spark):
    # Made-up ids; one row has none.
    table = spark.createDataFrame([(f"u{i % 50}" if i else None, i) for i in range(500)], "user_id string, n int")
    ids = spark.createDataFrame([(f"u{i}",) for i in range(5)], "user_id string")
    expected = [(u, n) for u, n in map(tuple, table.collect()) if u not in {f"u{i}" for i in range(5)}]
    for limit in (5, 2, 1):  # broadcast as text, as hashes, and not at all
        kept, gone = refresh.split_by_user(table, ids, JoinPolicy(5, limit, 20))
        assert rows(kept) == sorted(expected, key=str) and gone.count() == 500 - len(expected)
    kept, _ = refresh.split_by_user(table, ids, JoinPolicy(5, 2, 20))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.splitlines()[0].startswith("Union") and "LeftAnti, (_hash" in plan


def test_audits_read_raw_events_once(spark, small_dir):
    lk = Lake.from_folder(spark, small_dir)
    assert lk.event_groups.agg(F.sum("copies")).first()[0] == lk.raw["raw_events"].count()
    for job in (jobs.dq_audit_suite, jobs.dq_issue_rates):
        assert not any("raw_events" in f for f in job(spark, small_dir).inputFiles())
