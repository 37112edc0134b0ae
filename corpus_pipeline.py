"""From raw documents to a mixed training corpus, one written table after another.

``STAGES`` lists the stages in order.  Each takes (spark, docs, data_dir) and
returns the documents it keeps; ``run`` writes every result as Parquet into the
shared checkpoint folder and reads it back for the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm import decontaminate, mixing, quality, resemblance, substrings
from cohortlake.llm.text import whole_rows
from cohortlake.session import checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose quality score is under 0.3."""
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.score_quality(whole_rows(docs, "text"), model, ["row"]).where("score >= 0.3").select("row.*")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates (five-word shingles, 0.8)."""
    return resemblance.one_of_each(docs, "doc_id", "text", resemblance.Likeness())


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document has; drop documents left without text."""
    return substrings.without_repeats(docs, "doc_id", "text")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontaminate.find_items(whole_rows(docs, "text"), items, ["row"]).where(F.size("hits") == 0).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents into shards in which the sources stand in their target shares."""
    return mixing.mix_sources(docs).repartition("shard").sortWithinPartitions("slot", "start")


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the mixed corpus as written."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
