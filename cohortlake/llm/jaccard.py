"""Exact n-gram Jaccard join of documents, with set-relation skipping.

The join itself is in ``cohortlake.llm.resemblance``: an index over the rarest
shingles whose lists are skipped in blocks, by the shingle's position and by
component, and in which a set takes over what a very similar set was found not to
link with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.llm.resemblance import Likeness, classes

#: Three words, 0.9: a linked pair is missed with a chance below one in a million.
THREE_WORDS = Likeness(size=3, percent=90, bands=20, rows=6)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct three-word shingles and near-duplicate class of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return classes(docs, "doc_id", "text", THREE_WORDS)
