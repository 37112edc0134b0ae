"""Paragraphs that repeat across a corpus, exactly or nearly, found by MinHash banding.

Everyday short lines ("Thank you.") repeat by chance, so a paragraph has at least
``least_words`` words.  A line of that length is a paragraph; shorter lines in a row are
one together if they reach it.  If they don't, they are the lead of the next paragraph:
they say nothing about it, but go with it where the same lead stood there before.
Short lines at the end of a text, and texts that are shorter altogether, stay.

The bands are tuned for recall: a pair at the threshold of 0.8 shares one with a chance of
99.8 %.  Colliding paragraphs are joined, their exact Jaccard similarity is verified,
and each component of similar paragraphs keeps its first one, by document id and
place; the others are removals.

A passage may also repeat inside longer lines that otherwise differ.  Of every 50 words in a row,
the 25 in a row with the smallest hash are a mark.  Texts that share 50 words in a row thus share
a mark, wherever the words stand.  Shared runs of 25 to 49 words are found only if a mark lies in them.
The first place of a mark stays.

A null or empty text has no paragraph.  A null document id comes after all others.
Paragraphs that repeat within one document count like any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.llm.resemblance import IN_WORD, Likeness, near_duplicates, sketches
from cohortlake.llm.text import ASCII_LOWER, flat, gram_hashes, pieces, prefix_hashes, span_hashes, words
from cohortlake.session import checkpoint_dir

HIGH_RECALL = Likeness(size=5, percent=80, bands=12, rows=4)
LEAST_WORDS = 20
#: Every passage of this many words that stands in two places is found.
PASSAGE_WORDS = 50
#: Text whose marks are found in one go; the arrays for it take about 20 times as much memory.
MARKED_BYTES = 1 << 19


def paragraphs_of(text: str, least_words: int = LEAST_WORDS) -> Iterator[tuple[int, str, str]]:
    """(line at which it starts, lead, content) of every paragraph; lines are numbered from 0."""
    short: list[str] = []
    n_short = start = 0
    for number, line in enumerate(text.split("\n")):
        n = len(line.split())
        if n >= least_words:
            lead = "\n".join(short)
            if n_short >= least_words:
                yield start, "", lead
                lead, start = "", number
            yield (start if lead else number), lead, line
            short, n_short = [], 0
        elif n:
            start = start if short else number
            short.append(line)
            n_short += n
    if n_short >= least_words:
        yield start, "", "\n".join(short)


def all_paragraphs(docs: DataFrame, key: str, text: str, least_words: int) -> DataFrame:
    """(key, paragraph, lead, content) of every paragraph."""
    frame = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.col(key).alias("key"))
    schema = T.StructType([frame.schema["key"], *T.StructType.fromDDL("paragraph int, lead string, content string").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *p) for i, t in enumerate(batch.column(0)) for p in paragraphs_of(t.as_py(), least_words)]
            if found:
                row, number, lead, content = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(pa.array(row)), pa.array(number, pa.int32()), pa.array(lead), pa.array(content)],
                    names=schema.names,
                )

    return frame.mapInArrow(run, schema)


def repeated_paragraphs(
    docs: DataFrame, key: str = "doc_id", text: str = "text", like: Likeness = HIGH_RECALL, least_words: int = LEAST_WORDS
) -> DataFrame:
    """One row for each paragraph that has a similar one.

    With its first line as ``paragraph``, its group's first one, whether it stays, and whether its lead stays.
    """
    checkpoint_dir(docs.sparkSession)
    found = all_paragraphs(docs, key, text, least_words)
    noted = found.withColumn("lead", F.xxhash64("lead"))
    sketched = sketches(noted, "content", ["key", "paragraph", "lead"], like).where("n_shingles > 0").checkpoint()
    # Common paragraphs have very many copies; one of each is enough to find what is similar.
    similar = near_duplicates(
        found.select("content"), sketched.select("node", "n_shingles", "bands").distinct(), "content", like
    )
    placed = sketched.select("key", "paragraph", "lead", "n_shingles", "node").join(similar, "node", "left").withColumn(
        "label", F.coalesce("component", "node")
    )
    place = F.struct(F.col("key").isNull().alias("unknown"), F.col("key").alias("id"), F.col("paragraph").alias("at"))
    leads = placed.groupBy("label", "lead").agg(F.min(place).alias("first_lead"), F.count("*").alias("n"))
    groups = leads.groupBy("label").agg(F.min("first_lead").alias("first"), F.sum("n").alias("group_size"))
    return placed.join(groups.where("group_size > 1"), "label").join(
        leads.select("label", "lead", "first_lead"), ["label", "lead"]
    ).select(
        F.col("key").alias(key), "paragraph", "n_shingles", "group_size",
        F.col("first.id").alias(f"first_{key}"), F.col("first.at").alias("first_paragraph"),
        (place == F.col("first")).alias("kept"), (place == F.col("first_lead")).alias("lead_kept"),
    )


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value among each ``width`` in a row.

    Places of shorter runs are put together, so memory doesn't grow with the width.
    """
    best, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = best[:-step], best[step:]
        best, covered = np.where(values[left] <= values[right], left, right), covered + step
    return best


def passage_marks(data: np.ndarray, bounds: np.ndarray, n_words: int = PASSAGE_WORDS) -> tuple[np.ndarray, ...]:
    """(text, first byte, hash) of the marks of every text: the smallest half passage of each passage."""
    lowered = ASCII_LOWER[data]
    starts, ends, first = words(lowered, bounds, IN_WORD)
    half = n_words // 2
    grams = gram_hashes(span_hashes(prefix_hashes(lowered), starts, ends), half)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    inside = np.flatnonzero(text[: len(text) - n_words + 1] == text[n_words - 1 :]) if len(text) >= n_words else []
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    chosen = np.unique(first_smallest(grams, n_words - half + 1)[inside])
    return text[chosen], starts[chosen], grams[chosen].view(np.int64)


def all_marks(docs: DataFrame, key: str, text: str, least_words: int) -> DataFrame:
    """(key, paragraph in which it starts, first byte, mark) of every mark."""
    frame = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.col(key).alias("key"))
    schema = T.StructType([frame.schema["key"], *T.StructType.fromDDL("paragraph int, at long, mark long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, MARKED_BYTES):
                data, bounds = flat(piece.column(0))
                row, at, mark = passage_marks(data, bounds)
                breaks = np.flatnonzero(data == 10)
                line = np.searchsorted(breaks, at) - np.searchsorted(breaks, bounds[row])
                paragraph = np.zeros(len(row), np.int32)
                for i in np.unique(row):
                    own = slice(*np.searchsorted(row, [i, i + 1]))
                    begins = np.array([0, *(p[0] for p in paragraphs_of(piece.column(0)[i].as_py(), least_words))])
                    paragraph[own] = begins[np.searchsorted(begins, line[own], "right") - 1]
                yield pa.RecordBatch.from_arrays(
                    [piece.column(1).take(pa.array(row)), pa.array(paragraph), pa.array(at - bounds[row]), pa.array(mark)],
                    names=schema.names,
                )

    return frame.mapInArrow(run, schema)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Paragraphs that hold a passage which stands earlier, and the documents where it stands first."""
    checkpoint_dir(docs.sparkSession)
    marks = all_marks(docs, key, text, least_words).checkpoint()
    place = F.struct(F.col("key").isNull().alias("unknown"), F.col("key").alias("id"), "at")
    # Once this is stored, Spark can split the join where very many texts share a mark.
    first = marks.groupBy("mark").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    return marks.join(first, "mark").where(place != F.col("first")).select(
        F.col("key").alias(key), "paragraph", F.col("first.id").alias(f"first_{key}")
    ).distinct()


def document_paragraph_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its paragraphs repeat earlier text, where they start, and whose text they repeat.

    A paragraph counts once, whether it repeats as a whole or holds a passage that does.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    whole = repeated_paragraphs(docs).where("not kept").select("doc_id", "paragraph", "first_doc_id")
    removed = whole.unionByName(repeated_passages(docs)).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("paragraph")).alias("removed"), F.sort_array(F.collect_set("first_doc_id")).alias("repeats"),
    )
    return docs.select("doc_id").join(removed, "doc_id", "left").select(
        "doc_id", F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"), "removed", "repeats"
    )
