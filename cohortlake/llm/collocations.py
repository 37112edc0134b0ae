"""Phrases whose words stand together more often than their parts suggest.

A text is split at punctuation and line ends into pieces, and those into words.  Counts
of all phrases of up to three words come from the suffixes of the pieces, cut off
after three words.  The tree of these suffixes is never built as a whole, but in groups
and level by level:

1. The first level counts the words.  Each is the prefix of a subtree; one that begins
   more suffixes than the memory budget of a group allows is extended by its next word.
2. Prefixes are grouped, so that each group has about the budget of suffixes, and every
   suffix goes to the group of its prefix, after equal ones of a stretch of text are
   counted together.  Each group adds up the totals of its leaves on its own.
3. Only leaves that occur often enough grow another level: a phrase can't be frequent if a
   part of it isn't.  A bitmap of fixed size tells this; it errs by letting some through, which
   are then counted and dropped, so the counts are exact.

Scores are worked out in whole numbers.  A phrase scores 1,000,000 times its squared
count, divided by the product of the counts of its two parts, at the cut that makes
this the smallest.  A pair that mostly stands in one longer phrase is left out.

Everything is counted for each language on its own; a null language is ``und``.  A null
or empty text has no words, repeated rows count each time, and an empty table gives no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlake.llm.text import (
    ASCII_LOWER, PIECE_BYTES, Shared, flat, gram_hashes, pieces, prefix_hashes, span_hashes, words,
)
from cohortlake.session import checkpoint_dir

#: Suffixes for which a group has memory.
BUDGET = 2_000_000
#: At most so many prefixes are extended, since the budget is at least this part of all suffixes.
EXTENDED = 100_000
#: Bits of the map of frequent phrases (8 MB).
BITS = 1 << 26
#: Bits in one row of Spark's bitmaps.
BITMAP_ROW = 1 << 15
_CODES = np.arange(256)
#: Ends of pieces: . , ; : ! ? and line ends.
ENDS_PIECE = np.isin(_CODES, [*b".,;:!?", 10, 11, 12, 13])
IN_WORD = ~(ENDS_PIECE | np.isin(_CODES, [9, 32]))


def stretches(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts as they are, or one very long text cut behind ends of pieces."""
    if len(bounds) > 2 or len(data) <= 2 * PIECE_BYTES:
        yield data, bounds
        return
    at = 0
    while at < len(data):
        stop = at + PIECE_BYTES
        while stop < len(data) and not ENDS_PIECE[data[stop : stop + PIECE_BYTES]].any():
            stop += PIECE_BYTES
        if stop < len(data):
            stop += int(ENDS_PIECE[data[stop : stop + PIECE_BYTES]].argmax()) + 1
        part = data[at:stop]
        yield part, np.array([0, len(part)])
        at = stop


def phrase_keys(phrases: pa.Array, size: int = 1) -> np.ndarray:
    """Hashes of phrases of ``size`` words each; those of one word are hashed to get the others'."""
    data, bounds = flat(phrases)
    starts, ends, _ = words(data, bounds, _CODES != 32)
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    return hashes if size == 1 else gram_hashes(hashes, size)[::size]


class Words:
    """The words of some texts, in order, as numbers of distinct (lower-cased) words."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, languages: np.ndarray):
        lowered = ASCII_LOWER[data]
        starts, ends, first = words(lowered, bounds, IN_WORD)
        letters = lowered[IN_WORD[lowered]]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        text = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))
        coded = text.dictionary_encode()
        self.distinct, self.code = coded.dictionary.cast(pa.string()), coded.indices.to_numpy().astype(np.int64)
        self.hashes = phrase_keys(self.distinct)[self.code] if len(starts) else np.zeros(0, np.uint64)
        self.language = np.repeat(languages, np.diff(first))
        # Whether the next word is in the same piece.
        passed = np.cumsum(ENDS_PIECE[lowered], dtype=np.int32)
        goes_on = np.zeros(len(starts) + 2, bool)
        if len(starts):
            goes_on[: len(starts) - 1] = passed[starts[1:]] == passed[ends[:-1] - 1]
            last = first[1:-1]
            goes_on[last[last > 0] - 1] = False
        self.goes_on = goes_on


def counted(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place of one row of each distinct combination, how many rows have it)."""
    code = columns[0]
    for column in columns[1:]:
        _, code = np.unique(code, return_inverse=True)
        code = code * (int(column.max(initial=0)) + 1) + column
    _, place, n = np.unique(code, return_index=True, return_counts=True)
    return place, n


@dataclass
class Level:
    """What is known of the phrases of ``size`` words before longer ones are counted."""

    size: int
    frequent: np.ndarray
    extended: np.ndarray

    def keys(self, found: Words) -> np.ndarray:
        return found.hashes if self.size == 1 else gram_hashes(found.hashes, self.size)

    def is_frequent(self, keys: np.ndarray) -> np.ndarray:
        bit = keys % np.uint64(BITS)
        return self.frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1


def level_of(counts: DataFrame, size: int, least: int, budget: int) -> Level:
    """The bitmap of frequent phrases, and the keys of those that need more than one group, from (phrase, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = phrase_keys(batch.column(0), size)
            bit = (keys % np.uint64(BITS)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bit), pa.array(keys.view(np.int64)), batch.column(1)], names=["bit", "key", "n"])

    keyed = counts.where(F.col("n") >= least).select("phrase", "n").mapInArrow(run, "bit long, key long, n long")
    rows = keyed.groupBy(F.floor(F.col("bit") / BITMAP_ROW).alias("row")).agg(
        F.bitmap_construct_agg(F.col("bit") % BITMAP_ROW).alias("bits")
    ).collect()
    frequent = np.zeros((BITS // BITMAP_ROW, BITMAP_ROW // 8), np.uint8)
    for row in rows:
        frequent[row.row] = np.frombuffer(row.bits, np.uint8)
    common = keyed.where(F.col("n") > budget).select("key").distinct().toArrow().column(0).to_numpy()
    return Level(size, frequent.reshape(-1), common.view(np.uint64))


def phrases_of(docs: DataFrame, text: str, language: str, levels: list[Level], groups: int) -> DataFrame:
    """(part, lang, phrase, n) of the phrases one word longer than the last of ``levels``, counted in each stretch of text.

    ``part`` is the group of the phrase's prefix.
    """
    frame = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(language, F.lit("und")).alias("language"))
    shared, size = Shared(docs.sparkSession, levels), len(levels) + 1

    def count(found: Words, names: pa.Array) -> pa.RecordBatch:
        here = np.ones(max(0, len(found.code) - size + 1), bool)
        for i in range(size - 1):
            here &= found.goes_on[i : i + len(here)]
        for level in shared.value[-1:]:
            frequent = level.is_frequent(level.keys(found))
            here &= frequent[: len(here)] & frequent[1 : len(here) + 1]
        at = np.flatnonzero(here)
        place, n = counted(found.language[at], *(found.code[at + i] for i in range(size)))
        at = at[place]
        prefix, longer = found.hashes[at], np.ones(len(at), bool)
        for level in shared.value:
            longer &= np.isin(level.keys(found)[at], level.extended)
            prefix = np.where(longer, gram_hashes(found.hashes, level.size + 1)[at], prefix)
        spelled = [found.distinct.take(found.code[at + i]) for i in range(size)]
        return pa.RecordBatch.from_pydict({
            "part": (prefix % np.uint64(groups)).astype(np.int32), "lang": names.take(found.language[at]),
            "phrase": pc.binary_join_element_wise(*spelled, " "), "n": n,
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                names = piece.column(1).dictionary_encode()
                code = names.indices.to_numpy().astype(np.int64)
                for data, bounds in stretches(*flat(piece.column(0))):
                    found = Words(data, bounds, code)
                    if len(found.code):
                        yield count(found, names.dictionary)

    return frame.mapInArrow(run, "part int, lang string, phrase string, n long")


def phrase_counts(docs: DataFrame, text: str = "text", language: str = "lang", least: int = 10) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, n) of all phrases of up to three words that occur ``least`` times, and (lang, n) of all words."""
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/phrases-{uuid.uuid4().hex}"
    phrases_of(docs, text, language, [], 1).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/1")
    totals = spark.read.parquet(f"{folder}/1").groupBy("lang").agg(F.sum("n").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    budget = max(BUDGET, -(-total // EXTENDED))
    tasks, levels = total // budget + 1, []
    for size in (2, 3):
        levels.append(level_of(spark.read.parquet(f"{folder}/{size - 1}"), size - 1, least, budget))
        # Several groups for each task even out their sizes.
        dealt = phrases_of(docs, text, language, levels, 8 * tasks).repartition(tasks, "part")
        leaves = dealt.groupBy("part", "lang", "phrase").agg(F.sum("n").alias("n"))
        leaves.where(F.col("n") >= least).select("lang", "phrase", "n").write.parquet(f"{folder}/{size}")
    found = [spark.read.parquet(f"{folder}/{size}").withColumn("words", F.lit(size)) for size in (1, 2, 3)]
    return reduce(DataFrame.unionByName, found).where(F.col("n") >= least).select("lang", "phrase", "words", "n"), totals


def scored(counts: DataFrame) -> DataFrame:
    """(lang, phrase, words, a, l, r, score) of the phrases of two and three words, at their lowest-scoring cut."""
    split = F.split("phrase", " ")
    cuts = counts.where("words > 1").select(
        "lang", "phrase", "words", F.col("n").alias("a"), split.alias("w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    ).select(
        "lang", "phrase", "words", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice("w", F.col("k") + 1, F.col("words")), " ").alias("tail"),
    )
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    whole = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    # div would need a quotient that fits the operands' common type; all three products do.
    score = F.call_function("div", whole["a"] * whole["a"] * F.lit(1_000_000).cast("decimal(7,0)"), whole["l"] * whole["r"])
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")
    return cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).groupBy("lang", "phrase", "words", "a").agg(
        best
    ).select("lang", "phrase", "words", "a", "best.l", "best.r", "best.score")


def collocations(
    docs: DataFrame, text: str = "text", language: str = "lang", least: int = 10, inside_percent: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    ``a`` is the phrase's count, ``l`` and ``r`` are those of its parts, ``n`` is the number of words of the
    language.  A phrase of which ``inside_percent`` or more stand in one longer phrase is left out.
    """
    counts, totals = phrase_counts(docs, text, language, least)
    w = F.split("phrase", " ")
    inside = counts.where("words = 3").select(
        "lang", "n", F.explode(F.array(F.concat_ws(" ", w[0], w[1]), F.concat_ws(" ", w[1], w[2]))).alias("phrase")
    ).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored(counts).join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * inside_percent)
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words of every language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet").select("text", "lang"))
