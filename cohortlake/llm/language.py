"""Language identification by prediction by partial matching (PPM).

Each language gets a tree of byte contexts of up to three bytes.  A byte that a
context has seen costs ``-log2(count / (total + distinct))`` bits; any other
byte pays the context's escape, ``-log2(distinct / (total + distinct))``, and is
then coded by the next shorter context, down to a uniform code.  The statistics
are frozen after training, so the exact code length of every (context, byte)
pair is worked out once and scoring a text is one table look-up for each byte.
The language with the shortest code wins.

Training reads a bounded sample of labelled texts (``texts_per_language`` for each
language, however many there are), from which texts over ``max_chars`` are left out;
scoring reads every byte of every text.

A null text, an empty text and a text without any letter get ``und`` and score
0.  With no labelled text at all, every text is ``und``.  Equal code lengths go
to the language that comes first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.samples import balanced_sample, fold
from cohortlake.llm.text import Shared, flat, map_texts, pieces

UNDETERMINED = "und"
ORDER = 3


def context_keys(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The three bytes before each byte as one number; texts start after imagined line ends."""
    key = np.zeros(len(data), np.uint32)
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    for back in range(1, ORDER + 1):
        before = np.full(len(data), 10, np.uint32)
        before[back:] = data[:-back] if back < len(data) else before[back:]
        for i in range(back):
            at = starts + i
            before[at[at < len(data)]] = 10
        key |= before << np.uint32(8 * (back - 1))
    return key


def context_counts(sample: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each byte follows each three-byte context, counted on the executors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                data, bounds = flat(piece.column(0))
                grams = (context_keys(data, bounds).astype(np.int64) << 8) | data
                langs = piece.column(1).dictionary_encode()
                codes = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(bounds)).astype(np.int64)
                both, n = np.unique((codes << 32) | grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(both >> 32)), pa.array(both & 0xFFFFFFFF), pa.array(n)],
                    names=["lang", "gram", "n"],
                )

    # The sample is bounded, so a few tasks do; each makes a row for every gram it meets.
    counted = sample.select("text", "lang").coalesce(8).mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Code lengths by (context, byte, language), with the map from byte contexts to table rows."""

    languages: list[str]
    contexts: list[np.ndarray]  # kept contexts of 1, 2 and 3 bytes
    symbols: np.ndarray  # byte -> column; bytes never seen share column 0
    bits: np.ndarray  # (1 + contexts, columns, languages)
    _rows: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_rows": None}

    def rows(self) -> np.ndarray:
        """Table row of every three-byte context: that of its longest kept ending."""
        if self._rows is None:
            rows, at = np.zeros((256, 256, 256), np.int32), 1
            for size, kept in enumerate(self.contexts, 1):
                ids = np.arange(at, at + len(kept), dtype=np.int32)
                a, b, c = kept >> 16 & 255, kept >> 8 & 255, kept & 255
                if size == 1:
                    rows[:, :, c] = ids
                elif size == 2:
                    rows[:, b, c] = ids
                else:
                    rows[a, b, c] = ids
                at += len(kept)
            self._rows = rows.reshape(-1)
        return self._rows

    def code_lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits that each language's statistics need for each text."""
        lengths = np.zeros((len(bounds) - 1, len(self.languages)))
        full = np.flatnonzero(bounds[1:] > bounds[:-1])
        if len(full):
            cells = self.rows()[context_keys(data, bounds)] * np.int64(self.bits.shape[1]) + self.symbols[data]
            for i in range(len(self.languages)):
                table = np.ascontiguousarray(self.bits[:, :, i]).reshape(-1)
                lengths[full, i] = np.add.reduceat(table[cells], bounds[full], dtype=np.float64)
        return lengths


def build_model(counts: pa.Table, max_cells: int = 1 << 23) -> LanguageModel:
    """Work out all code lengths from (lang, gram, n) counts.

    ``max_cells`` bounds the table: the contexts seen most often are kept, and
    the others fall back to their shorter endings.
    """
    names = counts.column("lang").to_pylist()
    languages = sorted(set(names))
    index = {name: i for i, name in enumerate(languages)}
    lang = np.array([index[name] for name in names], np.int64)
    grams, n = counts.column("gram").to_numpy(), counts.column("n").to_numpy().astype(np.float64)
    seen = np.unique(grams & 255)
    symbols = np.zeros(256, np.int64)
    symbols[seen] = np.arange(1, len(seen) + 1)
    width, count = len(seen) + 1, max(1, len(languages))
    most = max(1, max_cells // (width * count))

    contexts: list[np.ndarray] = []
    bits = np.full((1, width, count), 8.0)  # the uniform code, below the empty context
    shorter = np.zeros(len(grams), np.int64)  # row of each gram's next shorter context
    for size in range(ORDER + 1):
        keys, context = np.unique(grams >> 8 & ((1 << 8 * size) - 1), return_inverse=True)
        seen_often = np.argsort(-np.bincount(context, n, len(keys)), kind="stable")[:most]
        place = np.full(len(keys), -1)
        place[np.sort(seen_often)] = np.arange(len(seen_often))
        # A context that is left out has no longer one above it: those are rarer still.
        kept = place[context] >= 0
        grams, n, lang, shorter, row = grams[kept], n[kept], lang[kept], shorter[kept], place[context[kept]]
        below = np.zeros(len(seen_often), np.int64)
        below[row] = shorter
        table = np.zeros((len(seen_often), width, count))
        np.add.at(table, (row, symbols[grams & 255], lang), n)
        total, distinct = table.sum(1, keepdims=True), (table > 0).sum(1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            coded = -np.log2(table / (total + distinct))
            escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0.0)
        made = np.where(table > 0, coded, escape + bits[below])
        if size:
            contexts.append(keys[np.sort(seen_often)])
            shorter = len(bits) + row
            bits = np.concatenate([bits, made])
        else:
            bits, shorter = made, row
    return LanguageModel(languages, contexts, symbols, bits.astype(np.float32))


def train(labelled: DataFrame, texts_per_language: int = 400, max_chars: int = 200_000) -> LanguageModel:
    """Fit on about ``texts_per_language`` distinct texts (text, lang) of each language."""
    usable = labelled.select("text", "lang").where(F.length("text").between(1, max_chars))
    sample = balanced_sample(usable, "lang", ["text"], texts_per_language).dropDuplicates(["lang", "text"])
    return build_model(context_counts(sample.withColumn("text", F.lower("text"))).toArrow())


def identify(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns, ``lang_pred`` and ``score`` (the winner's share of the likelihood) of each text."""
    shared = Shared(docs.sparkSession, model)
    letters = docs.withColumn(text, F.when(F.col(text).rlike(r"\p{L}"), F.lower(F.col(text))))

    def score(data: np.ndarray, bounds: np.ndarray) -> list:
        fitted = shared.value
        known = (np.diff(bounds) > 0) & bool(fitted.languages)
        if not fitted.languages:
            return [pa.array([UNDETERMINED] * len(known), pa.string()), np.zeros(len(known))]
        lengths = fitted.code_lengths(data, bounds)
        best = lengths.argmin(1)
        share = 1 / np.exp2(np.maximum(lengths.min(1, keepdims=True) - lengths, -1000)).sum(1)
        names = np.array(fitted.languages, object)[best]
        return [pa.array(np.where(known, names, UNDETERMINED), pa.string()), np.where(known, share, 0.0)]

    return map_texts(letters, text, keep, "lang_pred string, score double", score)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the text and lang of two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", fold("doc_id", 3, 1))
    return identify(docs, train(docs.where("not held_out")), ["doc_id", "held_out"])
