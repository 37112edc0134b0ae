"""Toxicity by compression distance: windows of text are compressed with two dictionaries.

One Zstandard dictionary is trained on ordinary texts, one on toxic texts.  Each
holds what its texts use significantly more often than the others, followed by the
words that all texts share.  The shared part stands at the same place in both, so
that everyday language costs the same number of bytes.

A text is cut into windows of three words (long ones are cut further), and each
window is compressed with both dictionaries.  What the toxic one saves is the
evidence; endings and spellings never seen in training still match in part.  The
numbers of windows that save two to six bytes are weighed by thresholds calibrated on
the labelled texts, which gives the score.

A window ends with a marker that both dictionaries know, since Zstandard looks
for no match in the last bytes of its input.

Training reads a bounded sample of labelled texts of at most ``max_chars`` characters;
scoring reads every word of every text.  A null, empty or blank text scores as one
without any toxic window.  Without labels of both kinds, all texts get the same score.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.samples import fit_logistic, fold, labelled_texts, logistic
from cohortlake.llm.text import (
    Shared, each_piece, gram_hashes, map_texts, per_text, prefix_hashes, span_hashes, words,
)

_CODES = np.arange(256)
IN_WORD = ~np.isin(_CODES, [9, 10, 11, 12, 13, 32])
MARKER = b"<|+|zq#7~w9^>@5Kx%=[0]"
WINDOW_WORDS = 3
WINDOW_BYTES = 128
#: Numbers of saved bytes from which on windows are counted.
SAVINGS = (2, 3, 4, 5, 6)


def windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, first window of each text): runs of ``WINDOW_WORDS`` words, cut every ``WINDOW_BYTES`` bytes."""
    starts, ends, first = words(data, bounds, IN_WORD)
    n = np.diff(first)
    opening = np.flatnonzero((np.arange(len(starts)) - np.repeat(first[:-1], n)) % WINDOW_WORDS == 0)
    closing = np.minimum(opening + WINDOW_WORDS, np.repeat(first[1:], n)[opening]) - 1
    starts, ends = starts[opening], ends[closing]
    parts = -(-(ends - starts) // WINDOW_BYTES)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    cut = np.repeat(starts, parts) + nth * WINDOW_BYTES
    return cut, np.minimum(cut + WINDOW_BYTES, np.repeat(ends, parts)), np.searchsorted(cut, bounds)


def neighbourhoods(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[int, bytes]]:
    """For each distinct word with its neighbours: its hash, that of the word alone, its first text; words by hash."""
    starts, ends, first = words(data, bounds, IN_WORD)
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    around = gram_hashes(np.concatenate([[np.uint64(0)], hashes, [np.uint64(0)]]), 3)
    around, once = np.unique(around, return_index=True)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    text, (keys, at) = data.tobytes(), np.unique(hashes, return_index=True)
    return around, hashes[once], row[once], {k: text[starts[i] : ends[i]] for k, i in zip(keys.tolist(), at.tolist())}


@dataclass
class Usage:
    """In how many of ``texts`` texts each word stands between neighbours that no earlier text has.

    So a word counts once for each text, and many copies of one text weigh as much as a single one.
    """

    keys: np.ndarray
    n: np.ndarray
    names: list[bytes]
    texts: int


def usage(texts: pa.Table) -> Usage:
    found = each_piece(texts, neighbourhoods)
    if not found:
        return Usage(np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0)
    _, once = np.unique(np.concatenate([x[0] for x in found]), return_index=True)
    row = np.concatenate([x[2] + (i << 32) for i, x in enumerate(found)])[once]
    pairs = np.unique(np.rec.fromarrays([np.concatenate([x[1] for x in found])[once], row], names="word,text"))
    keys, n = np.unique(pairs.word, return_counts=True)
    names = {k: word for x in found for k, word in x[3].items()}
    return Usage(keys, n, [names[k] for k in keys.tolist()], len(texts))


def characteristic_words(own: Usage, other: Usage, evidence: float) -> list[bytes]:
    """Words in a larger share of ``own`` texts, by a log-likelihood ratio of at least ``evidence``."""
    there = np.zeros(len(own.n))
    at = np.minimum(np.searchsorted(other.keys, own.keys), len(other.keys) - 1)
    found = other.keys[at] == own.keys
    there[found] = other.n[at[found]]

    def likelihood(n: np.ndarray, texts: int, share: np.ndarray) -> np.ndarray:
        share = np.clip(share, 1e-12, 1 - 1e-12)
        return n * np.log(share) + (texts - n) * np.log(1 - share)

    shares = own.n / own.texts, there / other.texts
    together = (own.n + there) / (own.texts + other.texts)
    ratio = 2 * (
        likelihood(own.n, own.texts, shares[0]) - likelihood(own.n, own.texts, together)
        + likelihood(there, other.texts, shares[1]) - likelihood(there, other.texts, together)
    )
    chosen = np.flatnonzero((ratio >= evidence) & (shares[0] > shares[1]))
    return [own.names[i] for i in chosen[np.argsort(ratio[chosen], kind="stable")]]


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    calibration: np.ndarray | None = None
    _coders: list | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_coders": None}

    def savings(self, contents: bytes, segments: np.ndarray) -> np.ndarray:
        """Bytes that the toxic dictionary saves over the ordinary one in each (offset, length) segment."""
        if self._coders is None:
            frame = zstandard.ZstdCompressionParameters.from_level(
                3, write_content_size=0, write_checksum=0, write_dict_id=0
            )
            self._coders = [
                zstandard.ZstdCompressor(
                    dict_data=zstandard.ZstdCompressionDict(own + MARKER, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                    compression_params=frame,
                )
                for own in (self.ordinary, self.toxic)
            ]
        inputs = zstandard.BufferWithSegments(contents, segments.astype(np.uint64).tobytes())
        sizes = []
        for coder in self._coders:
            made = coder.multi_compress_to_buffer(inputs)
            sizes.append(np.fromiter((len(made[i]) for i in range(len(made))), np.int64, len(made)))
        return sizes[0] - sizes[1]

    def features(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """How many windows of each text save at least so many bytes, for all ``SAVINGS``, and the share of the first."""
        starts, ends, first = windows(data, bounds)
        if not len(starts):
            return np.zeros((len(bounds) - 1, len(SAVINGS) + 1))
        text = data.tobytes()
        parts = [b" " + text[a:b] + b" " + MARKER for a, b in zip(starts.tolist(), ends.tolist())]
        sizes = ends - starts + 2 + len(MARKER)
        saved = self.savings(b"".join(parts), np.column_stack([np.cumsum(sizes) - sizes, sizes]))
        counts = per_text((saved[:, None] >= np.array(SAVINGS)).astype(np.float32), first)
        return np.column_stack([np.log1p(counts), 10 * counts[:, 0] / np.maximum(np.diff(first), 1)])

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return logistic(self.features(data, bounds) @ self.calibration[:-1] + self.calibration[-1])


def train(
    docs: DataFrame, labels: DataFrame, per_label: int = 1500, max_chars: int = 20_000,
    common_words: int = 1500, evidence: float = 40.0,
) -> ToxicityModel:
    """Fit dictionaries and calibration on about ``per_label`` texts of each label."""
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    table, share = labelled_texts(lowered, labels, "toxic", per_label, max_chars)
    y = table.column("label").to_numpy().astype(np.float64)
    ordinary, toxic = (usage(table.filter(pa.array(y == label))) for label in (0, 1))
    if not len(ordinary.keys) or not len(toxic.keys):
        return ToxicityModel(b" ", b" ", np.append(np.zeros(len(SAVINGS) + 1), fit_logistic(np.zeros((0, 0)), y, share)))
    shared = b" ".join(ordinary.names[i] for i in np.argsort(ordinary.n, kind="stable")[-common_words:]) + b" "
    # Written twice: Zstandard indexes only some positions of a dictionary.
    own = [(b" ".join(characteristic_words(*pair, evidence)) + b" ") * 2 for pair in ((ordinary, toxic), (toxic, ordinary))]
    size = max(map(len, own))
    model = ToxicityModel(*(part.rjust(size) + shared for part in own))
    model.calibration = fit_logistic(np.concatenate(each_piece(table, model.features)), y, share, 1e-5)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns and the toxicity ``score`` (0 to 1) of each text."""
    shared = Shared(docs.sparkSession, model)
    lowered = docs.withColumn(text, F.lower(text))
    return map_texts(lowered, text, keep, "score double", lambda data, bounds: [shared.value.scores(data, bounds)])


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score of every document, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(docs, labels.where(~fold("doc_id", 3, 1)))
    scored = score_toxicity(docs.withColumn("held_out", fold("doc_id", 3, 1)), model, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
