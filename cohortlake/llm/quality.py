"""Document quality from a linear-chain conditional random field over lines.

Every non-empty line is good or bad.  The score of a line comes from its own
shape (case, symbols, digits, repeated words, length) and that of the lines
before and after it; transition scores tie neighbouring labels together.
Forward and backward passes give each line's exact probability of being good,
and the length-weighted mean over a document, calibrated on the labelled
documents, is its quality.

The field is trained on a bounded sample of labelled documents, whose label
stands for all their lines.  Scoring reads every line of every text.

A null, empty or blank text has no line and gets the share of good documents
among the labels.  Without labels that share counts as one half.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.samples import fit_logistic, fold, labelled_texts, logistic
from cohortlake.llm.text import Shared, each_piece, map_texts, per_text, prefix_hashes, span_hashes, span_sums, words

_CODES = np.arange(256)
IN_LINE = (_CODES != 10) & (_CODES != 13)
IN_WORD = ~np.isin(_CODES, [9, 10, 11, 12, 13, 32])
_LETTERS = ((_CODES | 32) >= 97) & ((_CODES | 32) <= 122) & (_CODES < 128)
_DIGITS = (_CODES >= 48) & (_CODES <= 57)
_MARKS = np.isin(_CODES, list(b".,;:?'\"()-"))
#: Which bytes each shape feature counts: capitals, digits, sentence marks, cell borders, other symbols, non-ASCII.
COUNTED = np.column_stack([
    _LETTERS & (_CODES < 97),
    _DIGITS,
    _MARKS,
    np.isin(_CODES, list(b"|\t")),
    (_CODES > 32) & (_CODES < 127) & ~_LETTERS & ~_DIGITS & ~_MARKS,
    _CODES >= 128,
]).astype(np.float32)
OWN_FEATURES = COUNTED.shape[1] + 5


def line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, bytes, first line of each text) of all non-empty lines."""
    starts, ends, first = words(data, bounds, IN_LINE)
    size = (ends - starts).astype(np.float64)
    if not len(starts):
        return np.zeros((0, 3 * OWN_FEATURES)), size, first
    counts = np.column_stack([span_sums(COUNTED[data, i], starts, ends) for i in range(COUNTED.shape[1])])
    begin, end, _ = words(data, bounds, IN_WORD)
    hashes = span_hashes(prefix_hashes(data), begin, end)
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
    edges = np.searchsorted(begin, np.append(starts, len(data)))
    n_words, repeated = np.diff(edges), span_sums(again, edges[:-1], edges[1:])
    own = np.column_stack([
        counts / size[:, None],
        counts[:, 3] / np.maximum(n_words, 1),
        repeated / np.maximum(n_words, 1),
        np.log1p(size),
        size / np.maximum(n_words, 1) / 10,
        np.minimum(n_words, 5) / 5,
    ])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    full = first[:-1] < first[1:]
    before[first[:-1][full]] = 0
    after[first[1:][full] - 1] = 0
    return np.column_stack([own, before, after]), size, first


def marginals(good: np.ndarray, links: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``good`` is each line's score for being good (bad scores 0), ``links[a, b]``
    the score of label b after label a, ``first`` the first line of each chain.
    Returns each line's label probabilities and the expected number of each link.
    """
    potential = np.column_stack([np.zeros(len(good)), good])
    potential = np.exp(potential - potential.max(1, keepdims=True))
    passes, lengths = np.exp(links), np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    active = [int(np.searchsorted(-lengths, -t, "left")) for t in range(int(lengths.max(initial=0)))]
    forward, backward = np.empty_like(potential), np.ones_like(potential)
    for t, n in enumerate(active):
        at = starts[:n] + t
        reach = potential[at] * (forward[at - 1] @ passes) if t else potential[at]
        forward[at] = reach / reach.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(active) - 2, -1, -1):
        at = starts[: active[t + 1]] + t
        onward = potential[at + 1] * backward[at + 1]
        pair = forward[at][:, :, None] * passes * onward[:, None, :]
        expected += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        back = onward @ passes.T
        backward[at] = back / back.sum(1, keepdims=True)
    both = forward * backward
    return both / both.sum(1, keepdims=True), expected


@dataclass
class QualityModel:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # of the scaled features, then the intercept
    links: np.ndarray
    calibration: np.ndarray
    share: float

    def line_scores(self, features: np.ndarray) -> np.ndarray:
        return (features - self.center) / self.scale @ self.weights[:-1] + self.weights[-1]

    def goodness(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(log-odds of the length-weighted mean marginal, whether there is any line) of each text."""
        features, size, first = line_features(data, bounds)
        chance, _ = marginals(self.line_scores(features), self.links, first)
        total = per_text(size, first)
        mean = np.clip(per_text(size * chance[:, 1], first) / np.maximum(total, 1), 1e-6, 1 - 1e-6)
        return np.log(mean / (1 - mean)), total > 0

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        odds, full = self.goodness(data, bounds)
        return np.where(full, logistic(odds * self.calibration[0] + self.calibration[1]), self.share)


def train(
    docs: DataFrame, labels: DataFrame, per_label: int = 2000, max_chars: int = 20_000, steps: int = 150
) -> QualityModel:
    """Maximum likelihood by gradient ascent on at most about ``per_label`` documents of each label."""
    table, share = labelled_texts(docs, labels, "quality", per_label, max_chars)
    y = table.column("label").to_numpy().astype(np.float64)
    found = each_piece(table, line_features)
    size = 3 * OWN_FEATURES
    features = np.concatenate([np.zeros((0, size)), *[x[0] for x in found]])
    lines = np.concatenate([np.zeros(0, np.int64), *[np.diff(x[2]) for x in found]])
    first = np.concatenate([[0], np.cumsum(lines)])
    model = QualityModel(np.zeros(size), np.ones(size), np.zeros(size + 1), np.zeros((2, 2)), np.array([1.0, 0.0]), share)
    if not 0 < y.sum() < len(y) or not len(features):
        return model
    model.center, model.scale = features.mean(0), features.std(0) + 1e-3
    inputs = np.column_stack([(features - model.center) / model.scale, np.ones(len(features))])
    truth = np.repeat(y, lines)
    pairs = np.diag([(np.maximum(lines - 1, 0) * (y == k)).sum() for k in (0, 1)])
    slopes, squares = np.zeros(size + 5), np.zeros(size + 5)
    for step in range(1, steps + 1):
        chance, expected = marginals(inputs @ model.weights, model.links, first)
        up = np.append(inputs.T @ (truth - chance[:, 1]), pairs - expected) / len(truth)
        up -= 1e-2 * np.append(model.weights, model.links)
        slopes, squares = 0.9 * slopes + 0.1 * up, 0.99 * squares + 0.01 * up**2
        move = 0.1 * slopes / (1 - 0.9**step) / (np.sqrt(squares / (1 - 0.99**step)) + 1e-8)
        model.weights, model.links = model.weights + move[:-4], model.links + move[-4:].reshape(2, 2)
    odds, full = (np.concatenate(x) for x in zip(*each_piece(table, model.goodness)))
    model.calibration = fit_logistic(odds[full, None], y[full], share)
    return model


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns and the quality ``score`` (0 to 1) of each text."""
    shared = Shared(docs.sparkSession, model)
    return map_texts(docs, text, keep, "score double", lambda data, bounds: [shared.value.scores(data, bounds)])


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(docs, labels.where(~fold("doc_id", 5, 0)))
    scored = score_quality(docs.withColumn("held_out", fold("doc_id", 5, 0)), model, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
