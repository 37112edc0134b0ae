"""Bounded samples of labelled rows, on which the classifiers of this package are fitted."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int, held: int) -> Column:
    """True where crc32 of the id's text falls into the held-out fold; an unknown id is held out too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == held, F.lit(True))


def balanced_sample(rows: DataFrame, label: str, key: list[str], per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label value, chosen by a hash of ``key`` (all rows if fewer).

    Rows without a label are left out.  The choice depends on the rows alone, so
    a rerun or a lost executor picks the same ones.
    """
    rows = rows.where(F.col(label).isNotNull())
    draw = F.pmod(F.xxhash64(*key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    shares = rows.groupBy(F.col(label).alias("_label")).agg((F.lit(float(per_label)) / F.count("*")).alias("_share"))
    return rows.join(shares, (F.col(label) == F.col("_label")) & (draw < F.col("_share"))).drop("_label", "_share")


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_label: int, max_chars: int
) -> tuple[pa.Table, float]:
    """About ``per_label`` texts (text, label) of each 0/1 ``label``, and the share of 1 among all labels.

    Only texts of at most ``max_chars`` characters are taken.  ``docs`` (doc_id,
    text) are scanned once; the chosen labels, a few times ``per_label`` rows at
    most, are broadcast to them.  Ids with conflicting labels are left out, and
    of repeated ids one text is taken.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("_most")
    )
    known = known.where("label = _most").select("doc_id", "label")
    share = known.agg(F.avg("label")).first()[0]
    chosen = F.broadcast(balanced_sample(known, "label", ["doc_id"], per_label))
    found = docs.where(F.length("text") <= max_chars).select("doc_id", "text").join(chosen, "doc_id")
    texts = found.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
    return texts.orderBy("doc_id").select("text", "label").toArrow(), 0.5 if share is None else share


def fit_logistic(x: np.ndarray, y: np.ndarray, share: float, penalty: float = 1e-2) -> np.ndarray:
    """Logistic regression weights (the last is the intercept), for data in which ``share`` of ``y`` is 1.

    The rows are weighted from their own mix of labels to ``share``.  With one
    label only, or none, the result is constant.
    """
    weights = np.zeros(x.shape[1] + 1)
    share = min(max(share, 1e-3), 1 - 1e-3)
    weights[-1] = np.log(share / (1 - share))
    if not 0 < y.sum() < len(y):
        return weights
    rows = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    full = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([penalty * len(y)] * x.shape[1] + [1e-6 * len(y)])
    for _ in range(50):
        p = logistic(full @ weights)
        slope = full.T @ (rows * (p - y)) + ridge @ np.append(weights[:-1], 0)
        step = np.linalg.solve((full * (rows * p * (1 - p))[:, None]).T @ full + ridge, slope)
        weights -= step * min(1, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
