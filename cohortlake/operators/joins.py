"""Joins of a large fact table to a per-user side, safe under key skew.

Every fact table here (events, clicks, flags, subscriptions) joins to users on
``user_id``, and one account may hold a large share of all fact rows (an
automated account, a bot, a re-export).  A plain sort-merge join sends all of
that key's rows to one task.  ``keyed_join`` avoids that in one of two ways:

* **broadcast**, when the per-user side has a *proven* row bound (for example
  the raw user count) at or under ``broadcast_max_rows``: the fact side is then
  never shuffled and skew cannot hurt;
* **split hot keys** otherwise: keys with at least ``split_rows`` fact rows get
  ``ceil(rows / split_rows)`` salt values; each fact row of a hot key takes one
  salt from a hash of its own columns, and the per-user rows of that key are
  replicated once per salt.  The join runs on ``(user_id, salt)``, so a hot key
  spreads over many tasks.  Only the hot-key list is broadcast; it has at most
  (all fact rows / ``split_rows``) rows.  NULL keys match nothing and are spread
  over many tasks too.

Supported join types are inner, left, left_semi and left_anti: each fact row
meets every per-user row of its key exactly once in both strategies.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SPLITS = "_splits"
# Rows without a key go to this many places.
NULL_SPLITS = 4096


@dataclass(frozen=True)
class JoinPolicy:
    """How to join facts to a per-key side.

    ``dims_rows_bound`` is a proven upper bound on the per-key side's rows, or
    None when unknown (then the side is never broadcast).  ``hot`` optionally
    returns precomputed hot keys (key column and ``_splits``), counted on a
    cheap upstream table whose per-key counts bound the facts' counts; without
    it the facts themselves are counted, which computes them twice.  It is
    only called when a join is not broadcast.
    """

    dims_rows_bound: int | None
    broadcast_max_rows: int = 1_000_000
    split_rows: int = 1_000_000
    hot: Callable[[], DataFrame] | None = field(default=None, compare=False, repr=False)

    @property
    def broadcastable(self) -> bool:
        return self.dims_rows_bound is not None and self.dims_rows_bound <= self.broadcast_max_rows


def hot_keys(key_rows: DataFrame, key: str, split_rows: int) -> DataFrame:
    """Keys with at least ``split_rows`` rows and their split counts.

    The count is a partial aggregation (one row per key per task before the
    shuffle), so even a key holding a third of all rows costs one row per task.
    """
    counts = key_rows.where(F.col(key).isNotNull()).groupBy(key).count()
    return (
        counts.where(F.col("count") >= F.lit(max(split_rows, 1)))
        .select(key, F.ceil(F.col("count") / F.lit(max(split_rows, 1))).cast("int").alias(SPLITS))
    )


def keyed_join(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    how: str,
    policy: JoinPolicy,
    spread: list[Column | str],
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dims`` on ``key`` without letting one key overload a task.

    ``spread`` names fact columns whose hash spreads a hot key's rows over its
    salts; choose columns that differ between the key's rows (for example the
    event time).  ``hot`` may supply precomputed hot keys (``key``, ``_splits``),
    for instance counted on a cheaper upstream table.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if policy.broadcastable:
        return facts.join(F.broadcast(dims), key, how)
    if hot is None and policy.hot is not None:
        candidate = policy.hot()
        if key in candidate.columns:
            hot = candidate
    if hot is None:
        hot = hot_keys(facts.select(key), key, policy.split_rows)
    hot = F.broadcast(hot)
    spread_cols = [F.col(c) if isinstance(c, str) else c for c in spread]
    salted_facts = (
        facts.join(hot, key, "left")
        .withColumn(
            SALT,
            F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*spread_cols), F.lit(NULL_SPLITS)).cast("int"))
            .when(F.col(SPLITS).isNull(), F.lit(0))
            .otherwise(F.pmod(F.xxhash64(*spread_cols), F.col(SPLITS).cast("long")).cast("int")),
        )
        .drop(SPLITS)
    )
    salted_dims = (
        dims.join(hot, key, "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(SPLITS), F.lit(1)) - 1)))
        .drop(SPLITS)
    )
    return salted_facts.join(salted_dims, [key, SALT], how).drop(SALT)
