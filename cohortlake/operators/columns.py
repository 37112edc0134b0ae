"""Evaluate an expensive column expression once per row.

Catalyst pushes a filter below the projection that defines the column it
tests, substituting the full expression, so ``select(parse(x) AS t)
.where(t > a AND t <= b)`` parses every row three times (twice in the filter,
once in the projection).  Producing the columns through a generator (a
one-element ``inline``) makes them opaque to that rewrite: the expression runs
once, inside the same whole-stage-codegen span, and the filter reads the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, keep: list[str], computed: dict[str, Column]) -> DataFrame:
    """``keep`` columns plus ``computed`` columns, each expression evaluated once per row."""
    struct = F.struct(*[expr.alias(name) for name, expr in computed.items()])
    return df.select(*keep, F.inline(F.array(struct)))
