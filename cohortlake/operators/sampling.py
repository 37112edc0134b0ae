"""Per-group uniform sampling without replacement, reproducible by seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


SLICES = 256


def sample_per_group(df: DataFrame, group: str, per_group: int, seed: int, order_cols: list[str]) -> DataFrame:
    """Exactly min(per_group, n) distinct rows of each group, uniformly at random.

    Each row gets a pseudo-random key from a seeded hash of its own columns;
    the rows with the smallest keys form the sample.  Each group is cut to
    ``per_group`` rows in ``SLICES`` slices first, and only what is left of them
    meets in one task, whatever the size of the group or the sample.
    """
    keyed = df.withColumn("_draw", F.xxhash64(F.lit(seed), *[F.col(c) for c in order_cols]))
    keyed = keyed.withColumn("_slice", F.pmod(F.xxhash64("_draw"), F.lit(SLICES)))
    for within in ([group, "_slice"], [group]):
        w = Window.partitionBy(*within).orderBy("_draw", *order_cols)
        keyed = keyed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= per_group)
    return keyed.drop("_draw", "_slice", "_rank")
