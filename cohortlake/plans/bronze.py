"""Bronze: raw rows unchanged, stamped with the run's load time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortlake.functions.times import micros_lit
from cohortlake.sources.raw import RAW_COLUMNS


def bronze_load(raw: DataFrame, raw_name: str, as_of_micros: int) -> DataFrame:
    """Every raw row, repeats and blanks included, plus ``ingested_at`` = the run clock."""
    return raw.select(*RAW_COLUMNS[raw_name], micros_lit(as_of_micros).alias("ingested_at"))
