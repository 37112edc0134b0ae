"""Stored daily summaries of activity, from which any range of dates is answered.

A day's summary has its number of events and a HyperLogLog sketch of its users.  Sketches can
be merged without counting anyone twice, so no question about distinct users needs the
events again.  With 2 ** 14 registers the standard error is about 0.8 %.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REGISTERS = 14


def daily_summaries(events: DataFrame) -> DataFrame:
    """(event_date, events, users): one row per day, with a sketch of at most 16 KB."""
    return events.groupBy("event_date").agg(F.count("*").alias("events"), F.hll_sketch_agg("user_id", REGISTERS).alias("users"))


def active_users(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row with the events and the estimated distinct users from ``first`` to ``last``, both included."""
    chosen = summaries.where(F.col("event_date").between(F.lit(first), F.lit(last)))
    return chosen.agg(
        F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).cast("double").alias("approx_users"),
    )


def active_users_by_month_range(summaries: DataFrame) -> DataFrame:
    """Events and estimated distinct users of every range of months that begins and ends with a month with events."""
    months = summaries.groupBy(F.trunc("event_date", "month").alias("last_month")).agg(
        F.sum("events").alias("events"), F.hll_union_agg("users").alias("users")
    )
    # A few rows for each year of the log.
    known = [r.last_month for r in months.select("last_month").orderBy("last_month").collect()]
    if not known:
        known = [dt.date(1970, 1, 1)]
    starts = F.filter(F.array(*[F.lit(m) for m in known]), lambda m: m <= F.col("last_month"))
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("first_month", F.explode(starts)).select(
        "first_month", "last_month", F.sum("events").over(so_far).alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far)).cast("double").alias("approx_users"),
    )
