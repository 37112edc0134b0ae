"""Inactivity sessions without a per-user window over all of a user's events.

A window partitioned by user puts every event of a heavy (automated) account in
one task.  Instead events are windowed per (user, hour) and reduced to pieces, runs of events
without a long gap.  One window per user then joins neighbouring pieces to
sessions; it sees a few rows for each hour the user was active.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.times import whole_seconds


def inactivity_sessions(
    events: DataFrame, key: str = "user_id", ts: str = "event_ts", gap_seconds: int = 1800
) -> DataFrame:
    """Sessions split where the gap to the previous event exceeds ``gap_seconds``.

    Returns (key, session_number, session_start, session_end, events, duration_seconds);
    equal times always share a session.
    """
    def starts(first: str, before: Column) -> Column:
        gap = F.unix_micros(first) - F.unix_micros(before)
        return (before.isNull() | (gap > F.lit(gap_seconds * 1_000_000))).cast("int")

    in_hour = Window.partitionBy(key, "_hour").orderBy(ts)
    pieces = (
        events.select(key, ts).where(F.col(ts).isNotNull())
        .withColumn("_hour", F.date_trunc("hour", ts))
        .withColumn("_start", starts(ts, F.lag(ts).over(in_hour)))
        .withColumn("_piece", F.sum("_start").over(in_hour))
        .groupBy(key, "_hour", "_piece")
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_events"))
    )
    by_user = Window.partitionBy(key).orderBy("_first")
    sessions = (
        pieces.withColumn("_start", starts("_first", F.lag("_last").over(by_user)))
        .withColumn("session_number", F.sum("_start").over(by_user))
        .groupBy(key, "session_number")
        .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_events").alias("events"))
    )
    return sessions.withColumn("duration_seconds", whole_seconds("session_end", "session_start"))
