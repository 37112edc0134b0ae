"""Parse profiling: what the strict silver casts would reject and what the event parse loses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.config import Settings
from cohortlake.functions.labels import percent
from cohortlake.functions.text import is_blank, not_blank
from cohortlake.functions.times import (
    EPOCH_MILLIS,
    EPOCH_SECONDS,
    ISO_DATE,
    ISO_DATETIME,
    ISO_INSTANT,
    PLAIN_DECIMAL,
    US_DATETIME,
    micros_lit,
    parse_event_time,
    parse_event_time_lenient,
)

# (raw table, kept-row key column, checked column, kind of value)
STRICT_COLUMNS = (
    ("raw_users", "user_id", "signup_date", "timestamp"),
    ("raw_marketing_clicks", "click_id", "clicked_at", "timestamp"),
    ("raw_feature_flags", "user_id", "exposed_at", "timestamp"),
    ("raw_subscriptions", "subscription_id", "start_date", "date"),
    ("raw_subscriptions", "subscription_id", "amount", "decimal"),
)

# (raw table, row id column, time column)
TIME_COLUMNS = (
    ("raw_users", "user_id", "signup_date"),
    ("raw_events", "event_id", "event_ts"),
    ("raw_marketing_clicks", "click_id", "clicked_at"),
    ("raw_feature_flags", "user_id", "exposed_at"),
)


def unread_times(raw: dict[str, DataFrame]) -> DataFrame:
    """Every non-null time of the raw tables that even the lenient parse reads as NULL."""
    parts = [
        raw[table].where(F.col(column).isNotNull() & parse_event_time_lenient(column).isNull()).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(key).alias("row_key"), F.col(column).alias("unread_value"),
        )
        for table, key, column in TIME_COLUMNS
    ]
    return reduce(DataFrame.unionByName, parts)


def _valid(c, kind: str):
    if kind == "timestamp":
        return c.rlike(ISO_DATETIME) & c.try_cast("timestamp").isNotNull()
    if kind == "date":
        return c.rlike(ISO_DATE) & c.try_cast("date").isNotNull()
    return c.rlike(PLAIN_DECIMAL) & c.try_cast("decimal(38,9)").isNotNull()


def strict_parse_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Every non-null value on a kept row that the strict silver casts cannot parse."""
    parts = []
    for table, key, column, kind in STRICT_COLUMNS:
        c = F.col(column)
        bad = raw[table].where(not_blank(key) & c.isNotNull() & ~_valid(c, kind))
        parts.append(
            bad.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(key).alias("row_key"),
                c.alias("bad_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def time_format(c):
    """Class of a raw event time text; the first matching class wins."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(EPOCH_MILLIS), F.lit("epoch_ms"))
        .when(c.rlike(EPOCH_SECONDS), F.lit("epoch_s"))
        .when(c.rlike(ISO_INSTANT) & c.try_cast("timestamp").isNotNull(), F.lit("iso"))
        .when(c.rlike(US_DATETIME), F.lit("us"))
        .otherwise(F.lit("other"))
    )


def event_time_format_profile(bronze_events: DataFrame) -> DataFrame:
    counts = bronze_events.groupBy(time_format(F.col("event_ts")).alias("format")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    # At most six classes, so the whole-table window is tiny.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        "format",
        "rows",
        F.col("format").isin("epoch_ms", "iso").cast("long").alias("parsed_by_silver"),
        percent(F.col("rows"), total).alias("share_pct"),
    )


def silver_events_rejects(bronze_events: DataFrame, settings: Settings) -> DataFrame:
    """Raw events that silver leaves out, each once, with the first reason that applies.

    Duplicates are found without a window over a key: identical candidate rows
    are first counted per distinct raw row (partial aggregation), the kept row
    of each key is the smallest (event_id, session_id, raw time), and every
    copy beyond the kept one is listed.
    """
    raw_cols = ["event_id", "user_id", "event_type", "event_ts", "session_id"]
    parsed = bronze_events.select(*raw_cols).withColumn("parsed_ts", parse_event_time(F.col("event_ts")))
    floor, as_of = micros_lit(settings.time_floor_micros), micros_lit(settings.as_of_micros)
    reason = (
        F.when(is_blank("event_id"), F.lit("missing_event_id"))
        .when(is_blank("user_id"), F.lit("missing_user_id"))
        .when(F.col("parsed_ts").isNull(), F.lit("unparseable_time"))
        .when((F.col("parsed_ts") <= floor) | (F.col("parsed_ts") > as_of), F.lit("implausible_time"))
    )
    classified = parsed.withColumn("reason", reason)
    early = classified.where(F.col("reason").isNotNull())

    candidates = classified.where(F.col("reason").isNull()).groupBy(*raw_cols, "parsed_ts").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    key = ["user_id", "event_type", "parsed_ts"]
    kept = candidates.groupBy(*key).agg(F.min(F.struct("event_id", "session_id", "event_ts")).alias("_kept"))
    cond = [candidates[k].eqNullSafe(kept[k]) for k in key]
    joined = candidates.join(kept, cond, "inner").select(candidates["*"], kept["_kept"])
    is_kept = F.struct("event_id", "session_id", "event_ts") == F.col("_kept")
    surplus = F.when(is_kept, F.col("_copies") - 1).otherwise(F.col("_copies"))
    dups = joined.withColumn("_surplus", surplus).where(F.col("_surplus") > 0).select(
        *raw_cols, "parsed_ts", F.explode(F.array_repeat(F.lit("duplicate"), F.col("_surplus").cast("int"))).alias("reason")
    )
    return early.select(*raw_cols, "reason", "parsed_ts").unionByName(
        dups.select(*raw_cols, "reason", "parsed_ts")
    )
