"""Silver: cleaned, typed and deduplicated tables, and source attribution.

Keys (``user_id``, ``click_id`` ...) are tested for blankness after a Unicode
trim but are kept exactly as delivered, so ``'usr_x '`` and ``'usr_x'`` stay two
different users everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.config import Settings
from cohortlake.functions.labels import canonical_flag, normalize_country
from cohortlake.functions.text import (
    blank_to_null,
    normalize_lower,
    normalize_upper,
    not_blank,
    trim_ws,
)
from cohortlake.functions.times import (
    micros_lit,
    parse_event_time,
    parse_event_time_lenient,
    strict_amount,
    strict_date,
    strict_timestamp,
    us_date_or_null,
    week_start,
)
from cohortlake.operators.columns import with_columns_once
from cohortlake.operators.joins import JoinPolicy, keyed_join

EVENT_COLUMNS = ("event_id", "user_id", "event_type", "event_ts", "session_id", "event_date")


def strict_time(column: str) -> Column:
    return strict_timestamp(column, column)


@dataclass(frozen=True)
class Cleaning:
    """How silver reads times, event types and sources; the defaults are strict."""

    time: Callable[[str], Column] = strict_time
    event_time: Callable[[Column], Column] = parse_event_time
    event_type: Callable[[Column], Column] | None = None
    source: Callable[[str], Column] = trim_ws
    no_source: str = "Unknown"


STRICT = Cleaning()
# Unreadable times become NULL; case and padding of sources and event types do not count.
TOLERANT = Cleaning(
    parse_event_time_lenient, parse_event_time_lenient, normalize_lower, normalize_lower, "unknown"
)


# -- marketing clicks ---------------------------------------------------------
def silver_marketing_clicks(bronze: DataFrame, cleaning: Cleaning = STRICT) -> DataFrame:
    """Require a click id; blank users become NULL (row kept); trim sources; lower campaigns.

    By default a malformed non-null click time fails the job.
    """
    return bronze.where(not_blank("click_id")).select(
        "click_id",
        blank_to_null("user_id").alias("user_id"),
        cleaning.source("utm_source").alias("utm_source"),
        normalize_lower("utm_campaign").alias("utm_campaign"),
        cleaning.time("clicked_at").alias("clicked_at"),
    )


# -- events -------------------------------------------------------------------
def parsed_events(
    bronze: DataFrame,
    parse: Callable[[Column], Column] = parse_event_time,
    event_type: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Events with an id and a user, and their time parsed (NULL when unparseable)."""
    etype = F.col("event_type") if event_type is None else event_type(F.col("event_type"))
    kept = bronze.where(not_blank("event_id") & not_blank("user_id"))
    # The time parse is the costliest expression per row; compute it once so
    # the plausibility filter that follows does not re-evaluate it.
    return with_columns_once(
        kept, ["event_id", "user_id"], {"event_type": etype, "event_ts": parse(F.col("event_ts")), "session_id": F.col("session_id")}
    )


def is_plausible(settings: Settings, ts: str = "event_ts") -> Column:
    """Whether a time is after the floor and at or before the run clock (NULL for NULL)."""
    return (F.col(ts) > micros_lit(settings.time_floor_micros)) & (F.col(ts) <= micros_lit(settings.as_of_micros))


def plausible(df: DataFrame, settings: Settings, ts: str = "event_ts") -> DataFrame:
    """Keep times after the floor and at or before the run clock (drops NULL)."""
    return df.where(is_plausible(settings, ts))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """One row per (user_id, event_type, event_ts): the smallest event_id in binary order.

    Written as an aggregate, not a window: Spark combines each key map-side
    before the shuffle, so even one key repeated across a third of all rows
    reaches the reducer as one row per task.  NULL event types form a group.
    """
    kept = events.groupBy("user_id", "event_type", "event_ts").agg(
        F.min(F.struct("event_id", "session_id")).alias("_kept")
    )
    return kept.select(
        F.col("_kept.event_id").alias("event_id"),
        "user_id",
        "event_type",
        "event_ts",
        F.col("_kept.session_id").alias("session_id"),
        F.to_date("event_ts").alias("event_date"),
    )


def silver_events(
    bronze: DataFrame,
    settings: Settings,
    parse: Callable[[Column], Column] = parse_event_time,
    event_type: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Require ids, parse mixed time formats, drop impossible times, keep one event per key."""
    return deduplicate_events(plausible(parsed_events(bronze, parse, event_type), settings))


# -- users and attribution ----------------------------------------------------
def valid_users(bronze_users: DataFrame, cleaning: Cleaning = STRICT) -> DataFrame:
    """User rows with a non-blank id and their signup instant (by default, malformed text fails the job)."""
    kept = bronze_users.where(not_blank("user_id"))
    others = [c for c in kept.columns]
    return with_columns_once(kept, others, {"signup_at": cleaning.time("signup_date")})


def earliest_prior_click(
    users: DataFrame, clicks: DataFrame, policy: JoinPolicy
) -> DataFrame:
    """Per user id, the earliest click at or before the user's latest signup.

    Ties go to the smallest click_id; clicks without a time never qualify.
    Returns (user_id, click_utm_source, has_prior_click).
    """
    latest_signup = (
        users.where(F.col("signup_at").isNotNull())
        .groupBy("user_id")
        .agg(F.max("signup_at").alias("latest_signup_at"))
    )
    candidates = clicks.where(F.col("user_id").isNotNull() & F.col("clicked_at").isNotNull()).select(
        "user_id", "clicked_at", "click_id", "utm_source"
    )
    prior = keyed_join(
        candidates, latest_signup, "user_id", "inner", policy, spread=["click_id", "clicked_at"]
    ).where(F.col("clicked_at") <= F.col("latest_signup_at"))
    return prior.groupBy("user_id").agg(
        F.min(F.struct("clicked_at", "click_id", "utm_source")).alias("_first")
    ).select(
        "user_id",
        F.col("_first.utm_source").alias("click_utm_source"),
        F.lit(1).alias("has_prior_click"),
    )


def attribute_source(
    users: DataFrame, earliest: DataFrame, policy: JoinPolicy, cleaning: Cleaning = STRICT
) -> DataFrame:
    """Add utm_source and utm_source_origin: own source, else earliest prior click, else Unknown."""
    joined = keyed_join(
        users.withColumnRenamed("utm_source", "_own_source"),
        earliest,
        "user_id",
        "left",
        policy,
        spread=["email", "signup_date", "external_id", "lifecycle_stage"],
    )
    own = not_blank("_own_source")
    backfill = F.col("has_prior_click").isNotNull() & F.col("click_utm_source").isNotNull()
    return joined.withColumn(
        "utm_source",
        F.when(own, cleaning.source("_own_source")).when(backfill, F.col("click_utm_source")).otherwise(
            F.lit(cleaning.no_source)
        ),
    ).withColumn(
        "utm_source_origin",
        F.when(own, F.lit("user_table"))
        .when(backfill, F.lit("marketing_click_backfill"))
        .otherwise(F.lit("unknown")),
    )


def silver_users(attributed: DataFrame) -> DataFrame:
    """Normalise email and country, derive signup date and Sunday week; no deduplication."""
    return attributed.select(
        "user_id",
        normalize_lower("email").alias("email"),
        F.col("signup_at").cast("timestamp").alias("signup_at"),
        F.to_date("signup_at").alias("signup_date"),
        week_start(F.to_date("signup_at")).alias("signup_week"),
        "utm_source",
        "utm_source_origin",
        "lifecycle_stage",
        normalize_country("raw_country").alias("country"),
        "external_id",
    )


# -- subscriptions ------------------------------------------------------------
def typed_subscriptions(bronze: DataFrame) -> DataFrame:
    """Subscriptions with an id, plan/currency normalised and amount/dates typed."""
    return bronze.where(not_blank("subscription_id")).select(
        "subscription_id",
        "user_id",
        normalize_lower("plan").alias("plan"),
        strict_amount("amount", "amount").alias("amount"),
        normalize_upper("currency").alias("currency"),
        strict_date("start_date", "start_date").alias("start_date"),
        us_date_or_null("end_date").alias("end_date"),
        "invoice_id",
    )


def silver_subscriptions(bronze: DataFrame, users: DataFrame, policy: JoinPolicy) -> DataFrame:
    """One row per (subscription, matching user row), or one row when no user matches.

    ``is_anomalous`` is 1 when the start date is before the matched signup date.
    """
    subs = typed_subscriptions(bronze)
    signups = users.select("user_id", F.col("signup_date").alias("_signup_date"))
    joined = keyed_join(
        subs, signups, "user_id", "left", policy, spread=["subscription_id", "start_date", "invoice_id"]
    )
    return joined.select(
        "subscription_id",
        "user_id",
        "plan",
        "amount",
        "currency",
        "start_date",
        "end_date",
        "invoice_id",
        F.when(F.col("start_date") < F.col("_signup_date"), F.lit(1))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("is_anomalous"),
    )


# -- feature flags ------------------------------------------------------------
def silver_feature_flags(bronze: DataFrame, settings: Settings, cleaning: Cleaning = STRICT) -> DataFrame:
    """Require a user, unify the QuickStart aliases, type the time; repeats kept."""
    return bronze.where(not_blank("user_id")).select(
        "user_id",
        canonical_flag("flag_name", settings.quickstart_aliases, settings.quickstart_flag).alias(
            "flag_name"
        ),
        cleaning.time("exposed_at").alias("exposed_at"),
    )


def silver_quickstart_exposure(flags: DataFrame, settings: Settings) -> DataFrame:
    """First QuickStart exposure per exposed user (NULL when all their times are NULL)."""
    return (
        flags.where(F.col("flag_name") == F.lit(settings.quickstart_flag))
        .groupBy("user_id")
        .agg(F.min("exposed_at").alias("first_exposed_at"))
    )


# -- campaign touches ---------------------------------------------------------
def touched_column(campaign: str) -> str:
    return f"touched_{campaign}"


def silver_campaign_touches(clicks: DataFrame, settings: Settings) -> DataFrame:
    """First touch (earliest click, NULL time first, ties by click_id) and any-touch flags.

    One aggregate per linked user replaces a window plus self-join: the first
    touch is the minimum of (clicked_at, click_id, ...) structs, whose ordering
    puts a NULL time first.
    """
    linked = clicks.where(F.col("user_id").isNotNull())
    flags = [
        F.max(F.when(F.col("utm_campaign") == F.lit(c), 1).otherwise(0))
        .cast("long")
        .alias(touched_column(c))
        for c in settings.campaigns
    ]
    agg = linked.groupBy("user_id").agg(
        F.min(F.struct("clicked_at", "click_id", "utm_campaign", "utm_source")).alias("_first"),
        *flags,
        F.count_distinct("utm_campaign").cast("long").alias("campaigns_touched_count"),
    )
    return agg.select(
        "user_id",
        F.col("_first.utm_campaign").alias("first_utm_campaign"),
        F.col("_first.utm_source").alias("first_utm_source"),
        F.col("_first.clicked_at").alias("first_click_at"),
        *[touched_column(c) for c in settings.campaigns],
        "campaigns_touched_count",
    )
