"""Data-quality audits: counts of defects, with no pass threshold.

Pair counts (an event against every user row of its id) are computed on
pre-aggregated sides: facts are first reduced to (user_id, time, copies) and
users to (user_id, signup, rows), so repeated rows never multiply before the
shuffle, and the pair count is a sum of products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.config import Settings
from cohortlake.functions.labels import percent
from cohortlake.functions.text import is_blank, normalize_lower, not_blank
from cohortlake.functions.times import parse_event_time
from cohortlake.operators.columns import with_columns_once
from cohortlake.operators.joins import JoinPolicy, keyed_join
from cohortlake.plans.gold import user_signups
from cohortlake.plans.silver import is_plausible


def event_groups(bronze_events: DataFrame, settings: Settings) -> DataFrame:
    """Raw events counted by what the audits ask about them, in one pass.

    Rows that pass the silver filters are grouped by user, type and time, so each group is a silver event
    and ``copies`` how many raw rows stand for it; all others are counted by ``missing_user``.  Counts
    in a table, unlike counters filled along the way, stay right when a task is repeated.
    """
    parsed = with_columns_once(bronze_events, ["event_id", "user_id", "event_type"], {"event_ts": parse_event_time(F.col("event_ts"))})
    passes = not_blank("event_id") & not_blank("user_id") & F.coalesce(is_plausible(settings), F.lit(False))
    return parsed.select(
        is_blank("user_id").alias("missing_user"), passes.alias("is_silver"),
        *[F.when(passes, F.col(c)).alias(c) for c in ("user_id", "event_type", "event_ts")],
    ).groupBy("missing_user", "is_silver", "user_id", "event_type", "event_ts").agg(F.count("*").alias("copies"))


def user_ids(users: DataFrame) -> DataFrame:
    return users.select("user_id").distinct()


def earliest_signups(users: DataFrame) -> DataFrame:
    """Per user id, the earliest non-null signup instant."""
    return (
        users.where(F.col("signup_at").isNotNull())
        .groupBy("user_id")
        .agg(F.min("signup_at").alias("earliest_signup_at"))
    )


def dq_orphan_events(events: DataFrame, users: DataFrame, policy: JoinPolicy, hot=None) -> DataFrame:
    """Silver events whose user id matches no silver user id exactly."""
    orphans = keyed_join(
        events.select("user_id", "event_ts", "event_type"),
        user_ids(users),
        "user_id",
        "left_anti",
        policy,
        spread=["event_ts", "event_type"],
        hot=hot,
    )
    return orphans.agg(F.count(F.lit(1)).alias("orphan_events"))


def dq_null_user_events(bronze_events: DataFrame) -> DataFrame:
    """Raw events with a NULL or blank user id."""
    return bronze_events.agg(F.count_if(is_blank("user_id")).alias("null_user_events"))


def null_user_events(groups: DataFrame) -> DataFrame:
    """The same count from ``event_groups``."""
    return groups.agg(F.coalesce(F.sum(F.when(F.col("missing_user"), F.col("copies"))), F.lit(0)).alias("null_user_events"))


def dq_events_before_signup(events: DataFrame, users: DataFrame, policy: JoinPolicy, hot=None) -> DataFrame:
    """(event, user row) pairs with the event before that row's signup."""
    joined = keyed_join(
        events.select("user_id", "event_ts", "event_type"),
        user_signups(users),
        "user_id",
        "inner",
        policy,
        spread=["event_ts", "event_type"],
        hot=hot,
    )
    early = F.when(F.col("event_ts") < F.col("signup_at"), F.col("user_rows")).otherwise(0)
    return joined.agg(F.coalesce(F.sum(early), F.lit(0)).cast("long").alias("events_before_signup"))


def dq_duplicate_events(events: DataFrame) -> DataFrame:
    """Surplus rows sharing (user, type, instant); NULL when there are none."""
    groups = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "event_type", "event_ts")
        .count()
        .where(F.col("count") > 1)
    )
    return groups.agg(F.sum(F.col("count") - 1).cast("long").alias("duplicate_event_rows"))


def dq_flags_before_signup(flags: DataFrame, users: DataFrame, policy: JoinPolicy) -> DataFrame:
    """(exposure, user row) pairs with the exposure before that row's signup, any flag."""
    exposures = (
        flags.where(F.col("exposed_at").isNotNull())
        .groupBy("user_id", "exposed_at")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    joined = keyed_join(exposures, user_signups(users), "user_id", "inner", policy, spread=["exposed_at"])
    early = F.when(
        F.col("exposed_at") < F.col("signup_at"), F.col("copies") * F.col("user_rows")
    ).otherwise(0)
    return joined.agg(F.coalesce(F.sum(early), F.lit(0)).cast("long").alias("flag_exposures_before_signup"))


def dq_subscription_anomalies(subscriptions: DataFrame, users: DataFrame, policy: JoinPolicy) -> DataFrame:
    """(subscription row, user row) pairs starting before that row's signup date."""
    subs = (
        subscriptions.where(F.col("start_date").isNotNull())
        .groupBy("user_id", "start_date")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    signup_days = (
        users.where(F.col("signup_date").isNotNull())
        .groupBy("user_id", "signup_date")
        .agg(F.count(F.lit(1)).alias("user_rows"))
    )
    joined = keyed_join(subs, signup_days, "user_id", "inner", policy, spread=["start_date"])
    early = F.when(
        F.col("start_date") < F.col("signup_date"), F.col("copies") * F.col("user_rows")
    ).otherwise(0)
    return joined.agg(F.coalesce(F.sum(early), F.lit(0)).cast("long").alias("subscription_anomalies"))


def dq_unlinked_clicks(clicks: DataFrame) -> DataFrame:
    """Silver clicks with no user (silver turns every blank id into NULL)."""
    return clicks.agg(F.count_if(F.col("user_id").isNull()).alias("unlinked_marketing_clicks"))


def dq_attribution_breakdown(users: DataFrame) -> DataFrame:
    """User rows per attribution origin."""
    return users.groupBy("utm_source_origin").agg(F.count(F.lit(1)).alias("user_count"))


def one_row(named: dict[str, DataFrame]) -> DataFrame:
    """Combine single-value DataFrames into one row (a union and one aggregate, no cross join)."""
    parts = [df.select(F.lit(name).alias("_name"), F.col(name).cast("long").alias("_value")) for name, df in named.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy().agg(
        *[F.max(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in named]
    )


def dq_utm_mismatch(clicks: DataFrame, users: DataFrame, policy: JoinPolicy) -> DataFrame:
    """Share of (linked click, own-source user row) pairs whose sources differ, ignoring case/padding."""
    click_sources = (
        clicks.where(F.col("user_id").isNotNull() & F.col("utm_source").isNotNull())
        .groupBy("user_id", normalize_lower("utm_source").alias("click_source"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    own_sources = (
        users.where(F.col("utm_source_origin") == "user_table")
        .groupBy("user_id", normalize_lower("utm_source").alias("own_source"))
        .agg(F.count(F.lit(1)).alias("user_rows"))
    )
    pairs = keyed_join(click_sources, own_sources, "user_id", "inner", policy, spread=["click_source"])
    weight = F.col("clicks") * F.col("user_rows")
    totals = pairs.agg(
        F.coalesce(F.sum(weight), F.lit(0)).cast("long").alias("linked_clicks"),
        F.coalesce(
            F.sum(F.when(F.col("click_source") != F.col("own_source"), weight).otherwise(0)), F.lit(0)
        ).cast("long").alias("mismatched_clicks"),
    )
    return totals.withColumn("mismatch_pct", percent(F.col("mismatched_clicks"), F.col("linked_clicks")))


def issue_row(issue: str, df: DataFrame, affected, total) -> DataFrame:
    return df.agg(affected.cast("long").alias("affected"), total.cast("long").alias("total")).select(
        F.lit(issue).alias("issue"), "affected", "total"
    )


def dq_issue_rates(
    groups: DataFrame,
    users: DataFrame,
    clicks: DataFrame,
    subscriptions: DataFrame,
    policy: JoinPolicy,
    hot=None,
) -> DataFrame:
    """Rates of the main raw-data defects, one row per issue, with the raw events as ``event_groups``."""
    count = F.count(F.lit(1))
    events = groups.where("is_silver")
    rows_of = F.coalesce(F.sum("copies"), F.lit(0))
    known = keyed_join(
        events.select("user_id", "event_ts", "event_type"),
        earliest_signups(users),
        "user_id",
        "inner",
        policy,
        spread=["event_ts", "event_type"],
        hot=hot,
    )
    rows = [
        issue_row(
            "missing_user_events", groups, F.coalesce(F.sum(F.when(F.col("missing_user"), F.col("copies"))), F.lit(0)), rows_of
        ),
        issue_row("duplicate_events", events, rows_of - count, rows_of),
        issue_row("unknown_source_users", users, F.count_if(F.col("utm_source_origin") == "unknown"), count),
        issue_row("unlinked_clicks", clicks, F.count_if(F.col("user_id").isNull()), count),
        issue_row(
            "pre_signup_events", known, F.count_if(F.col("event_ts") < F.col("earliest_signup_at")), count
        ),
        issue_row("anomalous_subscriptions", subscriptions, F.count_if(F.col("is_anomalous") == 1), count),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("rate_pct", percent(F.col("affected"), F.col("total")))
