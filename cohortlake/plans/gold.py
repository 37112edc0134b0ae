"""Gold: one row of lifecycle metrics per user record.

Plan shape, chosen for scale:

1. ``event_metrics`` joins events once to the users' distinct (user_id,
   signup_at) pairs and computes activation, trial, retention and 48-hour depth
   as conditional aggregates in one pass (the events table is scanned once).
2. ``user_profile`` unions the four per-user sides (events, subscriptions,
   QuickStart, campaign touches) and aggregates them by user_id: one shuffle
   instead of a chain of four joins.
3. The user rows join that profile once, and the final projection derives the
   labels and lags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.config import Settings
from cohortlake.functions.labels import exposure_group, funnel_anomaly
from cohortlake.functions.times import MICROS_PER_HOUR, whole_days, whole_hours
from cohortlake.operators.joins import JoinPolicy, keyed_join
from cohortlake.plans.silver import touched_column

EXPOSURE_COLUMNS_HEAD = ("user_id", "signup_at", "signup_date", "signup_week", "country")


def user_signups(users: DataFrame) -> DataFrame:
    """Distinct (user_id, signup_at) pairs with how many user rows carry each."""
    return (
        users.where(F.col("signup_at").isNotNull())
        .groupBy("user_id", "signup_at")
        .agg(F.count(F.lit(1)).alias("user_rows"))
    )


def event_metrics(
    events: DataFrame,
    users: DataFrame,
    settings: Settings,
    policy: JoinPolicy,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Per user id with any event at or after signup: activation, trial, retention, depth.

    Each (event, user row) pair with ``signup_at <= event_ts`` counts; depth
    counts pairs, so an id listed twice with the same signup counts its events
    twice.  Only quiz/trial events and events within the retention horizon can
    matter, so other pairs are dropped before the aggregate.
    """
    e = events.select("user_id", "event_type", "event_ts")
    joined = keyed_join(
        e, user_signups(users), "user_id", "inner", policy, spread=["event_ts", "event_type"], hot=hot
    )
    delta = F.unix_micros("event_ts") - F.unix_micros("signup_at")
    horizon = max(settings.retention_until_hours, settings.depth_hours) * MICROS_PER_HOUR
    key_event = F.col("event_type").isin(settings.activation_event, settings.trial_event)
    relevant = joined.where((delta >= 0) & (key_event | (delta <= F.lit(horizon))))
    in_retention = (delta > F.lit(settings.retention_after_hours * MICROS_PER_HOUR)) & (
        delta <= F.lit(settings.retention_until_hours * MICROS_PER_HOUR)
    )
    in_depth = delta <= F.lit(settings.depth_hours * MICROS_PER_HOUR)
    return relevant.groupBy("user_id").agg(
        F.min(F.when(F.col("event_type") == F.lit(settings.activation_event), F.col("event_ts"))).alias(
            "activated_at"
        ),
        F.min(F.when(F.col("event_type") == F.lit(settings.trial_event), F.col("event_ts"))).alias(
            "trial_started_at"
        ),
        F.max(F.when(in_retention, 1).otherwise(0)).cast("long").alias("retained_7d"),
        F.sum(F.when(in_depth, F.col("user_rows")).otherwise(0)).cast("long").alias("event_depth_48h"),
    )


def paid_metrics(subscriptions: DataFrame, only_clean: bool = False) -> DataFrame:
    """Per user id with a subscription: earliest start, any anomaly; all rows count as paid."""
    subs = subscriptions.where(F.col("user_id").isNotNull())
    if only_clean:
        subs = subs.where(F.col("is_anomalous") == 0)
    return subs.groupBy("user_id").agg(
        F.min("start_date").alias("paid_at"),
        F.max("is_anomalous").cast("long").alias("has_anomalous_subscription"),
        F.lit(1).cast("long").alias("has_subscription"),
    )


def user_profile(
    event_side: DataFrame | None, paid_side: DataFrame | None, quickstart: DataFrame, touches: DataFrame,
    settings: Settings,
) -> DataFrame:
    """All per-user facts in one row per user id, from one union and one aggregate.

    Each side has at most one row per user id, so ``max`` over the union simply
    picks that side's value (NULL where the side has no row).  A side that a report
    does not need is left out, and its table is not read.
    """
    touched = [touched_column(c) for c in settings.campaigns]
    sides = [
        quickstart.select(
            "user_id",
            F.col("first_exposed_at").alias("quickstart_exposed_at"),
            F.lit(1).cast("long").alias("has_quickstart"),
        ),
        touches.select(
            "user_id", "first_utm_campaign", *touched, "campaigns_touched_count",
            F.lit(1).cast("long").alias("has_touches"),
        ),
    ]
    if event_side is not None:
        sides.append(event_side.select("user_id", "activated_at", "trial_started_at", "retained_7d", "event_depth_48h"))
    if paid_side is not None:
        sides.append(paid_side.select("user_id", "paid_at", "has_anomalous_subscription", "has_subscription"))
    union = sides[0]
    for side in sides[1:]:
        union = union.unionByName(side, allowMissingColumns=True)
    columns = [c for c in union.columns if c != "user_id"]
    return union.groupBy("user_id").agg(*[F.max(c).alias(c) for c in columns])


def exposure_columns(settings: Settings) -> list:
    """The exposure block of gold, computed on user rows joined to the profile."""
    touched = [touched_column(c) for c in settings.campaigns]
    qs = F.coalesce(F.col("has_quickstart"), F.lit(0)).cast("long")
    trial_campaign = F.coalesce(F.col(touched_column(settings.trial_campaign)), F.lit(0)).cast("long")
    return [
        *EXPOSURE_COLUMNS_HEAD,
        F.col("utm_source").alias("acquisition_channel"),
        qs.alias("quickstart_exposed"),
        F.col("quickstart_exposed_at"),
        F.coalesce(F.col("first_utm_campaign"), F.lit("unknown")).alias("first_utm_campaign"),
        *[F.coalesce(F.col(t), F.lit(0)).cast("long").alias(t) for t in touched],
        F.coalesce(F.col("campaigns_touched_count"), F.lit(0)).cast("long").alias("campaigns_touched_count"),
        trial_campaign.alias("trial_campaign_exposed"),
        exposure_group(qs, trial_campaign).alias("exposure_group"),
    ]


def metric_columns() -> list:
    """Per-user metrics with their defaults (0 for flags, NULL for times)."""
    return [*behaviour_columns(), *payment_columns()]


def behaviour_columns() -> list:
    return [
        F.col("activated_at").isNotNull().cast("long").alias("activated"),
        "activated_at",
        F.coalesce(F.col("retained_7d"), F.lit(0)).cast("long").alias("retained_7d"),
        F.coalesce(F.col("event_depth_48h"), F.lit(0)).cast("long").alias("event_depth_48h"),
        F.col("trial_started_at").isNotNull().cast("long").alias("started_trial"),
        "trial_started_at",
    ]


def payment_columns() -> list:
    return [
        F.coalesce(F.col("has_subscription"), F.lit(0)).cast("long").alias("paid"),
        "paid_at",
        "has_anomalous_subscription",
    ]


def with_profile(users: DataFrame, profile: DataFrame, policy: JoinPolicy) -> DataFrame:
    """User rows (repeats kept) joined to their per-user profile."""
    return keyed_join(
        users, profile, "user_id", "left", policy, spread=["email", "signup_at", "external_id", "lifecycle_stage"]
    )


def user_exposures(joined: DataFrame, settings: Settings) -> DataFrame:
    return joined.select(*exposure_columns(settings))


def gold_user_metrics(joined: DataFrame, settings: Settings) -> DataFrame:
    """The 30 gold columns for each user row joined to its profile."""
    base = joined.select(*exposure_columns(settings), *metric_columns())
    touched = [touched_column(c) for c in settings.campaigns]
    return base.select(
        *EXPOSURE_COLUMNS_HEAD,
        "acquisition_channel",
        "quickstart_exposed",
        "quickstart_exposed_at",
        "first_utm_campaign",
        *touched,
        "campaigns_touched_count",
        "trial_campaign_exposed",
        "exposure_group",
        "activated",
        "activated_at",
        whole_hours("activated_at", "signup_at").alias("hours_to_activation"),
        whole_days("activated_at", "signup_at").alias("days_to_activation"),
        F.when(
            (F.col("quickstart_exposed") == 1) & (F.col("activated") == 1),
            whole_hours("activated_at", "quickstart_exposed_at"),
        ).alias("hours_exposure_to_activation"),
        "retained_7d",
        "event_depth_48h",
        "started_trial",
        "trial_started_at",
        "paid",
        "paid_at",
        "has_anomalous_subscription",
        F.when(F.col("started_trial") == 1, F.col("paid")).cast("long").alias("trial_to_paid"),
        funnel_anomaly("activated", "started_trial", "paid").alias("funnel_anomaly"),
    )


def per_user_side(users: DataFrame, side: DataFrame, columns: list, policy: JoinPolicy) -> DataFrame:
    """One row per distinct user id of the user table with the metrics of one side."""
    ids = users.select("user_id").distinct()
    return keyed_join(ids, side, "user_id", "left", policy, spread=["user_id"]).select("user_id", *columns)


def per_user_metrics(users: DataFrame, profile: DataFrame, policy: JoinPolicy) -> DataFrame:
    """One row per distinct user id of the user table with its metrics filled in."""
    return per_user_side(users, profile, metric_columns(), policy)
