"""Campaign and feature-flag reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.operators.joins import JoinPolicy, keyed_join
from cohortlake.plans.quality import earliest_signups


def paid_user_ids(per_user_metrics: DataFrame) -> DataFrame:
    return per_user_metrics.where(F.col("paid") == 1).select("user_id", F.lit(1).alias("_paid"))


def campaign_first_vs_any_touch(
    clicks: DataFrame, touches: DataFrame, per_user_metrics: DataFrame, policy: JoinPolicy
) -> DataFrame:
    """Per campaign: first-touch users vs any-touch users, and how many of each paid."""
    paid = paid_user_ids(per_user_metrics)
    any_touch = (
        clicks.where(F.col("user_id").isNotNull() & F.col("utm_campaign").isNotNull())
        .select("utm_campaign", "user_id")
        .distinct()
    )
    any_paid = keyed_join(any_touch, paid, "user_id", "left", policy, spread=["utm_campaign"])
    first = touches.where(F.col("first_utm_campaign").isNotNull()).select(
        F.col("first_utm_campaign").alias("utm_campaign"), "user_id"
    )
    first_paid = keyed_join(first, paid, "user_id", "left", policy, spread=["utm_campaign"])
    rows = any_paid.select(
        "utm_campaign",
        F.lit(0).alias("_first"), F.lit(1).alias("_any"),
        F.lit(0).alias("_first_paid"), F.coalesce("_paid", F.lit(0)).alias("_any_paid"),
    ).unionByName(
        first_paid.select(
            "utm_campaign",
            F.lit(1).alias("_first"), F.lit(0).alias("_any"),
            F.coalesce("_paid", F.lit(0)).alias("_first_paid"), F.lit(0).alias("_any_paid"),
        )
    )
    return rows.groupBy("utm_campaign").agg(
        F.sum("_first").cast("long").alias("first_touch_users"),
        F.sum("_any").cast("long").alias("any_touch_users"),
        F.sum("_first_paid").cast("long").alias("paid_first_touch_users"),
        F.sum("_any_paid").cast("long").alias("paid_any_touch_users"),
    ).where(F.col("any_touch_users") > 0)


def campaign_touch_overlap(clicks: DataFrame) -> DataFrame:
    """Users who clicked both campaigns, for each unordered pair.

    Users are first grouped by their exact set of campaigns, so pairs are
    expanded once per distinct set (weighted by its user count), never once
    per user.
    """
    sets = (
        clicks.where(F.col("user_id").isNotNull() & F.col("utm_campaign").isNotNull())
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("utm_campaign")).alias("cs"))
    )
    weighted = sets.where(F.size("cs") >= 2).groupBy("cs").agg(F.count(F.lit(1)).alias("users"))
    pairs = weighted.select(
        "users",
        F.explode(
            F.expr(
                "flatten(transform(sequence(0, size(cs) - 2), i -> "
                "transform(slice(cs, i + 2, size(cs) - i - 1), b -> named_struct('a', cs[i], 'b', b))))"
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.a").alias("campaign_a"), F.col("p.b").alias("campaign_b")).agg(
        F.sum("users").cast("long").alias("users")
    )


def linear_campaign_credit(clicks: DataFrame, per_user_metrics: DataFrame, policy: JoinPolicy) -> DataFrame:
    """Split each paying user's credit equally over campaigns clicked on or before the first payment date."""
    paying = per_user_metrics.where(F.col("paid_at").isNotNull()).select("user_id", "paid_at")
    candidates = clicks.where(
        F.col("user_id").isNotNull() & F.col("utm_campaign").isNotNull() & F.col("clicked_at").isNotNull()
    ).select("user_id", "utm_campaign", "clicked_at")
    joined = keyed_join(candidates, paying, "user_id", "inner", policy, spread=["utm_campaign", "clicked_at"])
    qualifying = joined.where(F.to_date("clicked_at") <= F.col("paid_at")).select("user_id", "utm_campaign").distinct()
    # After the distinct a user has at most one row per campaign, so the per-user window is small.
    k = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    shares = qualifying.withColumn("_share", F.lit(1.0) / k)
    return shares.groupBy("utm_campaign").agg(
        F.count(F.lit(1)).alias("credited_users"), F.sum("_share").alias("credit")
    )


def flag_exposure_summary(flags: DataFrame, users: DataFrame, policy: JoinPolicy) -> DataFrame:
    """Per canonical flag: exposures, distinct users, users first exposed before signup."""
    totals = flags.groupBy("flag_name").agg(
        F.count(F.lit(1)).alias("exposures"), F.count_distinct("user_id").alias("users")
    )
    exposed = flags.where(F.col("exposed_at").isNotNull()).groupBy("flag_name", "user_id").agg(
        F.min("exposed_at").alias("_first")
    )
    early = keyed_join(exposed, earliest_signups(users), "user_id", "inner", policy, spread=["flag_name"]).where(
        F.col("_first") < F.col("earliest_signup_at")
    )
    early_counts = early.groupBy("flag_name").agg(F.count(F.lit(1)).alias("users_exposed_before_signup"))
    # Union then group: NULL flag names form their own group on both sides.
    union = totals.select("flag_name", "exposures", "users", F.lit(None).cast("long").alias("users_exposed_before_signup")).unionByName(
        early_counts.select("flag_name", F.lit(None).cast("long").alias("exposures"), F.lit(None).cast("long").alias("users"), "users_exposed_before_signup")
    )
    return union.groupBy("flag_name").agg(
        F.max("exposures").alias("exposures"),
        F.max("users").alias("users"),
        F.coalesce(F.max("users_exposed_before_signup"), F.lit(0)).cast("long").alias("users_exposed_before_signup"),
    )
