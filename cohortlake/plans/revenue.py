"""Subscription and revenue reports (amounts are never converted between currencies)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.joins import JoinPolicy, keyed_join
from cohortlake.plans.gold import paid_metrics
from cohortlake.plans.silver import typed_subscriptions
from cohortlake.sources.raw import RAW_COLUMNS

DECIMAL = "decimal(38,9)"


def booked_subscriptions(bronze_subscriptions: DataFrame) -> DataFrame:
    """Subscriptions with an id, exact repeated rows counted once, typed as in silver; no user join."""
    distinct_rows = bronze_subscriptions.select(*RAW_COLUMNS["raw_subscriptions"]).distinct()
    return typed_subscriptions(distinct_rows)


def revenue_by_plan_currency(booked: DataFrame) -> DataFrame:
    return booked.groupBy("plan", "currency").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.sum("amount").cast(DECIMAL).alias("total_amount"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0)).cast(DECIMAL).alias("refund_amount"),
    )


def channel_per_user(users: DataFrame) -> DataFrame:
    """One acquisition channel per user id (the smallest when its rows disagree)."""
    return users.groupBy("user_id").agg(F.min("utm_source").alias("acquisition_channel"))


def revenue_by_channel(booked: DataFrame, users: DataFrame, policy: JoinPolicy) -> DataFrame:
    joined = keyed_join(
        booked, channel_per_user(users), "user_id", "left", policy, spread=["subscription_id", "start_date"]
    )
    return joined.groupBy("acquisition_channel", "currency").agg(
        F.count_distinct("user_id").alias("paying_users"),
        F.count(F.lit(1)).alias("subscriptions"),
        F.sum("amount").cast(DECIMAL).alias("total_amount"),
    )


def subscriptions_inverted_dates(subscriptions: DataFrame) -> DataFrame:
    inverted = subscriptions.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("end_date") < F.col("start_date"))
    )
    return inverted.select(
        "subscription_id",
        "user_id",
        "plan",
        "start_date",
        "end_date",
        F.datediff("start_date", "end_date").cast("long").alias("days_inverted"),
    )


def paid_conversion_excluding_anomalies(users: DataFrame, subscriptions: DataFrame, policy: JoinPolicy) -> DataFrame:
    clean = paid_metrics(subscriptions, only_clean=True)
    ids = users.select("user_id").distinct()
    joined = keyed_join(ids, clean, "user_id", "left", policy, spread=["user_id"])
    return joined.select(
        "user_id", F.coalesce("has_subscription", F.lit(0)).cast("long").alias("paid"), "paid_at"
    )
