"""Gold per person: the accounts of one person, which can fall into different exposure groups, as one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.config import Settings
from cohortlake.functions.labels import exposure_group
from cohortlake.operators.joins import JoinPolicy, keyed_join
from cohortlake.plans import gold


def by_person(facts: DataFrame, clusters: DataFrame, policy: JoinPolicy, spread: list[str]) -> DataFrame:
    """``facts`` with the person in place of each account."""
    named = clusters.select("user_id", "cluster_id")
    return keyed_join(facts, named, "user_id", "left", policy, spread=spread).withColumn(
        "user_id", F.coalesce("cluster_id", "user_id")
    ).drop("cluster_id")


def person_metrics(
    exposures: DataFrame, events: DataFrame, subscriptions: DataFrame, clusters: DataFrame, settings: Settings, policy: JoinPolicy
) -> DataFrame:
    """One row per person: a cluster of linked accounts, or an account on its own.

    A person signs up with the first account and is exposed if any account is.  Events and
    subscriptions of all accounts count as the person's, under the rules of gold user metrics.
    """
    accounts = exposures.groupBy("user_id").agg(
        F.min("signup_at").alias("signup_at"), F.max("quickstart_exposed").alias("quickstart_exposed"),
        F.max("trial_campaign_exposed").alias("trial_campaign_exposed"), F.min("exposure_group").alias("exposure_group"),
    ).withColumn("account", F.col("user_id"))
    persons = by_person(accounts, clusters, policy, ["account"]).groupBy("user_id").agg(
        F.count("*").alias("accounts"), F.count_distinct("exposure_group").alias("account_groups"),
        F.min("signup_at").alias("signup_at"), F.max("quickstart_exposed").alias("quickstart_exposed"),
        F.max("trial_campaign_exposed").alias("trial_campaign_exposed"),
    )
    own_events = by_person(events.select("user_id", "event_type", "event_ts"), clusters, policy, ["event_ts", "event_type"])
    behaviour = gold.event_metrics(own_events, persons, settings, policy)
    paid = gold.paid_metrics(by_person(
        subscriptions.select("user_id", "start_date", "is_anomalous", "subscription_id"), clusters, policy, ["subscription_id"]
    ))
    joined = persons.join(behaviour, "user_id", "left").join(paid, "user_id", "left")
    return joined.select(
        F.col("user_id").alias("person_id"), "accounts", "account_groups", "signup_at", "quickstart_exposed",
        "trial_campaign_exposed", exposure_group("quickstart_exposed", "trial_campaign_exposed").alias("exposure_group"),
        *gold.metric_columns(),
    ).withColumn("trial_to_paid", F.when(F.col("started_trial") == 1, F.col("paid"))).drop(
        "event_depth_48h", "has_anomalous_subscription"
    )
