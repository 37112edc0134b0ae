"""How far known data defects move the funnel rates of the exposure groups.

Every funnel metric belongs to a user id, so each id is reduced to one row with
its metrics under each scenario and the number of gold rows it stands for.  The
rates are then weighted means, and no scenario builds gold again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.labels import ratio
from cohortlake.functions.text import normalize_lower
from cohortlake.functions.times import parse_event_time_lenient
from cohortlake.lake import Lake
from cohortlake.operators.joins import keyed_join
from cohortlake.plans import gold, silver
from cohortlake.plans.reports import RATE_METRICS

BEHAVIOUR = ("activated", "retained_7d", "started_trial")


def people(lake: Lake) -> DataFrame:
    """One row per user id: gold rows, attribution origin, exposure group and default metrics."""
    rows = lake.users_with_profile.select(
        "utm_source_origin", *gold.exposure_columns(lake.settings), *gold.metric_columns()
    )
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.min("utm_source_origin").alias("origin"),
        *[F.max(c).alias(c) for c in ("exposure_group", *BEHAVIOUR, "paid")],
    )


def behaviour_under(lake: Lake, events: DataFrame, name: str) -> DataFrame:
    """Per user id, the event metrics that another cleaning of events gives, as the struct ``name``."""
    metrics = gold.event_metrics(events, lake.silver_users, lake.settings, lake.policy("raw_users"))
    return metrics.select("user_id", *gold.behaviour_columns()).select("user_id", F.struct(*BEHAVIOUR).alias(name))


def scenario(name: str, weight: Column, behaviour: str | None = None, paid: str = "paid") -> Column:
    """One scenario's metrics of a user id; ``weight`` is the number of rows it counts for."""
    values = [
        F.coalesce(F.col(f"{behaviour}.{c}"), F.lit(0).cast("long")) if behaviour else F.col(c) for c in BEHAVIOUR
    ]
    return F.struct(
        F.lit(name).alias("scenario"),
        weight.cast("long").alias("weight"),
        *[value.alias(c) for c, value in zip(BEHAVIOUR, values)],
        F.col(paid).alias("paid"),
        F.when(values[-1] == 1, F.col(paid)).alias("trial_to_paid"),
    )


def funnel_bias(lake: Lake) -> DataFrame:
    """Default and changed rate per scenario, exposure group and funnel metric."""
    labels = silver.silver_events(lake.bronze_events, lake.settings, event_type=normalize_lower)
    us_dates = silver.silver_events(lake.bronze_events, lake.settings, parse=parse_event_time_lenient)
    clean = gold.paid_metrics(lake.silver_subscriptions, only_clean=True)
    users = people(lake)
    for side, source in (
        (behaviour_under(lake, labels, "by_label"), "raw_users"),
        (behaviour_under(lake, us_dates, "by_date"), "raw_users"),
        (clean.select("user_id", F.col("has_subscription").alias("clean")), "raw_subscriptions"),
    ):
        users = keyed_join(users, side, "user_id", "left", lake.policy(source), spread=["user_id"])
    users = users.withColumn("clean_paid", F.coalesce("clean", F.lit(0).cast("long")))
    rows = F.col("gold_rows")
    funnels = users.select("exposure_group", F.inline(F.array(
        scenario("default", rows),
        scenario("anomalous_subscriptions", rows, paid="clean_paid"),
        scenario("event_labels", rows, "by_label"),
        scenario("us_dates", rows, "by_date"),
        scenario("unknown_source", F.when(F.col("origin") == "unknown", 0).otherwise(rows)),
        scenario("repeated_users", F.lit(1)),
    ))).groupBy("scenario", "exposure_group").agg(
        F.sum("weight").alias("users"),
        *[
            ratio(F.sum(F.col(c) * F.col("weight")), F.sum(F.when(F.col(c).isNotNull(), F.col("weight")))).alias(name)
            for name, c in RATE_METRICS
        ],
    )
    rates = funnels.select("scenario", "exposure_group", "users", F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(name).alias("rate")) for name, _ in RATE_METRICS
    ])))
    # Six rows per window: one for each scenario.
    same = Window.partitionBy("exposure_group", "metric")
    default = F.col("scenario") == "default"
    return rates.select(
        "scenario", "exposure_group", "metric",
        F.max(F.when(default, F.col("users"))).over(same).alias("default_users"),
        F.col("users").alias("scenario_users"),
        F.max(F.when(default, F.col("rate"))).over(same).alias("default_rate"),
        F.col("rate").alias("scenario_rate"),
    ).where(~default).withColumn("change", F.col("scenario_rate") - F.col("default_rate"))
