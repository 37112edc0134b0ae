"""Funnel and cohort reports over gold user metrics.

Rates are means over gold rows; repeated user ids weigh more, and recent
signups are not censored, so 7-day retention is understated for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.labels import ratio
from cohortlake.functions.text import trim_ws
from cohortlake.operators.joins import JoinPolicy, keyed_join

RATE_METRICS = (
    ("activation_rate", "activated"),
    ("retention_rate", "retained_7d"),
    ("trial_rate", "started_trial"),
    ("paid_rate", "paid"),
    ("trial_to_paid_rate", "trial_to_paid"),
)


def funnel_by(gold: DataFrame, dims: list[str]) -> DataFrame:
    """Users and funnel rates per group; trial-to-paid averages only rows with a trial."""
    return gold.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("users"),
        *[F.avg(F.col(src).cast("double")).alias(name) for name, src in RATE_METRICS],
    )


def origin_per_user(users: DataFrame) -> DataFrame:
    """One attribution origin per user id (the smallest when its rows disagree)."""
    return users.groupBy("user_id").agg(F.min("utm_source_origin").alias("utm_source_origin"))


def funnel_by_attribution_origin(gold: DataFrame, users: DataFrame, policy: JoinPolicy) -> DataFrame:
    joined = keyed_join(
        gold, origin_per_user(users), "user_id", "left", policy, spread=["signup_at", "acquisition_channel"]
    )
    return funnel_by(joined, ["utm_source_origin"])


def lift_vs_control(funnel: DataFrame) -> DataFrame:
    """Each non-control group's rates minus control's, one row per (group, metric).

    The control side holds one row per metric (five), so it is broadcast and
    joined on the metric name.
    """
    names = [name for name, _ in RATE_METRICS]
    stacked = funnel.select(
        "exposure_group",
        "users",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("rate")) for n in names])
        ).alias("m"),
    ).select("exposure_group", "users", "m.metric", "m.rate")
    control = stacked.where(F.col("exposure_group") == "control").select(
        "metric", F.col("rate").alias("control_rate"), F.col("users").alias("control_users")
    )
    groups = stacked.where(F.col("exposure_group") != "control")
    joined = groups.join(F.broadcast(control), "metric", "inner")
    return joined.select(
        "exposure_group",
        "metric",
        F.col("rate").alias("group_rate"),
        "control_rate",
        (F.col("rate") - F.col("control_rate")).alias("lift"),
        F.col("users").alias("group_users"),
        "control_users",
    )


def activation_rate_by_channel(gold: DataFrame) -> DataFrame:
    agg = gold.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("users"), F.sum("activated").cast("long").alias("activated_users")
    )
    return agg.withColumn("activation_rate", ratio(F.col("activated_users"), F.col("users")))


def weekly_signup_cohorts(gold: DataFrame) -> DataFrame:
    agg = gold.groupBy("signup_week").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("activated").cast("long").alias("activated_users"),
        F.sum("retained_7d").cast("long").alias("retained_users"),
        F.sum("started_trial").cast("long").alias("trial_users"),
        F.sum("paid").cast("long").alias("paid_users"),
    )
    return agg.withColumn("paid_rate", ratio(F.col("paid_users"), F.col("users")))


def nearest_rank_percentiles(df: DataFrame, group: str, value: str, percentiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest v with at least p of the values <= v.

    Values are first counted per (group, value) by partial aggregation; the
    running count then walks one row per distinct value of the group, so the
    work after the shuffle is bounded by distinct values, not by rows.
    """
    freq = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy(value)
    running = freq.withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy(group))
    )
    return running.groupBy(group).agg(
        *[
            F.min(F.when(F.col("_cum") >= F.ceil(F.col("_total") * F.lit(p)), F.col(value))).alias(name)
            for name, p in percentiles.items()
        ]
    )


def time_to_activation_percentiles(gold: DataFrame) -> DataFrame:
    """Exact nearest-rank p50/p90 and mean hours to activation per exposure group."""
    activated = gold.where(F.col("activated") == 1)
    counts = activated.groupBy("exposure_group").agg(
        F.count(F.lit(1)).alias("activated_rows"),
        F.avg(F.col("hours_to_activation").cast("double")).alias("mean_hours"),
    )
    ranks = nearest_rank_percentiles(
        activated, "exposure_group", "hours_to_activation", {"p50_hours": 0.5, "p90_hours": 0.9}
    )
    return counts.join(ranks, "exposure_group", "left").select(
        "exposure_group",
        "activated_rows",
        F.col("p50_hours").cast("long").alias("p50_hours"),
        F.col("p90_hours").cast("long").alias("p90_hours"),
        "mean_hours",
    )


def approx_activation_hours_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90 (rank error about 1/accuracy) from mergeable sketches."""
    activated = gold.where(F.col("activated") == 1)
    agg = activated.groupBy("exposure_group").agg(
        F.count(F.lit(1)).alias("activated_rows"),
        F.percentile_approx("hours_to_activation", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "exposure_group",
        "activated_rows",
        F.col("_q")[0].cast("long").alias("p50_hours"),
        F.col("_q")[1].cast("long").alias("p90_hours"),
    )


def exposure_group_balance(gold: DataFrame) -> DataFrame:
    """Mix of acquisition channels within each exposure group.

    Exposure was not randomised, so before comparing funnels across groups a
    reader needs to see how differently the groups were acquired.  One row per
    (exposure_group, acquisition_channel): its gold rows, the group's rows,
    and the channel's share of the group in percent.
    """
    from cohortlake.functions.labels import percent

    cells = gold.groupBy("exposure_group", "acquisition_channel").agg(F.count(F.lit(1)).alias("users"))
    # One row per (group, channel) cell: the per-group window is small.
    group_total = F.sum("users").over(Window.partitionBy("exposure_group"))
    return cells.select(
        "exposure_group",
        "acquisition_channel",
        "users",
        group_total.alias("group_users"),
        percent(F.col("users"), group_total).alias("share_pct"),
    )


def quickstart_exposure_timing(gold: DataFrame) -> DataFrame:
    """When users first saw QuickStart relative to signup, per acquisition channel.

    Pre-signup exposures are valid exposures, so their share matters when
    reading QuickStart's effect on activation.  One row per channel with any
    exposed row: exposed rows with a known time, how many were exposed before
    signup, and the nearest-rank median and p90 of whole hours from signup to
    first exposure (negative before signup).
    """
    from cohortlake.functions.times import whole_hours

    exposed = gold.where(
        (F.col("quickstart_exposed") == 1) & F.col("quickstart_exposed_at").isNotNull() & F.col("signup_at").isNotNull()
    ).withColumn("hours_to_exposure", whole_hours("quickstart_exposed_at", "signup_at"))
    counts = exposed.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("exposed_users"),
        F.count_if(F.col("quickstart_exposed_at") < F.col("signup_at")).alias("exposed_before_signup"),
    )
    ranks = nearest_rank_percentiles(
        exposed, "acquisition_channel", "hours_to_exposure", {"p50_hours": 0.5, "p90_hours": 0.9}
    )
    return counts.join(ranks, "acquisition_channel", "left").select(
        "acquisition_channel",
        "exposed_users",
        "exposed_before_signup",
        F.col("p50_hours").cast("long").alias("p50_hours"),
        F.col("p90_hours").cast("long").alias("p90_hours"),
    )


def trial_to_paid_lag(gold: DataFrame) -> DataFrame:
    """Days from trial start to first subscription start, per exposure group.

    For rows that started a trial and paid: whole calendar days from the trial
    date (UTC) to the first subscription's start date, negative when payment
    came first.  One row per exposure group with such rows: their count, the
    nearest-rank median and p90, and the mean.
    """
    paying = gold.where((F.col("started_trial") == 1) & F.col("paid_at").isNotNull()).withColumn(
        "lag_days", F.datediff("paid_at", F.to_date("trial_started_at")).cast("long")
    )
    counts = paying.groupBy("exposure_group").agg(
        F.count(F.lit(1)).alias("trial_payers"), F.avg(F.col("lag_days").cast("double")).alias("mean_days")
    )
    ranks = nearest_rank_percentiles(paying, "exposure_group", "lag_days", {"p50_days": 0.5, "p90_days": 0.9})
    return counts.join(ranks, "exposure_group", "left").select(
        "exposure_group",
        "trial_payers",
        F.col("p50_days").cast("long").alias("p50_days"),
        F.col("p90_days").cast("long").alias("p90_days"),
        "mean_days",
    )


def trial_campaign_window_funnel(
    gold: DataFrame, clicks: DataFrame, users: DataFrame, settings, policy: JoinPolicy
) -> DataFrame:
    """Funnel rates of trial-campaign clickers by when they first clicked it.

    Trial-campaign exposure counts any click, before or after signup.  This
    splits the exposed users: ``pre_signup`` when their earliest campaign
    click is at or before their earliest signup, ``post_signup`` when it is
    later, ``unknown_time`` when either time is missing.  Rates are over the
    gold rows of those users.
    """
    campaign = clicks.where(
        F.col("user_id").isNotNull() & (F.col("utm_campaign") == F.lit(settings.trial_campaign))
    ).groupBy("user_id").agg(F.min("clicked_at").alias("_first_click"))
    signups = (
        users.where(F.col("signup_at").isNotNull()).groupBy("user_id").agg(F.min("signup_at").alias("_signup"))
    )
    timing = campaign.join(signups, "user_id", "left").select(
        "user_id",
        F.when(F.col("_first_click").isNull() | F.col("_signup").isNull(), F.lit("unknown_time"))
        .when(F.col("_first_click") <= F.col("_signup"), F.lit("pre_signup"))
        .otherwise(F.lit("post_signup"))
        .alias("click_timing"),
    )
    joined = keyed_join(gold, timing, "user_id", "inner", policy, spread=["signup_at", "acquisition_channel"])
    return funnel_by(joined, ["click_timing"])


def weekly_signups_by_channel(users: DataFrame) -> DataFrame:
    """Signups per (week, channel); users without a signup time form a NULL week."""
    counts = users.groupBy("signup_week", F.col("utm_source").alias("acquisition_channel")).agg(
        F.count(F.lit(1)).alias("signups")
    )
    return counts.withColumn(
        "week_share", ratio(F.col("signups"), F.sum("signups").over(Window.partitionBy("signup_week")))
    )


def channel_adjusted_lift(gold: DataFrame) -> DataFrame:
    """Each exposed group's rates against control, channel by channel, weighted by the group's channel mix.

    Exposure was not randomised; this removes the part of a difference that comes
    from the channels.  Only channels with rows of both sides count.
    """
    metrics = [source for _, source in RATE_METRICS]
    cells = gold.groupBy("exposure_group", F.lower(trim_ws("acquisition_channel")).alias("channel")).agg(
        *[f(F.col(m).cast("double")).alias(f"{m}_{name}") for m in metrics for f, name in ((F.count, "n"), (F.avg, "rate"))]
    )
    stacked = cells.select("exposure_group", "channel", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}_n").alias("n"), F.col(f"{m}_rate").alias("rate")) for m in metrics
    ])).alias("cell")).select("exposure_group", "channel", "cell.*").where("n > 0")
    control = stacked.where("exposure_group = 'control'").select(
        F.col("channel").alias("_channel"), F.col("metric").alias("_metric"), F.col("n").alias("k"), F.col("rate").alias("c")
    )
    both = stacked.where("exposure_group != 'control'").join(
        control, F.col("channel").eqNullSafe(F.col("_channel")) & (F.col("metric") == F.col("_metric")), "left"
    )
    matched = F.col("k").isNotNull()
    m, g, k, c = F.col("n"), F.col("rate"), F.col("k"), F.col("c")
    sums = both.groupBy("exposure_group", "metric").agg(
        F.sum(F.when(matched, m)).alias("group_users"),
        F.coalesce(F.sum(F.when(~matched, m)), F.lit(0)).alias("unmatched_users"),
        F.sum(F.when(matched, m * g)).alias("_g"),
        F.sum(F.when(matched, m * c)).alias("_c"),
        F.sum(F.when(matched, m * m * (g * (1 - g) / m + c * (1 - c) / k))).alias("_variance"),
    ).where("group_users is not null")
    group_rate, control_rate = F.col("_g") / F.col("group_users"), F.col("_c") / F.col("group_users")
    return sums.select(
        "exposure_group", "metric", "group_users", "unmatched_users", group_rate.alias("group_rate"),
        control_rate.alias("adjusted_control_rate"), F.round(group_rate - control_rate, 10).alias("adjusted_lift"),
        (F.sqrt("_variance") / F.col("group_users")).alias("std_error"),
    )
