"""Fair comparisons of the exposure groups: censoring, uncertainty and different traits.

All three work on gold user metrics.  Gold is first reduced to counts (per day, per
pattern of outcomes, per combination of traits), so the rest of the work doesn't grow
with the number of users.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.config import Settings
from cohortlake.functions.text import normalize_lower
from cohortlake.functions.times import micros_lit
from cohortlake.operators.joins import JoinPolicy, keyed_join
from cohortlake.plans.reports import RATE_METRICS

METRICS = [source for _, source in RATE_METRICS]
CONTROL = "control"
EXPOSED_GROUPS = ("quickstart_only", "trial_campaign_only", "quickstart_and_trial")


# -- conversion over time -----------------------------------------------------
def conversion_curves(gold: DataFrame, settings: Settings) -> DataFrame:
    """Kaplan-Meier curves of activation, trial start and payment per exposure group and day since signup.

    A user counts as at risk on a day only if that day had ended by the run clock and the
    outcome hadn't come before, so recent signups count as long as they were observed.  Repeated
    user ids count once, from their earliest signup.  Days without an outcome have no row.
    """
    users = gold.where(F.col("signup_at").isNotNull()).groupBy("user_id", "exposure_group").agg(
        F.to_date(F.min("signup_at")).alias("signup"),
        F.to_date(F.min("activated_at")).alias("activated"),
        F.to_date(F.min("trial_started_at")).alias("started_trial"),
        F.min("paid_at").alias("paid"),
        F.max("paid").alias("has_paid"),
    )
    outcomes = [
        F.struct(F.lit(name).alias("outcome"), F.col(name).alias("on"), unknown.alias("unknown"))
        for name, unknown in (
            ("activated", F.lit(False)), ("started_trial", F.lit(False)),
            ("paid", (F.col("has_paid") == 1) & F.col("paid").isNull()),
        )
    ]
    last_whole_day = F.datediff(F.to_date(micros_lit(settings.as_of_micros)), "signup") - 1
    came = F.datediff("on", "signup")
    watched = users.select("exposure_group", "signup", F.explode(F.array(*outcomes)).alias("o")).select(
        "exposure_group", "signup", "o.*"
    ).where("not unknown").select(
        "exposure_group", "outcome", F.least(last_whole_day, came).alias("day_number"),
        (came <= last_whole_day).alias("converted"),
    ).where("day_number >= 0")
    days = watched.groupBy("exposure_group", "outcome", "day_number").agg(
        F.count("*").alias("leaving"), F.count_if("converted").alias("converted_users")
    )
    curve = Window.partitionBy("exposure_group", "outcome")
    at_risk = days.withColumn("at_risk_users", F.sum("leaving").over(curve.orderBy(F.desc("day_number")))).where("converted_users > 0")
    staying = 1 - F.col("converted_users") / F.col("at_risk_users")
    return at_risk.select(
        "exposure_group", "outcome", F.col("day_number").cast("long"), "at_risk_users", "converted_users",
        (1 - F.product(staying).over(curve.orderBy("day_number"))).alias("cumulative_share"),
    )


# -- intervals for lifts ------------------------------------------------------
def lift_confidence_intervals(gold: DataFrame, seed: int = 7, resamples: int = 2500) -> DataFrame:
    """Each group's lift over control with its 95 % interval from a Poisson bootstrap over users.

    In a resample every user counts a Poisson(1) number of times.  Users with the same
    outcomes are alike, and together they count a Poisson(n) number of times; so one pass over
    gold counts the users of each pattern, and the draws are made for patterns.  They depend on
    the seed and the pattern alone, not on the order of the rows.
    """
    sums = [F.sum(m).cast("long").alias(m) for m in METRICS]
    per_user = gold.groupBy("user_id", "exposure_group").agg(F.count("*").alias("n"), F.count("trial_to_paid").alias("trials"), *sums)
    values = ["n", "trials", *METRICS]
    patterns = per_user.groupBy("exposure_group", *values).agg(F.count("*").alias("users"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                name = [seed, *(row["exposure_group"] or "").encode(), *((row[v] or 0) for v in values)]
                counts = np.random.default_rng(name).poisson(row["users"], resamples)
                # The draw of number 0 is the table itself.
                counts = np.concatenate([[row["users"]], counts])
                columns = {v: pa.array(counts * (row[v] or 0)) for v in values}
                group = pa.array([row["exposure_group"]] * len(counts), pa.string())
                yield pa.RecordBatch.from_pydict({"exposure_group": group, "resample": pa.array(np.arange(len(counts))), **columns})

    drawn = patterns.mapInArrow(draw, "exposure_group string, resample long, " + ", ".join(f"{v} long" for v in values))
    totals = drawn.groupBy("exposure_group", "resample").agg(*[F.sum(v).alias(v) for v in values])
    rates = totals.select("exposure_group", "resample", "n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.try_divide(F.col(m), F.col("trials" if m == "trial_to_paid" else "n")).alias("rate"))
        for name, m in RATE_METRICS
    ])).alias("m")).select("exposure_group", "resample", "n", "m.*")
    control = rates.where(F.col("exposure_group") == CONTROL).select(
        "resample", "metric", F.col("rate").alias("control_rate"), F.col("n").alias("control_n")
    )
    lifts = rates.where(F.col("exposure_group") != CONTROL).join(control, ["resample", "metric"]).withColumn(
        "lift", F.col("rate") - F.col("control_rate")
    )
    real = F.col("resample") == 0
    ends = F.percentile(F.when(~real, F.col("lift")), F.array(F.lit(0.025), F.lit(0.975)))
    found = lifts.groupBy("exposure_group", "metric").agg(
        F.max(F.when(real, F.col("n"))).alias("group_users"), F.max(F.when(real, F.col("control_n"))).alias("control_users"),
        F.max(F.when(real, F.col("lift"))).alias("lift"), ends.alias("ends"),
    )
    known = F.col("lift").isNotNull()
    return found.select(
        "exposure_group", "metric", "group_users", "control_users", "lift",
        F.when(known, F.col("ends")[0]).alias("lower"), F.when(known, F.col("ends")[1]).alias("upper"),
    )


# -- balanced control group ---------------------------------------------------
RESULT = ["exposure_group", "metric", "matched_users", "unmatched_users", "group_rate", "balanced_control_rate"]
TRAITS = ("channel", "country", "week", "active_before")


def balancing_weights(target: np.ndarray, available: np.ndarray, codes: np.ndarray, tolerance: float = 1e-10) -> np.ndarray | None:
    """Weight of the control rows of each cell that has any, a product of one factor per trait value, or None if none fit.

    ``codes`` has the trait values of every cell, numbered from 0 in each column.  The factors are
    adjusted trait by trait until all margins agree.  Where they only approach them as some
    factor goes to zero, there are no positive ones.
    """
    own = np.flatnonzero(available)
    weights, rows = np.ones(len(own)), available[own]
    margins = [(column[own], np.bincount(column, target)) for column in codes.T]
    for _ in range(20_000):
        worst = 0.0
        for column, wanted in margins:
            factor = wanted / np.bincount(column, weights * rows, minlength=len(wanted))
            worst = max(worst, float(np.abs(factor - 1).max()))
            weights *= factor[column]
        if worst < tolerance:
            return weights
        if weights.min() < 1e-100 * weights.max():
            return None
    return None


def balanced_rates(cells: pd.DataFrame) -> pd.DataFrame:
    """Rates of one exposure group and of its balanced control group, from counts per combination of traits."""
    group, kept = cells["compared"].iloc[0], cells
    if not (cells["of_group"] > 0).any():
        return pd.DataFrame(columns=RESULT)
    while True:
        there = kept["of_group"] > 0
        good = pd.Series(True, index=kept.index)
        for trait in TRAITS:
            shared = set(kept.loc[there, trait]) & set(kept.loc[~there, trait])
            good &= kept[trait].isin(shared)
        if good.all():
            break
        kept = kept[good]
    mine, control = kept[kept["of_group"] > 0], kept[kept["of_group"] == 0]
    weights = None
    if len(kept):
        codes = np.stack([pd.factorize(kept[t])[0] for t in TRAITS], axis=1)
        is_group = kept["of_group"].to_numpy() > 0
        n = kept["n"].to_numpy(float)
        weights = balancing_weights(np.where(is_group, n, 0), np.where(is_group, 0, n), codes)
    out = []
    for metric in METRICS:
        known, total = mine[f"{metric}_n"].sum(), mine[f"{metric}_sum"].sum()
        rate = None
        if weights is not None and (weights * control[f"{metric}_n"]).sum() > 0:
            rate = (weights * control[f"{metric}_sum"]).sum() / (weights * control[f"{metric}_n"]).sum()
        matched = int(mine["n"].sum())
        everyone = int(cells.loc[cells["of_group"] > 0, "n"].sum())
        out.append((group, metric, matched, everyone - matched, total / known if known else None, rate))
    return pd.DataFrame(out, columns=RESULT)


def balanced_control_comparison(gold: DataFrame, events: DataFrame, policy: JoinPolicy) -> DataFrame:
    """Funnel rates of each exposure group beside a control group weighted to match its traits.

    Traits are the acquisition channel, country, signup week, and whether the user had an event before
    signing up.  Rows with a trait value that the other side lacks are left out.  The weights
    are found on one row per combination of traits.
    """
    first = events.groupBy("user_id").agg(F.min("event_ts").alias("first_event"))
    rows = keyed_join(
        gold.where(F.col("signup_at").isNotNull()), first, "user_id", "left", policy, spread=["signup_at", "acquisition_channel"]
    )
    cells = rows.groupBy(
        "exposure_group", F.coalesce(normalize_lower("acquisition_channel"), F.lit("")).alias("channel"),
        # A prefix, since an empty country is not an unknown one.
        F.coalesce(F.concat(F.lit("="), "country"), F.lit("")).alias("country"),
        F.unix_seconds("signup_week").alias("week"), F.coalesce(F.col("first_event") < F.col("signup_at"), F.lit(False)).alias("active_before"),
    ).agg(F.count("*").alias("n"), *[f(m).cast("double").alias(f"{m}_{k}") for m in METRICS for f, k in ((F.count, "n"), (F.sum, "sum"))])
    cells = cells.fillna(0.0)
    is_control = F.col("exposure_group") == CONTROL
    # Control is compared with each of the other groups.
    others = F.array(*[F.lit(g) for g in EXPOSED_GROUPS])
    control = cells.where(is_control).withColumn("compared", F.explode(others)).withColumn("of_group", F.lit(0))
    mine = cells.where(~is_control).withColumn("compared", F.col("exposure_group")).withColumn("of_group", F.lit(1))
    return mine.unionByName(control).groupBy("compared").applyInPandas(
        balanced_rates,
        "exposure_group string, metric string, matched_users long, unmatched_users long, group_rate double, balanced_control_rate double",
    )
