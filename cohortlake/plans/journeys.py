"""Orders of steps: frequent paths before funnel anomalies, and what each marketing channel adds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.operators.joins import JoinPolicy, keyed_join
from cohortlake.session import checkpoint_dir

ARROW = " > "


def paths_before_anomalies(gold: DataFrame, events: DataFrame, policy: JoinPolicy, min_share: float = 0.01) -> DataFrame:
    """Paths that at least ``min_share`` of the users with each funnel anomaly took before it.

    A path is a list of different event types at increasing times, other events may lie between.
    Frequent paths are found by length: only those grow by another step, since a path can't be
    more frequent than its beginning.  ``events`` need not be deduplicated.
    """
    checkpoint_dir(gold.sparkSession)
    anomalous = gold.where(F.col("funnel_anomaly").isNotNull() & F.col("signup_at").isNotNull()).groupBy(
        "user_id", "funnel_anomaly"
    ).agg(
        F.min("signup_at").alias("signup_at"),
        F.min(F.when(F.col("funnel_anomaly") == "paid_without_activation", F.col("paid_at").cast("timestamp")).otherwise(
            F.col("trial_started_at")
        )).alias("ends_at"),
    ).where("ends_at is not null").checkpoint()
    totals = anomalous.groupBy("funnel_anomaly").agg(F.count("*").alias("anomaly_users"))
    typed = events.where(F.col("event_type").isNotNull()).select("user_id", "event_type", "event_ts")
    steps = keyed_join(typed, anomalous, "user_id", "inner", policy, spread=["event_ts", "event_type"]).where(
        "event_ts >= signup_at and event_ts < ends_at"
    ).groupBy("funnel_anomaly", "user_id", F.col("event_type").alias("step")).agg(F.min("event_ts").alias("at")).checkpoint()

    def frequent(taken: DataFrame) -> DataFrame:
        counts = taken.groupBy("funnel_anomaly", "path").agg(F.count("*").alias("path_users"))
        share = F.col("path_users") / F.col("anomaly_users")
        return counts.join(F.broadcast(totals), "funnel_anomaly").withColumn("path_share", share).where(F.col("path_share") >= min_share)

    # Every user takes a path at most once, as each type has one time.
    taken, found = steps.select("funnel_anomaly", "user_id", F.col("step").alias("path"), F.col("at").alias("last")), None
    while True:
        some = frequent(taken).checkpoint()
        found = some if found is None else found.unionByName(some)
        going_on = taken.join(some.select("funnel_anomaly", "path"), ["funnel_anomaly", "path"], "left_semi")
        taken = going_on.join(steps, ["funnel_anomaly", "user_id"]).where("at > last").select(
            "funnel_anomaly", "user_id", F.concat_ws(ARROW, "path", "step").alias("path"), F.col("at").alias("last")
        ).checkpoint()
        if taken.isEmpty():
            return found.select("funnel_anomaly", "path", "path_users", "anomaly_users", "path_share")


START, PAID, NOT_PAID = "start", "paid", "not paid"


def removal_effects(moves: pd.DataFrame) -> pd.DataFrame:
    """Share of payments lost without each channel, from the counted moves between all states.

    With T the chances of moves between channels, (I - T)^-1 holds the expected visits.  Payments lost
    without a channel are those of journeys that ever reach it.
    """
    inner = sorted({*moves["to_state"], *moves["from_state"]} - {(0, PAID), (0, NOT_PAID), (0, START)})
    place = {state: i for i, state in enumerate([(0, START), *inner])}
    chances, paid = np.zeros((len(place), len(place))), np.zeros(len(place))
    for one, two, n in zip(moves["from_state"], moves["to_state"], moves["n"]):
        if two in place:
            chances[place[one], place[two]] = n
        elif two == (0, PAID):
            paid[place[one]] = n
    left = moves.groupby("from_state")["n"].sum()
    out_of = np.array([left[state] for state in place])
    visits = np.linalg.inv(np.eye(len(place)) - chances / out_of[:, None])
    reached = visits @ (paid / out_of)
    if not reached[0]:
        return pd.DataFrame(columns=["channel", "removal_effect"])
    effects = [visits[0, i] / visits[i, i] * reached[i] / reached[0] for i in range(1, len(place))]
    return pd.DataFrame({"channel": [name for _, name in inner], "removal_effect": np.round(effects, 8)})


def channel_removal_effect(clicks: DataFrame, payments: DataFrame, policy: JoinPolicy) -> DataFrame:
    """For each marketing channel, how many journeys lead through it and what share of payments it takes part in.

    A journey is the order of a user's clicks by channel, for payers up to the day of the first payment.
    The moves of all journeys are counted between channels; only these counts, one row for each
    pair of channels, are worked out together.
    """
    channel = F.lower(F.coalesce("utm_source", F.lit("")))
    timed = clicks.where(F.col("user_id").isNotNull() & F.col("clicked_at").isNotNull()).select(
        "user_id", "clicked_at", F.when(channel == "", F.lit("unknown")).otherwise(channel).alias("channel")
    ).distinct()
    known = keyed_join(timed, payments.select("user_id", "paid", "paid_at"), "user_id", "inner", policy, spread=["clicked_at", "channel"])
    counted = known.where((F.col("paid") == 0) | (F.to_date("clicked_at") <= F.col("paid_at")))
    order = Window.partitionBy("user_id").orderBy("clicked_at", "channel")
    changes = counted.withColumn("before", F.lag("channel").over(order)).where("before is null or before != channel").select(
        "user_id", "channel", "paid", "before", F.lead("channel").over(order).alias("after")
    )
    outer = {name: F.struct(F.lit(0).alias("inner"), F.lit(name).alias("name")) for name in (START, PAID, NOT_PAID)}
    own = F.struct(F.lit(1).alias("inner"), F.col("channel").alias("name"))
    arrivals = changes.select(
        F.when(F.col("before").isNull(), outer[START]).otherwise(F.struct(F.lit(1).alias("inner"), F.col("before").alias("name"))).alias("a"),
        own.alias("b"),
    )
    ends = changes.where("after is null").select(own.alias("a"), F.when(F.col("paid") == 1, outer[PAID]).otherwise(outer[NOT_PAID]).alias("b"))
    moves = arrivals.unionByName(ends).groupBy("a", "b").agg(F.count("*").alias("n"))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        states = {c: list(zip(rows[f"{c}_inner"], rows[f"{c}_name"])) for c in "ab"}
        return removal_effects(pd.DataFrame({"from_state": states["a"], "to_state": states["b"], "n": rows["n"]}))

    flat = moves.select(*[F.col(f"{c}.{f}").alias(f"{c}_{f}") for c in "ab" for f in ("inner", "name")], "n")
    effects = flat.groupBy().applyInPandas(solve, "channel string, removal_effect double")
    journeys = changes.select("user_id", "channel", "paid").distinct().groupBy("channel").agg(
        F.count("*").alias("journeys"), F.sum("paid").cast("long").alias("paid_journeys")
    )
    return journeys.join(effects, "channel").select("channel", "journeys", "paid_journeys", "removal_effect")
