"""Event-activity reports: daily and rolling actives, cohorts, retention curves, sessions.

Per-user work is reduced before any per-user window: events first collapse to
distinct (user, day) or (user, week) pairs by partial aggregation, so a heavy
automated account contributes one row per active day, not one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.config import Settings
from cohortlake.functions.labels import percent, ratio
from cohortlake.functions.times import MICROS_PER_DAY, micros_lit, plus_hours, week_start, whole_seconds
from cohortlake.operators.joins import JoinPolicy, keyed_join
from cohortlake.operators.sampling import sample_per_group
from cohortlake.plans.quality import earliest_signups, user_ids
from cohortlake.plans.silver import EVENT_COLUMNS


def daily_active_users(events: DataFrame, users: DataFrame, policy: JoinPolicy) -> DataFrame:
    per_user_day = events.groupBy("event_date", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    known = user_ids(users).withColumn("_known", F.lit(1))
    marked = keyed_join(per_user_day, known, "user_id", "left", policy, spread=["event_date"])
    return marked.groupBy("event_date").agg(
        F.sum("_n").cast("long").alias("events"),
        F.count(F.lit(1)).alias("active_users"),
        F.count("_known").alias("known_active_users"),
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """DAU, WAU (7 days) and MAU (28 days) for every calendar day of the log.

    Each (user, active day) covers the days up to its next active day or the
    window length, whichever comes first, so the coverage intervals of one user
    never overlap.  Counting +1 at each interval start and -1 at its end and
    summing over the calendar gives exact distinct counts.  The per-user window
    sees one row per active day; the final running sum sees one row per
    calendar day.
    """
    days = events.select("user_id", "event_date").distinct().withColumn(
        "_next", F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    )
    spans = {"dau": 1, "wau": 7, "mau": 28}
    starts = F.struct(F.col("event_date").alias("d"), *[F.lit(1).alias(n) for n in spans], F.lit(1).alias("active"))
    ends = [
        F.struct(
            F.least("_next", F.date_add("event_date", length)).alias("d"),
            *[F.lit(-1 if n == name else 0).alias(n) for n in spans], F.lit(0).alias("active"),
        )
        for name, length in spans.items()
    ]
    changes = days.select(F.inline(F.array(starts, *ends))).groupBy("d").agg(*[F.sum(n).alias(n) for n in (*spans, "active")])
    # At most one row per calendar day of the log: a single ordered partition is small.
    by_day = Window.orderBy("d")
    last = F.max(F.when(F.col("active") > 0, F.col("d"))).over(Window.partitionBy())
    levels = changes.select(
        "d", F.lead("d").over(by_day).alias("_next"), last.alias("_last"),
        *[F.sum(n).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias(n) for n in spans],
    )
    # A day without changes has the numbers of the day before it.
    return levels.where("d <= _last").select(
        F.explode(F.sequence("d", F.least(F.date_sub("_next", 1), "_last"))).alias("activity_date"), *spans
    )


def daily_events_by_type(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def pre_signup_share_by_type(events: DataFrame, users: DataFrame, policy: JoinPolicy, hot=None) -> DataFrame:
    known = keyed_join(
        events.select("user_id", "event_type", "event_ts"),
        earliest_signups(users),
        "user_id",
        "inner",
        policy,
        spread=["event_ts", "event_type"],
        hot=hot,
    )
    agg = known.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_ts") < F.col("earliest_signup_at")).alias("pre_signup_events"),
    )
    return agg.withColumn("pre_signup_pct", percent(F.col("pre_signup_events"), F.col("events")))


def top_users_by_events(events: DataFrame, k: int = 100) -> DataFrame:
    """The k ids with most events (ties by id); a per-partition top-k before one small merge."""
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    top = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("user_id").asc()))
    return top.select(
        rank.cast("long").alias("user_rank"), "user_id", "events", "first_event_ts", "last_event_ts"
    )


def signup_anchors(users: DataFrame) -> DataFrame:
    """Distinct user ids with a signup time, each at its earliest signup."""
    return earliest_signups(users).withColumnRenamed("earliest_signup_at", "signup_at")


def _periodic_retention(
    events: DataFrame,
    users: DataFrame,
    settings: Settings,
    policy: JoinPolicy,
    period_micros: int,
    periods: int,
    hot=None,
) -> tuple[DataFrame, DataFrame]:
    """Eligible (user, n) rows and active (user, n) rows for periods n = 0..periods-1."""
    anchors = signup_anchors(users)
    as_of = micros_lit(settings.as_of_micros)
    elapsed = F.unix_micros(as_of) - F.unix_micros("signup_at")
    last_eligible = F.least(
        F.lit(periods - 1), F.floor(elapsed / F.lit(period_micros)).cast("long") - 1
    )
    eligible = anchors.withColumn("_last", last_eligible).where(F.col("_last") >= 0).select(
        "user_id", "signup_at", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_last"))).alias("n")
    )
    joined = keyed_join(
        events.select("user_id", "event_ts", "event_type"),
        anchors,
        "user_id",
        "inner",
        policy,
        spread=["event_ts", "event_type"],
        hot=hot,
    )
    delta = F.unix_micros("event_ts") - F.unix_micros("signup_at")
    active = (
        joined.where((delta >= 0) & (delta < F.lit(periods * period_micros)))
        .select("user_id", F.floor(delta / F.lit(period_micros)).cast("long").alias("n"))
        .distinct()
        .withColumn("_active", F.lit(1))
    )
    return anchors, eligible.join(active, ["user_id", "n"], "left")


def cohort_retention_matrix(
    events: DataFrame, users: DataFrame, settings: Settings, policy: JoinPolicy, weeks: int = 13, hot=None
) -> DataFrame:
    anchors, rows = _periodic_retention(events, users, settings, policy, 7 * MICROS_PER_DAY, weeks, hot)
    cohort = week_start(F.to_date("signup_at"))
    sizes = anchors.groupBy(cohort.alias("cohort_week")).agg(F.count(F.lit(1)).alias("cohort_users"))
    matrix = rows.groupBy(cohort.alias("cohort_week"), F.col("n").alias("week_number")).agg(
        F.count(F.lit(1)).alias("eligible_users"), F.count("_active").alias("active_users")
    )
    return matrix.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_number",
        "cohort_users",
        "eligible_users",
        "active_users",
        percent(F.col("active_users"), F.col("eligible_users")).alias("retention_pct"),
    )


def retention_curve_by_day(
    events: DataFrame, users: DataFrame, settings: Settings, policy: JoinPolicy, days: int = 29, hot=None
) -> DataFrame:
    _, rows = _periodic_retention(events, users, settings, policy, MICROS_PER_DAY, days, hot)
    agg = rows.groupBy(F.col("n").alias("day_number")).agg(
        F.count(F.lit(1)).alias("eligible_users"), F.count("_active").alias("active_users")
    )
    return agg.withColumn("active_share", ratio(F.col("active_users"), F.col("eligible_users")))


def retention_curve_by_exposure_group(
    events: DataFrame, users: DataFrame, exposures: DataFrame, settings: Settings, policy: JoinPolicy, days: int = 29
) -> DataFrame:
    """The daily retention curve of each exposure group; exposure at any time counts."""
    _, rows = _periodic_retention(events, users, settings, policy, MICROS_PER_DAY, days)
    groups = exposures.groupBy("user_id").agg(F.min("exposure_group").alias("exposure_group"))
    agg = rows.join(groups, "user_id").groupBy("exposure_group", F.col("n").alias("day_number")).agg(
        F.count(F.lit(1)).alias("eligible_users"), F.count("_active").alias("active_users")
    )
    return agg.withColumn("active_share", ratio(F.col("active_users"), F.col("eligible_users")))


def session_summary(events: DataFrame) -> DataFrame:
    agg = events.where(F.col("session_id").isNotNull()).groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return agg.withColumn("duration_seconds", whole_seconds("last_event_ts", "first_event_ts"))


def approx_daily_distinct_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily distinct users from HyperLogLog++ sketches (relative std. error ``rsd``)."""
    return events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
    )


def event_sample_by_type(events: DataFrame, per_type: int = 1000, seed: int = 0) -> DataFrame:
    return sample_per_group(
        events, "event_type", per_type, seed, ["event_id", "user_id", "event_ts", "session_id"]
    ).select(*EVENT_COLUMNS)


def events_pre_signup_flagged(
    events: DataFrame, users: DataFrame, policy: JoinPolicy, drop_pre_signup: bool = False, hot=None
) -> DataFrame:
    joined = keyed_join(
        events, earliest_signups(users), "user_id", "left", policy, spread=["event_ts", "event_type"], hot=hot
    )
    flagged = joined.select(
        *EVENT_COLUMNS, (F.col("event_ts") < F.col("earliest_signup_at")).alias("is_pre_signup")
    )
    if drop_pre_signup:
        flagged = flagged.where(~F.coalesce(F.col("is_pre_signup"), F.lit(False)))
    return flagged


def activation_milestone_comparison(
    events: DataFrame, users: DataFrame, payments: DataFrame, settings: Settings, policy: JoinPolicy
) -> DataFrame:
    """Per event type, how many users reached it in their first week, and how many of them and the others paid later.

    Users count once their first week is over by the run clock, unless they had paid by its end.
    ``events`` may hold repeats.
    """
    week = 168
    signups = users.where("signup_at is not null").groupBy("user_id").agg(F.min("signup_at").alias("signup_at"))
    counted = keyed_join(signups, payments, "user_id", "inner", policy, spread=["user_id"]).withColumn(
        "week_end", plus_hours("signup_at", week)
    ).where(
        (F.col("week_end") <= micros_lit(settings.as_of_micros))
        & ((F.col("paid") == 0) | (F.col("paid_at") > F.to_date("week_end")))
    ).select("user_id", "signup_at", "week_end", "paid")
    reached = keyed_join(
        events.where("event_type is not null").select("user_id", "event_type", "event_ts"),
        counted, "user_id", "inner", policy, spread=["event_ts", "event_type"],
    ).where("event_ts >= signup_at and event_ts < week_end").groupBy("event_type", "user_id").agg(F.max("paid").alias("paid"))
    # The rows without an event type are all counted users.
    sums = reached.select("event_type", "paid").unionByName(
        counted.select(F.lit(None).cast("string").alias("event_type"), "paid")
    ).groupBy("event_type").agg(F.count(F.lit(1)).alias("users"), F.sum("paid").alias("payers"))
    # One row per event type, so one partition is enough.
    everyone = Window.partitionBy()
    others, other_payers = (
        F.max(F.when(F.col("event_type").isNull(), F.col(c))).over(everyone) - F.col(c) for c in ("users", "payers")
    )
    return sums.select(
        "event_type",
        F.col("users").alias("users_reached"),
        others.alias("users_not_reached"),
        ratio(F.col("payers"), F.col("users")).alias("paid_rate_reached"),
        ratio(other_payers, others).alias("paid_rate_not_reached"),
    ).where("event_type is not null")
