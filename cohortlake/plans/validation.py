"""Gold validations: integrity and metric checks that report a status, never stop a run.

All status-bearing checks read one global aggregate of gold (``gold_stats``),
so running them together scans gold once.  A NULL condition takes the
non-passing branch, which decides the result on an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.labels import percent

PASS, FAIL = "PASS", "FAIL"
FUNNEL_CHECK = "CHECK — Users may skip steps (non-linear funnel)"
TIMING_FAIL = "FAIL (Negative activation times detected)"


def gold_stats(gold: DataFrame, silver_users: DataFrame) -> DataFrame:
    """One row with every statistic the checks need, from one pass over each table."""
    rows = gold.select(F.lit(1).alias("_gold"), "*").unionByName(
        silver_users.select(F.lit(0).alias("_gold"), "user_id"), allowMissingColumns=True
    )
    g = F.col("_gold") == 1

    def on_gold(c):
        return F.when(g, F.col(c))

    return rows.agg(
        F.count_if(~g).alias("silver_users"),
        F.count_if(g).alias("gold_users"),
        F.min(on_gold("activated")).alias("min_activated"),
        F.max(on_gold("activated")).alias("max_activated"),
        F.min(on_gold("retained_7d")).alias("min_retained"),
        F.max(on_gold("retained_7d")).alias("max_retained"),
        F.min(on_gold("paid")).alias("min_paid"),
        F.max(on_gold("paid")).alias("max_paid"),
        F.sum(F.when(g & F.col("user_id").isNull(), 1).when(g, 0)).cast("long").alias("null_user_id"),
        F.sum(F.when(g & F.col("activated").isNull(), 1).when(g, 0)).cast("long").alias("null_activated"),
        F.sum(F.when(g & F.col("retained_7d").isNull(), 1).when(g, 0)).cast("long").alias("null_retained"),
        F.sum(F.when(g & F.col("paid").isNull(), 1).when(g, 0)).cast("long").alias("null_paid"),
        F.sum(on_gold("activated")).cast("long").alias("sum_activated"),
        F.sum(on_gold("started_trial")).cast("long").alias("sum_trials"),
        F.sum(on_gold("paid")).cast("long").alias("sum_paid"),
        F.count_distinct(on_gold("quickstart_exposed")).alias("qs_distinct"),
        F.min(on_gold("quickstart_exposed")).alias("qs_min"),
        F.max(on_gold("quickstart_exposed")).alias("qs_max"),
        F.count_distinct(on_gold("user_id")).alias("distinct_users"),
        F.min(on_gold("hours_to_activation")).alias("min_hours"),
        F.max(on_gold("hours_to_activation")).alias("max_hours"),
        F.min(on_gold("event_depth_48h")).alias("min_depth"),
        F.max(on_gold("event_depth_48h")).alias("max_depth"),
    )


def status(cond, passing: str = PASS, failing: str = FAIL):
    """``passing`` when the condition holds; a false or NULL condition gives ``failing``."""
    return F.when(cond, F.lit(passing)).otherwise(F.lit(failing))


def _long(name: str, alias: str | None = None):
    return F.col(name).cast("long").alias(alias or name)


def _row_count():
    c = F.col
    return "Row Count Check", [_long("silver_users"), _long("gold_users")], status(c("silver_users") == c("gold_users"))


def _metric_range():
    c = F.col
    names = ("min_activated", "max_activated", "min_retained", "max_retained", "min_paid", "max_paid")
    ok = (
        (c("min_activated") >= 0) & (c("max_activated") <= 1)
        & (c("min_retained") >= 0) & (c("max_retained") <= 1)
        & (c("min_paid") >= 0) & (c("max_paid") <= 1)
    )
    return "Metric Range Check", [_long(n) for n in names], status(ok)


def _not_null():
    names = ("null_user_id", "null_activated", "null_retained", "null_paid")
    none_null = F.lit(True)
    for n in names:
        none_null = none_null & (F.coalesce(F.col(n), F.lit(0)) == 0)
    return "NULL Check - Key Columns", [_long(n) for n in names], status(none_null)


def _funnel_monotonic():
    c = F.col
    ok = (c("sum_activated") <= c("gold_users")) & (c("sum_trials") <= c("sum_activated")) & (c("sum_paid") <= c("sum_trials"))
    cols = [_long("gold_users", "total_signups"), _long("sum_activated", "activated"), _long("sum_trials", "trials"),
            _long("sum_paid", "paid")]
    return "Funnel Monotonicity Check", cols, status(ok, PASS, FUNNEL_CHECK)


def _binary_exposure():
    c = F.col
    ok = (c("qs_distinct") <= 2) & (c("qs_min") >= 0) & (c("qs_max") <= 1)
    cols = [_long("qs_distinct", "distinct_values"), _long("qs_min", "min_value"), _long("qs_max", "max_value")]
    return "QuickStart Binary Check", cols, status(ok)


def _unique_users():
    c = F.col
    cols = [_long("gold_users", "total_rows"), _long("distinct_users")]
    return "Duplicate User Check", cols, status(c("gold_users") == c("distinct_users"))


def _activation_timing():
    ok = (F.col("min_hours") >= 0) | F.col("min_hours").isNull()
    return "Activation Timing Check", [_long("min_hours"), _long("max_hours")], status(ok, PASS, TIMING_FAIL)


def _event_depth():
    return "Event Depth Check", [_long("min_depth"), _long("max_depth")], status(F.col("min_depth") >= 0)


def _report(spec, stats: DataFrame) -> DataFrame:
    name, cols, verdict = spec()
    return stats.select(F.lit(name).alias("test_name"), *cols, verdict.alias("status"))


def check_row_count(stats: DataFrame) -> DataFrame:
    return _report(_row_count, stats)


def check_metric_range(stats: DataFrame) -> DataFrame:
    return _report(_metric_range, stats)


def check_not_null(stats: DataFrame) -> DataFrame:
    return _report(_not_null, stats)


def check_funnel_monotonic(stats: DataFrame) -> DataFrame:
    return _report(_funnel_monotonic, stats)


def check_binary_exposure(stats: DataFrame) -> DataFrame:
    return _report(_binary_exposure, stats)


def check_unique_users(stats: DataFrame) -> DataFrame:
    return _report(_unique_users, stats)


def check_activation_timing(stats: DataFrame) -> DataFrame:
    return _report(_activation_timing, stats)


def check_event_depth(stats: DataFrame) -> DataFrame:
    return _report(_event_depth, stats)


STATUS_CHECKS = (
    _row_count,
    _metric_range,
    _not_null,
    _funnel_monotonic,
    _binary_exposure,
    _unique_users,
    _activation_timing,
    _event_depth,
)


def validation_suite(stats: DataFrame) -> DataFrame:
    """The eight status-bearing checks as (test_name, status) rows.

    All eight rows come out of the one aggregate row through a generator, so
    gold is aggregated once however many checks run.
    """
    rows = []
    for spec in STATUS_CHECKS:
        name, _, verdict = spec()
        rows.append(F.struct(F.lit(name).alias("test_name"), verdict.alias("status")))
    return stats.select(F.inline(F.array(*rows)))


def check_funnel_anomalies(gold: DataFrame) -> DataFrame:
    """Gold rows per funnel anomaly label (NULL included) with their share, largest first."""
    counts = gold.groupBy("funnel_anomaly").agg(F.count(F.lit(1)).alias("user_count"))
    # The window spans at most one row per label (three), so one partition is fine.
    total = F.sum("user_count").over(Window.partitionBy())
    return counts.select(
        F.lit("Funnel Anomaly Check").alias("test_name"),
        "funnel_anomaly",
        "user_count",
        percent(F.col("user_count"), total).alias("pct_of_users"),
    ).orderBy(F.col("user_count").desc())
