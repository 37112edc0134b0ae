"""Plan shape: every report stays in the JVM and never pairs rows without a key."""

from __future__ import annotations

import pytest

from cohortlake import Lake, jobs
from cohortlake.config import Settings

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")
SKIP = {"paid_conversion_propensity", "full_refresh", "documented_refresh", "silver_refresh", "duplicate_account_clusters"}
JOB_NAMES = sorted(
    n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n)) and n not in SKIP
    and getattr(getattr(jobs, n), "__module__", "") == "cohortlake.jobs"
)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_plan_has_no_python_or_cartesian_nodes(spark, small_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, small_dir))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


@pytest.mark.parametrize("job", [jobs.rolling_active_users, jobs.inactivity_sessions])
def test_activity_reports_scan_events_once(spark, small_dir, job):
    assert physical_plan(job(spark, small_dir)).count("raw_events.parquet") == 1


def test_gold_scans_events_once_when_users_broadcast(spark, small_dir):
    # The job returns its table as written, so the plan that builds it is the lake's.
    plan = physical_plan(Lake.from_folder(spark, small_dir).gold_user_metrics)
    assert plan.count("raw_events.parquet") == 1
    for node in FORBIDDEN:
        assert node not in plan


def test_salted_gold_plan_has_no_cartesian_product(spark, small_dir):
    lake = Lake.from_folder(spark, small_dir, Settings(broadcast_max_rows=0, skew_split_rows=10))
    plan = physical_plan(lake.gold_user_metrics)
    for node in FORBIDDEN:
        assert node not in plan
    assert "_salt" in plan
