"""Reports whose values follow from others or from a few made-up rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortlake import jobs
from cohortlake.operators.components import connected_components
from cohortlake.operators.sampling import sample_per_group
from cohortlake.plans import reports


def test_group_curves_add_up_to_the_whole(spark, small_dir):
    groups = jobs.retention_curve_by_exposure_group(spark, small_dir).groupBy("day_number").agg(
        F.sum("eligible_users"), F.sum("active_users")
    )
    whole = jobs.retention_curve_by_day(spark, small_dir).select("day_number", "eligible_users", "active_users")
    assert sorted(map(tuple, groups.collect())) == sorted(map(tuple, whole.collect()))


def test_weekly_shares_add_up(spark, small_dir):
    rows = jobs.weekly_signups_by_channel(spark, small_dir).collect()
    weeks = {r.signup_week for r in rows}
    assert all(math.isclose(sum(r.week_share for r in rows if r.signup_week == w), 1) for w in weeks)
    assert sum(r.signups for r in rows) == jobs.silver_users(spark, small_dir).count()


def test_adjusted_lift_of_a_small_table(spark):
    columns = "exposure_group string, acquisition_channel string, activated long, retained_7d long, started_trial long, paid long, trial_to_paid long"
    rows = [("quickstart_only", c, a, 0, 0, 0, None) for c, a in [("Google", 1), (" google", 1), ("google", 0), ("ads", 1), ("x", 1)]]
    rows += [("control", c, a, 0, 0, 0, None) for c, a in [("google", 1), ("google", 0), ("ads", 0)]]
    found = {r.metric: r for r in reports.channel_adjusted_lift(spark.createDataFrame(rows, columns)).collect()}
    row = found["activated"]
    assert (row.group_users, row.unmatched_users) == (4, 1)
    assert math.isclose(row.group_rate, 3 / 4) and math.isclose(row.adjusted_control_rate, 3 / 4 * 1 / 2)
    assert math.isclose(row.adjusted_lift, 0.375)
    assert math.isclose(row.std_error, math.sqrt((3 / 4) ** 2 * (2 / 9 / 3 + 1 / 4 / 2)))
    assert set(found) == {"activated", "retained_7d", "started_trial", "paid"}


def test_reports_on_payments_and_exposures_do_not_read_events(spark, small_dir):
    for job in (jobs.user_exposures, jobs.user_paid_conversion, jobs.linear_campaign_credit):
        assert not any("raw_events" in f for f in job(spark, small_dir).inputFiles())
    assert not any("raw_subscriptions" in f for f in jobs.user_activation(spark, small_dir).inputFiles())


def test_long_chains_are_one_component(spark):
    links = [(f"e{i // 2:03d}" if i % 2 else f"c{i:03d}", f"e{(i + 1) // 2:03d}" if i % 2 == 0 else f"c{i + 1:03d}") for i in range(300)]
    found = connected_components(spark.createDataFrame(links, "src string, dst string")).collect()
    assert len({r.component for r in found}) == 1 and len(found) == len({x for link in links for x in link})


def test_samples_larger_than_a_slice(spark):
    rows = spark.range(9000).select((F.col("id") % 3).alias("kind"), F.col("id").alias("value"))
    found = sample_per_group(rows, "kind", 2500, 1, ["value"])
    assert {tuple(r) for r in found.groupBy("kind").count().collect()} == {(0, 2500), (1, 2500), (2, 2500)}
    assert found.distinct().count() == 7500
