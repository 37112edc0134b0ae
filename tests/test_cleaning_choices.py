"""Tolerant cleaning, and what each cleaning choice does to the funnels."""

from __future__ import annotations

from cohortlake import Lake, jobs
from cohortlake.functions.text import normalize_lower
from cohortlake.functions.times import parse_event_time_lenient
from cohortlake.plans import gold, reports, silver
from cohortlake.sources.raw import RAW_COLUMNS


def made_up(spark, table, *rows):
    """Raw rows invented for the test; columns that are not given are NULL."""
    columns = RAW_COLUMNS[table]
    return spark.createDataFrame(
        [tuple(row.get(c) for c in columns) for row in rows], ", ".join(f"{c} string" for c in columns)
    )


def test_bias_equals_funnels_of_rebuilt_gold(spark, small_dir):
    """Each scenario's rates are those of gold built again with that one change."""
    def built(**tables):
        lake = Lake.from_folder(spark, small_dir)
        lake.__dict__.update({name: make(lake) for name, make in tables.items()})
        return lake.gold_user_metrics

    lake = Lake.from_folder(spark, small_dir)
    default = built()
    known = reports.origin_per_user(lake.silver_users).where("utm_source_origin != 'unknown'")
    changed = {
        "anomalous_subscriptions": built(paid_metrics=lambda k: gold.paid_metrics(k.silver_subscriptions, only_clean=True)),
        "event_labels": built(
            silver_events=lambda k: silver.silver_events(k.bronze_events, k.settings, event_type=normalize_lower)
        ),
        "us_dates": built(
            silver_events=lambda k: silver.silver_events(k.bronze_events, k.settings, parse=parse_event_time_lenient)
        ),
        "unknown_source": default.join(known, "user_id", "left_semi"),
        "repeated_users": default.dropDuplicates(["user_id"]),
    }
    want = {}
    before = {r.exposure_group: r for r in reports.funnel_by(default, ["exposure_group"]).collect()}
    for name, table in changed.items():
        for row in reports.funnel_by(table, ["exposure_group"]).collect():
            for metric, _ in reports.RATE_METRICS:
                old = before[row.exposure_group]
                want[name, row.exposure_group, metric] = (old.users, row.users, old[metric], row[metric])
    found = jobs.dq_funnel_bias(spark, small_dir).collect()
    assert len(found) == len({tuple(r[:3]) for r in found}) == 5 * 5 * len(before)
    for row in found:
        users, scenario_users, rate, scenario_rate = want.get(tuple(row[:3]), (row.default_users, 0, row.default_rate, None))
        assert (row.default_users, row.scenario_users) == (users, scenario_users), row
        for got, expected in ((row.default_rate, rate), (row.scenario_rate, scenario_rate)):
            assert got == expected or abs(got - expected) < 1e-9, row
        assert row.change is None or abs(row.change - (row.scenario_rate - row.default_rate)) < 1e-9
