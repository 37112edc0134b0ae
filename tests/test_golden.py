"""Gold, silver, audits and validations on the hand-derived case."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlake import Lake
from cohortlake.config import Settings
from cohortlake.plans import quality, validation
from tests.golden import EXPECTED_GOLD, raw_frames


@pytest.fixture(scope="module")
def lake(spark):
    return Lake(spark, raw_frames(spark))


def test_silver_row_counts(lake):
    assert lake.silver_users.count() == 4
    assert sorted(r.event_id for r in lake.silver_events.collect()) == sorted(
        ["e10", "e11", "e12", "e13", "e14", "e15", "e16", "e19"]
    )
    assert lake.silver_marketing_clicks.count() == 6
    assert lake.silver_feature_flags.count() == 3
    assert sorted(r.user_id for r in lake.silver_quickstart_exposure.collect()) == ["u1", "u2"]
    assert lake.silver_campaign_touches.count() == 3


def test_silver_subscriptions(lake):
    rows = {r.subscription_id: r for r in lake.silver_subscriptions.collect()}
    assert [rows[s].is_anomalous for s in ("s1", "s2", "s3")] == [0, 1, 0]
    assert rows["s1"].end_date == dt.date(2024, 2, 7)
    assert rows["s2"].end_date is None and rows["s3"].end_date is None
    assert str(rows["s1"].amount) == "9.990000000"
    assert rows["s1"].plan == "pro" and rows["s1"].currency == "USD"


def test_signup_week_starts_on_sunday(lake):
    weeks = {r.user_id: r.signup_week for r in lake.silver_users.collect()}
    assert weeks["u1"] == dt.datetime(2024, 1, 7)
    assert weeks["u2"] == dt.datetime(2023, 12, 31)
    assert weeks["u3"] == dt.datetime(2024, 1, 7)


def test_gold_matches_hand_derived_values(lake):
    gold = {r.user_id: r.asDict() for r in lake.gold_user_metrics.collect()}
    assert set(gold) == set(EXPECTED_GOLD)
    for uid, expected in EXPECTED_GOLD.items():
        for column, value in expected.items():
            assert gold[uid][column] == value, (uid, column, gold[uid][column], value)
    assert gold["u1"]["paid_at"] == dt.date(2024, 1, 7)
    assert gold["u2"]["paid_at"] == dt.date(2024, 1, 5)


def test_gold_schema(lake):
    assert len(lake.gold_user_metrics.columns) == 30
    types = dict(lake.gold_user_metrics.dtypes)
    assert types["activated"] == "bigint" and types["paid_at"] == "date"
    assert types["signup_week"] == "timestamp" and types["funnel_anomaly"] == "string"


def test_audits(lake):
    policy = lake.policy("raw_users")
    assert quality.dq_orphan_events(lake.silver_events, lake.silver_users, policy).first()[0] == 1
    assert quality.dq_null_user_events(lake.bronze_events).first()[0] == 1
    assert quality.dq_events_before_signup(lake.silver_events, lake.silver_users, policy).first()[0] == 1
    assert quality.dq_duplicate_events(lake.silver_events).first()[0] is None
    assert quality.dq_flags_before_signup(lake.silver_feature_flags, lake.silver_users, policy).first()[0] == 1
    assert quality.dq_subscription_anomalies(lake.silver_subscriptions, lake.silver_users, policy).first()[0] == 1
    assert quality.dq_unlinked_clicks(lake.silver_marketing_clicks).first()[0] == 1
    origins = {r.utm_source_origin: r.user_count for r in quality.dq_attribution_breakdown(lake.silver_users).collect()}
    assert origins == {"user_table": 1, "marketing_click_backfill": 1, "unknown": 2}


def test_validations(lake):
    stats = validation.gold_stats(lake.gold_user_metrics, lake.silver_users)
    suite = {r.test_name: r.status for r in validation.validation_suite(stats).collect()}
    assert suite.pop("Funnel Monotonicity Check").startswith("CHECK")
    assert set(suite.values()) == {"PASS"} and len(suite) == 7
    funnel = validation.check_funnel_monotonic(stats).first()
    assert (funnel.total_signups, funnel.activated, funnel.trials, funnel.paid) == (4, 1, 3, 2)
    anomalies = {r.funnel_anomaly: (r.user_count, r.pct_of_users) for r in validation.check_funnel_anomalies(lake.gold_user_metrics).collect()}
    assert anomalies == {None: (2, 50.0), "paid_without_activation": (1, 25.0), "trial_without_activation": (1, 25.0)}


def test_empty_gold_statuses(spark, lake):
    empty_gold = lake.gold_user_metrics.limit(0)
    stats = validation.gold_stats(empty_gold, lake.silver_users.limit(0))
    suite = {r.test_name: r.status for r in validation.validation_suite(stats).collect()}
    assert suite["Row Count Check"] == "PASS"
    assert suite["NULL Check - Key Columns"] == "PASS"
    assert suite["Duplicate User Check"] == "PASS"
    assert suite["Activation Timing Check"] == "PASS"
    assert suite["Metric Range Check"] == "FAIL"
    assert suite["QuickStart Binary Check"] == "FAIL"
    assert suite["Event Depth Check"] == "FAIL"
    assert suite["Funnel Monotonicity Check"].startswith("CHECK")
    assert validation.check_funnel_anomalies(empty_gold).count() == 0


def test_duplicate_user_rows_fan_out(spark):
    from tests.golden import ROWS

    rows = dict(ROWS)
    rows["raw_users"] = ROWS["raw_users"] + [ROWS["raw_users"][0]]
    lk = Lake(spark, raw_frames(spark, rows))
    gold = [r for r in lk.gold_user_metrics.collect() if r.user_id == "u1"]
    assert len(gold) == 2 and all(r.event_depth_48h == 4 for r in gold)
    stats = validation.gold_stats(lk.gold_user_metrics, lk.silver_users)
    assert validation.check_row_count(stats).first().status == "PASS"
    assert validation.check_unique_users(stats).first().status == "FAIL"


def test_salted_join_path_gives_same_gold(spark):
    """Forcing the hot-key split (no broadcast, every key hot) must not change any result."""
    plain = Lake(spark, raw_frames(spark))
    forced = Lake(spark, raw_frames(spark), Settings(broadcast_max_rows=0, skew_split_rows=1))
    cols = plain.gold_user_metrics.columns
    a = sorted(tuple(r) for r in plain.gold_user_metrics.select(*cols).collect())
    b = sorted(tuple(r) for r in forced.gold_user_metrics.select(*cols).collect())
    assert a == b
    policy = forced.policy("raw_users")
    assert quality.dq_events_before_signup(forced.silver_events, forced.silver_users, policy).first()[0] == 1
    assert quality.dq_orphan_events(forced.silver_events, forced.silver_users, policy).first()[0] == 1
