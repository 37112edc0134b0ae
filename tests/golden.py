"""A small hand-built set of raw rows whose lifecycle metrics were derived by hand.

The rows sit on the window boundaries (exactly +24h, +48h, +168h, at signup),
tie on instants, mix time formats and carry blank and orphan ids.  All ids,
emails and values are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.sources.raw import text_schema

USERS = [
    # user_id, email, signup_date, utm_source, lifecycle_stage, raw_country, created_at_str, external_id
    ("u1", " Ann@X.COM ", "2024-01-07 10:00:00", " Search ", "lead", "u.s.", None, None),
    ("u2", "b@x.com", "2024-01-06 23:00:00", "", "lead", " uk", None, None),
    ("u3", "c@x.com", "2024-01-08 00:00:00", None, "lead", " brazil ", None, None),
    ("u4", "d@x.com", "2024-01-09 12:00:00", None, "lead", None, None, None),
    (" ", "e@x.com", "2024-01-09 12:00:00", None, "lead", None, None, None),
]

EVENTS = [
    # event_id, user_id, event_type, event_ts, session_id
    ("e9", "u1", "complete_quiz", "1704628740000", "s1"),
    ("e10", "u1", "complete_quiz", "2024-01-07 11:59:00", "s1"),
    ("e11", "u1", "start_trial", "2024-01-09T10:00:00Z", "s1"),
    ("e12", "u2", "view", "2024-01-07 23:00:00", "s2"),
    ("e13", "u2", "complete_quiz", "2024-01-06 22:59:59", "s2"),
    ("e14", "u2", "start_trial", "2024-01-06 23:00:00", "s2"),
    ("e15", "u3", "view", "2024-01-15 00:00:00", "s3"),
    ("e16", "u3", "start_trial", "2024-01-15 00:00:01", "s3"),
    ("e17", "u4", "complete_quiz", "01/10/2024", "s4"),
    ("e18", None, "view", "2024-01-10 00:00:00", "s5"),
    ("e19", "u9", "view", "2024-01-10 00:00:00", "s6"),
    ("e20", "u4", "view", "2010-01-01 00:00:00", "s4"),
    ("e21", "u4", "view", "2099-01-01 00:00:00", "s4"),
    (" ", "u4", "view", "2024-01-09 13:00:00", "s4"),
]

CLICKS = [
    # click_id, user_id, utm_source, utm_campaign, clicked_at
    ("c1", "u1", " Social ", " PROMO_Q3 ", "2024-01-20 00:00:00"),
    ("c2", "u2", "Email", "new_user", "2024-01-06 23:00:00"),
    ("c3", "u2", "Social", "retargeting", "2024-01-08 00:00:00"),
    ("c4", "u3", None, "promo_q3", "2024-01-01 00:00:00"),
    ("c5", "u3", "Social", "promo_q3", "2024-01-02 00:00:00"),
    ("c6", " ", "Social", "summer_sale", "2024-01-02 00:00:00"),
]

FLAGS = [
    # user_id, flag_name, exposed_at
    ("u1", "qs_v1", "2024-01-07 13:29:00"),
    ("u2", " QuickStart ", "2024-01-01 00:00:00"),
    ("u4", "QS_V1", "2024-01-09 13:00:00"),
]

SUBSCRIPTIONS = [
    # subscription_id, user_id, plan, amount, currency, start_date, end_date, invoice_id
    ("s1", "u1", " Pro ", "9.99", " usd", "2024-01-07", "2/7/2024", None),
    ("s2", "u2", "basic", "5", "eur", "2024-01-05", "", None),
    ("s3", "u9", "basic", "5", "eur", "2024-01-05", "2024-02-05", None),
]

ROWS = {
    "raw_users": USERS,
    "raw_events": EVENTS,
    "raw_marketing_clicks": CLICKS,
    "raw_subscriptions": SUBSCRIPTIONS,
    "raw_feature_flags": FLAGS,
}

# Hand-derived gold values per user id.
EXPECTED_GOLD = {
    "u1": dict(country="United States", acquisition_channel="Search", quickstart_exposed=1,
               first_utm_campaign="promo_q3", campaigns_touched_count=1, trial_campaign_exposed=1,
               exposure_group="quickstart_and_trial", activated=1, hours_to_activation=1,
               days_to_activation=0, hours_exposure_to_activation=-1, retained_7d=1, event_depth_48h=2,
               started_trial=1, paid=1, has_anomalous_subscription=0, trial_to_paid=1, funnel_anomaly=None),
    "u2": dict(country="United Kingdom", acquisition_channel="Email", quickstart_exposed=1,
               first_utm_campaign="new_user", campaigns_touched_count=2, trial_campaign_exposed=0,
               exposure_group="quickstart_only", activated=0, hours_to_activation=None,
               days_to_activation=None, hours_exposure_to_activation=None, retained_7d=0, event_depth_48h=2,
               started_trial=1, paid=1, has_anomalous_subscription=1, trial_to_paid=1,
               funnel_anomaly="paid_without_activation"),
    "u3": dict(country="brazil", acquisition_channel="Unknown", quickstart_exposed=0,
               first_utm_campaign="promo_q3", campaigns_touched_count=1, trial_campaign_exposed=1,
               exposure_group="trial_campaign_only", activated=0, hours_to_activation=None,
               days_to_activation=None, hours_exposure_to_activation=None, retained_7d=1, event_depth_48h=0,
               started_trial=1, paid=0, has_anomalous_subscription=None, trial_to_paid=0,
               funnel_anomaly="trial_without_activation"),
    "u4": dict(country=None, acquisition_channel="Unknown", quickstart_exposed=0,
               first_utm_campaign="unknown", campaigns_touched_count=0, trial_campaign_exposed=0,
               exposure_group="control", activated=0, hours_to_activation=None,
               days_to_activation=None, hours_exposure_to_activation=None, retained_7d=0, event_depth_48h=0,
               started_trial=0, paid=0, has_anomalous_subscription=None, trial_to_paid=None,
               funnel_anomaly=None),
}


def raw_frames(spark: SparkSession, rows: dict[str, list] | None = None) -> dict[str, DataFrame]:
    rows = rows or ROWS
    return {name: spark.createDataFrame(data, text_schema(name)) for name, data in rows.items()}
