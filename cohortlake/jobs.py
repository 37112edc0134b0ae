"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the five raw exports as ``raw_users.parquet``,
``raw_events.parquet``, ``raw_marketing_clicks.parquet``,
``raw_subscriptions.parquet`` and ``raw_feature_flags.parquet``.  Every job
builds its result from those inputs with the run clock of ``Settings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.config import Settings
from cohortlake.functions.text import normalize_lower
from cohortlake.functions.times import parse_event_time_lenient
from cohortlake.lake import Lake
from cohortlake.session import warehouse_dir
from cohortlake.sources.store import TableStore
from cohortlake.plans import (
    activity, bias, comparison, journeys, marketing, persons, profiling, quality, reports, revenue, silver, spelling, summaries,
    validation,
)


def _lake(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> Lake:
    return Lake.from_folder(spark, data_dir, settings)


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, f"{warehouse_dir(spark)}/{name}")


def _written(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """Replace the warehouse table ``name`` and return it as written."""
    store = _store(spark, "lifecycle")
    return spark.read.parquet(store.replace(name, table))


# -- bronze -------------------------------------------------------------------
def bronze_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw user records unchanged, stamped with the run's load time."""
    return _written(spark, "bronze_users", _lake(spark, data_dir).bronze_users)


def bronze_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product events unchanged, stamped with the run's load time."""
    return _written(spark, "bronze_events", _lake(spark, data_dir).bronze_events)


def bronze_marketing_clicks_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw marketing clicks unchanged, stamped with the run's load time."""
    return _written(spark, "bronze_marketing_clicks", _lake(spark, data_dir).bronze_marketing_clicks)


def bronze_subscriptions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw subscriptions unchanged, stamped with the run's load time."""
    return _written(spark, "bronze_subscriptions", _lake(spark, data_dir).bronze_subscriptions)


def bronze_feature_flags_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feature-flag exposures unchanged, stamped with the run's load time."""
    return _written(spark, "bronze_feature_flags", _lake(spark, data_dir).bronze_feature_flags)


# -- silver -------------------------------------------------------------------
def silver_marketing_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clicks: id required, blank users NULL, sources trimmed, campaigns lower-cased."""
    return _written(spark, "silver_marketing_clicks", _lake(spark, data_dir).silver_marketing_clicks)


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events: ids required, mixed times parsed, impossible times dropped, one row per key."""
    return _written(spark, "silver_events", _lake(spark, data_dir).silver_events)


def source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition source per user row: own source, earliest prior click, else Unknown."""
    return _lake(spark, data_dir).source_attribution


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean users: id required, email/country normalised, signup time/date/week, source."""
    return _written(spark, "silver_users", _lake(spark, data_dir).silver_users)


def silver_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean subscriptions, flagged when they start before the user's signup date."""
    return _written(spark, "silver_subscriptions", _lake(spark, data_dir).silver_subscriptions)


def silver_feature_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flag exposures with QuickStart aliases unified; repeats kept."""
    return _written(spark, "silver_feature_flags", _lake(spark, data_dir).silver_feature_flags)


def silver_quickstart_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """First QuickStart exposure per exposed user."""
    return _written(spark, "silver_quickstart_exposure", _lake(spark, data_dir).silver_quickstart_exposure)


def silver_campaign_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-touch campaign and any-touch flags per linked user."""
    return _written(spark, "silver_campaign_touches", _lake(spark, data_dir).silver_campaign_touches)


def silver_events_lenient_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events that also accept US-style dates."""
    lk = _lake(spark, data_dir)
    return silver.silver_events(lk.bronze_events, lk.settings, parse=parse_event_time_lenient)


def silver_events_normalized_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events with event types trimmed and lower-cased before deduplication."""
    lk = _lake(spark, data_dir)
    return silver.silver_events(lk.bronze_events, lk.settings, event_type=normalize_lower)


def silver_events_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events left out of silver, each with the first failing reason."""
    lk = _lake(spark, data_dir)
    return _written(spark, "silver_events_rejects", profiling.silver_events_rejects(lk.bronze_events, lk.settings))


def events_pre_signup_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events flagged when they happened before the user's earliest signup."""
    lk = _lake(spark, data_dir)
    return activity.events_pre_signup_flagged(
        lk.silver_events, lk.silver_users, lk.policy("raw_users")
    )


# -- gold ---------------------------------------------------------------------
def user_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user row: signup fields, channel, QuickStart and campaign exposure, exposure group."""
    return _lake(spark, data_dir).user_exposures


def _behaviour(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return _lake(spark, data_dir).per_user_behaviour.select("user_id", *columns)


def user_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user id: first onboarding quiz at or after signup."""
    return _behaviour(spark, data_dir, "activated", "activated_at")


def user_retention_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user id: any event in (signup + 24h, signup + 168h]."""
    return _behaviour(spark, data_dir, "retained_7d")


def user_event_depth_48h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user id: (event, user row) pairs in [signup, signup + 48h]."""
    return _behaviour(spark, data_dir, "event_depth_48h")


def user_trial_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user id: first trial start at or after signup."""
    return _behaviour(spark, data_dir, "started_trial", "trial_started_at")


def user_paid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user id: any subscription, earliest start, any anomalous subscription."""
    return _lake(spark, data_dir).per_user_payments


def gold_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of lifecycle metrics per user record."""
    return _written(spark, "gold_user_metrics", _lake(spark, data_dir).gold_user_metrics)


def paid_conversion_excluding_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user id: paid conversion counting only subscriptions that are not anomalous."""
    lk = _lake(spark, data_dir)
    return revenue.paid_conversion_excluding_anomalies(
        lk.silver_users, lk.silver_subscriptions, lk.policy("raw_subscriptions")
    )


# -- data-quality audits ------------------------------------------------------
def dq_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events whose user id matches no silver user."""
    lk = _lake(spark, data_dir)
    return quality.dq_orphan_events(lk.silver_events, lk.silver_users, lk.policy("raw_users"))


def dq_null_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events with no usable user id."""
    return quality.dq_null_user_events(_lake(spark, data_dir).bronze_events)


def dq_events_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """(event, user row) pairs where the event precedes the signup."""
    lk = _lake(spark, data_dir)
    return quality.dq_events_before_signup(
        lk.silver_events, lk.silver_users, lk.policy("raw_users")
    )


def dq_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus silver events per (user, type, instant); NULL when none."""
    return quality.dq_duplicate_events(_lake(spark, data_dir).silver_events)


def dq_flags_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """(exposure, user row) pairs where the exposure precedes the signup."""
    lk = _lake(spark, data_dir)
    return quality.dq_flags_before_signup(lk.silver_feature_flags, lk.silver_users, lk.policy("raw_users"))


def dq_subscription_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """(subscription row, user row) pairs starting before the signup date."""
    lk = _lake(spark, data_dir)
    return quality.dq_subscription_anomalies(lk.silver_subscriptions, lk.silver_users, lk.policy("raw_users"))


def dq_unlinked_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver clicks linked to no user."""
    return quality.dq_unlinked_clicks(_lake(spark, data_dir).silver_marketing_clicks)


def dq_attribution_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """User rows per attribution origin."""
    return quality.dq_attribution_breakdown(_lake(spark, data_dir).silver_users)


def dq_audit_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven scalar audits in one row."""
    lk = _lake(spark, data_dir)
    users_policy = lk.policy("raw_users")
    events = lk.event_groups.where("is_silver")
    return quality.one_row(
        {
            "orphan_events": quality.dq_orphan_events(events, lk.silver_users, users_policy),
            "null_user_events": quality.null_user_events(lk.event_groups),
            "events_before_signup": quality.dq_events_before_signup(
                events, lk.silver_users, users_policy
            ),
            "duplicate_event_rows": quality.dq_duplicate_events(events),
            "flag_exposures_before_signup": quality.dq_flags_before_signup(
                lk.silver_feature_flags, lk.silver_users, users_policy
            ),
            "subscription_anomalies": quality.dq_subscription_anomalies(
                lk.silver_subscriptions, lk.silver_users, users_policy
            ),
            "unlinked_marketing_clicks": quality.dq_unlinked_clicks(lk.silver_marketing_clicks),
        }
    )


def dq_utm_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of linked clicks whose source differs from the user's own recorded source."""
    lk = _lake(spark, data_dir)
    return quality.dq_utm_mismatch(lk.silver_marketing_clicks, lk.silver_users, lk.policy("raw_users"))


def dq_issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates of the main raw-data defects."""
    lk = _lake(spark, data_dir)
    return quality.dq_issue_rates(
        lk.event_groups, lk.silver_users, lk.silver_marketing_clicks, lk.silver_subscriptions, lk.policy("raw_users")
    )


def dq_funnel_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each known data defect moves the funnel rates of each exposure group."""
    return bias.funnel_bias(_lake(spark, data_dir))


# -- gold validations ---------------------------------------------------------
def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = _lake(spark, data_dir)
    return validation.gold_stats(lk.gold_user_metrics, lk.silver_users)


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold has as many rows as silver users."""
    return validation.check_row_count(_stats(spark, data_dir))


def check_metric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """activated, retained_7d and paid lie in [0, 1]."""
    return validation.check_metric_range(_stats(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id and the three core metrics are never NULL."""
    return validation.check_not_null(_stats(spark, data_dir))


def check_funnel_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel totals shrink from signup to activation to trial to paid (a break is labelled)."""
    return validation.check_funnel_monotonic(_stats(spark, data_dir))


def check_funnel_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of gold rows over funnel anomaly labels."""
    return validation.check_funnel_anomalies(_lake(spark, data_dir).gold_user_metrics)


def check_binary_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The QuickStart exposure flag holds only 0 and 1."""
    return validation.check_binary_exposure(_stats(spark, data_dir))


def check_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id appears once in gold."""
    return validation.check_unique_users(_stats(spark, data_dir))


def check_activation_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """No user activates before signing up."""
    return validation.check_activation_timing(_stats(spark, data_dir))


def check_event_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """48-hour event depth is never negative."""
    return validation.check_event_depth(_stats(spark, data_dir))


def validation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of the eight status-bearing validations."""
    return validation.validation_suite(_stats(spark, data_dir))


# -- funnel and cohort reports ------------------------------------------------
def activation_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users who activate, per acquisition channel."""
    return reports.activation_rate_by_channel(_lake(spark, data_dir).gold_user_metrics)


def funnel_by_exposure_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel rates per exposure group."""
    return reports.funnel_by(_lake(spark, data_dir).gold_user_metrics, ["exposure_group"])


def funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel rates per acquisition channel."""
    return reports.funnel_by(_lake(spark, data_dir).gold_user_metrics, ["acquisition_channel"])


def funnel_by_channel_and_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel rates per (acquisition channel, exposure group)."""
    return reports.funnel_by(_lake(spark, data_dir).gold_user_metrics, ["acquisition_channel", "exposure_group"])


def funnel_by_attribution_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel rates by how the acquisition source was found."""
    lk = _lake(spark, data_dir)
    return reports.funnel_by_attribution_origin(lk.gold_user_metrics, lk.silver_users, lk.policy("raw_users"))


def lift_vs_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exposure group's funnel rates minus the control group's (descriptive only)."""
    return reports.lift_vs_control(funnel_by_exposure_group(spark, data_dir))


def weekly_signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts per Sunday-start signup week."""
    return reports.weekly_signup_cohorts(_lake(spark, data_dir).gold_user_metrics)


def time_to_activation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median and p90 hours to activation per exposure group."""
    return reports.time_to_activation_percentiles(_lake(spark, data_dir).gold_user_metrics)


def approx_activation_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p90 hours to activation per exposure group."""
    return reports.approx_activation_hours_quantiles(_lake(spark, data_dir).gold_user_metrics)


def exposure_group_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition-channel mix within each exposure group (how comparable the groups are)."""
    return reports.exposure_group_balance(_lake(spark, data_dir).gold_user_metrics)


def quickstart_exposure_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from signup to first QuickStart exposure per channel, with pre-signup exposures."""
    return reports.quickstart_exposure_timing(_lake(spark, data_dir).gold_user_metrics)


def trial_to_paid_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from trial start to first subscription start per exposure group."""
    return reports.trial_to_paid_lag(_lake(spark, data_dir).gold_user_metrics)


def trial_campaign_window_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel rates of trial-campaign clickers by whether they first clicked before or after signup."""
    lk = _lake(spark, data_dir)
    return reports.trial_campaign_window_funnel(
        lk.gold_user_metrics, lk.silver_marketing_clicks, lk.silver_users, lk.settings, lk.policy("raw_marketing_clicks")
    )


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention per signup-week cohort and week since signup."""
    lk = _lake(spark, data_dir)
    return activity.cohort_retention_matrix(
        lk.silver_events, lk.silver_users, lk.settings, lk.policy("raw_users")
    )


def retention_curve_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of eligible users active on each day 0 to 28 after signup."""
    lk = _lake(spark, data_dir)
    return activity.retention_curve_by_day(
        lk.silver_events, lk.silver_users, lk.settings, lk.policy("raw_users")
    )


def retention_curve_by_exposure_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of eligible users active on each day 0 to 28 after signup, by exposure group."""
    lk = _lake(spark, data_dir)
    return activity.retention_curve_by_exposure_group(
        lk.silver_events, lk.silver_users, lk.user_exposures, lk.settings, lk.policy("raw_users")
    )


def weekly_signups_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups per week and acquisition channel, with each channel's share of the week."""
    return reports.weekly_signups_by_channel(_lake(spark, data_dir).silver_users)


def channel_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel rates of each exposure group against a control group of the same channel mix."""
    return reports.channel_adjusted_lift(_lake(spark, data_dir).gold_user_metrics)


def conversion_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users activated, in a trial and paying by each day since signup, per exposure group."""
    lk = _lake(spark, data_dir)
    return comparison.conversion_curves(lk.gold_user_metrics, lk.settings)


def lift_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exposure group's lift over control with a 95 % interval."""
    return comparison.lift_confidence_intervals(_lake(spark, data_dir).gold_user_metrics)


def balanced_control_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel rates of each exposure group beside a control group weighted to match its traits."""
    lk = _lake(spark, data_dir)
    return comparison.balanced_control_comparison(lk.gold_user_metrics, lk.silver_events, lk.policy("raw_events"))


def paths_before_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent orders of steps that users took before each funnel anomaly."""
    lk = _lake(spark, data_dir)
    events = silver.plausible(silver.parsed_events(lk.bronze_events, event_type=normalize_lower), lk.settings)
    return journeys.paths_before_anomalies(lk.gold_user_metrics, events, lk.policy("raw_users"))


# -- event activity -----------------------------------------------------------
def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events, active users and known active users."""
    lk = _lake(spark, data_dir)
    return activity.daily_active_users(lk.silver_events, lk.silver_users, lk.policy("raw_users"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, 7-day and 28-day active users for every calendar day of the log."""
    return activity.rolling_active_users(_lake(spark, data_dir).silver_events)


def daily_events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per day and event type."""
    return activity.daily_events_by_type(_lake(spark, data_dir).silver_events)


def pre_signup_share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type, the share of known users' events that precede their signup."""
    lk = _lake(spark, data_dir)
    return activity.pre_signup_share_by_type(
        lk.silver_events, lk.silver_users, lk.policy("raw_users")
    )


def top_users_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 ids with the most silver events."""
    return activity.top_users_by_events(_lake(spark, data_dir).silver_events)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client session: events, first/last time and duration."""
    return activity.session_summary(_lake(spark, data_dir).silver_events)


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, sessions split by more than 30 minutes of inactivity."""
    from cohortlake.operators.sessions import inactivity_sessions as split

    return split(_lake(spark, data_dir).silver_events)


def approx_daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active users per day (HyperLogLog++)."""
    return activity.approx_daily_distinct_users(_lake(spark, data_dir).silver_events)


def active_users_by_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users of every range of months, estimated from stored daily summaries."""
    daily = summaries.daily_summaries(_lake(spark, data_dir).silver_events)
    return summaries.active_users_by_month_range(_written(spark, "daily_activity", daily))


def event_sample_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded uniform sample of up to 1000 silver events per event type."""
    return activity.event_sample_by_type(_lake(spark, data_dir).silver_events)


def activation_milestone_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type, later payment of users who did and did not reach it in their first week."""
    lk = _lake(spark, data_dir)
    events = silver.plausible(silver.parsed_events(lk.bronze_events, event_type=normalize_lower), lk.settings)
    return activity.activation_milestone_comparison(
        events, lk.silver_users, lk.per_user_payments, lk.settings, lk.policy("raw_users")
    )


# -- marketing, flags and revenue ---------------------------------------------
def flag_exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flag: exposures, distinct users, users first exposed before signup."""
    lk = _lake(spark, data_dir)
    return marketing.flag_exposure_summary(lk.silver_feature_flags, lk.silver_users, lk.policy("raw_users"))


def campaign_first_vs_any_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: first-touch vs any-touch users and how many of each paid."""
    lk = _lake(spark, data_dir)
    return marketing.campaign_first_vs_any_touch(
        lk.silver_marketing_clicks, lk.silver_campaign_touches, lk.per_user_payments, lk.policy("raw_users")
    )


def campaign_touch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who clicked both campaigns of each pair."""
    return marketing.campaign_touch_overlap(_lake(spark, data_dir).silver_marketing_clicks)


def linear_campaign_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal credit per paying user over campaigns clicked by the first payment date."""
    lk = _lake(spark, data_dir)
    return marketing.linear_campaign_credit(lk.silver_marketing_clicks, lk.per_user_payments, lk.policy("raw_users"))


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of paying users that would be lost without each marketing channel."""
    lk = _lake(spark, data_dir)
    return journeys.channel_removal_effect(lk.silver_marketing_clicks, lk.per_user_payments, lk.policy("raw_users"))


def revenue_by_plan_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions and booked amount per plan and currency."""
    return revenue.revenue_by_plan_currency(revenue.booked_subscriptions(_lake(spark, data_dir).bronze_subscriptions))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying users, subscriptions and booked amount per channel and currency."""
    lk = _lake(spark, data_dir)
    return revenue.revenue_by_channel(
        revenue.booked_subscriptions(lk.bronze_subscriptions), lk.silver_users, lk.policy("raw_users")
    )


def subscriptions_inverted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver subscriptions that end before they start."""
    return revenue.subscriptions_inverted_dates(_lake(spark, data_dir).silver_subscriptions)


# -- parse profiling ----------------------------------------------------------
def strict_parse_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values the strict silver casts cannot parse (would fail a refresh)."""
    return profiling.strict_parse_violations(_lake(spark, data_dir).raw)


def event_time_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event time formats, their share, and whether silver parses them."""
    return profiling.event_time_format_profile(_lake(spark, data_dir).bronze_events)


def label_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested corrections for misspelled countries and traffic sources."""
    lk = _lake(spark, data_dir)
    users, clicks = lk.silver_users, lk.silver_marketing_clicks
    return spelling.label_misspellings(
        spelling.label_counts("country", (users, "country")).unionByName(
            spelling.label_counts("source", (users, "utm_source"), (clicks, "utm_source"))
        )
    )


# -- identity and propensity --------------------------------------------------
def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids linked through shared emails or CRM ids, transitively."""
    from cohortlake.plans import identity
    from cohortlake.session import checkpoint_dir

    checkpoint_dir(spark)
    lk = _lake(spark, data_dir)
    return identity.duplicate_account_clusters(lk.silver_users, lk.policy("raw_users", "raw_users"))


def person_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of lifecycle metrics per person, over all of their accounts."""
    lk = _lake(spark, data_dir)
    clusters = duplicate_account_clusters(spark, data_dir).checkpoint()
    found = persons.person_metrics(
        lk.user_exposures, lk.silver_events, lk.silver_subscriptions, clusters, lk.settings, lk.policy("raw_users")
    )
    return _written(spark, "gold_person_metrics", found)


def paid_conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood to pay from signup attributes and first-48-hour behaviour, with a fixed holdout."""
    from cohortlake.plans import propensity

    lk = _lake(spark, data_dir)
    features = propensity.propensity_features(
        lk.silver_events, lk.silver_users, lk.user_exposures, lk.settings, lk.policy("raw_users")
    )
    return propensity.paid_conversion_propensity(features, lk.per_user_metrics)


# -- stored pipeline runs -----------------------------------------------------
def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze, silver and gold into the warehouse and return gold as written."""
    from cohortlake.plans import refresh

    lk = _lake(spark, data_dir)
    return refresh.full_refresh(spark, lk.raw, _store(spark, "lifecycle"), lk.settings)


def documented_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all layers, in tables of their own, with tolerant times and lower-cased sources and event types."""
    from cohortlake.plans import refresh

    lk = _lake(spark, data_dir)
    return refresh.documented_refresh(spark, lk.raw, _store(spark, "documented"), lk.settings)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze and silver into the warehouse; row count of each written table."""
    from cohortlake.plans import refresh

    lk = _lake(spark, data_dir)
    return refresh.silver_refresh(spark, lk.raw, _store(spark, "lifecycle"), lk.settings)
