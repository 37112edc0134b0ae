"""Reference SQL (DuckDB dialect) for the layers and for reports SQL can state exactly.

The raw inputs are visible as views ``raw_users``, ``raw_events``,
``raw_marketing_clicks``, ``raw_subscriptions`` and ``raw_feature_flags``.
``LAYERS_SQL`` defines every silver and gold table as a common table
expression; each ``*_SQL`` constant is a complete query that starts with those
expressions.  The statements restate the table definitions independently of
the Spark plans (windows instead of aggregates, joins instead of unions), so
comparing the two checks both.
"""

from __future__ import annotations

# Unicode White_Space characters, as DuckDB text.
_WS = " || ".join(
    f"chr({code})"
    for code in (9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)
)
AS_OF = "TIMESTAMP '2024-06-01 00:00:00'"
FLOOR = "TIMESTAMP '2010-01-01 00:00:00'"


def _trim(x: str) -> str:
    return f"trim({x}, {_WS})"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR {_trim(x)} = '')"


def _iso(x: str, time_required: bool) -> str:
    time_part = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    shape = r"[0-9]{4}-[0-9]{2}-[0-9]{2}" + (time_part if time_required else f"({time_part})?") + r"(Z|[+-][0-9]{2}:[0-9]{2})?"
    clock = f"CASE WHEN length({x}) >= 19 AND substr({x}, 11, 1) IN (' ', 'T') THEN substr({x}, 12, 8) ELSE '00:00:00' END"
    fraction = f"CAST(rpad(substr(regexp_extract({x}, '\\.([0-9]+)', 1), 1, 6), 6, '0') AS BIGINT)"
    offset = (
        f"CASE WHEN regexp_matches({x}, '[+-][0-9]{{2}}:[0-9]{{2}}$') THEN "
        f"(CASE WHEN substr({x}, -6, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({x}, -5, 2) AS INTEGER) * 60 + CAST(substr({x}, -2, 2) AS INTEGER)) ELSE 0 END"
    )
    return (
        f"(CASE WHEN regexp_full_match({x}, '{shape}') THEN "
        f"try_strptime(substr({x}, 1, 10) || ' ' || {clock}, '%Y-%m-%d %H:%M:%S') "
        f"+ to_microseconds({fraction}) - to_minutes({offset}) END)"
    )


def _event_time(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{13}}') THEN make_timestamp(CAST({x} AS BIGINT) * 1000) "
        f"ELSE {_iso(x, False)} END)"
    )


_COUNTRY = (
    "CASE WHEN upper({t}) IN ('U.S.', 'US', 'USA', 'UNITED STATES') THEN 'United States' "
    "WHEN upper({t}) = 'CANADA' THEN 'Canada' WHEN upper({t}) = 'GERMANY' THEN 'Germany' "
    "WHEN upper({t}) = 'FRANCE' THEN 'France' "
    "WHEN upper({t}) IN ('UK', 'UNITED KINGDOM') THEN 'United Kingdom' ELSE {t} END"
)

_CAMPAIGNS = ("new_user", "retargeting", "promo_q3", "summer_sale")

LAYERS_SQL = f"""
silver_marketing_clicks AS (
  SELECT click_id,
         CASE WHEN {_blank('user_id')} THEN NULL ELSE user_id END AS user_id,
         {_trim('utm_source')} AS utm_source,
         lower({_trim('utm_campaign')}) AS utm_campaign,
         {_iso('clicked_at', True)} AS clicked_at
  FROM raw_marketing_clicks WHERE NOT {_blank('click_id')}
),
parsed_events AS (
  SELECT event_id, user_id, event_type, session_id, {_event_time('event_ts')} AS event_ts
  FROM raw_events WHERE NOT {_blank('event_id')} AND NOT {_blank('user_id')}
),
candidate_events AS (
  SELECT * FROM parsed_events WHERE event_ts > {FLOOR} AND event_ts <= {AS_OF}
),
silver_events AS (
  SELECT event_id, user_id, event_type, event_ts, session_id, CAST(event_ts AS DATE) AS event_date
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, event_type, event_ts
                                     ORDER BY event_id, session_id NULLS FIRST) AS rn
        FROM candidate_events)
  WHERE rn = 1
),
valid_users AS (
  SELECT *, {_iso('signup_date', True)} AS signup_at FROM raw_users WHERE NOT {_blank('user_id')}
),
prior_click AS (
  SELECT user_id, utm_source AS click_utm_source FROM (
    SELECT c.user_id, c.utm_source,
           row_number() OVER (PARTITION BY c.user_id ORDER BY c.clicked_at, c.click_id, c.utm_source NULLS FIRST) AS rn
    FROM silver_marketing_clicks c
    JOIN (SELECT user_id, max(signup_at) AS latest FROM valid_users WHERE signup_at IS NOT NULL GROUP BY user_id) l
      ON c.user_id = l.user_id
    WHERE c.clicked_at IS NOT NULL AND c.clicked_at <= l.latest)
  WHERE rn = 1
),
silver_users AS (
  SELECT u.user_id,
         lower({_trim('u.email')}) AS email,
         u.signup_at,
         CAST(u.signup_at AS DATE) AS signup_date,
         CAST(CAST(u.signup_at AS DATE) - CAST(dayofweek(CAST(u.signup_at AS DATE)) AS INTEGER) AS TIMESTAMP) AS signup_week,
         CASE WHEN NOT {_blank('u.utm_source')} THEN {_trim('u.utm_source')}
              WHEN p.click_utm_source IS NOT NULL THEN p.click_utm_source ELSE 'Unknown' END AS utm_source,
         CASE WHEN NOT {_blank('u.utm_source')} THEN 'user_table'
              WHEN p.click_utm_source IS NOT NULL THEN 'marketing_click_backfill' ELSE 'unknown' END AS utm_source_origin,
         u.lifecycle_stage,
         {_COUNTRY.format(t=_trim('u.raw_country'))} AS country,
         u.external_id
  FROM valid_users u LEFT JOIN prior_click p ON u.user_id = p.user_id
),
silver_subscriptions AS (
  SELECT s.subscription_id, s.user_id,
         lower({_trim('s.plan')}) AS plan,
         CAST(s.amount AS DECIMAL(38, 9)) AS amount,
         upper({_trim('s.currency')}) AS currency,
         CAST(s.start_date AS DATE) AS start_date,
         CASE WHEN {_blank('s.end_date')} THEN NULL
              WHEN regexp_full_match({_trim('s.end_date')}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN CAST(try_strptime({_trim('s.end_date')}, '%m/%d/%Y') AS DATE) END AS end_date,
         s.invoice_id,
         CAST(CASE WHEN CAST(s.start_date AS DATE) < u.signup_date THEN 1 ELSE 0 END AS BIGINT) AS is_anomalous
  FROM raw_subscriptions s LEFT JOIN (SELECT user_id, signup_date FROM silver_users) u ON s.user_id = u.user_id
  WHERE NOT {_blank('s.subscription_id')}
),
silver_feature_flags AS (
  SELECT user_id,
         CASE WHEN flag_name IN ('qs_v1', 'quickstart_v1') THEN 'quickstart' ELSE lower({_trim('flag_name')}) END AS flag_name,
         {_iso('exposed_at', True)} AS exposed_at
  FROM raw_feature_flags WHERE NOT {_blank('user_id')}
),
silver_quickstart_exposure AS (
  SELECT user_id, min(exposed_at) AS first_exposed_at
  FROM silver_feature_flags WHERE flag_name = 'quickstart' GROUP BY user_id
),
silver_campaign_touches AS (
  SELECT t.user_id, f.utm_campaign AS first_utm_campaign, f.utm_source AS first_utm_source,
         f.clicked_at AS first_click_at,
         {", ".join(f"t.touched_{c}" for c in _CAMPAIGNS)}, t.campaigns_touched_count
  FROM (SELECT user_id,
               {", ".join(f"CAST(max(CASE WHEN utm_campaign = '{c}' THEN 1 ELSE 0 END) AS BIGINT) AS touched_{c}" for c in _CAMPAIGNS)},
               CAST(count(DISTINCT utm_campaign) AS BIGINT) AS campaigns_touched_count
        FROM silver_marketing_clicks WHERE user_id IS NOT NULL GROUP BY user_id) t
  JOIN (SELECT user_id, utm_campaign, utm_source, clicked_at FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY clicked_at NULLS FIRST, click_id,
                                       utm_campaign NULLS FIRST, utm_source NULLS FIRST) AS rn
          FROM silver_marketing_clicks WHERE user_id IS NOT NULL) WHERE rn = 1) f
    ON t.user_id = f.user_id
),
user_signups AS (
  SELECT user_id, signup_at, count(*) AS user_rows FROM silver_users WHERE signup_at IS NOT NULL GROUP BY user_id, signup_at
),
event_metrics AS (
  SELECT e.user_id,
         min(CASE WHEN e.event_type = 'complete_quiz' THEN e.event_ts END) AS activated_at,
         min(CASE WHEN e.event_type = 'start_trial' THEN e.event_ts END) AS trial_started_at,
         max(CASE WHEN e.event_ts > s.signup_at + INTERVAL 24 HOUR AND e.event_ts <= s.signup_at + INTERVAL 168 HOUR
                  THEN 1 ELSE 0 END) AS retained_7d,
         sum(CASE WHEN e.event_ts <= s.signup_at + INTERVAL 48 HOUR THEN s.user_rows ELSE 0 END) AS event_depth_48h
  FROM silver_events e JOIN user_signups s ON e.user_id = s.user_id
  WHERE e.event_ts >= s.signup_at
  GROUP BY e.user_id
),
paid_metrics AS (
  SELECT user_id, min(start_date) AS paid_at, max(is_anomalous) AS has_anomalous_subscription
  FROM silver_subscriptions WHERE user_id IS NOT NULL GROUP BY user_id
),
gold_user_metrics AS (
  SELECT u.user_id, u.signup_at, u.signup_date, u.signup_week, u.country,
         u.utm_source AS acquisition_channel,
         CAST(CASE WHEN q.user_id IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS quickstart_exposed,
         q.first_exposed_at AS quickstart_exposed_at,
         coalesce(t.first_utm_campaign, 'unknown') AS first_utm_campaign,
         {", ".join(f"CAST(coalesce(t.touched_{c}, 0) AS BIGINT) AS touched_{c}" for c in _CAMPAIGNS)},
         CAST(coalesce(t.campaigns_touched_count, 0) AS BIGINT) AS campaigns_touched_count,
         CAST(coalesce(t.touched_promo_q3, 0) AS BIGINT) AS trial_campaign_exposed,
         CASE WHEN q.user_id IS NOT NULL AND coalesce(t.touched_promo_q3, 0) = 1 THEN 'quickstart_and_trial'
              WHEN q.user_id IS NOT NULL THEN 'quickstart_only'
              WHEN coalesce(t.touched_promo_q3, 0) = 1 THEN 'trial_campaign_only'
              ELSE 'control' END AS exposure_group,
         CAST(CASE WHEN m.activated_at IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS activated,
         m.activated_at,
         (epoch_us(m.activated_at) - epoch_us(u.signup_at)) // 3600000000 AS hours_to_activation,
         (epoch_us(m.activated_at) - epoch_us(u.signup_at)) // 86400000000 AS days_to_activation,
         CASE WHEN q.user_id IS NOT NULL AND m.activated_at IS NOT NULL
              THEN (epoch_us(m.activated_at) - epoch_us(q.first_exposed_at)) // 3600000000 END AS hours_exposure_to_activation,
         CAST(coalesce(m.retained_7d, 0) AS BIGINT) AS retained_7d,
         CAST(coalesce(m.event_depth_48h, 0) AS BIGINT) AS event_depth_48h,
         CAST(CASE WHEN m.trial_started_at IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS started_trial,
         m.trial_started_at,
         CAST(CASE WHEN p.user_id IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS paid,
         p.paid_at,
         CAST(p.has_anomalous_subscription AS BIGINT) AS has_anomalous_subscription,
         CAST(CASE WHEN m.trial_started_at IS NOT NULL THEN (CASE WHEN p.user_id IS NOT NULL THEN 1 ELSE 0 END) END AS BIGINT)
           AS trial_to_paid,
         CASE WHEN p.user_id IS NOT NULL AND m.activated_at IS NULL THEN 'paid_without_activation'
              WHEN m.trial_started_at IS NOT NULL AND m.activated_at IS NULL THEN 'trial_without_activation' END
           AS funnel_anomaly
  FROM silver_users u
  LEFT JOIN silver_quickstart_exposure q ON u.user_id = q.user_id
  LEFT JOIN silver_campaign_touches t ON u.user_id = t.user_id
  LEFT JOIN event_metrics m ON u.user_id = m.user_id
  LEFT JOIN paid_metrics p ON u.user_id = p.user_id
)
"""


def _query(select: str) -> str:
    return f"WITH {LAYERS_SQL}\n{select}"


def _bronze(raw: str) -> str:
    return _query(f"SELECT *, {AS_OF} AS ingested_at FROM {raw}")


def _funnel(dims: str) -> str:
    return _query(
        f"SELECT {dims}, count(*) AS users, avg(activated) AS activation_rate, avg(retained_7d) AS retention_rate, "
        f"avg(started_trial) AS trial_rate, avg(paid) AS paid_rate, avg(trial_to_paid) AS trial_to_paid_rate "
        f"FROM gold_user_metrics GROUP BY {dims}"
    )


def _pct(part: str, whole: str) -> str:
    return f"CAST(round(CAST({part} AS DECIMAL(38, 15)) * 100 / NULLIF({whole}, 0), 2) AS DOUBLE)"


BRONZE_USERS_LOAD_SQL = _bronze("raw_users")
BRONZE_EVENTS_LOAD_SQL = _bronze("raw_events")
BRONZE_MARKETING_CLICKS_LOAD_SQL = _bronze("raw_marketing_clicks")
BRONZE_SUBSCRIPTIONS_LOAD_SQL = _bronze("raw_subscriptions")
BRONZE_FEATURE_FLAGS_LOAD_SQL = _bronze("raw_feature_flags")

SILVER_MARKETING_CLICKS_SQL = _query("SELECT * FROM silver_marketing_clicks")
SILVER_EVENTS_SQL = _query("SELECT * FROM silver_events")
SILVER_USERS_SQL = _query("SELECT * FROM silver_users")
SOURCE_ATTRIBUTION_SQL = _query("SELECT user_id, utm_source, utm_source_origin FROM silver_users")
SILVER_SUBSCRIPTIONS_SQL = _query("SELECT * FROM silver_subscriptions")
SILVER_FEATURE_FLAGS_SQL = _query("SELECT * FROM silver_feature_flags")
SILVER_QUICKSTART_EXPOSURE_SQL = _query("SELECT * FROM silver_quickstart_exposure")
SILVER_CAMPAIGN_TOUCHES_SQL = _query("SELECT * FROM silver_campaign_touches")

GOLD_USER_METRICS_SQL = _query("SELECT * FROM gold_user_metrics")
USER_EXPOSURES_SQL = _query(
    "SELECT user_id, signup_at, signup_date, signup_week, country, acquisition_channel, quickstart_exposed, "
    "quickstart_exposed_at, first_utm_campaign, touched_new_user, touched_retargeting, touched_promo_q3, "
    "touched_summer_sale, campaigns_touched_count, trial_campaign_exposed, exposure_group FROM gold_user_metrics"
)
USER_ACTIVATION_SQL = _query("SELECT DISTINCT user_id, activated, activated_at FROM gold_user_metrics")
USER_RETENTION_7D_SQL = _query("SELECT DISTINCT user_id, retained_7d FROM gold_user_metrics")
USER_EVENT_DEPTH_48H_SQL = _query("SELECT DISTINCT user_id, event_depth_48h FROM gold_user_metrics")
USER_TRIAL_START_SQL = _query("SELECT DISTINCT user_id, started_trial, trial_started_at FROM gold_user_metrics")
USER_PAID_CONVERSION_SQL = _query(
    "SELECT DISTINCT user_id, paid, paid_at, has_anomalous_subscription FROM gold_user_metrics"
)

DQ_ORPHAN_EVENTS_SQL = _query(
    "SELECT count(*) AS orphan_events FROM silver_events e "
    "WHERE NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.user_id = e.user_id)"
)
DQ_NULL_USER_EVENTS_SQL = _query(f"SELECT count(*) AS null_user_events FROM raw_events WHERE {_blank('user_id')}")
DQ_EVENTS_BEFORE_SIGNUP_SQL = _query(
    "SELECT count(*) AS events_before_signup FROM silver_events e JOIN silver_users u ON e.user_id = u.user_id "
    "WHERE e.event_ts < u.signup_at"
)
DQ_DUPLICATE_EVENTS_SQL = _query(
    "SELECT CAST(sum(n - 1) AS BIGINT) AS duplicate_event_rows FROM ("
    "SELECT count(*) AS n FROM silver_events WHERE user_id IS NOT NULL "
    "GROUP BY user_id, event_type, event_ts HAVING count(*) > 1)"
)
DQ_FLAGS_BEFORE_SIGNUP_SQL = _query(
    "SELECT count(*) AS flag_exposures_before_signup FROM silver_feature_flags f "
    "JOIN silver_users u ON f.user_id = u.user_id WHERE f.exposed_at < u.signup_at"
)
DQ_SUBSCRIPTION_ANOMALIES_SQL = _query(
    "SELECT count(*) AS subscription_anomalies FROM silver_subscriptions s "
    "JOIN silver_users u ON s.user_id = u.user_id WHERE s.start_date < u.signup_date"
)
DQ_UNLINKED_CLICKS_SQL = _query(
    "SELECT count(*) AS unlinked_marketing_clicks FROM silver_marketing_clicks WHERE user_id IS NULL"
)
DQ_ATTRIBUTION_BREAKDOWN_SQL = _query(
    "SELECT utm_source_origin, count(*) AS user_count FROM silver_users GROUP BY utm_source_origin"
)

CHECK_ROW_COUNT_SQL = _query(
    "SELECT 'Row Count Check' AS test_name, s.n AS silver_users, g.n AS gold_users, "
    "CASE WHEN s.n = g.n THEN 'PASS' ELSE 'FAIL' END AS status "
    "FROM (SELECT count(*) AS n FROM silver_users) s, (SELECT count(*) AS n FROM gold_user_metrics) g"
)
CHECK_UNIQUE_USERS_SQL = _query(
    "SELECT 'Duplicate User Check' AS test_name, count(*) AS total_rows, count(DISTINCT user_id) AS distinct_users, "
    "CASE WHEN count(*) = count(DISTINCT user_id) THEN 'PASS' ELSE 'FAIL' END AS status FROM gold_user_metrics"
)
CHECK_EVENT_DEPTH_SQL = _query(
    "SELECT 'Event Depth Check' AS test_name, min(event_depth_48h) AS min_depth, max(event_depth_48h) AS max_depth, "
    "CASE WHEN min(event_depth_48h) >= 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM gold_user_metrics"
)
CHECK_ACTIVATION_TIMING_SQL = _query(
    "SELECT 'Activation Timing Check' AS test_name, min(hours_to_activation) AS min_hours, "
    "max(hours_to_activation) AS max_hours, CASE WHEN min(hours_to_activation) >= 0 OR min(hours_to_activation) IS NULL "
    "THEN 'PASS' ELSE 'FAIL (Negative activation times detected)' END AS status FROM gold_user_metrics"
)
CHECK_FUNNEL_ANOMALIES_SQL = _query(
    "SELECT 'Funnel Anomaly Check' AS test_name, funnel_anomaly, count(*) AS user_count, "
    f"{_pct('count(*)', 'sum(count(*)) OVER ()')} AS pct_of_users "
    "FROM gold_user_metrics GROUP BY funnel_anomaly ORDER BY user_count DESC"
)

FUNNEL_BY_EXPOSURE_GROUP_SQL = _funnel("exposure_group")
FUNNEL_BY_CHANNEL_SQL = _funnel("acquisition_channel")
FUNNEL_BY_CHANNEL_AND_GROUP_SQL = _funnel("acquisition_channel, exposure_group")
ACTIVATION_RATE_BY_CHANNEL_SQL = _query(
    "SELECT acquisition_channel, count(*) AS users, CAST(sum(activated) AS BIGINT) AS activated_users, "
    "sum(activated) / count(*) AS activation_rate FROM gold_user_metrics GROUP BY acquisition_channel"
)
WEEKLY_SIGNUP_COHORTS_SQL = _query(
    "SELECT signup_week, count(*) AS users, CAST(sum(activated) AS BIGINT) AS activated_users, "
    "CAST(sum(retained_7d) AS BIGINT) AS retained_users, CAST(sum(started_trial) AS BIGINT) AS trial_users, "
    "CAST(sum(paid) AS BIGINT) AS paid_users, sum(paid) / count(*) AS paid_rate FROM gold_user_metrics GROUP BY signup_week"
)
DAILY_EVENTS_BY_TYPE_SQL = _query(
    "SELECT event_date, event_type, count(*) AS events, count(DISTINCT user_id) AS users "
    "FROM silver_events GROUP BY event_date, event_type"
)
SESSION_SUMMARY_SQL = _query(
    "SELECT user_id, session_id, count(*) AS events, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts, "
    "(epoch_us(max(event_ts)) - epoch_us(min(event_ts))) // 1000000 AS duration_seconds "
    "FROM silver_events WHERE session_id IS NOT NULL GROUP BY user_id, session_id"
)
TOP_USERS_BY_EVENTS_SQL = _query(
    "SELECT row_number() OVER (ORDER BY count(*) DESC, user_id) AS user_rank, user_id, count(*) AS events, "
    "min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts FROM silver_events GROUP BY user_id "
    "ORDER BY events DESC, user_id LIMIT 100"
)
SUBSCRIPTIONS_INVERTED_DATES_SQL = _query(
    "SELECT subscription_id, user_id, plan, start_date, end_date, CAST(start_date - end_date AS BIGINT) AS days_inverted "
    "FROM silver_subscriptions WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date < start_date"
)
PRE_SIGNUP_SHARE_BY_TYPE_SQL = _query(
    "SELECT e.event_type, count(*) AS events, count(*) FILTER (WHERE e.event_ts < s.first_signup) AS pre_signup_events, "
    f"{_pct('count(*) FILTER (WHERE e.event_ts < s.first_signup)', 'count(*)')} AS pre_signup_pct "
    "FROM silver_events e JOIN (SELECT user_id, min(signup_at) AS first_signup FROM silver_users "
    "WHERE signup_at IS NOT NULL GROUP BY user_id) s ON e.user_id = s.user_id GROUP BY e.event_type"
)


def _us_time(x: str) -> str:
    t = _trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}( [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?)?') "
        f"THEN coalesce(try_strptime({t}, '%m/%d/%Y %H:%M:%S'), try_strptime({t}, '%m/%d/%Y %H:%M'), "
        f"try_strptime({t}, '%m/%d/%Y')) END)"
    )


def _silver_events_variant(time_expr: str, type_expr: str) -> str:
    return _query(
        "SELECT event_id, user_id, event_type, event_ts, session_id, CAST(event_ts AS DATE) AS event_date FROM ("
        "SELECT *, row_number() OVER (PARTITION BY user_id, event_type, event_ts ORDER BY event_id, session_id NULLS FIRST) AS rn "
        f"FROM (SELECT event_id, user_id, {type_expr} AS event_type, session_id, {time_expr} AS event_ts FROM raw_events "
        f"WHERE NOT {_blank('event_id')} AND NOT {_blank('user_id')}) "
        f"WHERE event_ts > {FLOOR} AND event_ts <= {AS_OF}) WHERE rn = 1"
    )


_STATS = (
    "SELECT count(*) AS n, CAST(sum(activated) AS BIGINT) AS act, CAST(sum(started_trial) AS BIGINT) AS trials, "
    "CAST(sum(paid) AS BIGINT) AS paid, min(activated) AS min_a, max(activated) AS max_a, min(retained_7d) AS min_r, "
    "max(retained_7d) AS max_r, min(paid) AS min_p, max(paid) AS max_p, "
    "CAST(sum(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nu, "
    "CAST(sum(CASE WHEN activated IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS na, "
    "CAST(sum(CASE WHEN retained_7d IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nr, "
    "CAST(sum(CASE WHEN paid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS np, "
    "count(DISTINCT quickstart_exposed) AS qd, min(quickstart_exposed) AS qmin, max(quickstart_exposed) AS qmax "
    "FROM gold_user_metrics"
)
_FUNNEL_CHECK = "CHECK — Users may skip steps (non-linear funnel)"
_CHECK_SELECTS = {
    "check_metric_range": (
        "SELECT 'Metric Range Check' AS test_name, min_a AS min_activated, max_a AS max_activated, "
        "min_r AS min_retained, max_r AS max_retained, min_p AS min_paid, max_p AS max_paid, "
        "CASE WHEN min_a >= 0 AND max_a <= 1 AND min_r >= 0 AND max_r <= 1 AND min_p >= 0 AND max_p <= 1 "
        "THEN 'PASS' ELSE 'FAIL' END AS status FROM stats"
    ),
    "check_not_null": (
        "SELECT 'NULL Check - Key Columns' AS test_name, nu AS null_user_id, na AS null_activated, "
        "nr AS null_retained, np AS null_paid, CASE WHEN coalesce(nu, 0) + coalesce(na, 0) + coalesce(nr, 0) "
        "+ coalesce(np, 0) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM stats"
    ),
    "check_funnel_monotonic": (
        "SELECT 'Funnel Monotonicity Check' AS test_name, n AS total_signups, act AS activated, trials, paid, "
        f"CASE WHEN act <= n AND trials <= act AND paid <= trials THEN 'PASS' ELSE '{_FUNNEL_CHECK}' END AS status "
        "FROM stats"
    ),
    "check_binary_exposure": (
        "SELECT 'QuickStart Binary Check' AS test_name, qd AS distinct_values, qmin AS min_value, qmax AS max_value, "
        "CASE WHEN qd <= 2 AND qmin >= 0 AND qmax <= 1 THEN 'PASS' ELSE 'FAIL' END AS status FROM stats"
    ),
}


def _with_stats(select: str) -> str:
    return f"WITH {LAYERS_SQL}, stats AS ({_STATS})\n{select}"


CHECK_METRIC_RANGE_SQL = _with_stats(_CHECK_SELECTS["check_metric_range"])
CHECK_NOT_NULL_SQL = _with_stats(_CHECK_SELECTS["check_not_null"])
CHECK_FUNNEL_MONOTONIC_SQL = _with_stats(_CHECK_SELECTS["check_funnel_monotonic"])
CHECK_BINARY_EXPOSURE_SQL = _with_stats(_CHECK_SELECTS["check_binary_exposure"])

_STATUS_ONLY = [
    "SELECT test_name, status FROM (" + sql[len(f"WITH {LAYERS_SQL}\n"):] + ")"
    for sql in (CHECK_ROW_COUNT_SQL, CHECK_UNIQUE_USERS_SQL, CHECK_ACTIVATION_TIMING_SQL, CHECK_EVENT_DEPTH_SQL)
] + [f"SELECT test_name, status FROM ({sel})" for sel in _CHECK_SELECTS.values()]
VALIDATION_SUITE_SQL = _with_stats("\nUNION ALL\n".join(_STATUS_ONLY))

DQ_AUDIT_SUITE_SQL = _query(
    "SELECT (SELECT count(*) FROM silver_events e WHERE NOT EXISTS "
    "(SELECT 1 FROM silver_users u WHERE u.user_id = e.user_id)) AS orphan_events, "
    f"(SELECT count(*) FROM raw_events WHERE {_blank('user_id')}) AS null_user_events, "
    "(SELECT count(*) FROM silver_events e JOIN silver_users u ON e.user_id = u.user_id "
    "WHERE e.event_ts < u.signup_at) AS events_before_signup, "
    "(SELECT CAST(sum(n - 1) AS BIGINT) FROM (SELECT count(*) AS n FROM silver_events WHERE user_id IS NOT NULL "
    "GROUP BY user_id, event_type, event_ts HAVING count(*) > 1)) AS duplicate_event_rows, "
    "(SELECT count(*) FROM silver_feature_flags f JOIN silver_users u ON f.user_id = u.user_id "
    "WHERE f.exposed_at < u.signup_at) AS flag_exposures_before_signup, "
    "(SELECT count(*) FROM silver_subscriptions s JOIN silver_users u ON s.user_id = u.user_id "
    "WHERE s.start_date < u.signup_date) AS subscription_anomalies, "
    "(SELECT count(*) FROM silver_marketing_clicks WHERE user_id IS NULL) AS unlinked_marketing_clicks"
)
DQ_UTM_MISMATCH_SQL = _query(
    "SELECT count(*) AS linked_clicks, "
    f"count(*) FILTER (WHERE lower({_trim('c.utm_source')}) <> lower({_trim('u.utm_source')})) AS mismatched_clicks, "
    f"{_pct('count(*) FILTER (WHERE lower(' + _trim('c.utm_source') + ') <> lower(' + _trim('u.utm_source') + '))', 'count(*)')} "
    "AS mismatch_pct FROM silver_marketing_clicks c JOIN silver_users u ON c.user_id = u.user_id "
    "WHERE c.utm_source IS NOT NULL AND u.utm_source_origin = 'user_table'"
)


def _issue(name: str, affected: str, total: str, source: str) -> str:
    return (
        f"SELECT '{name}' AS issue, CAST({affected} AS BIGINT) AS affected, CAST({total} AS BIGINT) AS total, "
        f"{_pct(affected, total)} AS rate_pct FROM {source}"
    )


DQ_ISSUE_RATES_SQL = _query(
    "\nUNION ALL\n".join(
        [
            _issue("missing_user_events", f"count(*) FILTER (WHERE {_blank('user_id')})", "count(*)", "raw_events"),
            _issue(
                "duplicate_events",
                "(SELECT count(*) FROM candidate_events) - (SELECT count(*) FROM silver_events)",
                "(SELECT count(*) FROM candidate_events)",
                "(SELECT 1)",
            ),
            _issue("unknown_source_users", "count(*) FILTER (WHERE utm_source_origin = 'unknown')", "count(*)", "silver_users"),
            _issue("unlinked_clicks", "count(*) FILTER (WHERE user_id IS NULL)", "count(*)", "silver_marketing_clicks"),
            _issue(
                "pre_signup_events",
                "count(*) FILTER (WHERE e.event_ts < s.first_signup)",
                "count(*)",
                "silver_events e JOIN (SELECT user_id, min(signup_at) AS first_signup FROM silver_users "
                "WHERE signup_at IS NOT NULL GROUP BY user_id) s ON e.user_id = s.user_id",
            ),
            _issue("anomalous_subscriptions", "count(*) FILTER (WHERE is_anomalous = 1)", "count(*)", "silver_subscriptions"),
        ]
    )
)

FUNNEL_BY_ATTRIBUTION_ORIGIN_SQL = _query(
    "SELECT o.utm_source_origin, count(*) AS users, avg(g.activated) AS activation_rate, "
    "avg(g.retained_7d) AS retention_rate, avg(g.started_trial) AS trial_rate, avg(g.paid) AS paid_rate, "
    "avg(g.trial_to_paid) AS trial_to_paid_rate FROM gold_user_metrics g LEFT JOIN "
    "(SELECT user_id, min(utm_source_origin) AS utm_source_origin FROM silver_users GROUP BY user_id) o "
    "ON g.user_id = o.user_id GROUP BY o.utm_source_origin"
)
_METRICS = ("activation_rate", "retention_rate", "trial_rate", "paid_rate", "trial_to_paid_rate")
LIFT_VS_CONTROL_SQL = _query(
    "SELECT g.exposure_group, g.metric, g.rate AS group_rate, c.rate AS control_rate, g.rate - c.rate AS lift, "
    "g.users AS group_users, c.users AS control_users FROM ("
    + " UNION ALL ".join(
        f"SELECT exposure_group, '{m}' AS metric, {m} AS rate, users FROM ("
        "SELECT exposure_group, count(*) AS users, avg(activated) AS activation_rate, avg(retained_7d) AS retention_rate, "
        "avg(started_trial) AS trial_rate, avg(paid) AS paid_rate, avg(trial_to_paid) AS trial_to_paid_rate "
        "FROM gold_user_metrics GROUP BY exposure_group)"
        for m in _METRICS
    )
    + ") g JOIN ("
    + " UNION ALL ".join(
        f"SELECT '{m}' AS metric, {m} AS rate, users FROM (SELECT count(*) AS users, avg(activated) AS activation_rate, "
        "avg(retained_7d) AS retention_rate, avg(started_trial) AS trial_rate, avg(paid) AS paid_rate, "
        "avg(trial_to_paid) AS trial_to_paid_rate FROM gold_user_metrics WHERE exposure_group = 'control' "
        "HAVING count(*) > 0)"
        for m in _METRICS
    )
    + ") c ON g.metric = c.metric WHERE g.exposure_group <> 'control'"
)

TIME_TO_ACTIVATION_PERCENTILES_SQL = _query(
    "SELECT exposure_group, count(*) AS activated_rows, "
    "min(hours_to_activation) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_hours, "
    "min(hours_to_activation) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90_hours, "
    "avg(hours_to_activation) AS mean_hours FROM ("
    "SELECT exposure_group, hours_to_activation, "
    "CASE WHEN hours_to_activation IS NOT NULL THEN row_number() OVER (PARTITION BY exposure_group, "
    "hours_to_activation IS NULL ORDER BY hours_to_activation) END AS rn, "
    "count(hours_to_activation) OVER (PARTITION BY exposure_group) AS n FROM gold_user_metrics WHERE activated = 1) "
    "GROUP BY exposure_group"
)


def _periodic(days: int, periods: int) -> str:
    return (
        "anchors AS (SELECT user_id, min(signup_at) AS s FROM silver_users WHERE signup_at IS NOT NULL GROUP BY user_id), "
        f"eligible AS (SELECT a.user_id, a.s, r.n FROM anchors a, range(0, {periods}) r(n) "
        f"WHERE a.s + to_days(CAST({days} * (r.n + 1) AS INTEGER)) <= {AS_OF}), "
        "active AS (SELECT DISTINCT e.user_id, "
        f"(epoch_us(e.event_ts) - epoch_us(a.s)) // {days * 86_400_000_000} AS n "
        "FROM silver_events e JOIN anchors a ON e.user_id = a.user_id "
        f"WHERE e.event_ts >= a.s AND e.event_ts < a.s + to_days({days * periods})) "
    )


COHORT_RETENTION_MATRIX_SQL = (
    f"WITH {LAYERS_SQL}, {_periodic(7, 13)}, "
    "cohorts AS (SELECT CAST(CAST(s AS DATE) - CAST(dayofweek(CAST(s AS DATE)) AS INTEGER) AS TIMESTAMP) AS cohort_week, "
    "count(*) AS cohort_users FROM anchors GROUP BY 1) "
    "SELECT c.cohort_week, m.week_number, c.cohort_users, m.eligible_users, m.active_users, "
    f"{_pct('m.active_users', 'm.eligible_users')} AS retention_pct FROM ("
    "SELECT CAST(CAST(el.s AS DATE) - CAST(dayofweek(CAST(el.s AS DATE)) AS INTEGER) AS TIMESTAMP) AS cohort_week, "
    "el.n AS week_number, count(*) AS eligible_users, count(ac.user_id) AS active_users "
    "FROM eligible el LEFT JOIN active ac ON el.user_id = ac.user_id AND el.n = ac.n GROUP BY 1, 2) m "
    "JOIN cohorts c ON m.cohort_week = c.cohort_week"
)
RETENTION_CURVE_BY_DAY_SQL = (
    f"WITH {LAYERS_SQL}, {_periodic(1, 29)} "
    "SELECT el.n AS day_number, count(*) AS eligible_users, count(ac.user_id) AS active_users, "
    "count(ac.user_id) / count(*) AS active_share "
    "FROM eligible el LEFT JOIN active ac ON el.user_id = ac.user_id AND el.n = ac.n GROUP BY el.n"
)
DAILY_ACTIVE_USERS_SQL = _query(
    "SELECT event_date, count(*) AS events, count(DISTINCT user_id) AS active_users, "
    "count(DISTINCT user_id) FILTER (WHERE user_id IN (SELECT user_id FROM silver_users)) AS known_active_users "
    "FROM silver_events GROUP BY event_date"
)
ROLLING_ACTIVE_USERS_SQL = _query(
    "SELECT CAST(d.day AS DATE) AS activity_date, "
    "count(DISTINCT e.user_id) FILTER (WHERE e.event_date = CAST(d.day AS DATE)) AS dau, "
    "count(DISTINCT e.user_id) FILTER (WHERE e.event_date > CAST(d.day AS DATE) - 7) AS wau, "
    "count(DISTINCT e.user_id) AS mau "
    "FROM (SELECT unnest(generate_series(CAST(min(event_date) AS TIMESTAMP), CAST(max(event_date) AS TIMESTAMP), "
    "INTERVAL 1 DAY)) AS day FROM silver_events) d "
    "LEFT JOIN silver_events e ON e.event_date <= CAST(d.day AS DATE) AND e.event_date > CAST(d.day AS DATE) - 28 "
    "GROUP BY d.day"
)
FLAG_EXPOSURE_SUMMARY_SQL = _query(
    "SELECT f.flag_name, count(*) AS exposures, count(DISTINCT f.user_id) AS users, "
    "count(DISTINCT f.user_id) FILTER (WHERE f.exposed_at < s.first_signup) AS users_exposed_before_signup "
    "FROM silver_feature_flags f LEFT JOIN (SELECT user_id, min(signup_at) AS first_signup FROM silver_users "
    "WHERE signup_at IS NOT NULL GROUP BY user_id) s ON f.user_id = s.user_id GROUP BY f.flag_name"
)
_PAID_IDS = "(SELECT DISTINCT user_id FROM gold_user_metrics WHERE paid = 1)"
CAMPAIGN_FIRST_VS_ANY_TOUCH_SQL = _query(
    "SELECT a.utm_campaign, coalesce(f.first_touch_users, 0) AS first_touch_users, a.any_touch_users, "
    "coalesce(f.paid_first_touch_users, 0) AS paid_first_touch_users, a.paid_any_touch_users FROM ("
    "SELECT utm_campaign, count(*) AS any_touch_users, "
    f"count(*) FILTER (WHERE user_id IN {_PAID_IDS}) AS paid_any_touch_users FROM ("
    "SELECT DISTINCT utm_campaign, user_id FROM silver_marketing_clicks "
    "WHERE user_id IS NOT NULL AND utm_campaign IS NOT NULL) GROUP BY utm_campaign) a LEFT JOIN ("
    "SELECT first_utm_campaign AS utm_campaign, count(*) AS first_touch_users, "
    f"count(*) FILTER (WHERE user_id IN {_PAID_IDS}) AS paid_first_touch_users FROM silver_campaign_touches "
    "GROUP BY first_utm_campaign) f ON a.utm_campaign = f.utm_campaign"
)
CAMPAIGN_TOUCH_OVERLAP_SQL = _query(
    "SELECT x.utm_campaign AS campaign_a, y.utm_campaign AS campaign_b, count(*) AS users FROM "
    "(SELECT DISTINCT user_id, utm_campaign FROM silver_marketing_clicks WHERE user_id IS NOT NULL AND utm_campaign IS NOT NULL) x "
    "JOIN (SELECT DISTINCT user_id, utm_campaign FROM silver_marketing_clicks WHERE user_id IS NOT NULL AND utm_campaign IS NOT NULL) y "
    "ON x.user_id = y.user_id AND x.utm_campaign < y.utm_campaign GROUP BY 1, 2"
)
LINEAR_CAMPAIGN_CREDIT_SQL = _query(
    "SELECT utm_campaign, count(*) AS credited_users, sum(1.0 / k) AS credit FROM ("
    "SELECT q.user_id, q.utm_campaign, count(*) OVER (PARTITION BY q.user_id) AS k FROM ("
    "SELECT DISTINCT c.user_id, c.utm_campaign FROM silver_marketing_clicks c JOIN "
    "(SELECT DISTINCT user_id, paid_at FROM gold_user_metrics WHERE paid_at IS NOT NULL) p ON c.user_id = p.user_id "
    "WHERE c.utm_campaign IS NOT NULL AND c.clicked_at IS NOT NULL AND CAST(c.clicked_at AS DATE) <= p.paid_at) q) "
    "GROUP BY utm_campaign"
)
_BOOKED = (
    "(SELECT subscription_id, user_id, lower(" + _trim("plan") + ") AS plan, CAST(amount AS DECIMAL(38, 9)) AS amount, "
    "upper(" + _trim("currency") + ") AS currency FROM (SELECT DISTINCT * FROM raw_subscriptions) "
    "WHERE NOT " + _blank("subscription_id") + ")"
)
REVENUE_BY_PLAN_CURRENCY_SQL = _query(
    "SELECT plan, currency, count(*) AS subscriptions, CAST(sum(amount) AS DECIMAL(38, 9)) AS total_amount, "
    "CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38, 9)) AS refund_amount "
    f"FROM {_BOOKED} GROUP BY plan, currency"
)
REVENUE_BY_CHANNEL_SQL = _query(
    "SELECT c.acquisition_channel, b.currency, count(DISTINCT b.user_id) AS paying_users, count(*) AS subscriptions, "
    f"CAST(sum(b.amount) AS DECIMAL(38, 9)) AS total_amount FROM {_BOOKED} b LEFT JOIN "
    "(SELECT user_id, min(utm_source) AS acquisition_channel FROM silver_users GROUP BY user_id) c "
    "ON b.user_id = c.user_id GROUP BY c.acquisition_channel, b.currency"
)
PAID_CONVERSION_EXCLUDING_ANOMALIES_SQL = _query(
    "SELECT u.user_id, CAST(CASE WHEN p.user_id IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS paid, p.paid_at "
    "FROM (SELECT DISTINCT user_id FROM silver_users) u LEFT JOIN (SELECT user_id, min(start_date) AS paid_at "
    "FROM silver_subscriptions WHERE user_id IS NOT NULL AND is_anomalous = 0 GROUP BY user_id) p ON u.user_id = p.user_id"
)
EVENTS_PRE_SIGNUP_FLAGGED_SQL = _query(
    "SELECT e.*, e.event_ts < s.first_signup AS is_pre_signup FROM silver_events e LEFT JOIN "
    "(SELECT user_id, min(signup_at) AS first_signup FROM silver_users WHERE signup_at IS NOT NULL GROUP BY user_id) s "
    "ON e.user_id = s.user_id"
)
SILVER_EVENTS_LENIENT_PARSE_SQL = _silver_events_variant(
    f"coalesce({_event_time('event_ts')}, {_us_time('event_ts')})", "event_type"
)
SILVER_EVENTS_NORMALIZED_LABELS_SQL = _silver_events_variant(_event_time("event_ts"), f"lower({_trim('event_type')})")
EVENT_TIME_FORMAT_PROFILE_SQL = _query(
    "SELECT format, count(*) AS rows, CAST(CASE WHEN format IN ('epoch_ms', 'iso') THEN 1 ELSE 0 END AS BIGINT) "
    f"AS parsed_by_silver, {_pct('count(*)', 'sum(count(*)) OVER ()')} AS share_pct FROM ("
    "SELECT CASE WHEN event_ts IS NULL THEN 'null' "
    "WHEN regexp_full_match(event_ts, '[0-9]{13}') THEN 'epoch_ms' "
    "WHEN regexp_full_match(event_ts, '[0-9]{10}') THEN 'epoch_s' "
    f"WHEN {_iso('event_ts', False)} IS NOT NULL THEN 'iso' "
    "WHEN regexp_full_match(event_ts, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') THEN 'us' "
    "ELSE 'other' END AS format FROM raw_events) GROUP BY format"
)
SILVER_EVENTS_REJECTS_SQL = _query(
    "SELECT event_id, user_id, event_type, event_ts, session_id, reason, parsed_ts FROM ("
    "SELECT *, CASE "
    f"WHEN {_blank('event_id')} THEN 'missing_event_id' "
    f"WHEN {_blank('user_id')} THEN 'missing_user_id' "
    "WHEN parsed_ts IS NULL THEN 'unparseable_time' "
    f"WHEN parsed_ts <= {FLOOR} OR parsed_ts > {AS_OF} THEN 'implausible_time' "
    "WHEN row_number() OVER (PARTITION BY user_id, event_type, parsed_ts, "
    f"(NOT {_blank('event_id')} AND NOT {_blank('user_id')} AND parsed_ts > {FLOOR} AND parsed_ts <= {AS_OF}) "
    "ORDER BY event_id, session_id NULLS FIRST, event_ts) > 1 THEN 'duplicate' END AS reason "
    f"FROM (SELECT *, {_event_time('event_ts')} AS parsed_ts FROM raw_events)) WHERE reason IS NOT NULL"
)
INACTIVITY_SESSIONS_SQL = _query(
    "SELECT user_id, session_number, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events, "
    "(epoch_us(max(event_ts)) - epoch_us(min(event_ts))) // 1000000 AS duration_seconds FROM ("
    "SELECT user_id, event_ts, sum(CASE WHEN prev IS NULL OR epoch_us(event_ts) - epoch_us(prev) > 1800000000 "
    "THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS session_number "
    "FROM (SELECT user_id, event_ts, event_id, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS prev "
    "FROM silver_events)) GROUP BY user_id, session_number"
)
HOURLY_EVENT_COUNTS_STREAM_SQL = _query(
    "SELECT date_trunc('hour', event_ts) AS window_start, event_type, count(*) AS events FROM silver_events GROUP BY 1, 2"
)
ACTIVATION_COUNTS_STREAM_SQL = _query(
    "SELECT CAST(activated_at AS DATE) AS activation_date, count(*) AS newly_activated_users FROM "
    "(SELECT DISTINCT user_id, activated_at FROM gold_user_metrics WHERE activated_at IS NOT NULL) GROUP BY 1"
)
_SILVER_TABLES = (
    "bronze_users", "bronze_events", "bronze_marketing_clicks", "bronze_subscriptions", "bronze_feature_flags",
    "silver_marketing_clicks", "silver_events", "silver_feature_flags", "silver_users",
    "silver_campaign_touches", "silver_quickstart_exposure", "silver_subscriptions",
)
_RAW_OF = {
    "bronze_users": "raw_users", "bronze_events": "raw_events", "bronze_marketing_clicks": "raw_marketing_clicks",
    "bronze_subscriptions": "raw_subscriptions", "bronze_feature_flags": "raw_feature_flags",
}
SILVER_REFRESH_SQL = _query(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {_RAW_OF.get(t, t)}" for t in _SILVER_TABLES
    )
)

EXPOSURE_GROUP_BALANCE_SQL = _query(
    "SELECT exposure_group, acquisition_channel, count(*) AS users, "
    "CAST(sum(count(*)) OVER (PARTITION BY exposure_group) AS BIGINT) AS group_users, "
    f"{_pct('count(*)', 'sum(count(*)) OVER (PARTITION BY exposure_group)')} AS share_pct "
    "FROM gold_user_metrics GROUP BY exposure_group, acquisition_channel"
)
QUICKSTART_EXPOSURE_TIMING_SQL = _query(
    "SELECT acquisition_channel, count(*) AS exposed_users, "
    "count(*) FILTER (WHERE quickstart_exposed_at < signup_at) AS exposed_before_signup, "
    "min(h) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_hours, min(h) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90_hours "
    "FROM (SELECT acquisition_channel, quickstart_exposed_at, signup_at, "
    "(epoch_us(quickstart_exposed_at) - epoch_us(signup_at)) // 3600000000 AS h, "
    "row_number() OVER (PARTITION BY acquisition_channel ORDER BY "
    "(epoch_us(quickstart_exposed_at) - epoch_us(signup_at)) // 3600000000) AS rn, "
    "count(*) OVER (PARTITION BY acquisition_channel) AS n FROM gold_user_metrics "
    "WHERE quickstart_exposed = 1 AND quickstart_exposed_at IS NOT NULL AND signup_at IS NOT NULL) "
    "GROUP BY acquisition_channel"
)

TRIAL_TO_PAID_LAG_SQL = _query(
    "SELECT exposure_group, count(*) AS trial_payers, "
    "min(lag) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_days, min(lag) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90_days, "
    "avg(lag) AS mean_days FROM (SELECT exposure_group, lag, "
    "row_number() OVER (PARTITION BY exposure_group ORDER BY lag) AS rn, "
    "count(*) OVER (PARTITION BY exposure_group) AS n FROM ("
    "SELECT exposure_group, CAST(paid_at - CAST(trial_started_at AS DATE) AS BIGINT) AS lag FROM gold_user_metrics "
    "WHERE started_trial = 1 AND paid_at IS NOT NULL)) GROUP BY exposure_group"
)

TRIAL_CAMPAIGN_WINDOW_FUNNEL_SQL = _query(
    "SELECT t.click_timing, count(*) AS users, avg(g.activated) AS activation_rate, avg(g.retained_7d) AS retention_rate, "
    "avg(g.started_trial) AS trial_rate, avg(g.paid) AS paid_rate, avg(g.trial_to_paid) AS trial_to_paid_rate "
    "FROM gold_user_metrics g JOIN (SELECT c.user_id, CASE WHEN c.first_click IS NULL OR s.signup IS NULL THEN 'unknown_time' "
    "WHEN c.first_click <= s.signup THEN 'pre_signup' ELSE 'post_signup' END AS click_timing "
    "FROM (SELECT user_id, min(clicked_at) AS first_click FROM silver_marketing_clicks "
    "WHERE user_id IS NOT NULL AND utm_campaign = 'promo_q3' GROUP BY user_id) c "
    "LEFT JOIN (SELECT user_id, min(signup_at) AS signup FROM silver_users WHERE signup_at IS NOT NULL GROUP BY user_id) s "
    "ON c.user_id = s.user_id) t ON g.user_id = t.user_id GROUP BY t.click_timing"
)

ACTIVATION_MILESTONE_COMPARISON_SQL = f"""WITH {LAYERS_SQL},
signups AS (SELECT user_id, min(signup_at) AS s, min(signup_at) + INTERVAL 168 HOUR AS e FROM silver_users
    WHERE signup_at IS NOT NULL GROUP BY user_id),
counted AS (SELECT s.*, p.paid FROM signups s
    JOIN (SELECT DISTINCT user_id, paid, paid_at FROM gold_user_metrics) p ON s.user_id = p.user_id
    WHERE e <= {AS_OF} AND (paid = 0 OR paid_at > CAST(e AS DATE))),
reached AS (SELECT DISTINCT lower({_trim('event_type')}) AS event_type, c.user_id, c.paid FROM silver_events v
    JOIN counted c ON v.user_id = c.user_id WHERE event_ts >= s AND event_ts < e AND event_type IS NOT NULL)
SELECT event_type, count(*) AS users_reached, (SELECT count(*) FROM counted) - count(*) AS users_not_reached,
    sum(paid) / count(*) AS paid_rate_reached,
    ((SELECT sum(paid) FROM counted) - sum(paid)) / nullif((SELECT count(*) FROM counted) - count(*), 0)
        AS paid_rate_not_reached
FROM reached GROUP BY event_type"""

REFERENCE_SQL = {
    "bronze_users_load": BRONZE_USERS_LOAD_SQL,
    "bronze_events_load": BRONZE_EVENTS_LOAD_SQL,
    "bronze_marketing_clicks_load": BRONZE_MARKETING_CLICKS_LOAD_SQL,
    "bronze_subscriptions_load": BRONZE_SUBSCRIPTIONS_LOAD_SQL,
    "bronze_feature_flags_load": BRONZE_FEATURE_FLAGS_LOAD_SQL,
    "silver_marketing_clicks": SILVER_MARKETING_CLICKS_SQL,
    "silver_events": SILVER_EVENTS_SQL,
    "silver_users": SILVER_USERS_SQL,
    "source_attribution": SOURCE_ATTRIBUTION_SQL,
    "silver_subscriptions": SILVER_SUBSCRIPTIONS_SQL,
    "silver_feature_flags": SILVER_FEATURE_FLAGS_SQL,
    "silver_quickstart_exposure": SILVER_QUICKSTART_EXPOSURE_SQL,
    "silver_campaign_touches": SILVER_CAMPAIGN_TOUCHES_SQL,
    "gold_user_metrics": GOLD_USER_METRICS_SQL,
    "user_exposures": USER_EXPOSURES_SQL,
    "user_activation": USER_ACTIVATION_SQL,
    "user_retention_7d": USER_RETENTION_7D_SQL,
    "user_event_depth_48h": USER_EVENT_DEPTH_48H_SQL,
    "user_trial_start": USER_TRIAL_START_SQL,
    "user_paid_conversion": USER_PAID_CONVERSION_SQL,
    "dq_orphan_events": DQ_ORPHAN_EVENTS_SQL,
    "dq_null_user_events": DQ_NULL_USER_EVENTS_SQL,
    "dq_events_before_signup": DQ_EVENTS_BEFORE_SIGNUP_SQL,
    "dq_duplicate_events": DQ_DUPLICATE_EVENTS_SQL,
    "dq_flags_before_signup": DQ_FLAGS_BEFORE_SIGNUP_SQL,
    "dq_subscription_anomalies": DQ_SUBSCRIPTION_ANOMALIES_SQL,
    "dq_unlinked_clicks": DQ_UNLINKED_CLICKS_SQL,
    "dq_attribution_breakdown": DQ_ATTRIBUTION_BREAKDOWN_SQL,
    "check_row_count": CHECK_ROW_COUNT_SQL,
    "check_unique_users": CHECK_UNIQUE_USERS_SQL,
    "check_event_depth": CHECK_EVENT_DEPTH_SQL,
    "check_activation_timing": CHECK_ACTIVATION_TIMING_SQL,
    "check_funnel_anomalies": CHECK_FUNNEL_ANOMALIES_SQL,
    "funnel_by_exposure_group": FUNNEL_BY_EXPOSURE_GROUP_SQL,
    "funnel_by_channel": FUNNEL_BY_CHANNEL_SQL,
    "funnel_by_channel_and_group": FUNNEL_BY_CHANNEL_AND_GROUP_SQL,
    "activation_rate_by_channel": ACTIVATION_RATE_BY_CHANNEL_SQL,
    "weekly_signup_cohorts": WEEKLY_SIGNUP_COHORTS_SQL,
    "daily_events_by_type": DAILY_EVENTS_BY_TYPE_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "top_users_by_events": TOP_USERS_BY_EVENTS_SQL,
    "subscriptions_inverted_dates": SUBSCRIPTIONS_INVERTED_DATES_SQL,
    "pre_signup_share_by_type": PRE_SIGNUP_SHARE_BY_TYPE_SQL,
    "check_metric_range": CHECK_METRIC_RANGE_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_funnel_monotonic": CHECK_FUNNEL_MONOTONIC_SQL,
    "check_binary_exposure": CHECK_BINARY_EXPOSURE_SQL,
    "validation_suite": VALIDATION_SUITE_SQL,
    "dq_audit_suite": DQ_AUDIT_SUITE_SQL,
    "dq_utm_mismatch": DQ_UTM_MISMATCH_SQL,
    "dq_issue_rates": DQ_ISSUE_RATES_SQL,
    "funnel_by_attribution_origin": FUNNEL_BY_ATTRIBUTION_ORIGIN_SQL,
    "lift_vs_control": LIFT_VS_CONTROL_SQL,
    "time_to_activation_percentiles": TIME_TO_ACTIVATION_PERCENTILES_SQL,
    "cohort_retention_matrix": COHORT_RETENTION_MATRIX_SQL,
    "retention_curve_by_day": RETENTION_CURVE_BY_DAY_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "rolling_active_users": ROLLING_ACTIVE_USERS_SQL,
    "flag_exposure_summary": FLAG_EXPOSURE_SUMMARY_SQL,
    "campaign_first_vs_any_touch": CAMPAIGN_FIRST_VS_ANY_TOUCH_SQL,
    "campaign_touch_overlap": CAMPAIGN_TOUCH_OVERLAP_SQL,
    "linear_campaign_credit": LINEAR_CAMPAIGN_CREDIT_SQL,
    "revenue_by_plan_currency": REVENUE_BY_PLAN_CURRENCY_SQL,
    "revenue_by_channel": REVENUE_BY_CHANNEL_SQL,
    "paid_conversion_excluding_anomalies": PAID_CONVERSION_EXCLUDING_ANOMALIES_SQL,
    "events_pre_signup_flagged": EVENTS_PRE_SIGNUP_FLAGGED_SQL,
    "silver_events_lenient_parse": SILVER_EVENTS_LENIENT_PARSE_SQL,
    "silver_events_normalized_labels": SILVER_EVENTS_NORMALIZED_LABELS_SQL,
    "event_time_format_profile": EVENT_TIME_FORMAT_PROFILE_SQL,
    "silver_events_rejects": SILVER_EVENTS_REJECTS_SQL,
    "inactivity_sessions": INACTIVITY_SESSIONS_SQL,
    "full_refresh": GOLD_USER_METRICS_SQL,
    "silver_refresh": SILVER_REFRESH_SQL,
    "activation_milestone_comparison": ACTIVATION_MILESTONE_COMPARISON_SQL,
    "exposure_group_balance": EXPOSURE_GROUP_BALANCE_SQL,
    "quickstart_exposure_timing": QUICKSTART_EXPOSURE_TIMING_SQL,
    "trial_to_paid_lag": TRIAL_TO_PAID_LAG_SQL,
    "trial_campaign_window_funnel": TRIAL_CAMPAIGN_WINDOW_FUNNEL_SQL,
}
