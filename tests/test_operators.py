"""Operators and reports against brute-force Python versions on the smallest data folder."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cohortlake import Lake
from cohortlake.config import Settings
from cohortlake.operators.joins import JoinPolicy, keyed_join
from cohortlake.operators.sessions import inactivity_sessions
from cohortlake.plans import activity, identity, marketing


@pytest.fixture(scope="module")
def lake(spark, small_dir):
    return Lake.from_folder(spark, small_dir)


@pytest.fixture(scope="module")
def events(lake):
    return [r.asDict() for r in lake.silver_events.collect()]


def test_silver_events_unique_per_key(lake):
    df = lake.silver_events
    assert df.count() == df.select("user_id", "event_type", "event_ts").distinct().count()


def test_inactivity_sessions_brute_force(lake, events):
    per_user = defaultdict(list)
    for e in events:
        per_user[e["user_id"]].append(e["event_ts"])
    expected = set()
    for uid, times in per_user.items():
        times.sort()
        n, start, prev, count = 0, None, None, 0
        for t in times:
            if prev is None or (t - prev) > dt.timedelta(minutes=30):
                if prev is not None:
                    expected.add((uid, n, start, prev, count))
                n, start, count = n + 1, t, 0
            prev, count = t, count + 1
        expected.add((uid, n, start, prev, count))
    got = {
        (r.user_id, r.session_number, r.session_start, r.session_end, r.events)
        for r in inactivity_sessions(lake.silver_events).collect()
    }
    assert got == expected


def test_rolling_active_users_brute_force(lake, events):
    days = defaultdict(set)
    for e in events:
        days[e["event_date"]].add(e["user_id"])
    lo, hi = min(days), max(days)
    rows = {r.activity_date: r for r in activity.rolling_active_users(lake.silver_events).collect()}
    assert len(rows) == (hi - lo).days + 1
    d = lo
    while d <= hi:
        def active(n):
            out = set()
            for k in range(n):
                out |= days.get(d - dt.timedelta(days=k), set())
            return len(out)
        r = rows[d]
        assert (r.dau, r.wau, r.mau) == (active(1), active(7), active(28)), d
        d += dt.timedelta(days=1)


def test_campaign_overlap_brute_force(lake):
    clicks = lake.silver_marketing_clicks.where(F.col("user_id").isNotNull() & F.col("utm_campaign").isNotNull()).collect()
    sets = defaultdict(set)
    for c in clicks:
        sets[c.user_id].add(c.utm_campaign)
    expected = defaultdict(int)
    for cs in sets.values():
        for a, b in combinations(sorted(cs), 2):
            expected[(a, b)] += 1
    got = {(r.campaign_a, r.campaign_b): r.users for r in marketing.campaign_touch_overlap(lake.silver_marketing_clicks).collect()}
    assert got == dict(expected)


def test_duplicate_account_clusters_brute_force(lake):
    users = lake.silver_users.collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_attr = defaultdict(list)
    for u in users:
        parent.setdefault(u.user_id, u.user_id)
        if u.email:
            by_attr["e:" + u.email].append(u.user_id)
        if u.external_id and u.external_id.strip():
            by_attr["x:" + u.external_id.strip()].append(u.user_id)
    for ids in by_attr.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for uid in parent:
        groups[find(uid)].add(uid)
    expected = {(u, min(g), len(g)) for g in groups.values() if len(g) > 1 for u in g}
    got = {tuple(r) for r in identity.duplicate_account_clusters(lake.silver_users, lake.policy("raw_users")).collect()}
    assert got == expected


def test_sample_per_type_is_exact_and_reproducible(lake, events):
    per_type = defaultdict(int)
    for e in events:
        per_type[e["event_type"]] += 1
    sample = activity.event_sample_by_type(lake.silver_events, per_type=5, seed=7)
    rows = sample.collect()
    counts = defaultdict(int)
    for r in rows:
        counts[r.event_type] += 1
    assert counts == {k: min(5, v) for k, v in per_type.items()}
    assert len({tuple(r) for r in rows}) == len(rows)
    again = activity.event_sample_by_type(lake.silver_events, per_type=5, seed=7).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_approx_distinct_within_five_percent(lake):
    exact = {r.event_date: r.n for r in lake.silver_events.groupBy("event_date").agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in activity.approx_daily_distinct_users(lake.silver_events).collect():
        assert abs(r.approx_users - exact[r.event_date]) <= 0.05 * exact[r.event_date]


def test_keyed_join_split_matches_broadcast(spark):
    facts = spark.createDataFrame(
        [("hot", i) for i in range(50)] + [("cold", 1), (None, 2)], "user_id string, v long"
    )
    dims = spark.createDataFrame([("hot", "H"), ("hot", "H2"), ("cold", "C")], "user_id string, d string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = keyed_join(facts, dims, "user_id", how, JoinPolicy(3), spread=["v"])
        split = keyed_join(facts, dims, "user_id", how, JoinPolicy(None, 0, 10), spread=["v"])
        assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, split.collect()), key=str), how


def test_cohort_matrix_counts_are_consistent(lake):
    rows = activity.cohort_retention_matrix(lake.silver_events, lake.silver_users, lake.settings, lake.policy("raw_users")).collect()
    assert rows
    for r in rows:
        assert 0 <= r.active_users <= r.eligible_users <= r.cohort_users
        assert 0 <= r.week_number <= 12


def test_report_results_do_not_depend_on_partitioning(spark, small_dir):
    a = Lake.from_folder(spark, small_dir).gold_user_metrics
    b = Lake.from_folder(spark, small_dir, Settings(broadcast_max_rows=0, skew_split_rows=5)).gold_user_metrics
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.select(*a.columns).collect()), key=str)


def test_hot_key_rows_spread_over_many_partitions(spark):
    """One account with most of the rows lands in many shuffle partitions, not one."""
    facts = spark.range(4000).select(
        F.when(F.col("id") < 3000, F.lit("bot")).otherwise(F.concat(F.lit("u"), (F.col("id") % 50).cast("string"))).alias("user_id"),
        F.col("id").alias("v"),
    )
    dims = spark.range(50).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("user_id")).unionByName(
        spark.createDataFrame([("bot",)], "user_id string")
    ).withColumn("d", F.lit(1))
    # Compare shuffle placement: no adaptive re-planning and no automatic broadcast.
    previous = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = keyed_join(facts, dims, "user_id", "inner", JoinPolicy(None, 0, 300), spread=["v"])
        parts = joined.where(F.col("user_id") == "bot").select(F.spark_partition_id().alias("p")).distinct().count()
        plain = facts.join(dims, "user_id").where(F.col("user_id") == "bot").select(F.spark_partition_id().alias("p"))
        assert joined.count() == 4000
        assert parts >= 4
        assert plain.distinct().count() == 1
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
