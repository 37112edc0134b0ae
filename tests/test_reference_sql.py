"""Each query with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest

from cohortlake import jobs
from cohortlake.plans.reference_sql import REFERENCE_SQL
from cohortlake.sources.raw import RAW_TABLES


def normalise(value):
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in records)


def duck_over(folder: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con


@pytest.fixture(scope="module")
def duck(small_dir):
    return duck_over(small_dir)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    """Tables with nulls, repeated rows and repeated keys, when present beside the scale folders."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


# Queries whose input batches are prepared outside the library are checked with their helpers.
LIBRARY_QUERIES = sorted(name for name in REFERENCE_SQL if hasattr(jobs, name))


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_query_matches_reference_sql(spark, duck, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    expected = duck.execute(REFERENCE_SQL[name])
    expected_cols = [d[0] for d in expected.description]
    assert df.columns == expected_cols
    got = rows_of(df.collect())
    want = rows_of(expected.fetchall())
    assert sum(got.values()) == sum(want.values())
    assert got == want


ODD_QUERIES = [
    "silver_events", "silver_users", "silver_subscriptions", "silver_campaign_touches", "gold_user_metrics",
    "dq_audit_suite", "dq_issue_rates", "validation_suite", "time_to_activation_percentiles",
    "silver_events_rejects", "revenue_by_channel", "inactivity_sessions",
]


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_odd_tables_match_reference_sql(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    expected = duck_over(odd_dir).execute(REFERENCE_SQL[name])
    assert rows_of(df.collect()) == rows_of(expected.fetchall())
