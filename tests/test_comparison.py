"""Conversion curves, bootstrap intervals and balanced control groups, on cases worked out by hand or planted."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from cohortlake.config import Settings
from cohortlake.operators.joins import JoinPolicy
from cohortlake.plans import comparison

GOLD = (
    "user_id string, exposure_group string, signup_at timestamp, activated_at timestamp, trial_started_at timestamp, paid_at date, "
    "paid long, activated long, retained_7d long, started_trial long, trial_to_paid long, acquisition_channel string, country string, "
    "signup_week timestamp"
)


def gold_row(user, group, signup=None, activated=None, trial=None, paid_at=None, paid=None, channel="ads", country=None, retained=0):
    paid = int(paid_at is not None) if paid is None else paid
    return (
        user, group, signup, activated, trial, paid_at, paid, int(activated is not None), retained, int(trial is not None),
        paid if trial else None, channel, country, dt.datetime(2024, 5, 5) if signup else None,
    )


def day(n, hour=12):
    return dt.datetime(2024, 5, n, hour)


def test_curve_of_users_observed_for_different_times(spark):
    rows = [
        gold_row("a", "g", day(20), activated=day(20)),
        gold_row("b", "g", day(20), activated=day(23)),
        gold_row("b", "g", day(21), activated=day(23)),
        gold_row("c", "g", day(30)),
        gold_row("d", "g", day(20), activated=day(19)),
        gold_row("e", "g", day(31), activated=day(31)),
        gold_row("f", "g", dt.datetime(2024, 6, 1), activated=dt.datetime(2024, 6, 1)),
        gold_row("h", "g", day(22), paid=1),
        gold_row("i", "g", None, paid_at=day(22).date()),
        gold_row("j", "g", day(28), paid_at=day(30).date()),
    ]
    found = {(r.outcome, r.day_number): tuple(r)[3:] for r in comparison.conversion_curves(spark.createDataFrame(rows, GOLD), Settings()).collect()}
    # At risk of activation on day 0: a, b, c, e, h, j; on day 3: b, h, j.
    assert found["activated", 0][:2] == (6, 2) and math.isclose(found["activated", 0][2], 1 / 3)
    assert found["activated", 3][:2] == (3, 1) and math.isclose(found["activated", 3][2], 1 - 2 / 3 * 2 / 3)
    # Of the others only a, b, d and j were watched for two days without having paid.
    assert found["paid", 2] == (4, 1, 0.25) and len(found) == 3


@pytest.fixture(scope="module")
def two_groups(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(900):
        group = "control" if i % 3 else "quickstart_only"
        done = day(20) if rng.random() < (0.3 if group == "control" else 0.4) else None
        row = gold_row(f"u{i}", group, day(19), activated=done, retained=int(rng.random() < 0.5))
        rows += [row] * (1 + i % 2)
    return rows


def test_intervals_agree_with_a_plain_bootstrap(spark, two_groups):
    table = spark.createDataFrame(two_groups, GOLD)
    found = {r.metric: r for r in comparison.lift_confidence_intervals(table).collect()}
    again = {r.metric: r for r in comparison.lift_confidence_intervals(table.orderBy("retained_7d").repartition(5)).collect()}
    assert found == again and len(found) == 5
    rng = np.random.default_rng(5)
    n = np.array([1 + i % 2 for i in range(900)])
    done = np.array([int(r[3] is not None) for r in dict((r[0], r) for r in two_groups).values()])
    exposed = np.arange(900) % 3 == 0
    lifts = []
    for _ in range(8000):
        w = rng.poisson(1, 900) * n
        lifts.append((w * done)[exposed].sum() / w[exposed].sum() - (w * done)[~exposed].sum() / w[~exposed].sum())
    low, high = np.percentile(lifts, [2.5, 97.5])
    row = found["activation_rate"]
    assert abs(row.lower - low) < 0.1 * (high - low) and abs(row.upper - high) < 0.1 * (high - low)
    assert math.isclose(row.lift, (n * done)[exposed].sum() / n[exposed].sum() - (n * done)[~exposed].sum() / n[~exposed].sum())
    assert (row.group_users, row.control_users) == (n[exposed].sum(), n[~exposed].sum())
    assert found["trial_to_paid_rate"].lift is None and found["trial_to_paid_rate"].lower is None


def test_balanced_control_finds_a_planted_effect(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(8000):
        channel, country = rng.choice(["ads", " Ads", "mail"]), rng.choice(["X", None])
        good = (channel == "mail") + (country == "X")
        exposed = rng.random() < (0.2, 0.4, 0.7)[good]
        rate = 0.1 + 0.3 * good + 0.1 * exposed
        done = day(20) if rng.random() < rate else None
        rows.append(gold_row(f"u{i}", "quickstart_only" if exposed else "control", day(19), activated=done, channel=channel, country=country))
    rows += [gold_row("only", "quickstart_only", day(19), channel="nowhere else"), gold_row("none", "control", None)]
    events = spark.createDataFrame([("u1", day(18)), ("u2", day(18)), ("u1", day(25))], "user_id string, event_ts timestamp")
    found = comparison.balanced_control_comparison(spark.createDataFrame(rows, GOLD), events, JoinPolicy(10)).collect()
    row = next(r for r in found if r.metric == "activated")
    plain = np.mean([r[7] for r in rows if r[1] == "control"])
    assert row.group_rate - plain > 0.17 and abs(row.group_rate - row.balanced_control_rate - 0.1) < 0.04
    # u1 and u2 alone had events before signing up.
    exposed = sum(r[1] == "quickstart_only" for r in rows[1:3])
    assert row.unmatched_users == 1 + (2 if exposed == 2 else 0) and len(found) == 5


def test_weights_match_every_trait_or_are_none():
    codes = np.array([[0, 0], [0, 1], [1, 0], [1, 1]] * 2)
    target, available = np.array([5, 1, 1, 3, 0, 0, 0, 0.0]), np.array([0, 0, 0, 0, 2, 2, 2, 2.0])
    w = comparison.balancing_weights(target, available, codes) * 2
    assert np.allclose([w[0] + w[1], w[2] + w[3], w[0] + w[2]], [6, 4, 6]) and math.isclose(w[0] * w[3], w[1] * w[2])
    # Control rows on the diagonal only can't match 6 and 4 in one trait but 5 and 5 in the other.
    assert comparison.balancing_weights(np.array([5, 1, 0, 4, 0, 0.0]), np.array([0, 0, 0, 0, 2, 2.0]), np.array([[0, 0], [0, 1], [1, 0], [1, 1], [0, 0], [1, 1]])) is None
