"""Paths, channel effects, misspellings and daily summaries against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from cohortlake.operators.joins import JoinPolicy
from cohortlake.plans import journeys, spelling, summaries

NOW = dt.datetime(2024, 5, 1)


def test_paths_equal_a_plain_count(spark):
    rng = random.Random(4)
    gold, events, taken, totals = [], [], Counter(), Counter()
    for i in range(120):
        kind = rng.choice(["trial_without_activation", "paid_without_activation", None])
        end = NOW + dt.timedelta(days=rng.randrange(4))
        known = rng.random() < 0.9
        trial = end if kind == "trial_without_activation" and known else None
        paid = end.date() if kind == "paid_without_activation" and known else None
        gold += [(f"u{i}", kind, NOW + dt.timedelta(days=d), trial, paid) for d in range(rng.choice([1, 1, 2]))]
        own = [(f"u{i}", rng.choice(["a", "b", "c", "d", None]), NOW + dt.timedelta(hours=rng.randrange(-3, 60))) for _ in range(rng.randrange(8))]
        events += own
        if kind and known:
            totals[kind] += 1
            first: dict = {}
            for _, step, at in own:
                if step and NOW <= at < end:
                    first[step] = min(at, first.get(step, at))
            for k in range(1, 5):
                for path in permutations(first, k):
                    taken[kind, " > ".join(path)] += all(first[x] < first[y] for x, y in zip(path, path[1:]))
    expected = {(k, p): (n, totals[k]) for (k, p), n in taken.items() if n and n / totals[k] >= 0.05}
    found = journeys.paths_before_anomalies(
        spark.createDataFrame(gold, "user_id string, funnel_anomaly string, signup_at timestamp, trial_started_at timestamp, paid_at date"),
        spark.createDataFrame(events, "user_id string, event_type string, event_ts timestamp"), JoinPolicy(None), 0.05,
    ).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == expected and len(found) == len(expected) > 20


def clicks_of(spark, journeys_given):
    rows = [(f"u{i}", s, NOW + dt.timedelta(hours=h)) for i, (steps, _) in enumerate(journeys_given) for h, s in enumerate(steps)]
    paid = [(f"u{i}", int(p), (NOW + dt.timedelta(days=9)).date() if p else None) for i, (_, p) in enumerate(journeys_given)]
    return (
        spark.createDataFrame(rows + [(None, "x", NOW)], "user_id string, utm_source string, clicked_at timestamp"),
        spark.createDataFrame(paid, "user_id string, paid long, paid_at date"),
    )


def test_removal_effects_of_a_small_case(spark):
    given = [(["A", "a", "b"], True), (["a"], False), (["b"], True), ([None, "a"], False)]
    found = {r.channel: tuple(r)[1:] for r in journeys.channel_removal_effect(*clicks_of(spark, given), JoinPolicy(10)).collect()}
    # From a: a third goes to b, which always pays.  Start goes to a half the time, to b and unknown a quarter.
    # P = 1/2 * 1/3 + 1/4 + 1/4 * 1/3 = 1/2; without a, only the direct way to b is left.
    assert found == {"a": (3, 1, 0.5), "b": (2, 2, 1.0), "unknown": (1, 0, round(1 / 6, 8))}
    assert journeys.channel_removal_effect(*clicks_of(spark, [(["a"], False)]), JoinPolicy(10)).count() == 0


def plain_distance_is_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("short", [8, 100])
def test_suggestions_equal_all_pairs(spark, monkeypatch, short):
    monkeypatch.setattr(spelling, "SHORT", short)
    rng = random.Random(7)
    base = ["germany", "españa", "google", "abcd", "newsletter", "facebook page", "日本日本日本", "x" * 120]
    labels = []
    for _ in range(300):
        label = rng.choice(base)
        if rng.random() < 0.5:
            at = rng.randrange(len(label) + 1)
            label = label[:at] + rng.choice(["", "z", "é"]) + label[at + rng.randrange(2) :]
        labels.append(rng.choice([label, f" {label.upper()} "]))
    counts = Counter(x.strip().lower() for x in labels)
    expected = {}
    for a, b in combinations(counts, 2):
        if min(len(a), len(b)) >= 5 and counts[a] != counts[b] and plain_distance_is_one(a, b):
            few, many = sorted((a, b), key=counts.get)
            best = (-counts[many], many.encode())
            expected[few] = min(expected.get(few, best), best)
    table = spark.createDataFrame([(x,) for x in [*labels, None, " "]], "country string")
    found = spelling.label_misspellings(spelling.label_counts("country", (table, "country"))).collect()
    assert {r.label: (-r.suggested_rows, r.suggested_label.encode()) for r in found} == expected and len(found) == len(expected) > 10


def test_ranges_are_answered_from_summaries(spark):
    rng = random.Random(8)
    days = [dt.date(2024, m, d) for m in (1, 2, 4) for d in (1, 15, 28)]
    rows = [(f"u{rng.randrange(9000)}", rng.choice(days)) for _ in range(20000)]
    kept = summaries.daily_summaries(spark.createDataFrame(rows, "user_id string, event_date date")).cache()
    found = summaries.active_users_by_month_range(kept).collect()
    assert len(found) == 6
    for r in found:
        inside = [u for u, day in rows if r.first_month <= day < r.last_month + dt.timedelta(days=31) and day.month <= r.last_month.month]
        assert r.events == len(inside) and abs(r.approx_users / len(set(inside)) - 1) < 0.05
    one = summaries.active_users(kept, days[1], days[4]).first()
    inside = [u for u, day in rows if days[1] <= day <= days[4]]
    assert one.events == len(inside) and abs(one.approx_users / len(set(inside)) - 1) < 0.05
    assert summaries.active_users_by_month_range(kept.limit(0)).count() == 0
