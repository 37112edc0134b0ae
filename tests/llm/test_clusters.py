"""Clusters against a plain version that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from cohortlake.llm import clusters


def plain_clusters(rows: list[tuple], count: int, rounds: int) -> dict:
    kept = {
        key: [math.floor(256 * x) for x in v]
        for key, v in rows
        if v is not None and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)
    }
    first = sorted(kept, key=lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())[:count]
    centroids = [list(kept[k]) for k in first]

    def assign() -> dict:
        return {k: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids)) for k, v in kept.items()}

    for _ in range(rounds):
        found = assign()
        for i in range(len(centroids)):
            own = [kept[k] for k, (_, c) in found.items() if c == i]
            if own:
                centroids[i] = [sum(column) // len(own) for column in zip(*own)]
    found = assign()
    return {
        k: (c, d, sum(x for x, y in found.values() if y == c), sum(x for x, _ in found.values()), centroids[c])
        for k, (d, c) in found.items()
    }


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(6)
    middle = rng.standard_normal((5, 8))
    some = [(i, [float(x) for x in np.float32(middle[i % 5] * 0.4 + 0.1 * rng.standard_normal(8))]) for i in range(700)]
    same = [(1000 + i, some[3][1]) for i in range(400)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 7), (2003, [float("nan")] * 8), (2004, [None] + [1.0] * 7),
           (2005, [float("inf")] * 8), (2006, [0.0] * 8), (2007, [90.5] * 8)]
    return some + same + odd


@pytest.mark.parametrize("block", [16, 256])
def test_clusters_equal_the_plain_version(spark, rows, monkeypatch, block):
    monkeypatch.setattr(clusters, "BLOCK", block)
    given = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string").repartition(4)
    found = clusters.cluster_vectors(given, dimensions=8, count=12, rounds=4).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == plain_clusters(rows, 12, 4)


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5] * 64), (2, [0.25] * 64)], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.distance) for r in clusters.cluster_vectors(one).collect()} == {(1, 0), (2, 0)}
    assert clusters.cluster_vectors(one.limit(0)).count() == 0


def test_curve_visits_neighbours():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        order = np.argsort([int.from_bytes(k, "big") for k in clusters.hilbert_keys(cells, bits)])
        assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_boxes_spare_comparisons():
    centroids = np.array([[0, 0], [100, 0], [0, 100], [7, 0]])
    assert clusters.candidates(np.array([0, 0]), np.array([5, 5]), centroids).tolist() == [0, 3]
