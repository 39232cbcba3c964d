"""Clusters against a plain version in Python integers. The vectors are made up for the tests."""

import hashlib
import math
import random

import pytest

from retailstar.llm.clusters import cluster_vectors

SCHEMA = "vec_id bigint, embedding array<float>"


def plain(rows, k, rounds):
    points = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    starts = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centroids = [points[i] for i in starts]

    def assign():
        best = {}
        for i, p in points.items():
            best[i] = min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids))
        return best

    for _ in range(rounds):
        best = assign()
        for n in range(len(centroids)):
            mine = [points[i] for i in points if best[i][1] == n]
            if mine:
                centroids[n] = [sum(column) // len(mine) for column in zip(*mine)]
    best = assign()
    inertia = [sum(d for d, c in best.values() if c == n) for n in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (c, d, inertia[c], sum(inertia), digest[c]) for i, (d, c) in best.items()}


@pytest.mark.parametrize("seed, n, k", [(1, 300, 8), (2, 40, 5), (3, 6, 8)])
def test_equals_plain_version(spark, seed, n, k):
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(4)]
    # Halves are exact in single precision, so both versions see the same numbers.
    rows = [(3 * i, [round(x * 64 + rng.gauss(0, 9)) / 64 for x in rng.choice(centres)]) for i in range(n)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 6, k, 4)
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == plain(rows, k, 4)


def test_odd_rows(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), 2).count() == 0
    rows = [(1, [0.0, 1.0], 5), (2, [0.0, 1.0], 5), (3, [float("nan"), 1.0], 5), (4, [float("inf"), 1.0], 5), (5, [None, 1.0], 5),
            (6, [1.0], 5), (7, None, 5), (None, [8.0, 9.0], None)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA + ", cluster int"), 2, 8, 3).collect()
    assert sorted((r.vec_id or 0, r.distance, r.inertia) for r in found) == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert len({r.cluster for r in found}) == 2


def test_too_large_components_are_refused(spark):
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e9, 0.0])], SCHEMA), 2).count()
