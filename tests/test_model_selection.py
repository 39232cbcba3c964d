"""Backtests, tuning and clustering. All series and customers are made up for the tests."""

import datetime
import itertools
import math
import random

import numpy as np
import pytest

from retailstar.operators import clusters, features

from helpers import sales_star

START = datetime.date(2021, 1, 1)


def series(spark, n, seed=1, last=None):
    rng = random.Random(seed)
    rows = [(START + datetime.timedelta(days=i), round(rng.uniform(10, 900) + i, 2)) for i in range(n) if i % 11]
    return spark.createDataFrame(rows if last is None else rows[:last], "full_date date, total_sales double").repartition(4)


def cost(points, labels):
    return sum(((points[labels == c] - points[labels == c].mean(axis=0)) ** 2).sum() for c in np.unique(labels))


def test_clusters_come_close_to_the_best(spark):
    rng = random.Random(5)
    rows = [(*(round(rng.gauss(c, 2) * 1000) for c in centre),) for centre in ((0, 0, 0), (9, 0, 0), (0, 9, 9)) for _ in range(4)]
    frame = spark.createDataFrame(rows, "x bigint, y bigint, z bigint")
    points = np.array(rows, dtype=float)
    best = min(cost(points, np.array(labels)) for labels in itertools.product(range(3), repeat=12) if len(set(labels)) == 3 and labels[0] == 0)
    centres = clusters.cluster_points(frame, 3)
    assert np.array_equal(centres, clusters.cluster_points(frame.repartition(5), 3))
    labels = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert len(set(labels)) == 3 and cost(points, labels) <= 1.25 * best


def test_clusters_hidden_in_one_grid_cell(spark):
    """Four places next to each other and one far away: the grid sees two, but five clusters are asked for."""
    rows = [(i, 0, 0) for i in (0, 1, 2, 3) for _ in range(5)] + [(10**9, 0, 0)] + [(4, 0, 0)]
    centres = clusters.cluster_points(spark.createDataFrame(rows, "x bigint, y bigint, z bigint"), 5)
    points = np.array(rows, dtype=float)
    labels = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert len(set(labels)) == 5 and cost(points, labels) <= 1.25 * 5 / 6  # 3 and 4 together


def test_customer_clusters(spark, tmp_path):
    rows = []
    for c in range(30):
        orders = 1 if c % 3 else 12
        rows += [(f"C{c:02}", f"O{c}-{i}", START + datetime.timedelta(days=300 * (c % 3 == 1) + i), -5 if c == 7 else 20 * orders) for i in range(orders)]
    star = sales_star(spark, rows)
    found = clusters.customer_clusters(star, 3, datetime.date(2022, 1, 1), str(tmp_path / "profile")).collect()
    assert len(found) == 30 and {r.cluster for r in found} == {1, 2, 3}
    assert {r.customer_id for r in found if r.cluster == 1} == {f"C{c:02}" for c in range(0, 30, 3)}
    profile = {r.cluster: r for r in spark.read.parquet(str(tmp_path / "profile")).collect()}
    assert profile[1].customers == 10 and profile[1].mean_frequency == 12.0 and profile[1].mean_monetary == 2880.0
    assert math.inf > profile[1].mean_monetary > profile[2].mean_monetary > profile[3].mean_monetary
    same = sales_star(spark, [(f"C{i}", "O", START, 5) for i in range(4)])
    assert {r.cluster for r in clusters.customer_clusters(same, 3, datetime.date(2022, 1, 1)).collect()} == {1}
    assert clusters.customer_clusters(sales_star(spark, [("C", "O", START, 1)]), 3).count() == 1
