"""Customer segments by clustering: k-means over how recently, how often and for how much customers buy.

Starting points come from a summary of all customers on a grid, small enough to try many random
starts on it. Rounds over all customers then move the clusters until next to nobody changes sides.
Coordinates are whole numbers, so that sums, and with them the clusters, do not depend on how rows
are spread over tasks.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions import measures as M
from retailstar.operators.customer import customer_activity
from retailstar.schema import Star
from retailstar.session import materialize

AXES = ["x", "y", "z"]
#: Steps per standard deviation, and per unit of a measure before it is scaled.
UNIT = 1_000_000
#: Grid steps per axis for the summary that starts are tried on.
GRID = 32
STARTS = 20
#: Squared distances inside cells may make up this share of the clusters' cost before the grid is refined.
HIDDEN = 0.05
LEVELS = 4
#: Rounds end once at most this share of all customers is nearer to another cluster's mean.
SETTLED = 0.001


def scaled_points(activity: DataFrame) -> DataFrame:
    """activity with x, y and z: recency, log of frequency and log of revenue, with mean 0 and deviation UNIT; 0 if constant."""
    spend = F.greatest(F.col("monetary").cast("double"), F.lit(0.0))
    raw = {"x": F.col("recency_days").cast("double"), "y": F.log("frequency"), "z": F.log1p(spend)}
    whole = activity.withColumns({c: F.round(v * UNIT).cast("bigint") for c, v in raw.items()})
    sums = whole.agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(c).cast("decimal(19,0)")).alias(c) for c in AXES],
                     *[F.sum(F.col(c).cast("decimal(19,0)") * F.col(c)).alias(c * 2) for c in AXES]).first()
    scaled = {}
    for c in AXES:
        n, total, squares = sums["n"], int(sums[c] or 0), int(sums[c * 2] or 0)
        deviation = math.sqrt(n * squares - total * total) / n if n else 0.0
        scaled[c] = F.round((F.col(c) - total / n) / deviation * UNIT).cast("bigint") if deviation else F.lit(0).cast("bigint")
    return whole.withColumns(scaled)


def best_start(points: np.ndarray, weights: np.ndarray, k: int, starts: int = STARTS, seed: int = 0) -> tuple[np.ndarray, float]:
    """Centres and cost of the cheapest of several k-means runs over weighted points, each begun far apart at random."""
    rng, best = np.random.default_rng(seed), (points[:k], math.inf)
    for _ in range(starts):
        centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < k:
            away = weights * ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            if not away.any():
                break
            centres = np.vstack([centres, points[rng.choice(len(points), p=away / away.sum())]])
        for _ in range(100):
            distance = ((points[:, None] - centres) ** 2).sum(axis=2)
            nearest = distance.argmin(axis=1)
            held = np.bincount(nearest, weights, len(centres))
            sums = np.stack([np.bincount(nearest, weights * axis, len(centres)) for axis in points.T], axis=1)
            moved = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
            if np.array_equal(moved, centres):
                break
            centres = moved
        best = min(best, (centres, float(weights @ distance.min(axis=1))), key=lambda run: run[1])
    return best


def _distance(centre: np.ndarray) -> Column:
    return sum((F.pow(F.col(c) - F.lit(float(v)), 2) for c, v in zip(AXES, centre)), F.lit(0.0))


def _nearest(centres: np.ndarray) -> Column:
    """Number of the nearest centre, the smaller one on a tie."""
    return F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(i).alias("number")) for i, c in enumerate(centres)]))


def _starts(points: DataFrame, k: int) -> np.ndarray:
    """k starting centres from a summary of all points on a grid; fewer for fewer distinct points.

    If too much of what tells points apart is hidden inside cells, as far outliers cause it, every
    cluster gets a grid of its own, of at most GRID^3 cells.
    """
    distinct = points.select(*AXES).distinct().limit(k + 1).collect()
    if len(distinct) <= k:
        return np.array(sorted(map(tuple, distinct)), dtype=float).reshape(-1, len(AXES))
    centres = np.zeros((1, len(AXES)))
    for _ in range(LEVELS):
        near = points.withColumn("near", _nearest(centres)["number"])
        boxes = near.groupBy("near").agg(F.array(*[F.min(c) for c in AXES]).alias("low"), F.array(*[F.max(c) for c in AXES]).alias("high"))
        boxes = {row["near"]: row for row in boxes.collect()}

        def end(side: str, axis: int) -> Column:
            return F.element_at(F.array(*[F.lit(boxes[i][side][axis] if i in boxes else 0) for i in range(len(centres))]), F.col("near") + 1)

        cell = [F.floor((F.col(c) - end("low", i)) * GRID / (end("high", i) - end("low", i) + 1)) for i, c in enumerate(AXES)]
        squares = sum(F.col(c).cast("decimal(19,0)") * F.col(c) for c in AXES)
        cells = near.groupBy("near", *cell).agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in AXES], F.sum(squares).alias("squares"))
        rows = sorted(map(tuple, cells.select("n", *AXES, "squares").collect()))
        hidden = sum(float(n * int(squared) - sum(v * v for v in sums)) / n for n, *sums, squared in rows)  # exact before it is divided
        cells = np.array([row[:-1] for row in rows], dtype=float)
        centres, paid = best_start(cells[:, 1:] / cells[:, :1], cells[:, 0], k)
        if hidden <= HIDDEN * paid:
            break
    # With fewer cells than clusters, the rest start in one place and are moved apart later.
    return np.vstack([centres, np.repeat(centres[:1], k - len(centres), axis=0)])


def cluster_points(points: DataFrame, k: int) -> np.ndarray:
    """Means of k clusters of all points, none empty, and hardly a point nearer to another mean than to its own.

    Fewer than k distinct points each become a cluster. A centre that no point is nearest to moves to the
    point farthest from all centres.
    """
    centres = _starts(points, k)
    while len(centres):
        near = points.withColumn("near", _nearest(centres))
        rows = near.groupBy("near.number").agg(
            F.count(F.lit(1)).alias("n"), F.max(F.struct("near.distance", *AXES)).alias("far"), *[F.sum(c).alias(c) for c in AXES]).collect()
        held = {row["number"]: row for row in rows}
        moved = np.array([[held[i][c] / held[i]["n"] for c in AXES] if i in held else centre for i, centre in enumerate(centres)])
        empty = [i for i in range(len(centres)) if i not in held]
        if empty:
            far = max(row["far"] for row in rows)
            if far["distance"] > 0:
                centres[empty[0]] = [far[c] for c in AXES]
                continue
            return centres[sorted(held)]
        changed, total = near.agg(F.count_if(_nearest(moved)["number"] != F.col("near.number")), F.count(F.lit(1))).first()
        if changed <= SETTLED * total:
            return centres
        centres = moved
    return centres


def customer_clusters(star: Star, k: int = 4, as_of=None, profile_dir: str | None = None) -> DataFrame:
    """Every customer's recency, frequency, revenue and cluster, cluster 1 having the highest mean revenue.

    profile_dir, if given, receives each cluster's size and mean values.
    """
    points = materialize(scaled_points(customer_activity(star, as_of)))
    centres = cluster_points(points, k)
    if not len(centres):
        return points.select("customer_id", "recency_days", "frequency", "monetary", F.lit(None).cast("int").alias("cluster"))
    assigned = points.withColumn("number", _nearest(centres)["number"])
    profile = assigned.groupBy("number").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("recency_days").alias("mean_recency_days"), F.avg("frequency").alias("mean_frequency"),
        F.sum("monetary").cast(M.MONEY_SUM).alias("revenue")).collect()  # one row per cluster
    profile = sorted(profile, key=lambda row: (-row["revenue"] / row["customers"], row["number"]))
    if profile_dir:
        rows = [(i + 1, r["customers"], r["mean_recency_days"], r["mean_frequency"], float(r["revenue"] / r["customers"])) for i, r in enumerate(profile)]
        star.fact.sparkSession.createDataFrame(
            rows, "cluster int, customers bigint, mean_recency_days double, mean_frequency double, mean_monetary double",
        ).coalesce(1).write.mode("overwrite").parquet(profile_dir)
    order = F.array(*[F.lit(row["number"]) for row in profile])
    return assigned.select("customer_id", "recency_days", "frequency", "monetary", F.array_position(order, F.col("number")).cast("int").alias("cluster"))
