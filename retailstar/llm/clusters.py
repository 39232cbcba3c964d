"""Clusters of embedding vectors around centroids, in whole numbers from start to end.

Vectors are scaled to integers, so the result does not depend on how rows are spread over tasks. In
every round a task tabulates, per dimension, the squared difference between each value that occurs
and each centroid; a vector's distances are then looked up in these tables and added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.scratch import Scratch

#: Values up to this size, times the number of dimensions, keep every distance within 64 bits.
LARGEST = 1 << 27


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of, and squared distance to, the nearest centroid of every point; ties go to the smaller number."""
    distances = np.zeros((len(points), len(centroids)), dtype=np.int64)
    for column, centres in zip(points.T, centroids.T):
        values, code = np.unique(column, return_inverse=True)
        table = (values[:, None] - centres) ** 2
        distances += table[code]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(points)), cluster]


def _points(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("point").flatten().to_numpy().reshape(batch.num_rows, -1)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST} after scaling are too large for exact distances")
    return values


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floored mean of its vectors; one without vectors stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(centroids)
        for batch in batches:
            values = _points(batch)
            cluster, _ = nearest(values, centroids)
            count += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster):
                total[c] += values[cluster == c].sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(centroids)), pa.int32()), pa.array(count), pa.array(list(total), pa.list_(pa.int64()))],
            names=["cluster", "count", "total"])

    parts = points.select("point").mapInArrow(run, "cluster int, count bigint, total array<bigint>")
    sums = parts.select("cluster", "count", F.posexplode("total").alias("dimension", "total")).groupBy("cluster", "dimension").agg(
        F.sum("count").alias("count"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    moved = centroids.copy()
    for row in sums.where("count > 0").collect():  # one number per centroid and dimension
        moved[row["cluster"], row["dimension"]] = int(row["total"]) // row["count"]
    return moved


def cluster_vectors(embeddings: DataFrame, dimensions: int = 64, clusters: int = 8, rounds: int = 10, scale: int = 1024,
                    seed: int = 3) -> DataFrame:
    """Lloyd's algorithm over all vectors of `embeddings`, with the same result on every run.

    embeddings: vec_id, embedding; other columns are ignored. Vectors with another number of
    components, or with a null or non-finite one, are left out. A component x counts as
    floor(scale * x). The centroids 0, 1, ... start as the vectors whose ids, written after the
    seed, have the smallest SHA-256 (a null id comes first). After `rounds` rounds every vector is assigned once more.

    Returns per vector: vec_id, cluster, distance (squared), cluster_inertia and inertia (distances
    summed over its cluster and over all) and centroid_sha256 of its centroid's components. With
    fewer vectors than clusters each starts one; equal vectors all go to the first of them. An
    empty table gives no rows. Components above LARGEST after scaling stop the job with an error.
    """
    spark = embeddings.sparkSession
    scratch = Scratch(spark, "clusters")
    finite = F.forall("embedding", lambda x: F.abs(x) < F.lit(float("inf")))
    integers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    points = scratch.store(
        embeddings.where((F.size("embedding") == dimensions) & finite).select("vec_id", integers.alias("point")), "points")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order, "vec_id", "point").limit(clusters).collect()
    centroids = np.array([row["point"] for row in first], dtype=np.int64).reshape(len(first), dimensions)
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(points, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_points(batch), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = scratch.store(points.mapInArrow(run, "vec_id bigint, cluster int, distance bigint"), "assigned")
    scratch.drop(points)
    inertia = {row["cluster"]: row["sum"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = spark.createDataFrame(  # one row per cluster
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
