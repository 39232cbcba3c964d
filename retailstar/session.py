"""Session-level helpers: the shared checkpoint folder and tables stored in it."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir; the job cannot cut lineage without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder, for job outputs of one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/retailstar-{uuid.uuid4().hex}/{name}"


def hadoop_path(spark: SparkSession, path: str):
    """The file system of a path, on any store that Spark reads, and the path in it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


_copies: list[list[str]] = []


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write df once as Parquet to the shared folder and continue from the stored copy, in another session if given.

    Later steps read only the columns and rows they need of it. It survives executor loss and cuts
    the lineage, so that nothing upstream is computed, or sampled, again.
    """
    path = scratch_path(df.sparkSession, "copy")
    df.write.parquet(path)
    if _copies:
        _copies[-1].append(path)
    return (session or df.sparkSession).read.schema(df.schema).parquet(path)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Delete at its end what materialize stored inside the block; results must be stored elsewhere by then."""
    _copies.append([])
    try:
        yield
    finally:
        for copy in _copies.pop():
            store, path = hadoop_path(spark, copy)
            store.delete(path, True)


def file_state(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of all files below a path: changes whenever the data behind it does."""
    store, root = hadoop_path(spark, path)
    files, state = store.listFiles(root, True), []
    while files.hasNext():
        file = files.next()
        state.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(state))
