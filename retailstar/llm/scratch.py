"""Intermediate tables of one job, stored in the folder that spark.checkpoint.dir names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.session import scratch_path


class Scratch:
    """Stores tables as Parquet where every executor can read them again, and deletes them once used.

    Reading a stored table does not repeat the work behind it, so a lost executor costs
    only its own running tasks. Only folders that this object wrote are ever deleted.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.job = job
        self._paths: dict[int, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write df once and return the stored copy."""
        path = scratch_path(self.spark, f"{self.job}-{name}")
        df.write.parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(back)] = path
        return back

    def drop(self, *tables: DataFrame) -> None:
        """Delete stored tables that nothing reads any more."""
        jvm = self.spark._jvm
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
