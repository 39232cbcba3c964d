"""JDBC export and partitioned JDBC scans of warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.schema import DIMENSIONS


def write_tables_jdbc(tables: dict, url: str, properties: dict | None = None, batch_size: int = 500,
                      writers: int = 4) -> None:
    """Append tables over JDBC, dimensions before the fact, in batches, with `writers` parallel connections."""
    props = dict(properties or {})
    order = [n for n in DIMENSIONS if n in tables] + [n for n in tables if n not in DIMENSIONS]
    for name in order:
        tables[name].repartition(writers).write.mode("append").option("batchsize", batch_size).option(
            "numPartitions", writers
        ).jdbc(url, name, properties=props)


def read_table_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                    partitions: int, properties: dict | None = None) -> DataFrame:
    """Scan a table in `partitions` parallel ranges of a numeric column between lower and upper."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))
