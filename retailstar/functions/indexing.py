"""Global row numbering without gathering rows on one task.

Spark's row_number()/ntile() over an unpartitioned window send every row to a
single task. Here rows are range-partitioned on the sort key, sorted inside each
partition and stored once (so sampled range boundaries cannot change between
evaluations); each partition's row count is a tiny table whose running sum gives
the offset of its first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from retailstar.session import materialize


def row_index(df: DataFrame, order_by: list, name: str = "index", partitions: int | None = None) -> DataFrame:
    """Add `name`: 1..n in the order given by `order_by` (columns or names).

    The order should be total (unique sort keys) for the numbering to be
    reproducible; ties are numbered in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Partition id and position are stored with the rows, so everything read from
    # the stored copy afterwards is deterministic.
    positioned = materialize(
        df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: bounded by the partition count, so the running sum and broadcast are cheap.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    first_in_part = F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        positioned.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + (F.col("_mono") - first_in_part) + F.lit(1))
        .drop("_part", "_mono", "_offset")
    )


def last_of_ntiles(rows: DataFrame, buckets: int) -> list[Row]:
    """The last row of every ntile(buckets) bucket but the last, in the order of all columns.

    The first (n mod buckets) buckets hold one row more than the rest, as ntile() has it. With fewer
    rows than buckets, the last ones are empty and have no row here.
    """
    n = rows.count()
    ends = [b * (n // buckets) + min(b, n % buckets) for b in range(1, buckets)]
    numbered = row_index(rows, rows.columns, "_index")
    return numbered.where(F.col("_index").isin(ends)).orderBy("_index").drop("_index").collect()  # fewer rows than buckets
