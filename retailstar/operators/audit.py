"""Where delivered lines went, and what the feed tells about its own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions import measures as M
from retailstar.operators.cleaning import cast_numeric, line_id
from retailstar.operators.warehouse import is_fact_line
from retailstar.schema import CLEAN_FIELDS, MEASURE_TYPES, RAW_FIELDS, Star


def delivery_audit(feed: DataFrame, star: Star) -> DataFrame:
    """Per delivered file: its lines, how many of them were repeats, rejected or loaded, and the sales loaded.

    Of equal lines, the one that arrived first is accepted, from the file with the lowest name on a
    tie. Copies are reduced to one row per line before anything is joined.
    """
    typed = cast_numeric(feed.select(*RAW_FIELDS, "source_file", "received_at"))
    arrived = typed.select(line_id().alias("line_id"), "source_file", "received_at")
    delivered = arrived.groupBy("source_file").agg(F.count(F.lit(1)).alias("delivered_lines"))
    accepted = arrived.groupBy("line_id").agg(F.min(F.struct("received_at", "source_file")).alias("first"))
    keyed = star.extras["keyed"].select("line_id", is_fact_line().alias("loaded"), F.col("sales").try_cast(MEASURE_TYPES["sales"]).alias("sales"))
    brought = accepted.join(keyed, "line_id").groupBy(F.col("first.source_file").alias("source_file")).agg(
        F.count_if(~F.col("loaded")).alias("rejected_lines"), F.count_if("loaded").alias("loaded_lines"),
        F.sum(F.when(F.col("loaded"), F.col("sales"))).cast(M.MONEY_SUM).alias("loaded_sales"))
    counts = delivered.join(brought, "source_file", "left").fillna(0, ["rejected_lines", "loaded_lines"])
    return counts.select(
        "source_file", "delivered_lines",
        (F.col("delivered_lines") - F.col("rejected_lines") - F.col("loaded_lines")).alias("repeated_lines"),
        "rejected_lines", "loaded_lines", F.coalesce("loaded_sales", F.lit(0).cast(M.MONEY_SUM)).alias("loaded_sales"))


def double_counted_lines(star: Star) -> DataFrame:
    """Sales that the fact holds more than once because a resent line was spelled differently."""
    lines = star.extras["keyed"].where(is_fact_line())
    sales = F.col("sales").try_cast(MEASURE_TYPES["sales"])
    copies = lines.groupBy(*CLEAN_FIELDS).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return copies.select(
        "row_id", "order_id", "order_date", "customer_id", "product_id", sales.alias("sales"), "copies",
        ((F.col("copies") - 1) * sales).cast(M.MONEY_SUM).alias("excess_sales"))


def customer_history(feed: DataFrame) -> DataFrame:
    """Every version of a customer's name and segment, with the time from which and until which it held.

    A missing value changes nothing. A customer's lines are first reduced to one row per arrival.
    """
    arrivals = feed.where("customer_id is not null").groupBy("customer_id", "received_at").agg(
        F.min("customer_name").alias("customer_name"), F.min("segment").alias("segment"))
    in_order = Window.partitionBy("customer_id").orderBy("received_at")
    known = {c: F.coalesce(F.last(c, ignorenulls=True).over(in_order), F.lit("Unknown")) for c in ("customer_name", "segment")}
    state = F.struct("customer_name", "segment")
    changes = arrivals.withColumns(known).withColumn("before", F.lag(state).over(in_order)).where(
        F.col("before").isNull() | (F.col("before") != state))
    return changes.select(
        "customer_id", F.row_number().over(in_order).alias("version"), "customer_name", "segment",
        F.col("received_at").cast("timestamp_ntz").alias("valid_from"),
        F.lead("received_at").over(in_order).cast("timestamp_ntz").alias("valid_to"))

