"""Comparison of two periods for every combination of category, segment, region and ship mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions import measures as M
from retailstar.schema import Star

AXES = ["category", "segment", "region", "ship_mode"]


def compare_periods(star: Star, period: tuple[str, str], previous: tuple[str, str]) -> DataFrame:
    """Revenue, orders and customers of two periods (first and last day), and how revenue changed.

    One row per combination of the four columns that has lines in either period, and per coarser one,
    where NULL means all values. An order or customer counts once per row. The region is that of the
    shipping place. The change is in percent, rounded half-up to two decimals, NULL without earlier revenue.

    Lines are reduced per order and customer before they are counted for all 16 levels of detail.
    """
    day = F.to_date("order_date")
    within = [day.between(F.lit(first).cast("date"), F.lit(last).cast("date")) for first, last in (period, previous)]
    lines = star.fact.select("*", F.explode(F.array(*[F.when(w, i) for i, w in enumerate(within)])).alias("period")).where("period is not null")
    for dimension, key, column in (("dim_product", "product_key", "category"), ("dim_customer", "customer_key", "segment"), ("dim_location", "location_key", "region")):
        lines = lines.join(getattr(star, dimension).select(key, column), key)
    small = lines.groupBy(*AXES, "order_id", "customer_key", "period").agg(F.sum("sales").alias("sales"))
    levels = small.withColumn("level", F.explode(F.array(*map(F.lit, range(1 << len(AXES))))))
    # A rolled-up column is empty until the end, so that the parts can be joined by equality.
    levels = levels.withColumns({c: F.when(F.col("level").bitwiseAND(1 << i) == 0, F.col(c)).otherwise("") for i, c in enumerate(AXES)})
    row, now, before = ["level", *AXES], F.col("period") == 0, F.col("period") == 1
    orders = levels.groupBy(*row, "order_id", "period").agg(F.sum("sales").alias("sales")).groupBy(*row).agg(
        *[F.coalesce(F.sum(F.when(w, F.col("sales"))), F.lit(0)).cast(M.MONEY_SUM).alias(c) for w, c in ((now, "revenue"), (before, "previous_revenue"))],
        F.count_if(now).alias("orders"), F.count_if(before).alias("previous_orders"))
    customers = levels.select(*row, "customer_key", "period").distinct().groupBy(*row).agg(
        F.count_if(now).alias("customers"), F.count_if(before).alias("previous_customers"))
    return orders.join(customers, row).select(
        *[F.when(F.col("level").bitwiseAND(1 << i) == 0, F.col(c)).alias(c) for i, c in enumerate(AXES)],
        "revenue", "previous_revenue", "orders", "previous_orders", "customers", "previous_customers",
        M.pct(F.col("revenue") - F.col("previous_revenue"), "previous_revenue").alias("revenue_change_pct"))
