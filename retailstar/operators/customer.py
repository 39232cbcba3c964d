"""Customer KPIs over a star's fact.

Lines are reduced per customer_key before the customer dimension is joined.
Purchase dates come from the order date (equal to the calendar dimension's
full_date of the line's date key). Global orderings over customers (quartile
scores) use the distributed numbering rather than an unpartitioned window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions import measures as M
from retailstar.functions.indexing import last_of_ntiles
from retailstar.schema import Star
from retailstar.session import materialize

CUSTOMER = ["customer_id", "customer_name", "segment"]


def _as_of(as_of):
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, (str, _dt.date)):
        return F.lit(as_of).cast("date")
    return as_of


def _per_customer(star: Star, *extra) -> DataFrame:
    day = F.to_date("order_date")
    agg = star.fact.groupBy("customer_key").agg(
        M.rev().alias("REV"), M.profit().alias("PROFIT"), M.qty().alias("QTY"), M.lines().alias("N"),
        F.min(day).alias("first_day"), F.max(day).alias("last_day"), *extra,
    )
    return agg.join(star.dim_customer.select("customer_key", *CUSTOMER), "customer_key")


def tier_column(orders, revenue):
    o, r = M.col(orders), M.col(revenue)
    return (
        F.when((o >= 5) & (r >= 1000), "Platinum")
        .when((o >= 3) & (r >= 500), "Gold")
        .when((o >= 2) & (r >= 200), "Silver")
        .otherwise("Bronze")
    )


def customer_lifetime_value(star: Star) -> DataFrame:
    """Per customer: orders, items, revenue, profit, purchase span, monthly value estimate and tier."""
    return lifetime_values(_per_customer(star, F.count_distinct("order_id").alias("ORDERS")))


def lifetime_values(per: DataFrame) -> DataFrame:
    """customer_lifetime_value from each customer's sums."""
    tenure = F.datediff("last_day", "first_day")
    monthly = F.when(tenure > 0, M.ratio(F.col("REV") * 30, tenure)).otherwise(F.col("REV").cast("double"))
    return per.select(
        *CUSTOMER,
        F.col("ORDERS").alias("total_orders"),
        F.col("QTY").alias("total_items_purchased"),
        F.col("REV").alias("total_revenue"),
        F.col("PROFIT").alias("total_profit_contribution"),
        F.col("first_day").alias("first_purchase_date"),
        F.col("last_day").alias("last_purchase_date"),
        M.ratio("REV", "N").alias("avg_order_value"),
        tenure.alias("customer_tenure_days"),
        monthly.alias("monthly_clv_estimate"),
        tier_column("ORDERS", "REV").alias("customer_tier"),
    ).orderBy(F.desc("total_revenue"), "customer_id")


def _products_per_customer(fact: DataFrame) -> DataFrame:
    pairs = fact.groupBy("customer_key", "product_key").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("customer_key").agg(F.count(F.lit(1)).alias("PRODUCTS"))


def top_customers(star: Star, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue (ties by id), with share of all revenue and purchase span."""
    per = _per_customer(star, F.count_distinct("order_id").alias("ORDERS"))
    top = per.orderBy(F.desc("REV"), "customer_id").limit(k)
    total = star.fact.select(F.sum("sales")).scalar()
    top = materialize(top)  # k rows, so that only these customers' lines are counted
    bought = _products_per_customer(star.fact.join(F.broadcast(top.select("customer_key")), "customer_key", "left_semi"))
    return top_rows(top.join(bought, "customer_key"), total)


def top_rows(top: DataFrame, total: Column) -> DataFrame:
    """top_customers from their sums and the revenue of all customers."""
    return top.select(
        *CUSTOMER,
        F.col("REV").alias("total_revenue"),
        F.col("ORDERS").alias("total_orders"),
        F.col("QTY").alias("total_items"),
        M.ratio("REV", "N").alias("avg_order_value"),
        F.col("PROFIT").alias("profit_contribution"),
        F.col("PRODUCTS").alias("unique_products_bought"),
        M.pct("REV", total).alias("revenue_contribution_pct"),
        F.col("first_day").alias("first_purchase"),
        F.col("last_day").alias("last_purchase"),
    ).orderBy(F.desc("total_revenue"), "customer_id")


def new_vs_repeat(star: Star) -> DataFrame:
    """Distinct New and Repeat customers per month; New means buying on the customer's first purchase day.

    Lines are first reduced to distinct (customer, day); the per-customer window
    then holds at most one row per calendar day, even for the largest customer.
    """
    days = star.fact.select("customer_key", F.to_date("order_date").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("customer_key"))
    typed = days.withColumn("customer_type", F.when(F.col("day") == first, "New").otherwise("Repeat"))
    return (
        typed.groupBy(F.year("day").alias("year"), F.month("day").alias("month"),
                      F.date_format("day", "MMMM").alias("month_name"), "customer_type")
        .agg(F.count_distinct("customer_key").alias("customer_count"))
        .orderBy("year", "month", "customer_type")
    )


def revenue_per_customer(star: Star) -> DataFrame:
    """Average revenue per customer for each segment, plus an 'Overall' row that always exists."""
    per = star.fact.groupBy("customer_key").agg(M.rev().alias("REV"), M.lines().alias("N")).join(
        star.dim_customer.select("customer_key", "segment"), "customer_key"
    )
    aggs = [
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("REV").cast(M.MONEY_SUM).alias("total_revenue"),
        F.sum("N").alias("_n"),
    ]
    by_segment = per.groupBy("segment").agg(*aggs)
    overall = per.agg(*aggs).select(F.lit("Overall").alias("segment"), "total_customers", "total_revenue", "_n")
    both = by_segment.unionByName(overall)
    return both.select(
        "segment", "total_customers", "total_revenue",
        M.ratio("total_revenue", "total_customers").alias("avg_revenue_per_customer"),
        M.ratio("total_revenue", "_n").alias("avg_order_value"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("total_transactions"),
    ).orderBy(F.desc_nulls_last("avg_revenue_per_customer"), "segment")


def _ntile(rows: DataFrame, value: Column, tie: Column, buckets: int) -> Column:
    """ntile(buckets) of each row in the order of value and tie."""
    place = F.struct(value.alias("value"), tie.alias("tie"))
    ends = last_of_ntiles(rows.select(value.alias("value"), tie.alias("tie")), buckets)
    literal = [F.struct(F.lit(end["value"]).cast(rows.select(value).schema[0].dataType).alias("value"), F.lit(end["tie"]).alias("tie"))
               for end in ends]
    return sum((F.when(place > end, 1).otherwise(0) for end in literal), F.lit(1)).cast("int")


def customer_activity(star: Star, as_of=None) -> DataFrame:
    """Per customer: last purchase day, days since then, distinct orders (frequency) and revenue (monetary)."""
    per = star.fact.groupBy("customer_key").agg(
        F.max(F.to_date("order_date")).alias("last_purchase_date"),
        F.count_distinct("order_id").alias("frequency"),
        M.rev().alias("monetary"),
    ).join(star.dim_customer.select("customer_key", *CUSTOMER), "customer_key")
    return per.withColumn("recency_days", F.datediff(_as_of(as_of), "last_purchase_date").cast("int"))


def rfm_segments(star: Star, as_of=None) -> DataFrame:
    """Recency, frequency and monetary quartile scores per customer, an rfm code and a named segment.

    Quartiles follow ntile(4) over all customers with the customer id breaking ties. Only the last
    customer of each quartile is looked up; the others are scored by comparison with them.
    """
    base = materialize(customer_activity(star, as_of))
    scores = {"r_score": -F.col("recency_days"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}
    scored = base.withColumns({name: _ntile(base, value, F.col("customer_id"), 4) for name, value in scores.items()})
    R, Fq, Mo = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((R >= 3) & (Fq >= 3) & (Mo >= 3), "Champions")
        .when((R >= 3) & (Fq >= 2) & (Mo >= 2), "Loyal Customers")
        .when((R >= 3) & (Fq == 1) & (Mo == 1), "New Customers")
        .when((R == 1) & (Fq >= 2) & (Mo >= 2), "At Risk")
        .when((R == 1) & (Fq == 1) & (Mo == 1), "Lost")
        .otherwise("Regular")
    )
    return scored.select(
        *CUSTOMER, "last_purchase_date", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        (R + Fq + Mo).alias("rfm_total_score"),
        F.concat(R.cast("string"), Fq.cast("string"), Mo.cast("string")).alias("rfm_code"),
        segment.alias("customer_segment"),
    ).orderBy(F.desc("rfm_total_score"), F.desc("monetary"), "customer_id")


def cohort_retention(star: Star) -> DataFrame:
    """Active customers and revenue per acquisition month for each later month they buy in."""
    day = F.to_date("order_date")
    monthly = star.fact.groupBy("customer_key", F.year(day).alias("year"), F.month(day).alias("month")).agg(
        M.rev().alias("REV")
    )
    first = F.min(F.col("year") * 100 + F.col("month")).over(Window.partitionBy("customer_key"))
    cohorts = monthly.withColumn("_first", first).withColumn(
        "cohort_month", M.month_label(F.floor(F.col("_first") / 100), F.col("_first") % 100)
    )
    agg = cohorts.groupBy("cohort_month", "year", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("REV").cast(M.MONEY_SUM).alias("cohort_revenue")
    )
    position = F.row_number().over(Window.partitionBy("cohort_month").orderBy("year", "month"))
    return agg.withColumn("months_since_acquisition", position.cast("int")).orderBy("cohort_month", "year", "month")


def churn_indicators(star: Star, as_of=None, idle_days: int = 30) -> DataFrame:
    """Customers idle more than `idle_days`, with churn risk and priority labels by idle time and spend."""
    per = _per_customer(star, F.count_distinct("order_id").alias("ORDERS"))
    idle = F.datediff(_as_of(as_of), "last_day")
    out = per.select(
        *CUSTOMER,
        F.col("last_day").alias("last_purchase_date"),
        idle.alias("days_since_last_purchase"),
        F.col("ORDERS").alias("total_orders"),
        F.col("REV").alias("total_spent"),
        M.ratio("REV", "N").alias("avg_order_value"),
    ).where(F.col("days_since_last_purchase") > idle_days)
    d, s = F.col("days_since_last_purchase"), F.col("total_spent")
    risk = F.when(d > 90, "High Churn Risk").when(d > 60, "Medium Churn Risk").otherwise("Low Churn Risk")
    priority = (
        F.when((d > 90) & (s > 500), "High Value At Risk")
        .when((d > 60) & (s > 200), "Medium Value At Risk")
        .otherwise("Normal")
    )
    return out.withColumns({"churn_risk": risk, "priority_level": priority}).orderBy(
        F.desc("total_spent"), F.desc("days_since_last_purchase"), "customer_id"
    )
