"""Store and geography KPIs over a star's fact.

Rank and mean windows run over per-store or per-region aggregates.
Means used in comparisons are kept as exact sums and counts and compared by
cross-multiplication, so no rounded mean decides a label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions import measures as M
from retailstar.schema import Star

STORE = ["store_id", "store_name", "region"]


def _with_store(star: Star) -> DataFrame:
    return star.fact.join(star.dim_store, "store_key")


def _store_metrics(star: Star) -> DataFrame:
    return _with_store(star).groupBy("store_key", *STORE).agg(
        M.rev().alias("REV"), M.qty().alias("QTY"), M.lines().alias("N"),
        F.count_distinct("order_id").alias("ORDERS"), F.count_distinct("customer_key").alias("CUSTS"),
        M.profit().alias("PROFIT"),
    )


def _rank_desc(c):
    return F.rank().over(Window.orderBy(F.desc_nulls_last(c)))


def store_ranking(star: Star) -> DataFrame:
    """Stores with sales, ranked by revenue, profit and margin."""
    return ranked_stores(_store_metrics(star))


def ranked_stores(metrics: DataFrame) -> DataFrame:
    """store_ranking from each store's sums."""
    per = metrics.select(
        *STORE,
        F.col("REV").alias("total_revenue"),
        F.col("QTY").alias("total_units_sold"),
        F.col("N").alias("transaction_count"),
        F.col("ORDERS").alias("order_count"),
        F.col("CUSTS").alias("unique_customers"),
        F.col("PROFIT").alias("total_profit"),
        M.ratio("REV", "N").alias("avg_transaction_value"),
        M.pct("PROFIT", "REV").alias("profit_margin_pct"),
    )
    return per.select(
        "*",
        _rank_desc("total_revenue").alias("revenue_rank"),
        _rank_desc("total_profit").alias("profit_rank"),
        _rank_desc("profit_margin_pct").alias("margin_rank"),
    ).orderBy(F.desc("total_revenue"), "store_id")


def _per_region(lines: DataFrame) -> DataFrame:
    agg = lines.groupBy("region").agg(
        F.count_distinct("store_key").alias("store_count"),
        M.rev().alias("total_revenue"), M.qty().alias("total_units_sold"), M.lines().alias("transaction_count"),
        F.count_distinct("customer_key").alias("unique_customers"), M.profit().alias("total_profit"),
    )
    return region_rows(agg)


def region_rows(agg: DataFrame) -> DataFrame:
    """Performance per region from each region's sums."""
    whole = F.sum("total_revenue").over(Window.partitionBy())  # one row per region: small
    return agg.select(
        "region", "store_count", "total_revenue", "total_units_sold", "transaction_count", "unique_customers",
        "total_profit",
        M.ratio("total_revenue", "transaction_count").alias("avg_transaction_value"),
        M.pct("total_profit", "total_revenue").alias("profit_margin_pct"),
        M.pct("total_revenue", whole).alias("revenue_share_pct"),
        M.ratio("total_revenue", "store_count").alias("revenue_per_store"),
        _rank_desc("total_revenue").alias("revenue_rank"),
    ).orderBy(F.desc("total_revenue"))


def region_performance(star: Star) -> DataFrame:
    """Per store region: stores, revenue, units, lines, customers, profit, margin, share, revenue per store, rank."""
    return _per_region(_with_store(star))


def region_performance_by_location(star: Star) -> DataFrame:
    """The same per region of the shipping place, which shows where customers are; 'Unknown' without a region."""
    places = star.dim_location.select("location_key", F.coalesce("region", F.lit("Unknown")).alias("region"))
    return _per_region(star.fact.join(places, "location_key"))


def underperforming_stores(star: Star) -> DataFrame:
    """Stores whose revenue or margin falls well below the unweighted average store, with a flag and main issue."""
    per = _store_metrics(star).select(
        *STORE,
        F.col("REV").alias("total_revenue"),
        F.col("PROFIT").alias("total_profit"),
        F.col("N").alias("transaction_count"),
        M.ratio("REV", "N").alias("avg_transaction_value"),
        M.rounded_dec(F.col("PROFIT") * 100, "REV").alias("_margin"),
        F.col("CUSTS").alias("customer_count"),
    )
    every = Window.partitionBy()  # one row per store: a bounded register
    stats = per.select(
        "*",
        F.sum("total_revenue").over(every).alias("_sr"), F.count(F.lit(1)).over(every).alias("_cr"),
        F.sum("_margin").over(every).alias("_sm"), F.count("_margin").over(every).alias("_cm"),
        F.sum("customer_count").over(every).alias("_sc"),
    )
    rv, mg, cu = F.col("total_revenue"), F.col("_margin"), F.col("customer_count")
    sr, cr, sm, cm, sc = (F.col(c) for c in ("_sr", "_cr", "_sm", "_cm", "_sc"))

    def below(value, total, count, factor="1"):
        # value < factor x (total / count), compared exactly without dividing
        return value * count < F.lit(factor).cast("decimal(4,2)") * total

    rev_low = below(rv, sr, cr, "0.8")
    mar_low = below(mg, sm, cm, "0.8")
    kept = stats.where(rev_low | mar_low | (mg < 0))
    flag = (
        F.when(below(rv, sr, cr, "0.5") & below(mg, sm, cm), "Critical")
        .when(below(rv, sr, cr, "0.7"), "Underperforming")
        .when((mg < 0) | below(mg, sm, cm, "0.5"), "Low Margin")
        .when(below(cu, sc, cr, "0.5"), "Low Traffic")
        .otherwise("Normal")
    )
    issue = (
        F.when(below(rv, sr, cr), "Below Avg Revenue")
        .when(below(mg, sm, cm), "Below Avg Margin")
        .when(below(cu, sc, cr), "Below Avg Traffic")
        .otherwise("Other")
    )
    return kept.select(
        *STORE, "total_revenue", "total_profit", "transaction_count", "avg_transaction_value",
        mg.cast("double").alias("profit_margin_pct"), "customer_count",
        M.ratio(sr, cr).alias("avg_store_revenue"),
        M.ratio(sm, cm).alias("avg_store_margin"),
        M.ratio(rv * cr - sr, cr).alias("revenue_vs_avg"),
        M.ratio(mg * cm - sm, cm).alias("margin_vs_avg"),
        flag.alias("performance_flag"),
        issue.alias("primary_issue"),
    ).orderBy("total_revenue", "store_id")


def store_margins(star: Star) -> DataFrame:
    """Each store's margin against its region's average, with margin status and category."""
    per = _store_metrics(star).where(F.col("region").isNotNull()).select(
        *STORE,
        F.col("REV").alias("total_revenue"),
        F.col("PROFIT").alias("total_profit"),
        F.col("QTY").alias("total_units"),
        F.col("N").alias("transaction_count"),
        M.rounded_dec(F.col("PROFIT") * 100, "REV").alias("_margin"),
        M.ratio("PROFIT", "N").alias("avg_profit_per_transaction"),
        M.ratio("REV", "QTY").alias("avg_unit_price"),
        M.ratio("PROFIT", "QTY").alias("avg_profit_per_unit"),
    )
    region = Window.partitionBy("region")
    stats = per.select("*", F.sum("_margin").over(region).alias("_sm"), F.count("_margin").over(region).alias("_cm"))
    mg, sm, cm = F.col("_margin"), F.col("_sm"), F.col("_cm")
    status = (
        F.when(mg * cm > sm + F.lit(5) * cm, "Above Region")
        .when(mg * cm > sm - F.lit(5) * cm, "At Region Avg")
        .otherwise("Below Region")
    )
    category = (
        F.when(F.col("total_profit") < 0, "Loss Making")
        .when(mg < 10, "Low Margin")
        .when(mg < 20, "Moderate Margin")
        .otherwise("Healthy Margin")
    )
    return stats.select(
        *STORE, "total_revenue", "total_profit", "total_units", "transaction_count",
        mg.cast("double").alias("profit_margin_pct"),
        "avg_profit_per_transaction", "avg_unit_price", "avg_profit_per_unit",
        M.ratio(sm, cm).alias("region_avg_margin"),
        M.ratio(mg * cm - sm, cm).alias("margin_vs_region"),
        status.alias("margin_status"),
        category.alias("margin_category"),
    ).orderBy(F.desc_nulls_last("profit_margin_pct"), "store_id")


def store_monthly_trend(star: Star) -> DataFrame:
    """Monthly revenue, units, lines, profit and margin for every store."""
    joined = _with_store(star).join(F.broadcast(star.dim_date.select("date_key", "year", "month", "month_name")), "date_key")
    agg = joined.groupBy(*STORE, "year", "month", "month_name").agg(
        M.rev().alias("monthly_revenue"), M.qty().alias("units_sold"), M.lines().alias("transaction_count"),
        M.profit().alias("monthly_profit"),
    )
    return agg.select(
        *STORE, "year", "month", "month_name", "monthly_revenue", "units_sold", "transaction_count",
        "monthly_profit", M.pct("monthly_profit", "monthly_revenue").alias("profit_margin_pct"),
    ).orderBy("store_id", "year", "month")


def _with_location(star: Star) -> DataFrame:
    return star.fact.join(star.dim_location.select("location_key", "city", "state", "country"), "location_key")


def state_performance(star: Star) -> DataFrame:
    """Per shipping (state, country): stores, customers, revenue, units, lines, profit, margin, revenue per store, rank."""
    agg = _with_location(star).groupBy("state", "country").agg(
        F.count_distinct("store_key").alias("store_count"), F.count_distinct("customer_key").alias("unique_customers"),
        M.rev().alias("total_revenue"), M.qty().alias("total_units_sold"), M.lines().alias("transaction_count"),
        M.profit().alias("total_profit"),
    )
    return agg.select(
        "state", "country", "store_count", "unique_customers", "total_revenue", "total_units_sold",
        "transaction_count", "total_profit",
        M.ratio("total_revenue", "transaction_count").alias("avg_transaction_value"),
        M.pct("total_profit", "total_revenue").alias("profit_margin_pct"),
        M.ratio("total_revenue", "store_count").alias("revenue_per_store"),
        _rank_desc("total_revenue").alias("revenue_rank"),
    ).orderBy(F.desc("total_revenue"), "state", "country")


def city_performance(star: Star, k: int = 50) -> DataFrame:
    """The k shipping cities with the highest revenue, with stores, customers, units, profit, margin."""
    agg = _with_location(star).groupBy("city", "state", "country").agg(
        F.count_distinct("store_key").alias("store_count"), F.count_distinct("customer_key").alias("unique_customers"),
        M.rev().alias("total_revenue"), M.qty().alias("total_units_sold"), M.profit().alias("total_profit"),
        M.lines().alias("_n"),
    )
    return agg.orderBy(F.desc("total_revenue"), "city", "state", "country").limit(k).select(
        "city", "state", "country", "store_count", "unique_customers", "total_revenue", "total_units_sold",
        "total_profit",
        M.ratio("total_revenue", "_n").alias("avg_transaction_value"),
        M.pct("total_profit", "total_revenue").alias("profit_margin_pct"),
        M.ratio("total_revenue", "unique_customers").alias("revenue_per_customer"),
    )


def store_category_rank(star: Star) -> DataFrame:
    """Categories ranked by revenue within each store, with units, profit, lines and margin."""
    per = star.fact.groupBy("store_key", "product_key").agg(
        M.rev().alias("REV"), M.qty().alias("QTY"), M.profit().alias("PROFIT"), M.lines().alias("N")
    )
    joined = per.join(star.dim_product.select("product_key", "category"), "product_key").join(
        star.dim_store, "store_key"
    )
    agg = joined.groupBy("store_key", "store_name", "region", "category").agg(
        F.sum("REV").cast(M.MONEY_SUM).alias("category_revenue"),
        F.sum("QTY").cast(M.QTY_SUM).alias("category_units"),
        F.sum("PROFIT").cast(M.MONEY_SUM).alias("category_profit"),
        F.sum("N").alias("transaction_count"),
    )
    rank = F.rank().over(Window.partitionBy("store_key").orderBy(F.desc("category_revenue")))
    return agg.select(
        "store_name", "region", "category", "category_revenue", "category_units", "category_profit",
        "transaction_count", M.pct("category_profit", "category_revenue").alias("category_margin_pct"),
        rank.cast("int").alias("category_rank_in_store"),
    ).orderBy("store_name", F.desc("category_revenue"))
