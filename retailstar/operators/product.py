"""Product KPIs over a star's fact.

The product dimension grows with the data, so lines are first reduced per
product_key (partial aggregation map-side) and only the per-product result is
joined to the dimension; adaptive execution decides how to join that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions import measures as M
from retailstar.schema import Star

PRODUCT = ["product_id", "product_name", "category", "sub_category"]


def _per_product(star: Star, *extra) -> DataFrame:
    agg = star.fact.groupBy("product_key").agg(
        M.rev().alias("REV"), M.profit().alias("PROFIT"), M.qty().alias("QTY"), M.lines().alias("N"), *extra
    )
    return agg.join(star.dim_product.select("product_key", *PRODUCT), "product_key")


def top_products_by_revenue(star: Star, k: int = 10) -> DataFrame:
    """The k products with the highest revenue (ties by product id), with units, customers, price, profit, margin."""
    return best_sellers(_per_product(star, F.count_distinct("customer_key").alias("CUSTS")), k)


def best_sellers(per: DataFrame, k: int = 10) -> DataFrame:
    """top_products_by_revenue from each product's sums."""
    return per.orderBy(F.desc("REV"), "product_id").limit(k).select(
        *PRODUCT,
        F.col("REV").alias("total_revenue"),
        F.col("QTY").alias("total_quantity_sold"),
        F.col("CUSTS").alias("unique_customers"),
        M.ratio("REV", "QTY").alias("avg_unit_price"),
        F.col("PROFIT").alias("total_profit"),
        M.pct("PROFIT", "REV").alias("avg_profit_margin_pct"),
    )


def top_products_by_quantity(star: Star, k: int = 10) -> DataFrame:
    """The k products with the most units sold (ties by product id), with revenue, orders, profit, margin."""
    per = _per_product(star, F.count_distinct("order_id").alias("ORDERS"))
    return per.orderBy(F.desc("QTY"), "product_id").limit(k).select(
        *PRODUCT,
        F.col("QTY").alias("total_quantity_sold"),
        F.col("REV").alias("total_revenue"),
        F.col("ORDERS").alias("order_count"),
        F.col("PROFIT").alias("total_profit"),
        M.pct("PROFIT", "REV").alias("avg_profit_margin_pct"),
    )


def category_contribution(star: Star) -> DataFrame:
    """Revenue, units, lines and profit per category, with share of revenue and rank."""
    return category_rows(_per_product(star))


def category_rows(products: DataFrame) -> DataFrame:
    """category_contribution from each product's sums."""
    per = products.groupBy("category").agg(
        F.sum("REV").cast(M.MONEY_SUM).alias("category_revenue"),
        F.sum("QTY").cast(M.QTY_SUM).alias("total_quantity"),
        F.sum("N").alias("transaction_count"),
        F.sum("PROFIT").cast(M.MONEY_SUM).alias("total_profit"),
    )
    whole = Window.partitionBy()  # one row per category: small
    return per.select(
        "category", "category_revenue", "total_quantity", "transaction_count", "total_profit",
        M.pct("category_revenue", F.sum("category_revenue").over(whole)).alias("revenue_contribution_pct"),
        F.rank().over(Window.orderBy(F.desc("category_revenue"))).alias("revenue_rank"),
    ).orderBy(F.desc("category_revenue"))


def worst_products(star: Star, k: int = 10) -> DataFrame:
    """The k products with the lowest positive revenue (ties by product id)."""
    per = _per_product(star, F.count_distinct("order_id").alias("ORDERS")).where(F.col("REV") > 0)
    return per.orderBy("REV", "product_id").limit(k).select(
        *PRODUCT,
        F.col("REV").alias("total_revenue"),
        F.col("QTY").alias("total_quantity_sold"),
        F.col("ORDERS").alias("order_count"),
        F.col("PROFIT").alias("total_profit"),
        M.pct("PROFIT", "REV").alias("avg_profit_margin_pct"),
        F.col("N").alias("transaction_count"),
    )


def subcategory_performance(star: Star) -> DataFrame:
    """Revenue, units, lines, profit, average line value, margin and products sold per (category, sub-category)."""
    per = _per_product(star).groupBy("category", "sub_category").agg(
        F.sum("REV").cast(M.MONEY_SUM).alias("total_revenue"),
        F.sum("QTY").cast(M.QTY_SUM).alias("total_quantity"),
        F.sum("N").alias("transaction_count"),
        F.sum("PROFIT").cast(M.MONEY_SUM).alias("total_profit"),
        F.count(F.lit(1)).alias("product_count"),
    )
    return per.select(
        "category", "sub_category", "total_revenue", "total_quantity", "transaction_count", "total_profit",
        M.ratio("total_revenue", "transaction_count").alias("avg_transaction_value"),
        M.pct("total_profit", "total_revenue").alias("profit_margin_pct"),
        "product_count",
    ).orderBy("category", F.desc("total_revenue"))


def product_profitability(star: Star) -> DataFrame:
    """Every product sold with revenue, profit, units, margin and a loss / break-even / profitable label."""
    per = _per_product(star)
    status = (
        F.when(F.col("PROFIT") < 0, "Loss Maker").when(F.col("PROFIT") == 0, "Break Even").otherwise("Profitable")
    )
    return per.select(
        *PRODUCT,
        F.col("REV").alias("total_revenue"),
        F.col("PROFIT").alias("total_profit"),
        F.col("QTY").alias("total_quantity"),
        M.pct("PROFIT", "REV").alias("profit_margin_pct"),
        status.alias("profitability_status"),
    ).orderBy("profit_margin_pct", "product_id")


def category_trend(star: Star) -> DataFrame:
    """Monthly revenue, units and profit per category, chronological then revenue descending."""
    monthly = (
        star.fact.join(F.broadcast(star.dim_date.select("date_key", "year", "month", "month_name")), "date_key")
        .groupBy("year", "month", "month_name", "product_key")
        .agg(M.rev().alias("REV"), M.qty().alias("QTY"), M.profit().alias("PROFIT"))
    )
    joined = monthly.join(star.dim_product.select("product_key", "category"), "product_key")
    return joined.groupBy("year", "month", "month_name", "category").agg(
        F.sum("REV").cast(M.MONEY_SUM).alias("category_revenue"),
        F.sum("QTY").cast(M.QTY_SUM).alias("quantity_sold"),
        F.sum("PROFIT").cast(M.MONEY_SUM).alias("category_profit"),
    ).orderBy("year", "month", F.desc("category_revenue"))


def _basket_pairs(star: Star, labels: DataFrame | None = None) -> DataFrame:
    """order_id, k1 < k2 and pair_revenue of every two products of an order, and l1 and l2, their labels if given."""
    basket = star.fact.groupBy("order_id", "product_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sales").cast(M.MONEY_SUM).alias("s")
    )
    names = {"product_key": "k", "n": "n", "s": "s"}
    if labels is not None:
        basket, names = basket.join(labels, "product_key"), names | {"label": "l"}
    left, right = ([F.col(c).alias(f"{short}{i}") for c, short in names.items()] for i in (1, 2))
    pairs = basket.select("order_id", *left).join(
        basket.select(F.col("order_id").alias("o2"), *right), (F.col("order_id") == F.col("o2")) & (F.col("k1") < F.col("k2")))
    return pairs.select("order_id", "k1", "k2", *["l1", "l2"] * (labels is not None),
                        (F.col("s1") * F.col("n2") + F.col("s2") * F.col("n1")).alias("pair_revenue"))


def product_affinity_by_key(star: Star, min_orders: int = 2) -> DataFrame:
    """All pairs of products bought together in at least `min_orders` orders, by product id.

    Product keys follow the byte order of product ids, so the lower id comes first. Names are joined
    to the surviving pairs only.
    """
    agg = _basket_pairs(star).groupBy("k1", "k2").agg(
        F.count(F.lit(1)).alias("times_bought_together"), F.sum("pair_revenue").cast(M.MONEY_SUM).alias("combined_revenue")
    ).where(F.col("times_bought_together") >= min_orders)
    for i in (1, 2):
        agg = agg.join(star.dim_product.select(
            F.col("product_key").alias(f"k{i}"), F.col("product_id").alias(f"product_id_{i}"),
            F.col("product_name").alias(f"product_{i}"), F.col("category").alias(f"category_{i}")), f"k{i}")
    return agg.select("product_id_1", "product_id_2", "product_1", "product_2", "category_1", "category_2",
                      "times_bought_together", "combined_revenue")


def product_affinity(star: Star, k: int = 20, min_orders: int = 2) -> DataFrame:
    """Products bought together in one order at least `min_orders` times, with combined revenue; top k.

    Pairs are of lines with different product keys, the lower key first, grouped
    by names and categories; a number stands for each (name, category) until the
    pairs are counted. Lines are first reduced to one row per (order,
    product) with their count n and sales s, so an order contributes one row per
    product pair and the pair's line-level revenue is s1 x n2 + s2 x n1.
    """
    alike = Window.partitionBy("product_name", "category")
    labelled = star.dim_product.select("product_key", "product_name", "category", F.min("product_key").over(alike).alias("label"))
    per_order = _basket_pairs(star, labelled.select("product_key", "label")).groupBy("l1", "l2", "order_id").agg(F.sum("pair_revenue").alias("r"))
    agg = per_order.groupBy("l1", "l2").agg(
        F.count(F.lit(1)).alias("times_bought_together"), F.sum("r").cast(M.MONEY_SUM).alias("combined_revenue")
    ).where(F.col("times_bought_together") >= min_orders)
    names = labelled.where("product_key = label")
    for i in (1, 2):
        agg = agg.join(names.select(
            F.col("label").alias(f"l{i}"), F.col("product_name").alias(f"product_{i}"), F.col("category").alias(f"category_{i}")), f"l{i}")
    group = ["product_1", "product_2", "category_1", "category_2"]
    return agg.select(*group, "times_bought_together", "combined_revenue").orderBy(F.desc("times_bought_together"), *group).limit(k)
