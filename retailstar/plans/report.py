"""Analytics job: run named KPIs over one star, store each result, return a manifest."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators import customer, product, revenue, store
from retailstar.operators.reports import column_profile
from retailstar.schema import Star

log = logging.getLogger(__name__)

# Every KPI by name; each takes the star (and options with defaults).
KPIS = {
    "total_revenue": revenue.total_revenue,
    "monthly_revenue": revenue.monthly_revenue,
    "yearly_revenue": revenue.yearly_revenue,
    "mom_growth": revenue.mom_growth,
    "weekend_vs_weekday": revenue.weekend_vs_weekday,
    "daily_revenue": revenue.daily_revenue,
    "quarterly_revenue": revenue.quarterly_revenue,
    "hourly_sales": revenue.hourly_sales,
    "top_products_by_revenue": product.top_products_by_revenue,
    "top_products_by_quantity": product.top_products_by_quantity,
    "category_contribution": product.category_contribution,
    "worst_products": product.worst_products,
    "subcategory_performance": product.subcategory_performance,
    "product_profitability": product.product_profitability,
    "category_trend": product.category_trend,
    "product_affinity": product.product_affinity,
    "customer_lifetime_value": customer.customer_lifetime_value,
    "top_customers": customer.top_customers,
    "new_vs_repeat": customer.new_vs_repeat,
    "revenue_per_customer": customer.revenue_per_customer,
    "rfm_segments": customer.rfm_segments,
    "cohort_retention": customer.cohort_retention,
    "churn_indicators": customer.churn_indicators,
    "store_ranking": store.store_ranking,
    "region_performance": store.region_performance,
    "underperforming_stores": store.underperforming_stores,
    "store_margins": store.store_margins,
    "store_monthly_trend": store.store_monthly_trend,
    "state_performance": store.state_performance,
    "city_performance": store.city_performance,
    "store_category_rank": store.store_category_rank,
}

# The standard report.
STANDARD = [
    "total_revenue", "monthly_revenue", "top_products_by_revenue", "store_ranking",
    "customer_lifetime_value", "category_contribution", "top_customers", "region_performance",
]


def report_tables(star: Star, out_dir: str, names=None, options: dict | None = None) -> DataFrame:
    """Run each named KPI, write it to `out_dir/<name>`, and return (and write) the manifest.

    `names` defaults to the standard report; 'all' means every KPI. A failing or
    unknown KPI is recorded as 'failed' with its error and does not stop the rest.
    """
    spark = star.fact.sparkSession
    if names is None:
        names = STANDARD
    elif names == "all" or names == ["all"]:
        names = list(KPIS)
    options = options or {}
    manifest = []
    for name in names:
        try:
            if name not in KPIS:
                raise KeyError(f"unknown KPI: {name}")
            result = KPIS[name](star, **options.get(name, {}))
            path = f"{out_dir}/{name}"
            result.write.mode("overwrite").parquet(path)
            manifest.append((name, "ok", spark.read.parquet(path).count(), None))
        except Exception as exc:  # one failure must not stop the report
            log.warning("KPI %s failed: %s", name, exc)
            manifest.append((name, "failed", None, f"{type(exc).__name__}: {exc}"))
    table = spark.createDataFrame(manifest, "kpi_name string, status string, row_count bigint, error string")
    table.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/_manifest")
    return spark.read.parquet(f"{out_dir}/_manifest")


def analyse_stored_star(star: Star, out_dir: str, options: dict | None = None) -> DataFrame:
    """Run and store every KPI of a star and summarise the leading numeric columns of each result."""
    spark, results = star.fact.sparkSession, {}
    for row in report_tables(star, out_dir, "all", options).collect():  # one row per KPI
        if row["status"] != "ok":
            raise RuntimeError(f"{row['kpi_name']} failed: {row['error']}")
        results[row["kpi_name"]] = spark.read.parquet(f"{out_dir}/{row['kpi_name']}")
    return profiles(results, 5)


def profiles(results: dict[str, DataFrame], columns: int | None = None) -> DataFrame:
    """column_profile of every KPI's result, of all its numeric columns or of the first ones."""
    return reduce(DataFrame.unionByName, [
        column_profile(result, columns).select(F.lit(name).alias("kpi_name"), "*") for name, result in results.items()])
