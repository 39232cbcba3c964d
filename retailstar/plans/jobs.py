"""Jobs over a folder of feed tables, one per query, each taking (spark, folder).

The folder holds `feed_lines`, `feed_csv_lines` and `store_master` as Parquet.
Jobs that need the star share one build per Spark application and folder, the
way a warehouse is built once and then queried many times.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators import cleaning as cl
from retailstar.operators import (
    audit, backtesting, bundles, churn, clusters, customer, features, forecasting, matching, models, periods, product, quality, reports, revenue, shifts, store)
from retailstar.operators import warehouse as wh
from retailstar.plans import etl, merge, refresh, report, retraining, training, tuning
from retailstar.plans.star import build_star
from retailstar.schema import RAW_FIELDS, Star
from retailstar.session import file_state, scratch_path
from retailstar.sources import warehouse

_STARS: dict = {}

# Reference date for recency-based KPIs over the feed tables (the day after the feed's last order year).
FEED_AS_OF = "2024-01-01"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "feed_lines")


def store_register(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "store_master")


def _state(spark: SparkSession, folder: str) -> tuple:
    """Changes with the application and with the files behind the star."""
    folder = folder.rstrip("/")
    return (spark.sparkContext.applicationId, *[file_state(spark, f"{folder}/{name}.parquet") for name in ("feed_lines", "store_master")])


def star_of(spark: SparkSession, folder: str) -> Star:
    """The star built from a folder's feed and store register, once per application and state of the files."""
    key = _state(spark, folder)
    if key not in _STARS:
        _STARS[key] = build_star(feed(spark, folder), store_register(spark, folder))
    return _STARS[key]


# ---- cleaning -------------------------------------------------------------

CAST_FIELDS = ["sales", "quantity", "discount", "profit", "postal_code"]
TYPED_ORDER = [c for c in RAW_FIELDS if c != "postal_code"] + ["postal_code"]


def cast_numeric(spark, folder):
    typed = cl.cast_numeric(cl.raw_lines(feed(spark, folder)), keep_text=True)
    return typed.select(*[f"{c}_text" for c in CAST_FIELDS], *CAST_FIELDS)


def parse_dates(spark, folder):
    parsed = cl.parse_dates(cl.raw_lines(feed(spark, folder)), keep_text=True)
    return parsed.select("order_date_text", "ship_date_text", "order_date", "ship_date")


def assign_store(spark, folder):
    return cl.assign_store(feed(spark, folder).select("row_id")).select("row_id", "store_id")


def dedupe_rows(spark, folder):
    return cl.dedupe_rows(cl.cast_numeric(cl.raw_lines(feed(spark, folder)))).select(*TYPED_ORDER)


def fill_defaults(spark, folder):
    return cl.fill_defaults(cl.cast_numeric(cl.raw_lines(feed(spark, folder)))).select(*TYPED_ORDER)


def derive_fields(spark, folder):
    lines = cl.fill_defaults(cl.parse_dates(cl.cast_numeric(cl.raw_lines(feed(spark, folder)))))
    return cl.derive_fields(lines).select(
        "order_date", "sales", "order_year", "order_month", "order_day", "day_of_week", "is_weekend", "revenue"
    )


def clean_sales(spark, folder):
    return cl.clean_sales(feed(spark, folder))


# ---- warehouse ------------------------------------------------------------

def build_star_fact(spark, folder):
    return star_of(spark, folder).fact


def dim_product(spark, folder):
    return star_of(spark, folder).dim_product


def dim_customer(spark, folder):
    return star_of(spark, folder).dim_customer


def dim_location(spark, folder):
    return star_of(spark, folder).dim_location


def dim_date(spark, folder):
    return star_of(spark, folder).dim_date


def dim_store(spark, folder):
    return wh.dim_store(spark, store_register(spark, folder))


def resolve_keys(spark, folder):
    keyed = star_of(spark, folder).extras["keyed"]
    return keyed.select("row_id", "order_id", "product_key", "customer_key", "location_key", "store_key", "date_key")


def conform_fact(spark, folder):
    return wh.conform_fact(star_of(spark, folder).extras["keyed"])


def split_orphans(spark, folder):
    return star_of(spark, folder).rejects


def surrogate_keys(spark, folder):
    return wh.surrogate_keys(feed(spark, folder), ["customer_id"], "key")


# ---- revenue ----------------------------------------------------------------

def total_revenue(spark, folder):
    return revenue.total_revenue(star_of(spark, folder))


def monthly_revenue(spark, folder):
    return revenue.monthly_revenue(star_of(spark, folder))


def yearly_revenue(spark, folder):
    return revenue.yearly_revenue(star_of(spark, folder))


def mom_growth(spark, folder):
    return revenue.mom_growth(star_of(spark, folder))


def weekend_vs_weekday(spark, folder):
    return revenue.weekend_vs_weekday(star_of(spark, folder))


def daily_revenue(spark, folder):
    return revenue.daily_revenue(star_of(spark, folder))


def quarterly_revenue(spark, folder):
    return revenue.quarterly_revenue(star_of(spark, folder))


def hourly_sales(spark, folder):
    return revenue.hourly_sales(star_of(spark, folder))


# ---- product ----------------------------------------------------------------

def top_products_by_revenue(spark, folder):
    return product.top_products_by_revenue(star_of(spark, folder))


def top_products_by_quantity(spark, folder):
    return product.top_products_by_quantity(star_of(spark, folder))


def category_contribution(spark, folder):
    return product.category_contribution(star_of(spark, folder))


def worst_products(spark, folder):
    return product.worst_products(star_of(spark, folder))


def subcategory_performance(spark, folder):
    return product.subcategory_performance(star_of(spark, folder))


def product_profitability(spark, folder):
    return product.product_profitability(star_of(spark, folder))


def category_trend(spark, folder):
    return product.category_trend(star_of(spark, folder))


def product_affinity(spark, folder):
    return product.product_affinity(star_of(spark, folder))


def product_affinity_by_key(spark, folder):
    return product.product_affinity_by_key(star_of(spark, folder))


def product_bundles(spark, folder):
    return bundles.product_bundles(star_of(spark, folder))


# ---- customer ---------------------------------------------------------------

def customer_lifetime_value(spark, folder):
    return customer.customer_lifetime_value(star_of(spark, folder))


def top_customers(spark, folder):
    return customer.top_customers(star_of(spark, folder))


def new_vs_repeat(spark, folder):
    return customer.new_vs_repeat(star_of(spark, folder))


def revenue_per_customer(spark, folder):
    return customer.revenue_per_customer(star_of(spark, folder))


def rfm_segments(spark, folder):
    return customer.rfm_segments(star_of(spark, folder), as_of=FEED_AS_OF)


def customer_clusters(spark, folder):
    return clusters.customer_clusters(star_of(spark, folder), as_of=FEED_AS_OF, profile_dir=scratch_path(spark, "cluster_profile"))


def similar_customers(spark, folder):
    return matching.similar_customers(star_of(spark, folder), scratch_path(spark, "similar_cities"))


def cohort_retention(spark, folder):
    return customer.cohort_retention(star_of(spark, folder))


def churn_indicators(spark, folder):
    return customer.churn_indicators(star_of(spark, folder), as_of=FEED_AS_OF)


# Start of the last quarter of the feed, so that what customers did next is known.
CHURN_AS_OF = dt.date(2023, 10, 1)


def predict_churn(spark, folder, as_of=CHURN_AS_OF):
    return churn.predict_churn(star_of(spark, folder), as_of, scratch_path(spark, "churn_model"), scratch_path(spark, "churn_errors"))


# ---- store ------------------------------------------------------------------

def store_ranking(spark, folder):
    return store.store_ranking(star_of(spark, folder))


def region_performance(spark, folder):
    return store.region_performance(star_of(spark, folder))


def region_performance_by_location(spark, folder):
    return store.region_performance_by_location(star_of(spark, folder))


def underperforming_stores(spark, folder):
    return store.underperforming_stores(star_of(spark, folder))


def store_margins(spark, folder):
    return store.store_margins(star_of(spark, folder))


def store_monthly_trend(spark, folder):
    return store.store_monthly_trend(star_of(spark, folder))


def state_performance(spark, folder):
    return store.state_performance(star_of(spark, folder))


def city_performance(spark, folder):
    return store.city_performance(star_of(spark, folder))


def store_category_rank(spark, folder):
    return store.store_category_rank(star_of(spark, folder))


def sales_level_shifts(spark, folder):
    return shifts.sales_level_shifts(star_of(spark, folder))


def compare_periods(spark, folder, period=("2023-01-01", "2023-12-31"), previous=("2022-01-01", "2022-12-31")):
    return periods.compare_periods(star_of(spark, folder), period, previous)


# ---- data quality -----------------------------------------------------------

def date_parse_report(spark, folder):
    return quality.date_parse_report(feed(spark, folder))


def duplicate_keys(spark, folder):
    return quality.duplicate_keys(star_of(spark, folder).clean)


def orphan_key_report(spark, folder):
    return quality.orphan_key_report(star_of(spark, folder).extras["keyed"])


def reconcile_counts(spark, folder):
    report = quality.reconcile_counts(feed(spark, folder), star_of(spark, folder), store_register(spark, folder))
    quality.assert_reconciled(report)
    return report


def check_constraints(spark, folder):
    return quality.check_constraints(star_of(spark, folder))


# ---- forecasting ------------------------------------------------------------

_FORECASTS: dict = {}


def _forecast_data(spark, folder, by=()):
    key = (_state(spark, folder), tuple(by))
    if key not in _FORECASTS:
        _FORECASTS[key] = training.ForecastData(star_of(spark, folder), by)
    return _FORECASTS[key]


def daily_sales(spark, folder):
    return features.daily_sales(star_of(spark, folder))


def daily_sales_filled(spark, folder):
    return features.daily_sales_filled(daily_sales(spark, folder))


def lag_features(spark, folder):
    return features.lag_features(daily_sales(spark, folder)).select("full_date", "total_sales", "lag_1", "lag_7")


def rolling_features(spark, folder):
    return features.rolling_features(daily_sales(spark, folder)).select(
        "full_date", "total_sales", "rolling_7_mean", "rolling_30_mean")


def calendar_features(spark, folder):
    return features.calendar_features(daily_sales(spark, folder)).select("full_date", "month", "day_of_week", "is_weekend")


def feature_table(spark, folder):
    return features.feature_table(daily_sales(spark, folder))


def assemble_features(spark, folder):
    return features.assemble_features(feature_table(spark, folder))


def chronological_split(spark, folder):
    return features.chronological_split(feature_table(spark, folder)).select("full_date", "split")


def store_daily_features(spark, folder):
    by = ("store_id",)
    return features.feature_table(features.daily_sales(star_of(spark, folder), by), by=by)


def _linear(spark, folder, by=()):
    data = _forecast_data(spark, folder, by)
    return models.LinearForecaster.fit(data.part("train"), data.names, by), data


def fit_linear(spark, folder):
    return _linear(spark, folder)[0].coefficients


def regression_metrics(spark, folder):
    model, data = _linear(spark, folder)
    return models.regression_metrics(model.predict(data.part("test")), "LinearRegression").drop("samples")


def fit_forest(spark, folder):
    data = _forecast_data(spark, folder)
    forest = models.fit_forest(data.part("train"))
    return models.forest_predict(forest, data.part("test")).select("full_date", "label", "prediction")


def train_forecaster(spark, folder, model_dir=None):
    model_dir = model_dir or scratch_path(spark, "selected_model")
    result = training.train_forecaster(star_of(spark, folder), model_dir=model_dir,
                                       metrics_dir=scratch_path(spark, "model_metrics"))
    return result.metrics


def forecast_selected_model(spark, folder, horizon=7):
    """Train, save the better model, then load it again, evaluate it and forecast with it."""
    model_dir = scratch_path(spark, "selected_model")
    result = training.train_forecaster(star_of(spark, folder), model_dir=model_dir)
    if not result.metrics.where("selected").count():
        return spark.createDataFrame([], "full_date date, model_name string, predicted_sales double")
    return training.forecast_with_saved_model(model_dir, result.data, horizon, scratch_path(spark, "model_metrics"))


def feature_importance(spark, folder):
    return training.feature_importance(training.train_forecaster(star_of(spark, folder)))


def persist_model(spark, folder, model_dir=None):
    model, data = _linear(spark, folder)
    model_dir = model_dir or scratch_path(spark, "linear_model")
    model.save(model_dir)
    loaded = models.LinearForecaster.load(spark, model_dir)
    return loaded.predict(data.table).select("full_date", "prediction")


def evaluate_saved_model(spark, folder, model_dir=None):
    model, data = _linear(spark, folder)
    model_dir = model_dir or scratch_path(spark, "linear_model")
    model.save(model_dir)
    loaded = models.LinearForecaster.load(spark, model_dir)
    scored = loaded.predict(data.rows)
    return models.regression_metrics(scored, "LinearRegression").select(
        "model_name", "mae", "rmse", "r2", F.col("samples").alias("samples_evaluated"))


def forecast(spark, folder):
    model, data = _linear(spark, folder)
    return forecasting.forecast_frozen(model, data.table, 7)


def forecast_rolling(spark, folder):
    model, data = _linear(spark, folder)
    return forecasting.forecast_rolling(model, data.series, 7)


def backtest_forecasts(spark, folder):
    return backtesting.backtest_forecasts(daily_sales(spark, folder), errors_dir=scratch_path(spark, "backtest_errors"))


def tune_forecaster(spark, folder):
    return tuning.tune_forecaster(_forecast_data(spark, folder), scratch_path(spark, "tuned_model"), scratch_path(spark, "tuned_errors"))


def retrain_forecaster(spark, folder):
    return retraining.retrain_forecaster(feature_table(spark, folder), features.feature_names(),
                                         scratch_path(spark, "retrained_models"), scratch_path(spark, "retraining_errors"))


def fit_linear_by_store(spark, folder):
    return _linear(spark, folder, ("store_id",))[0].coefficients


def store_forecasts(spark, folder):
    model, data = _linear(spark, folder, ("store_id",))
    return forecasting.forecast_frozen(model, data.table, 7)


def store_forecasts_rolling(spark, folder):
    model, data = _linear(spark, folder, ("store_id",))
    return forecasting.forecast_rolling(model, data.series, 7)


# ---- report datasets ----------------------------------------------------------

def trend_summary(spark, folder):
    return reports.trend_summary(monthly_revenue(spark, folder))


def value_histogram(spark, folder):
    return reports.value_histogram(customer_lifetime_value(spark, folder), "monthly_clv_estimate")


def value_density(spark, folder):
    return reports.value_density(customer_lifetime_value(spark, folder), "monthly_clv_estimate")


def value_stats(spark, folder):
    return reports.value_stats(customer_lifetime_value(spark, folder), "monthly_clv_estimate")


def approx_value_quantiles(spark, folder):
    return reports.approx_value_quantiles(customer_lifetime_value(spark, folder), "monthly_clv_estimate")


def tier_mix(spark, folder):
    return reports.tier_mix(customer_lifetime_value(spark, folder))


def store_leaderboard(spark, folder):
    return reports.store_leaderboard(store_ranking(spark, folder))


def region_mix(spark, folder):
    return reports.region_mix(store_ranking(spark, folder))


def region_health(spark, folder):
    return reports.region_health(region_performance(spark, folder))


def column_profile(spark, folder):
    return reports.column_profile(customer_lifetime_value(spark, folder))


# ---- warehouse jobs -------------------------------------------------------------

# A representative caller query: revenue and lines per customer segment in one year.
SEGMENT_YEAR_SQL = """
SELECT c.segment, f.order_year, SUM(f.sales) AS revenue, COUNT(*) AS lines
FROM sales_fact f JOIN dim_customer c ON f.customer_key = c.customer_key
WHERE f.order_year = :year
GROUP BY c.segment, f.order_year
"""


def run_sql(spark, folder, text=SEGMENT_YEAR_SQL, params=None):
    return warehouse.run_sql(star_of(spark, folder), text, params or {"year": 2022})


def refresh_warehouse(spark, folder, dest=None):
    """The stored star after it has been refreshed twice, which must leave it as after one refresh."""
    dest = dest or scratch_path(spark, "warehouse")
    etl.refresh_warehouse(feed(spark, folder), store_register(spark, folder), dest)
    return etl.refresh_warehouse(feed(spark, folder), store_register(spark, folder), dest)


def report_tables(spark, folder, out_dir=None, names=None):
    out_dir = out_dir or scratch_path(spark, "report")
    return report.report_tables(star_of(spark, folder), out_dir, names,
                                options={"rfm_segments": {"as_of": FEED_AS_OF}, "churn_indicators": {"as_of": FEED_AS_OF}})


def analyse_stored_star(spark, folder):
    """Store the star, open it again without the feed, and summarise every KPI computed from it."""
    dest = scratch_path(spark, "warehouse")
    build_star(feed(spark, folder), store_register(spark, folder), dest=dest)
    return report.analyse_stored_star(
        warehouse.open_star(spark, dest), scratch_path(spark, "report"),
        options={"rfm_segments": {"as_of": FEED_AS_OF}, "churn_indicators": {"as_of": FEED_AS_OF}})


# ---- audits of the feed -----------------------------------------------------------

def delivery_audit(spark, folder):
    return audit.delivery_audit(feed(spark, folder), star_of(spark, folder))


def double_counted_lines(spark, folder):
    return audit.double_counted_lines(star_of(spark, folder))


def customer_history(spark, folder):
    return audit.customer_history(feed(spark, folder))


# ---- incremental merge ------------------------------------------------------------

MERGE_CUTOFF = "2022-01-01 00:00:00"


def incremental_star_merge(spark, folder, cutoff=MERGE_CUTOFF):
    lines, dest = feed(spark, folder), scratch_path(spark, "warehouse")
    t = F.lit(cutoff).cast("timestamp_ntz")
    build_star(lines.where(F.col("received_at") < t), store_register(spark, folder), dest=dest)
    return merge.merge_into_star(spark, dest, lines.where(F.col("received_at") >= t)).dim_customer


REPORT_CUTOFFS = ["2022-01-01 00:00:00", "2023-01-01 00:00:00"]


def refresh_kpis(spark, folder, cutoffs=REPORT_CUTOFFS):
    """The standard report's figures after each of several batches of the feed, kept current from the batches alone."""
    lines, dest, report_dir = feed(spark, folder), scratch_path(spark, "warehouse"), scratch_path(spark, "report")
    number = sum((F.when(F.col("received_at") >= F.lit(c).cast("timestamp_ntz"), 1).otherwise(0) for c in cutoffs), F.lit(1))
    figures = []
    for batch in range(1, len(cutoffs) + 2):
        arrived = lines.where(number == batch)
        if batch == 1:
            build_star(arrived, store_register(spark, folder), dest=dest)
        else:
            merge.merge_into_star(spark, dest, arrived)
        figures.append(report.profiles(refresh.refresh_report(spark, dest, report_dir)).select(F.lit(batch).alias("batch"), "*"))
    return reduce(DataFrame.unionByName, figures)
