"""Forecast training job: daily series, features, time split, two models, comparison, saving."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators import features as fe
from retailstar.operators import models as mo
from retailstar.operators.forecasting import forecast_frozen, forecast_steps
from retailstar.schema import Star
from retailstar.session import materialize

log = logging.getLogger(__name__)


class ForecastData:
    """Feature table, assembled rows and the chronological split of one or many series, stored once."""

    def __init__(self, star: Star, by=(), test_size: float = 0.2, lags=fe.LAGS, windows=fe.WINDOWS):
        self.by = list(by)
        self.names = fe.feature_names(lags, windows)
        self.series = fe.daily_sales(star, by)
        table = fe.feature_table(self.series, lags, windows, by)
        split = fe.chronological_split(table, test_size, by)
        self.rows = materialize(
            split.withColumn("label", F.col("total_sales")).withColumn(
                "features", F.array(*[F.col(c).cast("double") for c in self.names])
            )
        )
        self.table = self.rows.select(*by, "full_date", "total_sales", *self.names)

    def part(self, which: str) -> DataFrame:
        return self.rows.where(F.col("split") == which)


class TrainingResult:
    def __init__(self, metrics: DataFrame, linear: mo.LinearForecaster, forest, data: ForecastData):
        self.metrics = metrics
        self.linear = linear
        self.forest = forest
        self.data = data


def train_forecaster(star: Star, model_dir: str | None = None, metrics_dir: str | None = None,
                     trees: int = 100, seed: int = 42, max_depth: int = 10, test_size: float = 0.2) -> TrainingResult:
    """Fit the linear and forest models on the training rows, compare test RMSE, keep and save the better one.

    The linear model wins ties; the winner is not refitted. A series too short to
    yield feature rows is reported with NULL metrics instead of failing.
    """
    data = ForecastData(star, (), test_size)
    counts = data.rows.groupBy().agg(
        F.count_if(F.col("split") == "train").alias("train_samples"),
        F.count_if(F.col("split") == "test").alias("test_samples"),
    ).collect()[0]  # two numbers
    train_n, test_n = counts["train_samples"], counts["test_samples"]
    train, test = data.part("train"), data.part("test")
    linear = mo.LinearForecaster.fit(train, data.names)
    spark = star.fact.sparkSession
    if train_n == 0:
        log.warning("series has no feature rows to train on; models not fitted")
        forest = None
        empty = spark.createDataFrame([], "model_name string, mae double, rmse double, r2 double, samples long")
        lin_m = empty.unionByName(spark.createDataFrame([("LinearRegression", None, None, None, 0)], empty.schema))
        for_m = spark.createDataFrame([("RandomForestRegressor", None, None, None, 0)], empty.schema)
    else:
        forest = mo.fit_forest(train, trees, seed, max_depth)
        lin_m = mo.regression_metrics(linear.predict(test), "LinearRegression")
        for_m = mo.regression_metrics(mo.forest_predict(forest, test), "RandomForestRegressor")
    both = lin_m.unionByName(for_m)
    rmse = {r["model_name"]: r["rmse"] for r in both.select("model_name", "rmse").collect()}  # two rows
    lr, rf = rmse.get("LinearRegression"), rmse.get("RandomForestRegressor")
    winner = None
    if lr is not None and (rf is None or lr <= rf):
        winner = "LinearRegression"
    elif rf is not None:
        winner = "RandomForestRegressor"
    metrics = both.select(
        "model_name", "mae", "rmse", "r2", (F.col("model_name") == F.lit(winner)).alias("selected") if winner else F.lit(False).alias("selected"),
        F.lit(train_n).cast("bigint").alias("train_samples"), F.lit(test_n).cast("bigint").alias("test_samples"),
    )
    if model_dir and winner:
        selected = linear if winner == mo.LinearForecaster.model_name else mo.ForestForecaster(forest, data.names)
        mo.save_model(selected, spark, model_dir)
    if metrics_dir:
        metrics.coalesce(1).write.mode("overwrite").parquet(metrics_dir)
    return TrainingResult(metrics, linear, forest, data)


def forecast_with_saved_model(model_dir: str, data: ForecastData, horizon: int = 7, metrics_dir: str | None = None) -> DataFrame:
    """Load the selected model, write its errors over all feature rows, and forecast the next days with it."""
    model = mo.load_model(data.rows.sparkSession, model_dir)
    if metrics_dir:
        scored = model.predict(data.rows.drop("features"))
        mo.regression_metrics(scored, model.model_name).coalesce(1).write.mode("overwrite").parquet(metrics_dir)
    days = forecast_frozen(model, data.table, horizon) if isinstance(model, mo.LinearForecaster) else forecast_steps(
        model, data.table, horizon)
    return days.select("full_date", F.lit(model.model_name).alias("model_name"), "predicted_sales")


def feature_importance(result: TrainingResult) -> DataFrame:
    """Signed linear coefficients and forest importances per feature."""
    spark = result.data.rows.sparkSession
    lin = result.linear.coefficients.where(F.col("term") != "intercept").select(
        F.lit("LinearRegression").alias("model_name"), F.col("term").alias("feature"), F.col("coefficient").alias("importance")
    )
    if result.forest is None:
        return lin
    imp = result.forest.featureImportances.toArray().tolist()  # one value per feature
    forest = spark.createDataFrame(
        [("RandomForestRegressor", n, float(v)) for n, v in zip(result.data.names, imp)],
        "model_name string, feature string, importance double",
    )
    return lin.unionByName(forest)
