"""Reports, model measures and constraint checks against results worked out by hand or with NumPy."""

import datetime

import numpy as np
import pytest

from retailstar.operators import features
from retailstar.plans import training

from helpers import sales_star

VALUES = [0.0, 1.0, 1.0, 2.0, 7.0, 30.0, None]


@pytest.fixture(scope="module")
def values(spark):
    return spark.createDataFrame([(v,) for v in VALUES], "v double").repartition(3)


def months(spark, amounts):
    rows = [(2020 + (i + 10) // 12, (i + 10) % 12 + 1, str(a)) for i, a in enumerate(amounts)]
    return spark.createDataFrame(rows, "year int, month int, r string").selectExpr("year", "month", "cast(r as decimal(25,2)) monthly_revenue")


def test_assemble_features(spark):
    names = features.feature_names()
    table = spark.createDataFrame([(datetime.date(2021, 1, 1), 9.5, *range(1, 8))], f"full_date date, total_sales double, {', '.join(f'{n} int' for n in names)}")
    row = features.assemble_features(table.select("total_sales", *reversed(names), "full_date")).first()
    assert row.features == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0] and row.label == 9.5
    with pytest.raises(ValueError, match="lag_7"):
        features.assemble_features(table.drop("lag_7"))


def test_training_on_a_steady_rise(spark, tmp_path):
    """Every day sells one more than the last: a straight line predicts that exactly, a forest cannot go beyond what it saw."""
    start = datetime.date(2021, 1, 1)
    star = sales_star(spark, [("C", "O", start + datetime.timedelta(days=i), i + 1) for i in range(80)])
    result = training.train_forecaster(star, str(tmp_path / "model"), str(tmp_path / "metrics"), trees=5)
    linear, forest = sorted(result.metrics.collect(), key=lambda r: r.model_name)
    assert (linear.selected, forest.selected, linear.train_samples, linear.test_samples) == (True, False, 40, 10)
    assert linear.rmse < 1e-6 and forest.mae >= 5.0  # the test days lie 1 to 10 above the last training day
    assert spark.read.parquet(str(tmp_path / "metrics")).count() == 2

    importance = {(r.model_name, r.feature): r.importance for r in training.feature_importance(result).collect()}
    assert len(importance) == 14
    assert sum(v for (m, _), v in importance.items() if m == "RandomForestRegressor") == pytest.approx(1.0)
    slopes = [importance["LinearRegression", f] for f in ("lag_1", "lag_7", "rolling_7_mean", "rolling_30_mean")]
    assert sum(slopes) == pytest.approx(1.0, abs=0.05)  # all four rise by one a day

    days = training.forecast_with_saved_model(str(tmp_path / "model"), result.data, 1, str(tmp_path / "errors")).collect()
    errors = spark.read.parquet(str(tmp_path / "errors")).first()
    assert (errors.model_name, errors.samples) == ("LinearRegression", 50) and errors.rmse < 1e-6 and errors.r2 == pytest.approx(1.0)
    assert [(d.full_date, d.model_name) for d in days] == [(start + datetime.timedelta(days=80), "LinearRegression")]
