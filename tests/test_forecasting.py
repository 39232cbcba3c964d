import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailstar.operators import features as fe
from retailstar.plans import jobs

START = datetime.date(2021, 1, 1)


@pytest.fixture(scope="module")
def ramp(spark):
    rows = [(START + datetime.timedelta(days=i), float(i + 1)) for i in range(40)]
    return spark.createDataFrame(rows, "full_date date, total_sales double")


def test_feature_table_of_ramp(ramp):
    table = fe.feature_table(ramp).orderBy("full_date").collect()
    assert len(table) == 10
    first = table[0]
    assert first.full_date == datetime.date(2021, 1, 31)
    assert (first.lag_1, first.lag_7, first.rolling_7_mean, first.rolling_30_mean) == (30.0, 24.0, 27.0, 15.5)
    assert (first.day_of_week, first.is_weekend) == (6, 1)
    split = fe.chronological_split(fe.feature_table(ramp)).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in split} == {"train": 8, "test": 2}


def test_short_series_has_no_features(spark):
    rows = [(START + datetime.timedelta(days=i), 1.0) for i in range(30)]
    assert fe.feature_table(spark.createDataFrame(rows, "full_date date, total_sales double")).count() == 0


def test_least_squares_matches_numpy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    data = jobs._forecast_data(spark, folder)
    train = data.part("train").orderBy("full_date").collect()
    x = np.array([[row[c] for c in data.names] for row in train], dtype=float)
    y = np.array([row.total_sales for row in train])
    design = np.hstack([x, np.ones((len(x), 1))])
    expected, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = {r.term: r.coefficient for r in jobs.fit_linear(spark, folder).collect()}
    for name, value in zip(data.names + ["intercept"], expected):
        assert got[name] == pytest.approx(value, rel=1e-6, abs=1e-6 * max(1.0, abs(value)))


def test_per_store_features_stay_within_store(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    table = jobs.store_daily_features(spark, folder)
    one = table.select("store_id").first().store_id
    series = fe.daily_sales(jobs.star_of(spark, folder), ("store_id",)).where(F.col("store_id") == one).drop("store_id")
    alone = fe.feature_table(series).orderBy("full_date").collect()
    joint = table.where(F.col("store_id") == one).drop("store_id").orderBy("full_date").collect()
    assert [tuple(r) for r in alone] == [tuple(r) for r in joint]
