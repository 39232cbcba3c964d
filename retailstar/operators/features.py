"""Daily sales series and model features, per series.

A series is keyed by `by` (empty for one global series, or e.g. ("store_id",)).
Every window is partitioned by the series keys and ordered by day, so many
series spread over the cluster; one series holds one row per day with sales,
which is bounded by the calendar, not by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.schema import Star

LAGS = (1, 7)
WINDOWS = (7, 30)
CALENDAR = ["month", "day_of_week", "is_weekend"]


def feature_names(lags=LAGS, windows=WINDOWS) -> list:
    """Feature columns in assembly order: lags, rolling means, then calendar parts."""
    return [f"lag_{k}" for k in lags] + [f"rolling_{w}_mean" for w in windows] + CALENDAR


def daily_sales(star: Star, by=()) -> DataFrame:
    """One row per (series, day) with fact lines: full_date and total_sales (exact cents, then double)."""
    lines = star.fact
    if "store_id" in by:
        lines = lines.join(star.dim_store.select("store_key", "store_id"), "store_key")
    return lines.groupBy(*by, F.to_date("order_date").alias("full_date")).agg(
        F.sum("sales").cast("double").alias("total_sales")
    )


def daily_sales_filled(series: DataFrame) -> DataFrame:
    """The global series with a zero for days without sales, and lags and rolling means over calendar days."""
    days = series.agg(F.min("full_date").alias("a"), F.max("full_date").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("full_date"))
    filled = days.join(series, "full_date", "left").fillna(0.0, ["total_sales"])
    return rolling_features(lag_features(filled))


def _ordered(by):
    return Window.partitionBy(*by).orderBy("full_date")


def lag_features(series: DataFrame, lags=LAGS, by=(), target="total_sales") -> DataFrame:
    """lag_k: the target k rows earlier in the series (rows, not calendar days)."""
    w = _ordered(by)
    return series.withColumns({f"lag_{k}": F.lag(target, k).over(w) for k in lags})


def rolling_features(series: DataFrame, windows=WINDOWS, by=(), target="total_sales") -> DataFrame:
    """rolling_w_mean: mean of the w rows before this one; NULL until all w exist (never a partial mean)."""
    cols = {}
    for w in windows:
        frame = _ordered(by).rowsBetween(-w, -1)
        cols[f"rolling_{w}_mean"] = F.when(F.count(target).over(frame) == w, F.avg(target).over(frame))
    return series.withColumns(cols)


def calendar_features(series: DataFrame) -> DataFrame:
    """month, day_of_week (Monday 0 .. Sunday 6) and is_weekend (1 on Saturday and Sunday)."""
    d = F.col("full_date")
    return series.withColumns(
        {
            "month": F.month(d),
            "day_of_week": F.weekday(d),
            "is_weekend": F.weekday(d).isin(5, 6).cast("int"),
        }
    )


def feature_table(series: DataFrame, lags=LAGS, windows=WINDOWS, by=(), target="total_sales") -> DataFrame:
    """Lags, rolling means and calendar parts computed on the whole series, then incomplete rows dropped."""
    full = calendar_features(rolling_features(lag_features(series, lags, by, target), windows, by, target))
    names = feature_names(lags, windows)
    return full.dropna(subset=names).select(*by, "full_date", target, *names)


def assemble_features(table: DataFrame, names=None, by=(), target="total_sales") -> DataFrame:
    """features: the feature columns as one array<double> in assembly order; label: the target."""
    names = names or feature_names()
    missing = [c for c in names if c not in table.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")
    return table.select(
        *by, "full_date", F.array(*[F.col(c).cast("double") for c in names]).alias("features"),
        F.col(target).cast("double").alias("label"),
    )


def chronological_split(table: DataFrame, test_size: float = 0.2, by=()) -> DataFrame:
    """Adds split: the first floor(n x (1 - test_size)) rows of each series are 'train', the rest 'test'."""
    position = F.row_number().over(_ordered(by))
    n = F.count(F.lit(1)).over(Window.partitionBy(*by))
    cut = F.floor(n * F.lit(1.0 - test_size))
    return table.withColumn("split", F.when(position <= cut, "train").otherwise("test"))
