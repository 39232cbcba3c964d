"""Lasting changes of a store's usual daily sales."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators.features import daily_sales
from retailstar.schema import Star


def best_cuts(sales: np.ndarray, least: int) -> list[int]:
    """Where to cut a series into stretches of at least `least` days, so that the total cost is lowest.

    A stretch costs its squared distances to its mean plus 2 v ln(n), where v is half the mean squared
    difference between successive days. Costs are compared up to rounding; of equal ones the fewest
    stretches win. Returns the first day of every stretch. The work grows with the square of the
    number of days.
    """
    n = len(sales)
    if n < 2 * least:
        return [0]
    centred = sales - sales.mean()
    sums, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    fee = np.mean(np.diff(sales) ** 2) * math.log(n)
    rounding = 1e-11 * squares[-1]
    cost, stretches, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[0] = 0
    for end in range(least, n + 1):
        begin = np.arange(end - least + 1)
        total = cost[begin] + squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin) + fee
        good = np.flatnonzero(total <= total.min() + rounding)
        start[end] = good[stretches[good].argmin()]
        cost[end], stretches[end] = total[start[end]], stretches[start[end]] + 1
    cuts, end = [], n
    while end:
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def sales_level_shifts(star: Star, least_days: int = 30) -> DataFrame:
    """Per store, stretches of days with steady sales, and how much each one's daily mean differs from that before.

    A store's series runs from its first to its last day with sales; days between without any count
    as 0. One task handles a store's series, which has a number a day.
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("full_date")
        first = pd.Timestamp(series["full_date"].iloc[0])
        day = (pd.to_datetime(series["full_date"]) - first).dt.days.to_numpy()
        sales = np.zeros(day[-1] + 1)
        sales[day] = series["total_sales"]
        starts = best_cuts(sales, least_days)
        ends = [*starts[1:], len(sales)]
        means = [sales[a:b].mean() for a, b in zip(starts, ends)]
        date = [(first + pd.Timedelta(days=d)).date() for d in [*starts, *(b - 1 for b in ends)]]
        return pd.DataFrame({
            "store_id": series["store_id"].iloc[0], "stretch": range(1, len(starts) + 1), "first_day": date[: len(starts)],
            "last_day": date[len(starts) :], "mean_sales": means, "change": [None, *np.diff(means)]})

    return daily_sales(star, ("store_id",)).groupBy("store_id").applyInPandas(
        cut, "store_id string, stretch int, first_day date, last_day date, mean_sales double, change double")
