"""Product bundles against all subsets, level shifts against all cuts. Orders and sales are made up for the tests."""

import datetime
import itertools
import math
import random
import time
from collections import defaultdict

import numpy as np
import pytest
from retailstar.operators.shifts import best_cuts, sales_level_shifts
from retailstar.plans.star import build_star

from helpers import feed, stores


def all_bundles(lines, least):
    orders = defaultdict(lambda: defaultdict(int))
    for order, product, sales in lines:
        orders[order][product] += sales
    out = {}
    candidates = {s for o in orders.values() for k in range(3, len(o) + 1) for s in itertools.combinations(sorted(o), k)}
    for s in candidates:
        holding = [o for o in orders.values() if set(s) <= set(o)]
        if len(holding) >= least and set.intersection(*map(set, holding)) == set(s):
            out[s] = (len(holding), float(sum(o[p] for o in holding for p in s)))
    return out


def cut_cost(sales, starts):
    fee = 2 * np.mean(np.diff(sales) ** 2) / 2 * math.log(len(sales))
    return sum(((sales[a:b] - sales[a:b].mean()) ** 2).sum() + fee for a, b in zip(starts, [*starts[1:], len(sales)]))


@pytest.mark.parametrize("seed", range(12))
def test_cuts_equal_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    n, least = int(rng.integers(2, 15)), 3
    sales = np.round(rng.normal(0, 1, n) + rng.choice([0, 6], n // 4 + 1).repeat(4)[:n], 2)
    options = [[0, *c] for k in range(n) for c in itertools.combinations(range(1, n), k)]
    allowed = [c for c in options if len(c) == 1 or min(np.diff([*c, n])) >= least]
    best = min(cut_cost(sales, c) for c in allowed)
    found = best_cuts(sales, least)
    assert found in allowed and cut_cost(sales, found) == pytest.approx(best)


def test_steady_sales_are_one_stretch():
    assert best_cuts(np.full(200, 7.1), 30) == [0]
    assert best_cuts(np.arange(59.0), 30) == [0]


def test_stores_do_not_affect_each_other(spark):
    start, rows = datetime.date(2021, 1, 1), []
    for i in range(100):
        day = (start + datetime.timedelta(days=i)).isoformat()
        rows.append(dict(row_id=5 * i, order_id=f"O{i}", order_date=day, customer_id="C", product_id="P", sales=(10 if i < 40 else 50) + i % 2))
        if i % 3 == 0 and i < 20:
            rows.append(dict(row_id=5 * i + 1, order_id=f"O{i}", order_date=day, customer_id="C", product_id="P", sales=3))
    found = sorted(map(tuple, sales_level_shifts(build_star(feed(spark, rows), stores(spark))).collect()))
    day = [start + datetime.timedelta(days=i) for i in range(100)]
    assert found == [("Store_1", 1, day[0], day[39], 10.5, None), ("Store_1", 2, day[40], day[99], 50.5, 40.0),
                     ("Store_2", 1, day[0], day[18], pytest.approx(21 / 19), None)]
