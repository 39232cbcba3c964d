"""Five stores in one region with equal customer counts; labels worked out by hand."""

import pytest

from retailstar.operators import store
from retailstar.plans.star import build_star

from helpers import feed, stores

REVENUE = [40, 60, 100, 100, 200]
PROFIT = [2, 18, 8, 15, 84]


@pytest.fixture(scope="module")
def star(spark):
    rows = [
        dict(row_id=i, order_id=f"O{i}", order_date="2021-05-05", customer_id=f"C{i}", product_id="P1",
             sales=REVENUE[i], profit=PROFIT[i])
        for i in range(5)  # row id i is served by Store_(i + 1)
    ]
    return build_star(feed(spark, rows), stores(spark))


def test_revenue_ranks(star):
    ranks = {r.store_id: r.revenue_rank for r in store.store_ranking(star).collect()}
    assert ranks == {"Store_1": 5, "Store_2": 4, "Store_3": 2, "Store_4": 2, "Store_5": 1}


def test_underperforming_flags(star):
    flags = {r.store_id: r.performance_flag for r in store.underperforming_stores(star).collect()}
    assert flags == {"Store_1": "Critical", "Store_2": "Underperforming", "Store_3": "Low Margin", "Store_4": "Normal"}


def test_margin_status_and_category(star):
    rows = {r.store_id: (r.margin_status, r.margin_category) for r in store.store_margins(star).collect()}
    assert rows == {
        "Store_1": ("Below Region", "Low Margin"),
        "Store_2": ("Above Region", "Healthy Margin"),
        "Store_3": ("Below Region", "Low Margin"),
        "Store_4": ("Below Region", "Moderate Margin"),
        "Store_5": ("Above Region", "Healthy Margin"),
    }
