"""A seven-line star whose KPI values are worked out by hand."""

import datetime

import pytest

from retailstar.operators import customer, product
from retailstar.plans.star import build_star

from helpers import feed, stores

LINES = [
    (1, "O1", "2021-01-02", "C1", "P1", 100, 20),
    (2, "O1", "2021-01-02", "C1", "P2", 50, -5),
    (3, "O2", "2021-01-20", "C1", "P1", 200, 40),
    (4, "O2", "2021-01-20", "C1", "P2", 30, 5),
    (5, "O2", "2021-01-20", "C1", "P2", 20, 0),
    (6, "O3", "2021-03-01", "C2", "P3", 500, -50),
    (7, "O4", "2021-03-03", "C1", "P1", 100, 10),
]
AS_OF = datetime.date(2021, 4, 2)


@pytest.fixture(scope="module")
def star(spark):
    rows = [
        dict(row_id=r, order_id=o, order_date=d, customer_id=c, product_id=p, sales=s, profit=pr)
        for r, o, d, c, p, s, pr in LINES
    ]
    return build_star(feed(spark, rows), stores(spark))


def test_calendar_spans_all_days(star):
    assert star.dim_date.count() == 61


def test_profitability_labels(star):
    labels = {r.product_id: r.profitability_status for r in product.product_profitability(star).collect()}
    assert labels == {"P1": "Profitable", "P2": "Break Even", "P3": "Loss Maker"}


def test_affinity_counts_repeated_lines(star):
    rows = product.product_affinity(star).collect()
    assert len(rows) == 1
    assert rows[0].times_bought_together == 2 and float(rows[0].combined_revenue) == 600.0


def test_lifetime_value(star):
    rows = {r.customer_id: r for r in customer.customer_lifetime_value(star).collect()}
    assert rows["C1"].customer_tenure_days == 60 and rows["C1"].monthly_clv_estimate == 250.0
    assert rows["C1"].customer_tier == "Gold"
    assert rows["C2"].customer_tenure_days == 0 and rows["C2"].monthly_clv_estimate == 500.0
    assert rows["C2"].customer_tier == "Bronze"


def test_new_vs_repeat(star):
    rows = sorted((r.month, r.customer_type, r.customer_count) for r in customer.new_vs_repeat(star).collect())
    assert rows == [(1, "New", 1), (1, "Repeat", 1), (3, "New", 1), (3, "Repeat", 1)]


def test_rfm_codes_break_ties_by_id(star):
    codes = {r.customer_id: r.rfm_code for r in customer.rfm_segments(star, as_of=AS_OF).collect()}
    assert codes == {"C1": "221", "C2": "112"}


def test_cohort_counts_active_months(star):
    rows = [(r.cohort_month, r.month, r.months_since_acquisition) for r in customer.cohort_retention(star).collect()]
    assert ("2021-01", 1, 1) in rows and ("2021-01", 3, 2) in rows


def test_churn_threshold_is_strict(star):
    rows = customer.churn_indicators(star, as_of=AS_OF).collect()
    assert [(r.customer_id, r.days_since_last_purchase, r.churn_risk, r.priority_level) for r in rows] == [
        ("C2", 32, "Low Churn Risk", "Normal")
    ]
