"""File audit, double counting, customer versions and other feed-level reports on small made-up feeds."""

import datetime
from decimal import Decimal

import pytest

from retailstar.operators import audit, features, product, store
from retailstar.plans.star import build_star

from helpers import feed, stores

T = datetime.datetime


def line(row_id, file, day, **fields):
    base = dict(row_id=row_id, order_id=f"O{row_id}", order_date="2021-05-05", customer_id="C1", product_id="P1", sales=10, profit=1)
    return base | fields, file, T(2021, 6, day)


ARRIVALS = [
    line(1, "b", 1), line(1, "a", 1), line(1, "c", 2),  # one line in three files: "a" and "b" at once
    line(2, "b", 1, customer_name="Ann", segment=None), line(2, "b", 1, order_date="5/5/2021", customer_name="Ann", segment=None),
    line(3, "c", 3, order_id=None, customer_name="Bo", segment="Trade"),
    line(4, "c", 4, product_id="P2", order_id="O1", customer_name=None, segment="Trade", region=None),
    line(5, "d", 5, product_id="P2", order_id="O2", order_date="2021-05-08", customer_name="Ann", segment="Trade", region=None),
    line(5, "d", 5, product_id="P2", order_id="O2", order_date="2021-05-08", customer_name="Ann", segment="Trade", region=None),
]


@pytest.fixture(scope="module")
def arrivals(spark):
    raw = feed(spark, [fields for fields, _, _ in ARRIVALS])
    rows = [tuple(r) + (file, at) for r, (_, file, at) in zip(raw.collect(), ARRIVALS)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in raw.columns) + ", source_file string, received_at timestamp_ntz")


@pytest.fixture(scope="module")
def star(spark, arrivals):
    return build_star(arrivals, stores(spark))


def test_every_delivered_line_is_accounted_for(star, arrivals):
    found = {r.source_file: tuple(r)[1:] for r in audit.delivery_audit(arrivals, star).collect()}
    assert found == {
        "a": (1, 0, 0, 1, Decimal("10.00")), "b": (3, 1, 0, 2, Decimal("20.00")),
        "c": (3, 1, 1, 1, Decimal("10.00")), "d": (2, 1, 0, 1, Decimal("10.00"))}


def test_respelled_line_is_counted_twice(star):
    assert [(r.row_id, r.copies, r.excess_sales) for r in audit.double_counted_lines(star).collect()] == [("2", 2, Decimal("10.00"))]


def test_customer_versions(arrivals):
    found = audit.customer_history(arrivals).orderBy("version").collect()
    assert [tuple(r)[1:] for r in found] == [
        (1, "Ann", "Household", T(2021, 6, 1), T(2021, 6, 2)), (2, "Name", "Household", T(2021, 6, 2), T(2021, 6, 3)),
        (3, "Bo", "Trade", T(2021, 6, 3), T(2021, 6, 5)), (4, "Ann", "Trade", T(2021, 6, 5), None)]


def test_pairs_by_product(star):
    rows = [tuple(r) for r in product.product_affinity_by_key(star).collect()]
    assert rows == [("P1", "P2", "Name of P1", "Name of P2", "Cat", "Cat", 2, Decimal("60.00"))]


def test_regions_of_shipping_places(star):
    rows = {r.region: (r.transaction_count, float(r.total_revenue), r.revenue_rank) for r in store.region_performance_by_location(star).collect()}
    assert rows == {"North": (3, 30.0, 1), "Unknown": (2, 20.0, 2)}


def test_days_without_sales_count_as_zero(star):
    rows = [tuple(r) for r in features.daily_sales_filled(features.daily_sales(star)).orderBy("full_date").collect()]
    day = datetime.date
    assert rows == [(day(2021, 5, 5), 40.0, None, None, None, None), (day(2021, 5, 6), 0.0, 40.0, None, None, None),
                    (day(2021, 5, 7), 0.0, 0.0, None, None, None), (day(2021, 5, 8), 10.0, 0.0, None, None, None)]
