"""Churn prediction. All customers and purchases are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from retailstar.operators import churn

from helpers import sales_star

AS_OF = dt.date(2022, 7, 1)


def purchases(seed=3, customers=400):
    """Half of the customers buy about every 20 days, the others about once a year."""
    rng = random.Random(seed)
    rows = []
    for c in range(customers):
        day = dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(300))
        while day < dt.date(2022, 12, 31):
            rows += [(f"C{c:03}", f"O{c}-{day}", day, 5)] * rng.randrange(1, 3)
            day += dt.timedelta(days=1 + int(rng.expovariate(1 / (20 if c % 2 else 365))))
    return rows


def by_customer(frame):
    return {r.customer_id: r for r in frame.collect()}


def test_rare_buyers_lapse(spark, tmp_path):
    rows = purchases()
    found = by_customer(churn.predict_churn(sales_star(spark, rows), AS_OF, str(tmp_path / "m"), str(tmp_path / "e")))
    known = {}
    for customer, order, day, _ in rows:
        if day < AS_OF:
            known.setdefault(customer, {})[order] = day
    after = {c for c, _, day, _ in rows if AS_OF <= day <= AS_OF + dt.timedelta(days=89)}
    assert {c: (r.total_orders, r.last_purchase_date, r.lapsed) for c, r in found.items()} == {
        c: (len(orders), max(orders.values()), c not in after) for c, orders in known.items()}
    often, seldom = ([r.churn_probability for c, r in found.items() if int(c[1:]) % 2 == odd] for odd in (1, 0))
    assert sum(often) / len(often) < 0.2 < 0.6 < sum(seldom) / len(seldom)
    errors = spark.read.parquet(str(tmp_path / "e")).first()
    assert 0 < errors.squared_error < 0.6 * errors.share_error

    later = churn.buying_states(sales_star(spark, rows), [dt.date(2022, 10, 1)])
    scored = churn.churn_errors(churn.ChurnModel.load(str(tmp_path / "m")).predict(later)).first()
    assert scored.customers >= len(found) and scored.squared_error < 0.6 * scored.share_error


def test_later_purchases_change_only_what_happened(spark):
    rows = purchases()
    cut = [r for r in rows if r[2] < AS_OF]
    before, after = (by_customer(churn.predict_churn(sales_star(spark, part), AS_OF)) for part in (rows, random.Random(1).sample(cut, len(cut))))
    assert {c: r.churn_probability for c, r in before.items()} == {c: r.churn_probability for c, r in after.items()}
    assert all(r.lapsed for r in after.values()) and not all(r.lapsed for r in before.values())


def test_without_a_past_the_chance_is_even(spark):
    only = churn.predict_churn(sales_star(spark, [("C", "O", "2022-06-30", 1), ("D", "P", "2022-07-01", 1)]), AS_OF).collect()
    assert [(r.customer_id, r.total_orders, r.lapsed) for r in only] == [("C", 1, True)]
    assert only[0].churn_probability == pytest.approx(0.5, abs=1e-6)
    nobody = sales_star(spark, [("C", "O", "2022-06-30", 1)])
    nobody.fact = nobody.fact.where(F.lit(False))
    assert churn.predict_churn(nobody, AS_OF).count() == 0


def test_earlier_dates_leave_room_for_the_horizon():
    for as_of in (dt.date(2023, 3, 1), dt.date(2024, 5, 31), dt.date(2023, 1, 15)):
        dates = churn.quarters_before(as_of, 8)
        assert len(dates) == 9 and all((a - b).days >= churn.HORIZON - 1 for a, b in zip(dates, dates[1:]))
