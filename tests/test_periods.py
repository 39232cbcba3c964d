"""The period comparison against plain counting. Orders are made up for the test."""

import itertools
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from retailstar.operators.periods import compare_periods
from retailstar.plans.star import build_star

from helpers import feed, stores


def test_every_level_of_detail_is_counted(spark):
    rng = random.Random(3)
    categories, segments = {f"P{i}": f"Cat {i % 3}" for i in range(5)}, {f"C{i}": f"Seg {i % 2}" for i in range(6)}
    rows = []
    for i in range(90):
        product, customer = rng.choice(list(categories)), rng.choice(list(segments))
        rows.append(dict(row_id=i, order_id=f"O{rng.randrange(30)}", order_date=f"{rng.choice([2021, 2022, 2023])}-0{rng.randint(1, 9)}-11",
                         customer_id=customer, segment=segments[customer], product_id=product, category=categories[product],
                         region=rng.choice(["North", None]), ship_mode=rng.choice(["Ground", "Two Day"]), sales=rng.randint(1, 99)))
    cells = defaultdict(lambda: [[0, set(), set()], [0, set(), set()]])
    for r in rows:
        at = {"2023": 0, "2022": 1}.get(r["order_date"][:4])
        if at is None:
            continue
        values = (r["category"], r["segment"], r["region"] or "Unknown", r["ship_mode"])
        for kept in itertools.product([True, False], repeat=4):
            cell = cells[tuple(v if k else None for v, k in zip(values, kept))][at]
            cell[0] += r["sales"]
            cell[1].add(r["order_id"])
            cell[2].add(r["customer_id"])
    expected = {}
    for key, ((revenue, orders, customers), (old, old_orders, old_customers)) in cells.items():
        change = float((Decimal(100 * (revenue - old)) / old).quantize(Decimal("0.01"), ROUND_HALF_UP)) if old else None
        expected[key] = (revenue, old, len(orders), len(old_orders), len(customers), len(old_customers), change)
    star = build_star(feed(spark, rows), stores(spark))
    found = compare_periods(star, ("2023-01-01", "2023-12-31"), ("2022-01-01", "2022-12-31")).collect()
    assert {tuple(r)[:4]: (*map(int, tuple(r)[4:6]), *tuple(r)[6:]) for r in found} == expected and len(found) == len(expected)
    assert compare_periods(star, ("1999-01-01", "1999-12-31"), ("1998-01-01", "1998-12-31")).count() == 0
