"""Small feeds built inside tests. All names, ids and amounts are made up for the tests."""

from __future__ import annotations

from retailstar.schema import RAW_FIELDS

DEFAULTS = {
    "ship_date": None, "ship_mode": "Ground", "customer_name": "Name", "segment": "Household",
    "country": "Land", "city": "Town", "state": "State", "postal_code": "10001", "region": "North",
    "category": "Cat", "sub_category": "Sub", "quantity": "1", "discount": "0",
}


def feed(spark, rows):
    """A feed DataFrame of 21 text columns from dicts; missing fields take DEFAULTS (or NULL)."""
    data = []
    for r in rows:
        full = {**DEFAULTS, **r}
        full.setdefault("product_name", f"Name of {full.get('product_id')}")
        data.append(tuple(None if full.get(c) is None else str(full.get(c)) for c in RAW_FIELDS))
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in RAW_FIELDS))


def stores(spark, n=5, region="North"):
    import datetime

    rows = [(f"Store_{i}", f"Shop {i}", region, datetime.date(2018, 1, 1)) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "store_id string, store_name string, region string, opened_on date")


def sales_star(spark, rows):
    """A star of nothing but (customer_id, order_id, order_date, sales) fact lines and their customers."""
    from retailstar.schema import Star

    ids = {c: i + 1 for i, c in enumerate(sorted({r[0] for r in rows}))}
    fact = spark.createDataFrame([(ids[c], o, str(d), str(s)) for c, o, d, s in rows], "customer_key bigint, order_id string, d string, s string")
    fact = fact.selectExpr("customer_key", "order_id", "cast(d as timestamp_ntz) order_date", "cast(s as decimal(15,2)) sales")
    customers = spark.createDataFrame([(i, c, c, "Household") for c, i in ids.items()], "customer_key bigint, customer_id string, customer_name string, segment string")
    return Star(None, customers, None, None, None, fact, None, None)
