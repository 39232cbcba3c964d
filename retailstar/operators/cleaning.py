"""Cleaning of raw order lines: numeric casts, date parsing, store assignment,
exact de-duplication, default filling and derived calendar fields.

Each step is a lazy projection except `dedupe_rows`, which shuffles the lines once
by their order and then compares those that met in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions.parsing import parse_midnight, to_double, to_int, to_long
from retailstar.schema import CLEAN_FIELDS, DOUBLE_FIELDS, INT_FIELDS, RAW_FIELDS, TEXT_DEFAULT_FIELDS


def raw_lines(feed: DataFrame) -> DataFrame:
    """The 21 business fields of a feed, as text; other columns (file, arrival) are dropped."""
    return feed.select(*[F.col(c).cast("string").alias(c) for c in RAW_FIELDS])


def cast_numeric(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Sales, quantity, discount and profit to double and postal code to int.

    Malformed text (thousands separators, 'n/a', percentages, words, NaN,
    infinities) becomes NULL. With keep_text the inputs are kept as `<name>_text`.
    """
    casts = {c: to_double(F.col(c)) for c in DOUBLE_FIELDS}
    casts.update({c: to_int(F.col(c)) for c in INT_FIELDS})
    if keep_text:
        lines = lines.withColumns({f"{c}_text": F.col(c) for c in casts})
    return lines.withColumns(casts)


def parse_dates(lines: DataFrame, columns=("order_date", "ship_date"), keep_text: bool = False, layouts=None) -> DataFrame:
    """Order and ship date text to midnight timestamps (no zone), NULL when no layout fits."""
    if keep_text:
        lines = lines.withColumns({f"{c}_text": F.col(c) for c in columns})
    return lines.withColumns({c: parse_midnight(F.col(c), layouts) for c in columns})


def store_of_row(row_id, store_count: int = 5):
    """'Store_' + (row id mod store_count) + 1 with a non-negative modulus; NULL for a non-integer id."""
    n = to_long(row_id)
    return F.when(n.isNotNull(), F.concat(F.lit("Store_"), (F.pmod(n, F.lit(store_count)) + 1).cast("string")))


def assign_store(lines: DataFrame, store_count: int = 5) -> DataFrame:
    """Add store_id from the row id."""
    return lines.withColumn("store_id", store_of_row(F.col("row_id"), store_count))


#: What the lines of an order have in common; more than its id, so that lines without one are dealt out too.
ORDER_FIELDS = ["order_id", "customer_id", "order_date"]


def dedupe_rows(lines: DataFrame, subset=None) -> DataFrame:
    """Drop lines equal to another in every business field (numbers by cast value, NULL equals NULL).

    Lines are dealt out before they are compared. Nearly all of them are distinct, so comparing them
    in the reading tasks first would hold, and spill, whole input splits and save next to no traffic.
    The lines of an order stay together: they share most of their text, so they take less room on the way and at rest.
    """
    fields = list(subset or RAW_FIELDS)
    return lines.repartition(*[c for c in ORDER_FIELDS if c in fields] or fields).dropDuplicates(fields)


def fill_defaults(lines: DataFrame) -> DataFrame:
    """NULL descriptive text becomes 'Unknown' and NULL numbers 0; ids, dates and places are untouched."""
    present = set(lines.columns)
    mapping = {c: "Unknown" for c in TEXT_DEFAULT_FIELDS if c in present}
    fills = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in mapping.items()}
    fills.update({c: F.coalesce(F.col(c), F.lit(0.0)) for c in DOUBLE_FIELDS if c in present})
    fills.update({c: F.coalesce(F.col(c), F.lit(0)) for c in INT_FIELDS if c in present})
    return lines.withColumns(fills)


def derive_fields(lines: DataFrame) -> DataFrame:
    """Order year, month, day, weekday (Sunday 1), weekend flag and revenue (= sales, no discount)."""
    d = F.col("order_date")
    dow = F.dayofweek(d)
    return lines.withColumns(
        {
            "order_year": F.year(d),
            "order_month": F.month(d),
            "order_day": F.dayofmonth(d),
            "day_of_week": dow,
            "is_weekend": F.coalesce(dow.isin(1, 7), F.lit(False)),
            "revenue": F.col("sales"),
        }
    )


def line_id() -> Column:
    """A digest of the 21 cast fields: equal for lines that de-duplication takes for the same, NULLs apart from values."""
    return F.unhex(F.sha2(F.to_json(F.struct(*RAW_FIELDS)), 256))


def clean_sales(feed: DataFrame, store_count: int = 5, keep_id: bool = False, keep_repeats: bool = False) -> DataFrame:
    """Raw feed to the 28 typed columns of a clean order line.

    Steps: cast numbers, parse dates, assign stores, drop exact repeats, fill
    defaults, derive calendar fields. Dedup compares the date text as delivered
    and the numbers by value, so it runs before the dates are replaced; every
    later step is a per-row projection, which makes the order equivalent.
    With keep_id the line's digest is kept as line_id, to tell later which lines were seen.
    With keep_repeats repeats stay, and nothing is shuffled: enough for results that repeats do not change.
    """
    typed = cast_numeric(raw_lines(feed))
    typed = typed if keep_repeats else dedupe_rows(typed)
    parsed = parse_dates(typed.withColumn("line_id", line_id()) if keep_id else typed)
    extra = ["line_id"] if keep_id else []
    return derive_fields(fill_defaults(assign_store(parsed, store_count))).select(*CLEAN_FIELDS, *extra)
