"""Strict text-to-value parsing as column expressions.

All parsers run inside Spark's generated code (regex plus arithmetic); no Python
UDF is involved, so they stay vectorised at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or scientific number with optional sign, surrounded by optional white space.
_NUMBER = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
# An integer: optional white space, optional sign, digits only.
_INTEGER = r"^\s*([+-]?[0-9]+)\s*$"

# Date layouts tried in this order; the first that matches the whole text and
# names a real calendar day wins. Each entry: (layout, regex, group order).
DATE_LAYOUTS = [
    ("MM-dd-yyyy", r"^([0-9]{2})-([0-9]{2})-([0-9]{4})\z", "mdy"),
    ("M-d-yyyy", r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z", "mdy"),
    ("M/d/yyyy", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "mdy"),
    ("MM/dd/yyyy", r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "mdy"),
    ("yyyy-MM-dd", r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "ymd"),
    ("dd-MM-yyyy", r"^([0-9]{2})-([0-9]{2})-([0-9]{4})\z", "dmy"),
    ("d/M/yyyy", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "dmy"),
]


def to_double(text: Column) -> Column:
    """Text to double; NULL unless the trimmed text is a finite decimal or scientific number."""
    # Spark's cast trims surrounding white space itself, so the matched text casts directly.
    value = text.try_cast("double")
    # Adding zero turns -0 into 0, which grouping would otherwise tell apart in a stream.
    return F.when(text.rlike(_NUMBER) & (F.abs(value) != F.lit(float("inf"))), value + F.lit(0.0))


def to_int(text: Column) -> Column:
    """Text to int; NULL unless it is an optionally signed run of digits within int range."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def to_long(text: Column) -> Column:
    """Text to bigint; NULL unless it is an optionally signed run of digits within range."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def _layout_date(text: Column, regex: str, order: str) -> Column:
    parts = {k: F.regexp_extract(text, regex, i + 1).try_cast("int") for i, k in enumerate(order)}
    y, m, d = parts["y"], parts["m"], parts["d"]
    valid = (
        text.rlike(regex)
        & (y >= 1)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= _days_in_month(y, m))
    )
    return F.when(valid, F.make_date(y, m, d))


def _default_layouts(text: Column) -> Column:
    """The seven default layouts, evaluated with at most three shape tests and two casts.

    Dash text d1-d2-yyyy is month-first (MM-dd-yyyy, M-d-yyyy) and day-first
    only when both parts have two digits (dd-MM-yyyy); slash text d1/d2/yyyy is
    month-first (M/d/yyyy, MM/dd/yyyy), else day-first (d/M/yyyy); yyyy-MM-dd is
    read as written. The first reading that names a real day wins.
    """

    def day(mark: str, month: int, day_of_month: int) -> Column:
        # Put in the order that the cast reads; it gives NULL for a day that does not exist.
        parts = [F.split_part(text, F.lit(mark), F.lit(i)) for i in (3, month, day_of_month)]
        return F.concat_ws("-", *parts).try_cast("date")

    # There is no year 0.
    year = "(?!0000)[0-9]{4}"
    return (
        F.when(text.rlike(rf"^[0-9]{{1,2}}-[0-9]{{1,2}}-{year}\z"), F.coalesce(day("-", 1, 2), F.when(F.length(text) == 10, day("-", 2, 1))))
        .when(text.rlike(rf"^[0-9]{{1,2}}/[0-9]{{1,2}}/{year}\z"), F.coalesce(day("/", 1, 2), day("/", 2, 1)))
        .when(text.rlike(rf"^{year}-[0-9]{{2}}-[0-9]{{2}}\z"), text.try_cast("date"))
    )


def parse_date(text: Column, layouts=None) -> Column:
    """Calendar day from text in the first matching layout, else NULL."""
    if layouts is None:
        return _default_layouts(text)
    return F.coalesce(*[_layout_date(text, regex, order) for _, regex, order in layouts])


def parse_midnight(text: Column, layouts=None) -> Column:
    """parse_date as a midnight timestamp without time zone."""
    return parse_date(text, layouts).cast("timestamp_ntz")
