"""Shared KPI measures and exact ratio rounding.

Money stays decimal end to end. A ratio is computed as an exact decimal quotient
(both sides cast to decimal(20,2), which gives 18 fractional digits) and only then
rounded half-up, so the result never suffers double rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(25,2)"
QTY_SUM = "decimal(20,2)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rev(c="sales") -> Column:
    """REV: summed sales, exact cents."""
    return F.sum(col(c)).cast(MONEY_SUM)


def profit(c="profit") -> Column:
    """PROFIT: summed profit, exact cents."""
    return F.sum(col(c)).cast(MONEY_SUM)


def qty(c="quantity") -> Column:
    """QTY: summed quantity."""
    return F.sum(col(c)).cast(QTY_SUM)


def lines() -> Column:
    """N: number of fact lines (a line, not an order)."""
    return F.count(F.lit(1))


def ratio(num, den, digits: int = 2, cast: str = "decimal(20,2)") -> Column:
    """num / den exactly, rounded half-up to `digits`, as double; NULL when den is 0 or NULL."""
    q = F.try_divide(col(num).cast(cast), col(den).cast(cast))
    return F.round(q, digits).cast("double")


def pct(num, den, digits: int = 2) -> Column:
    """100 x num / den, rounded half-up; NULL on a zero divisor."""
    return ratio(col(num) * 100, den, digits)


def round_units(c) -> Column:
    """QTY0: a quantity sum rounded half-up to a whole number."""
    return F.round(col(c), 0).cast("bigint")


def rounded_dec(num, den, digits: int = 2) -> Column:
    """num / den rounded half-up to `digits`, kept decimal for exact comparisons later."""
    q = F.try_divide(col(num).cast("decimal(20,2)"), col(den).cast("decimal(20,2)"))
    return F.round(q, digits)


def month_label(year, month) -> Column:
    """'yyyy-MM' from year and month numbers."""
    return F.format_string("%04d-%02d", col(year), col(month))
