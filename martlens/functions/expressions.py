"""Column helpers: calendar differences, lateness, exact rounding and safe ratios.

All helpers return Spark Columns made of built-in expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_of",
    "month_diff",
    "quarter_diff",
    "year_diff",
    "month_start",
    "quarter_start",
    "days_late",
    "fractional_days",
    "fractional_days_late",
    "int_div",
    "pct_half_up",
    "safe_div",
    "share_pct",
    "DELIVERED",
]

# The one order status the delivery, revenue and review analyses keep.
DELIVERED = "delivered"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_diff(start: Column | str, end: Column | str) -> Column:
    """Calendar year boundaries crossed from ``start`` to ``end``."""
    return F.year(col_of(end)) - F.year(col_of(start))


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Calendar month boundaries crossed: 31 Dec to 1 Jan is 1; days and times are ignored."""
    s, e = col_of(start), col_of(end)
    return 12 * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)


def quarter_diff(start: Column | str, end: Column | str) -> Column:
    """Calendar quarter boundaries crossed."""
    s, e = col_of(start), col_of(end)
    return 4 * (F.year(e) - F.year(s)) + F.quarter(e) - F.quarter(s)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month, as a DATE (works for dates and zone-less timestamps)."""
    return F.trunc(F.to_date(col_of(ts)), "MM")


def quarter_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(col_of(ts)), "quarter")


def days_late(diff_hours: str) -> Column:
    """Whole days late from the stored hours difference column (negative means late).

    Negates, then divides by 24 truncating toward zero, so 23 hours late is 0 days.
    """
    return F.expr(f"(-(`{diff_hours}`)) div 24").cast("int")


def fractional_days_late(diff_hours: Column | str) -> Column:
    return -col_of(diff_hours).cast("double") / 24.0


def fractional_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed days from ``start`` to ``end`` with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)).cast("double") / 86_400_000_000.0


def int_div(num: Column, den: Column) -> Column:
    """Integer quotient truncated toward zero, computed exactly in decimal(38,0)."""
    a = num.cast("decimal(38,0)")
    b = den.cast("decimal(38,0)")
    return F.when(b != 0, ((a - a % b) / b).cast("decimal(38,0)"))


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def share_pct(num: Column, den: Column) -> Column:
    """Unrounded 100 * num / den as double (decimal sums are cast to double first)."""
    return F.try_divide(num.cast("double") * 100.0, den.cast("double"))


def pct_half_up(num: Column, den: Column, scale: int = 0, places: int = 2) -> Column:
    """100 * num / den rounded half up to ``places`` decimals, computed exactly.

    ``num`` and ``den`` are non-negative and share the decimal ``scale`` (0 for counts,
    2 for money).  Both become integers and the rounding is an integer division, so no
    intermediate rounding can push a value across a half boundary.  NULL when den is 0.
    """
    unit = 10**places
    n = (num * F.lit(10**scale)).cast("decimal(38,0)")
    d = (den * F.lit(10**scale)).cast("decimal(38,0)")
    q = int_div(n * F.lit(200 * unit) + d, d * F.lit(2))
    return q.cast("double") / unit
