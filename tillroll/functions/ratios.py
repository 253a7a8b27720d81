"""Exact rounded ratios.

Business figures such as percentages and averages must be rounded half away
from zero from the *exact* quotient.  Spark's decimal division keeps a fixed
number of places and a double cannot hold most cents exactly, so rounding
either of them twice can be off by one cent.  These helpers keep everything in
integers: for n / d rounded to s places they compute
``sign * ((2 * |n| * 10^s + |d|) div (2 * |d|)) / 10^s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import col_of

WIDE = "decimal(38,0)"


def _int_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    scale: int = 2,
    precision: int = 20,
) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both operands must hold whole numbers (integers, or decimals already scaled
    to integers).  The result is ``decimal(precision, scale)``; NULL when either
    side is NULL or the denominator is zero.
    """
    n = col_of(numerator).cast(WIDE)
    d = F.nullif(col_of(denominator).cast(WIDE), F.lit(0).cast(WIDE))
    unit = 10**scale
    magnitude = _int_div(
        F.abs(n) * F.lit(2 * unit) + F.abs(d), F.abs(d) * F.lit(2)
    ).cast(WIDE)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return (signed / F.lit(unit)).cast(f"decimal({precision},{scale})")


def decimal_units(c: Column | str, scale: int) -> Column:
    """A decimal with ``scale`` places as a whole number of its smallest unit."""
    return (col_of(c) * F.lit(10**scale)).cast(WIDE)


def percentage(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded exactly to ``scale`` places."""
    return rounded_ratio(col_of(part).cast(WIDE) * F.lit(100), whole, scale)


def micros_to_minutes(total_micros: Column | str, count: Column | str) -> Column:
    """Mean minutes as a double from an exact sum of microseconds and a count.

    One division at the end keeps the result independent of summation order.
    """
    return col_of(total_micros).cast("double") / (
        col_of(count).cast("double") * F.lit(60_000_000.0)
    )
