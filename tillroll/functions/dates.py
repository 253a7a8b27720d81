"""Date and time helpers: short-date parsing, week systems, weekday names, elapsed time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import col_of

# Two-digit years from this value up belong to the previous century (70-99 is 19yy).
CENTURY_PIVOT = 70

# Weekday names are padded on the right to the length of the longest, 'Wednesday'.
DAY_NAME_WIDTH = 9

MICROS_PER_MINUTE = 60_000_000


def parse_short_date(c: Column | str) -> Column:
    """Read ``d/M/yy`` text (one- or two-digit day and month) as a date.

    Years 00-69 are 20yy and 70-99 are 19yy.  Text that is no such date raises
    under ANSI mode, which fails the job instead of silently dropping a row.
    """
    parsed = F.to_date(col_of(c), "d/M/yy")
    return F.when(
        F.year(parsed) >= 2000 + CENTURY_PIVOT, F.add_months(parsed, -1200)
    ).otherwise(parsed)


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week number, 1-53 (1 January 2021 is week 53)."""
    return F.weekofyear(col_of(c))


def ordinal_week(c: Column | str) -> Column:
    """Seven-day block of the year counted from 1 January: (day of year - 1) div 7 + 1."""
    return (F.floor((F.dayofyear(col_of(c)) - 1) / 7) + 1).cast("int")


def ordinal_week_text(c: Column | str) -> Column:
    """Ordinal week as two-digit text, ``'01'`` to ``'53'``."""
    return F.lpad(ordinal_week(c).cast("string"), 2, "0")


def padded_day_name(c: Column | str) -> Column:
    """English weekday name padded with spaces to nine characters (``'Monday   '``)."""
    return F.rpad(F.date_format(col_of(c), "EEEE"), DAY_NAME_WIDTH, " ")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` as a long; negative when ``end`` is earlier."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
