"""Column helpers for the dirty text that order and sales feeds carry.

Missing values arrive in three spellings: SQL NULL, the empty string and the
literal text ``'null'``.  Numbers arrive as text with units attached.  Every
helper here is a native Column expression, so it stays inside whole-stage
code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The literal text some feeds write instead of a missing value.
NULL_TEXT = "null"

# Separator between ids in a multi-valued text field such as ``'1, 4'``.
LIST_SEPARATOR = ", "

# Suffixes a runner app may append to a duration, tried in this order.
DURATION_SUFFIXES = ("minutes", "mins", "minute")

# Layout of timestamps written as text by the runner app.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: Column | str) -> Column:
    """True when the text is NULL or exactly ``'null'``."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(NULL_TEXT))


def is_present_list(c: Column | str) -> Column:
    """True when a list field holds something: not NULL, not ``''``, not ``'null'``.

    Other spellings such as ``'NULL'`` count as present.
    """
    c = col_of(c)
    return c.isNotNull() & (c != F.lit("")) & (c != F.lit(NULL_TEXT))


def split_tokens(c: Column | str) -> Column:
    """Split a list field on the exact separator ``', '`` into text tokens.

    NULL, ``''`` and ``'null'`` give an empty array; any other text is split by
    the same rule, so ``'1,2'`` is the single token ``'1,2'`` and ``'1, '``
    gives ``['1', '']``.  Tokens are neither trimmed nor de-duplicated.
    """
    c = col_of(c)
    return F.when(is_present_list(c), F.split(c, LIST_SEPARATOR, -1)).otherwise(
        F.array().cast("array<string>")
    )


def kilometres(c: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Distance text to a decimal: keep only digits and ``'.'``, then read it.

    NULL, ``'null'``, or text with nothing readable left gives NULL.
    """
    c = col_of(c)
    digits = F.regexp_replace(c, r"[^0-9.]", "")
    return F.when(~is_missing_text(c), digits.try_cast(f"decimal({precision},{scale})"))


def _strip_duration_suffix(c: Column) -> Column:
    suffixes = "|".join(DURATION_SUFFIXES)
    return F.trim(F.regexp_replace(c, f"({suffixes})$", ""))


def whole_minutes(c: Column | str) -> Column:
    """Duration text to whole minutes.

    Drops a trailing ``minutes``, else ``mins``, else ``minute``, trims spaces
    and reads a whole number.  NULL, ``'null'`` or any other text gives NULL.
    """
    c = col_of(c)
    bare = _strip_duration_suffix(c)
    return F.when(
        ~is_missing_text(c) & bare.rlike(r"^[+-]?[0-9]+$"), bare.try_cast("int")
    )


def digit_minutes(c: Column | str) -> Column:
    """Duration text to minutes by keeping its digits only (``'12.5 mins'`` is 125).

    NULL when no digit is left.
    """
    digits = F.regexp_replace(col_of(c), r"[^0-9]", "")
    return digits.try_cast("int")


def parse_timestamp_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; NULL when it is no such time."""
    c = col_of(c)
    return F.when(
        ~is_missing_text(c) & c.rlike(TIMESTAMP_TEXT_PATTERN),
        c.try_cast("timestamp_ntz"),
    )


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL, ``''`` and ``'null'``; otherwise the text unchanged."""
    c = col_of(c)
    return F.when(is_present_list(c), c)
