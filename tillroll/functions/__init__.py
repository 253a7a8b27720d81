"""Column -> Column helpers: sentinel text, unit parsing, dates, exact ratios."""

from tillroll.functions.dates import (
    elapsed_micros,
    iso_week,
    ordinal_week,
    ordinal_week_text,
    padded_day_name,
    parse_short_date,
)
from tillroll.functions.ratios import (
    decimal_units,
    micros_to_minutes,
    percentage,
    rounded_ratio,
)
from tillroll.functions.text import (
    blank_to_null,
    digit_minutes,
    is_missing_text,
    is_present_list,
    kilometres,
    parse_timestamp_text,
    split_tokens,
    whole_minutes,
)

__all__ = [
    "blank_to_null",
    "decimal_units",
    "digit_minutes",
    "elapsed_micros",
    "is_missing_text",
    "is_present_list",
    "iso_week",
    "kilometres",
    "micros_to_minutes",
    "ordinal_week",
    "ordinal_week_text",
    "padded_day_name",
    "parse_short_date",
    "parse_timestamp_text",
    "percentage",
    "rounded_ratio",
    "split_tokens",
    "whole_minutes",
]
