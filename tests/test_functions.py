"""Hand-computed cases for the column helpers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    digit_minutes,
    iso_week,
    kilometres,
    ordinal_week,
    ordinal_week_text,
    padded_day_name,
    parse_short_date,
    parse_timestamp_text,
    percentage,
    rounded_ratio,
    split_tokens,
    whole_minutes,
)


def _one_column(spark, values, kind, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_kilometres(spark):
    got = _one_column(
        spark, ["12.3km", "12.3 km", "12.3", "12km", "12", "", "null", None, "7.75 km"], "string", kilometres
    )
    assert got == [
        Decimal("12.3000"), Decimal("12.3000"), Decimal("12.3000"), Decimal("12.0000"),
        Decimal("12.0000"), None, None, None, Decimal("7.7500"),
    ]


def test_whole_minutes(spark):
    got = _one_column(
        spark,
        ["20minutes", "20 minutes", "20mins", "20 mins", "20 minute", "20", "0", "", "null", None, "12.5 mins"],
        "string",
        whole_minutes,
    )
    assert got == [20, 20, 20, 20, 20, 20, 0, None, None, None, None]


def test_digit_minutes_keeps_every_digit(spark):
    assert _one_column(spark, ["12.5 mins", "20 minutes", "", "null"], "string", digit_minutes) == [
        125, 20, None, None,
    ]


def test_split_tokens(spark):
    got = _one_column(
        spark, ["1, 4", "1,2", "4, 4", "", "null", None, "NULL", "1, ", " 5", "11,"], "string", split_tokens
    )
    assert got == [["1", "4"], ["1,2"], ["4", "4"], [], [], [], ["NULL"], ["1", ""], [" 5"], ["11,"]]


def test_parse_short_date_century_pivot(spark):
    got = _one_column(spark, ["7/3/19", "17/11/19", "1/1/69", "1/1/70", "31/12/99", "29/2/96"], "string", parse_short_date)
    assert got == [
        dt.date(2019, 3, 7), dt.date(2019, 11, 17), dt.date(2069, 1, 1),
        dt.date(1970, 1, 1), dt.date(1999, 12, 31), dt.date(1996, 2, 29),
    ]


def test_parse_short_date_rejects_impossible_dates(spark):
    df = spark.createDataFrame([("31/2/19",)], "v string")
    with pytest.raises(Exception):
        df.select(parse_short_date("v")).collect()


def test_week_systems(spark):
    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 7), dt.date(2021, 1, 8), dt.date(2020, 12, 31)]
    assert _one_column(spark, days, "date", iso_week) == [53, 1, 1, 53]
    assert _one_column(spark, days, "date", ordinal_week) == [1, 1, 2, 53]
    assert _one_column(spark, days, "date", ordinal_week_text) == ["01", "01", "02", "53"]


def test_padded_day_name(spark):
    assert _one_column(spark, [dt.date(2021, 1, 4), dt.date(2021, 1, 6)], "date", padded_day_name) == [
        "Monday   ", "Wednesday",
    ]


def test_parse_timestamp_text(spark):
    got = _one_column(
        spark, ["2021-01-01 10:00:05", "2021-13-01 10:00:00", "2021-01-01", "null", None], "string", parse_timestamp_text
    )
    assert got == [dt.datetime(2021, 1, 1, 10, 0, 5), None, None, None, None]


@pytest.mark.parametrize(
    "n,d,want",
    [
        (201, 200, Decimal("1.01")),  # 1.005 rounds away from zero
        (-201, 200, Decimal("-1.01")),
        (1, 3, Decimal("0.33")),
        (2, 3, Decimal("0.67")),
        (5, 0, None),
        (0, 7, Decimal("0.00")),
        (10**17 + 1, 2, Decimal("50000000000000000.50")),
    ],
)
def test_rounded_ratio_is_exact(spark, n, d, want):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(rounded_ratio("n", "d")).first()[0] == want


def test_percentage(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (0, 0)], "p long, w long")
    assert [r[0] for r in df.select(percentage("p", "w")).collect()] == [
        Decimal("12.50"), Decimal("33.33"), None,
    ]
