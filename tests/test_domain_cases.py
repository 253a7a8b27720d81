"""Hand-computed cases for the analyses, on small tables built here with odd rows.

All ids, names and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.plans import loyalty, sales
from tillroll.plans.delivery import pricing
from tillroll.sources.tables import rows_as_table

D = dt.date


def _rows(df):
    def key(row):
        return tuple((v is None, "" if v is None else v) for v in row)

    return sorted((tuple(r) for r in df.collect()), key=key)


def _df(spark, name, rows):
    return rows_as_table(spark, name, rows)


# Loyalty ---------------------------------------------------------------------


def _diner(spark):
    menu = _df(spark, "menu", [(1, "sushi", 10), (2, "ramen", 15), (3, "Sushi Platter", 30), (4, "special", None)])
    members = _df(spark, "members", [("M1", D(2021, 1, 10)), ("M2", D(2021, 1, 5)), ("M3", None), ("M4", D(2021, 1, 1))])
    purchases = _df(
        spark,
        "diner_purchases",
        [
            ("M1", D(2021, 1, 9), 2),    # day -1
            ("M1", D(2021, 1, 10), 1),   # join date, bonus item
            ("M1", D(2021, 1, 10), 1),   # an exact repeat
            ("M1", D(2021, 1, 16), 2),   # day +6
            ("M1", D(2021, 1, 17), 2),   # day +7
            ("M1", D(2021, 2, 1), 2),    # after the cutoff
            ("M2", D(2021, 1, 5), 99),   # off the menu, on the join date
            ("M2", D(2021, 1, 6), 3),
            ("M3", D(2021, 1, 3), 1),    # member with no join date
            ("m1 ", D(2021, 1, 2), 2),   # not the same customer as M1
            ("GUEST", None, 2),
            ("GUEST", D(2021, 1, 2), 4),  # NULL price
        ],
    )
    return purchases, menu, members


def test_promo_points_window_and_cutoff(spark):
    purchases, menu, members = _diner(spark)
    got = dict(_rows(loyalty.promo_points(purchases, menu, members)))
    # M1: day -1 ramen 150, join-date sushi 2 x 400, day +6 ramen 300, day +7 ramen 150.
    assert got["M1"] == 150 + 800 + 300 + 150
    assert got["M2"] == 600  # Sushi Platter is not the bonus item: 30 * 20
    assert got["M3"] == 200  # NULL join date: normal rate, bonus item doubles
    assert "m1 " not in got and "GUEST" not in got
    capped = dict(_rows(loyalty.promo_points(purchases, menu, members, stack=False)))
    assert capped["M1"] == 150 + 400 + 300 + 150


def test_as_of_purchases_around_joining(spark):
    purchases, menu, members = _diner(spark)
    assert _rows(loyalty.first_after_join(purchases, menu, members)) == [
        ("M1", "sushi"), ("M1", "sushi"),
    ]  # M2's join-date purchase is off the menu, so M2 has no row
    assert _rows(loyalty.last_before_join(purchases, menu, members)) == [("M1", "ramen")]


def test_first_purchase_and_totals(spark):
    purchases, menu, members = _diner(spark)
    firsts = _rows(loyalty.first_purchase(purchases, menu).select("customer_id", "product_name"))
    assert ("GUEST", "special") in firsts and ("m1 ", "ramen") in firsts
    spend = dict(_rows(loyalty.total_spend(purchases, menu)))
    assert spend["GUEST"] == 15 and spend["M1"] == 15 + 10 + 10 + 15 + 15 + 15
    summary = {r.customer_id: r for r in loyalty.loyalty_summary(purchases, menu, members).collect()}
    assert summary["M4"].is_member and summary["M4"].visit_days == 0 and summary["M4"].total_revenue is None
    assert not summary["GUEST"].is_member and summary["GUEST"].visit_days == 1
    assert summary["GUEST"].total_items == 2


# Delivery --------------------------------------------------------------------

T = dt.datetime(2021, 1, 1, 12, 0, 0)


def _pizza(spark):
    names = _df(spark, "pizza_names", [(1, "Meatlovers"), (2, "Vegetarian"), (3, "Plain")])
    recipes = _df(spark, "pizza_recipes", [(1, "1, 2, 3"), (2, "2, 4"), (3, "")])
    toppings = _df(spark, "pizza_toppings", [(1, "Bacon"), (2, "Cheese"), (3, "Beef"), (4, "Onions")])
    lines = _df(
        spark,
        "customer_orders",
        [
            (1, 10, 1, "3", "1", T),          # extra bacon, no beef
            (1, 10, 1, "3", "1", T),          # an identical line
            (1, 10, 2, None, "null", T),
            (2, 11, 1, "1,2", " 4", T),      # tokens that name nothing
            (3, 12, 2, "2, 4", "4", T),      # onions both added and excluded
            (4, 12, 3, "", "", T),
            (5, 13, None, None, None, T),
        ],
    )
    runner_orders = _df(
        spark,
        "runner_orders",
        [
            (1, 7, "2021-01-01 12:10:00", "10km", "20 mins", None),
            (1, 7, "2021-01-01 12:10:00", "10km", "20 mins", None),  # re-sent copy
            (2, 7, "null", "null", "null", "Restaurant Cancellation"),
            (3, 8, "2021-01-01 12:30:00", "7.5 km", "15minutes", "null"),
            (4, 8, "2021-01-01 12:05:00", "3", "0", ""),
            (9, 9, None, None, None, "Customer Cancellation"),
        ],
    )
    return lines, runner_orders, names, recipes, toppings


def test_revenue_and_profit(spark):
    lines, runner_orders, names, *_ = _pizza(spark)
    assert _rows(pricing.revenue(lines, runner_orders, names)) == [(12 + 12 + 10 + 10 + 0,)]
    assert _rows(pricing.revenue_with_extras(lines, runner_orders, names)) == [(44 + 1 + 1 + 0 + 1,)]
    profit = pricing.profit(lines, runner_orders, names).first()
    assert profit.total_revenue == 34 + 10 + 0
    assert profit.total_runner_payment == Decimal("0.30") * (10 + Decimal("7.5") + 3)
    assert profit.profit == 44 - profit.total_runner_payment


# Weekly sales ----------------------------------------------------------------


def test_clean_weekly_sales_decoding(spark):
    raw = _df(
        spark,
        "weekly_sales",
        [
            ("7/3/19", "ASIA", "Retail", "C1", "New", 200, 201),
            ("31/8/20", "ASIA", "Shopify", "null", "Guest", 0, 50),
            ("1/1/70", "EUROPE", "retail", None, "Existing", 3, 10),
            ("4/1/21", "EUROPE", "Retail", "X9", "New", 1, -3),
            ("4/1/21", "EUROPE", "Retail", "F4", "New", 1, 3),
        ],
    )
    rows = sales.clean_weekly_sales(raw).collect()
    assert [(r.week_date, r.week_number, r.segment, r.age_band, r.demographic, r.avg_transaction) for r in rows] == [
        (D(2019, 3, 7), 10, "C1", "Young Adults", "Couples", Decimal("1.01")),
        (D(2020, 8, 31), 36, "unknown", "unknown", "unknown", None),
        (D(1970, 1, 1), 1, None, "unknown", "unknown", Decimal("3.33")),
        (D(2021, 1, 4), 1, "X9", "unknown", "unknown", Decimal("-3.00")),
        (D(2021, 1, 4), 1, "F4", "Retirees", "Families", Decimal("3.00")),
    ]
    ordinal = [r.week_number for r in sales.clean_weekly_sales(raw, week="ordinal").collect()]
    assert ordinal == [10, 35, 1, 1, 1]


def test_missing_weeks_null_aware(spark):
    clean = spark.createDataFrame([(w,) for w in range(2, 53)] + [(53,)], "week_number int")
    assert _rows(sales.missing_weeks(clean)) == [(1,)]
    with_null = clean.unionByName(spark.createDataFrame([(None,)], "week_number int"))
    assert sales.missing_weeks(with_null).count() == 0


def test_platform_share_counts_variants_in_the_total(spark):
    clean = spark.createDataFrame(
        [(2020, 1, "Retail", 50), (2020, 1, "Shopify", 25), (2020, 1, "retail", 25), (2020, 2, "Retail", 0)],
        "calendar_year int, month_number int, platform string, sales long",
    )
    assert _rows(sales.platform_share(clean)) == [
        (2020, 1, Decimal("50.00"), Decimal("25.00")),
        (2020, 2, None, None),
    ]
