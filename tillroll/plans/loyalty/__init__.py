"""Diner loyalty analyses over purchases, the menu and the membership list.

Each analysis is a ``DataFrame -> DataFrame`` function of its input tables,
plus a ``run_*`` job of ``(spark, data_dir)`` that scans the tables and calls
it.  Customer ids are compared exactly, so case and trailing spaces make
different customers.  A purchase counts only when its product is on the menu,
and repeated purchase rows each count.

Scale notes: the menu is a small lookup and is broadcast by the planner from
its size; members are joined by shuffle since they grow with the data.  Per
customer "first"/"last" rows are aggregates joined back on (customer, date),
so the walk-in account, which holds a large share of purchases, never lands in
one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import percentage
from tillroll.operators.relational import asof_rows, most_frequent, rows_at_extreme
from tillroll.session import fresh_run_dir
from tillroll.sources.sinks import read_table_at, replace_table
from tillroll.sources.tables import read_table

# The menu item that earns double points.
BONUS_ITEM = "sushi"
POINTS_PER_PRICE_UNIT = 10
BONUS_MULTIPLIER = 2
# The promotion doubles points from the join date through this many days later.
PROMO_EXTRA_DAYS = 6
PROMO_CUTOFF = dt.date(2021, 1, 31)
# A member counts as retained when they buy again within this many days.
RETENTION_DAYS = 30

SUMMARY_TABLE = "customer_loyalty_summary"
HISTORY_TABLE = "diner_purchase_history"


def _on_menu(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases whose product is on the menu, with the menu's name and price."""
    return purchases.join(
        menu.select("product_id", "product_name", "price"), on="product_id", how="inner"
    )


def points_earned(
    name: Column, price: Column, bonus_item: str = BONUS_ITEM
) -> Column:
    """Points of one purchase: 10 per unit of price, 20 for the bonus item."""
    per_unit = F.when(
        name == F.lit(bonus_item), POINTS_PER_PRICE_UNIT * BONUS_MULTIPLIER
    ).otherwise(POINTS_PER_PRICE_UNIT)
    return price.cast("bigint") * per_unit


def total_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Menu-price total per customer -> ``customer_id, total_revenue``."""
    return (
        _on_menu(purchases, menu)
        .groupBy("customer_id")
        .agg(F.sum("price").cast("bigint").alias("total_revenue"))
    )


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-NULL purchase dates per customer -> ``customer_id, visit_days``."""
    return purchases.groupBy("customer_id").agg(
        F.count_distinct("order_date").cast("bigint").alias("visit_days")
    )


def visit_days_approx(purchases: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """HyperLogLog estimate of :func:`visit_days` for very large tables.

    -> ``customer_id, visit_days_approx``; one pass with map-side sketches.  A sketch
    lists its days while they are few, so most customers take far less than the
    ``2 ** sketch_bits`` bytes of a full one.  The standard error is about 1.2 %.
    """
    days = F.hll_sketch_agg(F.unix_date("order_date"), sketch_bits)
    return purchases.groupBy("customer_id").agg(F.hll_sketch_estimate(days).alias("visit_days_approx"))


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every line on each customer's first purchase date, duplicates kept.

    The first date is found over all purchases before the menu is consulted,
    so off-menu lines on that date are dropped rather than moving the date.
    -> ``customer_id, order_date, product_id, product_name``
    """
    firsts = rows_at_extreme(purchases, "customer_id", "order_date", "min")
    return firsts.join(
        menu.select("product_id", "product_name"), on="product_id", how="inner"
    ).select("customer_id", "order_date", "product_id", "product_name")


def top_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The most purchased item name overall -> ``product_name, purchase_count``.

    A tie goes to the name first in binary order.
    """
    return most_frequent(_on_menu(purchases, menu), "product_name", "purchase_count")


def favourite_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most purchased item(s), ties kept.

    -> ``customer_id, product_name, purchase_count``
    """
    counts = (
        _on_menu(purchases, menu)
        .groupBy("customer_id", "product_name")
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )
    return rows_at_extreme(counts, "customer_id", "purchase_count", "max").select(
        "customer_id", "product_name", "purchase_count"
    )


def first_after_join(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """What each member bought on the first purchase date on or after joining.

    -> ``customer_id, product_name``
    """
    rows = asof_rows(purchases, members, "customer_id", "order_date", "join_date", "forward")
    return rows.join(
        menu.select("product_id", "product_name"), on="product_id", how="inner"
    ).select("customer_id", "product_name")


def last_before_join(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """What each member bought on the last purchase date strictly before joining.

    -> ``customer_id, product_name``
    """
    rows = asof_rows(purchases, members, "customer_id", "order_date", "join_date", "backward")
    return rows.join(
        menu.select("product_id", "product_name"), on="product_id", how="inner"
    ).select("customer_id", "product_name")


def _counted(purchases: DataFrame) -> DataFrame:
    """Equal purchases of a day as one row with their number ``n``.

    Counting starts before the shuffle, so an account that holds a large share of
    all purchases has few rows left when members are joined.
    """
    return purchases.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("n"))


def spend_before_join(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Items and spend of each member strictly before joining.

    -> ``customer_id, total_items, total_spent``; members with none are omitted.
    """
    before = _counted(purchases).join(members.select("customer_id", "join_date"), "customer_id").filter(
        F.col("order_date") < F.col("join_date")
    )
    return (
        _on_menu(before, menu)
        .groupBy("customer_id")
        .agg(
            F.sum("n").alias("total_items"),
            F.sum(F.col("price") * F.col("n")).cast("bigint").alias("total_spent"),
        )
    )


def points(purchases: DataFrame, menu: DataFrame, bonus_item: str = BONUS_ITEM) -> DataFrame:
    """10 points per unit of price, twice that for the bonus item.

    -> ``customer_id, total_points``
    """
    return (
        _on_menu(purchases, menu)
        .groupBy("customer_id")
        .agg(
            F.sum(points_earned(F.col("product_name"), F.col("price"), bonus_item)).alias(
                "total_points"
            )
        )
    )


def promo_points(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    cutoff: dt.date = PROMO_CUTOFF,
    customers: Sequence[str] | None = None,
    stack: bool = True,
    bonus_item: str = BONUS_ITEM,
) -> DataFrame:
    """Members' points up to ``cutoff`` with the first-week promotion.

    From the join date through six days later every item earns double.  With
    ``stack`` the bonus item doubles again on top (40 per unit); without it
    the promotion and the bonus do not combine (20 per unit).  Purchases before
    joining count at the normal rate.  ``customers`` limits the members
    reported.  -> ``customer_id, total_points``
    """
    chosen = members.select("customer_id", "join_date")
    if customers is not None:
        chosen = chosen.filter(F.col("customer_id").isin(list(customers)))
    counted = _on_menu(
        _counted(purchases.filter(F.col("order_date") <= F.lit(cutoff))).join(chosen, "customer_id"),
        menu,
    )
    in_promo = F.col("order_date").between(
        F.col("join_date"), F.date_add("join_date", PROMO_EXTRA_DAYS)
    )
    normal = points_earned(F.col("product_name"), F.col("price"), bonus_item)
    promo = normal * BONUS_MULTIPLIER if stack else (
        F.col("price").cast("bigint") * (POINTS_PER_PRICE_UNIT * BONUS_MULTIPLIER)
    )
    earned = F.when(F.coalesce(in_promo, F.lit(False)), promo).otherwise(normal)
    return counted.groupBy("customer_id").agg(F.sum(earned * F.col("n")).alias("total_points"))


def loyalty_summary(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, bonus_item: str = BONUS_ITEM
) -> DataFrame:
    """One profile row per customer seen in purchases or members.

    -> ``customer_id, is_member, join_date, visit_days, total_items,
    total_revenue, total_points``.  Purchases are first reduced to one row per
    customer and date (map-side), then per customer, so neither step holds a
    customer's rows in one task; the member list is joined last.
    """
    priced = purchases.join(
        menu.select(
            "product_id", "price", F.lit(True).alias("_on_menu"),
            points_earned(F.col("product_name"), F.col("price"), bonus_item).alias("_points"),
        ),
        on="product_id",
        how="left",
    )
    per_day = priced.groupBy("customer_id", "order_date").agg(
        F.count("_on_menu").alias("items"),
        F.sum("price").cast("bigint").alias("revenue"),
        F.sum("_points").alias("points"),
    )
    per_customer = per_day.groupBy("customer_id").agg(
        F.count("order_date").alias("visit_days"),
        F.sum("items").cast("bigint").alias("total_items"),
        F.sum("revenue").cast("bigint").alias("total_revenue"),
        F.sum("points").cast("bigint").alias("total_points"),
    )
    roster = members.select("customer_id", "join_date", F.lit(True).alias("is_member"))
    return per_customer.join(roster, on="customer_id", how="full_outer").select(
        "customer_id",
        F.coalesce("is_member", F.lit(False)).alias("is_member"),
        "join_date",
        F.coalesce("visit_days", F.lit(0)).cast("bigint").alias("visit_days"),
        F.coalesce("total_items", F.lit(0)).cast("bigint").alias("total_items"),
        "total_revenue",
        "total_points",
    )


def member_retention(
    purchases: DataFrame, members: DataFrame, within_days: int = RETENTION_DAYS
) -> DataFrame:
    """Members who come back within ``within_days`` of their first visit after joining.

    -> ``join_month, members, retained, retention_percentage``.  For each
    member with a purchase on or after the join date, the first such date
    starts the count; the member is retained when any later purchase date
    falls within ``within_days`` days after it.  Grouped by the first day of
    the join month.  Purchase rows are reduced to distinct (customer, date)
    pairs first, so a frequent customer contributes at most one row per day.
    """
    days = purchases.select("customer_id", "order_date").distinct()
    first_visit = (
        days.join(members.select("customer_id", "join_date"), "customer_id")
        .filter(F.col("order_date") >= F.col("join_date"))
        .groupBy("customer_id", "join_date")
        .agg(F.min("order_date").alias("first_date"))
    )
    returned = (
        days.join(first_visit.select("customer_id", "first_date"), "customer_id")
        .filter(
            (F.col("order_date") > F.col("first_date"))
            & (F.col("order_date") <= F.date_add("first_date", within_days))
        )
        .select("customer_id")
        .distinct()
        .withColumn("_back", F.lit(1))
    )
    flagged = first_visit.join(returned, "customer_id", "left")
    monthly = flagged.groupBy(F.trunc("join_date", "month").alias("join_month")).agg(
        F.count(F.lit(1)).alias("members"),
        F.count("_back").alias("retained"),
    )
    return monthly.withColumn("retention_percentage", percentage("retained", "members"))


def purchase_history(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """All purchases of menu items, ready joined for looking things up.

    -> ``customer_id, order_date, product_name, price, is_member, member_visit``.
    Visits are the dates on which a member buys something, numbered from 1 from the
    join date on; other purchases have none.  They are numbered over distinct dates,
    so a customer with very many purchases is never gathered.
    """
    bought = _on_menu(purchases, menu)
    visits = (
        bought.select("customer_id", "order_date").distinct()
        .join(members.select("customer_id", "join_date"), "customer_id")
        .where("join_date <= order_date")
        .select(
            "customer_id", "order_date",
            F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date"))
            .cast("bigint").alias("member_visit"),
        )
    )
    return bought.join(visits, ["customer_id", "order_date"], "left").select(
        "customer_id", "order_date", "product_name", "price",
        F.col("member_visit").isNotNull().alias("is_member"), "member_visit",
    )


def _spelling(customer_id: Column | str) -> Column:
    """An id without spaces at its ends and with A-Z in lower case."""
    return F.translate(F.trim(customer_id), ascii_uppercase, ascii_lowercase)


def misspelt_member_ids(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Purchases under an id that is no member's, but only by its case or outer spaces.

    -> ``customer_id, member_id, purchases, total_spent``: the id as written, every
    member it may belong to, its purchases and what they cost at menu prices.
    """
    per_id = (
        purchases.join(menu.select("product_id", "price"), "product_id", "left")
        .groupBy("customer_id")
        .agg(F.count("*").alias("purchases"), F.coalesce(F.sum("price"), F.lit(0)).alias("total_spent"))
    )
    strangers = per_id.join(members.select("customer_id"), "customer_id", "left_anti")
    owners = members.select(F.col("customer_id").alias("member_id"), _spelling("customer_id").alias("spelling"))
    return (
        strangers.withColumn("spelling", _spelling("customer_id")).join(owners, "spelling")
        .select("customer_id", "member_id", "purchases", "total_spent")
    )


# Jobs of (spark, data_dir) -------------------------------------------------


def _purchases_menu(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "diner_purchases"), read_table(spark, data_dir, "menu")


def _with_members(spark: SparkSession, data_dir: str):
    return (*_purchases_menu(spark, data_dir), read_table(spark, data_dir, "members"))


def run_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_spend(*_purchases_menu(spark, data_dir))


def run_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return visit_days(read_table(spark, data_dir, "diner_purchases"))


def run_visit_days_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return visit_days_approx(read_table(spark, data_dir, "diner_purchases"))


def run_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_purchase(*_purchases_menu(spark, data_dir))


def run_top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_item(*_purchases_menu(spark, data_dir))


def run_favourite_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return favourite_item(*_purchases_menu(spark, data_dir))


def run_first_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_after_join(*_with_members(spark, data_dir))


def run_last_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_before_join(*_with_members(spark, data_dir))


def run_spend_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_before_join(*_with_members(spark, data_dir))


def run_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points(*_purchases_menu(spark, data_dir))


def run_promo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return promo_points(*_with_members(spark, data_dir))


def run_promo_points_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    return promo_points(*_with_members(spark, data_dir), stack=False)


def store_loyalty_summary(
    spark: SparkSession, data_dir: str, table_path: str
) -> DataFrame:
    """Compute the profile rows, write them as the table at ``table_path``
    (replacing an earlier run's output) and return the stored table."""
    replace_table(loyalty_summary(*_with_members(spark, data_dir)), table_path)
    return read_table_at(spark, table_path)


def run_loyalty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{fresh_run_dir(spark, SUMMARY_TABLE)}/{SUMMARY_TABLE}"
    return store_loyalty_summary(spark, data_dir, path)


def run_member_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases, _, members = _with_members(spark, data_dir)
    return member_retention(purchases, members)


def store_purchase_history(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Write the purchase history as the table at ``table_path`` (replacing an
    earlier run's output) and return the stored table."""
    replace_table(purchase_history(*_with_members(spark, data_dir)), table_path)
    return read_table_at(spark, table_path)


def run_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{fresh_run_dir(spark, HISTORY_TABLE)}/{HISTORY_TABLE}"
    return store_purchase_history(spark, data_dir, path)


def run_misspelt_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return misspelt_member_ids(*_with_members(spark, data_dir))
