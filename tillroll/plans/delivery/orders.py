"""Order volume and mix: counts of lines and orders by runner, type, customer and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import (
    is_present_list,
    ordinal_week_text,
    padded_day_name,
    percentage,
    rounded_ratio,
)
from tillroll.functions.ratios import WIDE
from tillroll.plans.delivery.common import delivered_orders, lines_of_orders


def item_count(lines: DataFrame) -> DataFrame:
    """All lines -> ``total_pizzas_ordered``."""
    return lines.agg(F.count(F.lit(1)).alias("total_pizzas_ordered"))


def order_count(lines: DataFrame) -> DataFrame:
    """Distinct orders with at least one line -> ``unique_customer_orders``."""
    return lines.agg(F.count_distinct("order_id").alias("unique_customer_orders"))


def order_count_approx(lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of :func:`order_count` -> ``unique_customer_orders_approx``.

    One pass with fixed-size map-side sketches instead of a shuffle of every
    distinct order id.
    """
    return lines.agg(
        F.approx_count_distinct("order_id", relative_error)
        .cast("bigint")
        .alias("unique_customer_orders_approx")
    )


def orders_by_runner(runner_orders: DataFrame) -> DataFrame:
    """Delivered orders per runner -> ``runner_id, successful_orders``."""
    return (
        delivered_orders(runner_orders)
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("successful_orders"))
    )


def items_by_type(lines: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Delivered lines per pizza -> ``pizza_id, pizza_name, pizzas_delivered``."""
    return (
        lines_of_orders(lines, delivered_orders(runner_orders))
        .groupBy("pizza_id")
        .agg(F.count(F.lit(1)).alias("pizzas_delivered"))
        .join(pizza_names, "pizza_id")
        .select("pizza_id", "pizza_name", "pizzas_delivered")
    )


def pizza_pairs(lines: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Which pizzas are ordered together, and how much more often than chance.

    -> ``pizza_id_a, pizza_id_b, pizza_name_a, pizza_name_b, orders_both,
    percentage_of_a, percentage_of_b, lift`` with ``a < b``.  Orders are first counted
    by their set of pizzas, so pairs are only written out for each different set.
    """
    named = F.struct("pizza_id", "pizza_name")
    sets = (
        lines.join(pizza_names, "pizza_id")
        .groupBy("order_id").agg(F.sort_array(F.collect_set(named)).alias("pizzas"))
        .groupBy("pizzas").agg(F.count("*").alias("orders"))
    )
    pairs = (
        sets.select("orders", "pizzas", F.explode("pizzas").alias("a"))
        .select("orders", "a", F.explode("pizzas").alias("b"))
        .groupBy("a", "b").agg(F.sum("orders").alias("both"))
        .withColumn("all_orders", sets.agg(F.sum("orders")).scalar())
    )
    alone = F.when(F.col("a") == F.col("b"), F.col("both"))
    counted = pairs.select(
        "*",
        F.max(alone).over(Window.partitionBy("a")).cast(WIDE).alias("with_a"),
        F.max(alone).over(Window.partitionBy("b")).cast(WIDE).alias("with_b"),
    ).where("a.pizza_id < b.pizza_id")
    return counted.select(
        F.col("a.pizza_id").alias("pizza_id_a"), F.col("b.pizza_id").alias("pizza_id_b"),
        F.col("a.pizza_name").alias("pizza_name_a"), F.col("b.pizza_name").alias("pizza_name_b"),
        F.col("both").alias("orders_both"),
        percentage("both", "with_a").alias("percentage_of_a"),
        percentage("both", "with_b").alias("percentage_of_b"),
        rounded_ratio(
            F.col("both").cast(WIDE) * F.col("all_orders"), F.col("with_a") * F.col("with_b"), scale=4
        ).alias("lift"),
    )


def customer_mix(lines: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Lines per customer and pizza name, cancelled orders included.

    -> ``customer_id, pizza_name, pizzas_ordered``
    """
    per_pizza = lines.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pizza.join(pizza_names, "pizza_id")
        .groupBy("customer_id", "pizza_name")
        .agg(F.sum("n").cast("bigint").alias("pizzas_ordered"))
    )


def largest_order(lines: DataFrame, runner_orders: DataFrame | None = None) -> DataFrame:
    """Most lines in one order -> ``max_pizzas_in_order``.

    With ``runner_orders`` only delivered orders are considered.
    """
    if runner_orders is not None:
        lines = lines_of_orders(lines, delivered_orders(runner_orders))
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.agg(F.max("n").cast("bigint").alias("max_pizzas_in_order"))


def change_counts(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered lines with and without any change, per customer.

    -> ``customer_id, pizzas_with_changes, pizzas_without_changes``
    """
    changed = is_present_list("exclusions") | is_present_list("extras")
    return (
        lines_of_orders(lines, delivered_orders(runner_orders))
        .groupBy("customer_id")
        .agg(
            F.count_if(changed).alias("pizzas_with_changes"),
            F.count_if(~changed).alias("pizzas_without_changes"),
        )
    )


def both_changes(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered lines with both an exclusion and an extra -> ``pizzas_with_both_changes``."""
    both = is_present_list("exclusions") & is_present_list("extras")
    return lines_of_orders(lines.filter(both), delivered_orders(runner_orders)).agg(
        F.count(F.lit(1)).alias("pizzas_with_both_changes")
    )


def hourly_volume(lines: DataFrame) -> DataFrame:
    """Lines per hour of the day, all days pooled -> ``order_hour, pizzas_ordered``."""
    return (
        lines.groupBy(F.hour("order_time").alias("order_hour"))
        .agg(F.count(F.lit(1)).alias("pizzas_ordered"))
        .orderBy("order_hour")
    )


def weekday_volume(lines: DataFrame) -> DataFrame:
    """Lines per padded weekday name, sorted by the name -> ``order_day, pizzas_ordered``."""
    return (
        lines.groupBy(padded_day_name("order_time").alias("order_day"))
        .agg(F.count(F.lit(1)).alias("pizzas_ordered"))
        .orderBy("order_day")
    )


def weekday_orders(lines: DataFrame) -> DataFrame:
    """Distinct orders per padded weekday name -> ``order_day, orders_placed``."""
    return lines.groupBy(padded_day_name("order_time").alias("order_day")).agg(
        F.count_distinct("order_id").alias("orders_placed")
    )


def weekly_signups(runners: DataFrame) -> DataFrame:
    """Runners per seven-day block of the year, years pooled -> ``week_start, total_runners``."""
    return (
        runners.groupBy(ordinal_week_text("registration_date").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("total_runners"))
        .orderBy(F.col("week_start").asc_nulls_last())
    )
