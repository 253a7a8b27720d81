"""Pricing: revenue of picked-up pizzas, extras charges and profit after runner pay."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import kilometres, split_tokens
from tillroll.plans.delivery.common import KM_SCALE, lines_of_orders, picked_up_orders

# Fixed price of a pizza by its exact name; every other pizza is free.
PIZZA_PRICES = {"Meatlovers": 12, "Vegetarian": 10}
# Charge for each listed extra token.
EXTRA_CHARGE = 1
# Runner pay per kilometre of a picked-up order.
PAY_PER_KM = Decimal("0.30")


def base_price(pizza_name: Column | str = "pizza_name", prices: dict[str, int] | None = None) -> Column:
    name = F.col(pizza_name) if isinstance(pizza_name, str) else pizza_name
    price = F.lit(0)
    for label, amount in reversed(list((prices or PIZZA_PRICES).items())):
        price = F.when(name == F.lit(label), F.lit(amount)).otherwise(price)
    return price


def _picked_priced_lines(lines: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    return lines_of_orders(lines, picked_up_orders(runner_orders)).join(pizza_names, "pizza_id")


def revenue(lines: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Base price over picked-up lines -> ``total_revenue``."""
    priced = _picked_priced_lines(lines, runner_orders, pizza_names)
    return priced.agg(F.sum(base_price()).cast("bigint").alias("total_revenue"))


def revenue_with_extras(lines: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Base price plus 1 per listed extra token over picked-up lines -> ``total_revenue``."""
    priced = _picked_priced_lines(lines, runner_orders, pizza_names)
    per_line = base_price() + F.size(split_tokens("extras")) * F.lit(EXTRA_CHARGE)
    return priced.agg(F.sum(per_line).cast("bigint").alias("total_revenue"))


def profit(lines: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Revenue of orders with a picked-up row, less 0.30 per kilometre of runner pay.

    -> ``total_revenue, total_runner_payment, profit``.  Revenue counts every
    priced line of the order whatever its delivery state, and pay is counted
    once per order, so both sides are reduced to one row per order before the
    join.
    """
    order_revenue = (
        lines.join(pizza_names, "pizza_id")
        .groupBy("order_id")
        .agg(F.sum(base_price()).alias("order_revenue"))
    )
    pay = picked_up_orders(runner_orders).select(
        "order_id",
        (kilometres("distance", 18, KM_SCALE) * F.lit(PAY_PER_KM)).alias("pay"),
    )
    joined = order_revenue.join(pay, "order_id")
    total_revenue = F.sum("order_revenue").cast("bigint")
    total_pay = F.sum("pay").cast("decimal(38,6)")
    return joined.agg(
        total_revenue.alias("total_revenue"),
        total_pay.alias("total_runner_payment"),
        (total_revenue.cast("decimal(38,6)") - total_pay).cast("decimal(38,6)").alias("profit"),
    )
