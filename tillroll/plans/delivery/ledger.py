"""The delivery business's books: orders, new customers and money of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import kilometres
from tillroll.plans.delivery.common import KM_SCALE, picked_up_orders
from tillroll.plans.delivery.pricing import PAY_PER_KM, base_price

LEDGER_TABLE = "delivery_daily_ledger"


def daily_ledger(lines: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """One row for each day with an order.

    -> ``order_day, orders, new_customers, picked_up_orders, revenue, runner_payment,
    profit, profit_to_date``.  An order belongs to the day of its earliest line.  Money
    is that of picked-up orders with a known pizza, as in the profit report; together
    the days give its sums.
    """
    orders = lines.join(pizza_names, "pizza_id", "left").groupBy("order_id").agg(
        F.to_date(F.min("order_time")).alias("order_day"),
        F.collect_set("customer_id").alias("customers"),  # one, unless lines disagree
        F.sum(F.when(F.isnotnull("pizza_name"), base_price())).alias("revenue"),
    )
    newcomers = (
        orders.select("order_day", F.explode("customers").alias("customer_id"))
        .groupBy("customer_id").agg(F.min("order_day").alias("order_day"))
        .groupBy("order_day").agg(F.count("*").alias("new_customers"))
    )
    pay = F.coalesce(kilometres("distance", 18, KM_SCALE), F.lit(0)) * F.lit(PAY_PER_KM)
    paid = orders.join(picked_up_orders(runner_orders).select("order_id", pay.alias("pay")), "order_id", "left")
    earns = F.isnotnull("pay") & F.isnotnull("revenue")
    amount = lambda column: F.coalesce(F.sum(F.when(earns, F.col(column))), F.lit(0))
    money = "decimal(38,6)"
    days = paid.groupBy("order_day").agg(
        F.count("*").alias("orders"), F.count("pay").alias("picked_up_orders"),
        amount("revenue").cast("bigint").alias("revenue"), amount("pay").cast(money).alias("runner_payment"),
    ).withColumn("profit", (F.col("revenue").cast(money) - F.col("runner_payment")).cast(money))
    so_far = Window.orderBy("order_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # over days only
    return days.join(newcomers, "order_day", "left").select(
        "order_day", "orders", F.coalesce("new_customers", F.lit(0)).alias("new_customers"), "picked_up_orders",
        "revenue", "runner_payment", "profit", F.sum("profit").over(so_far).cast(money).alias("profit_to_date"),
    )
