"""Pizza delivery analyses over order lines, runner status rows, recipes and ratings.

The analyses live in ``orders`` (volume and mix), ``runners`` (times,
distances, speed, success), ``ingredients`` (recipes, labels, ingredient lists
and usage), ``pricing`` (revenue and profit), ``quality`` (unreadable values,
re-sends, orphans) ``ratings`` (the validated ratings table), ``current_ratings`` (one corrected rating per
order), ``trips`` (load and shifts), ``waits`` (pickup quantiles) and ``ledger`` (the
books).  This module holds the jobs of ``(spark, data_dir)`` that scan the tables and run them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.delivery import (
    current_ratings,
    ledger,
    orders,
    pricing,
    ratings,
    trips,
    waits,
)
from tillroll.plans.delivery.common import typed_runner_orders
from tillroll.session import fresh_run_dir
from tillroll.sources.sinks import read_table_at, replace_table
from tillroll.sources.tables import read_table

TYPED_TABLE = "runner_orders_typed"


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def run_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.item_count(*_t(spark, data_dir, "customer_orders"))


def run_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_count(*_t(spark, data_dir, "customer_orders"))


def run_order_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_count_approx(*_t(spark, data_dir, "customer_orders"))


def run_orders_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.orders_by_runner(*_t(spark, data_dir, "runner_orders"))


def run_items_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.items_by_type(*_t(spark, data_dir, "customer_orders", "runner_orders", "pizza_names"))


def run_customer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.customer_mix(*_t(spark, data_dir, "customer_orders", "pizza_names"))


def run_largest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.largest_order(*_t(spark, data_dir, "customer_orders"))


def run_largest_delivered_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.largest_order(*_t(spark, data_dir, "customer_orders", "runner_orders"))


def run_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.change_counts(*_t(spark, data_dir, "customer_orders", "runner_orders"))


def run_both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.both_changes(*_t(spark, data_dir, "customer_orders", "runner_orders"))


def run_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.hourly_volume(*_t(spark, data_dir, "customer_orders"))


def run_weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.weekday_volume(*_t(spark, data_dir, "customer_orders"))


def run_weekday_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.weekday_orders(*_t(spark, data_dir, "customer_orders"))


def run_weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.weekly_signups(*_t(spark, data_dir, "runners"))


def run_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.revenue(*_t(spark, data_dir, "customer_orders", "runner_orders", "pizza_names"))


def run_revenue_with_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.revenue_with_extras(*_t(spark, data_dir, "customer_orders", "runner_orders", "pizza_names"))


def run_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.profit(*_t(spark, data_dir, "customer_orders", "runner_orders", "pizza_names"))


def store_typed_runner_orders(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Write the typed runner status as the table at ``table_path`` (replacing an
    earlier run's output) and return the stored table."""
    replace_table(typed_runner_orders(read_table(spark, data_dir, "runner_orders")), table_path)
    return read_table_at(spark, table_path)


def run_typed_runner_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{fresh_run_dir(spark, TYPED_TABLE)}/{TYPED_TABLE}"
    return store_typed_runner_orders(spark, data_dir, path)


def run_ratings_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{fresh_run_dir(spark, ratings.RATINGS_TABLE)}/{ratings.RATINGS_TABLE}"
    return ratings.load_ratings_report(spark, read_table(spark, data_dir, "runner_ratings"), path)


def run_pizza_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.pizza_pairs(*_t(spark, data_dir, "customer_orders", "pizza_names"))


def run_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.peak_load(*_t(spark, data_dir, "runner_orders"))


def run_runner_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.runner_shifts(*_t(spark, data_dir, "runner_orders"))


def run_pickup_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{fresh_run_dir(spark, waits.WAITS_TABLE)}/{waits.WAITS_TABLE}"
    waits.add_waits(*_t(spark, data_dir, "customer_orders", "runner_orders"), path)
    return waits.pickup_quantiles(spark, path)


def run_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{fresh_run_dir(spark, current_ratings.CURRENT_TABLE)}/{current_ratings.CURRENT_TABLE}"
    current_ratings.merge_ratings(read_table(spark, data_dir, "runner_ratings"), path)
    return current_ratings.current_ratings(spark, path)


def run_comment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.comment_words(*_t(spark, data_dir, "runner_ratings"))


def store_daily_ledger(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Write the books as the table at ``table_path``, replacing those of an earlier run, and return them."""
    tables = _t(spark, data_dir, "customer_orders", "runner_orders", "pizza_names")
    replace_table(ledger.daily_ledger(*tables), table_path)
    return read_table_at(spark, table_path)


def run_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{fresh_run_dir(spark, ledger.LEDGER_TABLE)}/{ledger.LEDGER_TABLE}"
    return store_daily_ledger(spark, data_dir, path)
