"""Alerts for orders that are not picked up in time, from two streams.

Order lines and runner rows arrive independently, in any order and with delays.  Each
stream adds what it learns about its orders to a table: when they were placed, and when
they were picked up first.  :func:`report_late_pickups` joins both and reports the orders
whose limit has passed.  Reports are kept, so none is made twice, and both streams go on
from their checkpoints after a stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import parse_timestamp_text
from tillroll.session import fresh_run_dir
from tillroll.sources.sinks import append_batch, read_table_at
from tillroll.sources.tables import schema_of, stream_table
from tillroll.streaming.jobs import run_to_completion

LIMIT_MINUTES = 30
ALERTS = schema_of(("order_id", "bigint"), ("order_time", "timestamp_ntz"), ("due_time", "timestamp_ntz"))


def _earliest(spark: SparkSession, path: str, column: str) -> DataFrame:
    table = read_table_at(spark, path, schema_of(("order_id", "bigint"), (column, "timestamp_ntz")))
    return table.groupBy("order_id").agg(F.min(column).alias(column))


def read_orders_and_pickups(spark: SparkSession, data_dir: str, work_dir: str) -> None:
    """Take in the order lines and runner rows that arrived since the last call."""
    placed = stream_table(spark, data_dir, "customer_orders").select("order_id", "order_time")
    pickup = parse_timestamp_text("pickup_time").alias("pickup_time")
    picked = stream_table(spark, data_dir, "runner_orders").select("order_id", pickup).where("pickup_time is not null")
    for name, column, arriving in (("orders", "order_time", placed), ("pickups", "pickup_time", picked)):

        def write(batch: DataFrame, load_id: str, name: str = name, column: str = column) -> None:
            append_batch(batch.groupBy("order_id").agg(F.min(column).alias(column)), f"{work_dir}/{name}", load_id)

        run_to_completion(arriving, f"{work_dir}/checkpoint-{name}", write)


def report_late_pickups(
    spark: SparkSession, work_dir: str, now: dt.datetime | None = None, limit_minutes: int = LIMIT_MINUTES
) -> DataFrame:
    """Report every order whose limit has passed by ``now`` without a pickup, once.

    Returns all alerts so far -> ``order_id, order_time, due_time``.  A row that comes in
    after its order was reported does not take the alert back, so call this when both
    feeds are up to date.
    """
    alerts = f"{work_dir}/alerts"
    due = (F.col("order_time") + F.expr(f"INTERVAL '{limit_minutes}' MINUTE")).alias("due_time")
    clock = F.lit(now or dt.datetime.now()).cast("timestamp_ntz")
    late = (
        _earliest(spark, f"{work_dir}/orders", "order_time").select("order_id", "order_time", due)
        .where(F.col("due_time") < clock)
        .join(_earliest(spark, f"{work_dir}/pickups", "pickup_time"), "order_id", "left")
        .where("pickup_time is null or pickup_time > due_time").drop("pickup_time")
        .join(read_table_at(spark, alerts, ALERTS).select("order_id"), "order_id", "left_anti")
    )
    append_batch(late, alerts)
    return read_table_at(spark, alerts, ALERTS)


def run_late_pickup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_run_dir(spark, "late_pickup_alerts")
    read_orders_and_pickups(spark, data_dir, work)
    return report_late_pickups(spark, work)
