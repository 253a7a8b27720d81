"""Waits for pickup, kept as small summaries by order date and hour.

A summary is a quantile sketch: two of them merge into the sketch of both.  Orders of
further days add summaries; reports read those and no order again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import elapsed_micros, parse_timestamp_text
from tillroll.plans.delivery.common import runner_rows
from tillroll.sources.sinks import append_batch, read_table_at

WAITS_TABLE = "pickup_waits"
# Size of a sketch; estimates are then well within one percentage point of rank.
SKETCH_SIZE = 2000


def wait_summaries(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Waits of picked-up orders -> ``order_date, order_hour, orders, waits``, the last a sketch of minutes."""
    placed = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    pickups = runner_rows(runner_orders).select("order_id", parse_timestamp_text("pickup_time").alias("pickup"))
    minutes = elapsed_micros("order_time", "pickup") / F.lit(60_000_000.0)
    return (
        placed.join(pickups.where("pickup is not null"), "order_id")
        .groupBy(F.to_date("order_time").alias("order_date"), F.hour("order_time").alias("order_hour"))
        .agg(F.count("*").alias("orders"), F.kll_sketch_agg_double(minutes, SKETCH_SIZE).alias("waits"))
    )


def add_waits(lines: DataFrame, runner_orders: DataFrame, table_path: str, load_id: str | None = None) -> None:
    """Add the waits of further orders to the summaries at ``table_path``; a ``load_id`` is added once."""
    append_batch(wait_summaries(lines, runner_orders), table_path, load_id)


def pickup_quantiles(spark: SparkSession, table_path: str) -> DataFrame:
    """From the stored summaries -> ``order_hour, picked_up_orders, median_minutes, p95_minutes``."""
    merged = read_table_at(spark, table_path).groupBy("order_hour").agg(
        F.sum("orders").alias("picked_up_orders"), F.kll_merge_agg_double("waits", SKETCH_SIZE).alias("waits")
    )
    quantile = lambda rank: F.kll_sketch_get_quantile_double("waits", F.lit(rank))
    return merged.select(
        "order_hour", "picked_up_orders", quantile(0.5).alias("median_minutes"), quantile(0.95).alias("p95_minutes")
    )
