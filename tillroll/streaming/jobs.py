"""Structured Streaming jobs that keep running reports as rows arrive.

Every job reads its table as a file stream with the declared schema and keeps
its progress in a checkpoint folder, so a stopped job restarts where it left
off.  Outputs are written with ``foreachBatch`` as one ``load=s<stream>-<batch>``
folder per micro-batch, committed by a single rename: a batch that is
replayed after a failure finds its folder already committed and writes
nothing, so no row is lost or counted twice.

Running totals are kept as per-batch partial aggregates (one row per key and
batch, combined map-side inside the batch) rather than as an ever-growing
state store; the current totals are one more aggregate over the partials.
Late rows simply land in a later batch and still count, with no watermark
that would drop them.  Only the runner status job keeps state: the exact
de-duplication of re-sent rows, which must remember every row it has seen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import percentage
from tillroll.plans.delivery.common import not_cancelled
from tillroll.plans.delivery.ratings import RATING_COLUMNS, RATINGS_SCHEMA, rating_rule
from tillroll.plans.loyalty import BONUS_ITEM, points_earned
from tillroll.plans.sales import clean_weekly_sales
from tillroll.session import fresh_run_dir
from tillroll.sources.sinks import append_batch, read_table_at, rule_failures
from tillroll.sources.tables import CLEAN_WEEKLY_SALES, read_table, schema_of, stream_table


def _stream_tag(checkpoint: str) -> str:
    """A stable name for one stream's batches, derived from its checkpoint folder."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def run_to_completion(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, str], None],
) -> None:
    """Process everything available now, in micro-batches, then stop.

    ``write_batch(batch, load_id)`` writes one micro-batch; ``load_id`` is
    unique per stream and batch and repeats only when the same batch is
    replayed.  The same call with the same checkpoint later resumes with the
    rows that arrived since.
    """
    tag = _stream_tag(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"s{tag}-{batch_id}")

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


# Loyalty points ---------------------------------------------------------------


def diner_points_stream(
    spark: SparkSession, data_dir: str, menu: DataFrame, work_dir: str, bonus_item: str = BONUS_ITEM
) -> None:
    """Add the points of newly arrived purchases to the running totals in ``work_dir``."""
    purchases = stream_table(spark, data_dir, "diner_purchases")
    priced = purchases.join(menu.select("product_id", "product_name", "price"), "product_id")
    earned = priced.select(
        "customer_id", points_earned(F.col("product_name"), F.col("price"), bonus_item).alias("points")
    )

    def write(batch: DataFrame, load_id: str) -> None:
        partial = batch.groupBy("customer_id").agg(F.sum("points").alias("points"))
        append_batch(partial, f"{work_dir}/partials", load_id)

    run_to_completion(earned, f"{work_dir}/checkpoint", write)


def diner_points_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current points per customer -> ``customer_id, total_points``."""
    partials = read_table_at(spark, f"{work_dir}/partials", schema_of(("customer_id", "string"), ("points", "bigint")))
    return partials.groupBy("customer_id").agg(F.sum("points").cast("bigint").alias("total_points"))


def run_diner_points_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_run_dir(spark, "diner_points_stream")
    diner_points_stream(spark, data_dir, read_table(spark, data_dir, "menu"), work)
    return diner_points_totals(spark, work)


# Hourly order volume -----------------------------------------------------------


def order_lines_hourly_stream(spark: SparkSession, data_dir: str, work_dir: str) -> None:
    """Count newly arrived order lines into their clock hour."""
    lines = stream_table(spark, data_dir, "customer_orders")
    hourly = lines.select(
        F.window("order_time", "1 hour").start.alias("window_start"), "order_id"
    )

    def write(batch: DataFrame, load_id: str) -> None:
        partial = batch.groupBy("window_start", "order_id").agg(F.count(F.lit(1)).alias("lines"))
        append_batch(partial, f"{work_dir}/partials", load_id)

    run_to_completion(hourly, f"{work_dir}/checkpoint", write)


def hourly_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current counts per hour -> ``window_start, pizzas_ordered, orders``."""
    partials = read_table_at(
        spark, f"{work_dir}/partials", schema_of(("window_start", "timestamp_ntz"), ("order_id", "bigint"), ("lines", "bigint"))
    )
    return partials.groupBy("window_start").agg(
        F.sum("lines").cast("bigint").alias("pizzas_ordered"),
        F.count_distinct("order_id").alias("orders"),
    )


def run_order_lines_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_run_dir(spark, "order_lines_hourly_stream")
    order_lines_hourly_stream(spark, data_dir, work)
    return hourly_totals(spark, work)


# Runner status -----------------------------------------------------------------


def runner_status_stream(spark: SparkSession, data_dir: str, work_dir: str) -> None:
    """Count newly arrived runner rows per runner, dropping exact re-sends across the stream."""
    rows = stream_table(spark, data_dir, "runner_orders").dropDuplicates()

    def write(batch: DataFrame, load_id: str) -> None:
        partial = batch.groupBy("runner_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(not_cancelled()).alias("kept")
        )
        append_batch(partial, f"{work_dir}/partials", load_id)

    run_to_completion(rows, f"{work_dir}/checkpoint", write)


def runner_status_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """-> ``runner_id, total_orders, not_cancelled_orders, success_percentage``"""
    partials = read_table_at(
        spark, f"{work_dir}/partials", schema_of(("runner_id", "bigint"), ("rows", "bigint"), ("kept", "bigint"))
    )
    totals = partials.groupBy("runner_id").agg(
        F.sum("rows").cast("bigint").alias("total_orders"),
        F.sum("kept").cast("bigint").alias("not_cancelled_orders"),
    )
    return totals.withColumn(
        "success_percentage", percentage("not_cancelled_orders", "total_orders")
    )


def run_runner_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_run_dir(spark, "runner_status_stream")
    runner_status_stream(spark, data_dir, work)
    return runner_status_totals(spark, work)


# Ratings -----------------------------------------------------------------------


def ratings_stream(spark: SparkSession, data_dir: str, ratings_path: str, rejected_path: str, checkpoint: str) -> None:
    """Append each arriving rating to ``ratings`` if it is valid, else to ``ratings_rejected``."""
    arriving = stream_table(spark, data_dir, "runner_ratings").select(*RATING_COLUMNS)

    def write(batch: DataFrame, load_id: str) -> None:
        batch.persist()
        try:
            append_batch(batch.filter(F.coalesce(rating_rule(), F.lit(True))), ratings_path, load_id)
            append_batch(rule_failures(batch, rating_rule()), rejected_path, load_id)
        finally:
            batch.unpersist()

    run_to_completion(arriving, checkpoint, write)


def run_ratings_stream_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_run_dir(spark, "ratings_stream_validated")
    ratings_path, rejected_path = f"{work}/ratings", f"{work}/ratings_rejected"
    ratings_stream(spark, data_dir, ratings_path, rejected_path, f"{work}/checkpoint")
    return read_table_at(spark, ratings_path, RATINGS_SCHEMA)


# Weekly sales --------------------------------------------------------------------


def weekly_sales_clean_stream(spark: SparkSession, data_dir: str, table_path: str, checkpoint: str) -> None:
    """Clean arriving weekly sales records and append them to the table at ``table_path``."""
    clean = clean_weekly_sales(stream_table(spark, data_dir, "weekly_sales"))

    def write(batch: DataFrame, load_id: str) -> None:
        append_batch(batch, table_path, load_id)

    run_to_completion(clean, checkpoint, write)


def run_weekly_sales_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_run_dir(spark, "weekly_sales_clean_stream")
    table = f"{work}/clean_weekly_sales"
    weekly_sales_clean_stream(spark, data_dir, table, f"{work}/checkpoint")
    return read_table_at(spark, table, CLEAN_WEEKLY_SALES)
