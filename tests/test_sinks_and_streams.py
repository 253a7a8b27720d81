"""Table sinks and stream restarts: all-or-nothing writes, no lost or doubled rows."""

from __future__ import annotations

import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.plans.delivery import ratings
from tillroll.sources import sinks
from tillroll.sources.tables import SCHEMAS
from tillroll.streaming import jobs


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tillroll-sinks-")


def _rows(df):
    def key(row):
        return tuple((v is None, "" if v is None else v) for v in row)

    return sorted((tuple(r) for r in df.collect()), key=key)


def test_create_table_as_fails_when_present(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    path = f"{scratch}/t"
    sinks.create_table_as(df, path)
    with pytest.raises(sinks.TableExistsError):
        sinks.create_table_as(df, path)
    assert _rows(sinks.read_table_at(spark, path)) == [(1, "a")]


def test_failed_create_leaves_no_table_and_rerun_succeeds(spark, scratch):
    path = f"{scratch}/t"
    bad = spark.range(10).select(F.assert_true(F.col("id") < 5).alias("x"))
    with pytest.raises(Exception):
        sinks.create_table_as(bad, path)
    assert not sinks.FileSystem(spark, path).exists(path)
    sinks.create_table_as(spark.range(3), path)
    assert sinks.read_table_at(spark, path).count() == 3


def test_append_batch_is_idempotent(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(1,), (1,)], "k int")
    assert sinks.append_batch(df, path, "s-0") is True
    assert sinks.append_batch(df, path, "s-0") is False
    assert sinks.append_batch(df, path, "s-1") is True
    assert sinks.read_table_at(spark, path, df.schema).count() == 4


def test_ratings_load_is_all_or_nothing(spark, scratch):
    path = f"{scratch}/ratings"
    schema = SCHEMAS["runner_ratings"]
    good = spark.createDataFrame([(1, 5, "ok", None), (2, None, "no rating", None)], schema)
    # An out-of-range rating, made up for the test.
    bad = spark.createDataFrame([(3, 6, "too high", None), (4, 3, "fine", None)], schema)
    ratings.load_ratings(good, path)
    with pytest.raises(sinks.BatchRejectedError) as rejected:
        ratings.load_ratings(bad, path)
    assert rejected.value.failing_count == 1
    assert _rows(rejected.value.failing_rows.select("order_id")) == [(3,)]
    assert _rows(ratings.read_ratings(spark, path).select("order_id", "rating")) == [(1, 5), (2, None)]


def test_new_ratings_table_starts_empty(spark, scratch):
    path = f"{scratch}/ratings"
    schema = SCHEMAS["runner_ratings"]
    bad = spark.createDataFrame([(3, 0, "zero", None)], schema)
    assert ratings.load_ratings_report(spark, bad, path).count() == 0


def _split_table(data_dir: str, name: str, target: str, parts: int) -> list[str]:
    """Copy a table as ``parts`` files named for the stream source, returning their names."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        file = f"{name}-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), f"{target}/{file}")
        files.append(file)
    return files


@pytest.mark.parametrize(
    "table,start,totals,batch_rows",
    [
        ("diner_purchases", "diner_points_stream", "diner_points_totals", "points"),
        ("runner_orders", "runner_status_stream", "runner_status_totals", "status"),
        ("customer_orders", "order_lines_hourly_stream", "hourly_totals", "hourly"),
    ],
)
def test_stream_restart_counts_every_row_once(spark, data_root, scratch, table, start, totals, batch_rows):
    from tillroll.plans import loyalty
    from tillroll.sources.tables import read_table

    data_dir = f"{data_root}/sf0.001"
    staged = tempfile.mkdtemp(prefix="tillroll-staged-")
    files = _split_table(data_dir, table, staged, 3)
    source = tempfile.mkdtemp(prefix="tillroll-source-")
    work = f"{scratch}/work"
    menu = read_table(spark, data_dir, "menu")

    def run_once():
        if start == "diner_points_stream":
            jobs.diner_points_stream(spark, source, menu, work)
        else:
            getattr(jobs, start)(spark, source, work)

    # Files arrive one at a time; the job is stopped and restarted in between.
    for file in files:
        shutil.copy(f"{staged}/{file}", f"{source}/{file}")
        run_once()
    run_once()
    got = getattr(jobs, totals)(spark, work)
    if batch_rows == "points":
        want = loyalty.points(read_table(spark, data_dir, "diner_purchases"), menu)
    elif batch_rows == "status":
        runner_orders = read_table(spark, data_dir, "runner_orders").distinct()
        want = runner_orders.groupBy("runner_id").agg(
            F.count(F.lit(1)).alias("total_orders"),
        )
        got = got.select("runner_id", "total_orders")
    else:
        lines = read_table(spark, data_dir, "customer_orders")
        want = lines.groupBy(F.window("order_time", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("pizzas_ordered"), F.count_distinct("order_id").alias("orders")
        )
    assert _rows(got) == _rows(want)


def test_ratings_and_weekly_sales_streams_resume(spark, data_root, scratch):
    from tillroll.plans.sales import clean_weekly_sales
    from tillroll.sources.tables import CLEAN_WEEKLY_SALES, read_table

    data_dir = f"{data_root}/sf0.001"
    for table in ("runner_ratings", "weekly_sales"):
        staged = tempfile.mkdtemp(prefix="tillroll-staged-")
        source = tempfile.mkdtemp(prefix="tillroll-source-")
        files = _split_table(data_dir, table, staged, 2)
        for file in files:
            shutil.copy(f"{staged}/{file}", f"{source}/{file}")
            if table == "runner_ratings":
                jobs.ratings_stream(spark, source, f"{scratch}/ratings", f"{scratch}/rejected", f"{scratch}/ck-r")
            else:
                jobs.weekly_sales_clean_stream(spark, source, f"{scratch}/clean", f"{scratch}/ck-w")
    raw = read_table(spark, data_dir, "runner_ratings")
    kept = sinks.read_table_at(spark, f"{scratch}/ratings", SCHEMAS["runner_ratings"])
    rejected = sinks.read_table_at(spark, f"{scratch}/rejected", SCHEMAS["runner_ratings"])
    assert _rows(kept) == _rows(raw.filter(F.col("rating").isNull() | F.col("rating").between(1, 5)))
    assert _rows(rejected) == _rows(raw.filter(~F.col("rating").between(1, 5)))
    clean = sinks.read_table_at(spark, f"{scratch}/clean", CLEAN_WEEKLY_SALES)
    assert _rows(clean) == _rows(clean_weekly_sales(read_table(spark, data_dir, "weekly_sales")))


def test_approximate_counts_stay_within_bounds(spark, data_root):
    from tillroll.plans import delivery, loyalty

    data_dir = f"{data_root}/sf0.01"
    exact = delivery.run_order_count(spark, data_dir).first()[0]
    approx = delivery.run_order_count_approx(spark, data_dir).first()[0]
    assert abs(approx - exact) <= 0.05 * exact
    both = loyalty.run_visit_days_approx(spark, data_dir).join(loyalty.run_visit_days(spark, data_dir), "customer_id")
    off = both.filter(
        F.abs(F.col("visit_days_approx") - F.col("visit_days"))
        > F.greatest(F.lit(1.0), F.col("visit_days") * 0.05)
    )
    assert off.count() == 0
    assert both.count() == loyalty.run_visit_days(spark, data_dir).count()


def test_replace_table_replaces_and_accepts_appends(spark, scratch):
    path = f"{scratch}/t"
    sinks.replace_table(spark.createDataFrame([(1,), (2,)], "k int"), path)
    sinks.replace_table(spark.createDataFrame([(3,)], "k int"), path)
    assert _rows(sinks.read_table_at(spark, path)) == [(3,)]
    sinks.append_batch(spark.createDataFrame([(4,)], "k int"), path, "later")
    assert _rows(sinks.read_table_at(spark, path)) == [(3,), (4,)]
