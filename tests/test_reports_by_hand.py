"""Reports, table edits and streams against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators.sequences import seq_delete_at, seq_insert_at, seq_longest_run
from tillroll.plans import sales
from tillroll.plans.delivery.common import line_tokens
from tillroll.plans.delivery.pricing import profit
from tillroll.plans.delivery.ratings import load_ratings_report
from tillroll.plans.loyalty import promo_points, spend_before_join
from tillroll.sources.sinks import read_table_at, replace_table
from tillroll.sources.tables import rows_as_table, stream_table
from tillroll.streaming import jobs

NOON = dt.datetime(2021, 1, 1, 12)
LATER = dt.datetime(2021, 1, 1, 12, 5)


@pytest.fixture
def orders(spark):
    """One order whose lines disagree on the time, one cancelled, and one re-sent runner row."""
    lines = spark.createDataFrame(
        [(1, 10, 1, NOON), (1, 10, 2, NOON), (1, 10, 1, LATER), (2, 11, 1, NOON)],
        "order_id long, customer_id long, pizza_id long, order_time timestamp_ntz",
    )
    picked = (1, 7, "2021-01-01 12:15:00", "10km", "20 minutes", None)
    runner_orders = spark.createDataFrame(
        [picked, picked, (2, 7, "null", "null", "null", "Restaurant Cancellation")],
        "order_id long, runner_id long, pickup_time string, distance string, duration string, cancellation string",
    )
    return lines, runner_orders


def test_member_sums_count_repeated_purchases(spark):
    day = dt.date(2021, 1, 5)
    purchases = spark.createDataFrame(
        [("A", day, 1)] * 50 + [("A", dt.date(2021, 1, 11), 2), ("GUEST", day, 1)],
        "customer_id string, order_date date, product_id long",
    )
    menu = spark.createDataFrame([(1, "sushi", 10), (2, "curry", 15)], "product_id long, product_name string, price int")
    members = spark.createDataFrame([("A", dt.date(2021, 1, 10))], "customer_id string, join_date date")
    assert [tuple(r) for r in spend_before_join(purchases, menu, members).collect()] == [("A", 50, 500)]
    # 50 sushi before joining at 200 points, one curry in the first week at twice 150.
    assert [tuple(r) for r in promo_points(purchases, menu, members).collect()] == [("A", 50 * 200 + 300)]


def test_sequence_edits_need_no_join(spark):
    seqs = spark.createDataFrame([(1, 0, 4), (1, 1, 5), (2, 0, 6)], "seq_id long, pos int, value int")
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(seq_delete_at(seqs, 1)) == [(1, 0, 4), (2, 0, 6)]
    assert rows(seq_delete_at(seqs, -1)) == rows(seqs)
    assert rows(seq_insert_at(seqs, 1, 9)) == [(1, 0, 4), (1, 1, 9), (1, 2, 5), (2, 0, 6)]
    assert (2, 1, 9) in rows(seq_insert_at(seqs, 1, 9, allow_append=True))
    assert "Join" not in seq_insert_at(seqs, 1, 9)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replaced_table_has_only_the_new_rows(spark, tmp_path, mode):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        for rows in ([(1,), (2,)], [(3,), (4,), (5,)]):
            replace_table(spark.createDataFrame(rows, "k int"), f"{tmp_path}/t")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert sorted(r.k for r in read_table_at(spark, f"{tmp_path}/t").collect()) == [3, 4, 5]


def test_all_rejected_ratings_are_kept_apart(spark, tmp_path):
    batch = rows_as_table(spark, "runner_ratings", [(n, 9, None, NOON) for n in range(30)] + [(99, 5, None, NOON)])
    assert load_ratings_report(spark, batch, f"{tmp_path}/ratings").count() == 0
    assert read_table_at(spark, f"{tmp_path}/ratings_rejected").count() == 30
    assert spark.read.parquet(f"{tmp_path}/ratings").schema["rating"].dataType.simpleString() == "int"


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/customer_orders.parquet").repartition(3).write.parquet(
        f"{tmp_path}/customer_orders.parquet"
    )
    rows = lambda folder: sorted(tuple(r) for r in jobs.run_order_lines_hourly_stream(spark, folder).collect())
    assert rows(str(tmp_path)) == rows(source) != []
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "runner_orders")


def test_profit_pays_runners_by_the_kilometre(spark, orders):
    names = spark.createDataFrame([(1, "Meatlovers"), (2, "Vegetarian")], "pizza_id long, pizza_name string")
    row = profit(*orders, names).first()
    assert (row.total_revenue, row.total_runner_payment, row.profit) == (34, Decimal("3"), Decimal("31"))


def test_longest_run_goes_on_across_blocks(spark):
    arrays = {1: [4, 7, 7, 2, 2], 2: [3, 5, 3], 3: [1, 1, 1, 1, 1, 1, 1], 4: [9, 8, 8, 8, 8, 8, 9, 9], 5: [0]}
    rows = [(seq, pos, value) for seq, values in arrays.items() for pos, value in enumerate(values)]
    table = spark.createDataFrame(rows, "seq_id long, pos int, value int")
    for block in (1, 2, 3, 100):
        found = {r[0]: tuple(r)[1:] for r in seq_longest_run(table, block).collect()}
        assert found == {1: (7, 1, 2), 2: (3, 0, 1), 3: (1, 0, 7), 4: (8, 1, 5), 5: (0, 0, 1)}


def test_reports_read_the_stored_table(spark, data_root, tmp_path):
    data_dir, path = f"{data_root}/sf0.01", f"{tmp_path}/clean_weekly_sales"
    first = sorted(map(str, sales.reports_from_store(spark, data_dir, path).collect()))
    again = sorted(map(str, sales.reports_from_store(spark, "/absent", path).collect()))
    assert again == first
    stored = sales.reports_from_store(spark, data_dir, path)
    for name, own in (
        ("sales_platform_share", sales.run_platform_share(spark, data_dir)),
        ("sales_top_retail_segments", sales.run_top_retail_segments(spark, data_dir)),
        ("sales_missing_weeks", sales.run_missing_weeks(spark, data_dir)),
    ):
        rows = stored.where(stored["report"] == name).select(*own.columns).collect()
        assert sorted(map(str, rows)) == sorted(map(str, own.collect()))


def test_lines_without_tokens_give_no_row(spark):
    lines = spark.createDataFrame([(1, "2, 3", None), (2, "null", "")], "order_id long, exclusions string, extras string")
    assert {tuple(r) for r in line_tokens(lines, "order_id").collect()} == {(1, "exclusions", "2"), (1, "exclusions", "3")}
