"""Tables that are kept up to date in steps: ratings, alerts, waits and the ledger."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations
from pathlib import Path

from tillroll.plans import delivery, sales
from tillroll.plans.delivery.current_ratings import current_ratings, merge_ratings
from tillroll.plans.delivery.waits import add_waits, pickup_quantiles
from tillroll.sources.tables import SCHEMAS, read_table, rows_as_table
from tillroll.streaming.alerts import read_orders_and_pickups, report_late_pickups

DAY = dt.datetime(2021, 3, 1)


def rows_of(frame):
    return sorted(map(str, frame.collect()))


def test_merging_ratings_in_any_batches_gives_the_same_table(spark, data_root, tmp_path):
    ratings = read_table(spark, f"{data_root}/odd", "runner_ratings").where("order_id % 3 = 0")
    whole = f"{tmp_path}/whole"
    merge_ratings(ratings, whole, parts=4)
    pieces = [ratings.where(f"abs(hash(rating_time, comment)) % 3 = {i}") for i in (2, 0, 1)]
    split = f"{tmp_path}/split"
    for piece in [*pieces, pieces[0]]:
        merge_ratings(piece, split, parts=4)
    assert rows_of(current_ratings(spark, split)) == rows_of(current_ratings(spark, whole)) != []
    assert merge_ratings(ratings, whole, parts=4) == []


def test_a_correction_rewrites_only_its_part(spark, tmp_path):
    rating = lambda order, stars, minute: (order, stars, None, DAY + dt.timedelta(minutes=minute))
    table = f"{tmp_path}/ratings"
    merge_ratings(rows_as_table(spark, "runner_ratings", [rating(i, 3, 5) for i in range(40)]), table, parts=8)
    files = lambda: {str(p): p.stat().st_mtime_ns for p in Path(table).rglob("*.parquet")}
    before = files()
    batch = [rating(7, 5, 9), rating(8, 1, 2), rating(9, 6, 9)]  # newer, older and out of range
    touched = merge_ratings(rows_as_table(spark, "runner_ratings", batch), table, parts=8)
    assert len(touched) == 1 and files().items() >= before.items()
    new = set(files()) - set(before)
    assert new and all(f"part={touched[0]}/" in path for path in new)
    assert {r.order_id: r.rating for r in current_ratings(spark, table).collect()} == {i: 5 if i == 7 else 3 for i in range(40)}
    assert not [p for p in Path(table).iterdir() if p.name.startswith("_")]


def test_late_pickups_are_reported_once_across_restarts(spark, tmp_path):
    minute = lambda n: DAY + dt.timedelta(minutes=n)
    data, work = tmp_path / "data", str(tmp_path / "work")

    def arrive(name, rows):
        rows_as_table(spark, name, rows).write.mode("append").parquet(f"{data}/{name}.parquet")

    line = lambda order, at: (order, 1, 1, None, None, minute(at))
    status = lambda order, pickup: (order, 1, pickup and str(minute(pickup)), None, None, None)
    arrive("customer_orders", [line(1, 0), line(2, 0), line(3, 0), line(3, 0), line(4, 50)])
    arrive("runner_orders", [status(1, 30), status(2, 31), status(2, 31), status(9, 1)])
    read_orders_and_pickups(spark, str(data), work)
    first = report_late_pickups(spark, work, now=minute(60))
    assert sorted(r.order_id for r in first.collect()) == [2, 3]
    arrive("customer_orders", [line(5, 55), line(2, 1)])
    arrive("runner_orders", [status(5, 60), (4, 1, "null", None, None, None)])
    for _ in range(2):  # a second call finds nothing new
        read_orders_and_pickups(spark, str(data), work)
        alerts = report_late_pickups(spark, work, now=minute(500)).collect()
        assert sorted(tuple(r) for r in alerts) == [(2, minute(0), minute(30)), (3, minute(0), minute(30)), (4, minute(50), minute(80))]


def test_quantiles_from_summaries_of_single_months(spark, data_root, tmp_path):
    lines, status = (read_table(spark, f"{data_root}/sf0.01", n) for n in ("customer_orders", "runner_orders"))
    for half in ("<", ">=", "<"):  # one load comes twice and counts once
        own = lines.where(f"order_time {half} '2021-07-01'")
        add_waits(own, status, f"{tmp_path}/waits", f"half{half == '<'}")
    waits = defaultdict(list)
    placed = {r.order_id: r.t for r in lines.groupBy("order_id").agg({"order_time": "min"}).toDF("order_id", "t").collect()}
    for row in delivery.run_typed_runner_orders(spark, f"{data_root}/sf0.01").collect():
        if row.pickup_time and row.order_id in placed:
            start = placed[row.order_id]
            waits[start.hour].append((row.pickup_time - start).total_seconds() / 60)
    found = pickup_quantiles(spark, f"{tmp_path}/waits").collect()
    assert {r.order_hour: r.picked_up_orders for r in found} == {hour: len(w) for hour, w in waits.items()}
    for row in found:
        own = waits[row.order_hour]
        for percent, value in ((50, row.median_minutes), (95, row.p95_minutes)):
            assert 100 * sum(w < value - 1e-9 for w in own) <= (percent + 1) * len(own)
            assert 100 * sum(w <= value + 1e-9 for w in own) >= (percent - 1) * len(own)


def test_forecasts_follow_their_series(spark, data_root):
    week = lambda i: (dt.date(2020, 1, 6) + dt.timedelta(weeks=i)).strftime("%d/%m/%y")
    sale = lambda region, i, amount: (week(i), region, "Retail", "C1", "New", 1, amount)
    rows = [sale("FLAT", i, 70) for i in range(12)] + [sale("SHORT", i, 5) for i in range(7)]
    forecast = lambda frame: sales.forecast(sales.clean_weekly_sales(frame)).collect()
    flat = forecast(rows_as_table(spark, "weekly_sales", rows))
    assert {r.region for r in flat} == {"FLAT"} and len(flat) == 8
    assert all(abs(r.forecast_sales - 70) < 1e-9 for r in flat)
    assert sorted(r.week_date for r in flat if r.kind == "next") == [dt.date(2020, 1, 6) + dt.timedelta(weeks=i) for i in range(12, 16)]
    raw = read_table(spark, f"{data_root}/sf0.01", "weekly_sales")
    once, twice = (sorted(forecast(raw.withColumn("sales", raw["sales"] * n)), key=str) for n in (1, 2))
    level = lambda rows: {(r.region, r.kind, r.week_date): r.forecast_sales for r in rows}
    assert all(abs(level(twice)[key] - 2 * value) < 1e-3 for key, value in level(once).items())
    weekly = defaultdict(dict)
    for r in sales.clean_weekly_sales(raw).groupBy("region", "week_date").sum("sales").collect():
        weekly[r[0]][r[1]] = r[2]
    mean = {region: sum(v for _, v in sorted(s.items())[:-4]) / (len(s) - 4) for region, s in weekly.items()}
    tests = [r for r in once if r.kind == "test"]
    assert sum(abs(r.error) for r in tests) <= 1.25 * sum(abs(mean[r.region] - r.actual_sales) for r in tests)


def test_ledger_after_more_orders_equals_a_first_run(spark, data_root, tmp_path):
    data, table = f"{data_root}/sf0.001", f"{tmp_path}/ledger"
    early = tmp_path / "early"
    for name in ("customer_orders", "runner_orders", "pizza_names"):
        rows = read_table(spark, data, name)
        (rows.where("order_id % 2 = 0") if "order_id" in SCHEMAS[name].names else rows).write.parquet(f"{early}/{name}.parquet")
    first = rows_of(delivery.store_daily_ledger(spark, str(early), table))
    again = rows_of(delivery.store_daily_ledger(spark, data, table))
    assert first != again == rows_of(delivery.run_daily_ledger(spark, data))
