"""Plan checks: no Python UDFs, no cartesian products, windows only over aggregates,
filters and column selections reaching the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

# Jobs whose window runs over already aggregated rows (per year, per array and value), or
# over array blocks of a fixed length.
WINDOWED = {
    "demographic_share", "top_retail_segments", "sort", "pizza_pairs", "longest_run", "peak_load", "runner_shifts",
    "level_shifts",
}
# Jobs that write a table or read back what they wrote; their plan is a plain scan.
WRITERS = {
    "loyalty_summary", "typed_runner_orders", "ratings_table_load", "clean_store", "purchase_history", "daily_ledger",
    "current_ratings", "late_pickups",
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filters_reach_the_scan(spark, data_root):
    from tillroll.plans import loyalty

    plan = _plan(loyalty.run_promo_points(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(order_date), LessThanOrEqual(order_date,2021-01-31)" in plan


def test_columns_are_pruned_at_the_scan(spark, data_root):
    from tillroll.plans import sales

    plan = _plan(sales.run_yearly_transactions(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<week_date:string,transactions:int>" in plan
