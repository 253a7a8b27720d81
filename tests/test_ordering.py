"""Reports that promise a row order return their rows in that order."""

from __future__ import annotations

import pytest

from tillroll.plans import delivery, sales

ORDERED = [
    (delivery.run_hourly_volume, "order_hour"),
    (delivery.run_weekday_volume, "order_day"),
    (delivery.run_weekly_signups, "week_start"),
    (sales.run_missing_weeks, "week_number"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,column", ORDERED, ids=[c for _, c in ORDERED])
def test_rows_come_in_order(spark, data_root, folder, job, column):
    values = [r[column] for r in job(spark, f"{data_root}/{folder}").collect()]
    present = [v for v in values if v is not None]
    assert present == sorted(present)
    assert values[: len(present)] == present, "NULL keys sort last"
