"""Pizzas ordered together, with shares worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from tillroll.plans.delivery import orders


def test_pairs_are_counted_once_per_order(spark):
    # Orders 1 and 2 hold both pizzas, 3 and 4 one each; pizza 99 has no name, so order 5 does not count.
    lines = spark.createDataFrame(
        [(1, 1), (1, 2), (2, 2), (2, 1), (2, 1), (3, 1), (4, 3), (5, 99), (4, 99), (3, None)],
        "order_id long, pizza_id long",
    )
    names = spark.createDataFrame([(1, "Plain"), (2, "Hot"), (3, "Green")], "pizza_id long, pizza_name string")
    found = [tuple(r) for r in orders.pizza_pairs(lines, names).collect()]
    # 2 of 3 orders with pizza 1, 2 of 2 with pizza 2; lift is 2 * 4 / (3 * 2).
    assert found == [(1, 2, "Plain", "Hot", 2, Decimal("66.67"), Decimal("100.00"), Decimal("1.3333"))]
    assert orders.pizza_pairs(lines.limit(0), names).collect() == []
