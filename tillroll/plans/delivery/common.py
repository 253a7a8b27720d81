"""Shared derivations of the pizza delivery tables.

``customer_orders`` has one row per pizza (a *line*) and no line id;
identical lines are real and each counts.  ``runner_orders`` has one row per
order as text from the runner app; an order's repeated rows are exact re-sent
copies, so keeping one row per ``order_id`` is the same as keeping distinct
rows, and it leaves the result hash-partitioned by ``order_id``, ready for
the join with the lines without another shuffle.

Three meanings of "delivered" select different orders and are kept apart:

* ``delivered``: cancellation is NULL or ``''``; the text ``'null'`` counts as
  cancelled.
* ``not_cancelled``: cancellation is NULL, ``''`` or ``'null'``.
* ``picked_up``: pickup_time is neither NULL nor ``'null'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    blank_to_null,
    is_missing_text,
    kilometres,
    parse_timestamp_text,
    split_tokens,
    whole_minutes,
)

# Kilometres are held with four decimal places.
KM_SCALE = 4


def delivered(cancellation: Column | str = "cancellation") -> Column:
    c = F.col(cancellation) if isinstance(cancellation, str) else cancellation
    return c.isNull() | (c == F.lit(""))


def not_cancelled(cancellation: Column | str = "cancellation") -> Column:
    c = F.col(cancellation) if isinstance(cancellation, str) else cancellation
    return delivered(c) | (c == F.lit("null"))


def picked_up(pickup_time: Column | str = "pickup_time") -> Column:
    return ~is_missing_text(pickup_time)


def runner_rows(runner_orders: DataFrame) -> DataFrame:
    """The distinct rows of the runner app: exact re-sent copies collapse.

    The rows are dealt by order first, which serves both this step and later joins.
    """
    return runner_orders.repartition("order_id").dropDuplicates()


def typed_runner_orders(runner_orders: DataFrame) -> DataFrame:
    """The runner app's text status as typed columns, one row per order.

    -> ``order_id, runner_id, pickup_time, distance_km, duration_minutes,
    cancellation, delivered, not_cancelled, picked_up``
    """
    return runner_rows(runner_orders).select(
        "order_id",
        "runner_id",
        parse_timestamp_text("pickup_time").alias("pickup_time"),
        kilometres("distance", 18, KM_SCALE).alias("distance_km"),
        whole_minutes("duration").alias("duration_minutes"),
        blank_to_null("cancellation").alias("cancellation"),
        delivered().alias("delivered"),
        not_cancelled().alias("not_cancelled"),
        picked_up().alias("picked_up"),
    )


def lines_of_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose order is among ``orders`` (a frame with ``order_id``)."""
    return lines.join(orders.select("order_id"), on="order_id", how="left_semi")


def delivered_orders(runner_orders: DataFrame) -> DataFrame:
    return runner_rows(runner_orders).filter(delivered())


def picked_up_orders(runner_orders: DataFrame) -> DataFrame:
    return runner_rows(runner_orders).filter(picked_up())


def topping_lookup(pizza_toppings: DataFrame) -> DataFrame:
    """Toppings keyed by their id written in decimal, the form tokens must match."""
    return pizza_toppings.select(
        F.col("topping_id").cast("string").alias("token"), "topping_name"
    )


def line_tokens(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per exclusion or extra token of every line.

    -> ``*keep, list_column, token``; ``list_column`` is ``'exclusions'`` or
    ``'extras'``.  Repeated tokens and identical lines each give a row.
    Each list is exploded in its own code-generated pass over the lines.
    """
    def tokens_of(column: str) -> DataFrame:
        return lines.select(
            *keep, F.lit(column).alias("list_column"), F.explode(split_tokens(column)).alias("token")
        )

    return tokens_of("exclusions").unionByName(tokens_of("extras"))
