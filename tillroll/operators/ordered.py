"""Totals along an order, such as running sums, that no single task has to walk through."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Places of one slice; a task orders the rows of a slice.
SLICE_PLACES = 4096


def totals_before(
    df: DataFrame,
    keys: Sequence[str],
    place: str,
    value: Column,
    name: str,
    total: Callable[[Column | str], Column] = F.sum,
    width: int = SLICE_PLACES,
) -> DataFrame:
    """``df`` with ``name``: the sum (or ``F.max``) of ``value`` over rows at smaller places of the same keys.

    ``place`` holds whole numbers.  They are cut into slices of ``width`` places; totals
    of whole slices are added up first, so a key that holds most rows is spread over
    many tasks.  Rows at one place do not count for each other, and the first ones get
    0 (NULL for a maximum).  Keys and places must not be NULL.
    """
    own = [*keys, "_slice"]
    sliced = df.withColumn("_slice", F.floor(F.col(place) / width)).withColumn("_value", value)
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(*own).agg(total("_value").alias("_total")).select(
        *own, total("_total").over(earlier).alias("_start")
    )
    inside = total("_value").over(
        Window.partitionBy(*own).orderBy(place).rangeBetween(Window.unboundedPreceding, -1)
    )
    none = F.lit(0)
    both = (
        F.greatest("_start", inside) if total is F.max else F.coalesce("_start", none) + F.coalesce(inside, none)
    )
    return sliced.join(starts, own).select(*df.columns, both.alias(name))
