"""Relational building blocks shared by the analyses.

All of them are compositions of aggregates and equi-joins rather than windows
partitioned by a business key: a window puts every row of one key into one
task, so a walk-in account holding a third of all purchases would stall a
single executor.  Aggregates combine map-side first, and equi-joins on
(key, value) pairs spread a hot key over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def rows_at_extreme(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    pick: str = "min",
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Every row of ``df`` whose ``value`` is the smallest (or largest) for its keys.

    Ties keep all rows, and repeated rows stay repeated.  NULL values never
    win.  ``candidates`` (default ``df``) is where the extreme is looked for;
    the result is drawn from ``df``.  Implemented as an aggregate joined back
    on ``(keys, value)`` so a hot key is spread over many join partitions.
    """
    keys = _cols(keys)
    source = df if candidates is None else candidates
    agg = F.min(value) if pick == "min" else F.max(value)
    best = source.groupBy(*keys).agg(agg.alias(value)).filter(F.col(value).isNotNull())
    return df.join(best, on=[*keys, value], how="inner")


def asof_rows(
    facts: DataFrame,
    anchors: DataFrame,
    key: str,
    fact_time: str,
    anchor_time: str,
    direction: str = "forward",
) -> DataFrame:
    """As-of match of ``facts`` to the anchors of their key, keeping whole tied dates.

    ``forward``: the fact rows dated on the earliest ``fact_time`` on or after
    the key's ``anchor_time``.  ``backward``: the rows on the latest
    ``fact_time`` strictly before it.  A NULL anchor matches nothing.  The
    result has the fact columns plus ``anchor_time``.

    The anchors are joined to the distinct (key, time) pairs of the facts
    rather than to every fact row, so the large side is shuffled in full only
    once, for the final equi-join on (key, time), which spreads a hot key
    over its dates.
    """
    if direction not in ("forward", "backward"):
        raise ValueError(f"direction must be 'forward' or 'backward', not {direction!r}")
    moments = facts.select(key, fact_time).distinct()
    anchored = moments.join(anchors.select(key, anchor_time), on=key, how="inner")
    if direction == "forward":
        window = anchored.filter(F.col(fact_time) >= F.col(anchor_time))
        pick = F.min(fact_time)
    else:
        window = anchored.filter(F.col(fact_time) < F.col(anchor_time))
        pick = F.max(fact_time)
    best = window.groupBy(key, anchor_time).agg(pick.alias(fact_time))
    return facts.join(best, on=[key, fact_time], how="inner")


def top_rows(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a distributed take-ordered."""
    return df.orderBy(*order).limit(k)


def most_frequent(
    df: DataFrame, label: str, count_name: str, weight: str | None = None
) -> DataFrame:
    """The single ``label`` with the highest count (or summed ``weight``).

    A tie goes to the label first in binary string order.  No row when ``df``
    is empty.
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.groupBy(label).agg(measure.cast("bigint").alias(count_name))
    return top_rows(counts, 1, [F.col(count_name).desc(), F.col(label).asc_nulls_last()])


def signed_bag_difference(
    plus: DataFrame,
    minus: DataFrame,
    value: str,
    count_name: str = "copies",
    weight: str | None = None,
) -> DataFrame:
    """Bag difference ``plus EXCEPT ALL minus`` reported as counts per value.

    Each value keeps ``max(count in plus - count in minus, 0)`` copies; values
    with none left are dropped.  With ``weight`` each row stands for that many
    copies, so both sides can be pre-counted.  Summing signed counts in one
    aggregate avoids replicating rows the way a literal EXCEPT ALL does.
    """
    size = F.lit(1) if weight is None else F.col(weight)
    signed = plus.select(value, size.alias("_signed")).unionByName(
        minus.select(value, (-size).alias("_signed"))
    )
    return (
        signed.groupBy(value)
        .agg(F.sum("_signed").cast("bigint").alias(count_name))
        .filter(F.col(count_name) > 0)
    )


def not_in(df: DataFrame, column: str, other: DataFrame, other_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NOT IN ``other.other_column``, null-aware.

    As in SQL, one NULL on the right empties the result.  The right side is
    reduced to its distinct values first, since the planner broadcasts it.
    """
    values = other.select(F.col(other_column).alias("_v")).distinct()
    return df.filter(~F.col(column).isin(values))


def joined_names(entries: Column, separator: str = ", ") -> Column:
    """Join an array of strings in binary order; NULL when the array is empty."""
    return F.when(F.size(entries) > 0, F.array_join(F.sort_array(entries), separator))
