"""Steps shared by the corpus operators: lineage cuts, runs of sorted rows, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import fresh_run_dir, shared_dir
from tillroll.sources.tables import table_path


# Rows of a few numbers each, 50 MB at most.
MOST_SENT_ROWS = 10**6


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the text corpus, with the columns that its files hold."""
    return spark.read.parquet(table_path(data_dir, name))


def checkpointed(frame: DataFrame) -> DataFrame:
    """The rows stored once in the cluster's shared checkpoint folder, so lost executors cost no rerun."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, but compressed, for rows that hold texts or tokens."""
    path = fresh_run_dir(frame.sparkSession, "rows")
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def sent_if_small(frame: DataFrame) -> DataFrame:
    """Stored narrow rows for a join: sent to every worker up to ``MOST_SENT_ROWS``, else joined by shuffling.

    Texts on the other side of the join then stay where they are.
    """
    return F.broadcast(frame) if frame.count() <= MOST_SENT_ROWS else frame


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``frame`` has."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(frame: DataFrame, column: str) -> DataFrame:
    """The rows, each with a number of its own in ``column``.

    They are stored first: numbers that are worked out again can come out differently.
    """
    return stored(frame.withColumn(column, F.monotonically_increasing_id()))


def has_own_ids(documents: DataFrame) -> bool:
    """Whether every row has an integer ``doc_id`` that no other row has."""
    if dict(documents.dtypes)["doc_id"] not in ("int", "bigint"):
        return False
    return documents.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty()


def one_of_each(documents: DataFrame, judge: Callable[[DataFrame], DataFrame], group: str) -> DataFrame:
    """One document of each group that ``judge`` names in its column ``group``.

    Where ids are repeated or missing, the rows are stored with a number of their own and
    judged under that; else they go by their ids and no text is copied.  The row with
    the smallest id stays, and one without id only where no other of its group has one.
    """
    name = free_name(documents, "_row")
    if has_own_ids(documents):
        rows = documents.withColumn(name, F.col("doc_id").cast("long"))
    else:
        rows = numbered(documents, name)
    judged = judge(rows.select(F.col(name).alias("doc_id"), "text"))
    others = checkpointed(
        judged.where("not kept").select(F.col("doc_id").alias("_row"), F.col(group).alias("_group"))
    )
    # A group goes by the number of its first row.
    firsts = others.select(F.col("_group").alias("_row"), "_group").distinct()
    members = others.unionByName(firsts).join(rows.select(F.col(name).alias("_row"), "doc_id"), "_row")
    staying = members.groupBy("_group").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "_row")).alias("best")
    ).select("best._row")
    dropped = members.select(F.col("_row").alias(name)).join(staying.toDF(name), name, "left_anti")
    return rows.join(sent_if_small(checkpointed(dropped)), name, "left_anti").select(documents.columns)


def worked_out_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed a single time however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sorted_runs(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut a stream of frames sorted by ``keys`` into one frame per key, across frame borders."""
    held: list[pd.DataFrame] = []
    held_key = None
    for frame in frames:
        if not len(frame):
            continue
        columns = [frame[k].to_numpy() for k in keys]
        changed = np.zeros(len(frame) - 1, dtype=bool)
        for column in columns:
            changed |= column[1:] != column[:-1]
        borders = [0, *(np.flatnonzero(changed) + 1).tolist(), len(frame)]
        for start, end in zip(borders, borders[1:]):
            key = tuple(column[start] for column in columns)
            if held and key != held_key:
                yield held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)
                held = []
            held_key = key
            held.append(frame.iloc[start:end])
    if held:
        yield held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable id for every node of an edge list ``(node, other)``.

    Alternates the large-star and small-star steps, which halve path lengths
    while every step stays a grouping with map-side minimum and a join, so a hub
    with very many neighbours is never gathered.  Returns ``node, component`` for
    all nodes except the smallest of each component.  Edges with a null end or
    from a node to itself say nothing and are ignored.
    """
    ends = edges.select(edges.columns[0], edges.columns[1]).toDF("node", "other")
    links = checkpointed(
        ends.where("node <> other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct()
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        nearest = _least_neighbour(both).select("node", F.least("node", "least").alias("least"))
        large = (
            both.where("other > node").join(nearest, "node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        )
        parents = large.join(_least_neighbour(large), "node")
        links = checkpointed(
            parents.select("node", F.col("least").alias("other"))
            .unionByName(
                parents.where("other <> least")
                .select(F.col("other").alias("node"), F.col("least").alias("other"))
            )
            .distinct()
        )
        reached = links.agg(
            F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        ).first()
        if reached == state:
            return links.select("node", F.col("other").alias("component"))
        state = reached


def running_sums(frame: DataFrame, group: str, key: str, amount: str) -> DataFrame:
    """``frame`` with ``before``: the sum of ``amount`` over earlier rows of the same group.

    Rows of a group are ordered by ``key``, a uniform 64-bit hash.  The key range
    of a group is cut into as many slices as the square root of its rows, so that
    neither a slice nor the list of slice totals grows faster than that, and one
    group may hold most of the table.  Group values must not be null,
    and few enough for one row each to be sent to every task.
    """
    slices = frame.groupBy(group).agg(F.ceil(F.sqrt(F.count("*"))).alias("_slices"))
    position = F.col(key).cast("double") / F.lit(2.0**64) + F.lit(0.5)
    sliced = frame.join(F.broadcast(slices), group).withColumn(
        "_slice", F.least(F.floor(position * F.col("_slices")), F.col("_slices") - 1)
    )
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(group, "_slice").agg(F.sum(amount).alias("_total"))
        .select(group, "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = (
        Window.partitionBy(group, "_slice").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.join(starts, [group, "_slice"])
        .withColumn("before", F.col("_start") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .drop("_slices", "_slice", "_start")
    )
