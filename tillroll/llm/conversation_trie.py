"""Conversations that begin alike, as a trie of their turns.

A node of the trie is a sequence of first turns that some conversation has.  It is
known by a 128-bit digest, which each conversation works out for all its prefixes.

Most prefixes occur only once, and so do all longer ones of the same conversation.
A count-min sketch of the digests finds them: it never counts too little, so an
estimate of one proves that a prefix has a single conversation.  Its node is then
complete where it stands.  Only prefixes that may be shared are shuffled and grouped.

Sums over a subtree need no walk through the trie.  Each conversation adds up its own
turns from its end to its start, and a node sums what its conversations have from its
depth on.  A turn that several conversations share counts for one of them only.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import checkpointed
from tillroll.llm.words import word_count

# Turns of one conversation that a task adds up; longer ones are cut.
SLICE_TURNS = 4096
# Counters of the sketch for each prefix, and the most in one row of it.
COUNTERS_PER_PREFIX = 16
MOST_COUNTERS = 2**26
_PART = 2**16
# A prefix with more than this share of all rows is joined without a shuffle.
HOT_SHARE = 1000

_KEYS = ["key", "check"]
_PARENT = ["parent_key", "parent_check"]


def running_totals(
    rows: DataFrame, place: Column, amounts: Mapping[str, Column], total: Callable = F.sum, ties: tuple[str, ...] = ()
) -> DataFrame:
    """``rows`` of conversations with running totals in the order of ``place``, the own row included.

    A conversation is added up in slices of ``SLICE_TURNS`` places, so even a very long
    one is spread over many tasks.  ``total`` is ``F.sum`` or ``F.bit_xor``.
    """
    part = F.coalesce(F.floor(place / SLICE_TURNS).cast("long"), F.lit(-(2**62)))
    sliced = rows.withColumn("_place", place).withColumn("_slice", part)
    earlier = Window.partitionBy("conv_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy("conv_id", "_slice").agg(*[total(a).alias(name) for name, a in amounts.items()])
        .select("conv_id", "_slice", *[total(name).over(earlier).alias(f"_{name}") for name in amounts])
        .where(" or ".join(f"_{name} is not null" for name in amounts))
    )
    inside = (
        Window.partitionBy("conv_id", "_slice").orderBy("_place", *ties)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = (lambda a, b: a + b) if total is F.sum else (lambda a, b: a.bitwiseXOR(b))
    result = sliced.join(starts, ["conv_id", "_slice"], "left")
    return result.select(
        *rows.columns,
        *[joined(F.coalesce(f"_{name}", F.lit(0)), total(a).over(inside)).alias(name) for name, a in amounts.items()],
    )


def placed_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, role, text`` of all turns, numbered from 1 in the order of ``turn``.

    Turns without a number come first; turns with equal numbers are ordered by role
    and text.  Null roles and texts become empty.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    )
    placed = running_totals(turns, F.col("turn"), {"depth": F.lit(1)}, ties=("role", "text"))
    return placed.select("conv_id", "depth", "role", "text")


def _count(width: int):
    """Counters of the digests in one partition, which stop at two, in compressed parts."""

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = np.zeros((len(_KEYS), width), dtype=np.uint8)
        for frame in frames:
            for row, name in enumerate(_KEYS):
                cells, found = np.unique(frame[name].to_numpy() & (width - 1), return_counts=True)
                counters[row, cells] = np.minimum(counters[row, cells] + found, 2)
        parts = counters.reshape(-1, _PART)
        used = np.flatnonzero(parts.any(axis=1))
        for part in used.tolist():
            yield pd.DataFrame({"part": [part], "counters": [zlib.compress(parts[part].tobytes(), 1)]})

    return count


def _add_up(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each part of the sketch, one bit for every counter that reaches two; parts come sorted."""
    current, total = None, np.empty(0, np.uint8)
    finished = lambda: pd.DataFrame({"part": [current], "repeated": [np.packbits(total >= 2).tobytes()]})
    for frame in frames:
        for part, counters in zip(frame["part"], frame["counters"]):
            cells = np.frombuffer(zlib.decompress(counters), dtype=np.uint8)
            if part == current:
                total = np.minimum(total + cells, 2)
                continue
            if current is not None:
                yield finished()
            current, total = part, cells
    if current is not None:
        yield finished()


def repeated_digests(digests: DataFrame) -> Callable[[str, str], Column]:
    """A column function: whether a digest of ``digests(key, check)`` may occur more than once.

    False is a proof.  The sketch grows with the number of digests up to two rows of
    ``MOST_COUNTERS``, of which one bit each, 16 MB, is sent to every worker.
    """
    wanted = COUNTERS_PER_PREFIX * digests.count()
    width = min(max(_PART, 1 << wanted.bit_length()), MOST_COUNTERS)
    bits = np.zeros((len(_KEYS) * width // _PART, _PART // 8), dtype=np.uint8)
    for row in (
        digests.select(*_KEYS).mapInPandas(_count(width), "part int, counters binary")
        .repartition("part").sortWithinPartitions("part")
        .mapInPandas(_add_up, "part int, repeated binary").toLocalIterator()
    ):
        bits[row["part"]] = np.frombuffer(row["repeated"], dtype=np.uint8)
    sent = digests.sparkSession.sparkContext.broadcast(bits.reshape(len(_KEYS), -1))

    @F.pandas_udf("boolean")
    def repeated(key: pd.Series, check: pd.Series) -> pd.Series:
        found = np.ones(len(key), dtype=bool)
        for row, values in zip(sent.value, (key, check)):
            cells = values.to_numpy() & (width - 1)
            found &= (row[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
        return pd.Series(found)

    return repeated


def _hash_ends(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the id lists of each node, joined by commas; the lists come sorted by node and place."""
    current, digest = None, None
    finished = lambda: pd.DataFrame([(*current, digest.hexdigest())], columns=[*_KEYS, "ends_sha256"])
    for frame in frames:
        for *node, ids in zip(*[frame[name] for name in _KEYS], frame["ids"]):
            if node == current:
                digest.update(b"," + ids.encode())
                continue
            if current is not None:
                yield finished()
            current, digest = node, hashlib.sha256(ids.encode())
    if current is not None:
        yield finished()


def _with_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: int) -> DataFrame:
    """``rows`` joined with the group that ``keys`` name; all have one.

    At most ``HOT_SHARE`` groups have more than that share of the ``size`` members, and
    these are sent to the rows.
    """
    groups = groups.toDF(*keys, *groups.columns[len(keys) :])
    is_hot = F.col("n_convs") * HOT_SHARE > size
    sent = rows.join(F.broadcast(groups.where(is_hot)), keys, "left")
    found = F.col("n_convs").isNotNull()
    return sent.where(found).unionByName(
        sent.where(~found).select(*rows.columns).join(groups.where(~is_hot), keys)
    )


def conversation_trie(conversations: DataFrame, all_ids: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``conversations(conv_id, turn, role, text)``.

    A node of depth ``d`` is a different sequence of ``d`` first turns, compared by role
    and text; the root, of depth 0, has none.  ``all_ids(conv_id)`` may name
    conversations without a turn, which belong to the root.  Returns for each node:

    - ``conv_id``: the smallest id of its conversations; with ``depth`` it names the node
    - ``parent_conv_id``: that of the node one turn shorter; null for the root
    - ``n_convs``, ``n_children``: its conversations, and the nodes one turn longer
    - ``n_leaves``: nodes without children in its subtree, itself included
    - ``saved_tokens``: words that need not be read again where turns are shared: over
      the subtree, the words of a node's last text for all its conversations but one
    - ``ends_sha256``: hash of the ids that end there, ascending and joined by commas

    Turns are ordered as in :func:`placed_turns`.  Rows without ``conv_id`` and other
    columns are ignored, repeated rows are turns of their own, and without any
    conversation there is no node.
    """
    turns = placed_turns(conversations).select(
        "conv_id", "depth", word_count(F.col("text")).alias("words"),
        *[F.xxhash64(F.lit(row), "depth", "role", "text").alias(f"own_{name}") for row, name in enumerate(_KEYS)],
    )
    turns = checkpointed(turns)
    prefixes = running_totals(turns, F.col("depth"), {n: F.col(f"own_{n}") for n in _KEYS}, F.bit_xor)
    lengths = turns.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    prefixes = checkpointed(
        prefixes.join(lengths.withColumn("ends", F.lit(True)), ["conv_id", "depth"], "left").select(
            "conv_id", "depth", *_KEYS,
            *[F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(parent) for k, parent in zip(_KEYS, _PARENT)],
            "words", F.coalesce("ends", F.lit(False)).alias("ends"),
        )
    )
    repeated = repeated_digests(prefixes)
    known = prefixes.withColumn("shared", repeated(*_KEYS)).withColumn(
        "parent_shared", (F.col("depth") == 1) | repeated(*_PARENT)
    )
    ids = lengths.select("conv_id", F.lit(False).alias("ends"))
    if all_ids is not None:
        silent = all_ids.select("conv_id").where("conv_id is not null").distinct().join(lengths, "conv_id", "left_anti")
        ids = ids.unionByName(silent.withColumn("ends", F.lit(True)))
    nothing = {name: F.lit(0).cast("long") for name in ("depth", *_KEYS, *_PARENT, "words")}
    roots = ids.withColumns({**nothing, "shared": F.lit(True), "parent_shared": F.lit(False)})
    known = checkpointed(known.unionByName(roots))

    shared, alone = known.where("shared"), known.where("not shared")
    size = shared.count()
    groups = checkpointed(
        shared.groupBy(*_KEYS).agg(
            F.min("conv_id").alias("first_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends")
        )
    )
    # Each conversation's share in what its nodes save, and in their leaves.
    others = _with_groups(shared, groups, _KEYS, size)
    is_first = F.col("conv_id") == F.col("first_id")
    shares = others.select(
        *known.columns, F.when(is_first, 0).otherwise(F.col("words")).alias("saved"),
        (F.col("ends") & is_first & (F.col("n_ends") == F.col("n_convs"))).cast("long").alias("leaf"),
    ).unionByName(alone.where("ends").select("*", F.lit(0).alias("saved"), F.lit(1).alias("leaf")))
    onward = {"saved_tokens": F.col("saved"), "n_leaves": F.col("leaf")}
    nodes = checkpointed(
        running_totals(shares, -F.col("depth"), onward).where("shared").groupBy(*_KEYS).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
            *[F.first(name).alias(name) for name in ("depth", *_PARENT, "parent_shared")],
            *[F.sum(name).alias(name) for name in onward],
        )
    )

    block = F.floor(F.col("conv_id") / SLICE_TURNS)
    id_list = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ends = (
        shared.where("ends").groupBy(*_KEYS, block.alias("block")).agg(id_list.alias("ids"))
        .repartition(*_KEYS).sortWithinPartitions(*_KEYS, "block")
        .mapInPandas(_hash_ends, "key long, check long, ends_sha256 string")
    )
    complete = alone.select(
        "conv_id", "depth", *_PARENT, "parent_shared", F.lit(1).cast("long").alias("n_convs"),
        (~F.col("ends")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.sha2(F.when(F.col("ends"), F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256"),
    )
    below = nodes.where("parent_shared").select(*_PARENT).unionByName(alone.where("parent_shared").select(*_PARENT))
    children = below.groupBy(*_PARENT).agg(F.count("*").alias("n_children")).toDF(*_KEYS, "n_children")
    grouped = (
        nodes.join(children, _KEYS, "left").join(ends, _KEYS, "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
        .select(complete.columns)
    )
    both = grouped.unionByName(complete)
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    # A parent that is not shared is the conversation's own.
    own = both.where("not parent_shared").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    names = groups.select(*_KEYS, "first_id", F.col("n_convs"))
    joined = _with_groups(
        both.where("parent_shared").withColumnRenamed("n_convs", "members"), names, _PARENT, size
    ).drop("n_convs").withColumnsRenamed({"first_id": "parent_conv_id", "members": "n_convs"})
    return own.select(result).unionByName(joined.select(result))
