"""Exact duplicates through an extendible-hash index of the texts on shared files.

A directory maps the leading bits of a text's hash to a bucket.  It doubles until a
slot holds half a page of text on average.  A slot that holds more than a page is split
by up to eight bits more, each part as deep as it needs.  Copies of one text
cannot be split by hash: a bucket that stays too full is dealt over several pages.
The directory is as deep as the corpus needs, and only the full slots have rows in it.

A file of the index holds many pages, in order.  The task that reads a page owns its
keys: it chains the texts under a key and compares them byte by byte.  One text of each
group that may go on in another page is compared with the other pages.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import checkpointed, corpus_table, sent_if_small, sorted_runs
from tillroll.llm.words import normalised_gaps
from tillroll.session import FileSystem, fresh_run_dir

# Bytes of text that a task compares at a time.
PAGE_BYTES = 16 * 2**20
# Bits by which a full slot is split further; what then shares a part with a hot text is 1/512 of a page.
SPLIT_BITS = 8


def hash_directory(loads: np.ndarray, capacity: int) -> list[tuple[int, int]]:
    """For each directory slot its bucket, as (hash prefix, number of bits).

    ``loads`` has the bytes under every prefix of the finest length, in order.
    """
    finest = int(math.log2(len(loads)))

    def too_full(bucket: tuple[int, int]) -> bool:
        prefix, bits = bucket
        width = finest - bits
        return bits < finest and loads[prefix << width : (prefix + 1) << width].sum() > capacity

    directory, depth = [(0, 0)], 0
    while full := {bucket for bucket in set(directory) if too_full(bucket)}:
        if any(bits == depth for _, bits in full):
            directory = [bucket for bucket in directory for _ in range(2)]
            depth += 1
        directory = [
            (slot >> (depth - bucket[1] - 1), bucket[1] + 1) if bucket in full else bucket
            for slot, bucket in enumerate(directory)
        ]
    return directory


def _chains(keys: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each row the first row with the same text; rows come sorted by key."""
    heads = np.arange(len(keys))
    repeated = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    chain: list[int] = []
    for row in repeated.tolist():
        if not chain or keys[chain[0]] != keys[row]:
            chain = [row - 1]
        head = next((h for h in chain if texts[h] == texts[row]), None)
        if head is None:
            chain.append(row)
        else:
            heads[row] = head
    return heads


def _split_slots(page_bytes: int):
    def split(slots: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slots:
            for slot, parts in zip(frame["slot"], frame["loads"]):
                loads = np.zeros(2**SPLIT_BITS, dtype=np.int64)
                for load in parts:
                    loads[load["part"]] = load["bytes"]
                buckets = hash_directory(loads, page_bytes)
                own = [buckets[part * len(buckets) >> SPLIT_BITS] for part in range(len(loads))]
                firsts = np.array([prefix << (SPLIT_BITS - bits) for prefix, bits in own])
                held = np.bincount(firsts, weights=loads, minlength=len(loads))
                yield pd.DataFrame(
                    {
                        "slot": slot,
                        "part": np.arange(len(loads)),
                        "bucket": firsts,
                        "pages": np.maximum(1, np.ceil(held[firsts] / page_bytes)).astype(np.int64),
                    }
                )

    return split


def _in_buckets(texts: DataFrame, page_bytes: int) -> DataFrame:
    """``texts(text, key)`` with the ``slot``, ``bucket`` and number of ``pages`` of each row."""
    size = F.octet_length("text") + F.lit(32)
    held = texts.agg(F.sum(size)).first()[0] or 0
    depth = math.ceil(math.log2(2 * held / page_bytes)) if held > page_bytes else 0
    slotted = texts.withColumn(
        "slot", F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")
    ).withColumn("part", F.shiftrightunsigned(F.shiftleft("key", depth), 64 - SPLIT_BITS))
    full = (
        slotted.groupBy("slot", "part").agg(F.sum(size).alias("bytes"))
        .groupBy("slot").agg(F.sum("bytes").alias("held"), F.collect_list(F.struct("part", "bytes")).alias("loads"))
        .where(F.col("held") > page_bytes).select("slot", "loads")
    )
    splits = checkpointed(full.mapInPandas(_split_slots(page_bytes), "slot long, part long, bucket long, pages long"))
    return (
        slotted.join(sent_if_small(splits), ["slot", "part"], "left").drop("part")
        .withColumn("bucket", F.coalesce("bucket", F.lit(0))).withColumn("pages", F.coalesce("pages", F.lit(1)))
    )


def _own_pages(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for page in sorted_runs(frames, ["slot", "bucket", "page"]):
        keys, texts = page["key"].to_numpy(), page["text"].to_numpy()
        heads = _chains(keys, texts)
        first = heads == np.arange(len(heads))
        digests = np.array(
            [hashlib.sha256(t.encode("utf-8")).hexdigest() if f else "" for t, f in zip(texts, first)],
            dtype=object,
        )
        ids = page["doc_id"].reset_index(drop=True)
        # A file may be read in parts, so the keys at both ends of what came can go on elsewhere.
        several = (page["pages"].to_numpy() > 1) | (keys == keys[0]) | (keys == keys[-1])
        yield pd.DataFrame(
            {
                "doc_id": ids,
                "head_id": ids.take(heads).reset_index(drop=True),
                "copies": np.bincount(heads, minlength=len(heads))[heads],
                "text_sha256": digests[heads],
                "first": first,
                "open_text": [t if o else None for t, o in zip(texts, first & several)],
                "several": several,
            }
        )


def exact_duplicates(documents: DataFrame, page_bytes: int = PAGE_BYTES) -> DataFrame:
    """One row per row of ``documents(doc_id, text)``, with the copy that stays.

    Texts are equal when they are identical after each run of white space became
    one space; null counts as empty.  Returns ``doc_id, keep_id, group_size,
    kept, text_sha256``: the smallest id with that text, the number of copies,
    whether this row is the one that stays, and the hash of the text compared.  Of
    rows that share the smallest id one stays; rows without id stay only where no
    copy has one.  Other columns are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", normalised_gaps(F.col("text")).alias("text")).withColumn(
        "key", F.xxhash64("text")
    )
    index = fresh_run_dir(spark, "text-index")
    (
        _in_buckets(texts, page_bytes)
        # Rows that share an id, or have none, are dealt by the part of the table they come from.
        .withColumn("page", F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), "pages"))
        .repartition("slot", "bucket", "page")
        .sortWithinPartitions("slot", "bucket", "page", "key", F.asc_nulls_last("doc_id"))
        .write.parquet(index)
    )
    owned = checkpointed(
        spark.read.parquet(index).mapInPandas(
            _own_pages,
            "doc_id long, head_id long, copies long, text_sha256 string, first boolean, "
            "open_text string, several boolean",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    FileSystem(spark, index).delete_own(index)
    across = owned.where("open_text is not null").groupBy("open_text").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")).alias("best"),
        F.sum("copies").alias("group_size"),
        F.first("text_sha256").alias("text_sha256"),
    ).select("text_sha256", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("kept_row"))
    whole = owned.where("not several").select(
        "doc_id", F.col("head_id").alias("keep_id"), F.col("copies").alias("group_size"),
        F.col("first").alias("kept"), "text_sha256",
    )
    paged = owned.where("several").select("doc_id", "row", "text_sha256").join(across, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("kept_row")).alias("kept"), "text_sha256",
    )
    return whole.unionByName(paged)


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies in the corpus and the one that stays of each."""
    return exact_duplicates(corpus_table(spark, data_dir, "documents"))
