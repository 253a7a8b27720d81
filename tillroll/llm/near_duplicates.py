"""Near-duplicate documents by HyperMinHash sketches, banding and exact confirmation.

A document is the set of its distinct word shingles.  Its sketch has 252
registers; each keeps, for the smallest hash that fell into it, the number of
leading zeros and the ten bits that follow: 16 bits instead of 64.

1.  Documents with equal shingle sets are one from here on, however many they are.
2.  Bands of seven registers put similar documents under a common key.  Each
    document is tied to the smallest id under each of its keys, which gathers
    everything that collides into *families* without writing out any pairs.
3.  Inside a family the sketches estimate each similarity, corrected for
    registers that agree by chance, and what may reach the threshold is confirmed
    on the full shingle sets.  An estimate discards a true link only when it is five
    standard deviations too low, about one time in three million.  A family larger than ``block_documents`` is dealt
    into blocks, and every pair of blocks is a task of its own.
4.  Confirmed links join into components.

Two documents at exactly 0.8 share a band with probability 0.9998 and more
similar ones more surely.  The work in a family
grows with the square of its number of *different* texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import checkpointed, connected_components, corpus_table, sent_if_small, sorted_runs
from tillroll.llm.words import mixed, shingle_sets

BUCKET_BITS = 8
MANTISSA_BITS = 10
BAND_ROWS = 7
BANDS = 36
REGISTERS = BAND_ROWS * BANDS
# Two different minima get the same register with about this probability.
CHANCE_MATCH = 1 / (3 * 2**MANTISSA_BITS)
# An estimate rules a link out only when it is this many standard deviations too low.
DEVIATIONS = 5


@dataclass(frozen=True)
class Similarity:
    """Which documents count as near duplicates: Jaccard similarity of word shingles, in percent."""

    shingle_words: int = 5
    percent: int = 80
    block_documents: int = 1024


# For each bucket, the order in which it asks the others for a value when it is empty.
_DONOR_RANK = np.argsort(
    mixed(np.arange(4**BUCKET_BITS, dtype=np.uint64)).reshape(2**BUCKET_BITS, -1), axis=1
).astype(np.uint8)
_BUCKET_STARTS = np.arange(2**BUCKET_BITS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of one non-empty sorted set of 64-bit hashes.

    The conversion to floating point splits a value into its exponent, which is
    the leading-zero count turned round, and its mantissa.
    """
    first = np.searchsorted(shingles, _BUCKET_STARTS)
    filled = np.diff(np.append(first, len(shingles))) > 0
    low = shingles[np.minimum(first, len(shingles) - 1)] & np.uint64(2 ** (64 - BUCKET_BITS) - 1)
    bits = np.maximum(low, np.uint64(1)).astype(np.float64).view(np.uint64)
    codes = ((bits >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16)
    if not filled.all():
        donors = np.flatnonzero(filled)
        empty = np.flatnonzero(~filled)
        codes[empty] = codes[donors[_DONOR_RANK[empty][:, donors].argmin(axis=1)]]
    return codes[:REGISTERS]


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key for every band of every sketch."""
    banded = sketches.reshape(len(sketches), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), banded.shape[:2])
    for row in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + banded[:, :, row] + np.uint64(1))
    return keys.view(np.int64)


def _signatures(shingle_words: int):
    def sign(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes, digests, sketches, has_words = [], [], [], []
            for shingles in shingle_sets(frame["text"], shingle_words):
                sizes.append(len(shingles))
                has_words.append(len(shingles) > 0)
                digests.append(hashlib.blake2b(shingles, digest_size=16).digest())
                if len(shingles):
                    sketches.append(sketch(shingles))
            bands = iter(band_keys(np.array(sketches, dtype=np.uint16).reshape(-1, REGISTERS)))
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"],
                    "n_shingles": sizes,
                    "digest": digests,
                    "bands": [next(bands) if some else [] for some in has_words],
                }
            )

    return sign


def _shared_counts(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of one sorted set with each of several."""
    joined = np.concatenate(others)
    at = np.minimum(np.searchsorted(own, joined), len(own) - 1)
    starts = np.cumsum([0, *map(len, others[:-1])])
    return np.add.reduceat((own[at] == joined).astype(np.int64), starts)


def link_sets(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> np.ndarray:
    """Component number of each set under links of at least ``percent`` Jaccard similarity.

    With ``side`` given, only sets of different sides are compared.  Pairs that
    are connected already are skipped, as are those whose sizes or sketches rule
    a link out.
    """
    count = len(sets)
    roots = np.arange(count)
    sizes = np.array([len(s) for s in sets])
    sketches = np.array([sketch(s) for s in sets]) if count > 2 else None
    for i in range(count - 1):
        rest = np.arange(i + 1, count)
        small, large = np.minimum(sizes[i], sizes[rest]), np.maximum(sizes[i], sizes[rest])
        open_ = (roots[rest] != roots[i]) & (100 * small >= percent * large)
        if side is not None:
            open_ &= side[rest] != side[i]
        rest, small = rest[open_], small[open_]
        if len(rest) > 8:
            agreeing = (sketches[rest] == sketches[i]).mean(axis=1)
            estimate = (agreeing - CHANCE_MATCH) / (1 - CHANCE_MATCH)
            filled = REGISTERS * -np.expm1(-small / REGISTERS)
            margin = DEVIATIONS * np.sqrt(percent / 100 * (1 - percent / 100) / filled)
            rest = rest[estimate >= percent / 100 - margin]
        if not len(rest):
            continue
        shared = _shared_counts(sets[i], [sets[j] for j in rest])
        linked = rest[100 * shared >= percent * (sizes[i] + sizes[rest] - shared)]
        if len(linked):
            merged = np.isin(roots, np.append(roots[linked], roots[i]))
            roots[merged] = roots[merged].min()
    return roots


def _family_links(similarity: Similarity):
    def link(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for family in sorted_runs(frames, ["family", "low", "high"]):
            sets = list(shingle_sets(family["text"], similarity.shingle_words))
            across = family["low"].iat[0] != family["high"].iat[0]
            side = family["block"].to_numpy() if across else None
            roots = link_sets(sets, similarity.percent, side)
            ids = family["doc_id"].to_numpy()
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            if len(linked):
                yield pd.DataFrame({"node": ids[linked], "other": ids[roots[linked]]})

    return link


def near_duplicates(documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """One row per row of ``documents(doc_id, text)`` with the component it belongs to.

    Returns ``doc_id, n_shingles, component_id, kept``: the size of the shingle
    set, the smallest id that links lead to, and whether that is the document
    itself.  Letters A-Z count as lower case.  Texts that are null or have no
    word have an empty set and link with nothing.  Rows that share an id count as
    one document; a row without id is kept and belongs to no component.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    signed = checkpointed(
        documents.mapInPandas(
            _signatures(similarity.shingle_words),
            "doc_id long, n_shingles long, digest binary, bands array<long>",
        )
    )
    texts = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("digest").agg(F.min_by(F.struct("doc_id", "bands"), "doc_id").alias("first"))
        .select("digest", "first.*")
    )
    keyed = texts.select("doc_id", F.explode("bands").alias("band"))
    leaders = (
        keyed.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
        .where("leader < last").drop("last")
    )
    families = connected_components(keyed.join(leaders, "band").select("doc_id", "leader"))
    members = checkpointed(
        families.unionByName(families.select(F.col("component").alias("node"), "component").distinct())
    )
    sizes = members.groupBy("component").agg(
        F.ceil(F.count("*") / similarity.block_documents).cast("int").alias("blocks")
    )
    placed = checkpointed(
        members.join(sizes, "component").select(
            F.col("node").alias("doc_id"),
            F.col("component").alias("family"),
            F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"),
            "blocks",
        )
    )
    compared = (
        documents.join(sent_if_small(placed), "doc_id")
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("against"))
        .select(
            "family", F.least("block", "against").alias("low"), F.greatest("block", "against").alias("high"),
            "block", "doc_id", "text",
        )
        .repartition("family", "low", "high")
        .sortWithinPartitions("family", "low", "high", "doc_id")
    )
    links = compared.mapInPandas(_family_links(similarity), "node long, other long")
    components = connected_components(links)
    classes = texts.select("digest", "doc_id").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id"
    )
    repeated = (
        signed.where("n_shingles > 0").groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .join(classes.select("digest", "component"), "digest", "left")
        .where("copies > 1 or component is not null")
        .select("digest", F.coalesce("component", "first_id").alias("component"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "digest").join(repeated, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the corpus under two-word shingles, which also tie short and edited texts."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"), Similarity(shingle_words=2))
