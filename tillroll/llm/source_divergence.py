"""How the wording of each source departs from the other sources of its language.

A term that occurs ``count`` times in a group of texts has the probability

    p = 1 + floor(10^9 * (count + 2) / (N + 2 * V))

there, with ``N`` the occurrences of all ``V`` kept terms in the group.  Two groups
differ by ``floor((p - q)^2 / (p + q))``, summed over the terms.

That sum depends only on how many terms have which pair of probabilities.  So each
term becomes a row of indicators, one for every group and level of probability, and
the transposed indicators times the indicators count all pairs of levels at once.
Each cell of the product is then priced a single time.  Terms of similar frequency are
multiplied together, where a group has few levels.  All arithmetic is exact: the
products count rows of a block, far below what a 32-bit float can hold.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import checkpointed, corpus_table

# A term is kept where at least this many documents of the language have it.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 10**9

# Characters that belong to no term; A-Z are lower-cased.
_BETWEEN = bytes(code for code in range(128) if not chr(code).isalpha())
_SPACED = bytes.maketrans(_BETWEEN, b" " * len(_BETWEEN))

# A worker passes its counts on when it holds this many.
_HELD_COUNTS = 200_000
# Counts that one task multiplies, sources side by side in a product, and rows of a block.
_SLICE_COUNTS = 2**19
_TILE_GROUPS = 64
_BLOCK_TERMS = 4096
# Blocks are halved until their groups have this many levels on average.
_FEW_LEVELS = 16


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters and of all characters beyond ASCII."""
    return text.encode("utf-8", "replace").lower().translate(_SPACED).split()


def _term_counts(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each term, added up over many texts.

    Every group also gets a row for the empty term, so that it is known without any.
    """
    columns = ["lang", "source", "term", "occurrences", "documents"]
    occurrences: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def passed_on() -> pd.DataFrame:
        rows = [
            (*group, term.decode("utf-8"), count, documents[group][term])
            for group, counts in occurrences.items()
            for term, count in counts.items()
        ]
        occurrences.clear()
        documents.clear()
        return pd.DataFrame(rows, columns=columns)

    for frame in frames:
        for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
            counts = Counter(terms_of(text))
            occurrences[lang, source].update(counts)
            occurrences[lang, source][b""] += 0
            documents[lang, source].update(counts.keys())
        if sum(map(len, occurrences.values())) > _HELD_COUNTS:
            yield passed_on()
    yield passed_on()


def _probability(count: Column, total: Column, terms: Column) -> Column:
    wide = lambda value: value.cast("decimal(28,0)")
    return (F.call_function("div", wide(count + 2) * F.lit(SCALE), wide(total + 2 * terms)) + 1).cast("long")


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _indicators(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-hot columns for the levels of every group: the matrix, each column's level, each group's first column."""
    columns, place = np.unique(levels + (np.arange(levels.shape[1]) << 32), return_inverse=True)
    matrix = np.zeros((len(levels), len(columns)), dtype=np.float32)
    np.put_along_axis(matrix, place.reshape(levels.shape), 1, axis=1)
    return matrix, columns & 0xFFFFFFFF, np.searchsorted(columns >> 32, np.arange(levels.shape[1]))


def priced_products(levels: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Summed differences between each column of ``levels`` and each of ``others``, both (term, group)."""
    height = len(levels)
    while height > 1:
        found = [np.unique(part[:height] + (np.arange(part.shape[1]) << 32)) for part in (levels, others)]
        if sum(map(len, found)) <= _FEW_LEVELS * (levels.shape[1] + others.shape[1]):
            break
        height = (height + 1) // 2
    if height < len(levels):
        return priced_products(levels[:height], others[:height]) + priced_products(levels[height:], others[height:])
    (left, p, p_starts), (right, q, q_starts) = _indicators(levels), _indicators(others)
    together = (left.T @ right).astype(np.int64)
    p, q = p[:, None], q[None, :]
    together *= (p - q) ** 2 // (p + q)
    return np.add.reduceat(np.add.reduceat(together, p_starts, axis=0), q_starts, axis=1)


def _compare_groups(groups: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
    """Differences of all pairs of groups over the terms of one slice.

    ``terms`` has for each term its levels, as ``group number * 2^32 + probability``;
    groups that are not named have the probability of a term they lack.
    """
    groups = groups.sort_values("number")
    rare = groups["rare"].to_numpy()
    lengths = terms["levels"].map(len).to_numpy(dtype=np.int64)
    order = np.argsort(terms["occurrences"].to_numpy(), kind="stable")
    cells = np.concatenate([*terms["levels"].iloc[order], np.empty(0, np.int64)]).astype(np.int64)
    ends = np.cumsum(lengths[order])
    found = []

    def tile(first: int, last: int, start: int) -> np.ndarray:
        """Levels of the terms from ``first`` to ``last`` in the groups from ``start`` on."""
        begin = ends[first - 1] if first else 0
        own = cells[begin : ends[last - 1]]
        row = np.repeat(np.arange(last - first), lengths[order][first:last])
        group = (own >> 32) - start
        levels = np.tile(rare[start : start + _TILE_GROUPS], (last - first, 1))
        inside = (group >= 0) & (group < levels.shape[1])
        levels[row[inside], group[inside]] = own[inside] & 0xFFFFFFFF
        return levels

    for a in range(0, len(rare), _TILE_GROUPS):
        for b in range(a, len(rare), _TILE_GROUPS):
            total = np.zeros((len(rare[a : a + _TILE_GROUPS]), len(rare[b : b + _TILE_GROUPS])), dtype=np.int64)
            for first in range(0, len(order), _BLOCK_TERMS):
                last = min(first + _BLOCK_TERMS, len(order))
                total += priced_products(tile(first, last, a), tile(first, last, b))
            one, other = np.indices(total.shape)
            pairs = pd.DataFrame({"one": one.ravel() + a, "other": other.ravel() + b, "value": total.ravel()})
            found.append(pairs[pairs["one"] < pairs["other"]])
    pairs = pd.concat(found) if found else pd.DataFrame({"one": [], "other": [], "value": []})
    return pairs.assign(lang=groups["lang"].iat[0] if len(groups) else "")


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Which sources of a language are worded alike, and the terms that mark each source.

    Reads ``documents(text, lang, source)``, where null counts as empty.  Returns
    ``lang, source, part, item, value, rank``.  In part ``pair``, ``item`` is each other
    source of the language and ``value`` how much the two differ; in part ``term``, the
    ten terms that the source uses more than its language does, with what each adds.
    Largest values rank first, then items in the order of their UTF-8 bytes.

    Other columns are ignored, repeated rows all count, a source without kept terms is
    compared like any other, and an empty table gives an empty result.
    """
    texts = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counts = checkpointed(
        texts.mapInPandas(_term_counts, "lang string, source string, term string, occurrences long, documents long")
        .groupBy("lang", "source", "term")
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
    )
    kept = (
        counts.where("term <> ''").groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("in_lang"))
        .where(F.col("documents") >= least_documents).drop("documents")
    )
    present = checkpointed(counts.join(kept, ["lang", "term"]).drop("documents"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = present.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"), F.count("*").alias("cells"))
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = checkpointed(
        counts.where("term = ''").select("lang", "source")
        .join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .select("lang", "source", number.cast("long").alias("number"), none("total"), none("terms"),
                none("lang_total"), none("cells"))
    )

    levels = present.join(groups.drop("cells"), ["lang", "source"]).select(
        "lang", "source", "term", "in_lang", "number",
        _probability(F.col("occurrences"), F.col("total"), F.col("terms")).alias("p"),
        _probability(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = (
        levels.where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                _difference(F.col("p"), F.col("q")).alias("value"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP_TERMS)
    )

    slices = groups.groupBy("lang").agg(
        F.ceil((F.sum("cells") + 1) / F.lit(_SLICE_COUNTS)).cast("int").alias("slices")
    )
    by_term = (
        levels.groupBy("lang", "term")
        .agg(F.first("in_lang").alias("occurrences"),
             F.collect_list(F.shiftleft("number", 32) + F.col("p")).alias("levels"))  # one for each source
        .join(slices, "lang")
        .select("lang", F.pmod(F.xxhash64("term"), "slices").cast("int").alias("slice"), "occurrences", "levels")
    )
    sides = groups.join(slices, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "number",
        _probability(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1))).alias("rare"),
    ).toDF("lang", "slice", "number", "rare")  # columns of its own, although both sides stem from the same counts
    pairs = (
        sides.groupBy("lang", "slice").cogroup(by_term.groupBy("lang", "slice"))
        .applyInPandas(_compare_groups, "one long, other long, value long, lang string")
        .groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    )
    both = pairs.select(
        "lang", "value",
        F.explode(F.array(*[F.struct(F.col(a).alias("own"), F.col(b).alias("that")) for a, b in
                            (("one", "other"), ("other", "one"))])).alias("way"),
    ).select("lang", "value", "way.*")
    named = lambda key, name: groups.select("lang", F.col("number").alias(key), F.col("source").alias(name))
    compared = (
        both.join(named("own", "source"), ["lang", "own"]).join(named("that", "item"), ["lang", "that"])
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
        .withColumn("rank", F.row_number().over(best))
    )
    return compared.unionByName(marks)


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wording of all sources of the corpus, compared within each language."""
    return source_divergence(corpus_table(spark, data_dir, "documents"))
