"""Mix the documents of several sources to target weights, in words.

Every document gets a hash-random key.  Within each source the documents are
ordered by it, running sums of their words are taken, and the order is cut where
the source's budget ends.  A budget above the source's size first takes whole
epochs.  The keys depend only on ids, or on the texts of rows without one, so reruns
take the same documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import checkpointed, corpus_table, free_name, numbered, running_sums, sent_if_small
from tillroll.llm.words import word_count

# No source is repeated more often than this.
MOST_EPOCHS = 3
# Weights dealt to the sources in the order of their names, from the start again when used up.
CYCLE = (5, 2, 1)


def source_targets(
    sizes: Mapping[str | None, int], weights: Mapping[str | None, float], most_epochs: int = MOST_EPOCHS
) -> dict[str | None, float]:
    """Words to take from each source: all words of the corpus, shared by weight.

    A source stops at ``most_epochs`` times its size, and what it leaves is
    shared among the others in the same way.
    """
    targets: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), dict(sizes)
    while open_:
        total = sum(weights[s] for s in open_)
        shares = {s: left * weights[s] / total for s in open_}
        over = [s for s in open_ if shares[s] > most_epochs * sizes[s]]
        if not over:
            return targets | shares
        for source in over:
            targets[source] = float(most_epochs * sizes[source])
            left -= targets[source]
            del open_[source]
    return targets


def cycled_weights(sources: Sequence[str | None], cycle: Sequence[float] = CYCLE) -> dict[str | None, float]:
    """Weights in the order of the sources' code points, the missing source last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: cycle[i % len(cycle)] for i, source in enumerate(ordered)}


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    most_epochs: int = MOST_EPOCHS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """One row per row of ``documents(doc_id, text, source)`` with the words that the mix takes.

    Returns ``doc_id, size, source_size, target, taken`` and the columns of
    ``documents`` named in ``carried``.  ``weights`` names a weight for every source, by default those of :func:`cycled_weights`; one row
    for each source passes through the driver, as the list of weights does.
    Null and empty texts have size 0 and are taken 0 times; a missing source is a
    source of its own; rows without id are drawn by their text.  An empty table
    gives an empty result.
    """
    sized = checkpointed(
        documents.select(
            "doc_id", "source", *carried,
            word_count(F.col("text")).alias("size"),
            F.xxhash64(F.lit("mix"), F.coalesce("doc_id", F.xxhash64("text"))).alias("key"),
        )
    )
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights or cycled_weights(list(sizes)), most_epochs)
    plan = documents.sparkSession.createDataFrame(
        [(number, source, sizes[source], targets[source]) for number, source in enumerate(sizes)],
        "source_number long, source_name string, source_size long, target double",
    )
    keyed = sized.join(plan, F.col("source").eqNullSafe(F.col("source_name"))).select(
        "doc_id", *carried, "size", "source_number", "source_size", "target", "key"
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    part = F.least(F.greatest(rest - F.col("before"), F.lit(0)), F.col("size"))
    return running_sums(keyed, "source_number", "key", "size").select(
        "doc_id", "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken"),
        *carried,
    )


def mixed_documents(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    most_epochs: int = MOST_EPOCHS,
) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it, to the nearest whole copy.

    Arguments are those of :func:`mix_sources`.  Every row counts for itself, also
    where ids are repeated or missing; texts without words are not taken.  Only the
    document at the cut of a source can be taken in part, so each source is off its
    target by half a document at most.
    """
    row = free_name(documents, "_row")
    rows = numbered(documents, row)
    copy = free_name(rows, "_copy")
    copies = mix_sources(rows, weights, most_epochs, [row]).select(
        row, F.round(F.col("taken") / F.nullif("size", F.lit(0))).cast("int").alias("copies")
    ).where("copies > 0").select(row, F.sequence(F.lit(1), "copies").alias(copy))
    mixed = rows.join(sent_if_small(checkpointed(copies)), row)
    return mixed.withColumn(copy, F.explode(copy)).select(documents.columns)


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when the corpus' sources are mixed 5 : 2 : 1."""
    return mix_sources(corpus_table(spark, data_dir, "documents"))
