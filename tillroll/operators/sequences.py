"""Operators on integer arrays, stored one element per row.

A *sequence table* ``(seq_id, pos, value)`` holds one row per
element, with dense 0-based ``pos`` inside each ``seq_id``.  Every operator
handles all arrays at once and never gathers an array into one row or one
task: per-array results are aggregates (combined map-side), and operators
that rewrite positions join each element with a one-row-per-array summary.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.ordered import totals_before

# The primes among the digits 0-9, the default member set of ``prime_total``.
DIGIT_PRIMES = (2, 3, 5, 7)

# Sorted output is generated in runs of at most this many positions per row,
# so an array holding a large share of all elements is spread over many tasks.
SORT_RUN = 4096


def _odd(v: Column) -> Column:
    # Spark's % keeps the sign of the dividend, so negative values never count.
    return (v % 2) == 1


def value_counts(seqs: DataFrame) -> DataFrame:
    """Occurrences and first position of each value in each array.

    -> ``seq_id, value, occurrences, first_pos``
    """
    return seqs.groupBy("seq_id", "value").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("pos").alias("first_pos")
    )


def seq_totals(seqs: DataFrame, primes: Iterable[int] = DIGIT_PRIMES) -> DataFrame:
    """Length, sums, extremes and mode of every array in one pass.

    -> ``seq_id, length, total, odd_total, prime_total, min_value, max_value,
    mode_value, mode_count``.  The mode is the most frequent value; a tie goes
    to the value whose first occurrence has the smallest position.  Computed
    from per-value counts, so the second aggregate sees at most one row per
    distinct value of an array.
    """
    members = list(primes)
    counts = value_counts(seqs)
    weighted = F.col("value").cast("bigint") * F.col("occurrences")
    best = F.max(F.struct(F.col("occurrences"), (-F.col("first_pos")).alias("neg_first"), F.col("value")))
    return counts.groupBy("seq_id").agg(
        F.sum("occurrences").cast("bigint").alias("length"),
        F.sum(weighted).cast("bigint").alias("total"),
        F.sum(F.when(_odd(F.col("value")), weighted).otherwise(0)).cast("bigint").alias("odd_total"),
        F.sum(F.when(F.col("value").isin(members), weighted).otherwise(0))
        .cast("bigint")
        .alias("prime_total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        best["value"].alias("mode_value"),
        best["occurrences"].cast("bigint").alias("mode_count"),
    )


def seq_sum(seqs: DataFrame) -> DataFrame:
    """-> ``seq_id, total``"""
    return seqs.groupBy("seq_id").agg(F.sum("value").cast("bigint").alias("total"))


def seq_sum_odd(seqs: DataFrame) -> DataFrame:
    """Sum of odd values (``v % 2 == 1``), 0 when none -> ``seq_id, odd_total``."""
    v = F.col("value")
    return seqs.groupBy("seq_id").agg(
        F.sum(F.when(_odd(v), v).otherwise(0)).cast("bigint").alias("odd_total")
    )


def seq_sum_members(seqs: DataFrame, members: Iterable[int] = DIGIT_PRIMES) -> DataFrame:
    """Sum of the values in ``members``, 0 when none -> ``seq_id, prime_total``."""
    v = F.col("value")
    return seqs.groupBy("seq_id").agg(
        F.sum(F.when(v.isin(list(members)), v).otherwise(0)).cast("bigint").alias("prime_total")
    )


def seq_min_max(seqs: DataFrame) -> DataFrame:
    """-> ``seq_id, min_value, max_value``"""
    return seqs.groupBy("seq_id").agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def seq_mode(seqs: DataFrame) -> DataFrame:
    """Most frequent value, first-seen on ties -> ``seq_id, mode_value, mode_count``."""
    return seq_totals(seqs).select("seq_id", "mode_value", "mode_count")


def seq_longest_run(seqs: DataFrame, block: int = SORT_RUN) -> DataFrame:
    """The longest run of equal neighbours in every array; of equally long ones the first.

    -> ``seq_id, run_value, run_start, run_length``.  Runs are found inside blocks of
    ``block`` positions.  Only those that touch a block's border can go on in the
    next one, so at most two runs of each block are gathered to be joined.
    """
    place = F.row_number().over(Window.partitionBy("seq_id", "block", "value").orderBy("pos"))
    pieces = (
        seqs.withColumn("block", F.floor(F.col("pos") / block))
        .withColumn("shift", F.col("pos") - place)
        .groupBy("seq_id", "block", "value", "shift")
        .agg(F.min("pos").alias("start"), F.count("*").alias("length"))
    )
    end = F.col("start") + F.col("length")
    inside = (F.col("start") % block != 0) & (end % block != 0)
    near = Window.partitionBy("seq_id", "part").orderBy("start")
    goes_on = (F.lag(end).over(near) == F.col("start")) & (F.lag("value").over(near) == F.col("value"))
    runs = (
        pieces.withColumn("part", F.when(inside, F.col("block")).otherwise(-1))
        .withColumn("new", F.when(goes_on, 0).otherwise(1))
        .withColumn("run", F.sum("new").over(near))
        .groupBy("seq_id", "part", "run")
        .agg(F.min("start").alias("start"), F.sum("length").alias("length"), F.first("value").alias("value"))
    )
    best = F.max(F.struct("length", (-F.col("start")).alias("early"), "value"))
    return runs.groupBy("seq_id").agg(best.alias("best")).select(
        "seq_id",
        F.col("best.value").alias("run_value"),
        (-F.col("best.early")).cast("int").alias("run_start"),
        F.col("best.length").alias("run_length"),
    )


def seq_sort(seqs: DataFrame, run: int = SORT_RUN) -> DataFrame:
    """Every array sorted ascending, duplicates kept -> ``seq_id, pos, value``.

    Equal values are interchangeable, so the output is fixed by the count of
    each value: value ``v`` fills the positions after all smaller values.  The
    positions are generated from the counts in runs of at most ``run``, and
    runs are redistributed before they are expanded.  Counts are added up by ranges of
    ``run`` values, so an array with very many different ones takes many tasks too.
    """
    counts = seqs.groupBy("seq_id", "value").agg(F.count(F.lit(1)).alias("c"))
    placed = totals_before(counts, ["seq_id"], "value", F.col("c"), "start", width=run)
    runs = placed.select(
        "seq_id",
        "value",
        "start",
        "c",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("c") - 1) / run).cast("long"))).alias("k"),
    ).repartition("seq_id", "value", "k")
    first = F.col("start") + F.col("k") * run
    last = F.least(first + run, F.col("start") + F.col("c")) - 1
    return runs.select(
        "seq_id", F.explode(F.sequence(first, last)).alias("_pos"), "value"
    ).select("seq_id", F.col("_pos").cast("int").alias("pos"), "value")


def seq_delete_at(seqs: DataFrame, index: int) -> DataFrame:
    """Remove the element at ``index`` from every array that has one.

    Later elements move down one position; arrays too short for ``index``
    (and all arrays when it is negative) are unchanged.  -> ``seq_id, pos, value``
    """
    if index < 0:
        return seqs.select("seq_id", "pos", "value")
    # Positions are dense, so an element past the index proves that the index exists.
    return seqs.filter(F.col("pos") != index).select(
        "seq_id",
        F.when(F.col("pos") > index, F.col("pos") - 1).otherwise(F.col("pos")).alias("pos"),
        "value",
    )


def seq_insert_at(seqs: DataFrame, index: int, value: int, allow_append: bool = False) -> DataFrame:
    """Insert ``value`` at ``index`` into every array that admits it.

    An array of ``n`` elements admits ``0 <= index <= n - 1``, or with
    ``allow_append`` also ``index == n``, which appends.  Elements at ``index``
    or later move up one position; other arrays are unchanged.
    -> ``seq_id, pos, value``
    """
    probe = index - 1 if (allow_append and index >= 1) else index
    if index < 0:
        return seqs.select("seq_id", "pos", "value")
    shifted = seqs.select(
        "seq_id",
        F.when(F.col("pos") >= index, F.col("pos") + 1).otherwise(F.col("pos")).alias("pos"),
        "value",
    )
    added = seqs.filter(F.col("pos") == probe).select(
        "seq_id", F.lit(index).cast("int").alias("pos"), F.lit(value).cast("int").alias("value")
    )
    return shifted.unionByName(added)


def generate_sequences(
    spark: SparkSession, arrays: int, length: int, seed: int = 0, modulus: int = 10
) -> DataFrame:
    """Sequence table of ``arrays`` arrays of ``length`` pseudo-random values in ``[0, modulus)``.

    Values come from a hash of the seed and the element's row id, so they do
    not depend on partitioning and are the same in every run.
    """
    ids = spark.range(arrays * length)
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")))
    return ids.select(
        (F.col("id") / length).cast("long").alias("seq_id"),
        (F.col("id") % length).cast("int").alias("pos"),
        (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % modulus).cast("int").alias("value"),
    )
