"""Array programs over the ``sequences`` table: sums, extremes, mode, sort, delete, insert.

Each program of the original single-array exercises runs here over every
array of the table at once.  Positions are 0-based.  The registered jobs use
fixed positions and values, chosen so that the short arrays of the table
exercise the boundaries: deleting or inserting at position 1 leaves a
one-element array unchanged, except that the appending insert adds to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sequences as ops
from tillroll.sources.tables import read_table

DELETE_INDEX = 1
INSERT_INDEX = 1
INSERT_VALUE = 5


def _seqs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sequences")


def run_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.seq_sum(_seqs(spark, data_dir))


def run_sum_odd(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.seq_sum_odd(_seqs(spark, data_dir))


def run_sum_prime(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.seq_sum_members(_seqs(spark, data_dir))


def run_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.seq_min_max(_seqs(spark, data_dir))


def run_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.seq_mode(_seqs(spark, data_dir))


def run_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.seq_sort(_seqs(spark, data_dir))


def run_delete_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.seq_delete_at(_seqs(spark, data_dir), DELETE_INDEX)


def run_insert_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.seq_insert_at(_seqs(spark, data_dir), INSERT_INDEX, INSERT_VALUE)


def run_insert_append(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.seq_insert_at(_seqs(spark, data_dir), INSERT_INDEX, INSERT_VALUE, allow_append=True)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.seq_totals(_seqs(spark, data_dir))


def run_longest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.seq_longest_run(_seqs(spark, data_dir))
