"""The ratings table: customers' 1-5 ratings of orders, loaded batch by batch.

A rating must be 1 to 5 or NULL.  A batch load checks the rule over the whole
batch before writing anything and then commits the batch in one step, so a
table never holds part of a batch and never a rating outside the range.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.sinks import (
    BatchRejectedError,
    append_batch,
    create_table_if_absent,
    read_table_at,
    validated_append,
)
from tillroll.sources.tables import SCHEMAS

RATINGS_TABLE = "ratings"
REJECTED_TABLE = "ratings_rejected"
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"
RATINGS_SCHEMA = SCHEMAS["runner_ratings"]
RATING_COLUMNS = [f.name for f in RATINGS_SCHEMA.fields]

log = logging.getLogger(__name__)


def rating_rule() -> Column:
    """A rating passes when it lies in 1..5; NULL passes too, as in a SQL CHECK."""
    return F.col("rating").between(1, 5)


def load_ratings(batch: DataFrame, table_path: str) -> None:
    """Append ``batch`` to the ratings table at ``table_path``, all or nothing.

    Creates the table when absent.  Raises ``BatchRejectedError`` naming the
    failing rows when any rating is out of range; nothing is written then.
    """
    validated_append(batch.select(*RATING_COLUMNS), table_path, rating_rule())


def read_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    return read_table_at(spark, table_path, RATINGS_SCHEMA)


def load_ratings_report(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Try the load and return the table's content afterwards.

    When the batch is rejected, all its failing rows are added to the table
    ``<table_path>_rejected``, whose place and row count go to the log, and the
    ratings table is unchanged.
    """
    create_table_if_absent(spark, table_path, RATINGS_SCHEMA)
    try:
        load_ratings(batch, table_path)
    except BatchRejectedError as rejected:
        rejected_path = f"{table_path.rstrip('/')}_rejected"
        append_batch(rejected.failing_rows, rejected_path)
        log.warning("ratings batch rejected; %d failing rows are in %s", rejected.failing_count, rejected_path)
    return read_ratings(spark, table_path)


def comment_words(ratings: DataFrame) -> DataFrame:
    """Which words in comments go with good or bad ratings.

    -> ``word, ratings, avg_rating, avg_rating_without``: the ratings whose comment has
    the word, their mean, and the mean of all others with a comment, NULL if there are
    none.  A word starts with a letter of any script and goes on with letters and
    combining marks; case does not matter.
    """
    counting = ratings.where(rating_rule() & F.isnotnull("comment"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("comment", F.lit(WORD_PATTERN), F.lit(0)), F.lower))
    # A comment without words keeps its row, which counts among the others.
    found = counting.select("rating", F.posexplode_outer(words).alias("place", "word")).groupBy("word").agg(
        F.count("*").alias("ratings"), F.sum("rating").alias("total"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("comments"),
        F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, F.col("rating"))).alias("all_total"),
    )
    comments, total = found.agg(F.sum("comments"), F.sum("all_total")).first()
    others = F.nullif(F.lit(comments or 0) - F.col("ratings"), F.lit(0))
    return found.where("word is not null").select(
        "word", "ratings", (F.col("total") / F.col("ratings")).alias("avg_rating"),
        ((F.lit(total or 0) - F.col("total")) / others).alias("avg_rating_without"),
    )
