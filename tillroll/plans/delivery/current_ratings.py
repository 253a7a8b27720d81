"""One current rating per order, in a stored table that each batch corrects in place.

Orders are dealt into parts by a hash of their id.  A batch rewrites only the parts in
which it changes a rating: their new rows become the next version of the part, committed
by one rename.  Readers take the latest version of every part.  Merging is safe to
repeat, so a run that stopped halfway is finished by running it again.  One merge may run
at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.delivery.ratings import RATING_COLUMNS, RATINGS_SCHEMA, rating_rule
from tillroll.session import FileSystem

CURRENT_TABLE = "current_ratings"
# Parts of a table; the number must stay the same for its whole life.
PARTS = 64


def _versions(spark: SparkSession, table_path: str) -> dict[int, int]:
    """The latest version of each part."""
    fs = FileSystem(spark, table_path)
    number = lambda name: int(name.partition("=")[2])
    found = {}
    for part in fs.list_names(table_path):
        if part.startswith("part="):
            found[number(part)] = max(map(number, fs.list_names(f"{table_path}/{part}")))
    return found


def _read(spark: SparkSession, table_path: str, versions: dict[int, int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], RATINGS_SCHEMA)
    paths = [f"{table_path}/part={part}/version={version}" for part, version in versions.items()]
    return spark.read.schema(RATINGS_SCHEMA).parquet(*paths)


def current_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored table -> ``order_id, rating, comment, rating_time``."""
    return _read(spark, table_path, _versions(spark, table_path))


def _latest(ratings: DataFrame) -> DataFrame:
    """The latest rating of each order; of equally late ones the highest, then the last comment."""
    newest = F.max(F.struct("rating_time", "rating", "comment")).alias("newest")
    return ratings.groupBy("order_id").agg(newest)


def merge_ratings(batch: DataFrame, table_path: str, parts: int = PARTS) -> list[int]:
    """Merge ``batch`` into the table at ``table_path``; return the parts that were rewritten.

    Ratings outside 1 to 5 are left out; NULL counts.  A rating that arrives late never
    replaces a newer one.
    """
    spark = batch.sparkSession
    fs = FileSystem(spark, table_path)
    table_path = table_path.rstrip("/")
    staging = f"{table_path}/_staging-{uuid.uuid4().hex}"
    part = F.pmod(F.xxhash64("order_id"), F.lit(parts)).cast("int").alias("part")
    try:
        valid = batch.select(*RATING_COLUMNS).where(F.coalesce(rating_rule(), F.lit(True)))
        _latest(valid).select("order_id", "newest.*", part).write.parquet(f"{staging}/arrived")
        arrived = spark.read.parquet(f"{staging}/arrived")
        versions = _versions(spark, table_path)
        own = F.struct("rating_time", "rating", "comment")
        held = _read(spark, table_path, versions).select("order_id", own.alias("held"))
        changed = arrived.join(held, "order_id", "left").where(F.isnull("held") | (own > F.col("held")))
        touched = [row["part"] for row in changed.select("part").distinct().collect()]  # at most ``parts``
        if not touched:
            return []
        kept = _read(spark, table_path, {p: v for p, v in versions.items() if p in touched})
        merged = _latest(kept.unionByName(arrived.where(F.col("part").isin(touched)).select(*RATING_COLUMNS)))
        merged.select("order_id", "newest.*", part).repartition("part").write.partitionBy("part").parquet(
            f"{staging}/merged"
        )
        for number in touched:
            fs.mkdirs(f"{table_path}/part={number}")
            target = f"{table_path}/part={number}/version={versions.get(number, 0) + 1}"
            if not fs.rename(f"{staging}/merged/part={number}", target):
                raise RuntimeError(f"could not commit {target}")
        return sorted(touched)
    finally:
        if fs.exists(staging):
            fs.delete_own(staging)
