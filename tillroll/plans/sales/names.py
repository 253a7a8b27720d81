"""Names of regions and platforms that look like another one misspelt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAME_COLUMNS = ("region", "platform")


def _without_one(name: str):
    """The name itself and everything that is left of it when one character is deleted."""
    length = F.char_length(name)
    cut = F.transform(
        F.sequence(F.lit(1), F.greatest(length, F.lit(1))),
        lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, length)),
    )
    return F.array_distinct(F.concat(F.array(name), cut))


def misspelt_names(weekly_sales: DataFrame) -> DataFrame:
    """Pairs of names that a single inserted, deleted or replaced character turns into each other.

    -> ``name_column, rare_name, common_name, rare_records, common_records, rare_sales``.
    Two such names are equal once a character is deleted from one or both.  So names are
    joined on what is left of them, and only those that meet there are compared.
    """
    entry = lambda column: F.struct(F.lit(column).alias("name_column"), F.col(column).alias("name"))
    names = (
        weekly_sales.groupBy(*NAME_COLUMNS).agg(F.count("*").alias("records"), F.sum("sales").alias("sales"))
        .select(F.inline(F.array(*[entry(column) for column in NAME_COLUMNS])), "records", "sales")
        .groupBy("name_column", "name").agg(F.sum("records").alias("records"), F.sum("sales").alias("sales"))
    )
    keyed = names.select("name_column", F.explode(_without_one("name")).alias("rest"), F.struct("records", "name", "sales").alias("a"))
    pairs = keyed.join(keyed.withColumnRenamed("a", "b"), ["name_column", "rest"]).where("a.name < b.name").select(
        "name_column", "a", "b"
    ).distinct().where(F.levenshtein("a.name", "b.name") == 1)
    first_is_rare = F.col("a.records") < F.col("b.records")
    rare = F.when(first_is_rare, F.col("a")).otherwise(F.col("b"))
    common = F.when(first_is_rare, F.col("b")).otherwise(F.col("a"))
    return pairs.select("name_column", rare.alias("rare"), common.alias("common")).select(
        "name_column", F.col("rare.name").alias("rare_name"), F.col("common.name").alias("common_name"),
        F.col("rare.records").alias("rare_records"), F.col("common.records").alias("common_records"),
        F.col("rare.sales").alias("rare_sales"),
    )
