"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, documents, data_dir)`` and
works on everything that the step before it kept; all but the last return the
columns of ``documents``.  :func:`run` stores each result in the shared folder
before the next step reads it, so a lost executor repeats one step at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.exact_duplicates import exact_duplicates
from tillroll.llm.frames import corpus_table, free_name, one_of_each
from tillroll.llm.language_id import UNDETERMINED, language_of, train_language_model
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.sequence_packing import assembled_sequences, pack_documents, read_vocabulary
from tillroll.llm.source_mixing import mixed_documents
from tillroll.session import fresh_run_dir

# Texts go to Python workers in batches of about this size, so that long ones need no more memory.
TEXT_BATCH = "2m"


def spare_workers(spark: SparkSession) -> None:
    """Set the session to need less of the executors' memory and disk.

    It sends ``TEXT_BATCH`` of rows to a Python worker at once, instead of 10,000 rows,
    and removes the shuffled rows of each written result instead of keeping them until
    the driver collects garbage.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", TEXT_BATCH)
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def keep_identified(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told, with the language found where none was given.

    Those without any letter go.  Where no document names its language there is
    nothing to learn from, and all documents with a letter stay as they are.
    """
    spare_workers(spark)
    model = train_language_model(documents)
    if not model.families:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    name = free_name(documents, "_found")
    # Marked so that the filter below does not work it out a second time.
    judge = language_of(model).asNondeterministic()
    found = documents.withColumn(name, judge(F.col("text"))["lang_pred"])
    return (
        found.where(F.col(name) != UNDETERMINED)
        .withColumn("lang", F.coalesce("lang", name)).select(documents.columns)
    )


def drop_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    spare_workers(spark)
    return one_of_each(documents, exact_duplicates, "keep_id")


def drop_near_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    spare_workers(spark)
    return one_of_each(documents, near_duplicates, "component_id")


def mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents of every source as often as its target weight asks for."""
    spare_workers(spark)
    return mixed_documents(documents)


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """All documents as training sequences of up to 1024 token ids."""
    spare_workers(spark)
    return assembled_sequences(pack_documents(documents, read_vocabulary()))


STAGES = [
    ("language", keep_identified),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the packed sequences."""
    folder = fresh_run_dir(spark, "corpus")
    result = corpus_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, result, data_dir).write.parquet(path)
        result = spark.read.parquet(path)
    return result
