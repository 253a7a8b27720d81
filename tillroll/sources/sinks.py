"""Table sinks: create-as, replace, validated all-or-nothing append.

Tables are Parquet folders addressed by path, so they live in whatever shared
storage the cluster uses.  Two write disciplines are offered:

* ``create_table_as``: the rows are written to a hidden staging folder and
  renamed into place in one step, so a stopped run leaves no table at all and
  rerunning succeeds.  It fails without writing when the table exists.
* ``replace_table``: the new rows are written in full before the table's folder is
  exchanged for theirs; the former table stays beside it under a hidden name.
* ``append_batch``: a batch becomes one ``load=<id>`` folder of the table,
  committed by a single rename.  Readers never see half a batch, and writing
  the same ``id`` twice (a replayed stream batch) is a no-op.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.session import FileSystem

LOAD_COLUMN = "load"


def _new_load_id() -> str:
    # A leading letter keeps partition discovery from reading the id as a number.
    return f"u{uuid.uuid4().hex}"


class TableExistsError(RuntimeError):
    """Raised when a create-as target already holds a table."""


class BatchRejectedError(ValueError):
    """Raised when a batch breaks a table rule; nothing has been written.

    ``failing_rows`` is a DataFrame of the offending rows and ``failing_count``
    their number.
    """

    def __init__(self, message: str, failing_rows: DataFrame, failing_count: int):
        super().__init__(message)
        self.failing_rows = failing_rows
        self.failing_count = failing_count


def _staging_path(path: str) -> str:
    parent, _, leaf = path.rstrip("/").rpartition("/")
    return f"{parent}/_staging-{leaf}-{uuid.uuid4().hex}"


def create_table_as(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store ``df`` as a new table at ``path``; fail if one is already there.

    The rows become the table's first ``load`` folder inside a hidden staging
    folder, which is renamed to ``path`` in one step once every file is
    written.  Later batches can be appended with :func:`append_batch`.
    """
    spark = df.sparkSession
    fs = FileSystem(spark, path)
    if fs.exists(path):
        raise TableExistsError(f"table already exists: {path}")
    staging = _staging_path(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(f"{staging}/{LOAD_COLUMN}={_new_load_id()}")
        if fs.exists(path) or not fs.rename(staging, path):
            raise TableExistsError(f"table appeared while writing: {path}")
    finally:
        if fs.exists(staging):
            fs.delete_own(staging)


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the table at ``path``, replacing an earlier run's output.

    The earlier table stays readable until every new file is written.  It is then
    moved to a hidden folder beside the new one, which its owner may delete.
    """
    fs = FileSystem(df.sparkSession, path)
    parent, _, leaf = path.rstrip("/").rpartition("/")
    ready = f"{parent}/_ready-{leaf}-{uuid.uuid4().hex}"
    create_table_as(df, ready)
    former = f"{parent}/_former-{leaf}-{uuid.uuid4().hex}"
    if fs.exists(path) and not fs.rename(path, former):
        raise RuntimeError(f"could not move the earlier table away from {path}")
    if not fs.rename(ready, path):
        raise RuntimeError(f"could not move {ready} to {path}")


def read_table_at(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a table written by these sinks; batch folders are hidden from the result."""
    reader = spark.read
    if schema is not None:
        if not FileSystem(spark, path).exists(path):
            return spark.createDataFrame([], schema)
        has_loads = any(n.startswith(f"{LOAD_COLUMN}=") for n in FileSystem(spark, path).list_names(path))
        if not has_loads:
            return reader.schema(schema).parquet(path)
        with_load = StructType([*schema.fields, StructField(LOAD_COLUMN, StringType())])
        return reader.schema(with_load).parquet(path).drop(LOAD_COLUMN)
    df = reader.parquet(path)
    return df.drop(LOAD_COLUMN) if LOAD_COLUMN in df.columns else df


def create_table_if_absent(spark: SparkSession, path: str, schema: StructType | None = None) -> bool:
    """Make an empty batch table at ``path`` unless one exists; True if it was created.

    With a schema the table keeps its column types and can be read while empty.
    """
    fs = FileSystem(spark, path)
    if fs.exists(path):
        return False
    if schema is not None:
        create_table_as(spark.createDataFrame([], schema), path)
        return True
    fs.mkdirs(path)
    return True


def append_batch(df: DataFrame, path: str, batch_id: str | int | None = None) -> bool:
    """Append ``df`` to the batch table at ``path`` as one atomic ``load`` folder.

    Returns False without writing when a load with the same id is already
    committed, which makes replays of a stream batch idempotent.
    """
    spark = df.sparkSession
    fs = FileSystem(spark, path)
    load_id = str(batch_id) if batch_id is not None else _new_load_id()
    target = f"{path.rstrip('/')}/{LOAD_COLUMN}={load_id}"
    if fs.exists(target):
        return False
    create_table_if_absent(spark, path)
    staging = f"{path.rstrip('/')}/_staging-{load_id}-{uuid.uuid4().hex}"
    try:
        df.write.mode("errorifexists").parquet(staging)
        if not fs.rename(staging, target):
            raise RuntimeError(f"could not commit batch {load_id} to {path}")
    finally:
        if fs.exists(staging):
            fs.delete_own(staging)
    return True


def rule_failures(df: DataFrame, rule: Column) -> DataFrame:
    """Rows for which ``rule`` is false.  A NULL outcome passes, as in a SQL CHECK."""
    return df.filter(~F.coalesce(rule, F.lit(True)))


def validated_append(df: DataFrame, path: str, rule: Column, report_rows: int = 20) -> None:
    """Append the whole batch if every row satisfies ``rule``; otherwise write nothing.

    The rule is checked over the complete batch before any file is written.
    On failure a ``BatchRejectedError`` names the number of failing rows, shows
    the first ``report_rows`` of them and carries all of them as a DataFrame.
    """
    spark = df.sparkSession
    create_table_if_absent(spark, path)
    failing = rule_failures(df, rule)
    failing_count = failing.count()
    if failing_count:
        shown = "\n".join(str(r) for r in failing.limit(report_rows).collect())
        raise BatchRejectedError(
            f"{failing_count} row(s) break the rule; nothing was written to {path}:\n{shown}",
            failing,
            failing_count,
        )
    append_batch(df, path)
