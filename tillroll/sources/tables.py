"""Declared schemas of the raw input tables and a reader that enforces them.

Each table is one Parquet dataset named after the table inside a data folder.
Reading with the declared schema (instead of inferring one) makes a changed
upstream type fail loudly and lets Catalyst prune columns and push filters
straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillroll.session import FileSystem

_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
    "decimal(18,4)": DecimalType(18, 4),
    "decimal(20,2)": DecimalType(20, 2),
}


# Most that a streaming job takes in at once.
STREAM_BATCH_BYTES = 64 * 2**30


def schema_of(*fields: tuple[str, str]) -> StructType:
    """A nullable schema from ``(name, type)`` pairs, types named as Spark prints them."""
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in fields])


_schema = schema_of


SCHEMAS: dict[str, StructType] = {
    # Diner loyalty.
    "diner_purchases": _schema(
        ("customer_id", "string"), ("order_date", "date"), ("product_id", "bigint")
    ),
    "menu": _schema(("product_id", "bigint"), ("product_name", "string"), ("price", "int")),
    "members": _schema(("customer_id", "string"), ("join_date", "date")),
    # Pizza delivery.
    "customer_orders": _schema(
        ("order_id", "bigint"), ("customer_id", "bigint"), ("pizza_id", "bigint"),
        ("exclusions", "string"), ("extras", "string"), ("order_time", "timestamp_ntz"),
    ),
    "runner_orders": _schema(
        ("order_id", "bigint"), ("runner_id", "bigint"), ("pickup_time", "string"),
        ("distance", "string"), ("duration", "string"), ("cancellation", "string"),
    ),
    "runners": _schema(("runner_id", "bigint"), ("registration_date", "date")),
    "pizza_names": _schema(("pizza_id", "bigint"), ("pizza_name", "string")),
    "pizza_recipes": _schema(("pizza_id", "bigint"), ("toppings", "string")),
    "pizza_toppings": _schema(("topping_id", "bigint"), ("topping_name", "string")),
    "runner_ratings": _schema(
        ("order_id", "bigint"), ("rating", "int"), ("comment", "string"),
        ("rating_time", "timestamp_ntz"),
    ),
    # Weekly retail sales.
    "weekly_sales": _schema(
        ("week_date", "string"), ("region", "string"), ("platform", "string"),
        ("segment", "string"), ("customer_type", "string"), ("transactions", "int"),
        ("sales", "bigint"),
    ),
    # Integer arrays stored one element per row.
    "sequences": _schema(("seq_id", "bigint"), ("pos", "int"), ("value", "int")),
}

# Output of the weekly sales cleaning, as stored in ``clean_weekly_sales``.
CLEAN_WEEKLY_SALES = schema_of(
    ("week_date", "date"), ("week_number", "int"), ("month_number", "int"),
    ("calendar_year", "int"), ("region", "string"), ("platform", "string"),
    ("segment", "string"), ("age_band", "string"), ("demographic", "string"),
    ("customer_type", "string"), ("transactions", "int"), ("sales", "bigint"),
    ("avg_transaction", "decimal(20,2)"),
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Scan several tables at once, in the order given."""
    return [read_table(spark, data_dir, n) for n in names]


def rows_as_table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Literal rows as a DataFrame with the declared schema of table ``name``.

    For loading a handful of hand-entered rows (a correction batch, a few
    ratings typed in) through the same sinks and rules as a scanned table.
    """
    return spark.createDataFrame(rows, SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Open table ``name`` as a streaming source with its declared schema.

    A table stored as a folder is read from there, with files that arrive in it
    later.  A table stored as the single file ``<name>.parquet`` may be followed by
    drops named ``<name>-<anything>.parquet`` beside it.  Each file is read once, and
    which ones were read is kept in the stream's checkpoint.  A trigger takes about
    ``STREAM_BATCH_BYTES`` at most.  A table with no file at all is an error.
    """
    path, fs = table_path(data_dir, name), FileSystem(spark, data_dir)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", STREAM_BATCH_BYTES)
    if fs.is_folder(path):
        return reader.parquet(path)
    if not fs.exists(path) and not any(n.startswith(f"{name}-") for n in fs.list_names(data_dir)):
        raise FileNotFoundError(f"no table {name} in {data_dir}")
    return reader.option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}").parquet(data_dir)
