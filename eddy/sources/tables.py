"""Declared schemas and readers for the six raw inputs.

Nothing is inferred from the data: every reader passes its schema, so a file
with a drifted type fails at read time instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

TALLIES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.IntegerType()),
    ]
)

TAGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

NUMBER_FEED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.IntegerType()),
    ]
)

KEYSTROKES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.IntegerType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

SCHEMAS = {
    "readings": READINGS,
    "tallies": TALLIES,
    "tags": TAGS,
    "number_feed": NUMBER_FEED,
    "keystrokes": KEYSTROKES,
    "text_lines": TEXT_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of table ``name``: each new Parquet file arriving in ``folder`` becomes new rows.

    ``max_files_per_trigger`` bounds a micro-batch; files are taken oldest first.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_text(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded text: every line of every new file in ``folder`` becomes a row with ``value``.

    Line breaks are removed and nothing else is changed. Files carry no offsets,
    so order-sensitive jobs need a feed that records one, like ``text_lines``.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)
