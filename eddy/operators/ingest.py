"""Ingest of the raw event log: repeated deliveries, validation, quarantine.

A delivery may repeat: exact copies with the same ``seq``. A reading is valid
when key, value and event time are all present. Each distinct ``seq`` ends in
exactly one of two outputs, the clean table or the quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED = ("key", "value", "ts_ms")


def is_valid(columns: tuple[str, ...] = REQUIRED) -> Column:
    c = F.col(columns[0]).isNotNull()
    for name in columns[1:]:
        c = c & F.col(name).isNotNull()
    return c


def valid_rows(df: DataFrame) -> DataFrame:
    """Valid readings, repeats not yet removed. The null tests reach the Parquet scan."""
    return df.where(is_valid())


def reject_reason(columns: tuple[str, ...] = REQUIRED) -> Column:
    """Name of the first null required column, or null for a valid row."""
    r = F.when(F.col(columns[0]).isNull(), F.lit(columns[0]))
    for name in columns[1:]:
        r = r.when(F.col(name).isNull(), F.lit(name))
    return r


def distinct_deliveries(df: DataFrame, order: str = "seq") -> DataFrame:
    """One row per ``order`` value. Copies are identical, so any one may stay."""
    return df.dropDuplicates([order])


def with_event_time(df: DataFrame, time: str = "ts_ms", out: str = "event_time") -> DataFrame:
    """Event time as a timestamp from milliseconds since 1970-01-01 UTC."""
    return df.withColumn(out, F.timestamp_millis(F.col(time)))


def clean_readings(raw: DataFrame) -> DataFrame:
    """Valid readings, one per ``seq``, with ``event_time``; keys untouched."""
    clean = distinct_deliveries(valid_rows(raw))
    return with_event_time(clean).select("seq", "key", "value", "ts_ms", "event_time", "arrival_ts")


def rejected_readings(raw: DataFrame) -> DataFrame:
    """Invalid readings, one per ``seq``, with the first null column as reason."""
    bad = raw.where(~is_valid())
    return distinct_deliveries(bad).select("seq", "key", "value", "ts_ms", reject_reason().alias("reason"))


def repeated_deliveries(raw: DataFrame, order: str = "seq") -> DataFrame:
    """Every ``order`` value delivered more than once, with its number of copies."""
    return (
        raw.groupBy(order)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def split_ingest(raw: DataFrame) -> DataFrame:
    """Distinct deliveries with ``reason`` (null when valid) and ``event_time``.

    The clean table and the quarantine are the two sides of this one frame, so
    an ingest job removes repeats once for both.
    """
    d = distinct_deliveries(raw)
    return with_event_time(d).withColumn("reason", reject_reason())
