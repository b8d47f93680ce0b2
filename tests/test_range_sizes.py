"""Ranges of a long sequence stay small enough for a task to sort several of them in memory."""

from __future__ import annotations

from pyspark.sql import functions as F

from eddy.plans.scan import SEG, assign_segments

ROWS = 160_000


def largest(df):
    return df.groupBy(SEG).count().agg(F.max("count")).first()[0]


def test_whole_table(spark):
    assert largest(assign_segments(spark.range(12_000_000), [], "id", min_segments=64)) <= ROWS


def test_large_key(spark):
    assert largest(assign_segments(spark.range(1_000_000).withColumn("key", F.lit("a")), ["key"], "id")) <= ROWS
