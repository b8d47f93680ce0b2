"""Streams with users' own state also run in a session that keeps Spark's default state store."""

from __future__ import annotations

import pytest

from eddy.sources.tables import READINGS, TAGS, TALLIES, stream_table
from eddy.streaming import jobs
from eddy.streaming.state import STATE_STORE_CONF

DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROWS = [(1, "a", 1), (2, "b", 5), (3, "a", 2), (4, "a", 4)]


@pytest.fixture
def default_store(spark):
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, DEFAULT_STORE)
    yield
    assert spark.conf.get(STATE_STORE_CONF) == DEFAULT_STORE
    spark.conf.set(STATE_STORE_CONF, before)


def arrivals(spark, folder, name, rows, schema):
    """The rows in two files, which the caller's stream reads in two runs."""
    for part in (rows[:2], rows[2:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
        yield stream_table(spark, f"{folder}/{name}", name)


def test_count_windows(spark, scratch, default_store):
    for tallies in arrivals(spark, scratch, "tallies", ROWS, TALLIES):
        jobs.count_window_stream(tallies, f"{scratch}/out", f"{scratch}/checkpoint")
    assert [tuple(r) for r in spark.read.schema(jobs.WINDOW_SUMS).parquet(f"{scratch}/out").collect()] == [("a", 0, 7)]


def test_outlier_alerts(spark, scratch, default_store):
    rows = [(seq, "a", 9 if seq == 12 else seq % 2, seq, None) for seq in range(14)]
    for readings in arrivals(spark, scratch, "readings", rows, READINGS):
        jobs.outlier_alerts_stream(readings, f"{scratch}/out", f"{scratch}/checkpoint")
    assert [(r.seq, r.value, r.earlier) for r in spark.read.schema(jobs.ALERTS).parquet(f"{scratch}/out").collect()] == [(12, 9, 12)]


def test_running_sums(spark, scratch, default_store):
    for tallies in arrivals(spark, scratch, "tallies", ROWS, TALLIES):
        jobs.rolling_sum_stream(tallies, f"{scratch}/out", f"{scratch}/checkpoint")
    found = {tuple(r) for r in spark.read.schema(jobs.RUNNING).parquet(f"{scratch}/out").collect()}
    assert found == {(1, "a", 1), (2, "b", 5), (3, "a", 3), (4, "a", 7)}


def test_settlements(spark, scratch, default_store):
    labels = [(2, "a", "x"), (3, "b", "y"), (4, "a", "z"), (9, None, None)]
    inputs = zip(arrivals(spark, scratch, "tallies", [*ROWS, (9, None, None)], TALLIES), arrivals(spark, scratch, "tags", labels, TAGS))
    for tallies, tags in inputs:
        jobs.tag_settlements_stream(tallies, tags, f"{scratch}/out", f"{scratch}/checkpoint")
    found = {tuple(r) for r in spark.read.schema(jobs.SETTLEMENTS).parquet(f"{scratch}/out").collect()}
    assert found == {(2, "a", "x", 1, 1), (3, "b", "y", 1, 5), (4, "a", "z", 2, 6)}
