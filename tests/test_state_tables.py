"""Per-batch tables: retried batches replace themselves; compaction keeps the latest rows."""

from __future__ import annotations

from pyspark.sql import types as T

from eddy.streaming.state import BatchTable

SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("v", T.LongType())])


def test_latest_rows_survive_compaction_and_retries(spark, scratch):
    table = BatchTable(f"{scratch}/t", SCHEMA)
    truth = {}
    for b in range(14):
        rows = [(f"k{(b * 7 + i) % 11}", b * 100 + i) for i in range(3)]
        for k, v in rows:
            truth[k] = v
        stale = [(k, -1) for k, _ in rows]
        table.write(spark.createDataFrame(stale, SCHEMA), b)  # a failed first attempt of the batch
        table.write(spark.createDataFrame(rows, SCHEMA), b)  # the retry replaces it
        table.compact(spark, ["key"], b, every=4)
        assert {r.key: r.v for r in table.latest(spark, ["key"]).collect()} == truth
    assert table._newest_snapshot(spark, None)[0] == 11
    assert table.rows(spark).count() == 14 * 3


def test_reads_before_a_batch_ignore_later_folders(spark, scratch):
    table = BatchTable(f"{scratch}/t", SCHEMA)
    table.write(spark.createDataFrame([("a", 1)], SCHEMA), 0)
    table.write(spark.createDataFrame([("a", 2)], SCHEMA), 1)
    assert [r.v for r in table.latest(spark, ["key"], before=1).collect()] == [1]
    assert [r.v for r in table.last_batch(spark, before=1).collect()] == [1]
