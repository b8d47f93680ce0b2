"""Users' own aggregates: partial states merged across tasks give what one serial pass gives."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from eddy.functions.accumulators import distinct_estimate, geometric_mean, smoothed
from eddy.jobs import smoothed_readings
from eddy.operators.accumulators import Accumulator, aggregate, rolling
from eddy.operators.count_windows import assign_count_windows
from eddy.operators.event_time import tumbling, watermarked_readings
from eddy.sources.tables import READINGS

#: Not commutative: parts in the wrong order give another text.
JOINED = Accumulator(
    "text string",
    lambda s, row: ((s[0] if s else "") + f"{row['value']},",),
    lambda a, b: (a[0] + b[0],),
    lambda s: s,
    "text string",
)


def readings(spark, n=900, parts=7):
    rng = random.Random(5)
    rows = [(seq * 3, rng.choice(["hot"] * 6 + ["a", "b", None]), rng.randrange(1, 500), seq * 900_000, None) for seq in range(n)]
    repeated = rows + rng.sample(rows, n // 10)
    rng.shuffle(repeated)
    return rows, spark.createDataFrame(repeated, READINGS).repartition(parts)


def serial(rows, accumulator):
    states, found = {}, {}
    for seq, key, value, *_ in rows:
        states[key] = accumulator.add(states.get(key), {"value": value})
        found[seq] = accumulator.finish(states[key])[0]
    return found


@pytest.mark.parametrize("segment_rows", [None, 20])
@pytest.mark.parametrize("accumulator", [smoothed(0.1), JOINED], ids=["smoothed", "joined"])
def test_rolling_equals_serial_pass(spark, accumulator, segment_rows):
    rows, df = readings(spark)
    rows = [r for r in rows if r[1] is not None]
    out = rolling(df.where("key is not null"), accumulator, segment_rows=segment_rows, drop_repeated=True)
    assert out.columns == [*df.columns, accumulator.result.split()[0]]
    found = {r["seq"]: r[-1] for r in out.collect()}
    expected = serial(rows, accumulator)
    assert found.keys() == expected.keys() and out.count() == len(rows)
    for seq, value in expected.items():
        assert found[seq] == (value if isinstance(value, str) else pytest.approx(value, rel=1e-9))


def test_hot_key_runs_in_many_tasks(spark):
    rows = [(seq, "hot", 1, seq, None) for seq in range(2000)]
    out = rolling(spark.createDataFrame(rows, READINGS), smoothed(0.5), segment_rows=50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert out.select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {r["smoothed"] for r in out.collect()} == {1.0}  # equal values stay exactly as they are


def test_smoothing_example(spark, scratch):
    rows = [(1, "a", 100, 0, None), (2, "a", 200, 0, None), (2, "a", 200, 0, None), (5, "a", 0, 0, None), (3, "a", None, 0, None), (4, None, 7, 0, None)]
    spark.createDataFrame(rows, READINGS).write.parquet(f"{scratch}/readings.parquet")
    found = smoothed_readings(spark, scratch)
    assert found.columns == ["seq", "key", "value", "smoothed"]
    assert [tuple(r) for r in found.orderBy("seq").collect()] == [(1, "a", 100, 100.0), (2, "a", 200, pytest.approx(110)), (5, "a", 0, pytest.approx(99))]


@pytest.mark.parametrize("held", [2, 50_000])
def test_count_windows_and_time_windows(spark, held):
    _, df = readings(spark)
    df = df.where("key is not null").dropDuplicates(["seq"])
    windows = {
        "window_no": assign_count_windows(df, 3),
        "window_start": tumbling(watermarked_readings(df, 0), 3_600_000).where("not late"),
    }
    for window, rows in windows.items():
        groups: dict = {}
        for r in rows.collect():
            groups.setdefault((r["key"], r[window]), []).append(r["value"])
        means = {(r[0], r[1]): r[2] for r in aggregate(rows, ["key", window], geometric_mean(), held).collect()}
        assert means == {g: pytest.approx(math.prod(v) ** (1 / len(v))) for g, v in groups.items()}
        counts = {(r[0], r[1]): r[2] for r in aggregate(rows, ["key", window], distinct_estimate(), held).collect()}
        assert counts == {g: len(set(v)) for g, v in groups.items()}


def test_null_groups_odd_values_and_empty_tables(spark):
    df = spark.createDataFrame([(None, 4), (None, 9), ("a", None), ("b", 0), ("b", 5)], "key string, value int")
    found = {r["key"]: r["geometric_mean"] for r in aggregate(df, ["key"], geometric_mean()).collect()}
    assert found == {None: pytest.approx(6.0), "a": None, "b": None}
    assert aggregate(df.limit(0), ["key"], geometric_mean()).collect() == []
    empty = spark.createDataFrame([], READINGS)
    assert rolling(empty, smoothed(0.1)).collect() == []


def test_estimate_of_many_values(spark):
    df = spark.range(40_000).selectExpr("'all' as key", "id % 20000 as value").repartition(6)
    assert aggregate(df, ["key"], distinct_estimate()).first()["distinct_values"] == pytest.approx(20_000, rel=0.12)
