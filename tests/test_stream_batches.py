"""Streams whose micro-batches are known, on readings made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from eddy.sources.tables import READINGS, stream_table
from eddy.streaming import jobs as streams

AT = dt.datetime(2025, 3, 3)


@pytest.fixture
def arrivals(spark, scratch):
    """Lands each list of (seq, key, value, ts_ms) as one file and returns the stream over them."""

    def land(*files):
        for rows in files:
            spark.createDataFrame([(*r, AT) for r in rows], READINGS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        return stream_table(spark, f"{scratch}/in", "readings", max_files_per_trigger=1)

    return land


def test_copies_in_later_batches_count_once(spark, scratch, arrivals):
    good, bad = [(i, "a", i, 1000 + i) for i in range(50)], [(100 + i, None, 1, 1) for i in range(5)]
    source = arrivals(good[:20] + good[:3] + bad, good[10:40], [(900, "b", 1, 5)] + bad, [good[0]] + good[30:] + [bad[0]])
    streams.readings_ingest_stream(source, f"{scratch}/out", f"{scratch}/ckpt")
    landed = lambda t, s: sorted(r.seq for r in streams.read_rows(spark, f"{scratch}/out/{t}", s).collect())
    assert landed("clean", streams.CLEAN) == [*range(50), 900]
    assert landed("quarantine", streams.QUARANTINE) == [*range(100, 105)]


@pytest.mark.parametrize("kind", ["totals", "sessions"])
def test_windows_count_copies_in_later_batches_once(spark, scratch, arrivals, kind):
    """Made-up batches that start at, before and after offsets already taken. No streaming state grows with them."""
    first, new = [(i, "a", 1, 1000 + 20 * i) for i in (1, 2, 4, 5)], [(i, "a", 1, 1000 + 20 * i) for i in (6, 7, 8)]
    source = arrivals(first + first[:1], first[3:] + new, first, [(3, "a", 1, 1180), new[0], (9, "a", 1, 1001), (10, "b", 1, 9000)])
    streams.event_time_stream(source, f"{scratch}/out", f"{scratch}/ckpt", kind=kind, delay_ms=3, size_ms=10)
    schema = streams.CONTENTS if kind == "sessions" else streams.TOTALS
    windows = streams.read_rows(spark, f"{scratch}/out/windows", schema).collect()
    assert sorted(r.window_start for r in windows) == [1020, 1040, 1080, 1100, 1120, 1140, 1160, 1180]
    assert all((len(r["values"]) if kind == "sessions" else r.readings) == 1 for r in windows)
    assert [r.seq for r in streams.read_rows(spark, f"{scratch}/out/late", streams.LATE).collect()] == [9]
    assert not os.path.exists(f"{scratch}/ckpt/state")


def test_watermark_on_a_wall_clock_interval(spark, scratch, arrivals):
    source = arrivals([(1, "a", 1, 100), (2, "a", 1, 90)], [(3, "a", None, 500), (4, "b", 1, 95)], [(5, "a", 1, 200)])
    query = streams.periodic_watermarks(source, f"{scratch}/out", f"{scratch}/ckpt", delay_ms=3, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    rows = streams.read_rows(spark, f"{scratch}/out", streams.WATERMARKS).collect()
    assert sorted(map(tuple, rows)) == [(0, 2, 100, 96), (1, 1, 100, 96), (2, 1, 200, 196)]


def test_pairs_of_held_rows_land_when_the_inputs_end(spark, scratch):
    """Made-up rows: the left input runs ahead, the stream is closed, resumed after all, and closed again."""

    def arrive(name, rows, kind):
        spark.createDataFrame(rows, f"seq long, key string, value {kind}").coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    def pairs():
        sources = [stream_table(spark, f"{scratch}/{name}", name) for name in ("tallies", "tags")]
        streams.pair_join_stream(*sources, f"{scratch}/out", f"{scratch}/ckpt")
        for _ in range(2):
            streams.finish_pairs(spark, f"{scratch}/out", f"{scratch}/ckpt")
        return sorted(map(tuple, streams.read_rows(spark, f"{scratch}/out/pairs", streams.PAIRS).collect()))

    arrive("tallies", [(1, "a", 1), (5, "a", 2), (6, "b", 3)], "int")
    arrive("tags", [(2, "a", "x"), (3, "a", "y")], "string")
    assert pairs() == [("a", 1, 2, "1x"), ("a", 5, 3, "2y")]
    arrive("tags", [(4, "a", "z"), (7, "b", "w")], "string")
    assert pairs() == [("a", 1, 2, "1x"), ("a", 5, 4, "2z"), ("b", 6, 7, "3w")]
