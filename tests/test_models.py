"""Stateful jobs against step-by-step models of their rules, on the full tables."""

from __future__ import annotations

import os

import duckdb
import random

import pytest
from helpers import duckdb_rows, rows_of
from pyspark.sql import functions as F
from rule_models import dynamic_sessions, ledger, pairs, sessions

from eddy import jobs
from eddy.operators import sessions as session_operators
from eddy.plans.scan import assign_segments
from eddy.plans.watermark import per_row_watermark


def valid_readings(tables):
    return duckdb.sql(
        f"SELECT DISTINCT ON (seq) seq, key, value, ts_ms FROM '{tables}/readings.parquet' "
        "WHERE key IS NOT NULL AND value IS NOT NULL AND ts_ms IS NOT NULL ORDER BY seq"
    ).fetchall()


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip("tables missing")
    return path


def test_session_report_and_late_rows(spark, tables):
    closed, late = sessions(valid_readings(tables), 5, 3)
    expected = sorted(
        (k, s, e, e - 1, f, tuple(m[3] for m in ms), tuple(m[2] for m in ms)) for k, s, e, f, ms in closed
    )
    got = sorted(
        (r.key, r.window_start, r.window_end, r.max_timestamp, r.fired_watermark, tuple(r.timestamps), tuple(r["values"]))
        for r in jobs.session_window_report(spark, tables).collect()
    )
    assert got == expected
    assert sorted(tuple(r) for r in jobs.session_late_rows(spark, tables).collect()) == sorted(late)


def test_activity_sessions(spark, tables):
    closed, _ = sessions(valid_readings(tables), 1_800_000, 600_000)
    expected = sorted((k, s, e, len(ms), sum(m[2] for m in ms)) for k, s, e, _, ms in closed)
    assert sorted(tuple(r) for r in jobs.activity_sessions(spark, tables).collect()) == expected
    per_key = {}
    for k, s, e, n, _ in expected:
        c, rows, longest = per_key.get(k, (0, 0, 0))
        per_key[k] = (c + 1, rows + n, max(longest, e - s))
    got = {r.key: (r.sessions, r.readings, r.longest_ms) for r in jobs.session_counts_per_key(spark, tables).collect()}
    assert got == per_key


def test_pairing_matches_slot_model(spark, tables):
    events = duckdb.sql(
        f"SELECT key, seq, 0 AS side, CAST(value AS VARCHAR) FROM '{tables}/tallies.parquet' WHERE key IS NOT NULL "
        f"UNION ALL SELECT key, seq, 1, value FROM '{tables}/tags.parquet' WHERE key IS NOT NULL ORDER BY seq, side"
    ).fetchall()
    out, pending = pairs(events)
    got = sorted(
        (r.key, r.left_seq, r.right_seq, None if r.left_value is None else str(r.left_value), r.right_value)
        for r in jobs.pair_join(spark, tables).collect()
    )
    assert got == sorted(out)
    waiting = {r.key: r.seq for r in jobs.unpaired_pending(spark, tables).collect()}
    assert waiting == {k: v[0] for k, v in pending.items()}


@pytest.mark.parametrize("segment_rows", [None, "37"])
def test_pairing_ledger_accounts_for_every_row(spark, data_root, segment_rows):
    tables = f"{data_root}/sf0.001"
    events = duckdb.sql(
        f"SELECT key, seq, 'left' AS side FROM '{tables}/tallies.parquet' "
        f"UNION ALL SELECT key, seq, 'right' FROM '{tables}/tags.parquet' ORDER BY seq, side"
    ).fetchall()
    expected = sorted((side, seq, *rest) for (side, seq), rest in ledger(events).items())
    if segment_rows:
        spark.conf.set("eddy.scan.segmentRows", segment_rows)
    try:
        got = jobs.pairing_ledger(spark, tables).collect()
    finally:
        spark.conf.unset("eddy.scan.segmentRows")
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == expected


def test_disorder_quantiles_within_bound(spark, tables):
    rows = valid_readings(tables)
    lags, mx = {}, None
    for seq, key, value, t in rows:
        lags.setdefault(key, []).append(0 if mx is None else max(mx - t, 0))
        mx = t if mx is None else max(mx, t)
    got = {r.key: r for r in jobs.disorder_profile(spark, tables).collect()}
    assert set(got) == set(lags)
    for key, ls in lags.items():
        ls.sort()
        r, n = got[key], len(ls)
        assert r.readings == n and r.max_lag_ms == ls[-1]
        for q, v in ((0.5, r.p50_lag_ms), (0.9, r.p90_lag_ms), (0.99, r.p99_lag_ms)):
            ranks = [i + 1 for i, x in enumerate(ls) if x == v]
            assert ranks and any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (key, q)


def test_dynamic_gap_sessions(spark, tables):
    expected = dynamic_sessions(valid_readings(tables), lambda v: min(max(v, 1), 3600) * 1000)
    assert sorted(tuple(r) for r in jobs.dynamic_gap_sessions(spark, tables).collect()) == sorted(expected)


def test_count_window_contents(spark, tables):
    """Members in order per complete window; the wall-clock column is only checked for presence."""
    sql = """
    WITH n AS (SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 3 AS window_no
               FROM tallies WHERE key IS NOT NULL)
    SELECT key, CAST(window_no AS BIGINT) AS window_no, list(seq ORDER BY seq) AS seqs, list(value ORDER BY seq) AS values
    FROM n GROUP BY key, window_no HAVING count(*) = 3
    """
    df = jobs.count_window_contents(spark, tables)
    assert df.where("processed_at IS NULL").count() == 0
    cols, expected = duckdb_rows(tables, sql)
    assert rows_of(df.select(*cols)) == expected


@pytest.mark.parametrize("seed", range(4))
def test_sessions_of_disordered_rows_in_small_segments(spark, seed):
    """Random times, made up for the test: dense and sparse keys, stragglers, and one clock that was reset."""
    pick = random.Random(seed)
    clock, rows = 0, []
    for seq in range(600):
        clock += pick.choice([0, 1, 1, 2, 9])
        behind = pick.choice([0, 0, 0, pick.randrange(8), pick.randrange(40)])
        rows.append((seq, pick.choice("aaab"), pick.randrange(5), clock - behind if seq % 97 else -1000))
    closed, late = sessions(rows, 5, 3)
    wm = per_row_watermark(spark.createDataFrame(rows, "seq long, key string, value int, ts_ms long"), 3, segment_rows=50)
    replayed = session_operators.replay_sessions(wm, 5, segment_rows=20).collect()
    assert sorted((r.seq, r.key, r.value, r.ts_ms) for r in replayed if r.late) == sorted(late)
    members = [(r.key, r.window_start, r.window_end, r.seqs) for r in replayed if not r.late]
    assert sorted(members) == sorted((k, s, e, [m[0] for m in rows_]) for k, s, e, _, rows_ in closed)
    totals = session_operators.session_totals(session_operators.replay_sessions(wm, 5, segment_rows=20, contents=False))
    expected = sorted((k, s, e, len(rows_), sum(m[2] for m in rows_)) for k, s, e, _, rows_ in closed)
    assert sorted(tuple(r) for r in totals.collect()) == expected


def test_reset_clock_does_not_stretch_the_ranges_of_a_key(spark):
    """Two rows from a reset clock, made up for the test, leave the other ranges at about the wanted size."""
    times = [0, 1] + [10_000_000_000 + i for i in range(3000)]
    cut = assign_segments(spark.createDataFrame([("a", t) for t in times], "key string, ts_ms long"), ["key"], "ts_ms", segment_rows=100)
    ranges = cut.groupBy("_seg").agg(F.count("*").alias("n"), F.min("ts_ms").alias("low"), F.max("ts_ms").alias("high")).orderBy("_seg").collect()
    assert max(r.n for r in ranges) <= 200
    assert all(a.high < b.low for a, b in zip(ranges, ranges[1:]))
