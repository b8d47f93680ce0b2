"""Rows without another row of their key in reach are settled without a replay, wherever time is sliced."""

from __future__ import annotations

import random

import pytest
from rule_models import sessions as model

from eddy.operators import sessions
from eddy.plans.watermark import per_row_watermark

GAP, DELAY = 5, 3
EDGE = GAP * sessions.SLICE_GAPS
SCHEMA = "seq long, key string, value int, ts_ms long"


@pytest.fixture
def replayed_rows(monkeypatch):
    """Counts the single rows that are replayed in order."""
    seen, replay = [], sessions._replayed

    def watched(items, *args, **options):
        seen.append(items.where("_kind = 1").count())
        return replay(items, *args, **options)

    monkeypatch.setattr(sessions, "_replayed", watched)
    return seen


def closed(found):
    return sorted((r.key, r.window_start, r.window_end, tuple(r.seqs)) for r in found if not r.late and not r.open)


def expected(rows):
    ended, late = model(rows, GAP, DELAY)
    return sorted((k, s, e, tuple(m[0] for m in ms)) for k, s, e, _, ms in ended), sorted(r[0] for r in late)


def test_only_rows_with_neighbours_are_replayed(spark, replayed_rows):
    rows = [(1, "a", 1, 1000), (2, "a", 1, 500), (3, "b", 1, 700), (4, "b", 1, 703), (5, "c", 1, 1010)]
    found = sessions.replay_sessions(per_row_watermark(spark.createDataFrame(rows, SCHEMA), DELAY), GAP).collect()
    assert (closed(found), sorted(r.seq for r in found if r.late)) == expected(rows)
    assert replayed_rows == [2]


def test_rows_at_the_edges_of_slices(spark):
    near = [edge + d for edge in (-EDGE, 0, EDGE, 2 * EDGE) for d in (-6, -5, -1, 0, 4, 5, 6)]
    draw = random.Random(3)
    rows = [(i + 1, draw.choice("abcdef"), i, t) for i, t in enumerate(draw.sample(near * 2, 2 * len(near)))]
    found = sessions.replay_sessions(per_row_watermark(spark.createDataFrame(rows, SCHEMA), DELAY), GAP).collect()
    assert (closed(found), sorted(r.seq for r in found if r.late)) == expected(rows)


def test_a_carried_session_is_a_neighbour(spark, replayed_rows):
    carried = spark.createDataFrame(
        [("a", 100, 109, [1, 2], [100, 104], [1, 1])],
        "key string, window_start long, window_end long, seqs array<long>, timestamps array<long>, values array<int>",
    )
    rows = spark.createDataFrame([(3, "a", 1, 109, 100), (4, "a", 1, 130, 105), (5, "b", 1, 50, 126)], f"{SCHEMA}, wm_before long")
    found = sessions.continue_sessions(rows, carried, GAP, 126).collect()
    assert closed(found) == [("a", 100, 114, (1, 2, 3))]
    assert [(r.key, r.seqs) for r in found if r.open] == [("a", [4])]
    assert [r.seq for r in found if r.late] == [5]
    assert replayed_rows == [1]


def test_lone_rows_of_a_key_cut_into_segments(spark):
    """The first and last row of a segment may have a neighbour in the next one."""
    draw = random.Random(5)
    rows = [(i + 1, "a" if i % 4 else "b", i, t) for i, t in enumerate(draw.sample(range(0, 1200), 160))]
    wm = per_row_watermark(spark.createDataFrame(rows, SCHEMA), DELAY)
    found = sessions.replay_sessions(wm, GAP, segment_rows=10).collect()
    assert (closed(found), sorted(r.seq for r in found if r.late)) == expected(rows)


def test_no_task_sorts_all_rows_of_a_frequent_key(spark, monkeypatch):
    plans, cut = [], sessions.cut

    def watched(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut(df)

    monkeypatch.setattr(sessions, "cut", watched)
    rows = spark.createDataFrame([(i, "a", 1, i, None) for i in range(50)], f"{SCHEMA}, wm_before long")
    plans.append(sessions.replay_sessions(rows, GAP, contents=False)._jdf.queryExecution().executedPlan().toString())
    windows = [line for p in plans for line in p.splitlines() if "Window [" in line]
    assert windows and all("_seg#" in line for line in windows)
