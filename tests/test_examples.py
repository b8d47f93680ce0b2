"""Small worked examples of every operator, and edge cases of the watermark and window rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import timed

from eddy.operators import count_windows as cw
from eddy.operators import event_time as et
from eddy.operators import keyed, pairing, rows, sessions
from eddy.plans.watermark import MAX_WATERMARK, per_row_watermark

MAX = MAX_WATERMARK


def numbers(spark, n):
    return spark.createDataFrame([(i, i) for i in range(1, n + 1)], "seq long, value int")


def pairs(spark, items):
    return spark.createDataFrame(
        [(i + 1, k, v) for i, (k, v) in enumerate(items)], "seq long, key string, value int"
    )


def ordered(df, col, by="seq"):
    return [r[col] for r in df.orderBy(by).collect()]


def test_map_filter_flat_map(spark):
    f = numbers(spark, 5)
    assert ordered(rows.doubled_numbers(f), "value_x2") == [2, 4, 6, 8, 10]
    assert ordered(rows.even_numbers(f), "value") == [2, 4]
    assert sorted(r.value for r in rows.evens_twice(f).collect()) == [2, 2, 4, 4]


def test_side_outputs_and_fan_out(spark):
    routed = rows.divisibility_routing(numbers(spark, 10))

    def by(tag):
        return sorted(r.value for r in routed.where(F.col("tag") == tag).collect())

    assert by("by2") == [2, 4, 6, 8, 10]
    assert by("by3") == [3, 6, 9]
    assert by("by4") == [4, 8]
    branches = rows.fan_out_branches(numbers(spark, 10))
    got = {lab: sorted(r.value for r in branches.where(F.col("label") == lab).collect()) for lab in ("x2", "x100")}
    assert got == {"x2": [4, 8, 12, 16, 20], "x100": [200, 400, 600, 800, 1000]}


def test_overflowing_values_widen(spark):
    f = spark.createDataFrame([(1, 2147483647), (2, -2147483648), (3, None)], "seq long, value int")
    assert ordered(rows.doubled_numbers(f), "value_x2") == [4294967294, -4294967296, None]


PAIRS_ABC = [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 5), ("b", 6), ("b", 7), ("b", 8), ("c", 9)]


def test_running_sum_reduce_and_state_agree(spark):
    df = pairs(spark, PAIRS_ABC)
    expected = [1, 3, 6, 10, 5, 11, 18, 26, 9]
    assert ordered(keyed.rolling_sum(df), "running_sum") == expected
    assert ordered(keyed.rolling_reduce(df, "sum"), "reduced") == expected

    def add(state, row):
        total = (state or 0) + row["value"]
        return total, {"seq": row["seq"], "key": row["key"], "total": total}

    stateful = keyed.stateful_map(df, add, "seq long, key string, total long")
    assert ordered(stateful, "total") == expected


def test_running_sum_with_tiny_segments(spark):
    df = pairs(spark, PAIRS_ABC * 5)
    got = ordered(keyed.rolling_sum(df, segment_rows=2), "running_sum")
    totals, expected = {}, []
    for k, v in PAIRS_ABC * 5:
        totals[k] = totals.get(k, 0) + v
        expected.append(totals[k])
    assert got == expected


def test_max_by_keeps_earliest_on_ties(spark):
    df = pairs(spark, [("a", 2), ("a", 1), ("b", 2), ("a", 3), ("a", 1), ("b", 1)])
    out = keyed.rolling_max_by(df, "value", ["seq", "value"])
    assert ordered(out, "max_value") == [2, 2, 2, 3, 3, 2]
    ties = keyed.rolling_max_by(pairs(spark, [("a", 5)] * 3), "value", ["seq", "value"], segment_rows=1)
    assert ordered(ties, "max_seq") == [1, 1, 1]


def test_fold_appends_characters(spark):
    items = [("a", c) for c in (119, 111, 114, 108, 100, 33)] + [("b", c) for c in (116, 104, 101, 114, 101, 33)]
    out = keyed.rolling_fold_text(pairs(spark, items), "hello ")
    texts = ordered(out, "text")
    assert texts[5] == "hello world!" and texts[11] == "hello there!"
    assert texts[0] == "hello w" and len(texts) == 12


def test_codepoints_beyond_bmp_and_invalid(spark):
    # Made-up keystrokes: emoji, CJK, a surrogate, out of range, negative, null, backspace.
    items = [("k", 0x1F600), ("k", 0x4E2D), ("k", 0xD800), ("k", 0x110000), ("k", -1), ("k", None), ("k", 8), ("k", 0xE9)]
    out = keyed.final_text(pairs(spark, items)).collect()[0]
    assert out.text == "\U0001F600中����\x08é"
    assert out.keystrokes == 8


PAIRS_BY_COUNT = [("a", v) for v in range(1, 8)] + [("b", v) for v in range(8, 12)] + [("c", 12)]


def test_count_windows_report(spark):
    out = {(r.key, r.window_no): r for r in cw.count_window_report(pairs(spark, PAIRS_BY_COUNT), 3).collect()}
    assert set(out) == {("a", 0), ("a", 1), ("b", 0)}
    a0, a1, b0 = out["a", 0], out["a", 1], out["b", 0]
    assert (a0.sum, a0.product, a0.mean, a0.state, a0.min_value) == (6, 6, 2.0, "123", 1)
    assert (a1.sum, a1.product, a1.mean, a1.state, a1.min_value) == (15, 120, 5.0, "123456", 4)
    assert (b0.sum, b0.product, b0.mean, b0.state, b0.min_value) == (27, 720, 9.0, "8910", 8)
    assert list(a1["values"]) == [4, 5, 6]


def test_count_window_min_takes_latest_tie(spark):
    out = cw.count_window_report(pairs(spark, [("a", 7)] * 3), 3).collect()[0]
    assert out.min_seq == 3


def test_count_window_members_skip_incomplete_tail(spark):
    out = cw.assign_count_windows(pairs(spark, PAIRS_BY_COUNT), 3, segment_rows=2)
    assert sorted((r.key, r.value, r.window_no) for r in out.collect()) == [
        ("a", 1, 0), ("a", 2, 0), ("a", 3, 0), ("a", 4, 1), ("a", 5, 1), ("a", 6, 1),
        ("b", 8, 0), ("b", 9, 0), ("b", 10, 0),
    ]


def test_product_overflow_fails(spark):
    df = pairs(spark, [("a", 2_000_000_000), ("a", 2_000_000_000), ("a", 2_000_000_000)])
    w = cw.count_window_groups(df, 3, [cw.members()])
    try:
        cw.with_product(w).collect()
    except Exception as exc:
        assert "overflow" in str(exc).lower()
    else:
        raise AssertionError("an overflowing product must fail")


def test_pairing_consumes_and_replaces(spark):
    left = spark.createDataFrame([(1, "k", 1), (2, "k", 2), (5, "k", 3), (6, "k", 4)], "seq long, key string, value int")
    right = spark.createDataFrame([(3, "k", "r1"), (4, "k", "r2")], "seq long, key string, value string")
    got = sorted((r.left_seq, r.right_seq, r.joined) for r in pairing.pair_join(left, right).collect())
    assert got == [(2, 3, "2r1"), (5, 4, "3r2")]
    pending = pairing.unpaired_pending(left, right).collect()
    assert [(p.side, p.seq) for p in pending] == [("left", 6)]


def test_pairing_across_keys(spark):
    left = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", 3)], "seq long, key string, value int")
    right = spark.createDataFrame([(4, "b", "y"), (5, "c", "z"), (6, "a", "x")], "seq long, key string, value string")
    got = sorted((r.key, r.joined) for r in pairing.pair_join(left, right).collect())
    assert got == [("a", "1x"), ("b", "2y"), ("c", "3z")]


DISORDERED_TIMES = [2, 1, 3, 9, 4, 5, 6, 7, 14, 10, 9]


def window_rows(report):
    return sorted(
        (r.window_start, r.window_end, r.fired_watermark, list(r.timestamps), list(r["values"])) for r in report.collect()
    )


def test_tumbling_windows_and_late_rows(spark):
    wm = per_row_watermark(timed(spark, DISORDERED_TIMES), 3, segment_rows=3)
    assert ordered(wm, "wm_after") == [-2, -2, -1, 5, 5, 5, 5, 5, 10, 10, 10]
    t = et.tumbling(wm, 5)
    assert window_rows(et.window_report(t.where(~F.col("late")), wm, 3)) == [
        (0, 5, 5, [2, 1, 3], [1, 2, 3]),
        (5, 10, 10, [9, 5, 6, 7], [4, 6, 7, 8]),
        (10, 15, MAX, [14, 10], [9, 10]),
    ]
    assert ordered(t.where(F.col("late")), "seq") == [5, 11]


def test_sliding_windows(spark):
    wm = per_row_watermark(timed(spark, [5, 6, 7, 8]), 3)
    assert window_rows(et.window_report(et.sliding(wm, 4, 2), wm, 3)) == [
        (2, 6, MAX, [5], [1]),
        (4, 8, MAX, [5, 6, 7], [1, 2, 3]),
        (6, 10, MAX, [6, 7, 8], [2, 3, 4]),
        (8, 12, MAX, [8], [4]),
    ]
    assert et.sliding_late(wm, 4, 2).count() == 0


def session_rows(spark, ts, gap=5):
    wm = per_row_watermark(timed(spark, ts), 3)
    replayed = sessions.replay_sessions(wm, gap)
    report = sessions.session_report(replayed, wm, 3)
    late = sorted(r.ts_ms for r in sessions.session_late_rows(replayed).collect())
    return window_rows(report), late


def test_sessions_split_by_gap(spark):
    got, late = session_rows(spark, [5, 6, 7, 12, 17, 23, 24, 25, 31, 30, 37, 38])
    assert got == [
        (5, 22, 21, [5, 6, 7, 12, 17], [1, 2, 3, 4, 5]),
        (23, 36, MAX, [23, 24, 25, 31, 30], [6, 7, 8, 9, 10]),
        (37, 43, MAX, [37, 38], [11, 12]),
    ]
    assert late == []


def test_row_behind_watermark_joins_open_window(spark):
    wm = per_row_watermark(timed(spark, [11, 6]), 3)
    t = et.tumbling(wm, 5)
    assert t.where(F.col("late")).count() == 0


def test_watermark_is_shared_by_keys(spark):
    df = spark.createDataFrame([(1, "a", 1, 20), (2, "b", 2, 1)], "seq long, key string, value int, ts_ms long")
    t = et.tumbling(per_row_watermark(df, 3), 5)
    assert [r.key for r in t.where(F.col("late")).collect()] == ["b"]


def test_row_refused_by_one_sliding_window_counts_in_the_other(spark):
    wm = per_row_watermark(timed(spark, [9, 5]), 3)
    starts = sorted(r.window_start for r in et.sliding(wm, 4, 2).where(F.col("seq") == 2).collect())
    assert starts == [4]
    assert et.sliding_late(wm, 4, 2).count() == 0


def test_fired_session_is_not_reopened(spark):
    got, late = session_rows(spark, [5, 13, 7, 1])
    assert [(s, e) for s, e, *_ in got] == [(5, 10), (7, 12), (13, 18)]
    assert late == [1]


def test_open_session_rescues_old_row(spark):
    got, late = session_rows(spark, [5, 10, 15, 1])
    assert [(s, e) for s, e, *_ in got] == [(1, 20)]
    assert late == []


def test_windows_before_the_epoch(spark):
    wm = per_row_watermark(timed(spark, [-6, -5, -1]), 3)
    t = et.tumbling(wm, 5).where(~F.col("late"))
    assert sorted((r.window_start, list(r.timestamps)) for r in et.window_contents(t, ["key"]).collect()) == [
        (-10, [-6]), (-5, [-5, -1])
    ]


def test_python_reduce_fold_and_window_function(spark):
    df = pairs(spark, PAIRS_ABC)
    reduced = keyed.rolling_reduce_with(df, lambda a, b: a + b, "long")
    assert ordered(reduced, "reduced") == [1, 3, 6, 10, 5, 11, 18, 26, 9]
    items = [("a", c) for c in (119, 111, 114, 108, 100, 33)]
    folded = keyed.rolling_fold_with(pairs(spark, items), "hello ", lambda acc, v: acc + chr(v), "string")
    assert ordered(folded, "folded")[-1] == "hello world!"

    def describe(pdf):
        import pandas as pd

        return pd.DataFrame({
            "key": [pdf["key"].iloc[0]], "window_no": [int(pdf["window_no"].iloc[0])],
            "values": [",".join(str(v) for v in pdf["value"])],
        })

    out = cw.count_window_apply(pairs(spark, PAIRS_BY_COUNT), 3, describe, "key string, window_no long, values string")
    assert sorted(tuple(r) for r in out.collect()) == [("a", 0, "1,2,3"), ("a", 1, "4,5,6"), ("b", 0, "8,9,10")]


def test_pair_join_through_co_flat_map(spark, data_root):
    """The declarative pair join equals the same rules written as two handlers with shared state."""

    def on_left(slot, row):
        if slot is not None and slot["side"] == 1:
            return None, [{"key": row["key"], "left_seq": row["seq"], "right_seq": slot["seq"]}]
        return {"side": 0, "seq": row["seq"]}, []

    def on_right(slot, row):
        if slot is not None and slot["side"] == 0:
            return None, [{"key": row["key"], "left_seq": slot["seq"], "right_seq": row["seq"]}]
        return {"side": 1, "seq": row["seq"]}, []

    tables = f"{data_root}/sf0.001"
    left = spark.read.parquet(f"{tables}/tallies.parquet")
    right = spark.read.parquet(f"{tables}/tags.parquet")
    generic = pairing.co_flat_map(left, right, on_left, on_right, "key string, left_seq long, right_seq long")
    declarative = pairing.pair_join(left, right).select("key", "left_seq", "right_seq")
    assert sorted(tuple(r) for r in generic.collect()) == sorted(tuple(r) for r in declarative.collect())


def test_key_by_and_millis(spark):
    from eddy.functions.scalars import millis_of

    df = spark.createDataFrame([(1, "Dev-1", 5)], "seq long, raw string, value int")
    keyed_df = keyed.key_by(df, F.lower(F.col("raw")))
    assert keyed_df.collect()[0].key == "dev-1"
    ts = spark.sql("SELECT TIMESTAMP '2025-03-03 00:00:01.5' AS ts").select(millis_of(F.col("ts")).alias("ms"))
    assert ts.collect()[0].ms == 1740960001500


def test_text_stream_keeps_lines(spark, scratch):
    from eddy.sources.tables import stream_text

    folder = f"{scratch}/lines"
    import os

    os.makedirs(folder)
    with open(f"{folder}/a.txt", "w") as fh:
        fh.write("one  two\n\n  padded \n")
    stream = stream_text(spark, folder)
    q = stream.writeStream.format("memory").queryName("eddy_lines").trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(r.value for r in spark.table("eddy_lines").collect()) == ["", "  padded ", "one  two"]
