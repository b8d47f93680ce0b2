"""Python state functions see integers as integers and nulls as None; rows are made up for the test."""

from __future__ import annotations

from eddy.operators import keyed, pairing

ROWS = "seq long, key string, value int"


def test_nulls_and_integers_reach_the_function(spark):
    rows = spark.createDataFrame([(1, "a", 1), (2, "a", None), (3, "a", 4)], ROWS)
    add = lambda a, b: (a or 0) + (b or 0)
    seen = keyed.stateful_map(
        rows, lambda s, r: (s, {"seq": r["seq"], "as_text": repr(r["value"])}), "seq long, as_text string"
    )
    assert {r.seq: r.as_text for r in seen.collect()} == {1: "1", 2: "None", 3: "4"}
    reduced = keyed.rolling_reduce_with(rows, add, "long")
    assert {r.seq: r.reduced for r in reduced.collect()} == {1: 1, 2: 1, 3: 5}
    folded = keyed.rolling_fold_with(rows, "", lambda acc, v: f"{acc}{v};", "string")
    assert {r.seq: r.folded for r in folded.collect()} == {1: "1;", 2: "1;None;", 3: "1;None;4;"}


def test_joined_integers_have_no_decimal_point(spark):
    left = spark.createDataFrame([(1, "a", 1), (4, "b", None)], ROWS)
    right = spark.createDataFrame([(2, "a", "x"), (5, "b", "y")], "seq long, key string, value string")
    wait = lambda state, row: (row["left_value"], [])
    join = lambda state, row: (None, [{"key": row["key"], "joined": f"{state}{row['right_value']}"}])
    rows = pairing.co_flat_map(left, right, wait, join, "key string, joined string").collect()
    assert {r.key: r.joined for r in rows} == {"a": "1x", "b": "Noney"}
