"""Two keyed inputs sharing per-key state: one-to-one pairing and as-of lookup.

Pairing rule: each key holds at most one waiting row. A row arriving while a
row of the other input waits completes a pair and empties the slot; otherwise
it becomes the waiting row, replacing any earlier one of its own input.

Without a per-row state machine: take both inputs in order (left first on an
equal offset). A row starts a new alternating run when the previous row of the
key is from the same input (or there is none). Inside a run, rows pair off
from its start, so a row completes a pair exactly when its distance from the
run's start is odd, and its partner is the previous row. Row numbers, the
previous row and the run start are running aggregates (count, latest, max),
computed with the segmented scan, so a hot key is split across tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.keyed import stateful_map
from eddy.plans.scan import Running, assign_segments, drop_scan_columns, running

LEFT, RIGHT = "left", "right"


def tagged_union(left: DataFrame, right: DataFrame, key: str = "key", order: str = "seq", value: str = "value") -> DataFrame:
    """Both inputs as one frame: ``_side`` 0 for left, 1 for right, each value in its own column."""
    lsel = left.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(order).alias("seq"), F.lit(0).alias("_side"),
        F.col(value).alias("left_value"),
    )
    rsel = right.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(order).alias("seq"), F.lit(1).alias("_side"),
        F.col(value).alias("right_value"),
    )
    return lsel.unionByName(rsel, allowMissingColumns=True)


def pair_scan(both: DataFrame, segment_rows: int | None = None) -> DataFrame:
    """Pairing state per row of a tagged union: ``_prev``, ``_rn``, ``_n``, ``_completes`` and ``_replaces``."""
    seg = assign_segments(both, ["key"], "seq", segment_rows=segment_rows)
    order = ["seq", "_side"]
    row = F.struct(
        F.col("seq").alias("s"), F.col("_side").alias("side"),
        F.col("left_value").alias("lv"), F.col("right_value").alias("rv"),
    )
    first = running(
        seg, ["key"], order,
        [
            Running(F.lit(1).cast("long"), "sum", inclusive="_rn", total="_n"),
            Running(row, "max", exclusive="_prev"),
        ],
    )
    starts = first.withColumn(
        "_start", F.col("_prev").isNull() | (F.col("_prev")["side"] == F.col("_side"))
    )
    second = running(
        starts, ["key"], order,
        [Running(F.when(F.col("_start"), F.col("_rn")), "max", inclusive="_anchor", exclusive="_anchor_before")],
    )
    previous_waits = (F.col("_rn") - 1 - F.col("_anchor_before")) % 2 == 0
    return drop_scan_columns(second).withColumns({
        "_completes": ((F.col("_rn") - F.col("_anchor")) % 2) == 1,
        "_replaces": F.coalesce(F.col("_start") & previous_waits, F.lit(False)),
    })


def pair_join(left: DataFrame, right: DataFrame, segment_rows: int | None = None) -> DataFrame:
    """One row per completed pair: key, both offsets, both values and ``joined``.

    ``joined`` is the left value's decimal text followed by the right value,
    null if either is null.
    """
    return pairs_of(pair_scan(tagged_union(left, right), segment_rows))


def pairs_of(scanned: DataFrame) -> DataFrame:
    """The completed pairs of a pairing scan."""
    s = scanned.where(F.col("_completes"))
    prev, this_left = F.col("_prev"), F.col("_side") == 0
    left_seq = F.when(this_left, F.col("seq")).otherwise(prev["s"])
    right_seq = F.when(this_left, prev["s"]).otherwise(F.col("seq"))
    left_value = F.when(this_left, F.col("left_value")).otherwise(prev["lv"])
    right_value = F.when(this_left, prev["rv"]).otherwise(F.col("right_value"))
    return s.select(
        "key",
        left_seq.alias("left_seq"),
        right_seq.alias("right_seq"),
        left_value.alias("left_value"),
        right_value.alias("right_value"),
    ).withColumn("joined", F.concat(F.col("left_value").cast("long").cast("string"), F.col("right_value")))


def unpaired_pending(left: DataFrame, right: DataFrame, segment_rows: int | None = None) -> DataFrame:
    """Per key, the row still waiting after both inputs are consumed.

    That is the key's last row when it did not complete a pair.
    """
    return waiting_of(pair_scan(tagged_union(left, right), segment_rows))


def waiting_of(scanned: DataFrame) -> DataFrame:
    """Per key, the waiting row left by a pairing scan (keys with an empty slot give none)."""
    s = scanned
    waiting = s.where((F.col("_rn") == F.col("_n")) & ~F.col("_completes"))
    return waiting.select(
        "key",
        F.when(F.col("_side") == 0, F.lit(LEFT)).otherwise(F.lit(RIGHT)).alias("side"),
        "seq",
        "left_value",
        "right_value",
    )


def pairing_ledger(left: DataFrame, right: DataFrame, segment_rows: int | None = None) -> DataFrame:
    """What became of every row of both inputs: paired, replaced, waiting or no_key.

    A row settles itself when it completes a pair or is its key's last, and it settles
    the row before it when it pairs with or replaces that. So the ledger is an explode of
    the pairing scan, without a join or a further shuffle. ``other_seq`` is the partner
    or the row that took the place, else null.
    """
    s = pair_scan(tagged_union(left, right), segment_rows)

    def entry(row_side, seq, outcome, other):
        return F.struct(
            F.when(row_side == 0, F.lit(LEFT)).otherwise(F.lit(RIGHT)).alias("side"), seq.alias("seq"),
            F.lit(outcome).alias("outcome"), other.cast("long").alias("other_seq"),
        )

    prev, seq, own_side = F.col("_prev"), F.col("seq"), F.col("_side")
    settled = F.array(
        F.when(F.col("_completes"), entry(own_side, seq, "paired", prev["s"])),
        F.when(F.col("_completes"), entry(prev["side"], prev["s"], "paired", seq)),
        F.when(F.col("_replaces"), entry(prev["side"], prev["s"], "replaced", seq)),
        F.when(~F.col("_completes") & (F.col("_rn") == F.col("_n")), entry(own_side, seq, "waiting", F.lit(None))),
    )
    kept = s.select("key", F.explode(F.array_compact(settled)).alias("e"))
    ledger = kept.select("e.side", "e.seq", "key", "e.outcome", "e.other_seq")
    for side, rows in ((LEFT, left), (RIGHT, right)):
        keyless = rows.where(F.col("key").isNull())
        ledger = ledger.union(
            keyless.select(F.lit(side), "seq", "key", F.lit("no_key"), F.lit(None).cast("long"))
        )
    return ledger


def latest_before(
    probes: DataFrame, facts: DataFrame, probe_value: str = "tag_value", fact_prefix: str = "tally_",
    segment_rows: int | None = None,
) -> DataFrame:
    """Give every probe row the latest fact row of its key at or before its offset.

    An as-of join expressed as a running "latest fact" over the merged inputs
    (facts first on an equal offset); a fact serves every later probe until a
    newer fact arrives.
    """
    both = tagged_union(facts, probes)
    seg = assign_segments(both, ["key"], "seq", segment_rows=segment_rows)
    fact = F.when(F.col("_side") == 0, F.struct(F.col("seq").alias("s"), F.col("left_value").alias("v")))
    out = drop_scan_columns(
        running(seg, ["key"], ["seq", "_side"], [Running(fact, "max", inclusive="_latest")])
    )
    return out.where(F.col("_side") == 1).select(
        "seq",
        "key",
        F.col("right_value").alias(probe_value),
        F.col("_latest")["s"].alias(fact_prefix + "seq"),
        F.col("_latest")["v"].alias(fact_prefix + "value"),
    )


def co_flat_map(
    left: DataFrame,
    right: DataFrame,
    on_left: Callable[[Any, dict], tuple[Any, list[dict]]],
    on_right: Callable[[Any, dict], tuple[Any, list[dict]]],
    output_schema: str,
) -> DataFrame:
    """Two keyed inputs with one handler each and state shared per key.

    Rows of both inputs are taken per key in offset order (left first on an
    equal offset); ``on_left(state, row)`` or ``on_right(state, row)`` returns
    the new state and the rows to emit. ``pair_join`` is the declarative form
    of one such pair of handlers.
    """
    both = tagged_union(left, right)

    def step(state, row):
        handler = on_left if row["_side"] == 0 else on_right
        new_state, emitted = handler(state, row)
        return new_state, emitted

    return stateful_map(
        both.withColumn("_order", F.col("seq") * 2 + F.col("_side")),
        step, output_schema, key="key", order="_order", many=True,
    )
