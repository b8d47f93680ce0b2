"""Event-time sessions under a per-row watermark, with late rows as an output.

A row at ``t`` opens ``[t, t + gap)`` and merges with every open session of its
key that overlaps or touches it. If the merged session already ended
(``end - 1 <= wm_before``) the row is late and changes nothing. Sessions close
once the watermark reaches ``end - 1`` and never reopen, so a later row near a
closed session starts a new one.

Most rows need no replay in order. A row without another row of its key in reach is a session
of its own, or late; one scan over ranges of time settles those. Of the others, a row *ahead* of the watermark (``ts_ms > wm_before + 1``)
is never late and never near a closed session, so the ahead rows of a key form chains by gap
alone, in event-time order. A row behind the watermark joins every chain it touches that ends
after ``wm_before + 1``; one that lies between two neighbours of such a chain changes nothing
else and is settled at once. Only the other rows behind the watermark are replayed in order
(``mapInPandas``), with the chains near them as open sessions.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.plans.firing import attach_fired_watermark
from eddy.plans.lineage import cut
from eddy.plans.scan import HOT, SEG, Running, assign_segments, drop_scan_columns, running

#: Columns of a watermarked frame that sessions are made from.
REPLAYED = ("key", "seq", "value", "ts_ms", "wm_before")

REPLAY_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("late", T.BooleanType()),
        T.StructField("open", T.BooleanType()),
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("seqs", T.ArrayType(T.LongType())),
        T.StructField("timestamps", T.ArrayType(T.LongType())),
        T.StructField("values", T.ArrayType(T.IntegerType())),
        T.StructField("readings", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)


def _replay(final_wm: int | None = None, contents: bool = True):
    """Ordered replay of pieces, streamed over Arrow batches.

    Rows arrive sorted by (key, piece, kind, seq); state is reset at every new piece and
    carried across batches, so many small pieces share one Python call. Rows of kind 0 are
    sessions that are open from the start. At the end of a piece, sessions whose ``end - 1``
    is above ``final_wm`` stay open (``open``); without ``final_wm`` all of them close.
    Without ``contents`` a session keeps only its count and total.
    """
    names = [f.name for f in REPLAY_SCHEMA.fields]

    def session_row(key, s):
        still_open = final_wm is not None and s[1] - 1 > final_wm
        if not contents:
            return (key, False, still_open, None, None, None, s[0], s[1], None, None, None, *s[2])
        m = sorted(s[2])
        return (key, False, still_open, None, None, None, s[0], s[1],
                [x[0] for x in m], [x[1] for x in m], [x[2] for x in m], len(m), sum(x[2] for x in m))

    def add(open_, start, end, members):
        """Merge a session into those it touches; ``open_`` is sorted, and its sessions do not touch."""
        first = bisect_left(open_, start, key=lambda x: x[1])
        last = first
        while last < len(open_) and open_[last][0] <= end:
            last += 1
        merged = [[start, end, members], *open_[first:last]]
        # Join the smaller lists to the largest, so that a long session is not copied for each row.
        base = max(merged, key=lambda x: len(x[2]))
        for x in merged:
            if x is not base:
                base[0], base[1] = min(base[0], x[0]), max(base[1], x[1])
                if contents:
                    base[2].extend(x[2])
                else:
                    base[2] = [base[2][0] + x[2][0], base[2][1] + x[2][1]]
        open_[first:last] = [base]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, open_ = None, []  # sessions [start, end, members]
        for pdf in batches:
            out = []
            columns = [pdf[c].tolist() for c in ("key", "_piece", "_kind", "seq", "value", "ts_ms", "_end")]
            marks = pdf["wm_before"].to_numpy(dtype="float64", na_value=-np.inf)
            marks = np.where(np.isnan(marks), -np.inf, marks).tolist()
            for i, (key, piece, kind, seq, value, t, end) in enumerate(zip(*columns)):
                if (key, piece) != current:
                    out.extend(session_row(current[0], s) for s in open_)
                    current, open_ = (key, piece), []
                if kind == 0:
                    if contents:
                        members = list(zip(*(pdf[c].iat[i].tolist() for c in ("seqs", "timestamps", "values"))))
                    else:
                        members = [int(pdf["readings"].iat[i]), int(pdf["total"].iat[i])]
                    add(open_, t, end, members)
                    continue
                closed = 0
                while closed < len(open_) and open_[closed][1] - 1 <= marks[i]:
                    out.append(session_row(key, open_[closed]))
                    closed += 1
                del open_[:closed]
                touches = bisect_left(open_, t, key=lambda x: x[1])
                alone = touches == len(open_) or open_[touches][0] > end
                if alone and end - 1 <= marks[i]:
                    out.append((key, True, False, seq, int(value), t, *[None] * 7))
                else:
                    add(open_, t, end, [(seq, t, int(value))] if contents else [1, int(value)])
            yield pd.DataFrame(out, columns=names)
        yield pd.DataFrame([session_row(current[0], s) for s in open_], columns=names)

    return run


def _summary(contents: bool) -> list[Column]:
    """What a chain keeps of its rows, as columns of the replay's schema."""
    if not contents:
        return [F.count(F.lit(1)).alias("readings"), F.sum(F.col("value").cast("long")).alias("total")]
    return [F.array_sort(F.collect_list(F.struct("seq", "ts_ms", "value"))).alias("_members")]


def _chains_and_loose_rows(segments: DataFrame, gap_ms: int, contents: bool) -> DataFrame:
    """Per key, chains of settled rows (``_kind`` 0) and the rows to replay (``_kind`` 1), each over ``[ts_ms, _end)``."""
    t, before = F.col("ts_ms"), F.col("wm_before")
    rows = segments.withColumn("_ahead", F.when(before.isNull() | (t > before + 1), t))
    order = ["ts_ms", "seq"]

    def with_starts(part: DataFrame) -> DataFrame:
        scanned = running(part, ["key"], order, [Running(F.col("_ahead"), "max", exclusive="_previous")])
        starts = F.col("_ahead").isNotNull() & (F.col("_previous").isNull() | (t > F.col("_previous") + gap_ms))
        return scanned.withColumn("_start", F.when(starts, t))

    scanned = running(
        with_starts(rows), ["key"], order, [Running(F.col("_start"), "max", inclusive="_chain")], source=with_starts(rows.where(HOT))
    )
    # The same order as in the scans above, so that a task sorts its rows once.
    following = F.expr(f"lead(_ahead) ignore nulls over (partition by key, {SEG} order by ts_ms, seq)")
    between = (F.col("_next") - F.col("_previous") <= gap_ms) & (F.col("_next") + gap_ms - 1 > before)
    scanned = scanned.withColumn("_next", following).withColumn(
        "_settled", F.col("_ahead").isNotNull() | F.coalesce(between, F.lit(False))
    )
    chains = (
        scanned.where("_settled").groupBy("key", F.col("_chain").alias("_from"))
        .agg((F.max("ts_ms") + gap_ms).alias("_end"), F.min("seq").alias("seq"), F.min(SEG).alias(SEG), F.max(HOT).alias(HOT), *_summary(contents))
        .withColumnRenamed("_from", "ts_ms").withColumn("_kind", F.lit(0))
    )
    if contents:
        fields = {"seqs": "seq", "timestamps": "ts_ms", "values": "value"}
        chains = chains.select("*", *[F.col("_members")[f].alias(c) for c, f in fields.items()]).drop("_members")
    loose = scanned.where("not _settled").select(
        "key", "seq", "value", "ts_ms", "wm_before", (t + gap_ms).alias("_end"), SEG, HOT, F.lit(1).alias("_kind")
    )
    return chains.unionByName(loose, allowMissingColumns=True)


#: Length of the time slices that rows without neighbours are looked for in, in gaps, where a key is not cut into segments.
SLICE_GAPS = 32


def _mark_alone(rows: DataFrame, gap_ms: int) -> DataFrame:
    """Add ``_alone``: true only if no other row of the key overlaps or touches ``[ts_ms, ts_ms + gap)``.

    Each slice of a key's time is looked at by itself, and of a very frequent key each of its
    segments, which hold a bounded number of rows. A row too close to the edge to tell is not marked.
    """
    t, width, whole = F.col("ts_ms"), gap_ms * SLICE_GAPS, ~F.col(HOT)
    inside = F.pmod(t, F.lit(width))
    near = Window.partitionBy("key", SEG, "_slice").orderBy("ts_ms")
    before, after = F.lag("ts_ms").over(near), F.lead("ts_ms").over(near)
    alone = F.coalesce(t - before > gap_ms, whole & (inside >= gap_ms)) & F.coalesce(
        after - t > gap_ms, whole & (inside + gap_ms < width)
    )
    return rows.withColumn("_slice", F.when(whole, t - inside)).withColumn("_alone", alone).drop("_slice")


def _settle_alone(rows: DataFrame, gap_ms: int, final_wm: int | None, contents: bool) -> DataFrame:
    """Rows marked as alone in the replay's schema: late, or a session of one row."""
    end = F.col("ts_ms") + gap_ms
    late = F.coalesce(end - 1 <= F.col("wm_before"), F.lit(False))
    if_late = {c: F.col(c) for c in ("seq", "value", "ts_ms")}
    if_not = {"window_start": F.col("ts_ms"), "window_end": end, "readings": F.lit(1), "total": F.col("value")}
    if contents:
        if_not |= {"seqs": F.array("seq"), "timestamps": F.array("ts_ms"), "values": F.array("value")}
    columns = {"late": late, "open": F.lit(False) if final_wm is None else ~late & (end - 1 > final_wm), "key": F.col("key")}
    columns |= {c: F.when(late, v) for c, v in if_late.items()} | {c: F.when(~late, v) for c, v in if_not.items()}
    return rows.select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in REPLAY_SCHEMA.fields])


def replay_sessions(
    wm: DataFrame,
    gap_ms: int,
    segment_rows: int | None = None,
    contents: bool = True,
) -> DataFrame:
    """Sessions and late rows in one frame (``late`` tells them apart).

    ``contents`` keeps every session's members in order; without it each session carries
    only ``readings`` and ``total``. ``wm`` is read more than once.
    """
    # Each step below reads its input more than once, hence the cuts between them.
    segments = assign_segments(wm.select(*REPLAYED), ["key"], "ts_ms", segment_rows=segment_rows)
    rows = cut(_mark_alone(segments, gap_ms))
    single = _settle_alone(rows.where("_alone"), gap_ms, None, contents)
    items = cut(_chains_and_loose_rows(rows.where("not _alone").drop("_alone"), gap_ms, contents))
    # Items of a key that neither overlap nor touch are independent: number the groups that do.
    order = ["ts_ms", "_kind", "seq"]

    def with_firsts(part: DataFrame) -> DataFrame:
        reach = running(part, ["key"], order, [Running(F.col("_end"), "max", exclusive="_reach")])
        first = F.col("_reach").isNull() | (F.col("ts_ms") > F.col("_reach"))
        return reach.withColumn("_first", F.when(first, F.col("ts_ms")))

    pieces = running(
        with_firsts(items), ["key"], order, [Running(F.col("_first"), "max", inclusive="_piece")], source=with_firsts(items.where(HOT))
    )
    following = Window.partitionBy("key", SEG).orderBy(*order)
    next_starts = F.lead(F.col("_first").isNotNull()).over(following)
    alone = (F.col("_kind") == 0) & F.col("_first").isNotNull() & F.coalesce(next_starts, ~F.col(HOT))
    pieces = cut(drop_scan_columns(pieces.withColumn("_alone", alone)).drop("_reach", "_first"))

    values = {"late": F.lit(False), "open": F.lit(False),
              "seq": F.lit(None), "value": F.lit(None), "ts_ms": F.lit(None), "window_start": F.col("ts_ms"), "window_end": F.col("_end")}
    if contents:
        values["readings"] = F.size("seqs")
        values["total"] = F.aggregate("values", F.lit(0).cast("long"), lambda a, v: a + v)
    else:
        values |= {c: F.lit(None) for c in ("seqs", "timestamps", "values")}
    settled = pieces.where("_alone").select(
        *[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in REPLAY_SCHEMA.fields]
    )
    return single.union(settled).union(_replayed(pieces.where("not _alone"), None, contents))


def _replayed(items: DataFrame, final_wm: int | None, contents: bool) -> DataFrame:
    ordered = items.repartition("key", "_piece").sortWithinPartitions("key", "_piece", "_kind", "seq")
    return ordered.mapInPandas(_replay(final_wm, contents), REPLAY_SCHEMA)


def continue_sessions(wm: DataFrame, carried: DataFrame, gap_ms: int, final_wm: int) -> DataFrame:
    """Replay one micro-batch after the sessions with contents that earlier ones left open.

    Sessions that end after ``final_wm`` are marked ``open``. Rows with neither another row
    nor a carried session in reach are settled at once; a key's other rows of the batch are
    replayed by one task.
    """
    # A row touches a carried session if it touches one of its members.
    members = carried.select("key", F.explode("timestamps").alias("ts_ms"), F.lit(True).alias("_carried"))
    both = wm.select(*REPLAYED).unionByName(members, allowMissingColumns=True)
    whole = both.withColumns({SEG: F.lit(0), HOT: F.lit(False)})
    marked = cut(drop_scan_columns(_mark_alone(whole, gap_ms).where(F.col("_carried").isNull()).drop("_carried")))
    piece = F.lit(0).cast("long").alias("_piece")
    seeds = carried.select(
        "key", piece, F.lit(0).alias("_kind"), F.col("seqs")[0].alias("seq"), F.col("window_start").alias("ts_ms"),
        F.col("window_end").alias("_end"), "seqs", "timestamps", "values",
    )
    rows = marked.where("not _alone").select(
        "key", piece, F.lit(1).alias("_kind"), "seq", "value", "ts_ms", "wm_before", (F.col("ts_ms") + gap_ms).alias("_end")
    )
    replayed = _replayed(rows.unionByName(seeds, allowMissingColumns=True), final_wm, contents=True)
    return _settle_alone(marked.where("_alone"), gap_ms, final_wm, contents=True).union(replayed)


def session_report(replayed: DataFrame, wm: DataFrame, delay_ms: int) -> DataFrame:
    """Closed sessions with contents and the watermark at which they fired."""
    sessions = replayed.where(~F.col("late") & ~F.col("open")).select(
        "key", "window_start", "window_end",
        (F.col("window_end") - 1).alias("max_timestamp"), "timestamps", "values",
    )
    fired = attach_fired_watermark(sessions, wm, delay_ms)
    return fired.select(
        "key", "window_start", "window_end", "max_timestamp", "fired_watermark", "timestamps", "values"
    )


def session_late_rows(replayed: DataFrame) -> DataFrame:
    return replayed.where(F.col("late")).select("seq", "key", "value", "ts_ms")


def session_totals(replayed: DataFrame) -> DataFrame:
    """Per closed session: readings and 64-bit total."""
    return replayed.where(~F.col("late") & ~F.col("open")).select(
        "key", "window_start", "window_end", "readings", "total"
    )


def sessions_per_key(totals: DataFrame) -> DataFrame:
    """Per key: number of sessions, readings they hold and the longest session."""
    return totals.groupBy("key").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("readings").alias("readings"),
        F.max(F.col("window_end") - F.col("window_start")).alias("longest_ms"),
    )


def dynamic_gap_sessions(
    rows: DataFrame, gap_ms: Column, key: str = "key", time: str = "ts_ms", order: str = "seq",
    segment_rows: int | None = None,
) -> DataFrame:
    """Sessions whose gap comes from each row: a row at ``t`` reaches ``t + gap_ms``.

    Rows of a key, in event-time order, start a new session when their time is
    beyond the furthest reach of all earlier rows (touching still merges).
    Both the furthest reach and the session number are running aggregates, so
    a hot key is split across tasks by the segmented scan. All rows count;
    there is no watermark.
    """
    r = rows.withColumn("_reach", F.col(time) + gap_ms.cast("long"))
    seg = cut(assign_segments(r, [key], time, segment_rows=segment_rows))
    ordering = [time, order]
    reach = running(seg, [key], ordering, [Running(F.col("_reach"), "max", exclusive="_prev_reach")])
    starts = reach.withColumn(
        "_start", (F.col("_prev_reach").isNull() | (F.col(time) > F.col("_prev_reach"))).cast("long")
    )
    numbered = drop_scan_columns(running(starts, [key], ordering, [Running(F.col("_start"), "sum", inclusive="_sid")]))
    return numbered.groupBy(key, "_sid").agg(
        F.min(time).alias("window_start"),
        F.max("_reach").alias("window_end"),
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("value").cast("long")).alias("total"),
    ).drop("_sid")
