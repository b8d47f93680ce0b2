"""Event-time windows under a per-row watermark, with late rows as an output.

A window ``[start, end)`` refuses a row when ``end - 1 <= wm_before``; a row
is late when every window containing it refuses it (the first row, whose
``wm_before`` is null, never is). Tumbling and sliding windows are epoch
aligned and computed arithmetically, so assigning rows is a narrow projection
and aggregation is an ordinary (key, window) grouping with map-side partial
aggregation. The watermark itself is a table-wide prefix maximum
(``eddy.plans.watermark``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.operators.ingest import valid_rows
from eddy.plans.firing import attach_closing_row, attach_fired_watermark
from eddy.plans.scan import Running, assign_segments, drop_scan_columns, running
from eddy.plans.watermark import per_row_watermark

ROW_FIELDS = ["seq", "key", "value", "ts_ms"]


def floor_to(t: Column, step: int) -> Column:
    """Largest multiple of ``step`` at or below ``t``; correct before the epoch too."""
    return t - F.pmod(t, F.lit(step))


def watermarked_readings(
    readings: DataFrame, delay_ms: int, segment_rows: int | None = None, candidate: Column | None = None
) -> DataFrame:
    """Valid readings, repeats removed, with ``wm_before`` / ``wm_after``; the watermark follows ``candidate`` if given."""
    return per_row_watermark(valid_rows(readings), delay_ms, segment_rows=segment_rows, candidate=candidate)


def refused(start: Column, size: int, wm_before: str = "wm_before") -> Column:
    """True when window ``[start, start + size)`` has fired before the row arrives."""
    return F.coalesce(start + F.lit(size - 1) <= F.col(wm_before), F.lit(False))


def tumbling(wm: DataFrame, size_ms: int, time: str = "ts_ms") -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``late`` for tumbling windows."""
    start = floor_to(F.col(time), size_ms)
    return (
        wm.withColumn("window_start", start)
        .withColumn("window_end", start + F.lit(size_ms))
        .withColumn("late", refused(F.col("window_start"), size_ms))
    )


def sliding(wm: DataFrame, size_ms: int, slide_ms: int, time: str = "ts_ms") -> DataFrame:
    """One row per (row, accepting window) for windows of ``size_ms`` every ``slide_ms``.

    A row belongs to the ``size / slide`` windows covering it; each window
    refuses or accepts it on its own, so a row may count in some only.
    """
    if size_ms % slide_ms:
        raise ValueError("size must be a multiple of slide")
    n = size_ms // slide_ms
    last = floor_to(F.col(time), slide_ms)
    starts = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: last - k * F.lit(slide_ms))
    accepted = F.filter(starts, lambda s: ~refused(s, size_ms))
    return wm.select("*", F.explode(accepted).alias("window_start")).withColumn(
        "window_end", F.col("window_start") + F.lit(size_ms)
    )


def sliding_late(wm: DataFrame, size_ms: int, slide_ms: int, time: str = "ts_ms") -> DataFrame:
    """Rows refused by every window covering them: exactly when the latest one refuses."""
    last = floor_to(F.col(time), slide_ms)
    return wm.where(refused(last, size_ms))


def window_contents(accepted: DataFrame, keys: list[str]) -> DataFrame:
    """Per window, timestamps and values of its rows in arrival order."""
    members = F.array_sort(
        F.collect_list(F.struct(F.col("seq").alias("s"), F.col("ts_ms").alias("t"), F.col("value").alias("v")))
    )
    return (
        accepted.groupBy(*keys, "window_start", "window_end")
        .agg(members.alias("_m"))
        .select(
            *keys,
            "window_start",
            "window_end",
            (F.col("window_end") - 1).alias("max_timestamp"),
            F.transform("_m", lambda m: m["t"]).alias("timestamps"),
            F.transform("_m", lambda m: m["v"]).alias("values"),
        )
    )


def window_report(accepted: DataFrame, wm: DataFrame, delay_ms: int) -> DataFrame:
    """Contents plus the watermark at which each window fired."""
    contents = window_contents(accepted, ["key"])
    fired = attach_fired_watermark(contents, wm, delay_ms)
    return fired.select(
        "key", "window_start", "window_end", "max_timestamp", "fired_watermark", "timestamps", "values"
    )


def late_output(rows: DataFrame) -> DataFrame:
    return rows.select(*ROW_FIELDS)


def window_totals(accepted: DataFrame, mean: bool = False) -> DataFrame:
    """Count and 64-bit total per (key, window), aggregated incrementally."""
    aggs = [F.count(F.lit(1)).alias("readings"), F.sum(F.col("value").cast("long")).alias("total")]
    out = accepted.groupBy("key", "window_start", "window_end").agg(*aggs)
    if mean:
        out = out.withColumn("mean", F.col("total") / F.col("readings"))
    return out


def closed_totals(assigned: DataFrame, wm: DataFrame, delay_ms: int) -> DataFrame:
    """Totals of on-time rows per (key, window), with the row that closed the window.

    Only the distinct window ends are looked up among the watermark's advances, so the
    lookup does not grow with the number of keys.
    """
    on_time = assigned.where(~F.col("late"))
    ends = attach_closing_row(on_time.select("window_end").distinct(), wm, delay_ms)
    return window_totals(on_time).join(ends, "window_end")


def busiest_keys(totals: DataFrame, n: int) -> DataFrame:
    """The ``n`` keys with the most readings in each window, the smaller key first on ties."""
    order = Window.partitionBy("window_start").orderBy(F.col("readings").desc(), "key")
    ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("window_start", "rank", "key", "readings")


def with_best_before(totals: DataFrame, key: str = "key", start: str = "window_start", total: str = "total") -> DataFrame:
    """Every closed window with its key's best one before it, and whether it beats that.

    State that a key's successive windows share: the largest total so far and where it was
    first reached. A key's first window has nothing before it and is a record.
    """
    rank = F.struct(F.col(total).alias("total"), (-F.col(start)).alias("earliest"))
    ranged = assign_segments(totals, [key], start)
    best = drop_scan_columns(running(ranged, [key], [start], [Running(rank, "max", exclusive="_best")]))
    return best.withColumns({
        "best_start": -F.col("_best")["earliest"],
        "best_total": F.col("_best")["total"],
        "is_record": F.col("_best").isNull() | (F.col(total) > F.col("_best")["total"]),
    }).drop("_best")


def window_revisions(assigned: DataFrame) -> DataFrame:
    """Every publication of a (key, window): at closing, and again with each late row added.

    ``assigned`` holds all rows with ``window_start`` and ``late``. On-time rows precede
    the window's late ones, so they aggregate to one entry first; a running count and
    total over that entry and the late rows then gives the figures of each revision.
    """
    on_time = assigned.where(~F.col("late")).groupBy("key", "window_start").agg(
        F.max("seq").alias("seq"), F.lit(None).cast("long").alias("late_seq"),
        F.count(F.lit(1)).alias("_rows"), F.sum(F.col("value").cast("long")).alias("_sum"),
    )
    late = assigned.where(F.col("late")).select(
        "key", "window_start", "seq", F.col("seq").alias("late_seq"),
        F.lit(1).cast("long").alias("_rows"), F.col("value").cast("long").alias("_sum"),
    )
    window = ["key", "window_start"]
    scanned = running(
        assign_segments(on_time.unionByName(late), window, "seq"), window, ["seq"],
        [
            Running(F.lit(1).cast("long"), "sum", inclusive="_nth"),
            Running(F.col("_rows"), "sum", inclusive="readings"),
            Running(F.col("_sum"), "sum", inclusive="total"),
        ],
    )
    return drop_scan_columns(scanned).select(
        *window, (F.col("_nth") - 1).alias("revision"), "late_seq", "readings", "total"
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The current figures: the last revision of each key and window."""
    last = F.max_by(F.struct("revision", "readings", "total"), "revision").alias("r")
    return revisions.groupBy("key", "window_start").agg(last).select("key", "window_start", "r.*")


def window_max_record(accepted: DataFrame) -> DataFrame:
    """Per (key, window) the row with the largest value, the earliest on ties."""
    best = F.max(
        F.struct(
            F.col("value").alias("v"), (-F.col("seq")).alias("neg_s"), F.col("seq").alias("s"), F.col("ts_ms").alias("t")
        )
    )
    return accepted.groupBy("key", "window_start", "window_end").agg(best.alias("_b")).select(
        "key", "window_start", "window_end",
        F.col("_b")["s"].alias("max_seq"), F.col("_b")["v"].alias("max_value"), F.col("_b")["t"].alias("max_ts_ms"),
    )


def late_lag(time: str = "ts_ms") -> Column:
    """How far a row trails the largest event time seen before it (0 if not behind)."""
    from eddy.plans.watermark import MAX_BEFORE

    return F.coalesce(F.greatest(F.col(MAX_BEFORE) - F.col(time), F.lit(0)), F.lit(0)).cast("long")


def disorder_profile(wm: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per key: readings, lag quantiles (approximate) and the exact largest lag."""
    lag = late_lag()
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        wm.groupBy("key")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"), F.max(lag).alias("max_lag_ms"))
        .select(
            "key", "readings",
            F.col("_q")[0].alias("p50_lag_ms"), F.col("_q")[1].alias("p90_lag_ms"),
            F.col("_q")[2].alias("p99_lag_ms"), "max_lag_ms",
        )
    )


def arrival_windows(clean: DataFrame, size: str = "1 minute", ts: str = "arrival_ts") -> DataFrame:
    """Processing-time windows: per key and arrival window, count and total."""
    return (
        clean.groupBy("key", F.window(F.col(ts), size).start.alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("readings"), F.sum(F.col("value").cast("long")).alias("total"))
    )
