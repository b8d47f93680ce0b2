"""Segmented prefix scans: running aggregates per key that survive hot keys.

A running aggregate over ``Window.partitionBy(key).orderBy(seq)`` puts each
key's whole history into one task, and without a key into one task for the
whole table. This plan keeps the running frame but bounds what one task sees:

1. ``assign_segments`` counts rows per key. Keys above ``segment_rows`` (and
   the keyless case, always) are cut into order ranges holding about
   ``segment_rows`` rows each, between quantiles of the order column, so neither
   outliers nor bursts crowd a range; every other key stays one segment. The table of
   cut keys has at most ``rows / segment_rows`` entries, so broadcasting it is
   safe by construction.
2. ``running`` computes the frame inside each (key, segment) partition, takes
   each cut segment's total, forms the exclusive prefix over the earlier
   segments of the key (a table of the same bounded size) and adds it back.

Only associative aggregates can be carried: sum, max and min, which with
structs give max-by, min-by and "latest row". Everything runs on Spark's
window, aggregate and broadcast-join operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEG = "_seg"
HOT = "_hot"

#: Small enough that a task which gets several ranges still sorts them in memory.
DEFAULT_SEGMENT_ROWS = 1 << 17
SEGMENT_ROWS_CONF = "eddy.scan.segmentRows"


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    ``how`` is ``sum``, ``max``, ``min`` or ``concat`` (strings joined in
    order). ``inclusive`` names the result over rows up to and including the
    current one, ``exclusive`` over the rows strictly before it, ``total`` over
    all rows of the key; any may be None.
    """

    column: Column
    how: str
    inclusive: str | None = None
    exclusive: str | None = None
    total: str | None = None


def segment_rows_setting(df: DataFrame, segment_rows: int | None = None) -> int:
    if segment_rows:
        return int(segment_rows)
    value = df.sparkSession.conf.get(SEGMENT_ROWS_CONF, None)
    return int(value) if value else DEFAULT_SEGMENT_ROWS


def range_number(order: Column, bounds: Column, quantiles: int, ranges: Column) -> Column:
    """Which of ``ranges`` ranges with about equally many rows holds ``order``; equal values share one.

    ``bounds`` has the ``quantiles + 1`` evenly spaced quantiles of the order column, a
    power of two plus one. Fewer ranges join neighbouring quantiles; more ranges cut the
    space between two of them into equal parts.
    """
    # A binary search whose position is a lambda variable, so the expression stays small.
    halves = F.array(*[F.lit(quantiles >> i) for i in range(1, quantiles.bit_length())])
    found = F.aggregate(halves, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step) <= order, at + step).otherwise(at))
    parts = F.ceil(ranges / quantiles)

    def numbered(at: Column) -> Column:
        low, high = F.get(bounds, at), F.get(bounds, at + 1)
        inside = F.floor((order - low).cast("double") / (high - low + 1).cast("double") * parts)
        inside = F.greatest(F.least(inside, parts - 1), F.lit(0))
        return F.when(parts > 1, at * parts + inside).otherwise(F.floor(at * ranges / quantiles)).cast("long")

    return F.transform(F.array(found), numbered)[0]


#: Quantiles that ranges of a whole table start from, and those of a single key.
TABLE_QUANTILES, KEY_QUANTILES = 256, 32


def _quantiles(order: Column, n: int) -> Column:
    return F.percentile_approx(order, [i / n for i in range(n + 1)], 20 * n)


def assign_segments(
    df: DataFrame,
    keys: list[str],
    order: str,
    segment_rows: int | None = None,
    min_segments: int = 1,
    spread: DataFrame | None = None,
) -> DataFrame:
    """Add ``_seg`` and ``_hot``: the order range of the row within its key.

    With ``keys`` empty the whole table is one sequence and is always cut, into
    about ``min_segments`` ranges at least. Where ``df`` is costly to read twice,
    ``spread`` is a cheaper frame whose column ``order`` is spread alike.
    """
    rows = segment_rows_setting(df, segment_rows)
    o = F.col(order).cast("long")
    if not keys:
        stats = (df if spread is None else spread).agg(
            F.greatest(F.ceil(F.count(F.lit(1)) / F.lit(rows)), F.lit(min_segments)).alias("n"),
            _quantiles(o, TABLE_QUANTILES).alias("q"),
        )
        # One scalar subquery; Spark evaluates it once and reuses the result. Lambdas read it as columns.
        s = stats.select(F.struct("n", "q")).scalar()
        number = range_number(o, F.col("_q"), TABLE_QUANTILES, F.col("_n"))
        return df.withColumns({"_q": s["q"], "_n": s["n"]}).withColumns({SEG: number, HOT: F.lit(True)}).drop("_q", "_n")

    # At most rows / segment_rows keys qualify, so both tables are small by construction.
    large = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.lit(max(rows, 1)))
    hot = df.select(*keys, order).join(F.broadcast(large), on=keys).groupBy(*keys).agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / F.lit(rows)), F.lit(min_segments)).alias("_n"), _quantiles(o, KEY_QUANTILES).alias("_q")
    )
    number = range_number(o, F.col("_q"), KEY_QUANTILES, F.col("_n"))
    return (
        df.join(F.broadcast(hot), on=keys, how="left")
        .withColumn(SEG, F.when(F.col("_q").isNull(), F.lit(0)).otherwise(number).cast("long"))
        .withColumn(HOT, F.col("_q").isNotNull())
        .drop("_n", "_q")
    )


def _frame_agg(how: str, c: Column, frame) -> Column:
    """``how`` over a window frame; an ordered frame feeds collect_list in frame order."""
    if how == "concat":
        return F.array_join(F.collect_list(c).over(frame), "")
    return {"sum": F.sum, "max": F.max, "min": F.min}[how](c).over(frame)


def _combine(how: str, carry: Column, local: Column) -> Column:
    if how == "concat":
        return F.concat(F.coalesce(carry, F.lit("")), F.coalesce(local, F.lit("")))
    if how == "sum":
        return (
            F.when(carry.isNull(), local)
            .when(local.isNull(), carry)
            .otherwise(carry + local)
        )
    if how == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def _total_agg(how: str, c: Column) -> Column:
    if how == "concat":
        raise ValueError("whole-key totals of concatenations are not supported")
    return {"sum": F.sum, "max": F.max, "min": F.min}[how](c)


def drop_repeats(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Keep one row per value of ``order`` inside each (key, segment) partition.

    Repeated deliveries are exact copies, so which copy survives does not
    matter; they meet in the same partition because the partition is a
    function of the row, so no extra shuffle is needed.
    """
    w = Window.partitionBy(*keys, SEG).orderBy(order)
    prev = F.lag(F.col(order)).over(w)
    marked = df.withColumn("_repeat", F.coalesce(prev == F.col(order), F.lit(False)))
    return marked.where(~F.col("_repeat")).drop("_repeat")


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    aggs: list[Running],
    source: DataFrame | None = None,
) -> DataFrame:
    """Running aggregates per key in ``order`` over a frame with ``_seg``.

    The result has the input columns plus every named inclusive and exclusive
    aggregate; ``_seg`` and ``_hot`` are kept for further scans over the same
    partitioning. Where ``df`` is costly to read twice, ``source`` is a cheaper frame
    with the same total in every segment.
    """
    part = [*keys, SEG]
    w = Window.partitionBy(*part).orderBy(*order)
    inc = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exc = w.rowsBetween(Window.unboundedPreceding, -1)

    local_cols = []
    for i, a in enumerate(aggs):
        local_cols.append(_frame_agg(a.how, a.column, inc).alias(f"_li{i}"))
        if a.exclusive:
            local_cols.append(_frame_agg(a.how, a.column, exc).alias(f"_le{i}"))
    local = df.select("*", *local_cols)

    if any(a.how == "concat" for a in aggs):
        # The total of a cut segment in order is its last row's inclusive value.
        last = F.lead(F.lit(1)).over(w).isNull()
        totals = local.withColumn("_last", last).where(F.col("_last") & F.col(HOT)).select(
            *part, *[F.col(f"_li{i}").alias(f"_t{i}") for i in range(len(aggs))]
        )
    else:
        # Aggregated before any shuffle, so the rows are sorted only once, for the frames.
        totals = (df if source is None else source).where(F.col(HOT)).groupBy(*part).agg(
            *[_total_agg(a.how, a.column).alias(f"_t{i}") for i, a in enumerate(aggs)]
        )
    # Keyless: the table of segment totals is small, so one ordered pass is fine.
    cw = Window.partitionBy(*keys).orderBy(SEG) if keys else Window.orderBy(SEG)
    before = cw.rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *part, *[_frame_agg(a.how, F.col(f"_t{i}"), before).alias(f"_c{i}") for i, a in enumerate(aggs)]
    )
    present = F.col("_c0").isNotNull()
    for i in range(1, len(aggs)):
        present = present | F.col(f"_c{i}").isNotNull()
    carry = carry.where(present)
    # One row per cut segment after the first of its key: bounded like the hot-key table.
    out = local.join(F.broadcast(carry), on=part, how="left")

    if any(a.total for a in aggs):
        # Whole-key totals: cold keys are one partition; cut keys combine their segments.
        whole = Window.partitionBy(*part)
        hot_totals = totals.groupBy(*keys).agg(
            *[_total_agg(a.how, F.col(f"_t{i}")).alias(f"_g{i}") for i, a in enumerate(aggs)]
        )
        if keys:
            out = out.join(F.broadcast(hot_totals), on=keys, how="left")
        else:
            out = out.withColumns(
                {f"_g{i}": hot_totals.select(f"_g{i}").scalar() for i in range(len(aggs))}
            )
        for i, a in enumerate(aggs):
            if a.total:
                local_total = _frame_agg(a.how, a.column, whole)
                out = out.withColumn(
                    a.total, F.when(F.col(HOT), F.col(f"_g{i}")).otherwise(local_total)
                )

    result = []
    for i, a in enumerate(aggs):
        c = F.col(f"_c{i}")
        if a.inclusive:
            result.append(_combine(a.how, c, F.col(f"_li{i}")).alias(a.inclusive))
        if a.exclusive:
            result.append(_combine(a.how, c, F.col(f"_le{i}")).alias(a.exclusive))
    drop = [f"_li{i}" for i in range(len(aggs))] + [f"_le{i}" for i in range(len(aggs))]
    drop += [f"_c{i}" for i in range(len(aggs))] + [f"_g{i}" for i in range(len(aggs))]
    return out.select("*", *result).drop(*drop)


def drop_scan_columns(df: DataFrame) -> DataFrame:
    return df.drop(SEG, HOT)
