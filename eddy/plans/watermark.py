"""Per-row watermarks shared by all keys.

After each row that raises the largest event time seen so far, the watermark
becomes that time minus the delay minus one. ``wm_before`` is the watermark a
row is judged against (the previous row's ``wm_after``; null for the first
row). The watermark is a prefix maximum over the whole table in arrival order,
computed with the keyless segmented scan so no single task holds the table.

The watermark may follow a column of its own instead: a *candidate*, which is null for
rows that leave the watermark alone. So marker rows only, or event times corrected by a
source's usual delay, can drive it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.plans.scan import Running, assign_segments, drop_repeats, running

MAX_WATERMARK = 9223372036854775807

MAX_BEFORE = "_max_before"
MAX_AFTER = "_max_after"


def per_row_watermark(
    df: DataFrame,
    delay_ms: int,
    order: str = "seq",
    time: str = "ts_ms",
    drop_repeated: bool = True,
    segment_rows: int | None = None,
    min_segments: int = 64,
    candidate: Column | None = None,
) -> DataFrame:
    """Add ``wm_before`` and ``wm_after`` (and the running maxima behind them).

    The watermark follows ``time``, or ``candidate`` where it is given. Both are null
    until a row has a candidate.

    With ``drop_repeated`` rows repeating an earlier ``order`` value are removed
    in the same pass; they are exact copies of a delivery already seen.
    """
    seg = assign_segments(df, [], order, segment_rows=segment_rows, min_segments=min_segments)
    rows = drop_repeats(seg, [], order) if drop_repeated else seg
    # Repeats do not change a maximum, so the totals need no look at them.
    highest = Running(F.col(time) if candidate is None else candidate, "max", MAX_AFTER, MAX_BEFORE)
    out = running(rows, [], [order], [highest], source=seg)
    lag = F.lit(delay_ms + 1)
    return out.withColumn("wm_after", F.col(MAX_AFTER) - lag).withColumn(
        "wm_before", F.col(MAX_BEFORE) - lag
    )


def raises_watermark() -> Column:
    """True for rows that bring a new maximum: the watermark's advances."""
    return F.col(MAX_AFTER).isNotNull() & (F.col(MAX_BEFORE).isNull() | (F.col(MAX_AFTER) > F.col(MAX_BEFORE)))
