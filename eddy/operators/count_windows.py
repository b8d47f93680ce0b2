"""Count windows: consecutive groups of ``size`` rows per key, in order.

Rows are numbered per key with the segmented running count, so a hot key is
numbered by many tasks; ``window_no = (row_number - 1) div size``. A window
fires only when complete, so an incomplete tail never appears. Aggregates
are computed per (key, window_no) with ordinary grouping, which spreads a hot
key over its windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.scalars import decimal_text, exact_product
from eddy.plans.scan import Running, assign_segments, drop_repeats, drop_scan_columns, running


def number_rows(
    df: DataFrame, key: str = "key", order: str = "seq", with_total: bool = False,
    segment_rows: int | None = None, drop_repeated: bool = False,
) -> DataFrame:
    """Add ``rn`` (1-based position in the key) and optionally ``key_rows``.

    ``drop_repeated`` numbers each ``order`` value once (repeated deliveries).
    """
    seg = assign_segments(df, [key], order, segment_rows=segment_rows)
    if drop_repeated:
        seg = drop_repeats(seg, [key], order)
    agg = Running(F.lit(1).cast("long"), "sum", inclusive="rn", total="key_rows" if with_total else None)
    return drop_scan_columns(running(seg, [key], [order], [agg]))


def assign_count_windows(
    df: DataFrame, size: int, key: str = "key", order: str = "seq", segment_rows: int | None = None
) -> DataFrame:
    """Every member row of a complete window, with its ``window_no``."""
    n = number_rows(df, key, order, with_total=True, segment_rows=segment_rows)
    complete = F.col("rn") <= F.floor(F.col("key_rows") / size) * size
    return n.where(complete).withColumn(
        "window_no", F.floor((F.col("rn") - 1) / size).cast("long")
    ).drop("rn", "key_rows")


def count_window_groups(
    df: DataFrame,
    size: int,
    aggs: list[Column],
    key: str = "key",
    order: str = "seq",
    segment_rows: int | None = None,
    drop_repeated: bool = False,
) -> DataFrame:
    """``aggs`` per complete window; incomplete windows are dropped after grouping."""
    n = number_rows(df, key, order, segment_rows=segment_rows, drop_repeated=drop_repeated)
    n = n.withColumn("window_no", F.floor((F.col("rn") - 1) / size).cast("long"))
    grouped = n.groupBy(key, "window_no").agg(F.count(F.lit(1)).alias("_members"), *aggs)
    return grouped.where(F.col("_members") == size).drop("_members")


def members(order: str = "seq", fields: tuple[str, ...] = ("value",)) -> Column:
    """The window's rows in order, as an array of structs (order first)."""
    return F.array_sort(
        F.collect_list(F.struct(F.col(order).alias("_o"), *[F.col(f).alias(f) for f in fields]))
    ).alias("_members_sorted")


def min_record(value: str = "value", order: str = "seq") -> Column:
    """The member with the smallest non-null value, the latest on ties."""
    return F.min(
        F.when(
            F.col(value).isNotNull(),
            F.struct(F.col(value).alias("v"), (-F.col(order)).alias("neg_o"), F.col(order).alias("o")),
        )
    ).alias("_min")


def window_sum(value: str = "value") -> Column:
    return F.sum(F.col(value).cast("long")).alias("sum")


def window_mean(value: str = "value") -> Column:
    return F.avg(F.col(value).cast("double")).alias("mean")


def with_product(df: DataFrame, out: str = "product") -> DataFrame:
    """Ordered exact product from the sorted members (fails on BIGINT overflow)."""
    return df.withColumn(out, exact_product(F.transform("_members_sorted", lambda m: m["value"])))


def concat_state(
    windows: DataFrame, key: str = "key", piece: str = "_piece", out: str = "state", segment_rows: int | None = None
) -> DataFrame:
    """State carried across a key's windows: the concatenation of the pieces so far.

    A prefix concatenation over ``window_no`` with the segmented scan, so the
    windows of a hot key are split across tasks; the state strings themselves
    grow with the key's history.
    """
    seg = assign_segments(windows, [key], "window_no", segment_rows=segment_rows)
    res = running(seg, [key], ["window_no"], [Running(F.col(piece), "concat", inclusive=out)])
    return drop_scan_columns(res)


def values_piece(value: str = "value") -> Column:
    """Decimal texts of the non-null members in order, concatenated."""
    return F.array_join(
        F.transform(
            F.filter("_members_sorted", lambda m: m[value].isNotNull()), lambda m: decimal_text(m[value])
        ),
        "",
    )


def count_window_report(df: DataFrame, size: int = 3, key: str = "key", order: str = "seq") -> DataFrame:
    """Every window output at once: sum, product, mean, values, state and minimum record."""
    w = count_window_groups(
        df, size, [window_sum(), window_mean(), members(order), min_record(order=order)], key, order
    )
    w = with_product(w)
    w = w.withColumn("values", F.transform("_members_sorted", lambda m: m["value"]))
    w = w.withColumn("_piece", values_piece())
    w = concat_state(w, key)
    return w.select(
        key,
        "window_no",
        "sum",
        "product",
        "mean",
        "values",
        "state",
        F.col("_min")["o"].alias("min_seq"),
        F.col("_min")["v"].alias("min_value"),
    )


def count_window_apply(
    df: DataFrame,
    size: int,
    fn,
    output_schema: str,
    key: str = "key",
    order: str = "seq",
    segment_rows: int | None = None,
) -> DataFrame:
    """A Python function over each complete window: ``fn(pandas rows in order) -> pandas rows``.

    Rows carry ``window_no``; only complete windows reach the function, each
    as its own group of ``size`` rows, so a group is always small.
    """
    members_only = assign_count_windows(df, size, key, order, segment_rows)

    def per_window(pdf):
        return fn(pdf.sort_values(order, kind="stable").reset_index(drop=True))

    return members_only.groupBy(key, "window_no").applyInPandas(per_window, output_schema)
