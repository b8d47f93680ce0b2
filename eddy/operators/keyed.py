"""Keyed rolling aggregates and per-key state, one output row per input row.

Associative aggregates (sum, max-by, string concatenation) use the segmented
prefix scan, so a hot key is spread over many tasks. An arbitrary per-key
state function (``stateful_map``) is inherently serial within a key; it runs
as a streaming scan over Arrow batches of key-sorted partitions, carrying the
state across batch boundaries instead of materialising a key's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eddy.functions.scalars import codepoint_char
from eddy.plans.scan import Running, assign_segments, drop_repeats, drop_scan_columns, running


def rolling_aggregate(
    df: DataFrame,
    key: str,
    order: str,
    aggs: list[Running],
    segment_rows: int | None = None,
    drop_repeated: bool = False,
) -> DataFrame:
    """Running aggregates per ``key`` in ``order`` order, one row per input row.

    ``drop_repeated`` first keeps one row per ``order`` value (repeated
    deliveries are exact copies) inside the same partitions, without a shuffle.
    """
    seg = assign_segments(df, [key], order, segment_rows=segment_rows)
    if drop_repeated:
        seg = drop_repeats(seg, [key], order)
    return drop_scan_columns(running(seg, [key], [order], aggs))


def rolling_sum(
    df: DataFrame, key: str = "key", order: str = "seq", value: str = "value", out: str = "running_sum",
    segment_rows: int | None = None, drop_repeated: bool = False,
) -> DataFrame:
    """Running 64-bit sum of the non-null values of each key; null while none."""
    return rolling_aggregate(
        df, key, order, [Running(F.col(value).cast("long"), "sum", inclusive=out)], segment_rows, drop_repeated
    )


def rolling_reduce(
    df: DataFrame, how: str, key: str = "key", order: str = "seq", value: str = "value", out: str = "reduced",
    segment_rows: int | None = None,
) -> DataFrame:
    """Running reduction with a built-in associative reducer (``sum``, ``max``, ``min``).

    A key's first row passes through unchanged, each later row is combined
    with the previous result; for an associative reducer that is the prefix
    aggregate, so the reduction parallelises across segments of a hot key.
    """
    c = F.col(value).cast("long") if how == "sum" else F.col(value)
    return rolling_aggregate(df, key, order, [Running(c, how, inclusive=out)], segment_rows)


def rolling_max_by(
    df: DataFrame,
    value: str,
    fields: list[str],
    key: str = "key",
    order: str = "seq",
    prefix: str = "max_",
    segment_rows: int | None = None,
    drop_repeated: bool = False,
) -> DataFrame:
    """After every row, the fields of the key's row with the largest value so far.

    The earliest row wins ties: the struct orders by value, then by negated
    order. Rows with a null value are never chosen; the record is emitted even
    when unchanged.
    """
    o = F.col(order)
    rank = F.when(
        F.col(value).isNotNull(),
        F.struct(
            F.col(value).alias("_v"), (-o).alias("_o"), *[F.col(f).alias(f) for f in fields]
        ),
    )
    out = rolling_aggregate(
        df, key, order, [Running(rank, "max", inclusive="_best")], segment_rows, drop_repeated
    )
    return out.select(
        "*", *[F.col("_best")[f].alias(prefix + f) for f in fields]
    ).drop("_best")


def rolling_fold_text(
    df: DataFrame,
    seed: str,
    key: str = "key",
    order: str = "seq",
    value: str = "value",
    out: str = "text",
    segment_rows: int | None = None,
) -> DataFrame:
    """Append each row's character to a seeded string per key, emitting it after every row.

    The fold is string concatenation, which is associative, so the segmented
    scan applies; the output itself grows with the square of a key's length.
    """
    ch = codepoint_char(F.col(value))
    res = rolling_aggregate(df, key, order, [Running(ch, "concat", inclusive="_t")], segment_rows)
    return res.withColumn(out, F.concat(F.lit(seed), F.col("_t"))).drop("_t")


def final_text(
    df: DataFrame, key: str = "key", order: str = "seq", value: str = "value", segment_rows: int | None = None
) -> DataFrame:
    """Per key, the characters of all its rows in order, and its number of rows.

    Two levels: each (key, segment) builds its piece from a sorted list, then
    the pieces are joined in segment order, so a hot key's rows are never
    gathered into one list.
    """
    seg = assign_segments(df, [key], order, segment_rows=segment_rows)
    pieces = seg.groupBy(key, "_seg").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), codepoint_char(F.col(value)).alias("c")))),
                lambda x: x["c"],
            ),
            "",
        ).alias("_piece"),
        F.count(F.lit(1)).alias("_n"),
    )
    return pieces.groupBy(key).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(F.col("_seg").alias("s"), F.col("_piece").alias("p")))), lambda x: x["p"]),
            "",
        ).alias("text"),
        F.sum("_n").alias("keystrokes"),
    )


def stateful_map(
    df: DataFrame,
    fn: Callable[[Any, dict], tuple[Any, dict | None]],
    output_schema: T.StructType | str,
    key: str = "key",
    order: str = "seq",
    initial_state: Any = None,
    many: bool = False,
) -> DataFrame:
    """Apply ``fn(state, row) -> (state, output_row_or_None)`` per key in order.

    With ``many`` the function returns a list of output rows instead. The
    key's state starts as ``initial_state``. Rows are hash-partitioned by key
    and sorted by (key, order); each partition is scanned batch by batch, and
    the state of the key that spans a batch boundary is carried over, so no
    key's rows are collected in memory. Rows reach ``fn`` as Python values:
    integers stay integers and a null is None.
    """
    schema = output_schema if isinstance(output_schema, T.StructType) else T._parse_datatype_string(output_schema)
    arrow_schema = to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = object()
        state = initial_state
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row[key] != current_key:
                    current_key, state = row[key], initial_state
                state, emitted = fn(state, row)
                if many:
                    out.extend(emitted)
                elif emitted is not None:
                    out.append(emitted)
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    ordered = df.repartition(key).sortWithinPartitions(key, order)
    return ordered.mapInArrow(scan, schema)


def rolling_reduce_with(
    df: DataFrame,
    fn: Callable[[Any, Any], Any],
    out_type: str,
    key: str = "key",
    order: str = "seq",
    value: str = "value",
    out: str = "reduced",
) -> DataFrame:
    """Running reduction with any two-argument Python function.

    A key's first value passes through without a call; afterwards the left
    argument is the previous result. For built-in associative reducers use
    ``rolling_reduce``, which runs JVM-side and splits hot keys.
    """

    def step(state, row):
        acc = row[value] if state is None else fn(state[0], row[value])
        return (acc,), {order: row[order], key: row[key], out: acc}

    schema = f"{order} long, {key} string, {out} {out_type}"
    return stateful_map(df, step, schema, key=key, order=order)


def rolling_fold_with(
    df: DataFrame,
    init: Any,
    fn: Callable[[Any, Any], Any],
    out_type: str,
    key: str = "key",
    order: str = "seq",
    value: str = "value",
    out: str = "folded",
) -> DataFrame:
    """Seeded running fold ``acc = fn(acc, value)`` per key, emitted after every row.

    The seed itself is never emitted, and the result may have another type
    than the values.
    """

    def step(state, row):
        acc = fn(init if state is None else state[0], row[value])
        return (acc,), {order: row[order], key: row[key], out: acc}

    schema = f"{order} long, {key} string, {out} {out_type}"
    return stateful_map(df, step, schema, key=key, order=order)


def key_by(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Derive the key column that later keyed operators partition by; Spark adds the exchange."""
    return df.withColumn(name, key)


def valid_keyed(df: DataFrame, key: str = "key") -> DataFrame:
    """Rows with a non-null key; keys compare exactly, so nothing is trimmed or folded."""
    return df.where(F.col(key).isNotNull())
