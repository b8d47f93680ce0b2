"""A user's own aggregate in Python, spread over tasks by merging partial states.

``aggregate`` gives one result per group: every task adds its rows to partial states, and
only these are shuffled. ``rolling`` gives the result after every row of a key in order: a
key with many rows is cut into ranges, each range is added up on its own, and then starts
from the merged states of the ranges before it. So no key, however large, is left to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eddy.plans.scan import HOT, SEG, assign_segments

STATE = "_state"


@dataclass(frozen=True)
class Accumulator:
    """How rows become a state, states become one, and a state becomes a result.

    ``add(state, row)`` takes in a row (a dict); the state is None before the first one.
    ``merge(earlier, later)`` joins the states of two parts. ``finish(state)`` returns the
    result. States and results are tuples with the fields of ``state`` and ``result``, such
    as ``"n long, total double"``. ``add`` and ``merge`` return new states and leave theirs
    unchanged. ``aggregate`` merges parts in any order, ``rolling`` neighbours in theirs.
    """

    state: str
    add: Callable[[tuple | None, dict], tuple]
    merge: Callable[[tuple, tuple], tuple]
    finish: Callable[[tuple], tuple]
    result: str


def _fields(ddl: str) -> T.StructType:
    return T._parse_datatype_string(ddl)


def _with_state(df: DataFrame, columns: list[str], accumulator: Accumulator) -> T.StructType:
    return T.StructType([*(df.schema[c] for c in columns), T.StructField(STATE, _fields(accumulator.state))])


def _writer(schema: T.StructType, accumulator: Accumulator) -> Callable[[list[tuple]], pa.RecordBatch]:
    """Rows ``(*columns, state)`` as a batch."""
    names, state_names, arrow = schema.fieldNames(), _fields(accumulator.state).fieldNames(), to_arrow_schema(schema)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [dict(zip(names, [*row[:-1], dict(zip(state_names, row[-1]))])) for row in rows], schema=arrow
        )

    return batch


def _loaded(state: dict | None) -> tuple | None:
    return None if state is None else tuple(state.values())


def aggregate(df: DataFrame, keys: list[str], accumulator: Accumulator, held: int = 50_000) -> DataFrame:
    """One row per group of ``keys``: the keys and the accumulator's result.

    A task holds the states of ``held`` groups at most and then passes them on, so many
    groups cost shuffled rows, not memory. Null keys form a group of their own.
    """
    partial = _with_state(df, keys, accumulator)
    batch_of = _writer(partial, accumulator)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, tuple] = {}
        for batch in batches:
            for row in batch.to_pylist():
                group = tuple(row[k] for k in keys)
                states[group] = accumulator.add(states.get(group), row)
                if len(states) >= held:
                    yield batch_of([(*g, s) for g, s in states.items()])
                    states = {}
        if states:
            yield batch_of([(*g, s) for g, s in states.items()])

    result = _fields(accumulator.result)
    schema = T.StructType([*(df.schema[k] for k in keys), *result.fields])
    names, arrow = schema.fieldNames(), to_arrow_schema(schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                part, of = _loaded(row[STATE]), tuple(row[k] for k in keys)
                if of == group:
                    state = accumulator.merge(state, part)
                    continue
                if group is not None:
                    done.append(dict(zip(names, [*group, *accumulator.finish(state)])))
                group, state = of, part
            yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if group is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, [*group, *accumulator.finish(state)]))], schema=arrow)

    parts = df.mapInArrow(add_up, partial)
    return parts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, schema)


def rolling(
    df: DataFrame,
    accumulator: Accumulator,
    key: str = "key",
    order: str = "seq",
    segment_rows: int | None = None,
    drop_repeated: bool = False,
) -> DataFrame:
    """Every row with the accumulator's result over its key's rows up to it, in the order of ``order``.

    ``drop_repeated`` takes rows of a key that are equal in ``order`` as copies of one row.
    A carried state stands in a row of its own ahead of its range, so large states are not
    repeated for every row.
    """
    ranged = assign_segments(df, [key], order, segment_rows=segment_rows)
    part = _with_state(ranged, [key, SEG], accumulator)
    batch_of = _writer(part, accumulator)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The state of every range on its own."""
        at, last, state = None, None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if (row[key], row[SEG]) != at:
                    if at is not None:
                        done.append((*at, state))
                    at, last, state = (row[key], row[SEG]), None, None
                if not (drop_repeated and row[order] == last):
                    state = accumulator.add(state, row)
                last = row[order]
            if done:
                yield batch_of(done)
        if at is not None:
            yield batch_of([(*at, state)])

    def carried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For every range but a key's first, the merged state of those before it."""
        of, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is not None and row[key] == of:
                    done.append((row[key], row[SEG], state))
                    state = accumulator.merge(state, _loaded(row[STATE]))
                else:
                    of, state = row[key], _loaded(row[STATE])
            if done:
                yield batch_of(done)

    large = ranged.where(HOT).repartition(key, SEG).sortWithinPartitions(key, SEG, order).mapInArrow(totals, part)
    # One row per range of a large key.
    carries = large.repartition(key).sortWithinPartitions(key, SEG).mapInArrow(carried, part)

    result = _fields(accumulator.result)
    schema = T.StructType([*df.schema.fields, *result.fields])
    arrow, columns = to_arrow_schema(schema), df.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, last, state = None, None, None
        for batch in batches:
            kept, results = [], []
            for i, row in enumerate(batch.to_pylist()):
                if (row[key], row[SEG]) != at:
                    at, last, state = (row[key], row[SEG]), None, None
                if row[STATE] is not None:
                    state = _loaded(row[STATE])
                elif not (drop_repeated and last is not None and row[order] == last):
                    state, last = accumulator.add(state, row), row[order]
                    kept.append(i)
                    results.append(accumulator.finish(state))
            rows = batch.take(pa.array(kept, pa.int64()))
            found = list(zip(*results)) or [()] * len(result)
            arrays = [rows.column(c).cast(arrow.field(c).type) for c in columns]
            arrays += [pa.array(values, arrow.field(f.name).type) for f, values in zip(result, found)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    both = ranged.drop(HOT).unionByName(carries, allowMissingColumns=True)
    ordered = both.repartition(key, SEG).sortWithinPartitions(key, SEG, F.col(STATE).isNull(), order)
    return ordered.mapInArrow(scan, schema)
