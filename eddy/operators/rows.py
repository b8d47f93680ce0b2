"""Row transforms and routing: map, filter, flat-map, side outputs, fan-out.

All are Column expressions, so batch and stream use the same code and the
whole chain stays inside one whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.scalars import is_even, words


def map_rows(df: DataFrame, columns: Mapping[str, Column], keep: list[str] | None = None) -> DataFrame:
    """One row in, one out: ``keep`` columns plus the computed ``columns``."""
    return df.select(*(keep or []), *[c.alias(n) for n, c in columns.items()])


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows whose predicate is true; null counts as false."""
    return df.where(F.coalesce(predicate, F.lit(False)))


def flat_map(df: DataFrame, outputs: Column, keep: list[str], name: str) -> DataFrame:
    """Zero or more rows per input row: ``outputs`` is an array column.

    A null or empty array gives no rows, so a filter and a repeat combine into
    one expression, e.g. ``when(cond, array(v, v))``.
    """
    return df.select(*keep, F.explode(outputs).alias(name))


def route(df: DataFrame, routes: Mapping[str, Column], tag: str = "tag") -> DataFrame:
    """Side outputs: one row per (input row, route whose predicate holds).

    A row may go to no route, one or several. Each named output is then
    ``where(tag == name)``; the rows matching no route form no output.
    """
    tags = F.array_compact(
        F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(n)) for n, p in routes.items()])
    )
    return df.select("*", F.explode(tags).alias(tag))


def fan_out(
    df: DataFrame, branches: Mapping[str, Column], keep: list[str], label: str = "label", value: str = "value"
) -> DataFrame:
    """Feed several branches from one evaluation of the upstream rows.

    Each input row is expanded into one row per branch in the same pass, so an
    upstream filter runs once however many branches there are.
    """
    arms = F.array(*[F.struct(F.lit(n).alias(label), c.alias(value)) for n, c in branches.items()])
    return df.select(*keep, F.inline(arms))


def route_typed(
    df: DataFrame, outputs: Mapping[str, tuple[Column, Mapping[str, Column]]], keep: list[str], label: str = "output"
) -> DataFrame:
    """Send every row to the first output whose condition holds; each output has columns of its own.

    ``outputs`` maps a name to its condition and its columns. The result has ``keep``, the
    output's name in ``label`` and the columns of all outputs, null outside their own. Rows
    that fit no output are left out. ``eddy.sources.sinks.write_typed`` makes tables of it.
    """
    chosen = F.coalesce(*[F.when(fits, F.lit(name)) for name, (fits, _) in outputs.items()])
    routed = df.withColumn(label, chosen).where(F.col(label).isNotNull())
    own = [F.when(F.col(label) == name, c).alias(column) for name, (_, columns) in outputs.items() for column, c in columns.items()]
    return routed.select(*keep, label, *own)


# The example jobs over an integer feed.


def doubled_numbers(feed: DataFrame) -> DataFrame:
    """Every value times 2, exactly, as BIGINT; a null value stays null."""
    return map_rows(feed, {"value_x2": F.col("value").cast("long") * 2}, keep=["seq"])


def even_numbers(feed: DataFrame) -> DataFrame:
    """Rows with an even value (zero and negatives included); nulls are dropped."""
    return filter_rows(feed, is_even(F.col("value"))).select("seq", "value")


def evens_twice(feed: DataFrame) -> DataFrame:
    """Each even value twice, odd values and nulls never."""
    v = F.col("value")
    return flat_map(feed, F.when(is_even(v), F.array(v, v)), keep=["seq"], name="value")


DIVISORS = {"by2": 2, "by3": 3, "by4": 4}


def divisibility_routing(feed: DataFrame) -> DataFrame:
    """Route each value to by2, by3 and by4 when the divisor divides it."""
    v = F.col("value")
    routed = route(feed, {name: v % d == 0 for name, d in DIVISORS.items()})
    return routed.select("seq", "tag", "value")


def fan_out_branches(feed: DataFrame) -> DataFrame:
    """Keep even values once, then branch into x2 and x100 (exact BIGINT)."""
    evens = filter_rows(feed, is_even(F.col("value")))
    v = F.col("value").cast("long")
    return fan_out(evens, {"x2": v * 2, "x100": v * 100}, keep=["seq"])


# The example job over raw tags.

TAG_OUTPUTS = {"rejects": [], "references": ["number"], "notes": ["words"], "codes": ["code"]}


def typed_tags(tags: DataFrame) -> DataFrame:
    """Tags parsed into reference numbers, the words of notes, and codes without regard to case; blank ones are rejects."""
    value = F.col("value")
    bare = F.btrim(value, F.lit(" \t\r\n"))
    return route_typed(
        tags,
        {
            "rejects": (value.isNull() | (bare == ""), {}),
            "references": (value.rlike(r"\Aref-[0-9a-f]{6}\z"), {"number": F.conv(F.substring(value, 5, 6), 16, 10).cast("long")}),
            "notes": (value.startswith("note:"), {"words": words(F.substr(value, F.lit(len("note:") + 1)))}),
            "codes": (F.lit(True), {"code": F.translate(bare, ascii_uppercase, ascii_lowercase)}),
        },
        keep=["seq", "key"],
    )
