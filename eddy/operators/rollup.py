"""Summaries of periods that can be merged into summaries of longer ones.

A summary holds exact counts and totals, and two of Spark's sketches: one for the number
of distinct keys, one for quantiles of the values. Its size does not depend on how many
rows it stands for, so a day is made from 24 small rows instead of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators.event_time import floor_to

KEY_SKETCH_BITS = 14  # distinct keys within about 1 percent
VALUE_SKETCH_SIZE = 800  # ranks of quantiles within about 0.5 percent of the rows


def summaries(clean: DataFrame, period_ms: int, time: str = "ts_ms") -> DataFrame:
    """One mergeable summary per period of ``period_ms`` with at least one row."""
    return clean.groupBy(floor_to(F.col(time), period_ms).alias("period_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("value").cast("long")).alias("total"),
        F.hll_sketch_agg(F.xxhash64("key"), KEY_SKETCH_BITS).alias("keys"),
        F.kll_sketch_agg_bigint(F.col("value").cast("long"), VALUE_SKETCH_SIZE).alias("values"),
    )


def merged(parts: DataFrame, period_ms: int) -> DataFrame:
    """Summaries of longer periods, from summaries of periods that divide them."""
    return parts.groupBy(floor_to(F.col("period_start"), period_ms).alias("period_start")).agg(
        F.sum("readings").alias("readings"),
        F.sum("total").alias("total"),
        F.hll_union_agg("keys").alias("keys"),
        F.kll_merge_agg_bigint("values", VALUE_SKETCH_SIZE).alias("values"),
    )


def figures(parts: DataFrame, level: str) -> DataFrame:
    """What summaries say: exact readings, total and mean; estimated distinct keys, median and 99th percentile."""

    def quantile(q: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("values", F.lit(q)).cast("int")

    return parts.select(
        F.lit(level).alias("level"), "period_start", "readings", "total", (F.col("total") / F.col("readings")).alias("mean"),
        F.hll_sketch_estimate("keys").alias("active_keys"), quantile(0.5).alias("p50_value"), quantile(0.99).alias("p99_value"),
    )
