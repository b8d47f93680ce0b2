"""Order ranges hold about equally many rows, whatever the order column looks like."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eddy.plans.scan import assign_segments
from eddy.plans.watermark import per_row_watermark

RNG = random.Random(4)
ORDERS = {
    "even": list(range(0, 60_000, 3)),
    "outlier": [-(10**15), *range(20_000), 10**15],
    "burst": [*range(0, 10**9, 10**6), *range(5 * 10**8 + 1, 5 * 10**8 + 19_001)],
    "ties": [7] * 300 + [RNG.randrange(10**6) for _ in range(19_700)],
}


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("name", sorted(ORDERS))
def test_no_range_is_above_twice_its_share(spark, name, keys):
    rows = spark.createDataFrame([(x, "hot") for x in ORDERS[name]] + [(5, "cold")] * bool(keys), "seq long, key string")
    found = assign_segments(rows, keys, "seq", segment_rows=1000).where("key = 'hot'")
    ranges = found.groupBy("_seg").agg(F.count("*").alias("n"), F.min("seq").alias("low"), F.max("seq").alias("high")).orderBy("_seg").collect()
    assert len(ranges) > 12 and max(r.n for r in ranges) <= 2000
    assert all(a.high < b.low for a, b in zip(ranges, ranges[1:]))


def test_more_ranges_than_quantiles(spark):
    found = assign_segments(spark.range(50_000).withColumnRenamed("id", "seq"), [], "seq", segment_rows=50)
    sizes = [r["count"] for r in found.groupBy("_seg").count().collect()]
    assert len(sizes) >= 1000 and max(sizes) <= 100


def test_watermark_with_an_outlying_offset(spark):
    times = [RNG.randrange(10**6) for _ in range(3000)]
    rows = [(i, t) for i, t in enumerate(times)] + [(10**15, 5)]
    found = per_row_watermark(spark.createDataFrame(rows, "seq long, ts_ms long"), 3).orderBy("seq").collect()
    most = None
    for row, (_, t) in zip(found, rows, strict=True):
        assert row.wm_before == (None if most is None else most - 4)
        most = t if most is None else max(most, t)
        assert row.wm_after == most - 4
    assert max(r["count"] for r in spark.createDataFrame([(r._seg,) for r in found], "s long").groupBy("s").count().collect()) < 150
