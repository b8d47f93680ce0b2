"""Daily figures made from hourly summaries agree with the log itself."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from eddy import jobs
from eddy.sources.tables import READINGS


def check(spark, tables_dir):
    groups: dict = {}
    for r in jobs.readings_ingest(spark, tables_dir).select("key", "value", "ts_ms").collect():
        for level, length in (("hour", 3_600_000), ("day", 86_400_000)):
            groups.setdefault((level, r["ts_ms"] // length * length), []).append((r["key"], r["value"]))
    found = {(r["level"], r["period_start"]): r for r in jobs.activity_rollup(spark, tables_dir).collect()}
    assert found.keys() == groups.keys()
    for period, rows in groups.items():
        r, n, values = found[period], len(rows), sorted(v for _, v in rows)
        assert (r["readings"], r["total"], r["mean"]) == (n, sum(values), sum(values) / n)
        keys = len({k for k, _ in rows})
        assert abs(r["active_keys"] - keys) <= 0.05 * keys + 1
        for q, value in ((0.5, r["p50_value"]), (0.99, r["p99_value"])):
            low, high = bisect_left(values, value) + 1, bisect_right(values, value)
            assert low <= high and low <= q * n + 0.01 * n + 1 and high >= q * n - 0.01 * n - 1
    return groups


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_figures_follow_the_log(spark, data_root, scale):
    assert check(spark, f"{data_root}/{scale}")


def test_periods_before_the_epoch_and_blank_keys(spark, scratch):
    log = [(1, "", 5, -1), (2, " ", 2**31 - 1, -3_600_000), (3, "a", 2**31 - 1, -3_600_001), (3, "a", 2**31 - 1, -3_600_001), (4, None, 1, 0)]
    spark.createDataFrame([(*r, None) for r in log], READINGS).write.parquet(f"{scratch}/readings.parquet")
    assert set(check(spark, scratch)) == {("hour", -3_600_000), ("hour", -7_200_000), ("day", -86_400_000)}
