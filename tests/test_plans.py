"""Physical plans: pushdown, pruning, no Python on Column paths, no single-task row windows."""

from __future__ import annotations

import re

import pytest

from eddy import jobs

COLUMN_ONLY = [
    "rolling_sum", "rolling_max_by", "count_window_report", "hourly_on_time_totals", "tumbling_window_report",
    "pair_join", "latest_tally_for_tags", "running_word_counts", "final_text_per_session", "dynamic_gap_sessions",
    "doubled_numbers", "fan_out_branches", "divisibility_routing",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", COLUMN_ONLY)
def test_no_python_on_column_paths(spark, data_root, name):
    p = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", p)


def test_validity_filters_reach_the_scan(spark, data_root):
    p = plan(jobs.hourly_on_time_totals(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(key), IsNotNull(value), IsNotNull(ts_ms)]" in p
    assert "ReadSchema: struct<seq:bigint,key:string,value:int,ts_ms:bigint>" in p


def test_feed_jobs_read_only_needed_columns(spark, data_root):
    p = plan(jobs.rolling_sum(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(key)]" in p


def test_global_watermark_is_partitioned_by_segment(spark, data_root):
    """The table-wide running maximum runs per seq segment, not in one partition."""
    p = plan(jobs.punctuated_watermarks(spark, f"{data_root}/sf0.001"))
    assert re.search(r"Exchange hashpartitioning\(_seg#\d+L", p)
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", p)
    assert windows and all(w.strip() for w in windows if "max(ts_ms" in w or "_seg" in w)


def test_fan_out_filters_once(spark, data_root):
    p = plan(jobs.fan_out_branches(spark, f"{data_root}/sf0.001"))
    assert p.count("FileScan") == 1
    assert "Generate inline" in p
