"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import os

import pytest
from helpers import duckdb_rows, rows_of

from eddy import jobs
from eddy.sql import available, reference_sql

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    df = getattr(jobs, name)(spark, tables)
    cols, expected = duckdb_rows(tables, reference_sql(name))
    assert df.columns == cols
    assert rows_of(df) == expected


CARRY_CHECKED = [
    "rolling_sum", "rolling_max_by", "rolling_fold_text", "final_text_per_session", "count_window_assign",
    "count_window_report", "count_window_mean_readings", "rolling_max_by_readings", "punctuated_watermarks",
    "tumbling_window_report", "sliding_window_report", "pair_join", "unpaired_pending",
    "latest_tally_for_tags", "running_word_counts", "hourly_on_time_totals", "hourly_revisions",
    "marker_driven_hours", "hourly_records",
]
