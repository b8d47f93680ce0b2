"""Jobs that land their outputs: every folder holds what the matching query returns."""

from __future__ import annotations

import os

from helpers import rows_of
from pyspark.sql import functions as F

from eddy import jobs
from eddy.operators import event_time as et
from eddy.operators import ingest
from eddy.operators.rows import TAG_OUTPUTS, typed_tags
from eddy.sources.sinks import write_typed
from eddy.sources.tables import READINGS, read_table


def test_hourly_totals_and_late_readings(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    jobs.write_hourly_on_time_totals(spark, tables, f"{scratch}/totals", f"{scratch}/late")
    assert rows_of(spark.read.parquet(f"{scratch}/totals")) == rows_of(jobs.hourly_on_time_totals(spark, tables))
    late = et.tumbling(jobs._watermarked(spark, tables, jobs.HOUR_DELAY_MS), jobs.HOUR_MS).where(F.col("late"))
    assert rows_of(spark.read.parquet(f"{scratch}/late")) == rows_of(et.late_output(late))


def test_ingest_splits_every_seq_once(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    jobs.write_readings_ingest(spark, tables, f"{scratch}/clean", f"{scratch}/quarantine")
    clean, bad = spark.read.parquet(f"{scratch}/clean"), spark.read.parquet(f"{scratch}/quarantine")
    assert rows_of(clean) == rows_of(jobs.readings_ingest(spark, tables))
    assert rows_of(bad) == rows_of(jobs.readings_rejects(spark, tables))
    distinct = spark.read.parquet(f"{tables}/readings.parquet").select("seq").distinct().count()
    assert clean.count() + bad.count() == distinct


def test_count_window_outputs_in_labelled_folders(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    jobs.write_count_window_report(spark, tables, scratch)
    assert sorted(f for f in os.listdir(scratch) if not f.startswith(".")) == sorted(jobs.REPORT_OUTPUTS)
    report = jobs.count_window_report(spark, tables)
    for label, cols in jobs.REPORT_OUTPUTS.items():
        got = spark.read.parquet(f"{scratch}/{label}")
        assert rows_of(got) == rows_of(report.select("key", "window_no", *cols))


def test_number_jobs_write_each_route(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    jobs.write_number_jobs(spark, tables, scratch)
    def folders(path):
        return sorted(f for f in os.listdir(path) if "=" in f)

    assert folders(f"{scratch}/divisible") == ["tag=by2", "tag=by3", "tag=by4"]
    assert folders(f"{scratch}/branches") == ["label=x100", "label=x2"]
    routed = spark.read.parquet(f"{scratch}/divisible").select("seq", "tag", "value")
    assert rows_of(routed) == rows_of(jobs.divisibility_routing(spark, tables))


def test_results_do_not_depend_on_input_partitioning(spark, data_root):
    """The same rows split into many shuffled partitions give the same results."""
    from eddy.operators import keyed, pairing

    tables = f"{data_root}/sf0.001"
    tallies = spark.read.parquet(f"{tables}/tallies.parquet")
    shuffled = tallies.repartition(13, F.rand(seed=7))
    base = keyed.rolling_sum(keyed.valid_keyed(tallies))
    assert rows_of(keyed.rolling_sum(keyed.valid_keyed(shuffled))) == rows_of(base)
    tags = spark.read.parquet(f"{tables}/tags.parquet")
    assert rows_of(pairing.pair_join(shuffled, tags.repartition(5, F.rand(seed=3)))) == rows_of(
        pairing.pair_join(tallies, tags)
    )


def test_windows_and_late_readings_of_all_assigners(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    compared = {(r.key, r.assigner): r for r in jobs.write_event_time_reports(spark, tables, scratch).collect()}
    valid = ingest.distinct_deliveries(ingest.valid_rows(read_table(spark, tables, "readings"))).groupBy("key").count().collect()
    assert len(compared) == 3 * len(valid)
    reports = {"tumbling": jobs.tumbling_window_report, "sliding": jobs.sliding_window_report, "session": jobs.session_window_report}
    late = {"tumbling": jobs.tumbling_late_rows, "sliding": jobs.sliding_late_rows, "session": jobs.session_late_rows}
    for assigner in reports:
        windows = spark.read.parquet(f"{scratch}/{assigner}/windows")
        assert rows_of(windows) == rows_of(reports[assigner](spark, tables))
        assert rows_of(spark.read.parquet(f"{scratch}/{assigner}/late")) == rows_of(late[assigner](spark, tables))
        assert sum(r.windows for r in compared.values() if r.assigner == assigner) == windows.count()
        assert all(compared[r.key, assigner].accepted + compared[r.key, assigner].late == r["count"] for r in valid)


def test_typed_outputs_have_their_own_columns(spark, scratch):
    # Made up for the test.
    values = ["ref-00ff0a", "ref-00FF0A", "ref-00ff0a\n", "note:", "note: two\twords ", "Note:x", " OK ", "ÄB", None, "", " \r\n", "\x85"]
    tags = spark.createDataFrame(list(enumerate(values)), "seq long, value string").withColumn("key", F.lit("a"))
    write_typed(typed_tags(tags), scratch, TAG_OUTPUTS)
    table = lambda name: {tuple(r) for r in spark.read.parquet(f"{scratch}/{name}").drop("key", "words").collect()}
    assert table("references") == {(0, 0xFF0A)}
    assert table("codes") == {(1, "ref-00ff0a"), (2, "ref-00ff0a"), (5, "note:x"), (6, "ok"), (7, "Äb"), (11, "\x85")}
    assert table("rejects") == {(8,), (9,), (10,)}
    notes = spark.read.parquet(f"{scratch}/notes")
    assert notes.columns == ["seq", "key", "words"] and {r["seq"]: r["words"] for r in notes.collect()} == {3: [], 4: ["two", "words"]}
    assert table("metrics") == {("references", 1), ("codes", 6), ("rejects", 3), ("notes", 2)}


def test_outputs_without_rows_are_empty_tables(spark, scratch):
    tags = spark.createDataFrame([], "seq long, key string, value string")
    write_typed(typed_tags(tags), scratch, TAG_OUTPUTS)
    assert spark.read.parquet(f"{scratch}/notes").count() == 0
    assert {r["rows"] for r in spark.read.parquet(f"{scratch}/metrics").collect()} == {0}


def test_late_readings_of_marker_driven_hours(spark, scratch):
    hour, marker = 3_600_000, "m"
    # A far-off reading that is no marker moves nothing; the marker at seq 4 closes the first hour.
    log = [(1, "a", 1, 5), (2, "a", 2, 9 * hour), (3, "a", 3, 6), (4, marker, 4, hour + 600_000), (5, "a", 5, 7), (5, "a", 5, 7), (6, "a", None, 8)]
    spark.createDataFrame([(*r, None) for r in log], READINGS).write.parquet(f"{scratch}/readings.parquet")
    jobs.write_marker_driven_hours(spark, scratch, f"{scratch}/totals", f"{scratch}/late", marker=marker)
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/totals").collect()} == {("a", 0, 2, 4, 4), ("a", 9 * hour, 1, 2, None), (marker, hour, 1, 4, None)}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/late").collect()] == [(5, "a", 5, 7)]
