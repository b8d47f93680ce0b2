"""Named batch jobs: each reads its input tables from a folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet file per table (``readings.parquet``, ``tallies.parquet`` and so on).
Jobs that land results in storage have a ``write_*`` companion taking output
paths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.accumulators import smoothed
from eddy.operators import accumulators
from eddy.operators import count_windows as cw
from eddy.operators import event_time as et
from eddy.operators import ingest, keyed, pairing, rollup, rows, sessions, text
from eddy.plans.lineage import cut
from eddy.session import checkpoint_root
from eddy.sources.sinks import write_labelled, write_table, write_typed
from eddy.sources.tables import read_table

WINDOW_SIZE = 3
FOLD_SEED = "hello "

# Event-time parameters of the millisecond examples and of the hourly jobs.
SHORT_DELAY_MS = 3
TUMBLE_MS = 5
SLIDE_SIZE_MS, SLIDE_STEP_MS = 4, 2
SESSION_GAP_MS = 5
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
HOUR_DELAY_MS = 600_000
QUARTER_HOUR_MS = 900_000
MARKER_KEY = "gw-0000"
ACTIVITY_GAP_MS = 1_800_000


def _keyed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return keyed.valid_keyed(read_table(spark, tables_dir, name))


# Integer feed


def doubled_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map job: every value of the integer feed times 2, exact as BIGINT."""
    return rows.doubled_numbers(read_table(spark, tables_dir, "number_feed"))


def even_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter job: rows whose value is even (zero and negatives included)."""
    return rows.even_numbers(read_table(spark, tables_dir, "number_feed"))


def evens_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat-map job: every even value twice, odd values and nulls never."""
    return rows.evens_twice(read_table(spark, tables_dir, "number_feed"))


def divisibility_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side-output job: one row per (value, output) for outputs by2, by3 and by4."""
    return rows.divisibility_routing(read_table(spark, tables_dir, "number_feed"))


def fan_out_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branching job: evens filtered once, then x2 and x100 branches."""
    return rows.fan_out_branches(read_table(spark, tables_dir, "number_feed"))


def write_number_jobs(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Land the integer-feed jobs: doubled, evens, routed outputs and branches."""
    write_table(doubled_numbers(spark, tables_dir), f"{out_dir}/doubled")
    write_table(even_numbers(spark, tables_dir), f"{out_dir}/evens")
    write_labelled(divisibility_routing(spark, tables_dir), f"{out_dir}/divisible", "tag")
    write_labelled(fan_out_branches(spark, tables_dir), f"{out_dir}/branches", "label")


# Keyed rolling aggregates over tallies


def rolling_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum job: per key, the running 64-bit sum after every tallies row."""
    return keyed.rolling_sum(_keyed(spark, tables_dir, "tallies")).select("seq", "key", "value", "running_sum")


def rolling_reduce_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduce job: per key, running reduction by addition (first row passes through)."""
    return keyed.rolling_reduce(_keyed(spark, tables_dir, "tallies"), "sum").select("seq", "key", "reduced")


def stateful_running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-key total; an additive state update is a running sum."""
    return keyed.rolling_sum(_keyed(spark, tables_dir, "tallies"), out="total").select("seq", "key", "total")


def rolling_max_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Max-by job: per key, after every row, the row with the largest value so far (earliest on ties)."""
    out = keyed.rolling_max_by(_keyed(spark, tables_dir, "tallies"), "value", ["seq", "value"])
    return out.select("seq", "key", "max_seq", "max_value")


# Keystrokes


def rolling_fold_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold job: per editing session, the seeded text after every keystroke."""
    out = keyed.rolling_fold_text(read_table(spark, tables_dir, "keystrokes"), FOLD_SEED)
    return out.select("seq", "key", "text")


def final_text_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete typed text and keystroke count of every editing session."""
    return keyed.final_text(read_table(spark, tables_dir, "keystrokes"))


# Count windows


def count_window_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of a complete count window of three rows per key, with its window number."""
    out = cw.assign_count_windows(_keyed(spark, tables_dir, "tallies"), WINDOW_SIZE)
    return out.select("seq", "key", "value", "window_no")


def count_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of each complete count window of three tallies rows per key."""
    return cw.count_window_groups(_keyed(spark, tables_dir, "tallies"), WINDOW_SIZE, [cw.window_sum()])


def count_window_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ordered product of each complete count window (fails rather than overflow)."""
    w = cw.count_window_groups(_keyed(spark, tables_dir, "tallies"), WINDOW_SIZE, [cw.members()])
    return cw.with_product(w).select("key", "window_no", "product")


def count_window_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each complete count window of three tallies rows per key."""
    return cw.count_window_groups(_keyed(spark, tables_dir, "tallies"), WINDOW_SIZE, [cw.window_mean()])


def count_window_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members in order of each complete count window, with the time it was processed."""
    w = cw.count_window_groups(_keyed(spark, tables_dir, "tallies"), WINDOW_SIZE, [cw.members()])
    return w.select(
        "key",
        "window_no",
        F.transform("_members_sorted", lambda m: m["_o"]).alias("seqs"),
        F.transform("_members_sorted", lambda m: m["value"]).alias("values"),
        F.current_timestamp().alias("processed_at"),
    )


def count_window_min_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member with the smallest value of each complete count window (latest on ties)."""
    w = cw.count_window_groups(_keyed(spark, tables_dir, "tallies"), WINDOW_SIZE, [cw.min_record()])
    return w.select("key", "window_no", F.col("_min")["o"].alias("min_seq"), F.col("_min")["v"].alias("min_value"))


def count_window_concat_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each complete keystroke window, the decimal values of all fired windows of the key joined."""
    w = cw.count_window_groups(read_table(spark, tables_dir, "keystrokes"), WINDOW_SIZE, [cw.members()])
    w = w.withColumn("_piece", cw.values_piece())
    return cw.concat_state(w, "key").select("key", "window_no", "state")


def count_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five count-window outputs of the keystrokes job in one frame.

    The keystrokes are read once: numbering and state scans pass over a copy in the checkpoint folder.
    """
    return cw.count_window_report(cut(read_table(spark, tables_dir, "keystrokes")), WINDOW_SIZE)


REPORT_OUTPUTS = {
    "sum": ["sum"],
    "product": ["product"],
    "mean": ["mean"],
    "contents": ["values"],
    "state": ["state"],
    "minimum": ["min_seq", "min_value"],
}


def write_count_window_report(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Read the keystrokes once; write each window output to its own labelled folder.

    The combined per-window frame is checkpointed to the shared checkpoint
    folder, so each output reads that instead of recomputing from the source.
    """
    report = cut(count_window_report(spark, tables_dir))
    for label, cols in REPORT_OUTPUTS.items():
        write_table(report.select("key", "window_no", *cols), f"{out_dir}/{label}")


def count_window_mean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each complete window of three valid readings per key on the event log."""
    valid = ingest.valid_rows(read_table(spark, tables_dir, "readings"))
    w = cw.count_window_groups(
        valid, WINDOW_SIZE,
        [F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), cw.window_mean()],
        drop_repeated=True,
    )
    return w.select("key", "window_no", "first_seq", "last_seq", "mean")


# Rolling aggregates over readings


def rolling_sum_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sum per source key, one row per valid reading of the event log."""
    valid = ingest.valid_rows(read_table(spark, tables_dir, "readings"))
    return keyed.rolling_sum(valid, drop_repeated=True).select("seq", "key", "value", "running_sum")


def rolling_max_by_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source key, after every valid reading, the reading with the largest value so far."""
    valid = ingest.valid_rows(read_table(spark, tables_dir, "readings"))
    out = keyed.rolling_max_by(valid, "value", ["seq", "value", "ts_ms"], drop_repeated=True)
    return out.select("seq", "key", "max_seq", "max_value", "max_ts_ms")


# Ingest


def readings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean table of the event log: valid readings, one per seq, with event time."""
    return ingest.clean_readings(read_table(spark, tables_dir, "readings"))


def readings_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of the event log: invalid readings, one per seq, with the first null column."""
    return ingest.rejected_readings(read_table(spark, tables_dir, "readings"))


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seq delivered more than once, with its number of copies."""
    return ingest.repeated_deliveries(read_table(spark, tables_dir, "readings"))


def write_readings_ingest(spark: SparkSession, tables_dir: str, clean_path: str, quarantine_path: str) -> None:
    """Ingest job: repeats removed once, then the clean table and the quarantine."""
    split = cut(ingest.split_ingest(read_table(spark, tables_dir, "readings")))
    clean = split.where(F.col("reason").isNull())
    write_table(clean.select("seq", "key", "value", "ts_ms", "event_time", "arrival_ts"), clean_path)
    write_table(split.where(F.col("reason").isNotNull()).select("seq", "key", "value", "ts_ms", "reason"), quarantine_path)


def smoothed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every valid reading, its key's exponentially smoothed value: 0.9 of the one before and 0.1 of its own."""
    valid = ingest.valid_rows(read_table(spark, tables_dir, "readings")).select("seq", "key", "value")
    return accumulators.rolling(valid, smoothed(0.1), drop_repeated=True)


# Per-row watermark and event-time windows


def _watermarked(spark: SparkSession, tables_dir: str, delay_ms: int, reused: bool = False) -> DataFrame:
    """Valid readings with their per-row watermark.

    ``reused`` is for jobs that read the result in several branches (window
    contents and the firing lookup): the frame is then checkpointed to the
    shared checkpoint folder once, so each branch reads it back instead of
    re-running the watermark plan.
    """
    wm = et.watermarked_readings(read_table(spark, tables_dir, "readings"), delay_ms)
    return cut(wm) if reused else wm


def punctuated_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-row watermark before and after every valid reading (3 ms delay)."""
    return _watermarked(spark, tables_dir, SHORT_DELAY_MS).select("seq", "ts_ms", "wm_before", "wm_after")


def watermark_advances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The punctuated watermark as published: one row per reading that moves it."""
    wm = _watermarked(spark, tables_dir, SHORT_DELAY_MS)
    moved = F.col("wm_before").isNull() | (F.col("wm_after") > F.col("wm_before"))
    return wm.where(moved).select("seq", "ts_ms", F.col("wm_after").alias("watermark"))


def tumbling_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5 ms tumbling windows per key under the per-row watermark: contents and firing watermark."""
    wm = _watermarked(spark, tables_dir, SHORT_DELAY_MS, reused=True)
    t = et.tumbling(wm, TUMBLE_MS)
    return et.window_report(t.where(~F.col("late")), wm, SHORT_DELAY_MS)


def tumbling_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late output of the 5 ms tumbling job: readings whose window had closed."""
    t = et.tumbling(_watermarked(spark, tables_dir, SHORT_DELAY_MS), TUMBLE_MS)
    return et.late_output(t.where(F.col("late")))


def tumbling_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental 5 ms tumbling job: count, total and mean of on-time readings per window."""
    t = et.tumbling(_watermarked(spark, tables_dir, SHORT_DELAY_MS), TUMBLE_MS)
    return et.window_totals(t.where(~F.col("late")), mean=True)


def sliding_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """4 ms windows every 2 ms per key under the per-row watermark: contents and firing watermark."""
    wm = _watermarked(spark, tables_dir, SHORT_DELAY_MS, reused=True)
    return et.window_report(et.sliding(wm, SLIDE_SIZE_MS, SLIDE_STEP_MS), wm, SHORT_DELAY_MS)


def sliding_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late output of the sliding job: readings refused by both windows containing them."""
    wm = _watermarked(spark, tables_dir, SHORT_DELAY_MS)
    return et.late_output(et.sliding_late(wm, SLIDE_SIZE_MS, SLIDE_STEP_MS))


def hourly_on_time_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry job: hourly count and total per key, leaving out readings late under a 10-minute delay."""
    t = et.tumbling(_watermarked(spark, tables_dir, HOUR_DELAY_MS), HOUR_MS)
    return et.window_totals(t.where(~F.col("late"))).select("key", "window_start", "window_end", "readings", "total")


def write_hourly_on_time_totals(spark: SparkSession, tables_dir: str, totals_path: str, late_path: str) -> None:
    """Entry job: hourly totals to one table, late readings to another."""
    t = cut(et.tumbling(_watermarked(spark, tables_dir, HOUR_DELAY_MS), HOUR_MS))
    write_table(et.window_totals(t.where(~F.col("late"))), totals_path)
    write_table(et.late_output(t.where(F.col("late"))), late_path)


def write_hourly_revisions(spark: SparkSession, tables_dir: str, history_path: str, latest_path: str) -> None:
    """Every publication of the hourly totals to a history table, the latest figures per key and hour to another."""
    t = cut(et.tumbling(_watermarked(spark, tables_dir, HOUR_DELAY_MS), HOUR_MS))
    history = et.window_revisions(t)
    write_table(history, history_path)
    write_table(et.latest_revisions(spark.read.schema(history.schema).parquet(history_path)), latest_path)


def hourly_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly totals as published at closing and again, corrected, for every late reading, after landing both tables."""
    out = f"{checkpoint_root(spark)}/hourly-revisions-{uuid.uuid4().hex}"
    write_hourly_revisions(spark, tables_dir, f"{out}/history", f"{out}/latest")
    return spark.read.parquet(f"{out}/history")


def write_marker_driven_hours(spark: SparkSession, tables_dir: str, totals_path: str, late_path: str, marker: str = MARKER_KEY) -> None:
    """Hourly totals under a watermark that only readings of the key ``marker`` move, and the readings late for them."""
    moves = F.when(F.col("key") == marker, F.col("ts_ms"))
    wm = cut(et.watermarked_readings(read_table(spark, tables_dir, "readings"), HOUR_DELAY_MS, candidate=moves))
    t = et.tumbling(wm, HOUR_MS)
    totals = et.closed_totals(t, wm, HOUR_DELAY_MS)
    write_table(totals.select("key", "window_start", "readings", "total", "closed_by"), totals_path)
    write_table(et.late_output(t.where(F.col("late"))), late_path)


def marker_driven_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly totals per key, each hour closed by a marker reading, after landing them and the late readings."""
    out = f"{checkpoint_root(spark)}/marker-driven-hours-{uuid.uuid4().hex}"
    write_marker_driven_hours(spark, tables_dir, f"{out}/totals", f"{out}/late")
    return spark.read.parquet(f"{out}/totals")


def hourly_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every closed hour of a key with the key's best hour before it, and whether it sets a record."""
    totals = cut(hourly_on_time_totals(spark, tables_dir).select("key", "window_start", "total"))
    return et.with_best_before(totals).select("key", "window_start", "total", "best_start", "best_total", "is_record")


def hourly_late_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and hour, the readings too late for the hourly totals."""
    t = et.tumbling(_watermarked(spark, tables_dir, HOUR_DELAY_MS), HOUR_MS)
    return t.where(F.col("late")).groupBy("key", "window_start").agg(
        F.count(F.lit(1)).alias("late_readings"), F.sum(F.col("value").cast("long")).alias("late_total")
    )


def late_share_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, valid readings and the share of them that is late for hourly windows."""
    t = et.tumbling(_watermarked(spark, tables_dir, HOUR_DELAY_MS), HOUR_MS)
    return t.groupBy("key").agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("late"), 1)).alias("late_readings")
    ).withColumn("late_fraction", F.col("late_readings") / F.col("readings"))


def hourly_max_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and hour, the on-time reading with the largest value (earliest on ties)."""
    t = et.tumbling(_watermarked(spark, tables_dir, HOUR_DELAY_MS), HOUR_MS)
    return et.window_max_record(t.where(~F.col("late")))


def sliding_hour_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-hour windows every 15 minutes per key: count, total, min and max of accepted readings."""
    s = et.sliding(_watermarked(spark, tables_dir, HOUR_DELAY_MS), HOUR_MS, QUARTER_HOUR_MS)
    return s.groupBy("key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("value").cast("long")).alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def disorder_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, how far readings trail the largest earlier event time: quantiles and maximum, to choose a delay."""
    return et.disorder_profile(_watermarked(spark, tables_dir, 0))


def arrival_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processing-time windows: per key and minute of arrival, count and total of valid readings."""
    clean = ingest.distinct_deliveries(ingest.valid_rows(read_table(spark, tables_dir, "readings")))
    return et.arrival_windows(clean)


# Sessions


def session_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5 ms-gap sessions per key under the per-row watermark: contents and firing watermark."""
    wm = _watermarked(spark, tables_dir, SHORT_DELAY_MS, reused=True)
    return sessions.session_report(sessions.replay_sessions(wm, SESSION_GAP_MS), wm, SHORT_DELAY_MS)


def session_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late output of the session job: readings whose session had already closed."""
    wm = cut(_watermarked(spark, tables_dir, SHORT_DELAY_MS).select(*sessions.REPLAYED))
    return sessions.session_late_rows(sessions.replay_sessions(wm, SESSION_GAP_MS, contents=False))


def write_event_time_reports(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Tumbling, sliding and session jobs over one watermarked read, with a comparison per key.

    Each job lands its windows in ``out/<assigner>/windows`` and its late readings in
    ``out/<assigner>/late``. The result, read from those tables, has one row per key and
    assigner: windows, accepted readings (one in two windows counts once) and late ones.
    """
    wm = _watermarked(spark, tables_dir, SHORT_DELAY_MS, reused=True)
    tumbled = et.tumbling(wm, TUMBLE_MS)
    replayed = cut(sessions.replay_sessions(wm, SESSION_GAP_MS))
    outputs = {
        "tumbling": (et.window_report(tumbled.where(~F.col("late")), wm, SHORT_DELAY_MS), et.late_output(tumbled.where(F.col("late")))),
        "sliding": (
            et.window_report(et.sliding(wm, SLIDE_SIZE_MS, SLIDE_STEP_MS), wm, SHORT_DELAY_MS),
            et.late_output(et.sliding_late(wm, SLIDE_SIZE_MS, SLIDE_STEP_MS)),
        ),
        "session": (sessions.session_report(replayed, wm, SHORT_DELAY_MS), sessions.session_late_rows(replayed)),
    }
    counts = wm.select("key", F.explode(F.array(*map(F.lit, outputs))).alias("assigner"), F.lit("readings").alias("what"))
    for assigner, tables in outputs.items():
        for what, table in zip(("windows", "late"), tables):
            path = f"{out}/{assigner}/{what}"
            write_table(table, path)
            landed = spark.read.schema(table.schema).parquet(path)
            counts = counts.union(landed.select("key", F.lit(assigner), F.lit(what)))
    count = lambda what: F.count(F.when(F.col("what") == what, 1))
    return counts.groupBy("key", "assigner").agg(
        count("windows").alias("windows"), (count("readings") - count("late")).alias("accepted"), count("late").alias("late")
    )


def event_time_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the tumbling, sliding and session jobs accept per key, after landing all their outputs in a new folder."""
    return write_event_time_reports(spark, tables_dir, f"{checkpoint_root(spark)}/event-time-reports-{uuid.uuid4().hex}")


def activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-minute-gap activity sessions per key under a 10-minute delay, with count and total."""
    wm = cut(_watermarked(spark, tables_dir, HOUR_DELAY_MS).select(*sessions.REPLAYED))
    return sessions.session_totals(sessions.replay_sessions(wm, ACTIVITY_GAP_MS, contents=False))


def session_counts_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, number of activity sessions, readings in them and the longest one."""
    return sessions.sessions_per_key(activity_sessions(spark, tables_dir))


def dynamic_gap_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions where a reading of value v keeps its key's session open for v seconds.

    The gap is clamped to 1 second .. 1 hour, so a burst of large readings
    holds a session open longer than a trickle of small ones.
    """
    valid = ingest.distinct_deliveries(ingest.valid_rows(read_table(spark, tables_dir, "readings")))
    gap = F.least(F.greatest(F.col("value").cast("long"), F.lit(1)), F.lit(3600)) * 1000
    return sessions.dynamic_gap_sessions(valid, gap)


# Pairing


def pair_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairing job: tallies and tags rows of a key matched one to one, a waiting row replaced by a newer one."""
    return pairing.pair_join(read_table(spark, tables_dir, "tallies"), read_table(spark, tables_dir, "tags"))


def unpaired_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the row still waiting for a partner after both inputs are consumed."""
    return pairing.unpaired_pending(read_table(spark, tables_dir, "tallies"), read_table(spark, tables_dir, "tags"))


def pairing_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of both pairing inputs with its outcome: paired, replaced, waiting or no_key."""
    return pairing.pairing_ledger(read_table(spark, tables_dir, "tallies"), read_table(spark, tables_dir, "tags"))


def latest_tally_for_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tags row with the latest tallies row of its key at or before it."""
    return pairing.latest_before(read_table(spark, tables_dir, "tags"), read_table(spark, tables_dir, "tallies"))


# Text feed


def running_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word occurrence in the text feed, how often the word has occurred so far."""
    return text.running_word_counts(read_table(spark, tables_dir, "text_lines"))


def word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct word of the text feed."""
    return text.word_totals(read_table(spark, tables_dir, "text_lines"))


# Roll-ups


def write_activity_rollup(spark: SparkSession, tables_dir: str, summaries_path: str) -> DataFrame:
    """Land mergeable hourly summaries of the log; return hourly and daily figures, both made from that table alone."""
    clean = ingest.distinct_deliveries(ingest.valid_rows(read_table(spark, tables_dir, "readings")))
    write_table(rollup.summaries(clean, HOUR_MS), summaries_path)
    hours = spark.read.parquet(summaries_path)
    return rollup.figures(hours, "hour").unionByName(rollup.figures(rollup.merged(hours, DAY_MS), "day"))


def activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, total, mean, active keys and quantiles of every hour and day of the log."""
    return write_activity_rollup(spark, tables_dir, f"{checkpoint_root(spark)}/activity-hours-{uuid.uuid4().hex}")


# Raw tags


def typed_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag parsed into the output it belongs to, after landing each output and their row counts in tables of their own."""
    out = f"{checkpoint_root(spark)}/typed-tags-{uuid.uuid4().hex}"
    parsed = rows.typed_tags(read_table(spark, tables_dir, "tags"))
    write_typed(parsed, out, rows.TAG_OUTPUTS)
    return spark.read.schema(parsed.schema).parquet(f"{out}/routed").select(parsed.columns)
