"""Streaming jobs. Each takes a streaming DataFrame and output / checkpoint folders.

Stateless jobs use Spark's file sink, which commits each micro-batch exactly
once. Jobs with ordered per-key state run the batch operators inside
``foreachBatch`` and carry their state between micro-batches in
``BatchTable`` folders under the checkpoint folder; a batch reads the state
left by earlier batches and writes its output and new state under its own
batch id, so a retried or restarted batch supersedes its earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eddy.functions import steps
from eddy.functions.scalars import words
from eddy.operators import event_time as et
from eddy.operators import ingest, keyed, pairing, rows, sessions
from eddy.plans.firing import attach_fired_watermark
from eddy.plans.watermark import MAX_AFTER, MAX_BEFORE, per_row_watermark
from eddy.streaming.stateful import co_flat_map_stream, stateful_map_stream
from eddy.streaming.state import BATCH, BatchTable, run_to_end, user_state_store

L, S, I = T.LongType(), T.StringType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Stateless: file sink


def text_feed_ingest(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Land every line unchanged, one row per line, exactly once."""
    w = lines.select("seq", F.col("value").alias("line")).writeStream.format("parquet").option("path", out)
    run_to_end(w, checkpoint)


def fan_out_stream(feed: DataFrame, out: str, checkpoint: str) -> None:
    """Even values, filtered once per row, to the x2 and x100 folders in one pass."""
    w = rows.fan_out_branches(feed).writeStream.format("parquet").partitionBy("label").option("path", out)
    run_to_end(w, checkpoint)


def divisibility_routing_stream(feed: DataFrame, out: str, checkpoint: str) -> None:
    """Each value to the by2 / by3 / by4 folders whose divisor divides it."""
    w = rows.divisibility_routing(feed).writeStream.format("parquet").partitionBy("tag").option("path", out)
    run_to_end(w, checkpoint)


def read_labelled(spark: SparkSession, out: str, cols: list[str]) -> DataFrame:
    return spark.read.parquet(out).select(*cols)


# Ingest with cross-batch deduplication


CLEAN = _schema(("seq", L), ("key", S), ("value", I), ("ts_ms", L), ("event_time", T.TimestampType()), ("arrival_ts", T.TimestampType()))
QUARANTINE = _schema(("seq", L), ("key", S), ("value", I), ("ts_ms", L), ("reason", S))


def readings_ingest_stream(readings: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Every reading once, by ``seq``: valid ones to the clean table, the others to quarantine.

    A batch leaves out what earlier batches have put in either table, so a copy may
    arrive at any distance and no state grows with the stream. Of the tables only the
    column ``seq`` is read, between the smallest and the largest in the batch. ``every``
    keeps the query running (see :func:`eddy.streaming.state.run_to_end`).
    """
    clean, quarantine = BatchTable(f"{out}/clean", CLEAN), BatchTable(f"{out}/quarantine", QUARANTINE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        distinct = batch.dropDuplicates(["seq"]).persist()
        low, high = distinct.agg(F.min("seq"), F.max("seq")).first()
        known = [t.read(spark, before=batch_id).where(F.col("seq").between(low, high)).select("seq") for t in (clean, quarantine)]
        new = distinct.join(known[0].union(known[1]), "seq", "left_anti").select(batch.columns)
        split = ingest.with_event_time(new).withColumn("reason", ingest.reject_reason()).persist()
        clean.write(split.where(F.col("reason").isNull()), batch_id)
        quarantine.write(split.where(F.col("reason").isNotNull()), batch_id)
        split.unpersist()
        distinct.unpersist()

    return run_to_end(readings.writeStream.foreachBatch(handle), checkpoint, every)


# Upserted aggregates: native streaming state, changed rows merged by key


KEY_TOTALS = _schema(("key", S), ("total", L), ("row_count", L))
WORD_TOTALS = _schema(("word", S), ("occurrences", L))


def _upserter(table: BatchTable, key: str):
    def handle(changed: DataFrame, batch_id: int) -> None:
        table.write(changed, batch_id)
        table.compact(changed.sparkSession, [key], batch_id)

    return handle


def key_totals_upsert(tallies: DataFrame, out: str, checkpoint: str) -> None:
    """Per-key total and row count in Spark's state store; changed keys merged into the table."""
    table = BatchTable(out, KEY_TOTALS)
    agg = keyed.valid_keyed(tallies).groupBy("key").agg(
        F.sum(F.col("value").cast("long")).alias("total"), F.count(F.lit(1)).alias("row_count")
    )
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(_upserter(table, "key")), checkpoint)


def word_count_stream(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Word totals in Spark's state store; changed words merged into the table."""
    table = BatchTable(out, WORD_TOTALS)
    agg = lines.select(F.explode(words(F.col("value"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(_upserter(table, "word")), checkpoint)


def read_upserted(spark: SparkSession, out: str, schema: T.StructType, key: str) -> DataFrame:
    return BatchTable(out, schema).latest(spark, [key])


# Ordered per-key state in BatchTables


SESSION_TEXT = _schema(("key", S), ("text", S), ("keystrokes", L))


def session_text_stream(keystrokes: DataFrame, out: str, checkpoint: str) -> None:
    """Each session's text so far: the stored text plus this batch's characters in order."""
    table = BatchTable(out, SESSION_TEXT)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        piece = keyed.final_text(batch).withColumnRenamed("text", "_piece").withColumnRenamed("keystrokes", "_n")
        old = table.latest(spark, ["key"], before=batch_id)
        merged = piece.join(old, "key", "left").select(
            "key",
            F.concat(F.coalesce("text", F.lit("")), "_piece").alias("text"),
            (F.coalesce("keystrokes", F.lit(0)) + F.col("_n")).alias("keystrokes"),
        )
        table.write(merged, batch_id)
        table.compact(spark, ["key"], batch_id)

    run_to_end(keystrokes.writeStream.foreachBatch(handle), checkpoint)


RUNNING = _schema(("seq", L), ("key", S), ("running_sum", L))


def rolling_sum_stream(tallies: DataFrame, out: str, checkpoint: str) -> None:
    """One output row per arriving row, with its key's total so far."""
    sums = stateful_map_stream(keyed.valid_keyed(tallies), steps.running_sum, RUNNING, steps.RUNNING_SUM_STATE)
    with user_state_store(tallies.sparkSession):
        run_to_end(sums.writeStream.format("parquet").option("path", out), checkpoint)


WINDOW_SUMS = _schema(("key", S), ("window_no", L), ("sum", L))


def count_window_stream(tallies: DataFrame, out: str, checkpoint: str, size: int = 3) -> None:
    """Window sums, emitted when a key's window completes."""
    sums = stateful_map_stream(keyed.valid_keyed(tallies), steps.count_window_sum(size), WINDOW_SUMS, steps.COUNT_WINDOW_STATE)
    with user_state_store(tallies.sparkSession):
        run_to_end(sums.writeStream.format("parquet").option("path", out), checkpoint)


ALERTS = _schema(("seq", L), ("key", S), ("value", I), ("earlier", L), ("mean", T.DoubleType()), ("deviation", T.DoubleType()))


def outlier_alerts_stream(readings: DataFrame, out: str, checkpoint: str) -> None:
    """Readings more than three standard deviations from what their key delivered before."""
    valid = ingest.valid_rows(readings).select("seq", "key", "value")
    alerts = stateful_map_stream(valid, steps.outlier(), ALERTS, steps.OUTLIER_STATE)
    with user_state_store(readings.sparkSession):
        run_to_end(alerts.writeStream.format("parquet").option("path", out), checkpoint)


SETTLEMENTS = _schema(("seq", L), ("key", S), ("tag_value", S), ("amounts", L), ("total", L))


def tag_settlements_stream(tallies: DataFrame, tags: DataFrame, out: str, checkpoint: str) -> None:
    """Every tag settles all amounts of its key that arrived since the key's last tag.

    When both inputs have ended, a row with a null key and a high ``seq`` in each releases
    the last tags (see :func:`eddy.streaming.stateful.co_flat_map_stream`).
    """
    settled = co_flat_map_stream(tallies, tags, steps.await_settlement, steps.settle, SETTLEMENTS, steps.SETTLEMENT_STATE)
    with user_state_store(tallies.sparkSession):
        run_to_end(settled.writeStream.format("parquet").option("path", out), checkpoint)


PAIRS = _schema(("key", S), ("left_seq", L), ("right_seq", L), ("joined", S))
SLOT = _schema(("key", S), ("seq", L), ("_side", I), ("left_value", I), ("right_value", S))


HELD = _schema(("key", S), ("seq", L), ("_side", I), ("left_value", I), ("right_value", S))
SEEN = _schema(("left_max", L), ("right_max", L))
LAST_SEQ = (1 << 63) - 1


def _pair_up(rows: DataFrame, cutoff: int | None, out: str, checkpoint: str, batch_id: int) -> None:
    """Pair the rows up to ``cutoff``, each key's waiting row first, and hold the others back."""
    spark = rows.sparkSession
    output, state = BatchTable(f"{out}/pairs", PAIRS), BatchTable(f"{checkpoint}/waiting", SLOT)
    rows = rows.withColumn("_ready", F.coalesce(F.col("seq") <= F.lit(cutoff).cast("long"), F.lit(False))).persist()
    BatchTable(f"{checkpoint}/held", HELD).write(rows.where(~F.col("_ready")), batch_id)
    ready = rows.where(F.col("_ready")).drop("_ready")
    slots = state.latest(spark, ["key"], before=batch_id).where(F.col("seq").isNotNull())
    slots = slots.join(ready.select("key").distinct(), "key", "left_semi")
    # The scan reads its input several times, and each key's waiting row is costly to find.
    both = ready.unionByName(slots).persist()
    scanned = pairing.pair_scan(both).persist()
    output.write(pairing.pairs_of(scanned).select("key", "left_seq", "right_seq", "joined"), batch_id)
    last = scanned.where(F.col("_rn") == F.col("_n")).select(
        "key",
        F.when(~F.col("_completes"), F.col("seq")).alias("seq"),
        "_side",
        F.when(~F.col("_completes"), F.col("left_value")).alias("left_value"),
        F.when(~F.col("_completes"), F.col("right_value")).alias("right_value"),
    )
    state.write(last, batch_id)
    state.compact(spark, ["key"], batch_id)
    scanned.unpersist()
    both.unpersist()
    rows.unpersist()


def pair_join_stream(tallies: DataFrame, tags: DataFrame, out: str, checkpoint: str) -> None:
    """Pairs as both inputs arrive; each key's waiting row is carried between batches.

    The waiting row alone summarises a key's past, so a batch replays it
    ahead of its own rows. Each input arrives in ascending seq, but a
    micro-batch may hold one input further ahead than the other. Rows above
    the lower of the two inputs' highest offsets seen so far are held back
    to a later batch, so rows are always paired in merged seq order. Once
    both inputs have ended, ``finish_pairs`` adds the pairs the held rows form.
    """
    held, seen = BatchTable(f"{checkpoint}/held", HELD), BatchTable(f"{checkpoint}/seen", SEEN)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = batch.select(
            F.when(F.col("_side") == 0, F.col("seq")).alias("left_max"), F.when(F.col("_side") == 1, F.col("seq")).alias("right_max")
        )
        so_far = now.unionByName(seen.last_batch(spark, before=batch_id)).agg(F.max("left_max"), F.max("right_max")).first()
        seen.write(spark.createDataFrame([tuple(so_far)], SEEN), batch_id)
        cutoff = None if None in tuple(so_far) else min(so_far)
        _pair_up(batch.unionByName(held.last_batch(spark, before=batch_id)), cutoff, out, checkpoint, batch_id)

    run_to_end(pairing.tagged_union(tallies, tags).writeStream.foreachBatch(handle), checkpoint)


def finish_pairs(spark: SparkSession, out: str, checkpoint: str) -> None:
    """Once both inputs have ended: append the pairs of the rows still held back and update the waiting rows.

    Call it on a stopped stream. It writes as the batch after the last one, so calling
    it again changes nothing, and if the stream is resumed after all, its next batch
    takes the place of this one.
    """
    last = BatchTable(f"{checkpoint}/seen", SEEN).read(spark).agg(F.max(BATCH)).first()[0]
    if last is not None:
        held = BatchTable(f"{checkpoint}/held", HELD).last_batch(spark, before=last + 1)
        _pair_up(held, LAST_SEQ, out, checkpoint, last + 1)


def read_rows(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return BatchTable(root, schema).rows(spark)


# Event-time windows across micro-batches


META = _schema(("max_ts", L), ("max_seq", L))
SEEN_SEQS = _schema(("seq", L))
CONTENTS = _schema(
    ("key", S), ("window_start", L), ("window_end", L), ("max_timestamp", L), ("fired_watermark", L),
    ("timestamps", T.ArrayType(L)), ("values", T.ArrayType(I)),
)
TOTALS = _schema(("key", S), ("window_start", L), ("window_end", L), ("readings", L), ("total", L))
LATE = _schema(("seq", L), ("key", S), ("value", I), ("ts_ms", L))
RANKING = _schema(("window_start", L), ("rank", I), ("key", S), ("readings", L))
OPEN_ROWS = _schema(("seq", L), ("key", S), ("value", I), ("ts_ms", L), ("window_start", L), ("window_end", L))
OPEN_TOTALS = _schema(("key", S), ("window_start", L), ("window_end", L), ("readings", L), ("total", L))
OPEN_SESSIONS = _schema(
    ("key", S), ("window_start", L), ("window_end", L),
    ("seqs", T.ArrayType(L)), ("timestamps", T.ArrayType(L)), ("values", T.ArrayType(I)),
)


def _carried_maxima(meta: BatchTable, spark: SparkSession, batch_id: int) -> tuple[int | None, int | None]:
    """The largest event time and offset of all earlier batches: each batch stores the running maxima."""
    rows = meta.last_batch(spark, before=batch_id).collect()
    return tuple(rows[0]) if rows else (None, None)


def _first_deliveries(valid: DataFrame, seen: BatchTable, lowest: int, last_seq: int, batch_id: int) -> DataFrame:
    """Leave out what earlier batches have taken. Only rows up to ``last_seq``, their largest offset, are looked up."""
    known = seen.rows(valid.sparkSession, before=batch_id).where(F.col("seq").between(lowest, last_seq))
    old = valid.where(F.col("seq") <= last_seq).join(known, "seq", "left_anti")
    return valid.where(F.col("seq") > last_seq).unionByName(old)


def _stamp(valid: DataFrame, delay_ms: int, carry, periodic: bool) -> DataFrame:
    """Each reading once, with the per-row watermark continuing from the carried maximum (or per batch when periodic)."""
    lag = F.lit(delay_ms + 1)
    c = F.lit(carry).cast("long")
    if periodic:
        return ingest.distinct_deliveries(valid).withColumns({
            MAX_BEFORE: c, MAX_AFTER: c, "wm_before": c - lag, "wm_after": c - lag,
        })
    wm = per_row_watermark(valid, delay_ms)
    before = F.greatest(F.col(MAX_BEFORE), c)
    after = F.greatest(F.col(MAX_AFTER), c)
    return wm.withColumns({MAX_BEFORE: before, MAX_AFTER: after, "wm_before": before - lag, "wm_after": after - lag})


def event_time_stream(
    readings: DataFrame,
    out: str,
    checkpoint: str,
    kind: str,
    delay_ms: int,
    size_ms: int,
    slide_ms: int | None = None,
    periodic: bool = False,
    every: str | None = None,
    top: int = 10,
) -> StreamingQuery | None:
    """Windows under a watermark that continues across micro-batches, with late output.

    ``kind`` is ``contents`` (window contents and firing watermark), ``totals``
    (count and total, carried as partial aggregates), ``ranking`` (the ``top`` keys
    with the most readings, carried likewise) or ``sessions`` (gap ``size_ms``). With ``periodic`` the watermark advances once per micro-batch
    instead of after every row. A window is emitted once, in the batch whose
    watermark reaches its ``end - 1``; open windows are carried as state. ``every``
    keeps the query running, with a micro-batch per wall-clock interval.

    Copies of a reading count once, however much later they come. The offsets taken so far
    are a table under ``checkpoint``, which is read only when a batch reaches back to them.
    """
    meta, seen = BatchTable(f"{checkpoint}/meta", META), BatchTable(f"{checkpoint}/seen", SEEN_SEQS)
    late_out = BatchTable(f"{out}/late", LATE)
    windows_out = BatchTable(f"{out}/windows", {"totals": TOTALS, "ranking": RANKING}.get(kind, CONTENTS))
    open_schema = {"contents": OPEN_ROWS, "totals": OPEN_TOTALS, "ranking": OPEN_TOTALS, "sessions": OPEN_SESSIONS}[kind]
    pending = BatchTable(f"{checkpoint}/open", open_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carry, last_seq = _carried_maxima(meta, spark, batch_id)
        batch.persist()
        span = [F.max("ts_ms"), F.min("seq"), F.max("seq")]
        valid, (max_ts, lowest, highest) = batch, batch.agg(*span).first()
        if None not in (lowest, last_seq) and lowest <= last_seq:
            valid = _first_deliveries(batch, seen, lowest, last_seq, batch_id)
            max_ts, lowest, highest = valid.agg(*span).first()
        if lowest is None:
            meta.write(spark.createDataFrame([(carry, last_seq)], META), batch_id)
            pending.write(pending.last_batch(spark, before=batch_id), batch_id)
            batch.unpersist()
            return
        wm = _stamp(valid, delay_ms, carry, periodic).persist()
        seen.write(wm, batch_id)
        new_max = max_ts if carry is None else max(carry, max_ts)
        end_wm = new_max - delay_ms - 1
        previous = pending.last_batch(spark, before=batch_id)

        if kind == "sessions":
            replayed = sessions.continue_sessions(wm, previous, size_ms, end_wm).persist()
            late_out.write(sessions.session_late_rows(replayed), batch_id)
            windows_out.write(_fire(sessions.session_report(replayed, wm, delay_ms), periodic, end_wm), batch_id)
            pending.write(replayed.where(F.col("open")), batch_id)
            replayed.unpersist()
        else:
            if slide_ms:
                assigned = et.sliding(wm, size_ms, slide_ms)
                late = et.sliding_late(wm, size_ms, slide_ms)
            else:
                t = et.tumbling(wm, size_ms)
                assigned, late = t.where(~F.col("late")), t.where(F.col("late"))
            late_out.write(et.late_output(late), batch_id)
            fires = F.col("window_end") - 1 <= F.lit(end_wm)
            if kind in ("totals", "ranking"):
                parts = et.window_totals(assigned).unionByName(previous)
                merged = parts.groupBy("key", "window_start", "window_end").agg(
                    F.sum("readings").alias("readings"), F.sum("total").alias("total")
                ).persist()
                closed = merged.where(fires)
                windows_out.write(et.busiest_keys(closed, top) if kind == "ranking" else closed, batch_id)
                pending.write(merged.where(~fires), batch_id)
                merged.unpersist()
            else:
                held = assigned.select(*OPEN_ROWS.fieldNames()).unionByName(previous)
                closing = held.where(fires)
                report = et.window_contents(closing, ["key"])
                if periodic:
                    report = report.withColumn("fired_watermark", F.lit(end_wm).cast("long"))
                else:
                    report = attach_fired_watermark(report, wm, delay_ms)
                windows_out.write(report, batch_id)
                pending.write(held.where(~fires), batch_id)
        last_seq = highest if last_seq is None else max(last_seq, highest)
        meta.write(spark.createDataFrame([(new_max, last_seq)], META), batch_id)
        wm.unpersist()
        batch.unpersist()

    valid_readings = ingest.valid_rows(readings).select("seq", "key", "value", "ts_ms")
    return run_to_end(valid_readings.writeStream.foreachBatch(handle), checkpoint, every)


def _fire(report: DataFrame, periodic: bool, end_wm: int) -> DataFrame:
    return report.withColumn("fired_watermark", F.lit(end_wm).cast("long")) if periodic else report


# Engine-native watermark and processing-time windows


NATIVE = _schema(("key", S), ("window_start", T.TimestampType()), ("window_end", T.TimestampType()), ("readings", L), ("total", L))


def native_watermark_windows_stream(
    readings: DataFrame, out: str, checkpoint: str, size: str = "1 hour", delay: str = "10 minutes"
) -> None:
    """Spark's own event-time windows: the watermark advances per micro-batch, late rows are dropped."""
    valid = ingest.with_event_time(ingest.valid_rows(readings))
    agg = (
        valid.withWatermark("event_time", delay)
        .groupBy("key", F.window("event_time", size))
        .agg(F.count(F.lit(1)).alias("readings"), F.sum(F.col("value").cast("long")).alias("total"))
        .select("key", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "readings", "total")
    )
    run_to_end(agg.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


PROCESSING_WINDOWS = _schema(
    ("key", S), ("window_start", T.TimestampType()), ("window_end", T.TimestampType()), ("readings", L), ("total", L)
)


def processing_time_windows_stream(
    readings: DataFrame, out: str, checkpoint: str, size: str = "10 seconds", keep: str = "1 minute"
) -> None:
    """Windows on the processing clock: rows are stamped when a micro-batch handles them.

    Each micro-batch upserts the windows it changed, so a window's row is
    current even before the clock has moved past it; windows older than
    ``keep`` leave Spark's state store.
    """
    table = BatchTable(out, PROCESSING_WINDOWS)
    valid = ingest.valid_rows(readings).withColumn("processed_at", F.current_timestamp())
    agg = (
        valid.withWatermark("processed_at", keep)
        .groupBy("key", F.window("processed_at", size))
        .agg(F.count(F.lit(1)).alias("readings"), F.sum(F.col("value").cast("long")).alias("total"))
        .select("key", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "readings", "total")
    )

    def handle(changed: DataFrame, batch_id: int) -> None:
        table.write(changed, batch_id)
        table.compact(changed.sparkSession, ["key", "window_start"], batch_id)

    run_to_end(agg.writeStream.outputMode("update").foreachBatch(handle), checkpoint)


WATERMARKS = _schema(("batch_id", L), ("rows", L), ("max_ts_ms", L), ("watermark", L))


def periodic_watermarks(
    readings: DataFrame, out: str, checkpoint: str, delay_ms: int = 3, every: str | None = None
) -> StreamingQuery | None:
    """The bounded-out-of-orderness watermark published once per micro-batch.

    ``every`` sets the wall-clock interval of a query that keeps running. ``rows`` counts
    valid rows as delivered, copies included.
    """
    table = BatchTable(out, WATERMARKS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = table.last_batch(spark, before=batch_id).collect()
        prev = last[0]["max_ts_ms"] if last else None
        s = ingest.valid_rows(batch).agg(F.count(F.lit(1)).alias("n"), F.max("ts_ms").alias("m")).collect()[0]
        m = s["m"] if prev is None else (prev if s["m"] is None else max(prev, s["m"]))
        wm = None if m is None else m - delay_ms - 1
        table.write(spark.createDataFrame([(batch_id, s["n"], m, wm)], WATERMARKS), batch_id)

    return run_to_end(readings.writeStream.foreachBatch(handle), checkpoint, every)


