"""Plain text files as an ordered feed: every line gets an offset that a restart does not change.

Files hold no offsets of their own, but order-sensitive jobs need one. A line's offset
is the number of lines before it: those of earlier micro-batches, of files earlier by
name in its own, and those above it in its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eddy.sources.tables import TEXT_LINES
from eddy.streaming.state import BatchTable, run_to_end

NEXT_OFFSET = T.StructType([T.StructField("next_seq", T.LongType())])


def stream_text_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every line of every new file in ``folder``: value, file, and the byte at which its part of the file begins.

    Lines end at line feeds only; carriage returns and spaces are kept. Spark reads a
    large file in several parts, in parallel.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part")]
    return reader.text(folder).select("value", *place)


def land_text_files(lines: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Append the lines of :func:`stream_text_files` to a table of ``seq`` (offset, from 0) and ``value``.

    Only line counts, one per part of a file, are put in order; the lines themselves are
    neither sorted nor gathered. A micro-batch that runs again starts from the same offset
    and supersedes its first attempt. Read the table with :func:`landed_lines`.
    """
    table, offsets = BatchTable(out, TEXT_LINES), BatchTable(f"{checkpoint}/offsets", NEXT_OFFSET)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = offsets.last_batch(spark, before=batch_id).first()
        start = before.next_seq if before else 0
        numbered = batch.withColumn("row", F.monotonically_increasing_id())  # without gaps inside a part
        earlier = Window.orderBy("file", "part").rowsBetween(Window.unboundedPreceding, -1)
        parts = numbered.groupBy("file", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
        parts = parts.withColumn("begin", F.coalesce(F.sum("n").over(earlier), F.lit(0)) + start).persist()
        end = parts.agg(F.max(F.col("begin") + F.col("n"))).first()[0]
        seq = F.col("begin") + F.col("row") - F.col("first")
        table.write(numbered.join(parts, ["file", "part"]).select(seq.alias("seq"), "value"), batch_id)
        offsets.write(spark.createDataFrame([(start if end is None else end,)], NEXT_OFFSET), batch_id)
        parts.unpersist()

    return run_to_end(lines.writeStream.foreachBatch(handle), checkpoint, every)


def landed_lines(spark: SparkSession, out: str) -> DataFrame:
    """The lines landed so far, in the columns of the ``text_lines`` table."""
    return BatchTable(out, TEXT_LINES).rows(spark)
