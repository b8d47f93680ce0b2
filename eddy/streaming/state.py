"""Tables written once per micro-batch, for idempotent stream outputs and carried state.

Each attempt at a micro-batch writes a new folder ``root/b<batch>-<attempt>``;
nothing is ever overwritten or deleted. Readers take, per batch, the newest
attempt that committed (has ``_SUCCESS``), so a batch that Spark runs again
after a failure or a restart supersedes its earlier attempt and no row is
counted twice. Readers of the state a batch starts from take only earlier
batches, so a half-written later attempt is never read back.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eddy.session import RECOMMENDED_CONF

BATCH = "_batch"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _attempts(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str, str]]:
    """Batch id, attempt and folder of every attempt under ``root``, newest first (one folder listing)."""
    jpath, fs = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        head, _, attempt = status.getPath().getName().partition("-")
        if head.startswith(prefix) and head[len(prefix):].isdigit() and attempt:
            found.append((int(head[len(prefix):]), attempt, status.getPath().toString()))
    return sorted(found, reverse=True)


def _committed(
    spark: SparkSession, root: str, prefix: str, before: int | None = None, after: int | None = None, newest: bool = False
) -> dict[int, str]:
    """Newest committed attempt folder per batch between ``after`` and ``before``, or of the ``newest`` such batch alone.

    Only the attempts that are asked for are looked up in the file system.
    """
    best: dict[int, str] = {}
    for batch, _, path in _attempts(spark, root, prefix):
        if batch in best or (before is not None and batch >= before) or (after is not None and batch <= after):
            continue
        done, fs = _fs(spark, f"{path}/_SUCCESS")
        if fs.exists(done):
            best[batch] = path
            if newest:
                break
    return best


def _attempt() -> str:
    return f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


class BatchTable:
    """A table made of one folder per micro-batch attempt."""

    def __init__(self, root: str, schema: T.StructType):
        self.root = root.rstrip("/")
        self.schema = schema
        self.stored = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])

    @property
    def snapshots(self) -> str:
        return f"{self.root}.snapshots"

    def write(self, df: DataFrame, batch_id: int) -> None:
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        out.withColumn(BATCH, F.lit(batch_id).cast("long")).write.parquet(
            f"{self.root}/b{batch_id:010d}-{_attempt()}"
        )

    def _read_paths(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            return spark.createDataFrame([], self.stored)
        return spark.read.schema(self.stored).parquet(*paths)

    def read(self, spark: SparkSession, before: int | None = None, after: int | None = None) -> DataFrame:
        batches = _committed(spark, self.root, "b", before, after)
        return self._read_paths(spark, [p for _, p in sorted(batches.items())])

    def rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        return self.read(spark, before).drop(BATCH)

    def _newest_snapshot(self, spark: SparkSession, before: int | None) -> tuple[int, str] | None:
        return next(iter(_committed(spark, self.snapshots, "s", before, newest=True).items()), None)

    def latest(self, spark: SparkSession, keys: list[str], before: int | None = None) -> DataFrame:
        """The most recent row per key: the current content of an upserted table.

        Starts from the newest compacted snapshot and adds the batches written
        after it.
        """
        snap = self._newest_snapshot(spark, before)
        if snap is None:
            df = self.read(spark, before)
        else:
            df = self._read_paths(spark, [snap[1]]).unionByName(self.read(spark, before, after=snap[0]))
        w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
        return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", BATCH)

    def compact(self, spark: SparkSession, keys: list[str], batch_id: int, every: int = 4) -> None:
        """Every ``every`` batches, write the current content as one snapshot.

        Readers then skip the batch folders up to it, so reading the table
        does not grow with the number of micro-batches. A snapshot depends only
        on batches up to its own, so a retried batch writes an equal one.
        """
        if (batch_id + 1) % every:
            return
        current = self.latest(spark, keys, before=batch_id + 1)
        current.withColumn(BATCH, F.lit(batch_id).cast("long")).write.parquet(
            f"{self.snapshots}/s{batch_id:010d}-{_attempt()}"
        )

    def last_batch(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Rows of the newest batch: the snapshot a batch left behind."""
        newest = _committed(spark, self.root, "b", before, newest=True)
        return self._read_paths(spark, list(newest.values())).drop(BATCH)


@contextmanager
def user_state_store(spark: SparkSession) -> Iterator[None]:
    """Start streams with users' own state in here: only RocksDB can hold it, which is not Spark's default store.

    A stream keeps the store it was first started with, and other streams of the session keep theirs.
    """
    before = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, RECOMMENDED_CONF[STATE_STORE_CONF])
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_CONF)
        else:
            spark.conf.set(STATE_STORE_CONF, before)


def run_to_end(writer, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Start a stream writer that processes what is available, and wait for it.

    With ``every`` (e.g. ``"10 seconds"``) the query keeps running instead, starts a
    micro-batch on that wall-clock interval, and is returned at once.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return None
