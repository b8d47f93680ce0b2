"""Session settings the operators rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job in this package expects: UTC so that event time in
# milliseconds maps to timestamps without an offset, AQE so that shuffle
# sizes and broadcast decisions are re-planned from measured sizes, and
# skew-join splitting for the hot keys of the event log.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "eddy", **conf: str) -> SparkSession:
    """Create or fetch a session with the settings above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, state tables and lineage cuts live under it, so that a
    lost executor or a restarted driver finds them again. Only a session that runs on
    one machine gets a temporary folder if none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="eddy-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
