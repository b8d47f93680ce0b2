"""Intermediate tables in the shared checkpoint folder, so that later steps start from files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from eddy.session import checkpoint_root


#: Frees a write's shuffle files as soon as its result is written; otherwise they stay until garbage is collected.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` once under ``spark.checkpoint.dir``; returns a frame that reads the files, and their folder.

    The files survive a lost executor and cut the lineage. They are removed when the
    session's file system closes, or by :func:`removed`.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/eddy-staged/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    target, files = _folder(df, path)
    files.deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path), path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`stored`, for a table that is needed until the session ends."""
    return stored(df, name)[0]


def removed(df: DataFrame, path: str) -> None:
    """Remove the folder that :func:`stored` made for ``df``, once nothing will read it any more."""
    target, files = _folder(df, path)
    files.delete(target, True)


def _folder(df: DataFrame, path: str):
    target = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
