"""Lineage cuts for frames that several branches of one job read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def has_checkpoint_dir(df: DataFrame) -> bool:
    return df.sparkSession.sparkContext._jsc.sc().getCheckpointDir().isDefined()


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new Parquet folder under the shared checkpoint folder and read it back.

    Later branches then start from the files, of which each reads only the columns it
    needs, instead of re-running the plan. Without a checkpoint folder the frame is
    returned unchanged: the result is the same, only the plan is longer.
    """
    if not has_checkpoint_dir(df):
        return df
    root = df.sparkSession.sparkContext._jsc.sc().getCheckpointDir().get()
    path = f"{root}/cut-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
