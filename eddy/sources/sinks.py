"""Writers: plain tables and labelled outputs (one folder per label).

Both refuse to write over an existing path unless the caller asks for
another save mode, so a job never deletes data it did not create.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def write_labelled(df: DataFrame, path: str, label: str, mode: str = "errorifexists") -> None:
    """One sub-folder per value of ``label`` (``label=x2/`` ...), written in one pass."""
    df.write.mode(mode).partitionBy(label).parquet(path)


def write_typed(df: DataFrame, path: str, columns: dict[str, list[str]], label: str = "output") -> None:
    """One table per output of ``eddy.operators.rows.route_typed``, and a table ``metrics`` of their row counts.

    ``columns`` names each output's own columns; those that belong to none stand in every
    table. The input is parsed once, into ``routed`` with one folder per output; each table
    is then made from its own folder alone.
    """
    write_labelled(df, f"{path}/routed", label)
    routed = df.sparkSession.read.schema(df.schema).parquet(f"{path}/routed")
    typed = {c for own in columns.values() for c in own}
    shared = [c for c in df.columns if c not in typed and c != label]
    for name, own in columns.items():
        write_table(routed.where(F.col(label) == name).select(*shared, *own), f"{path}/{name}")
    names = df.sparkSession.createDataFrame([(name,) for name in columns], f"{label} string")
    counted = names.join(routed.groupBy(label).count(), label, "left")
    write_table(counted.select(label, F.coalesce("count", F.lit(0)).alias("rows")), f"{path}/metrics")
