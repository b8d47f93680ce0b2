from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["readings", "tallies", "tags", "number_feed", "keystrokes", "text_lines"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return Counter(norm(tuple(r)) for r in df.collect())


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, Counter(norm(tuple(r)) for r in rel.fetchall())


def small(spark, schema: str, rows):
    return spark.createDataFrame(rows, schema)


def timed(spark, ts, key="a"):
    """Rows of one key with value = seq, in the listed arrival order."""
    return spark.createDataFrame(
        [(i + 1, key, i + 1, t) for i, t in enumerate(ts)], "seq long, key string, value int, ts_ms long"
    )
