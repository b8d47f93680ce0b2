"""Fixity audit of WARC archives: Merkle trees over record offsets, compared from the roots down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.staging import staged

#: Bytes of an archive under one lowest tree node, and how many nodes the next one joins.
RANGE, FAN = 1 << 18, 16


def warc_records(pages: DataFrame, archive_size: int = 1 << 26, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Pages as WARC/1.1 resource records: archive, offset, page_id, record (bytes).

    Pages are dealt to archives of about ``archive_size`` bytes by a hash of page_id and
    follow each other in its order. A null url or html is an empty one.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    name = F.sha2(F.concat_ws("\n", F.col("page_id").cast("string"), "url"), 256)
    uuid = F.concat_ws("-", *(F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    lines = [
        F.lit("WARC/1.1"), F.lit("WARC-Type: resource"), F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), uuid, F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce("url", F.lit(""))), F.lit(f"WARC-Date: {date}"),
        F.lit("Content-Type: text/html"), F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    ]
    head = F.encode(F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n")), "UTF-8")
    rows = pages.select("page_id", F.concat(head, body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))
    rows = rows.withColumns({"size": F.octet_length("record").cast("long"), "row": F.monotonically_increasing_id()})
    parts = (rows.agg(F.sum("size")).first()[0] or 0) // archive_size + 1
    rows = rows.withColumn("archive", F.pmod(F.xxhash64("page_id"), F.lit(parts)))
    before = F.expr("sum(size) over (partition by archive order by page_id, row) - size")
    return rows.withColumn("offset", before).select("archive", "offset", "page_id", "record")


def digests(records: DataFrame) -> DataFrame:
    """(archive, offset, digest) of records; only these leave the task that read the bytes."""
    return records.select("archive", "offset", F.sha2("record", 256).alias("digest"))


def tree(leaves: DataFrame, height: int) -> DataFrame:
    """Nodes (archive, level, at, digest) over ``digests``: level 0 joins the records of one range of offsets."""
    ordered = F.array_sort(F.collect_list(F.struct("at", "digest")))
    text = F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["at"].cast("string"), x["digest"])), ",")
    rows, levels, width = leaves.withColumnRenamed("offset", "at"), [], RANGE
    for level in range(height):
        rows = rows.groupBy("archive", F.expr(f"at div {width}").alias("up")).agg(F.sha2(text, 256).alias("digest"))
        rows = staged(rows.select("archive", F.lit(level).alias("level"), F.col("up").alias("at"), "digest"), "tree")
        levels.append(rows)
        width = FAN
    nodes = levels[0]
    for rows in levels[1:]:
        nodes = nodes.union(rows)
    return nodes


def differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """(archive, at, expected, found) where the two sides' digests differ or one has none."""
    a = left.select("archive", "at", F.col("digest").alias("expected"))
    b = right.select("archive", "at", F.col("digest").alias("found"))
    return a.join(b, ["archive", "at"], "full").where("not expected <=> found")


def damage(trusted: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which ``replica`` departs from ``trusted``; both are record digests (see :func:`digests`).

    Returns archive, offset, fault (changed, missing or extra), expected and found digest.
    The trees' tops are compared first, and below them only the branches that differ, so
    intact archives cost one comparison each. Several records at one offset count as one
    with all their digests. Empty tables are trees without nodes.
    """
    sides = []
    for side in (trusted, replica):
        merged = side.groupBy("archive", "offset").agg(F.array_join(F.array_sort(F.collect_list("digest")), "+").alias("digest"))
        sides.append(staged(merged, "digests"))
    end = max(s.agg(F.max("offset")).first()[0] or 0 for s in sides)
    height = 1
    while RANGE * FAN ** (height - 1) <= end:
        height += 1
    trees = [tree(s, height) for s in sides]
    bad = None
    for level in range(height - 1, -1, -1):
        now = [t.where(F.col("level") == level) for t in trees]
        if bad is not None:
            now = [n.join(bad, (n.archive == bad.a) & (F.expr(f"at div {FAN}") == bad.up), "left_semi") for n in now]
        bad = staged(differing(*now).select(F.col("archive").alias("a"), F.col("at").alias("up")), "differing")
    leaves = [s.withColumnRenamed("offset", "at") for s in sides]
    leaves = [n.join(bad, (n.archive == bad.a) & (F.expr(f"at div {RANGE}") == bad.up), "left_semi") for n in leaves]
    fault = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return differing(*leaves).select("archive", F.col("at").alias("offset"), fault.alias("fault"), "expected", "found")
