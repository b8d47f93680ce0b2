"""Exact top-k search by inner product, on vectors grouped into buckets of similar length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.staging import staged

BUCKET = 4096
QUERIES = 1024


def whole_vector(column: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    finite = F.forall(column, lambda x: F.coalesce((F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.when(finite & (F.size(column) > 0), F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def packed(rows: DataFrame, group: str, names: str) -> DataFrame:
    """One row per group: its ids and vectors, longest first, as arrays (groups are of bounded size)."""
    members = F.sort_array(F.collect_list(F.struct((-F.col("norm")).alias("at"), "id", "v")))
    return rows.groupBy(group).agg(members.alias("m")).select(
        group, F.col("m.id").alias(f"{names}_ids"), F.flatten("m.v").alias(f"{names}_vectors"), (-F.col("m.at")[0]).alias(f"{names}_norm")
    )


def best(queries: tuple, items: tuple, k: int, floor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query rows, ids, scores) of items that can be among a query's ``k`` best, given scores it already has.

    Items come longest first. A query's local threshold is the cosine that an item of the
    bucket's greatest length needs. If that is low, only the length limits the search: items
    too short to reach the score form a tail, which is left out. If it is high, the item
    must point almost the same way, and its component at the query's largest coordinate
    must lie in a narrow range; the others are skipped before any product is computed.
    """
    (query_ids, q, q_norms), (ids, x, norms) = queries, items
    for row in np.flatnonzero(floor <= q_norms * norms[0] * (1 + 1e-9) + 1):
        need = floor[row]
        if need > 0 and q_norms[row] > 0:
            fit = np.arange(np.searchsorted(-norms, -need / q_norms[row] * (1 - 1e-9), "right"))
            cosine = need / (q_norms[row] * norms[0])
            if cosine > 0.9:
                at = np.argmax(np.abs(q[row]))
                along = q[row, at] / q_norms[row]
                room = np.sqrt(max(0.0, 1 - cosine**2)) * np.sqrt(max(0.0, 1 - along**2)) + 1e-9
                fit = fit[np.abs(x[fit, at] / np.maximum(norms[fit], 1e-30) - cosine * along) <= room + (1 - cosine) * abs(along)]
        else:
            fit = np.arange(len(ids))
        fit = fit[ids[fit] != query_ids[row]]
        scores = x[fit] @ q[row]
        if len(scores) > k:
            least = max(need, np.partition(scores, -k)[-k])
            fit, scores = fit[scores >= least], scores[scores >= least]
        order = np.lexsort((ids[fit], -scores))[:k]
        yield np.full(len(order), row), ids[fit][order], scores[order]


def search(pairs: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score) candidates from rows that hold a block of queries and a bucket of items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                side = {}
                for name in ("query", "item"):
                    ids, flat = (batch.column(f"{name}_{c}")[i].values.to_numpy() for c in ("ids", "vectors"))
                    vectors = flat.reshape(len(ids), -1)
                    norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
                    # Doubles are exact, and faster, while no sum can pass 2**53.
                    side[name] = ids, vectors, norms
                small = side["query"][2].max() * side["item"][2].max() < 2**52
                q, x = ((s[0], s[1].astype(np.float64) if small else s[1], s[2]) for s in (side["query"], side["item"]))
                floor = batch.column("floors")[i].values.to_numpy()
                found = [np.concatenate(c) for c in zip((q[0][:0], q[0][:0], q[0][:0]), *best(q, x, k, floor))]
                columns = [side["query"][0][found[0].astype(np.int64)], found[1].astype(np.int64), found[2].astype(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return pairs.mapInArrow(run, "query_id long, vec_id long, score long")


def top_inner_products(
    vectors: DataFrame, queries: str, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``queries`` (SQL on vec_id) selects.

    Components become floor(scale * x), so scores are exact integers (they must fit a
    long). Returns query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id,
    and a row is never its own result. Vectors that are null, empty or hold a null or
    non-finite component take no part, rows that repeat a vec_id count once, and only
    vectors with equally many components are compared. Blocks
    of queries first meet the bucket of the longest vectors, which gives each query a
    score to beat, and then only those buckets that are long enough to beat it.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), whole_vector(F.col(vector_col), scale).alias("v"))
    rows = rows.where("vec_id is not null and v is not null").groupBy("vec_id").agg(F.min("v").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows = staged(rows.select("vec_id", F.col("vec_id").alias("id"), "v", norm.alias("norm"), F.size("v").alias("width")), "vectors")

    # Length bands of equal row counts; a trace of chance in the length also divides equal lengths.
    parts = rows.count() // BUCKET + 1
    bands = min(parts, 1024)
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))
    length = (F.col("norm") + 1) * (1 + deal(1 << 20, 0) / (1 << 40))
    cuts = [i / bands for i in range(1, bands)]
    bounds = rows.select(length.alias("length")).approxQuantile("length", cuts, 0.1 / bands) if cuts else []
    band = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= length)) if bounds else F.lit(0)
    items = rows.withColumn("bucket", F.struct("width", band.alias("band"), deal(-(-parts // bands), 1).alias("part")))
    items = staged(packed(items, "bucket", "item"), "buckets")
    asked = rows.where(queries)
    blocks = asked.withColumn("block", F.struct("width", deal(asked.count() // QUERIES + 1, 2).alias("part")))
    blocks = staged(packed(blocks, "block", "query"), "queries")

    sizes = items.select("bucket", "item_norm")
    first = sizes.groupBy("bucket.width").agg(F.max_by("bucket", F.struct("item_norm", "bucket")).alias("bucket"))
    none = F.transform("query_ids", lambda _: F.lit(float("-inf")))
    start = blocks.join(first, F.col("block.width") == F.col("width")).withColumn("floors", none)
    found = staged(search(start.join(items, "bucket"), k), "first-results")
    reached = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))

    # Each query's score to beat, in the order of its block.
    place = blocks.select("block", F.posexplode("query_ids").alias("at", "query_id")).join(reached, "query_id", "left")
    floors = place.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("at", F.coalesce(F.col("floor").cast("double"), F.lit(float("-inf"))).alias("f")))).alias("f")
    )
    ready = blocks.join(floors.select("block", F.col("f.f").alias("floors")), "block")
    reach = F.array_min("floors") <= F.col("query_norm") * F.col("item_norm") * (1 + 1e-9) + 1
    rest = sizes.join(first.select("bucket"), "bucket", "left_anti")
    ready = ready.join(rest, (F.col("block.width") == F.col("bucket.width")) & reach).drop("item_norm")
    found = found.union(search(ready.join(items, "bucket"), k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
