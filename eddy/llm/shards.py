"""Centroid clustering with vectors and centroids cut into blocks of columns.

No task needs a whole vector or a whole centroid. A shard is one block of columns of some
vectors, next to the same columns of all centroids. Every round,

* each shard computes exact partial distances from its vectors to its centroid slices;
* the parts of one chunk of vectors are added up and give each vector its nearest centroid;
* the choices go back to the shards, which sum their columns per cluster and so find the
  new slices of the centroids.

All numbers are integers, so the order of additions changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.inner_products import whole_vector
from eddy.llm.packing import packed, unpacked
from eddy.llm.staging import staged

#: Vectors of one chunk.
CHUNK = 4096
#: Larger components are left out: squared distances between them would pass 64 bits.
LARGEST = 1 << 27


def cut(vectors: DataFrame, size: int, width: int) -> DataFrame:
    """Shards of ``vectors(at, id, v)``: chunk, shard, n, data (n rows of the shard's columns) and, in shard 0, the ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                piece = batch.slice(start, CHUNK)
                n = piece.num_rows
                values = piece.column("v").flatten().to_numpy().reshape(n, size)
                slices = [packed(values[:, a : a + width]) for a in range(0, size, width)]
                ids = [piece.column("id").to_pylist()] + [None] * (len(slices) - 1)
                columns = [[piece.column("at")[0].as_py()] * len(slices), range(len(slices)), [n] * len(slices), slices, ids]
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["chunk", "shard", "n", "data", "ids"])

    return vectors.mapInArrow(run, "chunk long, shard int, n int, data binary, ids array<long>")


def assigned(shards: DataFrame, slices: DataFrame, clusters: int) -> DataFrame:
    """Per chunk: the nearest centroid of each vector (the smaller number on ties) and the squared distance to it."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, n, data, centres in zip(*(c.to_pylist() for c in batch.columns)):
                middle = np.frombuffer(centres, np.int64).reshape(clusters, -1)
                own = unpacked(data, n, middle.shape[1])
                apart = np.stack([((own - c) ** 2).sum(axis=1) for c in middle], axis=1)
                yield pa.record_batch([pa.array([chunk]), pa.array([n], pa.int32()), pa.array([packed(apart)])], ["chunk", "n", "apart"])

    def nearest(parts: pa.Table) -> pa.Table:
        shape = parts["n"][0].as_py(), clusters
        apart = sum(unpacked(x, *shape) for x in parts["apart"].to_pylist())
        own = apart.argmin(axis=1)
        columns = [[own.astype(np.int32)], [apart[np.arange(len(own)), own]]]
        return pa.table([parts["chunk"][:1], *(pa.array(c) for c in columns)], ["chunk", "cluster", "distance"])

    beside = shards.select("shard", "chunk", "n", "data").join(F.broadcast(slices), "shard")  # as large as the centroids
    parts = beside.select("chunk", "n", "data", "centres").mapInArrow(partial, "chunk long, n int, apart binary")
    return parts.groupBy("chunk").applyInArrow(nearest, "chunk long, cluster array<int>, distance array<long>")


def moved(shards: DataFrame, choices: DataFrame, slices: DataFrame, clusters: int) -> DataFrame:
    """Slices of the centroids after each cluster's vectors were averaged, rounding down; an empty cluster's stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, (shard, n, data, width) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:4]))):
                own = batch.column("cluster")[i].values.to_numpy()
                total = sums.setdefault(shard, np.zeros((clusters, width + 1), np.int64))
                np.add.at(total, own, np.column_stack([unpacked(data, n, width), np.ones(n, np.int64)]))
        columns = [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())]
        yield pa.record_batch(columns, ["shard", "sums"])

    def average(parts: pa.Table) -> pa.Table:
        old = np.frombuffer(parts["centres"][0].as_py(), np.int64).reshape(clusters, -1)
        total = sum(np.frombuffer(s, np.int64).reshape(clusters, -1) for s in parts["sums"].to_pylist())
        count = total[:, -1:]
        new = np.where(count > 0, total[:, :-1] // np.maximum(count, 1), old)
        return pa.table([parts["shard"][:1], pa.array([new.tobytes()])], ["shard", "centres"])

    width = (F.length("centres") / (8 * clusters)).cast("int").alias("width")
    beside = shards.select("chunk", "shard", "n", "data").join(choices.select("chunk", "cluster"), "chunk")
    beside = beside.join(F.broadcast(slices.select("shard", width)), "shard").select("shard", "n", "data", "width", "cluster")
    sums = beside.mapInArrow(add, "shard int, sums binary").join(F.broadcast(slices), "shard")
    return sums.groupBy("shard").applyInArrow(average, "shard int, centres binary")


def clustered(
    vectors: DataFrame, size: int, clusters: int, rounds: int, scale: int, seed: int = 1, width: int = 32, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Lloyd's clustering of all vectors with ``size`` components, each turned into floor(scale * component).

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances
    summed over the cluster and over all) and centroid_sha256 (of the final centroid's
    components, joined by commas). Centroids start as the vectors with the smallest SHA-256
    of ``seed:id``; with fewer vectors there are fewer clusters. ``width`` is the number of
    columns in a shard and changes no result.

    Vectors that are null, have another size or hold a null or non-finite component take no
    part, nor do those with a component beyond ``LARGEST``. Repeated rows each count. An
    inertia beyond 64 bits is null. Without vectors the result is empty.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col(id_col).cast("long").alias("id"), whole_vector(F.col(vector_col), scale).alias("v"))
    whole = whole.where((F.size("v") == size) & F.forall("v", lambda x: x.between(-LARGEST, LARGEST)))
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = np.array([r.v for r in whole.orderBy(lot.asc_nulls_last(), "v").limit(clusters).collect()], np.int64).reshape(-1, size)
    clusters = max(1, len(start))
    rows = [(i, bytearray(np.ascontiguousarray(start[:, a : a + width]).tobytes())) for i, a in enumerate(range(0, size, width))]
    slices = spark.createDataFrame(rows, "shard int, centres binary")

    shards = staged(cut(whole.select(F.monotonically_increasing_id().alias("at"), "id", "v"), size, width), "vector-shards")
    for _ in range(rounds if len(start) else 0):
        slices = staged(moved(shards, assigned(shards, slices, clusters), slices, clusters), "centroid-slices")
    chosen = staged(assigned(shards, slices, clusters), "vector-clusters")
    ids = shards.where("shard = 0").select("chunk", "ids")
    found = ids.join(chosen, "chunk").select(F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), "cluster", "distance")))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, centres in zip(*(c.to_pylist() for c in batch.columns)):
                texts = [",".join(map(str, c)) for c in np.frombuffer(centres, np.int64).reshape(clusters, -1).tolist()]
                yield pa.record_batch([pa.array([shard] * clusters, pa.int32()), pa.array(range(clusters), pa.int32()), pa.array(texts)], ["shard", "cluster", "text"])

    texts = slices.mapInArrow(written, "shard int, cluster int, text string").groupBy("cluster")
    texts = texts.agg(F.array_join(F.sort_array(F.collect_list(F.struct("shard", "text")))["text"], ",").alias("text"))
    inertia = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = found.agg(F.try_sum("distance")).scalar()
    about = inertia.join(texts, "cluster").select("cluster", "cluster_inertia", F.sha2("text", 256).alias("centroid_sha256"))
    return found.join(F.broadcast(about), "cluster").select(  # one row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256"
    )
