"""Tree of the turns that conversations begin with, and totals over its branches.

A node stands for a distinct sequence of first turns; it is named by the smallest
conversation that begins so, and its depth. Totals over subtrees would take one step per
level if they were passed up from turn to turn. Instead the tree is split at centroids:
nodes that leave no part with more than half of a component. What lies below a centroid is
added up once and added to the nodes between the centroid and the top of its component.
Then the parts are split in turn, all at the same time, until they are small. So the number
of steps follows the logarithm of the tree's size, be it a star or one endless conversation.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.staging import staged
from eddy.plans.scan import Running, assign_segments, running

#: Components of at most so many nodes are not split further; one task adds them up.
SMALL = 256


def prefixes(turns: DataFrame) -> DataFrame:
    """Per turn of ``turns(conv, turn, role, text)``: its depth, codes of the turns up to it and before it, and its code points.

    A code is a sum of hashes, one for each turn and its place, so that the running sums of
    a very long conversation can be computed in many tasks.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(F.lit(i), role, text).alias(f"h{i}") for i in (1, 2)]
    rows = turns.select("conv", F.coalesce("turn", F.lit(-(1 << 62))).alias("turn"), *hashes, F.length(text).cast("long").alias("chars"))
    order = ["turn", "h1", "h2"]
    rows = running(assign_segments(rows, ["conv"], "turn"), ["conv"], order, [Running(F.lit(1).cast("long"), "sum", inclusive="depth")])
    placed = [F.xxhash64("depth", f"h{i}").cast("decimal(19,0)") for i in (1, 2)]
    rows = running(rows, ["conv"], order, [Running(c, "sum", inclusive=f"c{i}", exclusive=f"b{i}") for i, c in enumerate(placed, 1)])
    return rows.select("conv", "depth", "chars", F.struct("c1", "c2").alias("code"), F.struct("b1", "b2").alias("before"))


def steps(turns: DataFrame, conversations: DataFrame, root: int) -> tuple[DataFrame, DataFrame]:
    """All nodes (conv, depth, parent, n_convs, chars), and per conversation and depth the node and its parent."""
    rows = staged(prefixes(turns), "prefixes")
    names = rows.groupBy("depth", "code").agg(
        F.min("conv").alias("node"), F.count("*").alias("n_convs"), F.any_value("chars").alias("chars"), F.any_value("before").alias("before")
    )
    names = staged(names, "prefix-names")
    above = names.select((F.col("depth") + 1).alias("depth"), F.col("code").alias("before"), F.col("node").alias("parent"))
    names = names.where("depth = 1").select("*", F.lit(root).alias("parent")).unionByName(names.where("depth > 1").join(above, ["depth", "before"]))
    names = staged(names.select("depth", "code", "node", "parent", "n_convs", "chars"), "prefix-nodes")
    start = conversations.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(root).alias("node"), F.lit(None).cast("long").alias("parent"))
    path = rows.select("conv", "depth", "code").join(names, ["depth", "code"]).select("conv", "depth", "node", "parent")
    whole = start.groupBy("node", "depth", "parent").agg(F.count("*").alias("n_convs"), F.lit(0).cast("long").alias("chars"))
    nodes = whole.unionByName(names.drop("code")).withColumnRenamed("node", "conv")
    return staged(nodes, "tree-nodes"), staged(path.unionByName(start), "tree-paths")


def sized(path: DataFrame) -> DataFrame:
    """Number of nodes at and below every node: (conv, depth, size).

    From some depth on, a conversation is the smallest one with its beginning, and so gives
    its name to all nodes from there to its end. Each member adds those at or below the node.
    """
    ends = path.groupBy("conv").agg(F.max("depth").alias("last"), F.min(F.when(F.col("node") == F.col("conv"), F.col("depth"))).alias("own"))
    below = F.col("last") - F.greatest("depth", "own") + 1
    members = path.join(staged(ends, "own-nodes"), "conv")
    return members.groupBy(F.col("node").alias("conv"), "depth").agg(F.coalesce(F.sum(F.when(F.col("own").isNotNull() & (below > 0), below)), F.lit(0)).alias("size"))


def node(conv: str, depth: str) -> Column:
    return F.struct(F.col(conv).alias("conv"), F.col(depth).alias("depth"))


def added_up(parts: DataFrame, values: list[str]) -> DataFrame:
    """Totals of components that one task can hold: each node passes what lies below it on to its parent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, waiting = None, defaultdict(lambda: [0] * len(values))
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                if r["top"] != top:
                    top = r["top"]
                    waiting.clear()
                below = [a + r[v] for a, v in zip(waiting.pop((r["conv"], r["depth"]), [0] * len(values)), values)]
                found.append([r["conv"], r["depth"], *(b + r[f"{v}_far"] for b, v in zip(below, values))])
                parent = waiting[r["parent"], r["depth"] - 1]
                parent[:] = map(sum, zip(parent, below))
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * (2 + len(values)), ["conv", "depth", *values])

    rows = parts.repartition("top").sortWithinPartitions("top", F.desc("depth"))
    return rows.mapInArrow(run, ", ".join(f"{c} long" for c in ("conv", "depth", *values)))


def rolled_up(nodes: DataFrame, path: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over the subtree of every node: (conv, depth, *values).

    ``nodes`` has conv, depth, parent, size and the values. ``top`` names a component by its
    uppermost node, and ``<value>_far`` is what a node got from parts that were split off.
    """
    top = nodes.where("depth = 0").select(node("conv", "depth")).scalar()
    state = staged(nodes.select("*", top.alias("top"), *(F.lit(0).cast("long").alias(f"{v}_far") for v in values)), "components")
    done, small = [], []
    while True:
        wholes = state.groupBy("top").agg(F.max("size").alias("whole")).where(F.col("whole") > SMALL)
        heavy = state.join(wholes, "top").where("2 * size >= whole")  # a path down from the top; its end is the centroid
        centroids = staged(heavy.groupBy("top").agg(F.min_by(F.struct("conv", "depth", "size"), "size").alias("x")), "centroids")
        small.append(state.join(centroids, "top", "left_anti"))
        if centroids.isEmpty():
            break
        # The turn after the centroid's depth tells whether a node's own conversation passes the centroid, and into which part.
        after = path.select(F.col("conv").alias("c"), F.col("depth").alias("d"), F.col("node").alias("into"), F.col("parent").alias("past"))
        split = state.join(centroids, "top")
        split = split.join(after, (F.col("depth") > F.col("x.depth")) & (F.col("c") == F.col("conv")) & (F.col("d") == F.col("x.depth") + 1), "left")
        is_x = (F.col("conv") == F.col("x.conv")) & (F.col("depth") == F.col("x.depth"))
        below = F.coalesce(F.col("past") == F.col("x.conv"), F.lit(False))
        split = staged(split.select(*state.columns, "x", is_x.alias("is_x"), below.alias("below"), node("into", "d").alias("part")), "split")
        totals = split.where("is_x or below").groupBy("x", F.col("top.depth").alias("from")).agg(*(F.sum(v).alias(f"{v}_below") for v in values))
        totals = staged(totals, "component-totals")
        done.append(split.where("is_x").join(totals, "x").select("conv", "depth", *((F.col(f"{v}_far") + F.col(f"{v}_below")).alias(v) for v in values)))
        way = path.select(F.col("conv").alias("c"), F.col("depth").alias("up"), F.col("node").alias("above"))
        way = totals.join(way, (F.col("c") == F.col("x.conv")) & (F.col("up") < F.col("x.depth")) & (F.col("up") >= F.col("from")))
        way = way.select(F.col("above").alias("conv"), F.col("up").alias("depth"), F.col("x.size").alias("less"), *(f"{v}_below" for v in values))
        rest = split.where("not is_x").join(way, ["conv", "depth"], "left")
        far = [(F.col(f"{v}_far") + F.coalesce(f"{v}_below", F.lit(0))).alias(f"{v}_far") for v in values]
        size = (F.col("size") - F.coalesce("less", F.lit(0))).alias("size")
        state = staged(rest.select("conv", "depth", "parent", size, *values, F.when(F.col("below"), F.col("part")).otherwise(F.col("top")).alias("top"), *far), "components")
    parts = [s.select("conv", "depth", "parent", "top", *values, *(f"{v}_far" for v in values)) for s in small]
    return reduce(DataFrame.unionByName, [added_up(reduce(DataFrame.unionByName, parts), values), *done])


def end_digests(path: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at a node: their ids in rising order, joined by commas."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        pack = lambda rows: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds], names)
        for batch in batches:
            found = []
            for at, depth, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if (at, depth) != now:
                    found += [(*now, digest.hexdigest())] if now else []
                    now, digest = (at, depth), hashlib.sha256(str(conv).encode())
                else:
                    digest.update(f",{conv}".encode())
            yield pack(found)
        yield pack([(*now, digest.hexdigest())] if now else [])

    names, kinds = ["conv", "depth", "ends_sha256"], [pa.int64(), pa.int64(), pa.string()]
    last = path.groupBy("conv").agg(F.max_by("node", "depth").alias("node"), F.max("depth").alias("depth"))
    rows = last.select("node", "depth", "conv").repartition("node", "depth").sortWithinPartitions("node", "depth", "conv")
    return rows.mapInArrow(run, "conv long, depth long, ends_sha256 string")


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per distinct sequence of first turns, compared by role and text.

    Returns conv_id (the smallest conversation that begins so), depth (turns), parent_conv_id,
    n_convs, n_children, and over the whole subtree n_leaves and saved_tokens: for each node,
    the code points of its last text times the conversations that could share it, but for one.
    ends_sha256 is a digest of the ids of the conversations that end there.

    ``conversations`` may list further ids, of conversations without turns; they end at the
    root. Turns go by ``turn``, null first, and on ties by a hash of role and text. Null
    roles and texts are empty; rows without a conversation take no part. Repeated rows are
    turns of their own. Without conversations the result is empty.
    """
    turns = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    turns = turns.where("conv is not null")
    every = turns.select("conv")
    if conversations is not None:
        every = every.union(conversations.select(F.col(conv_col).cast("long")).where(F.col(conv_col).isNotNull()))
    every = staged(every.distinct(), "conversations")
    root = every.agg(F.min("conv")).first()[0]
    nodes, path = steps(turns, every, root if root is not None else 0)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    n_children = F.coalesce("n_children", F.lit(0))
    about = nodes.join(children, ["conv", "depth"], "left").select(
        "conv", "depth", "parent", "n_convs", n_children.alias("n_children"), (n_children == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    about = staged(about.join(sized(path), ["conv", "depth"]), "tree")
    totals = rolled_up(about.drop("n_convs", "n_children"), path, ["n_leaves", "saved_tokens"])
    found = about.drop("n_leaves", "saved_tokens").join(totals, ["conv", "depth"]).join(end_digests(path), ["conv", "depth"], "left")
    return found.select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
