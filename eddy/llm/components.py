"""Connected components of a link table by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links(a, b)``: returns (node, component), component being one of its nodes.

    Each pass lets every node follow the neighbour (or itself) that comes first in an
    order drawn anew for the pass, then replaces the ends of all links by what they
    follow. An expected constant share of the nodes disappears per pass, whatever the
    shape, so chains and stars both end after logarithmically many passes. Links stay
    in Spark tables throughout; a node with very many links is a minimum that
    aggregates before the shuffle. Without links the result is empty.
    """
    edges = staged(links.select("a", "b").where("a <> b").distinct(), "links")
    passes: list[DataFrame] = []
    while not edges.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(len(passes)), c).alias("at"), F.col(c).alias("to"))
        ends = edges.select("a", "b").union(edges.select("b", "a"))
        first = ends.groupBy("a").agg(F.min(order("b")).alias("near"))
        follows = staged(
            first.select(F.col("a").alias("node"), F.least("near", order("a")).getField("to").alias("component")), "follows"
        )
        left = follows.select(F.col("node").alias("a"), F.col("component").alias("x"))
        right = follows.select(F.col("node").alias("b"), F.col("component").alias("y"))
        moved = edges.join(left, "a").join(right, "b").where("x <> y")
        edges = staged(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        passes.append(follows)
    if not passes:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = passes.pop()
    while passes:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("last"))
        found = passes.pop().join(later, "component", "left").select("node", F.coalesce("last", "component").alias("component"))
    return found
