"""Mixing sources to target weights: temperature-scaled shares, realised as permuted blocks within a token budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.columns import unused
from eddy.llm.staging import staged

#: Blocks per source: enough to cut a budget finely, few enough to order those of one source together.
BLOCKS = 1024


def exponent(shares: DataFrame, target_entropy: float, most_repeats: float) -> float:
    """Smallest exponent for ``shares(share)`` that overshoots neither limit, so the flattest mix allowed.

    ``target_entropy`` is a fraction of the entropy of equal shares. Raising shares to a
    power a repeats the smallest source (largest / smallest) ** (1 - a) times as often as
    the largest; that may be ``most_repeats`` at most. The interval from 0 (equal shares)
    to 1 (shares as they are) is narrowed sixteenfold per aggregation over the sources.
    """
    low, high = 0.0, 1.0
    for _ in range(6):
        grid = [low + (high - low) * i / 16 for i in range(17)]
        allowed = []
        for a in grid:
            raised = F.pow("share", F.lit(a))
            entropy = F.log(F.sum(raised)) - a * F.sum(raised * F.log("share")) / F.sum(raised)
            repeats = F.pow(F.max("share") / F.min("share"), F.lit(1 - a))
            flat = target_entropy * F.log(F.count("*").cast("double")) + 1e-12
            allowed.append((entropy <= flat) & (repeats <= most_repeats))
        first = next((i for i, ok in enumerate(shares.agg(F.array(*allowed)).first()[0]) if ok), 16)
        if first == 0:
            return low
        low, high = grid[first - 1], grid[first]
    return high


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")


def mixed(
    docs: DataFrame, target_entropy: float = 0.98, most_repeats: float = 4.0, budget: int | None = None, seed: int = 0
) -> DataFrame:
    """``docs`` with each source's documents as often as its target weight asks, plus ``epoch`` and ``place``.

    The sources' shares of all words are raised to the exponent of :func:`exponent` and
    normalised. ``budget`` is the number of words wanted; by default it is the smallest
    that keeps every document at least once. A source gets whole epochs first. For the
    part of an epoch that remains, its blocks of documents are put in a seeded order and
    taken while they fit; of the block at the edge, the fitting share of documents is.

    ``epoch`` counts a document's copies from 0; sorting by ``place`` mixes sources and
    epochs. A null source is one of its own. Repeated rows stay together: each gets as many
    copies as the other, and so do all rows without an id. A source without any words appears once. An
    empty table gives an empty result. The columns epoch and place replace any before.
    """
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")
    sized = docs.select(F.col("source").alias("_source"), block.alias("_block"), word_count(F.col("text")).alias("words"))
    blocks = staged(sized.groupBy("_source", "_block").agg(F.sum("words").alias("size")), "blocks")

    sources = blocks.groupBy("_source").agg(F.sum("size").alias("own")).where("own > 0")
    total = sources.agg(F.sum("own")).first()[0] or 1
    shares = staged(sources.withColumn("share", F.col("own") / total), "shares")
    raised = F.pow("share", F.lit(exponent(shares, target_entropy, most_repeats)))
    norm, least = shares.agg(F.sum(raised), F.max(F.col("own") / raised)).first()
    scale = budget / norm if budget and norm else least or 0.0
    wanted = shares.select(F.col("_source").alias("s"), "own", (raised * scale / F.col("own") + 1e-9).alias("epochs"))

    order = Window.partitionBy("_source").orderBy(F.xxhash64("_block", F.lit(seed + 1)), "_block")  # BLOCKS rows at most
    plan = blocks.join(wanted, F.col("s").eqNullSafe(F.col("_source")), "left").select(
        F.col("_source").alias("s"),
        F.col("_block").alias("b"),
        F.coalesce(F.floor("epochs"), F.lit(1)).cast("int").alias("whole"),
        (F.try_divide(F.col("own") * (F.col("epochs") % 1) - F.sum("size").over(order), F.col("size")) + 1).alias("part"),
    )
    plan = staged(plan, "epochs")

    name = unused("plan", docs)
    own = F.col(name)
    rows = docs.join(plan.select(F.struct("*").alias(name)), F.col("source").eqNullSafe(own["s"]) & (block == own["b"]))
    lot = F.pmod(F.xxhash64("doc_id", F.lit(seed + 2)), F.lit(1 << 20)) / (1 << 20)
    times = own["whole"] + F.when(lot < own["part"], 1).otherwise(0)
    copies = rows.withColumn("epoch", F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1)))).drop(name)
    return copies.withColumn("place", F.xxhash64("doc_id", "epoch", F.lit(seed + 3)))
