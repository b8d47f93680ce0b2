"""Near-duplicate groups against a comparison of all pairs, on rows made up for the test."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from eddy.llm.components import components
from eddy.llm.near_duplicates import links, near_duplicates, one_per_group


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Smallest member of each node's component, by comparing every pair again and again."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin(prints[a] ^ prints[b]).count("1") <= max_bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def made_up_texts():
    rng = random.Random(5)
    base = [" ".join(rng.choice("red blue Green sky é sea tree 12 stone") for _ in range(1)) for _ in range(3)]
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", "  \t ", "one", "One", "one two", "ONE two", *base]
    for _ in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(150, 400))]
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 6)):
            copy = list(words)
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts


def test_groups_equal_a_comparison_of_all_pairs(documents):
    texts = made_up_texts()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    label = plain_groups(prints, 2)
    assert len(set(label.values())) < len(texts) - 8
    rows = near_duplicates(documents(texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{prints[i]:016x}", label[i]) for i in prints
    }


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_connect_all_close_fingerprints(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for start in list(prints):
        for _ in range(4):
            for _ in range(rng.randint(1, 3)):
                start ^= 1 << rng.randrange(64)
            prints.add(start)
    label = plain_groups({p: p for p in prints}, max_bits)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    found = components(links(spark.createDataFrame(signed, "fingerprint long"), max_bits)).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.component, set()).add(r.node % (1 << 64))
    expected = {}
    for p, first in label.items():
        expected.setdefault(first, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1001, 1400).select(F.lit(1000).cast("long").alias("a"), F.col("id").alias("b"))
    found = components(chain.union(star)).groupBy("component").agg(F.min("node"), F.count("*")).collect()
    assert sorted((r[1], r[2]) for r in found) == [(0, 501), (1000, 400)]


def test_one_document_of_each_group_stays_with_its_columns(documents):
    docs = documents([(5, "a b c d"), (3, "a B c d"), (9, "x y z"), (9, "x y z"), (7, None), (8, "")])
    docs = docs.withColumn("fingerprint", F.lit("own")).withColumn("component_id", F.lit(1))
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.fingerprint) for r in kept.collect()) == [
        (3, "a B c d", "own"), (7, None, "own"), (9, "x y z", "own"),
    ]


def test_documents_without_id_stay_unless_they_are_copies(documents):
    docs = documents([(None, "a b c d"), (None, "k l m n"), (None, "k L m n"), (None, "x y z"), (4, "X y z")])
    kept = sorted((r.doc_id or 0, r.text.lower()) for r in one_per_group(docs).collect())
    assert kept == [(0, "a b c d"), (0, "k l m n"), (4, "x y z")]


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []
    assert one_per_group(documents([])).collect() == []
