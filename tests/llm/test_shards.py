"""Sharded clustering against a plain implementation, on vectors made up for the test."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from eddy.llm import shards
from eddy.llm.shards import clustered

SCHEMA = "vec_id long, embedding array<float>, cluster string, chunk int"


def plain(rows, size, clusters, rounds, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v, *_ in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for turn in range(rounds + 1):
        own = [min((apart(v, c), k) for k, c in enumerate(centres)) for _, v in kept]
        if turn < rounds:
            groups = [[v for (_, v), (_, o) in zip(kept, own) if o == k] for k in range(len(centres))]
            centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    sums = [sum(d for d, o in own if o == k) for k in range(len(centres))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, k, d, sums[k], sum(sums), digest[k]) for (i, _), (d, k) in zip(kept, own))


@pytest.mark.parametrize(("size", "width"), [(6, 4), (6, 1), (5, 32)])
def test_equals_a_plain_implementation(spark, monkeypatch, size, width):
    monkeypatch.setattr(shards, "CHUNK", 7)
    rng = random.Random(size)
    middles = [[rng.gauss(0, 3) for _ in range(size)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 1) for x in rng.choice(middles)], "x", 1) for i in range(200)]
    rows = [(i, [float(f"{x:.2f}") for x in v], c, n) for i, v, c, n in rows] + [(500 + i, [0.5] * size, None, None) for i in range(90)]
    rows += [(7, [9.0] * size, "", 0), (900, None, "", 0), (901, [], "", 0), (902, [1.0] * (size + 1), "", 0), (903, [None] * size, "", 0), (904, [math.nan] * size, "", 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    exact = [(r.vec_id, r.embedding) for r in frame.collect()]
    found = clustered(frame, size, clusters=9, rounds=3, scale=64, width=width)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == plain(exact, size, 9, 3, 64)


def test_few_equal_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0], "", 0), (1, [1.0, 2.0], "", 0), (2, [-0.001, 0.0], "", 0)]
    found = clustered(spark.createDataFrame(rows, SCHEMA), 2, clusters=5, rounds=2, scale=64)
    assert sorted(map(tuple, found.collect())) == plain(rows, 2, 5, 2, 64)
    assert clustered(spark.createDataFrame([(1, None, "", 0)], SCHEMA), 2, clusters=5, rounds=2, scale=64).collect() == []


def test_far_vectors_take_no_part(spark):
    rows = [(1, [3e30, 0.0], "", 0), (2, [1.0, 0.0], "", 0), (None, [1.0, 1.0], "", 0)]
    assert {r.vec_id for r in clustered(spark.createDataFrame(rows, SCHEMA), 2, clusters=2, rounds=1, scale=64).collect()} == {2, None}
