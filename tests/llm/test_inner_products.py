"""Top results against a full comparison, on vectors made up for the test."""

from __future__ import annotations

import math
import random

import pytest

from eddy.llm import inner_products
from eddy.llm.inner_products import top_inner_products


def plain(rows, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for q in whole:
        if q % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
            found |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])}
    return found


@pytest.mark.parametrize("lengths", ["equal", "varied", "narrow"])
def test_equals_a_full_comparison(spark, monkeypatch, lengths):
    monkeypatch.setattr(inner_products, "BUCKET", 40)
    monkeypatch.setattr(inner_products, "QUERIES", 10)
    rng = random.Random(lengths)
    rows = []
    for i in range(400):
        v = [rng.gauss(0, 1) for _ in range(2 if lengths == "narrow" else 8)]
        size = {"equal": 1, "varied": math.exp(rng.gauss(0, 2)), "narrow": rng.choice([1, 1.001, 3])}[lengths]
        rows.append((i, [x * size / math.hypot(*v) for x in v]))
    rows += [(400 + i, rows[7][1]) for i in range(60)]
    rows += [(1000, None), (1010, []), (1020, [1.0, None]), (1030, [float("nan")] * 8), (1040, [math.inf] * 8), (1050, [0.0] * 8), (1060, [2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert set(map(tuple, top_inner_products(frame, "vec_id % 10 = 0").collect())) == plain(rows, 5)


def test_empty_table(spark):
    frame = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert top_inner_products(frame, "true").collect() == []
