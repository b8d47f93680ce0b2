"""Source weights, budgets and copies, on sources made up for the test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from eddy.llm.mixing import exponent, mixed


@pytest.fixture
def sources(spark):
    sizes = {"big": 4000, "mid": 900, None: 300, "small": 60}
    rows = [(n * 10_000 + i, s, "two words") for n, (s, size) in enumerate(sizes.items()) for i in range(size)]
    return spark.createDataFrame([*rows, (-1, "mute", None), (-2, "mute", " ")], "doc_id long, source string, text string")


def weights(rows):
    counts = {r.source: r["count"] for r in rows.groupBy("source").count().collect() if r.source != "mute"}
    return {s: n / sum(counts.values()) for s, n in counts.items()}


def entropy(shares):
    return -sum(p * math.log(p) for p in shares) / math.log(len(shares))


def test_target_entropy_is_met_and_no_document_is_lost(sources):
    rows = mixed(sources, target_entropy=0.8, most_repeats=1e9)
    assert entropy(weights(rows).values()) == pytest.approx(0.8, abs=0.01)
    assert rows.select("doc_id").distinct().count() == sources.count()
    assert rows.where("source = 'big' or source = 'mute'").groupBy("doc_id").count().agg(F.max("count")).first()[0] == 1
    assert rows.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0


def test_repeats_stay_within_their_limit(sources):
    counts = mixed(sources, target_entropy=1.0, most_repeats=3.0).groupBy("source", "doc_id").count()
    most = {r.source: r[1] for r in counts.groupBy("source").agg(F.avg("count")).collect()}
    assert most["small"] == pytest.approx(3.0, abs=0.05) and most["big"] == 1


def test_budget(sources):
    assert mixed(sources, 0.8, 1e9, budget=4000).where("source <> 'mute' or source is null").count() == pytest.approx(2000, rel=0.03)


def test_exponent_limits(spark):
    shares = spark.createDataFrame([(0.9,), (0.1,)], "share double")
    assert exponent(shares, 1.0, 1e9) == 0.0
    assert exponent(shares, 0.1, 1e9) == 1.0
    assert exponent(shares, 1.0, 3.0) == pytest.approx(0.5, abs=1e-4)


def test_empty_and_single_source(documents):
    assert mixed(documents([])).collect() == []
    rows = mixed(documents(["a", "b b", None]).withColumn("epoch", F.lit("old"))).collect()
    assert sorted((r.doc_id, r.epoch) for r in rows) == [(0, 0), (1, 0), (2, 0)]
