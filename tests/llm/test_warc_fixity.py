"""Damage found by the trees against a plain comparison, on archives and damage made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from eddy.llm import warc_fixity
from eddy.llm.warc_fixity import damage, digests, warc_records

RECORDS = "archive long, offset long, digest string"


@pytest.mark.parametrize("unit", [100, 1 << 18])
def test_equals_a_plain_comparison(spark, monkeypatch, unit):
    monkeypatch.setattr(warc_fixity, "RANGE", unit)
    rng = random.Random(unit)
    trusted = {(a, rng.randrange(60_000)): f"d{rng.random()}" for a in range(4) for _ in range(100)}
    replica = {k: v for k, v in trusted.items() if k[0] < 3 and rng.random() > 0.02}
    replica.update({k: "wrong" for k in rng.sample(sorted(replica), 5)} | {(0, 60_001): "new", (7, 0): "new"})
    expected = {
        (*k, "missing" if k not in replica else "extra" if k not in trusted else "changed")
        for k in trusted.keys() | replica.keys()
        if trusted.get(k) != replica.get(k)
    }
    frames = [spark.createDataFrame([(*k, v) for k, v in side.items()], RECORDS) for side in (trusted, replica)]
    assert {(r.archive, r.offset, r.fault) for r in damage(*frames).collect()} == expected


def test_records_follow_each_other_and_state_their_length(spark):
    pages = spark.createDataFrame([(3, "http://a/é", "<p>é"), (1, None, None), (2, "u", "")], "page_id long, url string, html string")
    rows = warc_records(pages).orderBy("offset").collect()
    assert [r.page_id for r in rows] == [1, 2, 3]
    at = 0
    for r in rows:
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert r.offset == at and head.startswith(b"WARC/1.1\r\nWARC-Type: resource\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(body) - 4
        at += len(r.record)


def test_equal_and_empty_copies(spark):
    pages = spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string")
    whole, none = digests(warc_records(pages)), digests(warc_records(pages.limit(0)))
    assert damage(whole, whole).collect() == [] and damage(none, none).collect() == []
    assert [r.fault for r in damage(whole, none).collect()] == ["missing"]
