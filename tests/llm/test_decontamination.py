"""Benchmark matches against a plain window search, on items and texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from eddy.llm import decontamination
from eddy.llm.decontamination import clean_documents, contamination, without_spans


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, text in items:
        all_words = words(text)
        n = min(window, len(all_words))
        for part in {tuple(all_words[i : i + n]) for i in range(len(all_words) - n + 1)} if n else ():
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) == part:
                    hit.update(range(i, i + n))
                    found.add(str(item))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def made_up(seed, window):
    rng = random.Random(seed)
    draw = lambda n: [rng.choice("a b c d é 1 ß".split()) for _ in range(n)]
    items = [(i, ", ".join(draw(rng.choice([1 + window // 2, window - 1, window, 2 * window])))) for i in range(12)]
    items += [(12, None), (13, "?!"), (3, items[3][1]), (14, items[4][1])]
    texts = [None, "", "...", items[0][1].upper()]
    for _ in range(60):
        parts = [" ".join(draw(rng.randint(0, 40)))]
        for _, text in rng.sample(items[:12], rng.randint(0, 2)):
            own = words(text)
            start = rng.randrange(len(own))
            parts += [" ".join(own[start : start + rng.randint(1, 2 * window)]), " ".join(draw(rng.randint(0, 200)))]
        texts.append(" ".join(parts))
    return items, texts


@pytest.mark.parametrize("window, size", [(5, 200_000), (13, 200_000), (6, 3)])
def test_equals_a_plain_search(spark, documents, monkeypatch, window, size):
    monkeypatch.setattr(decontamination.automata, "__defaults__", (size,))
    items, texts = made_up(window, window)
    table = spark.createDataFrame(items + [(None, "a b c d")], "item_id long, text string")
    rows = contamination(documents(texts), table, window).collect()
    for r in rows:
        found = r.benchmark
        assert (found.n_words, found.n_hit, found["items"], found.contaminated) == plain(texts[r.doc_id], items, window)


def test_contaminated_documents_go_and_spans_can_be_cut(spark, documents):
    item = " ".join(f"q{i}" for i in range(20))
    long = " ".join(f"t{i}" for i in range(600))
    docs = documents([f"Intro. {item}! The end.", f"{long} {item}", "clean", None]).withColumnRenamed("lang", "benchmark")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = clean_documents(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3}
    assert {r.text for r in without_spans(docs, items).collect()} == {"Intro. ! The end.", f"{long} ", "clean", None}
    assert clean_documents(docs.limit(0), items).collect() == []
    assert clean_documents(docs, items.limit(0)).count() == 4
