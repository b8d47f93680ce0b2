"""Removal of repeated passages against a plain search, on texts made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eddy.llm.repeated_passages import repeated_spans, without_repeats


def plain_removal(texts, window):
    """Words kept per document, by looking every window up in all smaller documents."""
    seen, kept = set(), {}
    for doc_id, text in sorted(texts):
        words = (text or "").encode().split()
        own = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        gone = {i + j for i, w in enumerate(own) if w in seen for j in range(window)}
        kept[doc_id] = ([w.decode() for i, w in enumerate(words) if i not in gone], len(words), len(gone))
        seen.update(own)
    return kept


def made_up_texts(window):
    rng = random.Random(3)
    draw = lambda n: [f"w{rng.randrange(60)}" for _ in range(n)]
    passages = [draw(rng.randint(window - 2, 3 * window)) for _ in range(6)]
    texts = [(100, None), (101, ""), (102, "same " * 90), (103, "x " + "same " * 70 + "y"), (104, " ".join(draw(window)))]
    for i in range(60):
        words = draw(rng.randint(0, 2 * window))
        for _ in range(rng.randint(0, 3)):
            part = list(rng.choice(passages))
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = "edit"
            words += part + draw(rng.randint(0, 5))
        texts.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    return texts


def check(docs, texts, window):
    rows = without_repeats(docs, window).collect()
    expected = plain_removal(texts, window)
    assert {r.doc_id: ((r.text or "").split(), r.n_words, r.n_removed) for r in rows} == expected
    return expected


def test_equals_a_plain_search(documents):
    texts = made_up_texts(50)
    expected = check(documents(texts), texts, 50)
    assert sum(1 for _, _, gone in expected.values() if gone) > 20


def test_white_space_of_what_stays_is_kept(documents):
    passage = " ".join(f"p{i}" for i in range(50))
    docs = documents([(1, passage), (2, f"\n Start  here\t{passage}\n\n The  end. ")])
    assert {r.doc_id: r.text for r in without_repeats(docs).collect()} == {1: passage, 2: "\n Start  here\tThe  end. "}


def test_columns_with_clashing_names_and_null_ids(documents):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = documents([(1, passage), (2, passage), (None, passage), (3, None)]).withColumns({c: F.lit(7) for c in ("spans", "own", "text_key", "n_words")}).withColumn("edges", F.lit(8))
    rows = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert rows[2].text == "" and rows[2].n_removed == 60 and rows[2].spans == rows[2].own == rows[2].text_key == 7 and rows[2].edges == 8
    assert rows[None].text == passage and rows[3].text is None and rows[3].n_words == 0


def test_different_texts_with_one_id(documents):
    passage = " ".join(f"p{i}" for i in range(60))
    other = " ".join(f"q{i}" for i in range(70))
    docs = documents([(1, passage), (2, passage), (2, other), (2, "short"), (2, passage), (3, f"{other} end")])
    rows = sorted((r.doc_id, r.text, r.n_removed) for r in without_repeats(docs).collect())
    assert rows == [(1, passage, 0), (2, "", 60), (2, "", 60), (2, other, 0), (2, "short", 0), (3, "end", 70)]


def test_empty_table(documents):
    assert repeated_spans(documents([])).collect() == []
    assert without_repeats(documents([])).collect() == []
