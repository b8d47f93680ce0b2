"""Likelihoods against summing over all state paths, and scores of texts made up for the test."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddy.llm.markov import Expected, Model, rare_shares, scored


def random_model(states, tokens, seed=0):
    rng = np.random.default_rng(seed)
    return Model(rng.dirichlet(np.ones(states)), rng.dirichlet(np.ones(states), states), rng.dirichlet(np.ones(tokens), states).T.copy())


def paths(model, text):
    """Probability of the text along every sequence of states."""
    for path in product(range(len(model.start)), repeat=len(text)):
        p = model.start[path[0]] * model.emit[text[0], path[0]]
        for a, b, token in zip(path, path[1:], text[1:]):
            p *= model.move[a, b] * model.emit[token, b]
        yield path, p


def test_likelihood_and_expected_counts_equal_sums_over_all_paths():
    model, texts = random_model(3, 4), [[0, 1, 2, 3, 3], [2], [1, 1, 0]]
    tokens, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
    starts = np.cumsum(lengths) - lengths
    totals = [sum(p for _, p in paths(model, t)) for t in texts]
    assert model.log10_likelihood(tokens, starts, lengths) == pytest.approx(np.log10(totals))
    move, emit = np.zeros((3, 3)), np.zeros((4, 3))
    for text, total in zip(texts, totals):
        for path, p in paths(model, text):
            for a, b in zip(path, path[1:]):
                move[a, b] += p / total
            for token, state in zip(text, path):
                emit[token, state] += p / total
    found = Expected(model)
    found.add(tokens, starts, lengths, np.ones(3, bool))
    assert found.move == pytest.approx(move, abs=1e-5) and found.emit == pytest.approx(emit, abs=1e-5)


@pytest.mark.parametrize("words", [3, 1000])
def test_scores(documents, words):
    train = [f"{'the cat sat on a mat ' * (1 + i % 3)}w{i}" if i % 2 else f"{'der hund lag im haus ' * (1 + i % 4)}" for i in range(60)]
    texts = [*train, "The cat sat", "der HUND new", "", None, "haus cat haus cat haus cat haus cat"]
    docs = documents(texts).withColumn("n", F.lit("x")).withColumn("score", F.lit("y"))
    rows = {r.doc_id: r for r in scored(docs, "doc_id >= 60", states=3, words=words).collect()}
    counts = Counter(w for t in train for w in [*t.lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        own, r = [*(text or "").lower().split(), None], rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own))
        assert r.held_out == (i >= 60) and r.score < 0
    if words > 3:
        assert rows[60].score > rows[60].base_score


def test_rare_words_belong_to_states(documents):
    """A word that no task holds in its model is still likelier in the company it had in training."""
    kinds = [" ".join(f"{often} {often} {letter}{(i * k) % 11}" for k in range(1, 9)) for i in range(40) for often, letter in (("the", "a"), ("der", "b"))]
    docs = documents([*kinds, "the the a1 the the a2 the the a3", "the the b1 the the b2 the the b3"])
    rows = {r.doc_id: r for r in scored(docs, "doc_id >= 80", states=4, passes=8, words=3).collect()}
    assert rows[80].score - rows[80].base_score > rows[81].score - rows[81].base_score + 0.5


def test_probabilities_of_rare_words_add_up_to_one():
    rng = np.random.default_rng(1)
    sums = rng.exponential(3, (500, 4)).astype(np.float16).astype(np.float64)
    seen = rng.integers(0, 9, 500)
    shares = rare_shares(np.vstack([sums, np.zeros(4)]), np.append(seen, 0), sums.sum(axis=0), float(seen.sum()), 500)
    assert shares.sum(axis=0) == pytest.approx(np.ones(4), abs=1e-12)


def test_repeated_rows_and_rows_without_an_id(documents):
    docs = documents([(1, "a b a"), (1, "a b a"), (None, "a b a"), (None, None), (2, "c")])
    rows = scored(docs, "doc_id = 2", states=2).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.held_out) for r in rows) == [(0, 1, False), (0, 4, False), (1, 4, False), (1, 4, False), (2, 2, True)]


def test_empty_tables(documents):
    assert scored(documents([]), "false").collect() == []
    assert len(scored(documents(["a b"]), "true").collect()) == 1
