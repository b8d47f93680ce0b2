"""Prefix tree against a plain one, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from eddy.llm import prefix_tree as tree

SCHEMA = "conv_id long, turn long, role string, text string, conv int, node string"


def plain(talks: dict[int, list[tuple[str, str]]]):
    members: dict[tuple, list[int]] = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    found = set()
    for seq, convs in members.items():
        below = [s for s in members if s[: len(seq)] == seq]
        inner = {s[:-1] for s in members if s}
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(seq))
        saved = sum((len(members[s]) - 1) * len(s[-1][1]) for s in below if s)
        found.add((
            min(convs), len(seq), min(members[seq[:-1]]) if seq else None, len(convs), sum(len(s) == len(seq) + 1 for s in below),
            sum(s not in inner for s in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


def check(spark, talks, bare=()):
    rows = [(c, t, r or None, x or None, 1, "") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    listed = spark.createDataFrame([(c,) for c in bare], "conv_id long")
    found = tree.prefix_tree(spark.createDataFrame(rows, SCHEMA), listed).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain(talks | {c: [] for c in bare})


@pytest.mark.parametrize("small", [1, 6])
def test_random_conversations(spark, monkeypatch, small):
    monkeypatch.setattr(tree, "SMALL", small)
    rng = random.Random(small)
    talks: dict[int, list[tuple[str, str]]] = {}
    for i in rng.sample(range(1000), 60):
        base = rng.choice([[], *talks.values()])
        talks[i] = base[: rng.randrange(9)] + [(rng.choice(["user", ""]), rng.choice(["", "a", "é😀", "ab"])) for _ in range(rng.randrange(1, 5))]
    check(spark, talks, bare=[2000, 2001])


def test_one_long_conversation_and_its_copies(spark, monkeypatch):
    monkeypatch.setattr(tree, "SMALL", 4)
    monkeypatch.setattr(tree, "assign_segments", lambda df, keys, order: assign(df, keys, order, segment_rows=7))
    turns = [("user", str(i % 3)) for i in range(40)]
    check(spark, {5: turns, 3: turns, 9: turns[:20], 1: turns[:20] + [("user", "other")]})


assign = tree.assign_segments


def test_only_bare_conversations_and_none(spark):
    check(spark, {}, bare=[7, 8])
    check(spark, {})
