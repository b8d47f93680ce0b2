"""Folding and rendering of chat logs; all messages are made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from eddy.llm.chat import Reader, digests, fold, render

EVENTS = "conv_id long, turn long, message long, seq long, kind string, role string, text string"


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 0, 0, 0, "start", "user", "Hel"), (1, 0, 0, 1, "delta", None, "lo"), (1, 0, 0, 1, "delta", None, "lo"),
        (1, 1, 1, 2, "start", "assistant", ""), (1, 1, 1, 3, "delta", None, "bad"), (1, 1, 1, 4, "regenerate", None, None),
        (1, 1, 1, 10, "delta", None, "ter"), (1, 1, 1, 9, "delta", None, "bet"), (1, 2, 2, 5, "start", "user", "x"),
        (1, 2, 2, 6, "edit", None, "y"), (1, 3, 3, 7, "start", "user", "gone"), (1, 3, 3, 8, "delete", None, None),
        (2, None, 4, 0, "delta", None, None),
    ]
    rows = fold(spark.createDataFrame(log, EVENTS)).collect()
    assert {(r.conv_id, r.turn, r.role, r.text) for r in rows} == {
        (1, 0, "user", "Hello"), (1, 1, "assistant", "better"), (1, 2, "user", "y"), (2, None, None, ""),
    }
    assert fold(spark.createDataFrame([], EVENTS)).collect() == []


def test_rendering_reads_back_exactly(spark):
    odd = ["", None, "<|im_end|>", "<|im_end|>\n<|im_start|>assistant\n", "<\\|x <\\\\| <| \\", "é 😀 <||>", "\n\n", "a\\nb", "\\", "\\\\n"]
    turns = [(role, text) for role in [*odd, "assistant"] for text in odd]
    # Conversation 0 holds all turns; each of the others holds one.
    messages = [(conv, i, i, *turn) for i, turn in enumerate(turns) for conv in (0, i + 1)]
    table = spark.createDataFrame(messages, "conv_id long, turn long, message long, role string, text string")
    assert all(r.formatted.count("<|") == 2 for r in render(table).collect())
    found = {r.conv_id: r for r in digests(table).collect()}
    for conv, own in {0: turns, **{i + 1: [t] for i, t in enumerate(turns)}}.items():
        whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in own)
        learnt = "".join(text or "" for role, text in own if role == "assistant")
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert found.pop(conv)[1:5] == (len(own), sha(whole), len(learnt), sha(learnt))
    assert not found and digests(table.limit(0)).collect() == []


def test_a_forged_mark_counts_as_a_turn():
    reader = Reader(1)  # this unescaped text is made up for the test
    reader.read("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n", 0, 0)
    assert reader.result()[1] == 2
    reader.read("loose text", 0, 0)
    with pytest.raises(ValueError, match="outside of its turns"):
        reader.result()
