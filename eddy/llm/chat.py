"""Training text from chat logs: events are folded into final messages, then rendered with a loss mask.

An event log holds what a chat service recorded: ``start`` (of a message, with its role),
``delta`` (streamed text to append), ``edit`` (new text in place of the old),
``regenerate`` (the text so far is void) and ``delete``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def fold(events: DataFrame) -> DataFrame:
    """Final messages of ``events(conv_id, turn, message, seq, kind, role, text)``.

    Events of a message apply in the order of ``seq``; one delivered twice counts once.
    The text is what was appended since the last edit or regeneration. Deleted messages
    are left out. Logs are dealt out by ranges of conversations; a long conversation is cut
    between messages, so it spreads over many tasks. A null text adds nothing; a message
    whose role is never given has none.
    """
    events = events.repartitionByRange("conv_id", "turn", "message")
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "turn", "message").agg(F.array_sort(F.collect_set(event)).alias("log"))
    void = F.array_max(F.transform(F.filter("log", lambda e: e["kind"].isin("edit", "regenerate")), lambda e: e["seq"]))
    log = log.withColumn("void", void)
    valid = F.filter("log", lambda e: F.col("void").isNull() | (e["seq"] >= F.col("void")))
    return log.where(~F.exists("log", lambda e: F.coalesce(e["kind"] == "delete", F.lit(False)))).select(
        "conv_id",
        "turn",
        "message",
        F.try_element_at(F.filter("log", lambda e: e["role"].isNotNull()), F.lit(1))["role"].alias("role"),
        F.array_join(F.transform(valid, lambda e: e["text"]), "").alias("text"),
    )


def escaped(text: Column) -> Column:
    """The text with a backslash more inside every ``<|``, ``<\\|``, ...: no control string is left, and none is lost."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def render(messages: DataFrame) -> DataFrame:
    """``messages`` plus ``formatted`` and the span [loss_start, loss_end) of it to learn from, in characters.

    A conversation's training text is its ``formatted`` parts in the order of turn and
    message. Only assistant texts are learnt, without their marks; other spans are empty.
    A null role or text is an empty one. Line feeds in roles are escaped like marks in texts.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    role = escaped(role)
    text = escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(OPEN), role, F.lit("\n"))
    end = F.length(head) + F.when(F.col("role") == "assistant", F.length(text)).otherwise(0)
    return messages.withColumns(
        {"formatted": F.concat(head, text, F.lit(CLOSE)), "loss_start": F.length(head), "loss_end": end}
    )


class Reader:
    """Reads one conversation's training text as it streams by, knowing only the marks and the loss mask."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.rest = conv_id, ""
        self.n_turns = self.loss_chars = self.chars = 0
        self.turns, self.learnt = hashlib.sha256(), hashlib.sha256()

    def read(self, part: str, loss_start: int, loss_end: int) -> None:
        """Take in the next part of the text; the span of it to learn from counts from its own beginning."""
        learnt = plain(part[loss_start:loss_end])
        self.loss_chars += len(learnt)
        self.learnt.update(learnt.encode())
        self.chars += len(part)
        self.rest += part
        at = 0
        while self.rest.startswith(OPEN, at) and (end := self.rest.find(CLOSE, at)) >= 0:
            role, _, text = self.rest[at + len(OPEN) : end].partition("\n")
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], plain(role))
            self.turns.update(f"{role}\n{plain(text)}\n".encode())
            self.n_turns += 1
            at = end + len(CLOSE)
        self.rest = self.rest[at:]

    def result(self) -> tuple:
        if self.rest:
            raise ValueError(f"conversation {self.conv_id} has text outside of its turns: {self.rest[:80]!r}")
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learnt.hexdigest(), self.chars


def plain(text: str) -> str:
    """The text before :func:`escaped`."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


DIGESTS = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def digests(messages: DataFrame) -> DataFrame:
    """Per conversation, what its training text says when read back: turns, text to learn, and SHA-256 of both.

    The rendered ``messages(conv_id, turn, message, role, text)`` of a conversation stream by in
    order as one text, and turns are found in it by their marks alone: a mark forged by a
    message would count as a turn. ``turns_sha256`` covers role, line feed, text and line feed
    of every turn. A digest is serial, so one task reads a conversation; it holds one message
    at a time. Messages of one turn follow each other by role and text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, *part in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now.conv_id != conv_id:
                    done += [now.result()] if now else []
                    now = Reader(conv_id)
                now.read(*part)
            yield table(done)
        yield table([now.result()] if now else [])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(DIGESTS)], schema=DIGESTS)

    rows = render(messages).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "message")
    kinds = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(run, kinds)
