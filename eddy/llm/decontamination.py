"""Benchmark passages in training documents, found by streaming words through a suffix automaton of the items."""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.columns import unused
from eddy.llm.words import pieces, texts

#: Words as runs of letters, digits and all non-ASCII characters; A-Z count as a-z.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
NORMAL = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)

#: Item words in one automaton, about 100 MB in Python. A larger benchmark is spread over several: workers hold them
#: packed, at about 17 bytes a word, and unpack one at a time.
AUTOMATON_WORDS = 200_000

FOUND = pa.struct(
    [("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))]
)


class ItemAutomaton:
    """Suffix automaton of all items: each state stands for word runs that end at the same places in them.

    ``step[s]`` leads on by one word, ``size[s]`` is the longest run of the state, and
    ``link[s]`` the state of its longest suffix that occurs elsewhere too.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        ends = []
        for _, words in items:
            state = 0
            for word in words:
                state = self._follow(state, word)
            ends.append(state)
        #: Items by the state of a full window, and short items by the state of their whole text.
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for (item, words), end in zip(items, ends):
            if len(words) >= window:
                for _, state, length in self.matches(words, window):
                    self.windows.setdefault(self._window_state(state), set()).add(item)
            elif words:
                self.short.setdefault(self._holder(end, len(words)), []).append((len(words), item))
        self.least = min([window, *(n for found in self.short.values() for n, _ in found)])

    def _state(self, step: dict[bytes, int], link: int, size: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _follow(self, last: int, word: bytes) -> int:
        """State of the run ``last`` + ``word``, made if it is new."""
        if word in self.step[last]:
            return self._split(last, word)
        new, at = self._state({}, 0, self.size[last] + 1), last
        while at >= 0 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word)
        return new

    def _split(self, at: int, word: bytes) -> int:
        """State for exactly the suffixes up to ``at`` + ``word``, taken out of a larger one if need be."""
        to = self.step[at][word]
        if self.size[to] == self.size[at] + 1:
            return to
        part = self._state(dict(self.step[to]), self.link[to], self.size[at] + 1)
        self.link[to] = part
        while at >= 0 and self.step[at].get(word) == to:
            self.step[at][word] = part
            at = self.link[at]
        return part

    def _holder(self, state: int, length: int) -> int:
        while self.size[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _window_state(self, state: int) -> int:
        return self._holder(state, self.window)

    def matches(self, words: list[bytes], least: int) -> list[tuple[int, int, int]]:
        """(position, state, length) wherever the longest run ending there that an item holds has ``least`` words."""
        step, link, size, found, state, length = self.step, self.link, self.size, [], 0, 0
        for i, word in enumerate(words):
            to = step[state].get(word)
            while to is None and state:
                state = link[state]
                length = size[state]
                to = step[state].get(word)
            if to is None:
                continue
            state = to
            length += 1
            if length >= least:
                found.append((i, state, length))
        return found

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans [start, end) of all window occurrences, merged, and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for i, state, length in self.matches(words, self.least):
            width = 0
            if length >= self.window:
                width = self.window
                items |= self.windows.get(self._window_state(state), set())
            at = state if self.short else 0
            while at > 0:
                for n, item in self.short.get(at, ()):
                    if n <= length:
                        items.add(item)
                        width = max(width, n)
                at = self.link[at]
            if width:
                start = i + 1 - width
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, items


def automata(items: DataFrame, window: int, id_col: str, text_col: str, words: int = AUTOMATON_WORDS) -> Iterator[bytes]:
    """Packed automata over all items with an id, at least one; see :func:`unpacked`.

    Items are dealt by hash so that each automaton stays small. Each is built in a task of its own.
    """
    rows = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("item is not null")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(total // (4 * words) + 1)))

    def build(part: pa.Table) -> pa.Table:
        own = [(item, (text or "").encode().translate(NORMAL).split()) for item, text in zip(*(part[c].to_pylist() for c in ("item", "text")))]
        return pa.table({"automaton": pa.array([packed(ItemAutomaton(own, window))], pa.binary())})

    if not total:
        yield packed(ItemAutomaton([], window))
        return
    for row in dealt.groupBy("part").applyInArrow(build, "automaton binary").toLocalIterator():
        yield bytes(row.automaton)


def packed(automaton: ItemAutomaton) -> bytes:
    return zlib.compress(pickle.dumps(automaton), 1)


@lru_cache(maxsize=1)
def unpacked(data: bytes) -> ItemAutomaton:
    """The automaton of :func:`packed`; a process keeps only the last one."""
    return pickle.loads(zlib.decompress(data))


def item_matches(text: Column, found_in: list) -> Column:
    """Per text: n_words, spans of words found in items, and the items' ids; ``found_in`` are broadcast packed automata."""

    def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
        result: list[tuple[int, int]] = []
        for start, end in sorted(spans):
            if result and start <= result[-1][1]:
                start, end = result[-1][0], max(end, result.pop()[1])
            result.append((start, end))
        return result

    def run(text: pa.Array) -> pa.Array:
        found: list[tuple[int, list, set]] = [(0, [], set()) for _ in text]
        for part in found_in:
            automaton = unpacked(part.value)
            every = (t for p in pieces([pa.record_batch([text], ["text"])], "text") for t in texts(p, "text"))
            for i, t in enumerate(every):
                words = t.translate(NORMAL).split()
                spans, items = automaton.hits(words)
                found[i] = len(words), found[i][1] + spans, found[i][2] | items
        return pa.array([(n, merged(spans), sorted(items)) for n, spans, items in found], FOUND)

    kind = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"
    return F.arrow_udf(run, kind)(text)


def contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    limit_percent: int = 5,
    id_col: str = "item_id",
    text_col: str = "text",
    result: str = "benchmark",
) -> DataFrame:
    """``docs`` plus a struct column, named by ``result``: what each text shares with the benchmark items.

    Its fields are n_words, n_hit (words inside a run of ``window`` words that an item
    holds, or inside a shorter item's whole text), spans (of those words), items (ids,
    sorted as strings) and contaminated (n_hit is at least ``limit_percent`` of n_words).
    Texts are compared as lower-case words without punctuation. Null and empty texts have
    no words and are clean; items without an id or words match nothing. Documents are
    neither shuffled nor collected.
    """
    context = docs.sparkSession.sparkContext
    found_in = [context.broadcast(a) for a in automata(items, window, id_col, text_col)]
    found = item_matches(F.col(text_col), found_in)
    hit = F.aggregate(F.col(result)["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    found = docs.withColumn(result, found).withColumn(result, F.col(result).withField("n_hit", hit))
    n_hit, n_words = F.col(result)["n_hit"], F.col(result)["n_words"]
    over = (n_hit > 0) & (100 * n_hit >= limit_percent * n_words)
    return found.withColumn(result, F.col(result).withField("contaminated", over))


def clean_documents(docs: DataFrame, items: DataFrame, window: int = 13, limit_percent: int = 5) -> DataFrame:
    """``docs`` without those over the coverage limit; the others stay as they are, with their columns."""
    own = unused("matches", docs)
    return contamination(docs, items, window, limit_percent, result=own).where(~F.col(own)["contaminated"]).drop(own)


def without_spans(docs: DataFrame, items: DataFrame, window: int = 13, text_col: str = "text") -> DataFrame:
    """``docs`` with every span found in an item cut from the text, whatever its coverage."""

    def cut(text: bytes, spans: list[dict]) -> bytes:
        words = [m.span() for m in WORD.finditer(text)] if spans else []
        kept, at = [], 0
        for span in spans or ():
            kept.append(text[at : words[span["start"]][0]])
            at = words[span["end"] - 1][1]
        return b"".join([*kept, text[at:]])

    def run(text: pa.Array, spans: pa.Array) -> pa.Array:
        raw = text.cast(pa.binary()).to_pylist()
        return pa.array([t and cut(t, s) for t, s in zip(raw, spans.to_pylist())], pa.binary()).cast(pa.string())

    own = unused("matches", docs)
    found = contamination(docs, items, window, text_col=text_col, result=own)
    cleaned = F.arrow_udf(run, "string")(F.col(text_col), F.col(own)["spans"])
    return found.withColumn(text_col, cleaned).drop(own)
