"""Removal of long passages that repeat across documents, on a compacted de Bruijn graph of words.

The graph's edges are all runs of ``window`` consecutive words. Two edges follow each
other if they overlap in all but one word. Millions of edges per passage would be
shuffled one by one, so they are compacted first:

* an edge belongs to the anchor with the smallest hash among the short word runs in it.
  The same edge has the same anchor in every document;
* neighbouring edges of one anchor form a path. A path is named by a 128-bit digest of
  the words at its source coordinates, so equal names mean equal text;
* joins on (anchor, path) find the first document of every path. All later documents
  repeat each of its edges, whatever else happens at the anchor;
* an anchor reached by different paths is a branch: a passage begins, ends or was edited
  there. Only the first document of each such path still has open edges, and only those
  are compared one by one, again by a digest of their words at the source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.columns import unused
from eddy.llm.staging import staged
from eddy.llm.words import WordHashes, gram_hashes, pieces, sliding_min, texts

#: Tells rows apart, also such as share an id. Rows that agree in both have the same spans.
KEY = ["doc_id", "text_key"]
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def span_digests(words: list[bytes], starts: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """128-bit digest of the words, joined by one space, of each span of a text."""
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    begins = np.concatenate([[0], ends])
    spans = zip(begins[starts].tolist(), (ends[starts + lengths - 1] - 1).tolist())
    return [xxhash.xxh3_128_digest(joined[a:b]) for a, b in spans]


def paths(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """Paths of every text: anchor, path (digest), doc_id, text_key, start (first word), edges (their number)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for piece in pieces(batches, "text"):
            columns: list[list] = [[], [], [], [], [], []]
            for doc_id, key, text in zip(*(piece.column(c).to_pylist() for c in KEY), texts(piece, "text")):
                words = text.split()
                if len(words) < window:
                    continue
                least = sliding_min(gram_hashes(hashes.of(words), anchor), window - anchor + 1)
                starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
                edges = np.diff(np.append(starts, len(least)))
                columns[0].append(least[starts].view(np.int64))
                columns[1] += span_digests(words, starts, edges + window - 1)
                columns[2].append(np.full(len(starts), doc_id))
                columns[3].append(np.full(len(starts), key))
                columns[4].append(starts)
                columns[5].append(edges)
            if columns[1]:
                numbers = [pa.array(np.concatenate(columns[i]).astype(t)) for i, t in ((0, "i8"), (2, "i8"), (3, "i8"), (4, "i4"), (5, "i4"))]
                numbers.insert(1, pa.array(columns[1], pa.binary()))
                yield pa.record_batch(numbers, ["anchor", "path", *KEY, "start", "edges"])

    return docs.mapInArrow(run, "anchor long, path binary, doc_id long, text_key long, start int, edges int")


def spans_per_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(KEY).agg(F.collect_list(F.struct("start", "edges")).alias("spans"))


def open_edges(docs: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """Single edges of the given spans: edge (digest), doc_id, text_key, start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            for doc_id, key, text, found in zip(*(piece.column(c).to_pylist() for c in KEY), texts(piece, "text"), piece.column("spans")):
                first, count = (found.values.field(i).to_numpy() for i in (0, 1))
                starts = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                edges = pa.array(span_digests(text.split(), starts, np.full(len(starts), window)), pa.binary())
                columns = [edges, *(pa.array(np.full(len(starts), x)) for x in (doc_id, key)), pa.array(starts.astype("i4"))]
                yield pa.record_batch(columns, ["edge", *KEY, "start"])

    rows = docs.dropDuplicates(KEY).join(spans_per_document(spans), KEY).select(*KEY, "text", "spans")
    return rows.mapInArrow(run, "edge binary, doc_id long, text_key long, start int")


def repeated_spans(
    docs: DataFrame, window: int = 50, anchor: int = 12, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where documents repeat ``window`` or more words of a document with a smaller id.

    Returns doc_id, text_key (XXH64 of the text), start and edges: each of the ``edges`` word runs of length ``window``
    beginning at word ``start`` and after also begins in a smaller document. Spans of one
    document may touch or overlap. Repeats within one document do not count. Null, empty
    and short texts have none, and rows without an id take no part. Rows that share an id are
    each compared with smaller ids, never with each other. ``anchor`` is the length of the anchors and changes no result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")).where("doc_id is not null")
    found = staged(paths(rows, window, anchor), "paths")
    first = found.groupBy("anchor", "path").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    first = staged(first, "first-documents")
    branches = first.groupBy("anchor").agg(F.min("first").alias("low"), F.max("first").alias("high")).where("low < high")
    known = first.join(branches.select("anchor", F.lit(True).alias("branch")), "anchor", "left")
    known = known.where("branch or first < last").select("anchor", "path", "first", "branch")
    marked = found.join(known, ["anchor", "path"]).where("branch or doc_id > first")
    marked = staged(marked.select(*KEY, "start", "edges", (F.col("doc_id") > F.col("first")).alias("whole")), "marked")

    edges = staged(open_edges(rows, marked.where("not whole"), window), "edges")
    owners = edges.groupBy("edge").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    owners = staged(owners, "edge-owners")  # read anew, so that the join below can split an edge with very many rows
    single = edges.join(owners, "edge").where("doc_id > first").select(*KEY, "start", F.lit(1).alias("edges"))
    return marked.where("whole").select(*KEY, "start", "edges").union(single)


def cut(text: bytes, spans: pa.Scalar, window: int) -> tuple[bytes, int, int]:
    """The text without the words that the spans cover, its words before, and how many went.

    A word goes with the white space after it; all else stays as it was.
    """
    if not spans.is_valid:
        return text, len(text.split()), 0
    begins = np.fromiter((m.start() for m in WORD.finditer(text)), np.int64)
    start, edges = (spans.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
    depth = np.zeros(len(begins) + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, start + edges + window - 1, -1)
    gone = np.cumsum(depth[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    at = [0, *np.append(begins, len(text))[turns].tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(at[::2], at[1::2])), len(begins), int(gone.sum())


def without_repeats(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text", counts: tuple[str, str] = ("n_words", "n_removed")
) -> DataFrame:
    """``docs`` with repeated passages cut from the text, plus the number of words before and of those removed.

    ``counts`` names the two new columns; columns of the input with these names are
    replaced. The first document holding a passage keeps it. All rows stay, also one that
    loses all its words. A null text stays null. See :func:`repeated_spans` for what counts.
    """

    def run(text: pa.Array, spans: pa.Array) -> pa.Array:
        batch = pa.record_batch([text, spans], ["text", "spans"])
        rows = ([cut(t, s, window) for t, s in zip(texts(p, "text"), p.column("spans"))] for p in pieces([batch], "text"))
        return pa.concat_arrays([pa.array([], CUT), *(pa.array(r, CUT) for r in rows)])

    name = unused("own", docs)
    own = F.col(name)
    found = spans_per_document(repeated_spans(docs, window, id_col=id_col, text_col=text_col)).select(F.struct("*").alias(name))
    rows = docs.join(found, (F.col(id_col) == own["doc_id"]) & (F.xxhash64(text_col) == own["text_key"]), "left")
    rows = rows.withColumn(name, F.arrow_udf(run, "text string, n_words long, n_removed long")(F.col(text_col), own["spans"]))
    text = F.when(F.col(text_col).isNotNull(), own["text"])
    return rows.withColumns({text_col: text, counts[0]: own["n_words"], counts[1]: own["n_removed"]}).drop(name)


CUT = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
