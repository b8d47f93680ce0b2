"""Near-duplicate documents by SimHash fingerprints that meet at the words of a covering code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.columns import unused
from eddy.llm.components import components
from eddy.llm.staging import staged
from eddy.llm.words import pieces, texts

SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash: a bit is set if over half of the shingles' hashes have it. Text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs), np.dtype(">u8"))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i : i + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row, over its whole text with A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = [fingerprint(t, shingle) for t in texts(piece, "text")]
            yield pa.record_batch([piece.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def flips_by_syndrome(reach: int) -> list[np.ndarray]:
    """For each syndrome of the Hamming code of length 63, the patterns of up to ``reach`` bits that cancel it.

    Bit i of a fingerprint has parity column i for i = 1 to 63; bit 0 is not part of the code.
    """
    found: list[list[int]] = [[] for _ in range(64)]
    for weight in range(reach + 1):
        for bits in combinations(range(1, 64), weight):
            syndrome = pattern = 0
            for bit in bits:
                syndrome ^= bit
                pattern |= 1 << bit
            found[syndrome].append(pattern)
    return [np.array(patterns, np.uint64) for patterns in found]


def syndromes(prints: np.ndarray) -> np.ndarray:
    """XOR of the numbers of the set bits, from six parity masks."""
    masks = [sum(1 << i for i in range(64) if i >> row & 1) for row in range(6)]
    return sum((np.bitwise_count(prints & np.uint64(m)).astype(np.int64) & 1) << row for row, m in enumerate(masks))


def anchored(prints: DataFrame, max_bits: int) -> DataFrame:
    """Copies of each fingerprint, one for every code word (anchor) near enough to hold a link of it.

    The anchors are the words of the Hamming code of length 63, which has covering
    radius 1. Two fingerprints at most ``max_bits`` apart have a midpoint within half
    of that of both; the anchor next to the midpoint lies within 1 + ceil(max_bits / 2)
    of both. So the threshold counts half on either side, and two bits need 32 copies.
    An anchor can have no more members than there are points in that small ball,
    however many documents are alike.
    """
    flips = flips_by_syndrome(1 + (max_bits + 1) // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            of = syndromes(own)
            for syndrome in np.unique(of):
                members = own[of == syndrome]
                anchors = (members[:, None] ^ flips[syndrome]) & ~np.uint64(1)
                copies = np.repeat(members, anchors.shape[1])
                for i in range(0, len(copies), 1 << 18):
                    part = slice(i, i + (1 << 18))
                    columns = [pa.array(x[part].view(np.int64)) for x in (anchors.ravel(), copies)]
                    yield pa.record_batch(columns, ["anchor", "fingerprint"])

    return prints.mapInArrow(run, "anchor long, fingerprint long")


def linked_rows(anchors: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by anchor: the first row of the same anchor that each row is connected to."""
    ends: list[tuple[np.ndarray, np.ndarray]] = []
    at, step = np.arange(len(anchors)), 1
    while True:
        at = at[at + step < len(anchors)]
        at = at[anchors[at] == anchors[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        ends.append((near, near + step))
        step += 1
    label = np.arange(len(anchors))
    if ends:
        a, b = (np.concatenate(x) for x in zip(*ends))
        while (label[a] != label[b]).any():
            low = np.minimum(label[a], label[b])
            for end in (a, b):
                np.minimum.at(label, label[end], low)
                np.minimum.at(label, end, low)
            label = label[label]
    return label


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` apart, directly or in steps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((2, 0), np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(i).to_numpy().view(np.uint64) for i in range(2)])
            rows = np.concatenate([rest, rows], axis=1)
            whole = np.searchsorted(rows[0].view(np.int64), rows[0, -1:].view(np.int64)[0])
            rest = rows[:, whole:]
            yield found(rows[:, :whole])
        yield found(rest)

    def found(rows: np.ndarray) -> pa.RecordBatch:
        label = linked_rows(rows[0], rows[1], max_bits)
        moved = np.flatnonzero(label != np.arange(len(label)))
        pairs = np.unique(np.stack([rows[1][moved], rows[1][label[moved]]]), axis=1).view(np.int64)
        return pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return anchored(prints, max_bits).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per input row: doc_id, fingerprint (16 hex digits), component_id (the
    smallest doc_id of the group). Null and empty texts have fingerprint 0 and are linked
    like any other. Copies share one fingerprint, so only distinct ones are compared.
    An empty table gives an empty result; other columns are ignored.
    """
    rows = staged(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    groups = components(links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    members = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    owners = staged(members.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return rows.join(owners, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Columns stay as they are. Rows that repeat a doc_id count as copies of one document.
    Each row without a doc_id is a document of its own, ordered behind those with one.
    """
    key, last = unused("key", docs), F.lit(2**63 - 1) - F.monotonically_increasing_id()
    unnamed = staged(docs.where("doc_id is null").withColumn(key, last), "without-id")  # stored, so that keys stay the same
    keyed = docs.where("doc_id is not null").withColumn(key, F.col("doc_id").cast("long")).unionByName(unnamed)
    first = near_duplicates(keyed, shingle, max_bits, id_col=key).where("doc_id = component_id")
    first = first.select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).drop(key)
