"""Quality classifier: ordinal regression of graded ratings on hashed words, with ordered thresholds.

A text has one score, the sum of the weights of its features. Grade j or better has
probability ``sigmoid(score - threshold j)``, with the same weights for every j and
rising thresholds. The features are the distinct words and a few binned shares that
describe the text's shape; all are hashed into one vector of fixed length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.staging import staged
from eddy.llm.words import WordHashes, pieces, texts

SIZE = 1 << 18
UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
SPACED = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))


def features(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Positions in the weight vector: distinct words without punctuation, their beginnings, and binned shares.

    The shares count once for all texts and once for texts about as long. Beginnings of four and of six bytes stand for a word's other forms.
    """
    words = text.lower().translate(SPACED).split()
    distinct = set(words)
    size, count = max(1, len(text)), max(1, len(words))
    bits = len(words).bit_length()
    shape = (
        bits,
        int(20 * len(distinct) / count),
        min(20, size // count),
        *(int(40 * (size - len(text.translate(None, kind))) / size) for kind in (UPPER, PUNCTUATION, DIGITS)),
    )
    begins = {b"4=" + w[:4] for w in distinct} | {b"6=" + w[:6] for w in distinct if len(w) > 6}
    found = [*distinct, *begins, *(b"=%d=%d=%d" % (i, part, n) for i, part in enumerate(shape) for n in (0, bits))]  # "=" never stands in a word
    return (hashes.of(found) & np.uint64(SIZE - 1)).astype(np.int32)


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    """Shared weights and the rising thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, found: np.ndarray) -> np.ndarray:
        """Probability of grade 1 or better, 2 or better, and so on."""
        return sigmoid(self.weights[found].sum(dtype=np.float64) - self.thresholds)


def one_epoch(model: GradeModel, rows: list[tuple[np.ndarray, int]], rate: float, decay: float) -> GradeModel:
    """One pass of stochastic gradient ascent on the likelihood, with a step per weight that shrinks with its use."""
    weights, thresholds = model.weights.copy(), model.thresholds.copy()
    used = np.full(len(weights), 1e-2)
    for found, grade in rows:
        tails = np.concatenate([[1.0], sigmoid(weights[found].sum() - thresholds), [0.0]])
        slope = 1 - tails[grade] - tails[grade + 1]
        used[found] += slope * slope
        weights[found] += rate * (slope - decay * weights[found]) / np.sqrt(used[found])
        likely = max(1e-6, tails[grade] - tails[grade + 1])
        for j, sign in ((grade - 1, -1), (grade, 1)):
            if 0 <= j < len(thresholds):
                thresholds[j] += rate * sign * min(1.0, tails[j + 1] * (1 - tails[j + 1]) / likely)
        thresholds.sort()
    return GradeModel(weights, thresholds)


def fit(
    docs: DataFrame, grades: DataFrame, n_grades: int, max_rows: int = 20_000, epochs: int = 12, rate: float = 0.1, decay: float = 1e-3
) -> GradeModel:
    """Model of ``grades(doc_id, grade)``, learnt from at most ``max_rows`` of them, chosen by a hash of doc_id.

    Tasks each pass over their share of the rows; the driver averages their models after
    every pass. Rows with a null id, grade or text are left out. Without rows every grade
    is as likely as the thresholds' start makes it.
    """
    chosen = grades.where("doc_id is not null and grade is not null").select("doc_id", "grade")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rows)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for piece in pieces(batches, "text"):
            found = [features(t, hashes) for t in texts(piece, "text")]
            yield pa.record_batch([pa.array(found, pa.list_(pa.int32())), piece.column("grade")], ["found", "grade"])

    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # max_rows bounds it
    rows = rows.select("text", F.col("grade").cast("int")).mapInArrow(turn, "found array<int>, grade int")
    context = docs.sparkSession.sparkContext
    model = GradeModel(np.zeros(SIZE), np.linspace(-1, 1, n_grades - 1))
    rows = staged(rows.repartition(max(1, min(context.defaultParallelism, 16))), "graded")  # every pass reads these files as they are
    for epoch in range(epochs):
        now = context.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], step: float = rate / (1 + epoch)) -> Iterator[pa.RecordBatch]:
            data = [(f.values.to_numpy(), g.as_py()) for b in batches for f, g in zip(b.column(0), b.column(1))]
            if data:
                new = one_epoch(now.value, data, step, decay)
                packed = [new.weights.astype("f4").tobytes()], [new.thresholds.tobytes()], [len(data)]
                yield pa.record_batch([pa.array(x) for x in packed], ["weights", "thresholds", "n"])

        found = rows.mapInArrow(learn, "weights binary, thresholds binary, n long").collect()
        now.unpersist()
        if found:
            share = np.array([r.n for r in found]) / sum(r.n for r in found)
            mean = lambda c, t: sum(s * np.frombuffer(r[c], t) for s, r in zip(share, found))
            model = GradeModel(mean("weights", "f4").astype(np.float64), mean("thresholds", "f8"))
    return model


def graded(docs: DataFrame, model: GradeModel, result: str = "rating", text_col: str = "text") -> DataFrame:
    """``docs`` plus a struct column: expected_grade, and tails[j], the probability of grade j + 1 or better.

    A null text counts as an empty one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(text: pa.Array) -> pa.Array:
        hashes, kind = WordHashes(), pa.struct([("expected_grade", pa.float64()), ("tails", pa.list_(pa.float64()))])
        tails = [sent.value.tails(features(t, hashes)) for p in pieces([pa.record_batch([text], ["t"])], "t") for t in texts(p, "t")]
        return pa.array([(float(t.sum()), t.tolist()) for t in tails], kind)

    rate = F.arrow_udf(run, "expected_grade double, tails array<double>")
    return docs.withColumn(result, rate(F.col(text_col)))


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from 0/1 labels: 0 toxic, 1 not toxic but poor, 2 good. Rows with a null label have none."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    return labels.where("quality is not null and toxic is not null").select("doc_id", grade.alias("grade"))
