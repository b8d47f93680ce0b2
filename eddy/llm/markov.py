"""Hidden Markov language model: trained by Baum-Welch over all documents, scoring by the exact forward recursion.

Every word has emission probabilities of its own in every state. Those of the most
frequent words are part of the model that all tasks receive, which has a fixed size.
Those of all other words, the rare ones, stay spread over the cluster: after each pass,
every block of texts sends what it expects of its rare words to the tasks that add them
up by word, and gets back the sums over all blocks.

Training cuts texts of over 256 tokens into pieces, each starting from the states usual in
the middle of a text; the step from one piece to the next is not counted. Scoring always
follows a whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.packing import packed, packed_rising, unpacked, unpacked_rising
from eddy.llm.staging import removed, staged, stored
from eddy.llm.words import pieces, texts

#: The token after a text's last word; a space cannot be part of a word.
END = b" "
#: Tokens of a text that one training sequence holds; a longer text is several in a row.
STRETCH = 256
#: Weight of a rare word's overall share beside its share in a state, so that few occurrences do not tie it to one.
EVEN = 0.2
#: Expected occurrences are counted in such parts of one.
PART = 256
#: Frequent words whose counts travel together from the tasks that expect them.
TOGETHER = 64


def token_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all tokens of ``docs(text)``, counted inside tasks before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        pack = lambda: pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for piece in pieces(batches, "text"):
            for text in texts(piece, "text"):
                counts.update(text.lower().split())
            counts[END] += piece.num_rows
            if len(counts) > 1_000_000:
                yield pack()
                counts.clear()
        yield pack()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """States' start, transition and emission probabilities; emissions by token id, one row each."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def of(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, usual: np.ndarray) -> Model:
        """Probabilities from expected counts; ``usual`` token shares fill in for what a state has hardly seen."""
        share = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
        return cls(share(start + 1, 0), share(move + 1, 1), share(share(emit + 1e-9, 0) * emit.sum(0) + 20 * usual[:, None], 0))

    def log10_likelihood(self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Of whole sequences inside ``tokens``: all advance together, longest first, scaled at every step."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, total = starts[order], lengths[order], np.zeros(len(order))
        live = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right") if len(order) else []
        state = np.broadcast_to(self.start, (len(order), len(self.start)))
        for t, n in enumerate(live):
            state = (state[:n] @ self.move if t else state[:n]) * self.emit[tokens[starts[:n] + t]]
            scale = state.sum(axis=1)
            state = state / scale[:, None]
            total[:n] += np.log10(scale)
        result = np.empty(len(order))
        result[order] = total
        return result


class Expected:
    """Expected counts of one Baum-Welch pass, gathered over sequences of up to ``STRETCH`` tokens."""

    def __init__(self, model: Model):
        self.model = model
        self.start, self.move, self.emit = (np.zeros(x.shape) for x in (model.start, model.move, model.emit))
        self.rest = np.linalg.matrix_power(model.move, 64)[0]  # states to expect in the middle of a text

    def add(self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray, opens: np.ndarray) -> None:
        """Sequences of one length class, forward and backward; ``opens`` marks those that begin a text."""
        model, longest, n = self.model, lengths.max(), len(starts)
        steps = np.arange(longest)[:, None]
        inside = steps < lengths
        ids = tokens[np.where(inside, starts + steps, 0)]
        likely = model.emit.astype("f4")[ids]
        likely[~inside] = 1  # past its end, a sequence goes on without evidence
        move = model.move.astype("f4")
        ahead = np.empty_like(likely)
        scale = np.empty((longest, n, 1), "f4")
        state = np.where(opens[:, None], model.start, self.rest).astype("f4")
        for t in range(longest):
            state = (state @ move if t else state) * likely[t]
            scale[t] = state.sum(axis=1, keepdims=True)
            state = ahead[t] = state / scale[t]
        back = np.ones_like(state)
        for t in range(longest - 1, -1, -1):
            if t < longest - 1:
                seen = likely[t + 1] * back / scale[t + 1]
                self.move += move * ((ahead[t] * inside[t + 1][:, None]).T @ seen)
                back = seen @ move.T
            ahead[t] *= back
        self.start += ahead[0][opens].sum(axis=0)
        flat = ids[inside]
        for k in range(ahead.shape[2]):
            self.emit[:, k] += np.bincount(flat, ahead[:, :, k][inside], len(self.emit))


def stretches(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and opening mark of all stretches of texts that lie one after another."""
    parts = -(-lengths // STRETCH)
    text = np.repeat(np.arange(len(lengths)), parts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    begins = (np.cumsum(lengths) - lengths)[text] + number * STRETCH
    return begins, np.minimum(STRETCH, lengths[text] - number * STRETCH), number == 0


def rare_shares(sums: np.ndarray, seen: np.ndarray, totals: np.ndarray, inside: float, count: int) -> np.ndarray:
    """Probability of each rare word in every state, given that some rare word comes.

    ``sums`` has the expected occurrences per word and state, ``totals`` their sums over all
    ``count`` rare words; ``seen`` has the occurrences in training and ``inside`` their sum.
    Every word gets 0.1 on top, and so does a single unseen one; with it, each state's
    probabilities add up to one.
    """
    free = 0.1 * (count + 1)
    return (1 - EVEN) * (sums + 0.1) / (totals + free) + EVEN * (seen[:, None] + 0.1) / (inside + free)


@dataclass
class Rare:
    """What a pass found out about all rare words together."""

    totals: np.ndarray
    inside: float
    count: int


@dataclass
class Block:
    """Texts of one block: token ids in a row, rare words numbered behind the frequent ones in the order of ``words``."""

    number: int
    lengths: np.ndarray
    held_out: np.ndarray
    tokens: np.ndarray
    words: np.ndarray  # hashes of the rare words, those of one part together
    seen: np.ndarray  # how often each rare word occurs in training
    shares: np.ndarray  # a rare word's probability in each state, given that a rare word comes

    @classmethod
    def all(cls, batches: Iterator[pa.RecordBatch], states: int, rare: Rare | None = None) -> Iterator[tuple[Block, dict]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                lengths, n = np.array(row["lengths"], np.int64), row["n_words"]
                seen, shares = np.zeros(n, np.int64), np.ones((n, states))  # before the first pass, all states treat rare words alike
                if rare:
                    answers = row.get("answers") or []
                    seen = np.concatenate([seen[:0], *(unpacked(a["seen"], a["n"]) for a in answers)])
                    sums = np.concatenate([np.zeros((0, states)), *(unpacked(a["sums"], a["n"], states) / PART for a in answers)])
                    shares = rare_shares(sums, seen, rare.totals, rare.inside, rare.count)
                yield cls(
                    row["block"], lengths, np.array(row["held_out"], bool), unpacked(row["tokens"], int(lengths.sum())),
                    unpacked_rising(row["words"], n), seen, shares,
                ), row

    def model(self, model: Model) -> Model:
        """The model with an emission row for each rare word of this block in place of the common one."""
        return Model(model.start, model.move, np.concatenate([model.emit[:-1], model.emit[-1] * self.shares]))


def expected_counts(blocks: DataFrame, model: Model, rare: Rare | None, frequent: int, parts: int) -> DataFrame:
    """What a pass expects, packed: rare words by part and block, everything else in parts below zero."""
    states, sent = len(model.start), blocks.sparkSession.sparkContext.broadcast((model, rare))
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    names = ["part", "block", "n", "words", "seen", "sums"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rare = sent.value
        total = np.zeros((1 + states + frequent + 1, states))
        for block, _ in Block.all(batches, states, rare):
            found = Expected(block.model(model))
            starts, sizes, opens = stretches(block.lengths)
            text = np.repeat(np.arange(len(block.lengths)), -(-block.lengths // STRETCH))
            order = np.argsort(sizes, kind="stable")
            order = order[~block.held_out[text[order]]]
            for some in np.array_split(order, len(order) // 512 + 1):
                if len(some):
                    found.add(block.tokens, starts[some], sizes[some], opens[some])
            own = found.emit[frequent:]
            total += np.concatenate([found.start[None], found.move, found.emit[:frequent], own.sum(axis=0)[None]])
            if len(own):
                learnt = block.tokens[np.repeat(~block.held_out, block.lengths)]
                seen = np.bincount(learnt[learnt >= frequent] - frequent, minlength=len(own))
                own = np.rint(PART * own).astype(np.int64)
                part = (block.words % np.uint64(parts)).astype(np.int64)
                cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
                rows = [(part[a], block.number, b - a, packed_rising(block.words[a:b]), packed(seen[a:b]), packed(own[a:b])) for a, b in zip(cuts, cuts[1:])]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        if total.any():
            total = np.rint(PART * total).astype(np.int64)
            rows = [(-1 - i, None, len(total[a : a + TOGETHER]), None, None, packed(total[a : a + TOGETHER])) for i, a in enumerate(range(0, len(total), TOGETHER))]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return blocks.mapInArrow(run, "part int, block long, n int, words binary, seen binary, sums binary")


def train_once(blocks: DataFrame, model: Model, rare: Rare | None, usual: np.ndarray, parts: int, inside: float, count: int) -> tuple[Model, Rare, DataFrame, str]:
    """One Baum-Welch pass: the new model, the totals of rare words, and a stored table of their sums for each block."""
    states, size = len(model.start), 1 + len(model.start) + len(usual)
    names = ["part", "block", "n", "seen", "sums", "totals"]
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.float64())]

    def add_up(asked: pa.Table) -> pa.Table:
        part, given, lengths = asked["part"][0].as_py(), asked["sums"].to_pylist(), asked["n"].to_pylist()
        if part < 0:
            rows = [(part, None, None, None, None, sum(unpacked(x, n * states) for x, n in zip(given, lengths)) / PART)]
        else:
            lists = map(unpacked_rising, asked["words"].to_pylist(), lengths)
            words, own = np.unique(np.concatenate(list(lists)), return_inverse=True)
            seen, sums = np.zeros(len(words), np.int64), np.zeros((len(words), states), np.int64)
            places = [own[end - n : end] for end, n in zip(np.cumsum(lengths), lengths)]
            for at, times, some in zip(places, asked["seen"].to_pylist(), given):  # a block names each word once
                seen[at] += unpacked(times, len(at))
                sums[at] += unpacked(some, len(at), states)
            rows = [(part, b, len(at), packed(seen[at]), packed(sums[at]), None) for b, at in zip(asked["block"].to_pylist(), places)]
            rows.append((part, None, None, None, None, sums.sum(axis=0) / PART))
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    found = expected_counts(blocks, model, rare, len(usual) - 1, parts).groupBy("part").applyInArrow(
        add_up, "part int, block long, n int, seen binary, sums binary, totals array<double>"
    )
    found, path = stored(found, "expected")
    counts = np.zeros((size, states))
    for r in found.where("part < 0").select("part", "totals").collect():  # the model's own size
        at = (-1 - r.part) * TOGETHER
        counts[at : at + TOGETHER] = np.reshape(r.totals, (-1, states))
    sums = found.where("part >= 0 and block is null").select(F.posexplode("totals").alias("state", "sum")).groupBy("state").agg(F.sum("sum").alias("sum"))
    totals = np.zeros(states)
    for r in sums.collect():
        totals[r.state] = r["sum"]
    answers = found.where("block is not null").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "n", "seen", "sums"))).alias("answers"))
    return Model.of(counts[0], counts[1 : 1 + states], counts[1 + states :], usual), Rare(totals, inside, count), answers, path


def first_model(blocks: DataFrame, usual: np.ndarray, states: int, common: int = 512) -> Model:
    """States begin as classes of common words that have alike neighbours (counted over the training texts)."""
    common = min(common, len(usual))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(common * common, np.int64)
        for block, _ in Block.all(batches, states):
            tokens = np.minimum(block.tokens[np.repeat(~block.held_out, block.lengths)], len(usual) - 1)
            near = (tokens[:-1] < common) & (tokens[1:] < common)
            total += np.bincount(tokens[:-1][near].astype(np.int64) * common + tokens[1:][near], minlength=common * common)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["pair", "n"])

    pairs = blocks.coalesce(2 * blocks.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, "pair long, n long")
    table = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()  # common ** 2 rows at most
    near = np.zeros(common * common)
    near[table["pair"].to_numpy(dtype=np.int64)] = table["n"].to_numpy(dtype=np.float64)
    near = near.reshape(common, common)
    look = np.sqrt(np.concatenate([near, near.T], axis=1))
    look /= np.linalg.norm(look, axis=1, keepdims=True) + 1e-9
    centres = [look[0]]
    for _ in range(states - 1):
        centres.append(look[np.argmin(np.max(look @ np.array(centres).T, axis=1) + 1e-6 * np.arange(common))])
    for _ in range(20):
        own = np.argmax(look @ np.array(centres).T, axis=1)
        centres = [c if not (own == k).any() else (m := look[own == k].mean(0)) / (np.linalg.norm(m) + 1e-9) for k, c in enumerate(centres)]
    emit = np.repeat(usual[:, None], states, axis=1) * 1e4
    top = min(common, len(usual))
    emit[:top] *= np.where(own[:top, None] == np.arange(states), 3.0, 0.3)
    return Model.of(np.zeros(states), 10 * np.eye(states), emit, usual)


def most_frequent(counts: DataFrame, most: int) -> list:
    """Rows of ``counts`` from a frequency on, chosen so that there are ``most`` at most; commonest first.

    The frequency comes from a histogram of a few hundred steps, so tasks send no more
    than the rows that are wanted.
    """
    step = F.floor(F.log("n") * 20)
    sizes, total, least = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect(), 0, None
    for r in sizes:
        total += r["count"]
        if total > most:
            break
        least = r.step
    rows = counts.where(step >= least).collect() if least is not None else []
    return sorted(rows, key=lambda r: (-r.n, bytes(r.word)))


def scored(
    docs: DataFrame, held_out: str, states: int = 12, passes: int = 3, words: int = 65_536, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """log10 probability of every whole text under a model of the texts for which ``held_out`` (SQL) is false.

    Tokens are the words, with A-Z in lower case, and one end. Returns per input row:
    doc_id, held_out, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (independent tokens, with 0.1 added to every count and one unseen word) and
    score (the hidden Markov model). A null text is an empty one: an end alone. At most
    ``words`` words have their emissions in the model that every task holds; the other
    words' emissions are looked up for each block of texts. Rows without an id are scored
    like all others, and repeated rows count and are scored once each.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(
        F.monotonically_increasing_id().alias("block"), F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"), F.col(text_col).alias("text"),
    )
    counts = staged(token_counts(rows.where("not held_out")), "token-counts")
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = most_frequent(counts, words)
    own = np.array([r.n for r in top], np.float64)
    inside, count = float(n - own.sum()), v - len(top)  # occurrences and number of the rare words
    share = inside + 0.1 * (count + 1)  # with the unseen one
    usual = np.append(own + 0.1, share) / (n + 0.1 * (v + 1))
    ids = context.broadcast({bytes(r.word): i for i, r in enumerate(top)})

    parts = 64 + int(n - own.sum()) // 1_000_000

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ids.value
        for piece in pieces(batches, "text"):
            rare: dict[bytes, int] = {}
            number = lambda w: known[w] if w in known else rare.setdefault(w, len(known) + len(rare))
            found = [[number(w) for w in [*t.lower().split(), END]] for t in texts(piece, "text")]
            lengths = [len(own) for own in found]
            tokens = np.fromiter((i for own in found for i in own), np.int32, sum(lengths))
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, rare), np.uint64, len(rare))
            order = np.lexsort((hashes, hashes % np.uint64(parts)))
            places = np.arange(len(known) + len(rare), dtype=np.int32)
            places[len(known) + order] = len(known) + np.arange(len(rare))
            lists = [pa.array([piece.column(c).to_pylist()], pa.list_(k)) for c, k in (("doc_id", pa.int64()), ("held_out", pa.bool_()))]
            packs = [pa.array([x], pa.binary()) for x in (packed(places[tokens]), packed_rising(hashes[order]))]
            yield pa.record_batch(
                [piece.column("block").slice(0, 1), *lists, pa.array([lengths], pa.list_(pa.int32())), *packs, pa.array([len(rare)], pa.int32())],
                ["block", "doc_id", "held_out", "lengths", "tokens", "words", "n_words"],
            )

    blocks = rows.mapInArrow(
        encode, "block long, doc_id array<long>, held_out array<boolean>, lengths array<int>, tokens binary, words binary, n_words int"
    )
    # Stored by block, so that only the answers about rare words move in each pass.
    blocks = blocks.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block").persist(StorageLevel.DISK_ONLY)
    model, rare, asked, used = first_model(blocks, usual, states), None, blocks, None
    for _ in range(passes):
        model, rare, answers, path = train_once(asked, model, rare, usual, parts, inside, count)
        if used:
            removed(docs, used)
        asked, used = blocks.join(answers, "block", "left"), path
    sent, logs = context.broadcast((model, rare)), np.log10(usual)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rare = sent.value
        for block, row in Block.all(batches, states, rare):
            starts, frequent = np.cumsum(block.lengths) - block.lengths, len(usual) - 1
            words = np.concatenate([logs[:-1], logs[-1] + np.log10((block.seen + 0.1) / share)])
            known = np.concatenate([np.ones(frequent, np.int64), block.seen > 0])
            full = block.model(model).log10_likelihood(block.tokens, starts, block.lengths)
            columns = [pa.array(row["doc_id"], pa.int64()), pa.array(row["held_out"], pa.bool_())]
            sums = (np.add.reduceat(x[block.tokens], starts) for x in (known, words))
            numbers = (block.lengths, next(sums), np.full(len(starts), n), next(sums), full)
            yield pa.record_batch([*columns, *map(pa.array, numbers)], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    result = staged(
        asked.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"),
        "scores",
    )
    blocks.unpersist()
    if used:
        removed(docs, used)
    return result
