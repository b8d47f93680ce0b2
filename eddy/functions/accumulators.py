"""Accumulators for ``eddy.operators.accumulators``: aggregates that Spark has no function for."""

from __future__ import annotations

import hashlib
import heapq
import math

from eddy.operators.accumulators import Accumulator


def smoothed(weight: float, value: str = "value") -> Accumulator:
    """Exponential smoothing: the first value, then ``(1 - weight) * previous + weight * value``.

    A part keeps its first value, its own result and how much of what came before it is
    left at its end. Had the part not begun afresh, its first result would have been
    ``(1 - weight) * (previous - first)`` higher, and its last one by what is left of that.
    """
    keep = 1.0 - weight

    def add(state, row):
        now = float(row[value])
        if state is None:
            return now, 1.0, now
        first, left, result = state
        return first, left * keep, now + keep * (result - now)

    def merge(earlier, later):
        first, left, result = later
        return earlier[0], earlier[1] * keep * left, result + keep * left * (earlier[2] - first)

    return Accumulator("first double, left double, result double", add, merge, lambda s: (s[2],), "smoothed double")


def geometric_mean(value: str = "value") -> Accumulator:
    """The n-th root of the product of n positive values; nulls are passed over, any other value gives null."""

    def add(state, row):
        n, logs, defined = state or (0, 0.0, True)
        now = row[value]
        if now is None:
            return n, logs, defined
        return (n + 1, logs + math.log(now), defined) if now > 0 else (n + 1, logs, False)

    return Accumulator(
        "n long, logs double, defined boolean",
        add,
        lambda a, b: (a[0] + b[0], a[1] + b[1], a[2] and b[2]),
        lambda s: (math.exp(s[1] / s[0]) if s[0] and s[2] else None,),
        "geometric_mean double",
    )


def distinct_estimate(value: str = "value", size: int = 1024) -> Accumulator:
    """How many different values there are, from the ``size`` smallest hashes: exact below that many, then within a few percent."""

    def add(state, row):
        hashes = state[0] if state else []
        if row[value] is None:
            return (hashes,)
        new = int.from_bytes(hashlib.blake2b(str(row[value]).encode(), digest_size=7).digest(), "big")
        if new in hashes or (len(hashes) == size and new > hashes[-1]):
            return (hashes,)
        return (sorted([*hashes, new])[:size],)

    def finish(state):
        hashes = state[0]
        return (len(hashes) if len(hashes) < size else round((size - 1) * 2**56 / hashes[-1]),)

    return Accumulator(
        "hashes array<long>", add, lambda a, b: (heapq.nsmallest(size, {*a[0], *b[0]}),), finish, "distinct_values long"
    )
