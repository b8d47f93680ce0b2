"""Arrays of integers as compressed bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed(values: np.ndarray) -> bytes:
    """Integers in the narrowest type that holds them; the first byte tells its size.

    Bytes of the same rank stand together, since the upper ones are much alike.
    """
    kind = next(t for t in ("i1", "i2", "i4", "i8") if not values.size or (np.iinfo(t).min <= values.min() and values.max() <= np.iinfo(t).max))
    ranks = np.ascontiguousarray(values, kind).reshape(-1, 1).view("u1").T
    return kind[1].encode() + pa.compress(ranks.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, *shape: int) -> np.ndarray:
    """The integers of :func:`packed`, as 64-bit numbers of the given shape."""
    width, count = int(data[:1]), int(np.prod(shape))
    flat = np.frombuffer(pa.decompress(data[1:], count * width, codec="zstd", asbytes=True), "u1")
    return np.ascontiguousarray(flat.reshape(width, count).T).view(f"i{width}").astype(np.int64).reshape(shape)


def packed_rising(values: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers, best in rising order, as the steps between them."""
    return packed(np.diff(values, prepend=np.uint64(0)).view(np.int64))


def unpacked_rising(data: bytes, count: int) -> np.ndarray:
    return np.cumsum(unpacked(data, count).view(np.uint64), dtype=np.uint64)
