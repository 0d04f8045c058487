"""Words of Arrow text columns as numpy arrays: their bounds and 64-bit hashes.

A column is cut into blocks of whole texts of about :data:`BLOCK_BYTES`, so the
working memory of a task does not depend on the size of an Arrow batch. Word
bounds are byte positions. Every class of separators used here is ASCII, so
UTF-8 text can be cut at byte level.

The hash of a word is a polynomial of its bytes modulo 2^64 with a random value
per byte and an odd base, followed by a bit mixer. It comes from one running
sum over the block, so no Python code runs per word, and it is the same in all
processes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


def _byte_set(*spans: tuple[int, int]) -> np.ndarray:
    """True for every byte value outside the given inclusive spans."""
    keep = np.ones(256, dtype=bool)
    for low, high in spans:
        keep[low:high + 1] = False
    return keep


#: Bytes of words between white space.
SPACED = _byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALNUM = _byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


class _Powers:
    """Powers of the base and of its inverse, grown to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * BLOCK_BYTES)
            steps = np.ones(size, dtype=np.uint64)
            steps[1:] = np.uint64(_BASE)
            self.up = np.cumprod(steps)
            steps[1:] = np.uint64(pow(_BASE, -1, 1 << 64))
            self.down = np.cumprod(steps)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class Block:
    """Some whole texts of a column, one after the other.

    ``data`` holds their bytes and ``bounds`` the n + 1 positions between texts.
    ``first`` is the row of the first text in its batch.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        """Bytes of the i-th text."""
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()


@dataclass
class Words:
    """Words of a block: byte bounds, hashes, and the word positions between texts."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks; a null is an empty text, a long text is a block of its own."""
    if pa.types.is_large_string(column.type):
        width = np.int64
    else:
        column, width = column.cast(pa.string()), np.int32
    _, offsets, data = column.buffers()
    n = len(column)
    if n == 0:
        return
    at = np.frombuffer(offsets, dtype=width)[column.offset:column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    if column.null_count:  # the bytes under a null are open, so they are taken out
        column = column.fill_null("")
        yield from blocks(column, limit)
        return
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        last = min(last, n)
        yield Block(first, raw[at[first]:at[last]], at[first:last + 1] - at[first])
        first = last


def words(block: Block, kind: np.ndarray = SPACED, fold_case: bool = True, hashed: bool = True) -> Words:
    """Find the words of a block; ``fold_case`` hashes A-Z as a-z."""
    data, n = block.data, len(block.data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = kind[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[block.bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    hashes = np.zeros(0, dtype=np.uint64)
    if hashed:
        up, down = _POWERS.get(n + 1)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * up[:n], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, block.bounds))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive word hashes; the order of the words counts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[k:k + n]
        out ^= out >> np.uint64(32)
    return mix(out)
