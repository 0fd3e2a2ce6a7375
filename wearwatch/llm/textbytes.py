"""Vectorised word tables and substring hashes over the UTF-8 bytes of a column of texts.

Arrow hands a task its texts as one byte buffer with offsets. Everything here works on blocks of
that buffer with NumPy, so no Python object is made per word. Texts are never cut: a block holds
whole texts, and one longer than the block size forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Adds 32 to the bytes of A to Z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Whole texts `first` to `first + len(offsets) - 2` of a column, as bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + max_bytes, "right")) - 1)
        yield Block(i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


class Hashes:
    """64-bit hashes of any substrings of a byte block, each from two running sums."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * up[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Runs:
    """Maximal runs of chosen bytes: where they start and end, and the text each lies in."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


def runs(block: Block, member: np.ndarray) -> Runs:
    """Maximal runs of bytes for which `member` (256 booleans) holds; none crosses texts."""
    inside = member[block.data]
    n = len(inside)
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Runs(starts, ends, np.searchsorted(block.offsets, starts, "right") - 1)


def words(block: Block) -> Runs:
    """Runs of anything but white space."""
    return runs(block, ~SPACES)


def following(text: np.ndarray, n: int) -> np.ndarray:
    """For runs in order, whether run i and the n - 1 after it lie in one text."""
    ok = np.zeros(len(text), bool)
    if len(text) >= n:
        ok[:len(text) - n + 1] = text[:len(text) - n + 1] == text[n - 1:]
    return ok


def counts(text: np.ndarray, n_texts: int) -> np.ndarray:
    return np.bincount(text, minlength=n_texts).astype(np.int64)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated ranges: starts[0], starts[0] + 1, ... for every (start, length)."""
    lengths = np.asarray(lengths, np.int64)
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(np.asarray(starts, np.int64) - before, lengths) + np.arange(total)
