"""Vectorised hashing of text columns inside tasks.

A text column of an Arrow batch is one byte buffer with offsets. The helpers here work on slices of that
buffer of half a megabyte, so a task's memory does not depend on the batch or on the table, and give the
hash of any substring from running sums instead of a loop over words or positions.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
SLICE_ROWS = 4096
SHINGLE_WORDS = 5
BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def give_back_memory() -> None:
    """Return freed memory to the system: Python workers live on after a task and share their executor's memory.

    Arrow and the C library would keep it for later; the latter can only be told so where it is glibc.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column and the len + 1 offsets of its rows; null rows are empty.

    Memory of earlier batches is given back first.
    """
    give_back_memory()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges [first, last) of at most SLICE_ROWS rows and about `limit` bytes; a longer row is alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, rows)
        yield first, last
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values, so that any bits of the result can serve as a hash."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    base = (BASE + 2 * seed) | 1
    inverse = pow(base, -1, 1 << 64)
    up = np.full(size, base, np.uint64)
    down = np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE) + np.uint64(seed))
    return np.cumprod(up), np.cumprod(down), letters


class SubstringHashes:
    """Hashes of any substrings of one byte buffer; equal substrings have equal hashes at any position."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        size = max(SLICE_BYTES, 1 << max(1, len(data)).bit_length()) + 1
        up, self.down, letters = _powers(size, seed)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * up[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def grams(self, k: int) -> np.ndarray:
        """The hash of every substring of k bytes, by start."""
        count = len(self.sums) - k
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[k:] - self.sums[:-k]) * self.down[:count])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and row numbers of the words (runs without ASCII white space) of a slice.

    offsets begin at 0 and end at len(data); words do not cross rows.
    """
    solid = np.ones(len(data) + 1, bool)
    blank = np.zeros(256, bool)
    blank[list(WHITE_SPACE)] = True
    solid[:-1] = ~blank[data]
    solid[-1] = False
    begins = solid[:-1].copy()
    begins[1:] &= ~solid[:-2]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    begins[edges] = solid[edges]
    closes = solid[:-1] & ~solid[1:]
    inner = edges[edges > 0]
    closes[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row number of every word of a slice, in text order."""
    starts, ends, rows = word_spans(data, offsets)
    return SubstringHashes(data, seed).of(starts, ends), rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row number of every run of `size` words of a row.

    A row of fewer words has one shingle of all its words; a row without words has none.
    """
    if not len(words):
        return words, rows
    total = np.zeros(len(words), np.uint64)
    here = np.ones(len(words), bool)
    for step in range(size):
        factor = np.uint64(pow(BASE, step + 2, 1 << 64))
        reach = len(words) - step
        if reach <= 0:
            here[:] = False
            break
        total[:reach] += words[step:] * factor
        here[reach:] = False
        here[:reach] &= rows[step:] == rows[:reach]
    firsts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    lengths = np.diff(np.r_[firsts, len(rows)])
    for first, length in zip(firsts[lengths < size], lengths[lengths < size]):
        value = 0
        for step in range(length):
            value += int(words[first + step]) * pow(BASE, step + 2, 1 << 64)
        total[first] = np.uint64((value + int(length)) % (1 << 64))
        here[first] = True
    return mix(total[here]), rows[here]
