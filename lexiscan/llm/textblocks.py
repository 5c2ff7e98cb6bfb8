"""Whole-text statistics over Arrow batches without a per-document Python loop.

An Arrow string column is one byte buffer plus row offsets.  The helpers here
work on such buffers with numpy: a polynomial prefix sum gives the 64-bit hash
of any byte range in constant time, so words, lines, shingles and fixed-length
byte strings of a whole batch are hashed in a handful of vector operations.

Batches are cut into blocks of about a megabyte (a longer document is a block
of its own), which bounds the memory of the temporary arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: White space that separates words: space and the control characters tab to carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_CODES = _BYTE_CODES.copy()
_WORD_CODES[SPACE] = 0
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(21, int(n).bit_length())
    up, down = _powers(size) if size <= 1 << 24 else _powers.__wrapped__(size)
    return up[:n], down[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def string_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the ``n + 1`` row offsets into them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), ends


@dataclass
class Block:
    """Consecutive rows of a batch: their bytes, and where each row starts and ends in them.

    ``first`` is the number of the first row, ``base`` the place of its first byte in the column's buffer.
    """

    first: int
    base: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` (one per byte) in each row."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into runs of whole rows of about ``size`` bytes."""
    data, ends = string_buffers(column)
    row, rows = 0, len(ends) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield Block(row, int(ends[row]), data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
        row = stop


def gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes ``start[i]:start[i] + size[i]``, one range after the other."""
    filled = size > 0
    start, size = start[filled], size[filled]
    ends = np.cumsum(size)
    step = np.ones(int(ends[-1]) if len(ends) else 0, np.int64)
    if len(step):
        step[0] = start[0]
        step[ends[:-1]] = start[1:] - start[:-1] - size[:-1] + 1
    return data[np.cumsum(step)]


@dataclass
class Words:
    """Words of a block: byte range, row and hash of each; ``bounds`` are word offsets by row."""

    start: np.ndarray
    stop: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def words(block: Block, fold: bool = False) -> Words:
    """Runs of bytes other than white space.  ``fold`` hashes A-Z as a-z."""
    data, n = block.data, len(block.data)
    codes = _WORD_CODES[_FOLDED] if fold else _WORD_CODES
    solid = ~SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = block.offsets[:-1]
    edges = edges[edges < n]
    begins[edges] = solid[edges]
    start = np.flatnonzero(begins)
    ends = solid
    ends[:-1] &= ~solid[1:] | begins[1:]
    stop = np.flatnonzero(ends) + 1
    up, down = powers(n)
    h = np.add.reduceat(codes[data] * up, start) * down[start] if len(start) else np.zeros(0, np.uint64)
    bounds = np.searchsorted(start, block.offsets)
    row = np.repeat(np.arange(block.rows), np.diff(bounds))
    return Words(start, stop, row, mix(h), bounds)


def ranges(block: Block, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of the bytes ``start[i]:stop[i]``; equal ranges have equal hashes."""
    up, down = powers(len(block.data) + 1)
    total = np.zeros(len(block.data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[block.data] * up[:-1], out=total[1:])
    return mix((total[stop] - total[start]) * down[start])


_STEP = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def runs_of(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that stays in one row."""
    n = len(w.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h += w.hash[i : i + n] * _STEP[i]
    first = np.flatnonzero(w.row[:n] == w.row[size - 1 :])
    return first, mix(h[first])


def repeated(row: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark values whose hash occurs twice or more in their row, and those that follow an equal one."""
    order = np.lexsort((h, row))
    same = (row[order][1:] == row[order][:-1]) & (h[order][1:] == h[order][:-1])
    any_twin, later = np.zeros(len(h), bool), np.zeros(len(h), bool)
    later[order[1:]] = same
    any_twin[order[1:]] = same
    any_twin[order[:-1]] |= same
    return any_twin, later


def shingles(block: Block, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each row, A-Z folded, as ``(row, hash)`` sorted by both.

    A row with fewer than ``size`` words, but at least one, has its whole word
    sequence as its only shingle.  A row without words has none.
    """
    w = words(block, fold=True)
    first, h = runs_of(w, size)
    row = w.row[first]
    count = np.diff(w.bounds)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        at, whole = w.bounds[short], np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            has = count[short] > i
            whole[has] += w.hash[at[has] + i] * _STEP[i]
        row = np.concatenate([row, short])
        h = np.concatenate([h, mix(whole + count[short].astype(np.uint64) * _STEP[size])])
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (row[1:] != row[:-1]) | (h[1:] != h[:-1])
    return row[new], h[new]
