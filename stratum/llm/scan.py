"""Vectorised scanning of Arrow text columns: slices, words and position hashes.

A slice is a run of rows whose texts lie side by side in one byte buffer, so
one numpy pass handles many documents, and a slice's arrays stay small
whatever the size of an Arrow batch.  A text longer than a slice gets a slice
of its own.

Hashes are 64 bits wide and multiply-add within wrapping unsigned integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64)

# Bytes that separate words: space, tab, newline, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32


@dataclass(frozen=True)
class TextSlice:
    """Rows ``first`` to ``first + len(bounds) - 1`` of a batch; row i spans data[bounds[i]:bounds[i + 1]]."""
    first: int
    data: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of a string or binary column; null reads as empty."""
    if not len(column):
        return
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    at = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield TextSlice(row, data[at[row]:at[end]], at[row:end + 1] - at[row])
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _room(n: int) -> int:
    """Table sizes in powers of two, so that few are ever made."""
    return max(SLICE_BYTES, 1 << int(n).bit_length())


@dataclass(frozen=True)
class Words:
    """Words of a slice: byte spans, hashes, and the first word of each row (with the total at the end)."""
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def words(texts: TextSlice, separators: np.ndarray = SPACE, fold: bool = False) -> Words:
    """Split every row at separator bytes and hash each word; words never cross rows."""
    data = FOLD[texts.data] if fold else texts.data
    n = len(data)
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = span_hashes(data, starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, texts.bounds))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of data[start:end] for each span, from one running sum over the data."""
    room = _room(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, room)[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), room)[starts])


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive items, by its first item."""
    n = max(0, len(hashes) - length + 1)
    out = hashes[:n].copy()
    for k in range(1, length):
        out *= np.uint64(_BASE)
        out += hashes[k:k + n]
    return mix(out)


def whole_runs(found: Words, length: int) -> np.ndarray:
    """Whether the run of ``length`` words that starts at each word ends within its row."""
    last = np.repeat(found.rows[1:], np.diff(found.rows))
    return np.arange(len(last)) + length <= last


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n positions lie in [start, start + length) for any start."""
    return np.cumsum(np.bincount(starts, minlength=n + 1)[:n]
                     - np.bincount(np.minimum(starts + length, n), minlength=n + 1)[:n]) > 0
