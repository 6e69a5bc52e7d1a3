"""Word positions and rolling hashes over the raw bytes of Arrow text columns.

A column is worked through in slices of a few megabytes, so memory follows the
slice (or the longest single text), not the batch. All hashes are 64 bits wide:
a sum of random byte values times powers of an odd multiplier, from which the
hash of any stretch is one subtraction and one multiplication away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


@lru_cache(maxsize=2)
def _powers_up_to(bits: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_STEP, _STEP_INVERSE):
        steps = np.full(1 << bits, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the multiplier and of its inverse."""
    up, down = _powers_up_to(max(20, int(n).bit_length()))
    return up[:n], down[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class RunningHash:
    """Hashes of stretches [start, end) of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        up, self._down = powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[:-1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


@dataclass
class Slice:
    """Consecutive texts of a column: rows [first, first + len(bounds) - 1),
    with the bytes of row i at data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def lower_ascii(self) -> np.ndarray:
        upper = (self.data >= 65) & (self.data <= 90)
        return self.data + (upper.view(np.uint8) << np.uint8(5))

    def byte_hash(self, data: np.ndarray | None = None) -> RunningHash:
        return RunningHash(_BYTE_VALUES[self.data if data is None else data])


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of about slice_bytes; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        bounds = offsets[first : last + 1].astype(np.int64)
        yield Slice(first, data[bounds[0] : bounds[-1]], bounds - bounds[0])
        first = last


@dataclass
class Words:
    """Words of a slice: byte ranges [start, end) and, per row, the range of its
    words in those arrays."""

    start: np.ndarray
    end: np.ndarray
    row_bounds: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.row_bounds) - 1), np.diff(self.row_bounds))

    @property
    def place(self) -> np.ndarray:
        """Number of each word within its text, from 0."""
        return np.arange(len(self.start)) - np.repeat(self.row_bounds[:-1], np.diff(self.row_bounds))


def find_words(part: Slice, inside: np.ndarray) -> Words:
    """Longest runs of bytes for which `inside` is true; none crosses a text."""
    edge = np.zeros(len(part.data) + 1, dtype=bool)
    edge[part.bounds] = True
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(start, end, np.searchsorted(start, part.bounds))


def windows(words: Words, size: int) -> np.ndarray:
    """First words of all runs of `size` words that lie in one text."""
    left = np.repeat(words.row_bounds[1:], np.diff(words.row_bounds)) - np.arange(len(words.start))
    return np.flatnonzero(left >= size)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n places lie in any window [start, start + size)."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, n), -1)
    return np.cumsum(change[:-1]) > 0


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once; has it occurred before."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = np.concatenate([[False], ranked[1:] == ranked[:-1]]) if len(keys) else np.zeros(0, bool)
    later, often = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = same
    often[order] = same | np.concatenate([same[1:], [False]]) if len(keys) else same
    return often, later


def per_row(row_bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of values over each row's range."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[row_bounds[1:]] - sums[row_bounds[:-1]]
