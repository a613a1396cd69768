"""Vectorised word splitting and hashing over Arrow text columns.

A word is a maximal run of bytes other than the space and the control
characters tab to carriage return.  Texts are handled as the UTF-8 bytes that
Arrow already holds, a bounded slice of rows at a time, so memory follows the
longest single text and not the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that one slice holds, unless a single text is longer.
SLICE_BYTES = 1 << 20

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

#: ``bytes.lower`` for A-Z only; every other byte, multi-byte characters included, stays.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32

_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHasher:
    """Hashes any range of a sequence in constant time from one running sum.

    With an odd base b, ``sum(v[i] * b**i)`` over a range, times ``b**-start``,
    depends on the values of the range alone.  Arithmetic wraps at 64 bits.
    """

    def __init__(self, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.codes = rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.base = int(rng.integers(1, 1 << 61)) * 8 + 5
        self.inverse = pow(self.base, -1, 1 << 64)
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _extend(self, n: int) -> None:
        while len(self.powers) < n:
            size = len(self.powers)
            self.powers = np.concatenate([self.powers, self.powers * np.uint64(pow(self.base, size, 1 << 64))])
            self.inverses = np.concatenate([self.inverses, self.inverses * np.uint64(pow(self.inverse, size, 1 << 64))])

    def ranges(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per range ``values[start:end]``."""
        self._extend(len(values) + 1)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a slice of rows, in order; offsets point into ``data``."""

    first_row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    bounds: np.ndarray  # words of row r: bounds[r] to bounds[r + 1]

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, hasher: RangeHasher, lower: bool = False) -> np.ndarray:
        """One hash per word, worked out for a bounded stretch of text at a time."""
        found = np.empty(len(self.starts), dtype=np.uint64)
        first = 0
        while first < len(found):
            begin = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.ends, begin + SLICE_BYTES, side="right")))
            data = self.data[begin : self.ends[last - 1]]
            data = ASCII_LOWER[data] if lower else data
            found[first:last] = hasher.ranges(hasher.codes[data], self.starts[first:last] - begin, self.ends[first:last] - begin)
            first = last
        return found

    def strings(self, lower: bool = False) -> pa.Array:
        """Every word as a string."""
        edges = np.zeros(len(self.data) + 1, dtype=np.int8)
        edges[self.starts] += 1
        edges[self.ends] -= 1
        letters = self.data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
        letters = ASCII_LOWER[letters] if lower else letters
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(np.int32)
        return pa.StringArray.from_buffers(len(self.starts), pa.py_buffer(offsets), pa.py_buffer(letters))

    def runs(self, length: int) -> np.ndarray:
        """First words of all runs of ``length`` words that stay inside one row."""
        if len(self.row) < length:
            return np.zeros(0, dtype=np.int64)
        return np.flatnonzero(self.row[: len(self.row) - length + 1] == self.row[length - 1 :])


def words_of(texts: pa.Array, separators: np.ndarray = SEPARATORS, size: int = SLICE_BYTES) -> Iterator[Words]:
    """Split a text column into words, in slices of rows; null counts as empty.

    ``separators`` says of every byte whether it parts words; bytes of longer characters never do.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    everything = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _split(everything[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first, separators)
        first = last


def _split(data: np.ndarray, offsets: np.ndarray, first_row: int, separators: np.ndarray) -> Words:
    inside = ~separators[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] |= inside[edges]
    finishes[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    bounds = np.searchsorted(starts, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return Words(first_row, data, starts, ends, row, bounds)
