"""Texts of an Arrow batch as NumPy arrays: slices of bounded size, word bounds and word hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
All of these are single bytes in UTF-8, so words are found on the encoded bytes without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once. The arrays made for a slice take about 40 times as much memory.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _letter_values(fold: bool) -> np.ndarray:
    """A fixed random 64-bit value for each byte; with ``fold``, A-Z have the values of a-z."""
    values = np.random.Generator(np.random.PCG64(20_210)).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _letter_values(fold) for fold in (False, True)}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for each i below ``size``."""
    factors = np.full(size, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Texts:
    """A few texts: their UTF-8 bytes end to end, and where each word starts and ends in them."""

    data: np.ndarray
    bounds: np.ndarray
    first_row: int
    start: np.ndarray = field(init=False)
    end: np.ndarray = field(init=False)
    first_word: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        np.logical_not(_SPACE[self.data], out=inside[1:-1])
        begins = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        # Texts lie end to end, so a bound between two words that touch also ends one and begins the next.
        cuts = self.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        joined = cuts[inside[cuts] & inside[cuts + 1]]
        begins[joined] = True
        ends[joined] = True
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends)
        self.first_word = np.searchsorted(self.start, self.bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def n_words(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first_word)

    @property
    def text_of_word(self) -> np.ndarray:
        """The text that each word stands in, counted from 0."""
        return np.repeat(np.arange(len(self)), self.n_words)

    def hashes(self, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte range; with ``fold``, A-Z count as a-z. Equal bytes, equal hash."""
        size = len(self.data)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_VALUES[fold][self.data] * _power_table(_MULTIPLIER, size), out=sums[1:])
        return mix((sums[end] - sums[start]) * _power_table(_INVERSE, size + 1)[start] + (end - start).astype(np.uint64))

    def word_hashes(self, fold: bool = False) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hashes(self.start, self.end, fold)

    def raw(self, start: int, end: int) -> bytes:
        """The bytes of one range."""
        return self.data[start:end].tobytes()

    def text(self, index: int) -> bytes:
        """The bytes of one text."""
        return self.raw(self.bounds[index], self.bounds[index + 1])


def sum_by_text(texts: Texts, at: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """How many of the sorted byte positions ``at`` lie in each text, or the sum of their ``weights``."""
    cuts = np.searchsorted(at, texts.bounds)
    if weights is None:
        return np.diff(cuts)
    totals = np.concatenate(([0], np.cumsum(weights)))
    return totals[cuts[1:]] - totals[cuts[:-1]]


def take_rows(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The runs ``values[first[k] : first[k] + count[k]]`` end to end."""
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(first - (ends - count), count)]


def slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in order, cut into slices of about ``slice_bytes``; a null counts as empty.

    A text is never cut: one longer than ``slice_bytes`` makes a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    stored = column.buffers()[2]
    data = np.frombuffer(stored, dtype=np.uint8) if stored is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + slice_bytes, side="right")) - 1)
        yield Texts(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], first)
        first = last
