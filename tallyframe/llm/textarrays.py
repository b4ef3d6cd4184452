"""Text columns as flat byte arrays: words, lines and shingles without Python loops.

An Arrow string column is one long run of UTF-8 bytes with row offsets. The
functions here find words in that run and give each a 64-bit hash with a
handful of array passes, so the cost per document is a few nanoseconds per
byte and the memory is bounded by ``slices``.

A word is a run of bytes other than space and the ASCII controls 9 to 13.
Two equal words always have equal hashes; different ones collide with a
probability of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Text handled at once. A longer document is a slice of its own.
SLICE_BYTES = 1 << 20
# At most so many rows in a slice, so that a row number fits beside a hash.
SLICE_ROWS = 1 << 12
# Bits of a hash that sets and sketches keep.
SET_BITS = 52

_WORD_BREAK = np.zeros(256, dtype=bool)
_WORD_BREAK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_ONE = np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close inputs land far apart (splitmix64)."""
    x = values + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x2545F4914F6CDD1D  # any odd number above 2**60
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = mix(np.arange(1000, 1064, dtype=np.uint64)) | _ONE


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, base, dtype=np.uint64) for base in (_BASE, _BASE_INVERSE))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class TextSlice:
    """Some consecutive rows of a text column; nulls are empty texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int):
        self.data = data
        self.offsets = offsets
        self.first_row = first_row
        self.rows = len(offsets) - 1
        self._totals: np.ndarray | None = None

    def lowered(self) -> TextSlice:
        """The same rows with A to Z in lower case; other letters stay."""
        return TextSlice(_LOWER[self.data], self.offsets, self.first_row)

    def spans(self, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes that aren't in ``breaks``: starts, ends, and the first run of each row.

        The third array has one entry more than there are rows.
        """
        inside = ~breaks[self.data]
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        full = self.offsets[:-1] < self.offsets[1:]
        before[self.offsets[:-1][full]] = False
        after = np.zeros_like(inside)
        after[:-1] = inside[1:]
        after[self.offsets[1:][full] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(_WORD_BREAK)

    def count_in_rows(self, marked: np.ndarray) -> np.ndarray:
        """Per row, the number of marked bytes."""
        total = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span that depends on nothing but the span's bytes."""
        size = 1 << max(12, int(len(self.data)).bit_length())
        up, down = _powers(size)
        if self._totals is None:
            self._totals = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUE[self.data] * up[: len(self.data)], out=self._totals[1:])
        return mix((self._totals[ends] - self._totals[starts]) * down[starts])


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole rows of about ``max_bytes`` each."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64, count=texts.offset + len(texts) + 1)[texts.offset:]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(len(texts), row + SLICE_ROWS, max(row + 1, end))
        yield TextSlice(data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row], row)
        row = end


def windows(word_hashes: np.ndarray, row_words: np.ndarray, width: int,
            whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words, and the first window of each row.

    With ``whole_if_short`` a row with at least one but fewer than ``width``
    words has one window, its whole sequence; else it has none.
    """
    count = np.diff(row_words)
    made = np.maximum(count - width + 1, 0)
    short = (count > 0) & (count < width)
    if whole_if_short:
        made = made + short
    first = np.concatenate(([0], np.cumsum(made)))
    row_of = np.repeat(np.arange(len(count)), made)
    at = np.arange(first[-1]) - first[row_of] + row_words[row_of]
    total = np.zeros(len(at), dtype=np.uint64)
    last = row_words[1:][row_of] - 1
    has_short = bool(whole_if_short and short.any())
    for place in range(width):
        here = at + place
        if has_short:
            value = word_hashes[np.minimum(here, last)] * _PLACE[place]
            value[here > last] = _PLACE[32 + place]
        else:
            value = word_hashes[here] * _PLACE[place]
        total += value
    return mix(total), first


def row_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each hash (its upper ``SET_BITS``) behind the number of its row, in one 64-bit number."""
    row_of = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    return (row_of << np.uint64(SET_BITS)) | (hashes >> np.uint64(64 - SET_BITS))


def row_sets(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each row in ascending order, and the first one of each row."""
    keys = np.unique(row_keys(hashes, first))
    rows = np.arange(len(first), dtype=np.uint64) << np.uint64(SET_BITS)
    until = np.searchsorted(keys, rows[:-1])
    return keys & np.uint64((1 << SET_BITS) - 1), np.append(until, len(keys))


def list_array(values: np.ndarray, offsets: np.ndarray, value_type: pa.DataType) -> pa.ListArray:
    """A list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32), pa.int32()), pa.array(values, value_type))
