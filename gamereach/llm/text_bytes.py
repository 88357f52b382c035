"""Vectorized work on the UTF-8 bytes of a column of texts.

Python code inside tasks never loops over words: it takes the byte buffer that
Arrow already holds for a batch and works on it with NumPy, in slices of a few
megabytes so that memory stays bounded whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random 64-bit value for each byte value.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)
_places = np.zeros(0, np.uint64)
#: Values for hashes of whole spans.  They all differ in their last eight bits, so that the difference of two of them
#: times a random number stays random.
SPAN_VALUES = (BYTE_VALUES & ~np.uint64(255)) | (np.arange(1, 257, dtype=np.uint64) & np.uint64(255))


def place_values(n: int) -> np.ndarray:
    """A random 64-bit number for each of the first ``n`` places of a span."""
    global _places
    if len(_places) < n:
        _places = mix(np.arange(1, max(n, 4096) + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    return _places[:n]


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        _powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(max(n, 4096) - 1, _BASE))])
    return _powers[:n]


def inverse_powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base's inverse, modulo 2**64."""
    global _inverse
    if len(_inverse) < n:
        _inverse = np.concatenate([[np.uint64(1)], np.cumprod(np.full(max(n, 4096) - 1, _INVERSE))])
    return _inverse[:n]


def window_minima(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of each ``reach`` values in a row."""
    span = 1
    while 2 * span <= reach:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: span - reach], values[reach - span :]) if span < reach else values


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column and the offset of each row; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` bytes each, or of one longer row."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        yield low, min(high, rows)
        low = min(high, rows)


def span_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray = SPAN_VALUES) -> np.ndarray:
    """A 64-bit hash of each span of ``data``; a span ends where the next one starts.

    Each place of a span has a random factor of its own: with the powers of one
    base, long texts of two letters in a pattern would share their hash.

    ``values`` holds the value of each byte; bytes of value 0 behind a span's
    text don't change its hash.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    first = np.repeat(starts.astype(np.int32), lengths)
    place = np.arange(starts[0], len(data), dtype=np.int32) - first
    return mix(np.add.reduceat(values[data[starts[0] :]] * place_values(int(lengths.max()))[place], starts - starts[0]))


WORD_VALUES = np.where(SPACE, np.uint64(0), SPAN_VALUES[LOWER])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased (A-Z) words between ASCII white space, and each row's first word.

    ``offsets`` are the rows' places in ``data``; row i has the words from
    ``first[i]`` up to ``first[i + 1]``.
    """
    solid = ~SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[rows] = solid[rows]
    starts = np.flatnonzero(begins)
    return span_hashes(data, starts, WORD_VALUES), np.searchsorted(starts, offsets)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
