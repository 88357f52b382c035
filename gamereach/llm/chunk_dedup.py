"""Remove repeated passages by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends at the smallest
hash of each window.  So the same passage gets the same chunks wherever it
stands, an insertion changes only the chunks around it, and no chunk is longer
than a window, in repetitive text either.

Single chunks are short enough to stand in many texts by chance.  What documents
have in common is therefore judged by spans of several chunks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gamereach.llm.line_dedup import with_keys
from gamereach.llm.shared_keys import earlier_keys
from gamereach.llm.text_bytes import BYTE_VALUES, column_bytes, inverse_powers, mix, powers, row_slices, window_minima

GEAR = (BYTE_VALUES >> np.uint64(32)).astype(np.uint32)
#: Bytes that a gear hash depends on.
HASHED = 8


def chunk_starts(data: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Where chunks start: at each row and behind the byte with the smallest gear hash of any ``window`` bytes.

    Chunks never split a character.
    """
    rolled = GEAR[data]
    for step in (1, 2, 4):
        rolled[step:] += rolled[:-step] << np.uint32(step)
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    if len(data) < window:
        return rows
    # Of equal hashes the last one counts.
    last = np.uint64((1 << 32) - 1)
    low = window_minima(rolled.astype(np.uint64) << np.uint64(32) | (last - np.arange(len(data), dtype=np.uint64)), window)
    # Windows with hashes that depend on another row don't count.
    edges = np.zeros(len(data) + 1, np.int32)
    begins, ends = offsets[:-1] + HASHED - 1, offsets[1:] - window + 1
    long = begins < ends
    np.add.at(edges, begins[long], 1)
    np.add.at(edges, ends[long], -1)
    moved = (last - (low[np.cumsum(edges[: len(low)]) > 0] & last)).astype(np.int64) + 1
    moved = moved[np.diff(moved, prepend=-1) != 0]
    for _ in range(3):
        moved = np.where((moved < len(data)) & (data[np.minimum(moved, len(data) - 1)] & 0xC0 == 0x80), moved + 1, moved)
    return np.unique(np.concatenate([moved[moved < len(data)], rows]))


def chunk_spans(data: np.ndarray, offsets: np.ndarray, window: int, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of the spans of whole chunks that just reach ``shortest`` bytes, and each row's first span.

    One span starts and one ends at each limit of a chunk, if the row is long enough.
    """
    limits = np.append(chunk_starts(data, offsets, window), len(data))
    after = np.searchsorted(limits, limits + shortest)
    before = np.searchsorted(limits, limits - shortest, side="right") - 1
    each = np.arange(len(limits))
    # Most spans are found from both of their ends.
    other = (before >= 0) & (after[before] != each)
    begin, end = np.concatenate([each, before[other]]), np.concatenate([after, each[other]])
    begin, end = begin[end < len(limits)], end[end < len(limits)]
    order = np.lexsort((end, begin))
    start, stop = limits[begin[order]], limits[end[order]]
    one_row = stop <= offsets[np.searchsorted(offsets, start, side="right")]
    start, stop = start[one_row], stop[one_row]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data)), out=sums[1:])
    return start, stop, mix((sums[stop] - sums[start]) * inverse_powers(len(sums))[start]), np.searchsorted(start, offsets)


def drop_repeated_chunks(docs: DataFrame, window: int = 32, shortest_span: int = 48, shortest_run: int = 96) -> DataFrame:
    """Drop the chunks that a document with a smaller ``doc_id`` holds too.

    Chunks have up to ``window`` bytes, half of that on average.  They count as
    repeated where they are part of a repeated span of ``shortest_span`` bytes,
    and are dropped where they make up ``shortest_run`` bytes in a row, so that
    common phrases stay.  Of a repeated passage at most ``window`` + 7 bytes stay
    at the start and ``window`` at the end, and up to 3 more where a character
    would be split; it stays whole only if the rest is under ``shortest_run``.

    Returns ``doc_id``, the remaining ``text``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept_sha256``, one row per row of ``docs``.
    A null text is empty.  Rows that share an id are one document; rows with a
    null id stay whole.
    """

    def keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, _, key, first = chunk_spans(data, offsets, window, shortest_span)
        return key, np.diff(first)

    def removed(start: np.ndarray, stop: np.ndarray) -> list[tuple[int, int]]:
        """The runs of bytes to remove from one text, given its repeated spans in order."""
        if not len(start):
            return []
        gap = np.flatnonzero(start[1:] > stop[:-1])
        return [(a, b) for a, b in zip(start[np.append(0, gap + 1)].tolist(), stop[np.append(gap, len(stop) - 1)].tolist(), strict=True)
                if b - a >= shortest_run]

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            for low, high in row_slices(offsets):
                own, at = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
                start, stop, key, first = chunk_spans(own, at, window, shortest_span)
                raw, out = own.tobytes(), []
                gone = batch.column("keys").slice(low, high - low)
                for i in range(high - low):
                    text, a, b, spans = raw[at[i] : at[i + 1]], first[i], first[i + 1], []
                    if gone[i].is_valid:
                        held = np.flatnonzero(np.isin(key[a:b], np.array(gone[i].values, np.int64).view(np.uint64))) + a
                        spans = removed(start[held] - at[i], stop[held] - at[i])
                    out.append(without(text, spans))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), *map(pa.array, zip(*out, strict=True))],
                    ["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return with_keys(docs, earlier_keys(docs, keys)).mapInArrow(
        rebuild, "doc_id long, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without(text: bytes, spans: list[tuple[int, int]]) -> tuple[str, int, int, int, str]:
    """A text without some spans: what is left, bytes before, bytes removed, spans, and the digest of what is left."""
    edges = [0, *(x for span in spans for x in span), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return kept.decode("utf-8", "replace"), len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()
