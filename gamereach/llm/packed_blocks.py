"""Patched frame-of-reference packing of token ids.

Ids are cut into blocks of 128.  A block stores its minimum and, for every
id, the difference to it in as many bits as nine tenths of the block need;
the few larger differences are stored whole in a list of exceptions.  An
index of block starts lets a reader decode any block alone.

Layout, little-endian: ``n_ids``, ``n_blocks``, ``n_exceptions`` (uint32 each);
per block the minimum (uint32); the start of its packed words and of its
exceptions, with a closing entry each (uint32); its bit width (uint8); per
exception its place in the block (uint8) and difference (uint32); then the
packed words (uint32).  A block of width w takes 4 * w words: its ids lie in
32 rows of 4 lanes, and each lane packs its 32 values into w words.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
#: The share of a block's differences, in 128ths, that its bit width covers at least.
COVERED = 116
_LIMITS = np.uint64(1) << np.arange(33, dtype=np.uint64)


def _widths(x: np.ndarray) -> np.ndarray:
    """The number of bits that each value needs."""
    return np.searchsorted(_LIMITS, x, side="right").astype(np.uint8)


def pack(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids."""
    ids = np.asarray(ids, np.uint32)
    blocks = -(-len(ids) // BLOCK)
    full = np.zeros((blocks, BLOCK), np.uint32)
    full.reshape(-1)[: len(ids)] = ids
    if blocks:
        full.reshape(-1)[len(ids) :] = full[-1, 0]
    low = full.min(axis=1) if blocks else np.zeros(0, np.uint32)
    full -= low[:, None]
    width = _widths(np.partition(full, COVERED - 1, axis=1)[:, COVERED - 1]) if blocks else np.zeros(0, np.uint8)
    outlier = full >= _LIMITS[width][:, None]
    block, place = np.nonzero(outlier)
    word_start = np.concatenate([[0], np.cumsum(4 * width.astype(np.int64))])
    words = np.zeros(word_start[-1], np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        rows = (full[own] & np.uint32((1 << w) - 1)).reshape(-1, 32, 4)
        packed = np.zeros((len(own), w, 4), np.uint32)
        for r in range(32):
            word, shift = divmod(r * w, 32)
            packed[:, word] |= rows[:, r] << np.uint32(shift)
            if shift + w > 32:
                packed[:, word + 1] |= rows[:, r] >> np.uint32(32 - shift)
        words[word_start[own][:, None] + np.arange(4 * w)] = packed.reshape(len(own), -1)
    parts = [
        np.array([len(ids), blocks, len(block)], "<u4"), low.astype("<u4"), word_start.astype("<u4"),
        np.searchsorted(block, np.arange(blocks + 1)).astype("<u4"), width, place.astype(np.uint8),
        full[outlier].astype("<u4"), words.astype("<u4"),
    ]
    return b"".join(p.tobytes() for p in parts)


def unpack(data: bytes) -> np.ndarray:
    """The ids that ``pack`` was given."""
    n, blocks, outliers = np.frombuffer(data, "<u4", 3).tolist()
    at = 12

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, count, at)
        at += out.nbytes
        return out

    low, word_start, outlier_start = take("<u4", blocks), take("<u4", blocks + 1), take("<u4", blocks + 1)
    width, place, differences = take("u1", blocks), take("u1", outliers), take("<u4", outliers)
    words = take("<u4", int(word_start[-1]))
    full = np.zeros((blocks, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        packed = words[word_start[own].astype(np.int64)[:, None] + np.arange(4 * w)].reshape(-1, w, 4)
        rows, mask = np.empty((len(own), 32, 4), np.uint32), np.uint32((1 << w) - 1)
        for r in range(32):
            word, shift = divmod(r * w, 32)
            rows[:, r] = packed[:, word] >> np.uint32(shift)
            if shift + w > 32:
                rows[:, r] |= packed[:, word + 1] << np.uint32(32 - shift)
        full[own] = (rows & mask).reshape(-1, BLOCK)
    full[np.repeat(np.arange(blocks), np.diff(outlier_start.astype(np.int64))), place] = differences
    return (full + low[:, None]).reshape(-1)[:n]
