"""Minimal perfect hashing of 64-bit keys, with what is known of each key in plain arrays.

Level by level, every key still open picks a bit; keys that have a bit to
themselves keep it and the others go on to the next, smaller level.  A key's
place is the number of bits set before its own, so n keys get the places 0 to
n - 1 at about three bits a key.
"""

from __future__ import annotations

import numpy as np

from gamereach.llm.text_bytes import mix

LEVELS = 40
_STEPS = np.arange(1, LEVELS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + _STEPS[level]) % np.uint64(size)).astype(np.int64)


def _prints(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(20)).astype(np.uint32)


def merged(keys: np.ndarray, holders: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, ascending, each with its holders in total and its smallest first holder."""
    if not len(keys):
        return keys, holders, first
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[at], np.add.reduceat(holders[order], at), np.minimum.reduceat(first[order], at)


class LineIndex:
    """Fingerprint, number of holders and smallest holder of each distinct key of a shard.

    ``record`` has all of it as one row of a table with the columns ``COLUMNS``.
    """

    COLUMNS = "sizes array<long>, levels array<binary>, rest binary, prints binary, holders binary, first binary"

    def __init__(self, record: dict):
        self.sizes = record["sizes"]
        self.levels = [np.frombuffer(bits, np.uint8) for bits in record["levels"]]
        self.rest, self.prints, self.holders, self.first = (
            np.frombuffer(record[name], kind) for name, kind in
            (("rest", np.uint64), ("prints", np.uint32), ("holders", np.uint32), ("first", np.int64)))
        self.before, placed = [], 0
        for bits in self.levels:
            ranks = placed + np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
            self.before.append(ranks.astype(np.uint32))
            placed = int(ranks[-1])

    @classmethod
    def of(cls, keys: np.ndarray, holders: np.ndarray, first: np.ndarray) -> LineIndex:
        """The index of distinct keys, given the number of holders and the smallest holder of each."""
        levels, sizes, rest = [], [], keys
        for level in range(LEVELS):
            if not len(rest):
                break
            sizes.append(2 * len(rest) + 1)
            slots = _slots(rest, level, sizes[-1])
            alone = np.bincount(slots, minlength=sizes[-1]) == 1
            levels.append(np.packbits(alone, bitorder="little").tobytes())
            rest = rest[~alone[slots]]
        empty = {"sizes": sizes, "levels": levels, "rest": np.sort(rest).tobytes(), "prints": b"", "holders": b"", "first": b""}
        at = cls(empty).places(keys, len(keys))
        arrays = {"prints": np.zeros(len(keys), np.uint32), "holders": np.zeros(len(keys), np.uint32), "first": np.zeros(len(keys), np.int64)}
        arrays["prints"][at], arrays["holders"][at], arrays["first"][at] = _prints(keys), holders, first
        return cls(empty | {name: values.tobytes() for name, values in arrays.items()})

    def record(self) -> dict:
        return {"sizes": self.sizes, "levels": [bits.tobytes() for bits in self.levels],
                **{name: getattr(self, name).tobytes() for name in ("rest", "prints", "holders", "first")}}

    def places(self, keys: np.ndarray, size: int) -> np.ndarray:
        """The place of each key among ``size``; keys that the index wasn't built from get any place or -1."""
        out, rest = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks, slots_in_level) in enumerate(zip(self.levels, self.before, self.sizes, strict=True)):
            slots = _slots(keys[rest], level, slots_in_level)
            byte, bit = bits[slots >> 3], (slots & 7).astype(np.uint8)
            hit = (byte >> bit) & 1 == 1
            below = np.bitwise_count(byte & ((np.uint8(1) << bit) - np.uint8(1)))
            out[rest[hit]] = ranks[slots[hit] >> 3] + below[hit]
            rest = rest[~hit]
        if len(self.rest):
            at = np.minimum(np.searchsorted(self.rest, keys[rest]), len(self.rest) - 1)
            found = self.rest[at] == keys[rest]
            out[rest[found]] = size - len(self.rest) + at[found]
        return out

    def held_earlier(self, docs: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Mark the keys with several holders, the first of them before this document."""
        out = np.zeros(len(keys), bool)
        at = self.places(keys, len(self.prints))
        known = np.flatnonzero(at >= 0)
        known = known[self.prints[at[known]] == _prints(keys[known])]
        out[known] = (self.holders[at[known]] > 1) & (self.first[at[known]] < docs[known])
        return out
