"""Tokenize texts piece by piece with a tokenizer file.

Byte-level tokenizers never join a token across the start of white space that
follows a visible character.  A text may therefore be cut there, equal pieces
need encoding once, and very long texts can be taken in parts, all without
changing a single token.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from gamereach.llm.text_bytes import SLICE_BYTES, SPACE, column_bytes, ranges, span_hashes

#: Pieces remembered by a Python worker during a stage, about 40 bytes each.
REMEMBERED_PIECES = 5_000_000
#: New pieces are merged into the large table once there are so many.
NEW_PIECES = 200_000
#: Pieces encoded as one text; the library is slower on longer ones.
ENCODED_TOGETHER = 200
#: How the byte-level alphabet writes the ASCII white-space bytes.
SPACE_SIGNS = {chr(256 + b) for b in (9, 10, 11, 12, 13, 32)}


def cuts(data: np.ndarray) -> np.ndarray:
    """Mark the bytes where a text may be cut: ASCII white space behind a visible character.

    A non-ASCII character counts as visible only if its first byte rules out
    Unicode white space.
    """
    p = np.zeros((4, len(data)), np.uint8)
    for back in range(1, min(5, len(data) + 1)):
        p[back - 1, back:] = data[: len(data) - back]
    visible = (p[0] > 32) & (p[0] < 127)
    more = p[0] >= 128
    two = more & (p[1] >= 0xC3) & (p[1] < 0xE0)
    three = more & (p[1] < 0xC0) & (p[1] >= 128) & ((p[2] == 0xE0) | ((p[2] >= 0xE4) & (p[2] < 0xF0)))
    four = more & (p[2] < 0xC0) & (p[2] >= 128) & (p[3] >= 0xF0)
    return SPACE[data] & (visible | two | three | four)


def _merged(table: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two tables of sorted hashes and their numbers in one."""
    at = np.searchsorted(table[0], new[0])
    return np.insert(table[0], at, new[0]), np.insert(table[1], at, new[1])


class PieceEncoder:
    """Encodes texts with one tokenizer file and remembers the pieces it has seen.

    Pieces are told apart by a 64-bit hash of their bytes.  Special tokens
    inside a text are handled as the library does by default; none is added.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(self.tokenizer.to_str())
        before = parts.get("pre_tokenizer") or {}
        self.by_piece = (
            before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
            and not parts.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or set(t["content"]) & set(" \t\n\r\x0b\x0c") for t in parts["added_tokens"])
        )
        self.leads = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.leads[[i for t, i in self.tokenizer.get_vocab().items() if t[0] in SPACE_SIGNS]] = True
        self.forget()

    def forget(self) -> None:
        """Start with no pieces: sorted hashes and numbers of older and newer ones, and the ids of each number."""
        self.tables = [(np.zeros(0, np.uint64), np.zeros(0, np.int32))] * 2
        self.bounds, self.known = np.zeros(1 << 16, np.int64), 0
        self.ids = np.zeros(1 << 18, np.uint32)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text, encoded on its own."""
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(
            [t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)]

    def encode_pieces(self, pieces: list[bytes], plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after the other, and each piece's number of ids.

        ``plain`` marks pieces of one white-space byte and one word.  They are
        encoded many at a time: each begins at a token that starts with white
        space.
        """
        counts, order, ids, rest = np.zeros(len(pieces), np.int64), [], [], [np.flatnonzero(~plain)]
        together = np.flatnonzero(plain)
        for low in range(0, len(together), ENCODED_TOGETHER):
            some = together[low : low + ENCODED_TOGETHER]
            own = self.encode([b"".join(pieces[i] for i in some.tolist())])[0]
            at = np.flatnonzero(self.leads[own])
            if len(at) == len(some) and at[0] == 0:
                counts[some] = np.diff(at, append=len(own))
                order.append(some)
                ids.append(own)
            else:
                rest.append(some)
        alone = np.concatenate(rest)
        for low in range(0, len(alone), 1000):
            some = alone[low : low + 1000]
            own = self.encode([pieces[i] for i in some.tolist()])
            counts[some] = [len(x) for x in own]
            order.append(some)
            ids.extend(own)
        begin, done = np.zeros(len(pieces), np.int64), np.concatenate(order)
        begin[done] = np.cumsum(counts[done]) - counts[done]
        return np.concatenate(ids)[ranges(begin, counts)], counts

    def learn(self, keys: np.ndarray, pieces: list[bytes], plain: np.ndarray) -> None:
        """Encode new pieces and remember them; ``keys`` are sorted."""
        ids, counts = self.encode_pieces(pieces, plain)
        used, known = int(self.bounds[self.known]), self.known + len(keys)
        if used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:used], np.zeros(max(len(ids), used), np.uint32)])
        if known >= len(self.bounds):
            self.bounds = np.concatenate([self.bounds, np.zeros(max(known + 1 - len(self.bounds), len(self.bounds)), np.int64)])
        self.ids[used : used + len(ids)] = ids
        self.bounds[self.known + 1 : known + 1] = used + np.cumsum(counts)
        new = _merged(self.tables[1], (keys, np.arange(self.known, known, dtype=np.int32)))
        self.known = known
        if len(new[0]) > NEW_PIECES:
            self.tables[0], new = _merged(self.tables[0], new), (np.zeros(0, np.uint64), np.zeros(0, np.int32))
        self.tables[1] = new

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of some pieces; -1 for new ones."""
        out = np.full(len(keys), -1, np.int32)
        for known, numbers in self.tables:
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                out = np.where(known[at] == keys, numbers[at], out)
        return out

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number under which each piece of ``data`` is remembered, and the first piece of each row."""
        begins = cuts(data)
        begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(begins)
        distinct, first, which = np.unique(span_hashes(data, starts), return_index=True, return_inverse=True)
        if self.known > REMEMBERED_PIECES:
            self.forget()
        numbers = self.find(distinct)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            begin, end = starts[first[new]], np.append(starts, len(data))[first[new] + 1]
            spaces = np.concatenate([[0], np.cumsum(SPACE[data], dtype=np.int32)])
            plain = SPACE[data[begin]] & (spaces[end] - spaces[begin] == 1) & (data[end - 1] > 32) & (data[end - 1] < 127)
            raw = data.tobytes()
            numbers[new] = np.arange(self.known, self.known + len(new))
            self.learn(distinct[new], [raw[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], plain)
        return numbers[which], np.searchsorted(starts, offsets)

    def parts(self, column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Cut a column into parts of about ``limit`` bytes: first row, bytes, and offsets of its rows.

        A longer text comes in several parts that follow each other, cut where
        no token is changed.
        """
        data, offsets = column_bytes(column)
        low, rows = 0, len(offsets) - 1
        while low < rows:
            high = min(rows, max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1))
            begin, end = int(offsets[low]), int(offsets[high])
            while end - begin > 2 * limit and self.by_piece:
                reach = limit
                while not len(at := np.flatnonzero(cuts(data[begin + limit // 2 : min(end, begin + reach)]))) and begin + reach < end:
                    reach *= 2
                if not len(at):
                    break
                middle = begin + limit // 2 + int(at[-1])
                yield low, data[begin:middle], np.array([0, middle - begin])
                begin = middle
            own = offsets[low : high + 1] - begin
            own[0] = 0
            yield low, data[begin:end], own
            low = high

    def count_tokens(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text; null counts as empty."""
        out = np.zeros(len(column), np.int64)
        for low, data, offsets in self.parts(column):
            rows = len(offsets) - 1
            if self.by_piece:
                at, first = self.pieces(data, offsets)
                sums = np.concatenate([[0], np.cumsum(self.bounds[at + 1] - self.bounds[at])])
                out[low : low + rows] += sums[first[1:]] - sums[first[:-1]]
            else:
                raw = data.tobytes()
                out[low : low + rows] += [len(x) for x in self.encode([raw[a:b] for a, b in zip(offsets[:-1], offsets[1:])])]
        return out

    def token_ids(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each part of the column: its first row, all its ids, and the number of ids of its rows."""
        for low, data, offsets in self.parts(column):
            if self.by_piece:
                at, first = self.pieces(data, offsets)
                counts = self.bounds[at + 1] - self.bounds[at]
                sums = np.concatenate([[0], np.cumsum(counts)])
                yield low, self.ids[ranges(self.bounds[at], counts)], sums[first[1:]] - sums[first[:-1]]
            else:
                raw = data.tobytes()
                own = self.encode([raw[a:b] for a, b in zip(offsets[:-1], offsets[1:])])
                yield low, np.concatenate(own), np.array([len(x) for x in own])


_encoders: dict[str, PieceEncoder] = {}
_stages: dict[str, int | None] = {}


def encoder(path: str) -> PieceEncoder:
    """This Python worker's encoder for a tokenizer file.

    The loaded file is kept between tasks, but pieces are remembered only
    within one stage: no run depends on what ran before it in the session.
    """
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    task = TaskContext.get()
    stage = task.stageId() if task else None
    if _stages.get(path) != stage:
        _encoders[path].forget()
        _stages[path] = stage
    return _encoders[path]
