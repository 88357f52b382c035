"""Remove every passage that an earlier document holds, by sorting suffixes.

A passage is any string of ``length`` bytes.  Sorting the suffixes at every
byte of a corpus would move each text many times over, so most suffixes are
judged without being moved:

1.  Each passage belongs to the 16-byte gram in it with the smallest hash.
    Neighbouring passages mostly belong to the same gram and form a block of
    about 18, cut in the same way wherever the text stands.
2.  Blocks are compared by hashes.  One that a smaller ``doc_id`` holds as a whole
    goes as a whole.  Most others have a gram that no other document has, and stay.
3.  Only blocks that differ around a shared gram, at the edges of repeated
    text, have their suffixes sorted: sampled splitters deal the blocks out by
    their gram, each bucket sorts the suffixes in memory by multikey quicksort,
    and those of grams that go on in the next bucket are compared across the
    boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamereach.llm.chunk_dedup import without
from gamereach.llm.line_dedup import with_keys
from gamereach.llm.shared_keys import PACKED, PACKED_ARROW, document_batches, keys_by_document, packed_rows, runs, shard_count, to_documents, unpacked
from gamereach.llm.text_bytes import BYTE_VALUES, column_bytes, inverse_powers, mix, powers, ranges, row_slices, window_minima
from gamereach.session import cut_lineage

GRAM = 16
#: Blocks whose suffixes are sorted together, about 2 KB each in memory, unless one gram has more.
SORTED_BLOCKS = 10_000
#: Bits that tell blocks apart where their grams are compared too.
BLOCK_BITS = np.uint64((1 << 48) - 1)


def block_marks(gram: np.ndarray, key: np.ndarray) -> np.ndarray:
    """What tells the blocks of one document apart: 14 bits of the gram and 48 of the hash, above a lowest bit of 0."""
    return (gram & np.uint64((1 << 14) - 1)) << np.uint64(49) | (key & BLOCK_BITS) << np.uint64(1)


class Blocks:
    """The blocks of some texts, in order: their first passages, numbers of passages, places of their grams, grams, hashes and marks."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        n = len(data)
        self.length = length
        self.start = self.count = self.place = np.zeros(0, np.int64)
        self.gram = self.key = self.mark = np.zeros(0, np.uint64)
        self.first = np.zeros(len(offsets), np.int64)
        if n < length:
            return
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(n), out=self.sums[1:])
        grams = self.hashes(np.arange(n - GRAM + 1), GRAM)
        bits = np.uint64(max(22, n.bit_length()))
        low = np.arange(len(grams), dtype=np.uint64) | (grams >> bits << bits)
        low = window_minima(low, length - GRAM + 1)
        owner = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        edges = np.zeros(n + 1, np.int32)
        np.add.at(edges, np.maximum(offsets[:-1], offsets[1:] - length + 1), 1)
        np.add.at(edges, offsets[1:], -1)
        whole = np.cumsum(edges[: len(owner)]) == 0
        owner[~whole] = -1
        new = np.ones(len(owner), bool)
        new[1:] = owner[1:] != owner[:-1]
        # Two rows never share a gram, so a change of row is a change of owner.
        begin = np.flatnonzero(new)
        count = np.diff(begin, append=len(owner))
        real = whole[begin]
        self.start, self.count = begin[real], count[real]
        self.place = owner[self.start]
        self.gram = grams[self.place]
        self.key = self.hashes(self.start, self.count + length - 1) + self.count.astype(np.uint64)
        self.mark = block_marks(self.gram, self.key)
        self.first = np.searchsorted(self.start, offsets)

    def hashes(self, at: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """A hash of the bytes from each place on."""
        return mix((self.sums[at + lengths] - self.sums[at]) * inverse_powers(len(self.sums))[at])

    def passages(self, which: np.ndarray) -> np.ndarray:
        """Where the passages of some blocks start."""
        return ranges(self.start[which], self.count[which])


def multikey_order(rows: np.ndarray) -> np.ndarray:
    """The order of equally long byte strings, given as rows of 8-byte characters.

    Strings are sorted by their first character; only runs that tie go on to
    the next one.
    """
    order = np.argsort(rows[:, 0], kind="stable")
    tied = runs(rows[order, 0])[1] > 1
    group = np.cumsum(runs(rows[order, 0])[0])
    for depth in range(1, rows.shape[1]):
        at = np.flatnonzero(tied)
        if not len(at):
            break
        own = order[at]
        within = np.lexsort((rows[own, depth], group[at]))
        order[at] = own[within]
        new = np.ones(len(at), bool)
        value, place = rows[order[at], depth], group[at]
        new[1:] = (value[1:] != value[:-1]) | (place[1:] != place[:-1])
        group[at] = np.cumsum(new) + len(order) * depth
        tied[at] = runs(np.cumsum(new))[1] > 1
    return order


def judge_blocks(docs: DataFrame, length: int) -> DataFrame:
    """The blocks of each document that an earlier one holds, or that have to be compared byte by byte.

    Returns ``doc_id`` and ``keys``: a block's mark, plus 1 where it has to be compared.
    """
    shards = shard_count(docs)

    def found(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        blocks = Blocks(data, offsets, length)
        return blocks.key, np.diff(blocks.first), blocks.gram

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, key, gram in document_batches(batches, found):
            first, _ = runs(key)
            first[1:] |= gram[1:] != gram[:-1]
            record = np.concatenate([gram.view(np.uint8).reshape(-1, 8)[:, :5], key.view(np.uint8).reshape(-1, 8)[:, :6]], axis=1)
            shard = ((gram >> np.uint64(40)) % np.uint64(shards)).astype(np.int32)
            yield from packed_rows(shard[first], doc[first], record[first], False)
            yield from to_documents(doc[~first], record[~first], shards)

    def judged(table: pa.Table) -> pa.Table:
        doc, record, known = unpacked(table, 11)
        wide = np.zeros((len(doc), 16), np.uint8)
        wide[:, :5], wide[:, 8:14] = record[:, :5], record[:, 5:]
        gram, key = wide.view(np.uint64).T
        order = np.lexsort((doc, key, gram, known))
        doc, gram, key, known = doc[order], gram[order], key[order], known[order]
        fresh = len(known) - int(known.sum())
        held, compare = known.copy(), np.zeros(len(known), bool)
        if fresh:
            own, grams, keys = doc[:fresh], gram[:fresh], key[:fresh]
            new_gram = runs(grams)[0]
            new_key = new_gram.copy()
            new_key[1:] |= keys[1:] != keys[:-1]
            held[:fresh] = own > own[np.flatnonzero(new_key)][np.cumsum(new_key) - 1]
            at, which = np.flatnonzero(new_gram), np.cumsum(new_gram) - 1
            several = np.minimum.reduceat(own, at) != np.maximum.reduceat(own, at)
            several &= np.add.reduceat(new_key.astype(np.int64), at) > 1
            compare[:fresh] = several[which] & ~held[:fresh]
        out = held | compare
        found = block_marks(gram[out], key[out]) | compare[out].astype(np.uint64)
        return pa.Table.from_batches(to_documents(doc[out], found.view(np.uint8).reshape(-1, 8), shards), PACKED_ARROW)

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(pack, PACKED)
    return keys_by_document(rows.groupBy("shard").applyInArrow(judged, PACKED))


def compare_suffixes(docs: DataFrame, judged: DataFrame, length: int) -> DataFrame:
    """The passages in blocks to compare that an earlier document holds: ``doc_id`` and ``keys``.

    A key is a passage's hash with the lowest bit set.
    """
    open_blocks = judged.select("doc_id", F.expr("filter(keys, k -> k % 2 = 1)").alias("keys")).where("size(keys) > 0")

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            for low, high in row_slices(offsets):
                own, at = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
                blocks = Blocks(own, at, length)
                raw, ids, grams, out = own.tobytes(), [], [], []
                for i in range(high - low):
                    a, b = blocks.first[i], blocks.first[i + 1]
                    wanted = np.array(batch.column("keys")[low + i].values, np.int64).view(np.uint64) - np.uint64(1)
                    for k in np.flatnonzero(np.isin(blocks.mark[a:b], wanted)) + a:
                        ids.append(batch.column("doc_id")[low + i].as_py())
                        grams.append(raw[blocks.place[k] : blocks.place[k] + GRAM])
                        out.append(raw[blocks.start[k] : blocks.start[k] + blocks.count[k] + length - 1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(grams, pa.binary()), pa.array(out, pa.binary())], ["doc_id", "gram", "bytes"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, first_gram = TaskContext.get().partitionId(), None
        for table, last in whole_grams(batches):
            grams = table.column("gram").to_pylist()
            first_gram = grams[0] if first_gram is None else first_gram
            data, offsets = column_bytes(table.column("bytes").chunk(0))
            counts = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(len(counts)), counts)
            text = np.lib.stride_tricks.sliding_window_view(data, length)[ranges(offsets[:-1], counts)]
            doc = np.array(table.column("doc_id"), np.int64)[row]
            by_id = np.argsort(doc, kind="stable")
            wide = np.zeros((len(doc), -(-length // 8) * 8), np.uint8)
            wide[:, :length] = text[by_id]
            order = by_id[multikey_order(wide.view(">u8").astype(np.uint64))]
            doc, text, row = doc[order], text[order], row[order]
            new = np.ones(len(doc), bool)
            new[1:] = (text[1:] != text[:-1]).any(axis=1)
            at = np.flatnonzero(new)
            key = passage_keys(text).view(np.int64)
            later = np.flatnonzero(doc > doc[at][np.cumsum(new) - 1])
            # The bucket's first and last gram may have more blocks in other buckets.
            open_grams = {first_gram, grams[-1]} if last else {first_gram}
            edge = at[np.array([g in open_grams for g in grams])[row[at]]]
            for part, suffix in ((later, pa.nulls(len(later), pa.binary())), (edge, pa.array([x.tobytes() for x in text[edge]], pa.binary()))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[part]), pa.array(key[part]), pa.array(np.full(len(part), bucket, np.int32)), suffix],
                    ["doc_id", "key", "bucket", "suffix"])

    contents_ddl = "doc_id long, gram binary, bytes binary"
    blocks = cut_lineage(with_keys(docs, open_blocks).where("keys is not null").mapInArrow(contents, contents_ddl), "open-blocks")
    rows = blocks.repartitionByRange("gram", "doc_id").sortWithinPartitions("gram")
    found = cut_lineage(rows.mapInArrow(compared, "doc_id long, key long, bucket int, suffix binary"), "suffixes")
    edges = found.where("suffix is not null")
    earlier = edges.groupBy("suffix").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    across = edges.join(earlier, "suffix").where("doc_id > first_id")
    return found.where("suffix is null").unionByName(across.select(*found.columns)).groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def whole_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool]]:
    """Tables of some thousand blocks that hold all blocks of their grams, and whether it is the last one."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for low in range(0, batch.num_rows, SORTED_BLOCKS):
            part = batch.slice(low, SORTED_BLOCKS)
            gram = part.column("gram")
            if held and held[-1].column("gram")[-1] != gram[0]:
                yield pa.Table.from_batches(held).combine_chunks(), False
                held = []
            elif gram[0] != gram[-1]:
                # Keep the last gram of this part for the next one.
                cut = next(i for i in range(part.num_rows - 1, 0, -1) if gram[i - 1] != gram[-1])
                yield pa.Table.from_batches([*held, part.slice(0, cut)]).combine_chunks(), False
                held, part = [], part.slice(cut)
            held.append(part)
    if held:
        yield pa.Table.from_batches(held).combine_chunks(), True


def passage_keys(text: np.ndarray) -> np.ndarray:
    """The key of each passage, given as rows of bytes."""
    return mix((BYTE_VALUES[text] * powers(text.shape[1])).sum(axis=1, dtype=np.uint64)) | np.uint64(1)


def drop_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that a smaller ``doc_id`` holds too.

    Strings are judged on the texts as given and may overlap.  Returns
    ``doc_id``, the remaining ``text``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept_sha256`` (of the remaining bytes; a character cut
    in two shows in ``text`` as a replacement sign), one row per row of
    ``docs``.  A null text is empty.  Rows that share an id are one document;
    rows with a null id stay whole.  ``length`` must be at least 32.
    """
    judged = cut_lineage(judge_blocks(docs, length), "judged-blocks")
    whole = judged.select("doc_id", F.expr("filter(keys, k -> k % 2 = 0)").alias("keys")).where("size(keys) > 0")
    gone = whole.unionByName(compare_suffixes(docs, judged, length)).groupBy("doc_id").agg(F.flatten(F.collect_list("keys")).alias("keys"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            for low, high in row_slices(offsets):
                own, at = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
                keys = batch.column("keys").slice(low, high - low)
                blocks = Blocks(own, at, length) if keys.null_count < len(keys) else None
                raw, out = own.tobytes(), []
                for i in range(high - low):
                    spans = []
                    if keys[i].is_valid:
                        known = np.array(keys[i].values, np.int64).view(np.uint64)
                        one = known & np.uint64(1) == 1
                        a, b = blocks.first[i], blocks.first[i + 1]
                        held = np.isin(blocks.mark[a:b], known[~one])
                        start = blocks.passages(np.flatnonzero(held) + a)
                        if one.any():
                            rest = blocks.passages(np.flatnonzero(~held) + a)
                            start = np.sort(np.concatenate([start, rest[np.isin(blocks.hashes(rest, length) | np.uint64(1), known[one])]]))
                        if len(start):
                            start = start - at[i]
                            gap = np.flatnonzero(np.diff(start) > length)
                            spans = list(zip(start[np.append(0, gap + 1)].tolist(), (start[np.append(gap, len(start) - 1)] + length).tolist(), strict=True))
                    out.append(without(raw[at[i] : at[i + 1]], spans))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), *map(pa.array, zip(*out, strict=True))],
                    ["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return with_keys(docs, gone).mapInArrow(
        rebuild, "doc_id long, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
