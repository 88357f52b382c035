"""Remove lines that an earlier document holds already.

The distinct lines of the corpus are spread over shards.  Each shard gives its
lines places by a minimal perfect hash and stores a fingerprint, the number of
holders and the first holder at each place.  Documents then look their lines up
in these arrays, and no line is joined with another.  Both steps read their
rows one after the other, so a task holds the arrays of one shard and no more.

The documents of a few megabytes of text look a line up once, for the first of
them; the others lose it in any case.  So a line that all documents have makes
no shard large.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamereach.llm.line_index import LineIndex, merged
from gamereach.llm.shared_keys import (
    PACKED, Keys, document_batches, keys_by_document, packed_rows, runs, shard_count, to_documents, unpacked,
)
from gamereach.llm.text_bytes import LOWER, SPACE, SPAN_VALUES, column_bytes, row_slices, span_hashes
from gamereach.session import cut_lineage

SHORTEST_LINE = 10
#: Entries that a task gathers before it merges them, or sends on what it found out about them.
ENTRIES = 1_000_000


def lines(data: np.ndarray, offsets: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start of each line, first line of each row, each line's key, and whether the line is long enough.

    An empty row has one empty line.  Keys are hashes of the lines without
    white space at both ends and with A-Z lower-cased.
    """
    # Each row is followed by a line end of its own, so that every line has one.
    rows = np.arange(len(offsets) - 1)
    data = np.insert(data, offsets[1:], 10)
    offsets = offsets + np.arange(len(offsets))
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    solid = np.flatnonzero(~SPACE[data])
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = high > low
    begin, end = starts.copy(), starts.copy()
    begin[full], end[full] = solid[low[full]], solid[high[full] - 1] + 1
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    long = points[end] - points[begin] >= shortest
    values = np.zeros(len(data), np.uint8)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[begin[full]] += 1
    edges[end[full]] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    values[inside] = LOWER[data[inside]]
    weights = SPAN_VALUES.copy()
    weights[0] = 0
    keys = np.zeros(len(starts), np.uint64)
    # Bytes outside the keys count as 0; a text's own zero bytes are told apart by the key's length.
    keys[full] = span_hashes(values, begin[full], weights) + (end - begin)[full].astype(np.uint64)
    first = np.searchsorted(starts, offsets)
    return starts - np.repeat(rows, np.diff(first)), first, keys, long


def pack_lines(docs: DataFrame, keys: Keys, shards: int) -> DataFrame:
    """The lines of a few megabytes of text each, packed by shard: key, number of holders, and the first of them.

    Rows that are ``known`` have the lines of the other holders, packed by document.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, key in document_batches(batches, keys):
            first, holders = runs(key)
            own = key[first]
            record = np.concatenate([own.view(np.uint8).reshape(-1, 8), holders[first].astype(np.uint32).view(np.uint8).reshape(-1, 4)], axis=1)
            yield from packed_rows(((own >> np.uint64(32)) % np.uint64(shards)).astype(np.int32), doc[first], record, False)
            yield from to_documents(doc[~first], key[~first].view(np.uint8).reshape(-1, 8), shards)

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(pack, PACKED)


def entries(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, number of holders and first holder of packed lines."""
    doc, record, _ = unpacked(table, 12)
    return (np.ascontiguousarray(record[:, :8]).view(np.uint64).reshape(-1),
            np.ascontiguousarray(record[:, 8:]).view(np.uint32).reshape(-1), doc)


def index_lines(packs: DataFrame, shards: int) -> DataFrame:
    """One row per shard with the index of its distinct lines."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting, shard = [], 0, None
        for batch in batches:
            if batch.num_rows:
                shard = batch.column("shard")[0].as_py()
                parts.append(entries(batch))
                waiting += len(parts[-1][0])
            # Merged when as many are new as are there already, so each entry is merged a few times at most.
            if waiting > max(ENTRIES, len(parts[0][0]) if parts else 0):
                parts, waiting = [merged(*map(np.concatenate, zip(*parts, strict=True)))], 0
        if parts:
            index = LineIndex.of(*merged(*map(np.concatenate, zip(*parts, strict=True))))
            yield pa.RecordBatch.from_pylist([{"shard": shard, **index.record()}])

    return packs.where("not known").repartitionById(shards, "shard").mapInArrow(build, f"shard long, {LineIndex.COLUMNS}")


def look_up(packs: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """The lines of each document that an earlier one holds: ``doc_id`` and ``keys``."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays, found, waiting = None, [], 0
        for batch in batches:
            # A shard's index comes before the lines to look up.
            if arrays is None and batch.num_rows:
                arrays = LineIndex(batch.slice(0, 1).to_pylist()[0])
                batch = batch.slice(1)
            if batch.num_rows:
                key, _, doc = entries(batch)
                gone = arrays.held_earlier(doc, key)
                found.append((doc[gone], key[gone]))
                waiting += int(gone.sum())
            if waiting > ENTRIES:
                yield from send(found)
                found, waiting = [], 0
        yield from send(found)

    def send(found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        if found:
            doc, key = map(np.concatenate, zip(*found, strict=True))
            yield from to_documents(doc, key.view(np.uint8).reshape(-1, 8), shards)

    rows = index.withColumn("shard", F.col("shard").cast("int")).unionByName(packs.where("not known"), allowMissingColumns=True)
    found = rows.repartitionById(shards, "shard").sortWithinPartitions(F.col("prints").isNull()).mapInArrow(probe, PACKED)
    return keys_by_document(found.unionByName(packs.where("known")))


def drop_repeated_lines(docs: DataFrame, shortest: int = SHORTEST_LINE) -> DataFrame:
    """Drop the lines that a document with a smaller ``doc_id`` holds too.

    Lines are compared without ASCII white space at both ends and with A-Z
    lower-cased; those under ``shortest`` code points stay.  Returns ``doc_id``,
    the remaining ``text``, ``n_lines``, ``n_dropped`` and ``kept_sha256``, one
    row per row of ``docs``.  A null text is one empty line.  Rows that share an
    id are one document; rows with a null id stay whole.
    """

    def keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, first, key, long = lines(data, offsets, shortest)
        counts = np.concatenate([[0], np.cumsum(long)])[first]
        return key[long], np.diff(counts)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            for low, high in row_slices(offsets):
                own, at = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
                starts, first, key, long = lines(own, at, shortest)
                raw, out = own.tobytes(), []
                gone = batch.column("keys").slice(low, high - low)
                for i in range(high - low):
                    text, a, b = raw[at[i] : at[i + 1]], first[i], first[i + 1]
                    dropped = 0
                    if gone[i].is_valid:
                        drop = long[a:b] & np.isin(key[a:b], np.array(gone[i].values, np.int64).view(np.uint64))
                        dropped = int(drop.sum())
                        text = b"\n".join(line for line, x in zip(text.split(b"\n"), drop.tolist(), strict=True) if not x)
                    out.append((text.decode(), b - a, dropped, hashlib.sha256(text).hexdigest()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), *map(pa.array, zip(*out, strict=True))],
                    ["doc_id", "text", "n_lines", "n_dropped", "kept_sha256"])

    shards = shard_count(docs)
    packs = cut_lineage(pack_lines(docs, keys, shards), "line-keys")
    index = cut_lineage(index_lines(packs, shards), "line-index")
    return with_keys(docs, look_up(packs, index, shards)).mapInArrow(
        rebuild, "doc_id long, text string, n_lines long, n_dropped long, kept_sha256 string")


def with_keys(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all rows, each with the keys found for its id, or null."""
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.join(found.hint("shuffle_hash"), "doc_id", "left")
