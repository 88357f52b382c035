"""Find what documents share, by 64-bit keys, without a row for each key.

Documents have hundreds of keys each (lines, chunks, shingles).  Tasks pack
the keys of a few megabytes of text into one binary row per shard of the key
space; one task per shard then judges all its keys with NumPy.  A key that
many documents hold leaves a task once for those few megabytes, not once for
each document, so no shard grows with a common key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamereach.llm.text_bytes import column_bytes, mix, row_slices

PACKED = "shard int, known boolean, doc_ids binary, lengths binary, records binary"
PACKED_ARROW = pa.schema([("shard", pa.int32()), ("known", pa.bool_()), ("doc_ids", pa.binary()), ("lengths", pa.binary()), ("records", pa.binary())])
#: Text whose keys are packed together.
PACK_BYTES = 8 << 20

#: From the bytes and row offsets of some texts to all their keys, the number of keys of each row, and
#: any further values of each key.
Keys = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


def packed_rows(shard: np.ndarray, doc_ids: np.ndarray, records: np.ndarray, known: bool) -> Iterator[pa.RecordBatch]:
    """One row per shard for records (rows of bytes) of documents."""
    order = np.lexsort((doc_ids, shard))
    shard, doc_ids, records = shard[order], doc_ids[order], records[order]
    ends = np.flatnonzero(np.diff(shard, append=-1)) + 1
    rows = []
    for low, high in zip(np.concatenate([[0], ends[:-1]]).tolist(), ends.tolist(), strict=True) if len(shard) else ():
        own = doc_ids[low:high]
        first = np.flatnonzero(np.diff(own, prepend=own[0] - 1))
        rows.append((int(shard[low]), known, own[first].tobytes(), np.diff(first, append=len(own)).astype(np.uint32).tobytes(),
                     records[low:high].tobytes()))
    if rows:
        kinds = [pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)],
                                         ["shard", "known", "doc_ids", "lengths", "records"])


def unpacked(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Doc ids, records (rows of ``width`` bytes) and known flags of packed rows."""
    ids, records, known = [], [], []
    for flag, docs, lengths, own in zip(*(table.column(c).to_pylist() for c in ("known", "doc_ids", "lengths", "records")), strict=True):
        ids.append(np.repeat(np.frombuffer(docs, np.int64), np.frombuffer(lengths, np.uint32)))
        records.append(np.frombuffer(own, np.uint8).reshape(-1, width))
        known.append(np.full(len(ids[-1]), flag))
    return np.concatenate(ids), np.concatenate(records), np.concatenate(known)


def document_batches(batches: Iterator[pa.RecordBatch], keys: Keys) -> Iterator[tuple[np.ndarray, ...]]:
    """Doc ids, keys and their further values for a few megabytes of documents.

    Without a document's repeated keys, by key and then by id.
    """
    for batch in batches:
        ids = np.array(batch.column("doc_id"), np.int64)
        data, offsets = column_bytes(batch.column("text"))
        for low, high in row_slices(offsets, PACK_BYTES):
            own_ids, own_values = [], []
            for a, b in row_slices(offsets[low : high + 1]):
                a, b = a + low, b + low
                found, counts, *more = keys(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                own_ids.append(np.repeat(ids[a:b], counts))
                own_values.append((found, *more))
            doc, key, *more = np.concatenate(own_ids), *map(np.concatenate, zip(*own_values, strict=True))
            order = np.argsort(doc, kind="stable")
            order = order[np.argsort(key[order], kind="stable")]
            doc, key = doc[order], key[order]
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
            yield doc[new], key[new], *(x[order][new] for x in more)


def runs(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries of a sorted array start a run of equal ones, and the length of each entry's run."""
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    at = np.flatnonzero(first)
    return first, np.repeat(np.diff(at, append=len(key)), np.diff(at, append=len(key)))


def to_documents(doc: np.ndarray, record: np.ndarray, shards: int) -> Iterator[pa.RecordBatch]:
    """Send what a shard found out about documents to the shards of their ids, hashed since ids may have a common factor."""
    shard = (mix(doc.astype(np.int64).view(np.uint64)) % np.uint64(shards)).astype(np.int32)
    yield from packed_rows(shard, doc, np.ascontiguousarray(record), True)


def keys_by_document(found: DataFrame) -> DataFrame:
    """Collect the keys that all shards found for a document: ``doc_id`` and ``keys``."""

    def collected(table: pa.Table) -> pa.Table:
        doc, record, _ = unpacked(table, 8)
        order = np.argsort(doc, kind="stable")
        doc, key = doc[order], np.ascontiguousarray(record[order]).view(np.int64).reshape(-1)
        first = np.flatnonzero(runs(doc)[0])
        offsets = pa.array(np.append(first, len(doc)).astype(np.int32))
        return pa.table({"doc_id": doc[first], "keys": pa.ListArray.from_arrays(offsets, pa.array(key))})

    return found.groupBy("shard").applyInArrow(collected, "doc_id long, keys array<long>")


def held_by_smaller(doc: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Mark the entries whose key a smaller doc id holds too."""
    order = np.lexsort((doc, key))
    first, _ = runs(key[order])
    out = np.empty(len(key), bool)
    out[order] = doc[order] > doc[order][np.flatnonzero(first)][np.cumsum(first) - 1] if len(key) else False
    return out


def shard_count(docs: DataFrame) -> int:
    """Shards of the key space: as many as the session has shuffle partitions."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def earlier_keys(docs: DataFrame, keys: Keys) -> DataFrame:
    """The keys of each document that a document with a smaller ``doc_id`` holds too.

    Returns ``doc_id`` and ``keys``; documents without such keys have no row.
    Rows that share an id are one document; rows with a null id take no part.
    """
    shards = shard_count(docs)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, key in document_batches(batches, keys):
            first, _ = runs(key)
            shard, record = ((key >> np.uint64(32)) % np.uint64(shards)).astype(np.int32), key.view(np.uint8).reshape(-1, 8)
            yield from packed_rows(shard[first], doc[first], record[first], False)
            yield from to_documents(doc[~first], record[~first], shards)

    def judged(table: pa.Table) -> pa.Table:
        doc, record, known = unpacked(table, 8)
        key, out = np.ascontiguousarray(record).view(np.uint64).reshape(-1), known.copy()
        out[~known] = held_by_smaller(doc[~known], key[~known])
        return pa.Table.from_batches(to_documents(doc[out], record[out], shards), PACKED_ARROW)

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(pack, PACKED)
    return keys_by_document(rows.groupBy("shard").applyInArrow(judged, PACKED))


def shared_counts(docs: DataFrame, keys: Keys) -> DataFrame:
    """How many keys of each document other documents hold too: ``doc_id`` and ``n_shared``.

    Keys are compared by their shard and 32 bits, so that a few too many may
    count as shared, never too few.
    """
    shards = shard_count(docs)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, key in document_batches(batches, keys):
            first, length = runs(key)
            shard, record = ((key >> np.uint64(32)) % np.uint64(shards)).astype(np.int32), key.view(np.uint8).reshape(-1, 8)[:, :4]
            alone, common = length == 1, first & (length > 1)
            yield from packed_rows(shard[alone], doc[alone], record[alone], False)
            # A key that several of these documents hold goes out twice, under an id that no document needs.
            yield from packed_rows(np.repeat(shard[common], 2), np.full(2 * common.sum(), -1), np.repeat(record[common], 2, axis=0), False)
            owner, count = np.unique(doc[~alone], return_counts=True)
            yield from to_documents(owner, count.astype(np.uint32).view(np.uint8).reshape(-1, 4), shards)

    def judged(table: pa.Table) -> pa.Table:
        doc, record, known = unpacked(table, 4)
        key = np.ascontiguousarray(record).view(np.uint32).reshape(-1)
        own, counted = key[~known], key[known]
        order = np.argsort(own, kind="stable")
        shared = runs(own[order])[1] > 1
        owner, count = np.unique(doc[~known][order][shared], return_counts=True)
        found = np.concatenate([counted, count.astype(np.uint32)]).view(np.uint8).reshape(-1, 4)
        return pa.Table.from_batches(to_documents(np.concatenate([doc[known], owner]), found, shards), PACKED_ARROW)

    def summed(table: pa.Table) -> pa.Table:
        doc, record, _ = unpacked(table, 4)
        owner, which = np.unique(doc, return_inverse=True)
        total = np.bincount(which, np.ascontiguousarray(record).view(np.uint32).reshape(-1), len(owner))
        return pa.table({"doc_id": owner, "n_shared": total.astype(np.int64)})

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(pack, PACKED)
    return rows.groupBy("shard").applyInArrow(judged, PACKED).groupBy("shard").applyInArrow(summed, "doc_id long, n_shared long")
