"""Token files: a corpus as packed token ids in document order.

A token file is a Parquet file whose rows are segments: whole documents, one
after the other, with their ids packed by ``packed_blocks``.  Segments are
numbered within a shard and shards within the folder, both in ascending
``doc_id`` order, so a trainer can read the corpus as one long sequence or
seek to any document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamereach.llm.packed_blocks import pack, unpack
from gamereach.llm.piece_encoder import encoder
from gamereach.session import sized_broadcast

#: A segment is closed at the first document that takes it to so many ids.
SEGMENT_IDS = 1 << 20
SEGMENTS = "shard int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, packed binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode each row's whole text, append ``end_id`` to it, and write token files to a new folder.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read.  Rows are ordered by ``doc_id`` (null first; rows that share an id,
    by text).  A null text is empty and has the end id alone; an empty table
    gives a folder without segments.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = TaskContext.get().partitionId(), 0

        def closed(ids: list, doc_ids: list, lengths: list) -> pa.RecordBatch:
            all_ids = np.concatenate(ids)
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([number], pa.int32()), pa.array([len(all_ids)], pa.int64()),
                pa.array([[x for part in doc_ids for x in part]], pa.list_(pa.int64())),
                pa.array([np.concatenate(lengths)], pa.list_(pa.int64())), pa.array([pack(all_ids)], pa.binary()),
            ], ["shard", "segment", "n_ids", "doc_ids", "lengths", "packed"])

        held: tuple[list, list, list] = ([], [], [])
        for batch in batches:
            for low, ids, counts in whole_rows(encoder(tokenizer).token_ids(batch.column("text"))):
                held[0].append(np.insert(ids, np.cumsum(counts), np.uint32(end_id)))
                held[1].append(batch.column("doc_id").slice(low, len(counts)).to_pylist())
                held[2].append(counts + 1)
                if sum(map(len, held[0])) >= SEGMENT_IDS:
                    yield closed(*held)
                    held, number = ([], [], []), number + 1
        if held[0]:
            yield closed(*held)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENTS).write.option("compression", "uncompressed").parquet(path)


def whole_rows(parts: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Join parts of ids that continue one row: first row, ids, and ids of each row."""
    held: list = []
    for low, ids, counts in parts:
        if held and held[0][0] != low:
            yield low_joined(held)
            held = []
        held.append((low, ids, counts))
    if held:
        yield low_joined(held)


def low_joined(parts: list) -> tuple[int, np.ndarray, np.ndarray]:
    """One part from several that start in the same row; all but the last lie within it."""
    counts = parts[-1][2].copy()
    counts[0] += sum(int(p[2][0]) for p in parts[:-1])
    return parts[0][0], np.concatenate([p[1] for p in parts]), counts


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: one row per document, in any order.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (end id included) and ``ids_crc32``, the checksum of its ids
    as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    sizes = segments.select("shard", "segment", "n_ids")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier.orderBy("shard")), F.lit(0)).alias("shard_start"))
    starts = sizes.join(sized_broadcast(shards, 1_000_000), "shard").select(
        "shard", "segment", (F.col("shard_start") + F.coalesce(
            F.sum("n_ids").over(earlier.partitionBy("shard").orderBy("segment")), F.lit(0))).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, packed in zip(*(batch.column(c) for c in ("start", "doc_ids", "lengths", "packed")), strict=True):
                data, counts = memoryview(unpack(packed.as_py()).astype("<u4").tobytes()), np.array(lengths.values, np.int64)
                ends = np.cumsum(counts)
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return segments.join(sized_broadcast(starts, 1_000_000), ["shard", "segment"]).select(
        "start", "doc_ids", "lengths", "packed").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
