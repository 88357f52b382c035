"""Rank the rows of a table by a distributed radix sort, least significant digit first.

Sorted by value ranges, a table is only as balanced as its values: a score that
a third of all rows share lands in one task.  Here each pass is a stable
counting sort.  Tasks count the digits of their block, running totals over all
blocks say where each row goes, and every new block gets exactly as many rows
as the others.  Blocks travel as one packed row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamereach.session import cut_lineage

#: Bits of the key that one pass sorts by.
DIGIT_BITS = 16
#: Rows of the smallest block; smaller tables have fewer blocks.
LEAST_ROWS = 4096
BLOCKS = "block long, records binary"


def digit(high: np.ndarray, low: np.ndarray, low_bits: int, at: int, bits: int) -> np.ndarray:
    """``bits`` bits, from bit ``at`` on, of the composite key ``high`` · 2**``low_bits`` + ``low``."""
    mask = np.uint64((1 << bits) - 1)
    if at >= low_bits:
        return (high >> np.uint64(at - low_bits)) & mask
    part = low >> np.uint64(at)
    if at + bits > low_bits:
        part = part | high << np.uint64(low_bits - at)
    return part & mask


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def rank_rows(rows: DataFrame, descending: str, ascending: str) -> DataFrame:
    """Number the rows from 1 on by one column, greatest first, and then by another, smallest first.

    All columns must be ``long`` and never null; the result has them and
    ``rank``.  Rows that agree in both columns get ranks next to each other, in
    no particular order.  ``rows`` is read several times: pass a written table.
    An empty table stays empty.
    """
    spark, names = rows.sparkSession, rows.columns
    width, first, second = len(names), names.index(descending), names.index(ascending)
    count, top, bottom, least, most = rows.agg(
        F.count("*"), F.max(descending), F.min(descending), F.min(ascending), F.max(ascending)).first()
    if not count:
        return rows.withColumn("rank", F.lit(0).cast("long"))
    low_bits, all_bits = (most - least).bit_length(), (most - least).bit_length() + (top - bottom).bit_length()
    size = max(LEAST_ROWS, -(-count // int(spark.conf.get("spark.sql.shuffle.partitions"))))

    def digits(records: np.ndarray, at: int, bits: int) -> np.ndarray:
        # Differences of 64-bit numbers always fit in unsigned ones.
        high = np.uint64(top % (1 << 64)) - records[:, first].view(np.uint64)
        low = records[:, second].view(np.uint64) - np.uint64(least % (1 << 64))
        return digit(high, low, low_bits, at, bits).astype(np.int64)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            records = np.stack([np.array(c, np.int64) for c in batch.columns], axis=1)
            for at in range(0, len(records), size):
                yield _batch([(number, records[at : at + size].tobytes())], ["block", "records"], [pa.int64(), pa.binary()])
                number += 1

    blocks = cut_lineage(rows.mapInArrow(packed, BLOCKS), "radix-blocks")
    for at in range(0, all_bits, DIGIT_BITS):
        blocks = _sorted_by_digit(blocks, lambda r, at=at: digits(r, at, min(DIGIT_BITS, all_bits - at)), size, width)

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("records").to_pylist(), strict=True):
                records = np.frombuffer(data, np.int64).reshape(-1, width)
                rank = block * size + 1 + np.arange(len(records))
                yield pa.RecordBatch.from_arrays([*map(pa.array, records.T), pa.array(rank)], [*names, "rank"])

    if not all_bits:  # all rows agree, but their blocks have no places yet
        blocks = _sorted_by_digit(blocks, lambda r: np.zeros(len(r), np.int64), size, width)
    return blocks.mapInArrow(ranked, ", ".join(f"`{c}` long" for c in [*names, "rank"]))


def _sorted_by_digit(blocks: DataFrame, digits, size: int, width: int) -> DataFrame:
    """One stable pass: all rows by digit, and rows of one digit in the order they had."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("records").to_pylist(), strict=True):
                value, n = np.unique(digits(np.frombuffer(data, np.int64).reshape(-1, width)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(value), block)), pa.array(value), pa.array(n)],
                                                 ["block", "digit", "n"])

    counts = cut_lineage(blocks.mapInArrow(counted, "block long, digit long, n long"), "radix-counts")
    # One row for each digit value; the window over them is as small as a digit.
    before = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", (
        F.sum("n").over(Window.orderBy("digit")) - F.col("n")).alias("smaller"))
    earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
    starts = counts.withColumn("earlier", earlier).join(before, "digit").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("digit", (F.col("smaller") + F.col("earlier")).alias("start")))).alias("starts"))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, starts in zip(batch.column("records").to_pylist(), batch.column("starts"), strict=True):
                records = np.frombuffer(data, np.int64).reshape(-1, width)
                value = digits(records)
                order = np.argsort(value, kind="stable")
                run = np.flatnonzero(np.diff(value[order], prepend=-1))
                lengths = np.diff(run, append=len(order))
                place = np.arange(len(order)) + np.repeat(np.array(starts.values.field("start"), np.int64) - run, lengths)
                edges = np.flatnonzero(np.diff(place // size, prepend=-1, append=-1))
                yield _batch([(int(place[a] // size), (place[a:b] % size).tobytes(), records[order[a:b]].tobytes())
                              for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)],
                             ["block", "places", "records"], [pa.int64(), pa.binary(), pa.binary()])

    def gathered(pieces: pa.Table) -> pa.Table:
        place = np.concatenate([np.frombuffer(x, np.int64) for x in pieces.column("places").to_pylist()])
        records = np.concatenate([np.frombuffer(x, np.int64).reshape(-1, width) for x in pieces.column("records").to_pylist()])
        out = np.empty_like(records)
        out[place] = records
        return pa.table({"block": pieces.column("block")[:1], "records": pa.array([out.tobytes()], pa.binary())})

    moved = blocks.join(starts, "block").select("records", "starts").mapInArrow(dealt, "block long, places binary, records binary")
    return cut_lineage(moved.groupBy("block").applyInArrow(gathered, BLOCKS), "radix-blocks")
