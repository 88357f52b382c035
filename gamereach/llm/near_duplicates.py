"""Exact Jaccard join of documents on sets of word n-grams.

Two similar documents share nearly all their grams.  So a document with more
than a few grams of its own is done at once, which leaves little to compare.
The rest is grouped by their rarest grams, since similar sets have one of those in
common, and each group is joined through a prefix tree of its sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamereach.llm.components import components
from gamereach.llm.gram_trie import link_sets
from gamereach.llm.line_dedup import with_keys
from gamereach.llm.shared_keys import shared_counts
from gamereach.llm.text_bytes import column_bytes, mix, row_slices, word_hashes
from gamereach.session import cut_lineage

#: Counters of the estimate of how frequent grams are, and how many travel in one row.
COUNTERS, COUNTER_ROW = 1 << 22, 1 << 16
#: Grams of the sets that one task joins at once; a larger group is joined in pairs of parts.
CELL_GRAMS = 8_000_000


def word_grams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and their number in each row; a shorter row is one run."""
    words, first = word_hashes(data, offsets)
    size = np.diff(first)
    counts = np.where(size >= n, size - n + 1, np.minimum(size, 1))
    out = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for i in range(n):
        out = mix(out + words[i : len(words) - n + 1 + i]) if len(out) else out
    ends = np.cumsum(counts)
    starts = ends - counts
    grams = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    full = np.flatnonzero(size >= n)
    at = np.arange(len(grams)) + np.repeat(first[:-1] - starts, counts)
    long = np.repeat(size >= n, counts)
    grams[long] = out[at[long]]
    for i in np.flatnonzero((size < n) & (size > 0)).tolist():
        own = np.uint64(0)
        for word in words[first[i] : first[i + 1]]:
            own = mix(np.array([own ^ word]))[0]
        grams[starts[i]] = own ^ np.uint64(size[i])
    assert len(full) == 0 or len(out)
    return grams, counts


def gram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct grams of each row, ascending: row, gram, and the number in each row."""
    grams, counts = word_grams(data, offsets, n)
    row = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((grams, row))
    row, grams = row[order], grams[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
    return row[new], grams[new], np.bincount(row[new], minlength=len(counts))


def describe_sets(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and a two-part digest of each row's set of grams."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            for low, high in row_slices(offsets):
                _, grams, counts = gram_sets(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], n)
                at = np.concatenate([[0], np.cumsum(counts)])
                digests = []
                for salt in (1, 2):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(salt)))])
                    digests.append(pa.array((sums[at[1:]] - sums[at[:-1]]).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.array(counts, pa.int64()), *digests],
                    ["doc_id", "n_shingles", "digest", "digest2"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(described, "doc_id long, n_shingles long, digest long, digest2 long")


def read_sets(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id`` and ``grams`` of each row."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            for low, high in row_slices(offsets):
                _, grams, counts = gram_sets(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], n)
                at = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.ListArray.from_arrays(at, pa.array(grams.view(np.int64)))],
                    ["doc_id", "grams"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, grams array<long>")


def list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists of longs, as unsigned, and the offset of each row."""
    at = np.array(column.offsets, np.int64)
    return np.array(column.values, np.int64).view(np.uint64)[at[0] : at[-1]], at - at[0]


def gram_weights(sets: DataFrame) -> np.ndarray:
    """A rough count of how many sets hold a gram, for each remainder of its hash, on a scale of 0 to 255.

    The table has the same size for any corpus.  It orders the grams; a rough
    order makes the join slower, not wrong.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            grams, _ = list_values(batch.column("grams"))
            total += np.bincount((grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
        if total.any():
            parts = total.reshape(-1, COUNTER_ROW)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])], ["part", "counts"])

    def summed(table: pa.Table) -> pa.Table:
        total = np.zeros(COUNTER_ROW)
        for own in table.column("counts"):
            total += np.frombuffer(own.as_py(), np.uint32)
        return pa.table({"part": table.column("part")[:1], "counts": [np.minimum(16 * np.log2(1 + total), 255).astype(np.uint8).tobytes()]})

    rows = sets.select("grams").mapInArrow(counted, "part int, counts binary").groupBy("part").applyInArrow(summed, "part int, counts binary")
    weights = np.zeros((COUNTERS // COUNTER_ROW, COUNTER_ROW), np.uint8)
    for part, own in rows.collect():
        weights[part] = np.frombuffer(own, np.uint8)
    return weights.reshape(-1)


def link_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose sets of ``n``-word grams overlap by ``percent`` of their union or more.

    Words are what stands between ASCII white space, with A-Z lower-cased.  A
    document's set has its distinct runs of ``n`` words; fewer words are one run.  Returns
    ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``, the
    smallest id reachable over links, its own included; one row per row of
    ``docs``.  A document without words is linked with nothing.  Rows that share
    an id are one document; a row with a null id is linked with nothing.
    """
    sets = cut_lineage(describe_sets(docs, n), "set-digests")
    real = sets.where("n_shingles > 0 and doc_id is not null")
    digest = ["digest", "digest2", "n_shingles"]
    groups = cut_lineage(real.groupBy(*digest).agg(F.min("doc_id").alias("first_id")), "equal-sets")

    shared = shared_counts(docs, lambda data, offsets: word_grams(data, offsets, n))
    close = groups.join(shared, F.col("first_id") == F.col("doc_id")).where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
    texts = with_keys(docs, close.groupBy("doc_id").agg(F.first("n_shared").alias("keys"))).where("keys is not null")
    grams = cut_lineage(read_sets(texts, n), "gram-sets")

    edges = real.join(groups, digest).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    linked = components(edges.unionByName(link_sets_in_groups(grams, percent)))
    return sets.join(linked, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def link_sets_in_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets (``doc_id``, ``grams``) that connect all similar ones: ``a`` and ``b``."""
    weights = sets.sparkSession.sparkContext.broadcast(gram_weights(sets))

    def rare_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, at = list_values(batch.column("grams"))
            size = np.diff(at)
            row = np.repeat(np.arange(len(size)), size)
            order = np.lexsort((grams, weights.value[(grams % np.uint64(COUNTERS)).astype(np.int64)], row))
            # Similar sets share at least percent of either, so the first of their common grams is among these.
            few = size - -(-size * percent // 100) + 1
            taken = np.arange(len(row)) - at[:-1][row] < few[row]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row[taken])), pa.array(grams[order][taken].view(np.int64))], ["doc_id", "gram"])

    rare = cut_lineage(sets.mapInArrow(rare_grams, "doc_id long, gram long"), "rare-grams")
    holders = rare.groupBy("gram").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    groups = components(rare.join(holders, "gram").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))

    # Similar sets have nearly the same size: the same class of sizes, or the next one.
    step = float(np.log(100 / percent)) if percent < 100 else 1.0
    sized = sets.join(groups, F.col("doc_id") == F.col("id")).withColumn("size", F.size("grams")).withColumn(
        "class", F.floor(F.log("size") / step).cast("int"))
    members = sized.select("component", "doc_id", "size", "grams", F.explode(F.array("class", F.col("class") - 1)).alias("class"))
    parts = members.groupBy("component", "class").agg(
        F.sum("size").alias("total"), F.count("*").alias("n")).where("n > 1").select(
        "component", "class", F.ceil(F.col("total") / CELL_GRAMS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    cells = members.join(parts, ["component", "class"]).withColumn("own", own).select(
        "component", "class", "doc_id", "grams", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
            F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))).alias("pair"))

    def joined(table: pa.Table) -> pa.Table:
        ids = np.array(table.column("doc_id"), np.int64)
        grams, at = list_values(table.column("grams").combine_chunks())
        weight = weights.value[(grams % np.uint64(COUNTERS)).astype(np.int64)]
        order = np.lexsort((grams, weight))
        grams, rank = grams[order], np.zeros(len(grams), np.int32)
        rank[order[1:]] = np.cumsum(grams[1:] != grams[:-1], dtype=np.int32)
        distinct = int(rank[order[-1]]) + 1
        del grams, weight, order
        labels = link_sets([np.sort(x) for x in np.split(rank, at[1:-1])], distinct, percent)
        some = labels != np.arange(len(labels))
        return pa.table({"a": ids[some], "b": ids[labels[some]]})

    return cells.groupBy("component", "class", "pair").applyInArrow(joined, "a long, b long")
