"""Arrange conversations in a tree of shared beginnings and total what each branch holds.

A node stands for one sequence of first turns, and its members are all
conversations that start with it.  Totals of a branch would need as many joins
as the tree is deep, or a row for each node and ancestor.  Bands of a fixed
height bound both: nodes add their values to the ancestors in their own band,
and only the finished totals of band roots go on to the band above.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamereach.session import cut_lineage, sized_broadcast

#: Conversation ids that are joined to one piece of text before they are hashed.
IDS_TOGETHER = 20_000
#: The key of the root, which no turn has changed.
ROOT = "named_struct('a', 0L, 'b', 0L)"


def placed_turns(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation: ``conv_id``, ``part``, ``depth`` (from 1), ``a``, ``b`` and ``n_bytes``.

    ``a`` and ``b`` are hashes of the turn's place and content.  Turns are
    dealt by ranges, so a conversation of any length is spread over tasks;
    ``part`` says which, and the counts of earlier parts are added.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = cut_lineage(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", content.alias("content"), F.octet_length(text).cast("long").alias("n_bytes")), "turns")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = cut_lineage(rows.repartitionByRange(tasks, "conv_id", "turn", "content").withColumn("part", F.spark_partition_id()), "turn-parts")
    counts = carried(parts, F.count("*").alias("n"), n=F.sum)
    own = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "content")
    return cut_lineage(parts.join(counts, ["conv_id", "part"], "left").withColumn(
        "depth", F.row_number().over(own) + F.coalesce("n", F.lit(0))).select(
        "conv_id", "part", "depth", F.xxhash64("depth", "content").alias("a"), F.xxhash64("content", "depth").alias("b"), "n_bytes"),
        "placed-turns")


def carried(rows: DataFrame, *totals: Column, **merge) -> DataFrame:
    """For conversations that lie in several parts: what the parts before each one add up to.

    Neighbouring parts share one conversation at most, so this has two rows a part at most.
    """
    parts = rows.groupBy("conv_id", "part").agg(*totals)
    split = parts.withColumn("parts", F.count("*").over(Window.partitionBy("conv_id"))).where("parts > 1")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sized_broadcast(cut_lineage(split.select("conv_id", "part", *(f(c).over(before).alias(c) for c, f in merge.items())), "carried"), 2 * tasks)


def beginnings(placed: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and number of first turns: ``conv_id``, ``depth``, ``key``, ``parent`` and ``n_bytes``.

    A key is the exclusive or of its turns' hashes, 128 bits in all, so that
    parts of a conversation can be worked on apart.
    """
    earlier = carried(placed, F.bit_xor("a").alias("xa"), F.bit_xor("b").alias("xb"), xa=F.bit_xor, xb=F.bit_xor)
    own = Window.partitionBy("conv_id", "part").orderBy("depth")
    run = {c: F.bit_xor(c).over(own).bitwiseXOR(F.coalesce(f"x{c}", F.lit(0))) for c in "ab"}
    keyed = placed.join(earlier, ["conv_id", "part"], "left").withColumn("key", F.struct(*(run[c].alias(c) for c in "ab")))
    parent = F.struct(*(F.col(f"key.{c}").bitwiseXOR(F.col(c)).alias(c) for c in "ab"))
    return keyed.select("conv_id", F.col("depth").cast("long"), "key", parent.alias("parent"), "n_bytes").unionByName(
        conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.expr(ROOT).alias("key"),
                             F.lit(None).cast("struct<a: long, b: long>").alias("parent"), F.lit(0).cast("long").alias("n_bytes")))


def hashed_ends(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each node's conversation ids (``key``, ``conv_id``), ascending and joined by commas.

    Ids are joined where they lie sorted; then one task reads the few long
    pieces of a node one after the other, however many ids there are.
    """
    kind = "key struct<a: long, b: long>"

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch.column("key"), batch.column("conv_id").to_pylist()
            at, rows = 0, []
            for _, run in groupby(zip(keys.field("a").to_pylist(), keys.field("b").to_pylist(), strict=True)):
                end = at + sum(1 for _ in run)
                rows += [(at, ids[i], ",".join(map(str, ids[i : min(i + IDS_TOGETHER, end)]))) for i in range(at, end, IDS_TOGETHER)]
                at = end
            place, first, piece = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(place, pa.int64())), pa.array(first, pa.int64()), pa.array(piece, pa.string())],
                                             ["key", "first", "piece"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None

        def row(keys: list, digests: list) -> pa.RecordBatch:
            a, b = (pa.array([k[i] for k in keys], pa.int64()) for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.StructArray.from_arrays([a, b], ["a", "b"]), pa.array(digests, pa.string())], ["key", "ends_sha256"])

        for batch in batches:
            keys, done = batch.column("key"), ([], [])
            for key, piece in zip(zip(keys.field("a").to_pylist(), keys.field("b").to_pylist(), strict=True),
                                  batch.column("piece").to_pylist(), strict=True):
                if key == last:
                    state.update(b"," + piece.encode())
                    continue
                if last is not None:
                    done[0].append(last)
                    done[1].append(state.hexdigest())
                last, state = key, hashlib.sha256(piece.encode())
            yield row(*done)
        if last is not None:
            yield row([last], [state.hexdigest()])

    tasks = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = ends.select("key", "conv_id").repartitionByRange(tasks, "key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(
        joined, f"{kind}, first long, piece string")
    return pieces.repartition(tasks, "key").sortWithinPartitions("key", "first").mapInArrow(hashed, f"{kind}, ends_sha256 string")


def branch_totals(nodes: DataFrame, height: int, deepest: int) -> DataFrame:
    """What each node's branch adds up to: ``key``, ``n_leaves`` and ``saved_tokens``.

    ``nodes`` has ``path``, the keys from the root of a node's band down to itself.
    """
    sums = F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")
    inner = nodes.select(F.explode("path").alias("key"), "leaf", "saved")
    bands = deepest // height
    if bands:
        above = nodes.select(F.col("key").alias("parent"), F.col("path").alias("above"))
        roots = nodes.where((F.col("depth") > 0) & (F.col("depth") % height == 0)).select("key", "parent", "depth").join(above, "parent")
        own = nodes.where(F.col("depth") >= height).groupBy(F.col("path")[0].alias("key")).agg(*sums)
        roots = cut_lineage(roots.join(own, "key").select("key", "depth", "above", "leaf", "saved"), "band-roots")
        level = roots.where(F.col("depth") == bands * height)
        finished = [level]
        for band in range(bands - 1, 0, -1):
            from_below = level.groupBy(F.col("above")[0].alias("key")).agg(F.sum("leaf").alias("l"), F.sum("saved").alias("s"))
            level = cut_lineage(roots.where(F.col("depth") == band * height).join(from_below, "key", "left").select(
                "key", "depth", "above", (F.col("leaf") + F.coalesce("l", F.lit(0))).alias("leaf"),
                (F.col("saved") + F.coalesce("s", F.lit(0))).alias("saved")), "band-totals")
            finished.append(level)
        for level in finished:
            inner = inner.unionByName(level.select(F.explode("above").alias("key"), "leaf", "saved"))
    return inner.groupBy("key").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = 32) -> DataFrame:
    """The tree of all beginnings that conversations have, one row for each node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns go by
    ``turn``, null first; those that share a number go in a fixed order of
    their contents.  A null role or text is empty; rows without ``conv_id``
    take no part.  ``conversations`` adds the ids of conversations that may
    have no turns.  No conversation gives no rows.

    Returns ``conv_id`` (the smallest member), ``depth`` (turns; the root has
    0), ``parent_conv_id`` (the parent's ``conv_id``; null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the
    branch), ``saved_tokens`` (bytes of last texts that storing each node of
    the branch once saves) and ``ends_sha256`` (of the ids of the members that
    end here).  Trees deeper than the square of ``height`` get higher bands.
    """
    placed = placed_turns(turns)
    ids = placed.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    rows = cut_lineage(beginnings(placed, ids.distinct()), "beginnings")
    deepest = rows.agg(F.max("depth")).first()[0] or 0
    height = max(height, math.isqrt(deepest) + 1)
    in_band = Window.partitionBy("conv_id", F.floor(F.col("depth") / height)).orderBy("depth")
    nodes = cut_lineage(rows.withColumn("path", F.collect_list("key").over(in_band)).groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("n_bytes").alias("n_bytes"), F.first("path").alias("path")), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = cut_lineage(nodes.join(children, "key", "left").select(
        "key", "conv_id", "n_convs", "depth", "parent", "path", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved")), "trie-families")
    last = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "key")).alias("last")).select("last.key", "conv_id")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(branch_totals(nodes, height, deepest), "key").join(hashed_ends(last), "key", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
