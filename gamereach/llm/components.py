"""Connected components of a graph of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamereach.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``id`` and ``component``.

    ``edges`` has the columns ``a`` and ``b``.  Each round merges every id into
    its first neighbour and keeps the edges between merged ids.  The smallest
    neighbour comes first in every other round, which gathers a group around its
    smallest id at once; a random one in the rounds between, which shrinks any
    graph, long chains too, by a good part.  Only one row per id or edge is
    moved, however many neighbours it has, and an id takes part only as long as
    it has neighbours.
    """
    edges = cut_lineage(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(steps)
        order = F.struct(*([F.xxhash64("b", F.lit(turn))] if turn % 2 else []), "b").alias("first")
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).unionByName(
            edges.select("a", F.col("a").alias("b"))).unionByName(edges.select(F.col("b").alias("a"), "b"))
        step = cut_lineage(both.select("a", order).groupBy("a").agg(F.min("first").getField("b").alias("to")), "merges")
        steps.append(step)
        left, right = step.toDF("a", "left"), step.toDF("b", "right")
        edges = cut_lineage(edges.join(left, "a").join(right, "b").where("left != right").select(
            F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")).distinct(), "edges")
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    # From the last round back to the first, where an id went and where that went later on.
    merged = steps.pop().toDF("id", "root")
    while steps:
        merged = steps.pop().toDF("id", "to").join(merged.toDF("to", "root"), "to", "left").select(
            "id", F.coalesce("root", "to").alias("root"))
    merged = cut_lineage(merged, "merged")
    smallest = merged.groupBy("root").agg(F.min("id").alias("component"))
    return merged.join(smallest, "root").select("id", "component")
