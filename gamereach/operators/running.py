"""Exact running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamereach.session import cut_lineage, sized_broadcast


def running_totals(rows: DataFrame, key: str, order: list[Column], columns: list[str]) -> DataFrame:
    """Replace ``columns`` by their sums over the group's rows so far, in the given order.

    A window over a whole group would put a group that holds most rows in one
    task.  Here rows are dealt by ranges of the key and the order; each range
    is summed on its own, and starts with what the ranges before it add up to.
    The order must tell the rows of a group apart.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cut_lineage(rows.repartitionByRange(tasks, key, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each group, and one more for each range.
    starts = dealt.groupBy(key, "_part").agg(*(F.sum(c).alias(c) for c in columns)).select(
        key, "_part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in columns))
    so_far = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return dealt.join(sized_broadcast(cut_lineage(starts, "range-starts"), 1_000_000), [key, "_part"]).select(
        *((F.sum(c).over(so_far) + F.col(f"_{c}")).alias(c) if c in columns else F.col(c) for c in rows.columns))
