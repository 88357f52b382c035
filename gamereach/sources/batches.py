"""Tables that grow by batches, one partition each.

A batch only adds a partition, so a late or repeated batch costs no more than
its own rows.  Readers combine all batches with one aggregation.  Files appear
when a write ends, so a stop at any moment leaves the table as it was before or
after the batch.  :func:`rewrite` is the job that keeps reading cheap: it
combines all batches into a new table.

The caller gives ``combine``, which must return the same rows whether it is
applied to all batches at once or to results of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Combine = Callable[[DataFrame], DataFrame]


def add_batch(batch: DataFrame, path: str, combine: Combine, number: int | None = None) -> None:
    """Add a batch to the table at ``path``.

    ``number`` identifies the batch, as a stream's batch id does: adding it
    again replaces its partition by the same rows.
    """
    name = uuid.uuid4().hex if number is None else str(number)
    combine(batch).write.mode("overwrite").parquet(f"{path}/batch={name}")


def read_merged(spark: SparkSession, path: str, combine: Combine) -> DataFrame:
    """The table's rows over all batches added so far."""
    return combine(spark.read.parquet(path).drop("batch"))


def rewrite(spark: SparkSession, path: str, target: str, combine: Combine) -> None:
    """Combine all batches of ``path`` into one, as a new table at ``target``.

    The old table stays for jobs that still read it; point writers and readers
    to the new one and remove the old one then.
    """
    add_batch(read_merged(spark, path, combine), target, combine)
