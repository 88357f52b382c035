"""Session-level helpers: the shared work folder and small plan utilities."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, creating it from config.

    Model fits and lineage cuts need shared storage that survives the loss of
    an executor.  The folder comes from ``spark.checkpoint.dir``; callers on a
    cluster point that setting at HDFS, S3 or another shared file system.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example hdfs:///tmp/checkpoints) before running fits or streams"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder below the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/gamereach/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and read it back.

    The returned DataFrame depends only on the written files, so it can
    safely overwrite a table its inputs came from, and later jobs reuse the
    result instead of recomputing it.  Unlike ``DataFrame.checkpoint``,
    which runs the plan once to count and again to save, this computes it
    once.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Copies of one row that one task writes.
COPIES_PER_TASK = 10_000


def repeat_rows(df: DataFrame, times: str, copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column.

    Rows with many copies are dealt to several tasks in groups of copies, so
    that no task writes, and no array holds, all copies of one row.
    """
    count, groups = F.col(times), F.expr(f"(`{times}` - 1) div {copies_per_task}")
    few = df.where(count.between(1, copies_per_task)).withColumn("_copy", F.explode(F.sequence(F.lit(1), count)))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    many = (
        df.where(count > copies_per_task)
        .withColumn("_group", F.explode(F.sequence(F.lit(0), groups)))
        .repartition(tasks, *df.columns, "_group")
        .withColumn("_copy", F.explode(F.sequence(
            F.lit(1), F.least(F.lit(copies_per_task), count - F.col("_group") * copies_per_task))))
        .drop("_group")
    )
    return few.unionByName(many).drop(times, "_copy")


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it provably has at most ``max_rows`` rows.

    The count runs on the small side only.  Beyond the bound the plain
    DataFrame is returned and Spark picks a shuffle join (or AQE converts it
    at run time if it turns out small after all).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
