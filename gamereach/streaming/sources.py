"""File-based streaming sources and restart-safe sinks.

A streaming file source lists a folder; to stream one file of a folder that
holds other tables, the folder is listed with a file-name filter.  Sinks
write each micro-batch to its own ``batch_id=N`` folder, replacing that
folder if the batch is replayed after a failure, so a replay never leaves
duplicates behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm_fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    p = jvm_fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet rows from a folder, or from one file within a folder."""
    p, fs = _fs(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        reader = reader.option("pathGlobFilter", p.getName())
        return reader.parquet(p.getParent().toString())
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to ``path/batch_id=N``; a replay replaces the same folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All micro-batch folders under ``path`` (empty with ``schema`` if none was written yet)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)
