"""Resolve the named tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def looks_like_path(source: str) -> bool:
    """A relation given as text is a path when it has a separator or a scheme.

    Text like ``parquet.`/data/activity` `` names a format and a path, which Spark
    resolves as it does a table name.
    """
    if source.endswith("`"):
        return False
    return "/" in source or ":" in source or source.endswith(".parquet")
