"""Scanning the activity relation with its declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gamereach.sources.catalog import looks_like_path

# The declared activity schema: column name and Spark type.
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("game_id", T.IntegerType()),
        T.StructField("web_mobile", T.IntegerType()),
        T.StructField("area", T.StringType()),
        T.StructField("save_sum_game", T.IntegerType()),
        T.StructField("login_days_game", T.IntegerType()),
        T.StructField("login_times_game", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# The seven columns the rating and targeting jobs read.
JOB_COLUMNS = [
    "user_id",
    "game_id",
    "web_mobile",
    "area",
    "save_sum_game",
    "login_days_game",
    "login_times_game",
]

# The eight columns that identify a delivered activity row.
ROW_COLUMNS = JOB_COLUMNS + ["updated_at"]

# The columns that identify one player's totals in one game, platform and market.
KEY_COLUMNS = ["user_id", "game_id", "web_mobile", "area"]


class SchemaError(ValueError):
    """A relation lacks a required column or carries it with another type."""


def check_columns(df: DataFrame, required: T.StructType, columns: list[str]) -> None:
    """Fail with one clear message naming every missing or mistyped column."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    expected = {f.name: f.dataType for f in required.fields}
    problems = []
    for name in columns:
        if name not in actual:
            problems.append(f"missing column {name!r}")
        elif actual[name] != expected[name]:
            problems.append(
                f"column {name!r} has type {actual[name].simpleString()}, "
                f"expected {expected[name].simpleString()}"
            )
    if problems:
        raise SchemaError("activity relation: " + "; ".join(problems))


def load_relation(spark: SparkSession, source) -> DataFrame:
    """Accept a DataFrame, a path to Parquet files, a table name, or text like ``parquet.`/path` ``."""
    if isinstance(source, DataFrame):
        return source
    if looks_like_path(source):
        return spark.read.parquet(source)
    return spark.table(source)


def scan_activity(spark: SparkSession, source, columns: list[str] | None = None) -> DataFrame:
    """Read activity from a path, table name or DataFrame, keeping only ``columns``.

    Types are checked against the declared schema before any job runs, so a
    wrong input fails at once instead of deep inside a fit.  Only the selected
    columns reach the Parquet reader (column pruning), and later filters on
    them are pushed into the scan by Catalyst.
    """
    columns = list(columns or JOB_COLUMNS)
    df = load_relation(spark, source)
    check_columns(df, ACTIVITY_SCHEMA, columns)
    return df.select(*columns)
