"""Saved factor models: two tables of latent vectors, one per side.

A model is a pair of DataFrames ``id, features array<float>``: one row per
player and one per game.  Keeping the factors as tables (rather than an
opaque model object) lets scoring, ranking and evaluation run as ordinary
joins, and lets the same code serve freshly fitted and previously saved
models.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

USER_DIR = "user_factors"
GAME_DIR = "game_factors"
VERSIONS_DIR = "versions"


@dataclass
class FactorModel:
    users: DataFrame  # id bigint, features array<float>
    games: DataFrame  # id int, features array<float>

    @property
    def rank(self) -> int | None:
        """Vector length, read from the game side (a few hundred rows at most)."""
        row = self.games.select(F.max(F.size("features")).alias("r")).first()
        return None if row is None or row["r"] is None or row["r"] < 0 else int(row["r"])

    def save(self, path: str) -> None:
        """Replace the model at ``path`` by this one.

        Each save is a folder of its own, which counts once a file of the
        model's folder names it.  A save that stops half-way changes nothing,
        and readers never see the sides of two models together.
        """
        spark, version = self.users.sparkSession, f"model-{uuid.uuid4().hex}"
        self.users.write.parquet(f"{path}/{version}/{USER_DIR}")
        self.games.write.parquet(f"{path}/{version}/{GAME_DIR}")
        number = (_current(spark, path) or (0, ""))[0] + 1
        row = spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(version).alias("version"))
        row.coalesce(1).write.mode("append").parquet(f"{path}/{VERSIONS_DIR}")

    def sides(self) -> DataFrame:
        """Both sides in one table: ``side`` ('user' or 'game'), ``id`` int, ``features``."""
        return self.users.select(
            F.lit("user").alias("side"), F.col("id").cast("int").alias("id"), "features"
        ).unionByName(
            self.games.select(
                F.lit("game").alias("side"), F.col("id").cast("int").alias("id"), "features"
            )
        )


def normalize_factors(df: DataFrame, id_type: str) -> DataFrame:
    return df.select(F.col("id").cast(id_type).alias("id"), F.col("features"))


def from_tables(users: DataFrame, games: DataFrame) -> FactorModel:
    return FactorModel(normalize_factors(users, "bigint"), normalize_factors(games, "int"))


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _current(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Number and folder of the model saved last at ``path``."""
    if not _exists(spark, f"{path}/{VERSIONS_DIR}"):
        return None
    row = spark.read.schema("number long, version string").parquet(f"{path}/{VERSIONS_DIR}").agg(F.max(F.struct("number", "version"))).first()[0]
    return (row["number"], row["version"]) if row else None


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a model saved by :meth:`FactorModel.save` or by ``ALSModel.save``."""
    current = _current(spark, path)
    folder = f"{path}/{current[1]}" if current else path
    if _exists(spark, f"{folder}/{USER_DIR}"):
        return load_model_tables(spark, f"{folder}/{USER_DIR}", f"{folder}/{GAME_DIR}")
    from pyspark.ml.recommendation import ALSModel

    als = ALSModel.load(path)
    return from_tables(als.userFactors, als.itemFactors)


def load_model_tables(spark: SparkSession, user_path: str, game_path: str) -> FactorModel:
    """Load a model whose two sides live in separate Parquet locations."""
    return from_tables(spark.read.parquet(user_path), spark.read.parquet(game_path))


# --- reference SQL (DuckDB): both sides of the model stored in a data folder --------

MODEL_SIDES_SQL = (
    "SELECT 'user' AS side, CAST(id AS INTEGER) AS id, features FROM user_factors "
    "UNION ALL SELECT 'game', CAST(id AS INTEGER), features FROM game_factors"
)
