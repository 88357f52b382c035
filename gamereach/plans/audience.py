"""Exporting target audiences for a game from a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamereach.operators.scoring import (
    AUDIENCE_SIZE, POSITIVE_CANDIDATES_SQL, TOP_NEW_PLAYERS_SQL, TOP_USERS_SQL, candidate_users,
    positive_candidates, top_users_for_game,
)
from gamereach.session import cut_lineage
from gamereach.sources.activity import scan_activity
from gamereach.sources.factors import FactorModel

AUDIENCE_COLUMNS = ["player", "game", "pred"]


def _as_audience(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("user_id").cast("int").alias("player"),
        F.col("game_id").cast("int").alias("game"),
        F.col("prediction").cast("double").alias("pred"),
    )


def write_audience(audience: DataFrame, path: str, files: int = 1) -> DataFrame:
    """Replace ``path`` with the audience in ``files`` Parquet files and read it back.

    The audience is worked out before anything is replaced.

    Only the final write runs in ``files`` tasks.
    """
    cut_lineage(audience, "audience").repartition(files).write.mode("overwrite").parquet(path)
    return audience.sparkSession.read.parquet(path)


def export_audience(model: FactorModel, game_id: int, output_path: str,
                    k: int = AUDIENCE_SIZE, files: int = 1) -> DataFrame:
    """The k best-scoring modelled players for the game, written as one file.

    The result is bounded by k, so a single output file is always small.
    """
    top = top_users_for_game(model, game_id, k, model.rank)
    return write_audience(_as_audience(top), output_path, files)


def export_new_players(activity, model: FactorModel, game_id: int, output_path: str,
                       k: int = AUDIENCE_SIZE, candidates: DataFrame | None = None) -> DataFrame:
    """The k best-scoring players to recruit for the game, written as one file.

    They are in-segment players of other games who do not play this one, or the
    players in the ``user_id`` column of ``candidates``, who may play it already.
    ``activity`` may be a DataFrame, a path, a table name or relation text.
    """
    if candidates is None:
        rows = scan_activity(model.users.sparkSession, activity, ["user_id", "game_id", "web_mobile", "area"])
        candidates = candidate_users(rows, game_id)
    top = top_users_for_game(model, game_id, k, model.rank, candidates)
    return write_audience(_as_audience(top), output_path)


def export_positive_candidates(activity: DataFrame, model: FactorModel, game_id: int,
                               output_path: str, files: int = 1) -> DataFrame:
    """In-segment players not yet playing the game who score above 0, written out.

    This audience has no size limit, so on large data pass ``files`` > 1:
    one file means one task writes every row.
    """
    cands = positive_candidates(activity, model, game_id, rank=model.rank)
    return write_audience(_as_audience(cands), output_path, files)


def read_audience(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*AUDIENCE_COLUMNS)


# --- reference SQL (DuckDB) for the default game 1057 and k = 5000 ------------------

EXPORTED_AUDIENCE_SQL = (
    "SELECT CAST(user_id AS INTEGER) AS player, CAST(game_id AS INTEGER) AS game, "
    f"prediction AS pred FROM ({TOP_USERS_SQL})"
)
EXPORTED_NEW_PLAYERS_SQL = (
    "SELECT CAST(user_id AS INTEGER) AS player, CAST(game_id AS INTEGER) AS game, "
    f"prediction AS pred FROM ({TOP_NEW_PLAYERS_SQL})"
)
EXPORTED_POSITIVE_CANDIDATES_SQL = (
    "SELECT CAST(user_id AS INTEGER) AS player, CAST(game_id AS INTEGER) AS game, "
    f"prediction AS pred FROM ({POSITIVE_CANDIDATES_SQL})"
)
