"""Keeping personal data no longer than needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamereach.session import cut_lineage


def named_player(line: str | Column) -> Column:
    """The player that a dump line names, as text; null if it names none, also in lines that were cut off later."""
    name = F.regexp_extract(line, r"^PredictResult\((-?[0-9]+),", 1)
    return F.when(name != "", F.coalesce(name.try_cast("long").cast("string"), name))


def purge_inactive_players(activity: DataFrame, user_factors: DataFrame, dumps: DataFrame, cutoff: str, output_path: str) -> DataFrame:
    """Write the three tables without the players who had no activity since ``cutoff``.

    A player with one recent row, on any platform or market, keeps all rows.
    All others are removed everywhere, also those without any activity.  Dump
    lines that name no player stay.  The tables are written as folders of
    ``output_path``; the given ones stay as they are.  Returns for each table
    its rows, those removed, and the players that they belonged to.
    """
    active = cut_lineage(activity.where(F.col("updated_at") >= F.to_timestamp(F.lit(cutoff))).select(
        F.col("user_id").cast("string").alias("_active")).distinct(), "active-players")
    stores = {"activity": (activity, F.col("user_id").cast("string")), "user_factors": (user_factors, F.col("id").cast("string")),
              "prediction_dumps": (dumps, named_player("line"))}
    counts = []
    for name, (rows, player) in stores.items():
        known = rows.withColumn("_player", player).join(active, F.col("_player") == F.col("_active"), "left")
        removed = F.col("_player").isNotNull() & F.col("_active").isNull()
        known.where(~removed).select(*rows.columns).write.parquet(f"{output_path}/{name}")
        counts.append(known.agg(F.lit(name).alias("store"), F.count("*").alias("rows_before"), F.count_if(removed).alias("rows_removed"),
                                F.count_distinct(F.when(removed, F.col("_player"))).alias("players_removed")))
    return cut_lineage(counts[0].unionByName(counts[1]).unionByName(counts[2]), "purge-counts")


# --- reference SQL (DuckDB) for the cutoff 2026-04-01 -------------------------------

PURGE_COUNTS_SQL = (
    "WITH keep AS (SELECT DISTINCT user_id FROM activity WHERE updated_at >= TIMESTAMP '2026-04-01'), "
    "r AS (SELECT 'activity' AS store, user_id AS player, TRUE AS named FROM activity "
    "UNION ALL SELECT 'user_factors', id, TRUE FROM user_factors "
    "UNION ALL SELECT 'prediction_dumps', TRY_CAST(nullif(regexp_extract(line, '^PredictResult\\((-?[0-9]+),', 1), '') AS BIGINT), "
    "regexp_matches(line, '^PredictResult\\((-?[0-9]+),') FROM prediction_dumps) "
    "SELECT store, count(*), count(*) FILTER (WHERE named AND k.user_id IS NULL), "
    "count(DISTINCT player) FILTER (WHERE named AND k.user_id IS NULL) FROM r LEFT JOIN keep k ON k.user_id = r.player GROUP BY store"
)
