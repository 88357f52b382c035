"""Plans for marketing: which games share players, who gets which offer, and why."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gamereach.functions.ratings import TARGET_AREA, TARGET_PLATFORM, in_segment
from gamereach.operators.scoring import AUDIENCE_SIZE, SEGMENT_SQL, _local_game_matrix, _select_best, _sequential_scores, top_users_for_game
from gamereach.session import cut_lineage, sized_broadcast
from gamereach.sources.factors import FactorModel


def played_games(activity: DataFrame, platform: int = TARGET_PLATFORM, area: str = TARGET_AREA) -> DataFrame:
    """The in-segment games of each player: ``user_id`` and ``games``, each game once."""
    return activity.where(in_segment(platform, area)).groupBy("user_id").agg(F.collect_set("game_id").alias("games"))


def games_played_together(activity: DataFrame, platform: int = TARGET_PLATFORM, area: str = TARGET_AREA) -> DataFrame:
    """For every two games with a common player: how many they share, and how far that exceeds chance.

    A player adds one to each pair of their games.  Tasks add up pairs before
    the shuffle, so it moves a row for each pair of games and task at most,
    however many players there are.
    """
    players = cut_lineage(played_games(activity, platform, area), "played-games")
    pairs = players.select("games", F.explode("games").alias("game_a")).select(
        "game_a", F.explode(F.filter("games", lambda g: g > F.col("game_a"))).alias("game_b")).groupBy("game_a", "game_b").agg(
        F.count("*").alias("shared"))
    sizes = cut_lineage(players.select(F.explode("games").alias("game")).groupBy("game").agg(F.count("*").alias("players")), "game-sizes")
    side = lambda s: sized_broadcast(sizes.select(F.col("game").alias(f"game_{s}"), F.col("players").alias(f"players_{s}")), 1_000_000)
    everyone = players.select(F.count("*")).scalar()
    return pairs.join(side("a"), "game_a").join(side("b"), "game_b").select(
        "game_a", "game_b", "players_a", "players_b", "shared",
        (F.col("shared") * everyone / (F.col("players_a").cast("double") * F.col("players_b"))).alias("lift"))


def explain_audience(labels: DataFrame, model: FactorModel, game_id: int, k: int = AUDIENCE_SIZE, n: int = 3, reg_param: float = 0.01,
                     alpha: float = 1.0) -> DataFrame:
    """For each player on a game's list, the n games they like that speak most for it.

    A player's vector is a weighted sum of the vectors of games they like, so
    their score splits into one part for each of them.  ``labels`` has
    ``user_id``, ``game_id`` and ``rating`` (above 0: liked), repeats counted.
    Players who like no other modelled game have no row.
    """
    ids, vectors = _local_game_matrix(model, None)
    listed = cut_lineage(top_users_for_game(model, game_id, k, model.rank), "listed-players")
    own = sized_broadcast(listed.select(F.col("user_id").cast("long").alias("user_id"), "prediction"), 1_000_000)
    liked = labels.where(F.col("rating") > 0).join(own, "user_id").groupBy("user_id", "prediction", "game_id").agg(F.count("*").alias("times"))
    players = liked.groupBy("user_id", "prediction").agg(F.sort_array(F.collect_list(F.struct("game_id", "times"))).alias("liked"))
    place = {int(g): i for i, g in enumerate(ids)}
    base, rank = vectors.T @ vectors, vectors.shape[1]

    def explained(batches):
        for pdf in batches:
            rows = []
            for player, pred, games in zip(pdf["user_id"], pdf["prediction"], pdf["liked"]):
                known = [(g["game_id"], g["times"]) for g in games if g["game_id"] in place]
                if not known:
                    continue
                y, times = vectors[[place[g] for g, _ in known]], np.array([t for _, t in known], np.float64)
                system = base + alpha * (y * times[:, None]).T @ y + reg_param * times.sum() * np.eye(rank)
                parts = (1 + alpha) * times * (y @ np.linalg.solve(system, vectors[place[game_id]]))
                best = [(g, p) for p, g in sorted(((-p, g) for (g, _), p in zip(known, parts) if g != game_id))][:n]
                rows += [(player, game_id, pred, g, -p, i + 1) for i, (g, p) in enumerate(best)]
            yield pd.DataFrame(rows, columns=["player", "game", "pred", "reason", "contribution", "position"])

    return players.mapInPandas(explained, "player int, game int, pred double, reason int, contribution double, position int")


def played_places(ids: np.ndarray, games: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Where players' lists of games meet the ascending ``ids``: the players' rows and the games' places, for all players at once."""
    who = np.repeat(np.arange(len(games)), [len(g) for g in games])
    played = np.concatenate(games.to_list()).astype(np.int64)
    at = np.minimum(np.searchsorted(ids, played), len(ids) - 1)
    known = ids[at] == played
    return who[known], at[known]


def assign_campaigns(activity: DataFrame, model: FactorModel, k: int = AUDIENCE_SIZE, platform: int = TARGET_PLATFORM,
                     area: str = TARGET_AREA) -> DataFrame:
    """Give each player at most one offer and each game at most k players, best-scoring pairs first.

    Only pairs that score above 0 count, of games that the player does not play
    yet and somebody in the segment does.  Every player asks for their best
    game; a game that more than k ask for turns all but its k best away, and
    those ask again.  The bar of a game only rises, so this ends, with the one
    plan that taking pairs from the best down would give.  A round sends k + 1
    rows for each game and task at most, and only the bars reach the driver.
    """
    players = cut_lineage(played_games(activity, platform, area).join(
        model.users.select(F.col("id").alias("user_id"), "features"), "user_id"), "campaign-players")
    offered = activity.where(in_segment(platform, area)).select(F.col("game_id").alias("id")).distinct()
    ids, vectors = _local_game_matrix(FactorModel(model.users, model.games.join(offered, "id", "left_semi")), None)
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    bar_score, bar_player = np.zeros(len(ids)), np.full(len(ids), -1)

    def asked(bar_score: np.ndarray, bar_player: np.ndarray):
        def run(batches):
            best = {}
            for pdf in batches if len(ids) else ():
                for low in range(0, len(pdf), max(1, 1_000_000 // len(ids))):
                    part = pdf.iloc[low : low + max(1, 1_000_000 // len(ids))]
                    player = part["user_id"].to_numpy().astype(np.int64)
                    scores = _sequential_scores(np.stack(part["features"].to_numpy()), vectors, np.float64)
                    able = (scores > bar_score) | ((scores == bar_score) & (player[:, None] <= bar_player))
                    able[played_places(ids, part["games"])] = False
                    scores = np.where(able, scores, -np.inf)
                    choice = scores.argmax(axis=1)  # the first of equal scores has the smallest id
                    some = np.flatnonzero(able.any(axis=1))
                    for game in np.unique(choice[some]):
                        mine = some[choice[some] == game]
                        held = best.get(game, (np.zeros(0), np.zeros(0, np.int64)))
                        best[game] = _select_best(np.concatenate([held[0], scores[mine, game]]), np.concatenate([held[1], player[mine]]), k + 1)
            for game, (score, player) in best.items():
                yield pd.DataFrame({"player": player, "game": ids[game], "pred": score})

        return run

    ranked = Window.partitionBy("game").orderBy(F.desc("pred"), "player")
    while True:
        asks = cut_lineage(players.mapInPandas(asked(bar_score, bar_player), "player int, game int, pred double").withColumn(
            "position", F.row_number().over(ranked)).where(F.col("position") <= k + 1), "campaign-asks")
        crowded = {r.game for r in asks.where(F.col("position") == k + 1).collect()}
        if not crowded:
            return asks.drop("position")
        bar_score, bar_player = bar_score.copy(), bar_player.copy()
        for r in asks.where(F.col("position") == k).collect():
            if r.game in crowded:
                at = np.searchsorted(ids, r.game)
                bar_score[at], bar_player[at] = r.pred, r.player


# --- reference SQL (DuckDB) ---------------------------------------------------------

GAMES_PLAYED_TOGETHER_SQL = (
    f"WITH p AS (SELECT DISTINCT user_id, game_id FROM activity WHERE {SEGMENT_SQL}), "
    "n AS (SELECT game_id, count(*) AS n FROM p GROUP BY game_id), "
    "s AS (SELECT a.game_id AS game_a, b.game_id AS game_b, count(*) AS shared FROM p a JOIN p b "
    "ON a.user_id = b.user_id AND a.game_id < b.game_id GROUP BY ALL) "
    "SELECT game_a, game_b, na.n, nb.n, shared, shared * (SELECT count(DISTINCT user_id) FROM p) / (na.n * nb.n) "
    "FROM s JOIN n na ON na.game_id = game_a JOIN n nb ON nb.game_id = game_b"
)
