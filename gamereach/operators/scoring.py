"""Scoring players against games with a factor model, and ranking them.

Join layout: the player side of a model grows with the players, so it is
joined by a shuffle on ``user_id``; the game side is a few hundred rows, so
it is broadcast behind a checked row bound (see
:func:`gamereach.session.sized_broadcast`).  A hot game therefore never
lands in one task: every join on the big side is keyed by player.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from gamereach.functions.ratings import TARGET_AREA, TARGET_PLATFORM, in_segment
from gamereach.functions.scoring import dot
from gamereach.session import cut_lineage, sized_broadcast
from gamereach.sources.factors import FactorModel

# Upper bound on game-side rows that may be broadcast to every task.
MAX_BROADCAST_GAMES = 100_000
# Games that a task ranks all its players for at once; it holds the best of each.
GAMES_AT_ONCE = 1_000
# Scores that a task computes at once.
SCORES_AT_ONCE = 10_000_000
# Tasks whose best players are merged at once.
TASKS_AT_ONCE = 32
# Audience size of the export job.
AUDIENCE_SIZE = 5000


def _segment(activity: DataFrame, platform: int, area: str) -> DataFrame:
    return activity.where(in_segment(platform, area))


def strictly_positive(c: str) -> Column:
    """``c > 0`` as numbers compare: Spark orders NaN above every number, so NaN is excluded."""
    return (F.col(c) > 0.0) & ~F.isnan(c)


def game_vector(model: FactorModel, game_id: int) -> Column:
    """The game's factor vector as a scalar subquery (NULL when the game has no factors)."""
    return model.games.where(F.col("id") == F.lit(game_id)).select(F.first("features")).scalar()


def with_game_vector(df: DataFrame, model: FactorModel, game_id: int) -> DataFrame:
    """Add ``g_features``, the game's vector, evaluated once as a scalar subquery."""
    return df.withColumn("g_features", game_vector(model, game_id))


def _games(model: FactorModel) -> DataFrame:
    games = model.games.select(
        F.col("id").alias("game_id"), F.col("features").alias("g_features")
    )
    return sized_broadcast(games, MAX_BROADCAST_GAMES)


def _users(model: FactorModel) -> DataFrame:
    return model.users.select(F.col("id").alias("user_id"), F.col("features").alias("u_features"))


def game_players(activity: DataFrame, game_id: int) -> DataFrame:
    """Distinct players with any row for the game, in any platform or market."""
    return activity.where(F.col("game_id") == F.lit(game_id)).select("user_id").distinct()


def _plays_target(activity: DataFrame, game_id: int, platform: int, area: str) -> DataFrame:
    # One aggregation keyed by player (partially aggregated before the
    # shuffle) finds who has an in-segment row for the game; it replaces a
    # distinct plus an anti join, which would shuffle twice.
    return (
        _segment(activity, platform, area)
        .groupBy("user_id")
        .agg(F.max((F.col("game_id") == F.lit(game_id)).cast("int")).alias("_plays"))
    )


def candidate_users(activity: DataFrame, game_id: int, platform: int = TARGET_PLATFORM,
                    area: str = TARGET_AREA) -> DataFrame:
    """In-segment players who play some other game but have no in-segment row for the game."""
    return (
        _plays_target(activity, game_id, platform, area)
        .where(F.col("_plays") == 0)
        .select("user_id", F.lit(game_id).cast("int").alias("game_id"))
    )


def score_labels(labels: DataFrame, model: FactorModel, rank: int | None = None) -> DataFrame:
    """Add ``prediction`` to rows keyed by ``user_id, game_id``; rows without factors drop."""
    joined = labels.join(_users(model), "user_id").join(_games(model), "game_id")
    return joined.withColumn("prediction", dot("u_features", "g_features", rank)).drop(
        "u_features", "g_features"
    )


def predictions_vs_actuals(ratings: DataFrame, model: FactorModel,
                           rank: int | None = None) -> DataFrame:
    """Each rating next to the model's score for its pair; a label repeated n times gives n rows."""
    return score_labels(ratings, model, rank).select("user_id", "game_id", "prediction", "rating")


def score_pairs(activity: DataFrame, model: FactorModel, platform: int = TARGET_PLATFORM,
                area: str = TARGET_AREA, rank: int | None = None) -> DataFrame:
    """Score each distinct in-segment player-game pair the model knows.

    Pairs are shuffled once, by player: the distinct and the join with the
    player factors both reuse that partitioning, instead of a shuffle by
    (player, game) for the distinct and another by player for the join.
    """
    pairs = (
        _segment(activity, platform, area)
        .select("user_id", "game_id")
        .repartition("user_id")
        .distinct()
    )
    return score_labels(pairs, model, rank).select("user_id", "game_id", "prediction")


def positive_candidates(activity: DataFrame, model: FactorModel, game_id: int,
                        platform: int = TARGET_PLATFORM, area: str = TARGET_AREA,
                        rank: int | None = None) -> DataFrame:
    """Candidates for the game whose score is strictly above 0, without limit."""
    cands = candidate_users(activity, game_id, platform, area).join(_users(model), "user_id")
    cands = with_game_vector(cands, model, game_id)
    pred = dot("u_features", "g_features", rank)
    return cands.select("user_id", "game_id", pred.alias("prediction")).where(
        strictly_positive("prediction")
    )


_CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("game_id", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)


def _player_slices(players: pd.DataFrame, games: int) -> Iterator[pd.DataFrame]:
    """The players in parts whose scores for so many games fit in memory."""
    step = max(1, SCORES_AT_ONCE // max(1, games))
    for low in range(0, len(players), step):
        yield players.iloc[low : low + step]


def _positive_unplayed(game_ids: np.ndarray, game_vecs: np.ndarray):
    """A mapInPandas function scoring each player against every game in one matrix product.

    Only pairs scoring above 0 for games the player does not play are emitted.
    """
    order = np.argsort(game_ids, kind="stable")
    sorted_ids = game_ids[order]

    def run(batches):
        if not len(game_ids):
            return
        for pdf in batches:
            for part in _player_slices(pdf, len(game_ids)):
                vecs = np.stack(part["u_features"].to_numpy()).astype(np.float64)
                scores = _sequential_scores(vecs, game_vecs, np.float64)
                keep = scores > 0.0
                played = part["_played"].to_numpy()
                lengths = np.fromiter((len(p) for p in played), dtype=np.int64, count=len(played))
                if lengths.sum():
                    flat = np.concatenate([np.asarray(p, dtype=np.int64) for p in played])
                    owner = np.repeat(np.arange(len(played)), lengths)
                    pos = np.minimum(np.searchsorted(sorted_ids, flat), len(sorted_ids) - 1)
                    known = sorted_ids[pos] == flat
                    keep[owner[known], order[pos[known]]] = False
                rows, cols = np.nonzero(keep)
                yield pd.DataFrame(
                    {
                        "user_id": part["user_id"].to_numpy().astype(np.int64)[rows],
                        "game_id": game_ids[cols].astype(np.int32),
                        "prediction": scores[rows, cols],
                    }
                )

    return run


def positive_candidates_all_games(activity: DataFrame, model: FactorModel,
                                  platform: int = TARGET_PLATFORM, area: str = TARGET_AREA,
                                  rank: int | None = None, games_at_once: int = MAX_BROADCAST_GAMES) -> DataFrame:
    """For every modelled game, the in-segment players not playing it who score above 0.

    A player who plays any in-segment game is a candidate for every other
    game.  Per player the set of in-segment games (bounded by the game
    catalogue) is joined to the player's factors; each task then scores its
    players against the game side (``games_at_once`` of it if it is larger)
    with one matrix product per Arrow batch, summing products in the same order
    as the SQL dot product, and emits only positive pairs for games not played.
    No player-game pair set is built as Spark rows or joined.
    """
    played = (
        _segment(activity, platform, area)
        .groupBy("user_id")
        .agg(F.collect_set("game_id").alias("_played"))
    )
    players = played.join(_users(model), "user_id")
    return _score_in_blocks(players, model, rank, games_at_once, "positive-candidates", lambda own, ids, vecs: own.mapInPandas(
        _positive_unplayed(ids, vecs), _CANDIDATE_SCHEMA))


# Games offered to each player.
OFFERS = 10


def _best_unplayed(game_ids: np.ndarray, game_vecs: np.ndarray, n: int):
    """A mapInPandas function keeping each player's n best games that they do not play."""
    order = np.argsort(game_ids, kind="stable")
    ids, vectors = game_ids[order], game_vecs[order]

    def run(batches):
        for pdf in batches if len(ids) and n > 0 else ():
            for part in _player_slices(pdf, len(ids)):
                scores = _sequential_scores(np.stack(part["u_features"].to_numpy()), vectors, np.float64)
                played = part["_played"].to_numpy()
                owner = np.repeat(np.arange(len(part)), [len(p) for p in played])
                flat = np.concatenate(played).astype(np.int64)
                at = np.minimum(np.searchsorted(ids, flat), len(ids) - 1)
                known = ids[at] == flat
                open_games = np.ones(scores.shape, bool)
                open_games[owner[known], at[known]] = False
                # A stable sort leaves equal scores in the order of their ids; played games come last.
                best = np.lexsort((-scores, ~open_games), axis=1)[:, :n]
                rows, place = np.nonzero(np.take_along_axis(open_games, best, axis=1))
                games = best[rows, place]
                yield pd.DataFrame({
                    "user_id": part["user_id"].to_numpy().astype(np.int64)[rows], "game_id": ids[games].astype(np.int32),
                    "prediction": scores[rows, games], "position": (place + 1).astype(np.int32)})

    return run


def next_games_for_players(activity: DataFrame, model: FactorModel, n: int = OFFERS, platform: int = TARGET_PLATFORM,
                           area: str = TARGET_AREA, rank: int | None = None,
                           games_at_once: int = MAX_BROADCAST_GAMES) -> DataFrame:
    """For each modelled in-segment player, the n best-scoring games that they do not play yet.

    Only games that somebody in the segment plays are offered.  Ties go to the
    smaller game id.  Players are grouped once by id; each task scores its own
    against the game side, ``games_at_once`` of it if it is larger, so no table
    of all pairs is made.
    """
    seg = _segment(activity, platform, area)
    played = seg.groupBy("user_id").agg(F.collect_set("game_id").alias("_played"))
    games = model.games.join(seg.select(F.col("game_id").alias("id")).distinct(), "id", "left_semi")
    offered = FactorModel(model.users, cut_lineage(games, "offered-games"))
    players = played.join(_users(model).where("u_features is not null"), "user_id")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("prediction"), "game_id"))
    return _score_in_blocks(players, offered, rank, games_at_once, "next-games", lambda own, ids, vecs: own.mapInPandas(
        _best_unplayed(ids, vecs, n), "user_id long, game_id int, prediction double, position int"),
        merge=lambda best: best.withColumn("position", place).where(F.col("position") <= n))


def audience_quality(labels: DataFrame, model: FactorModel, k: int = AUDIENCE_SIZE, rank: int | None = None) -> DataFrame:
    """Per modelled game, how much likelier its k best-scoring players are to be positive than all players.

    ``labels`` has ``user_id``, ``game_id`` and ``rating``; a player is positive
    for a game if one of their ratings for it is above 0.  ``lift`` is the rate
    of positives in the audience over that among all modelled players.  Rates
    without a denominator are NaN.
    """
    positive = cut_lineage(labels.where(F.col("rating") > 0).select("user_id", "game_id").distinct().join(
        model.users.select(F.col("id").alias("user_id")), "user_id", "left_semi"), "positive-players")
    audience = audience_all_games(model, k, rank).select(F.col("player").cast("long").alias("user_id"), F.col("game").alias("game_id"))
    reached = audience.join(positive.withColumn("hit", F.lit(1)), ["user_id", "game_id"], "left").groupBy("game_id").agg(
        F.count("*").alias("audience"), F.count("hit").alias("hits"))
    counted = (model.games.select(F.col("id").alias("game_id")).join(positive.groupBy("game_id").agg(F.count("*").alias("positives")), "game_id", "left")
               .join(reached, "game_id", "left").withColumn("players", model.users.select(F.count("*")).scalar()).na.fill(0))

    def share(top: str, bottom: str) -> Column:
        return F.when(F.col(bottom) != 0, F.col(top) / F.col(bottom)).otherwise(float("nan"))

    return counted.select(
        "game_id", "players", "positives", "audience", "hits", share("hits", "audience").alias("hit_rate"),
        share("positives", "players").alias("base_rate")).withColumn("lift", share("hit_rate", "base_rate"))


def top_users_for_game(model: FactorModel, game_id: int, k: int = AUDIENCE_SIZE,
                       rank: int | None = None, candidates: DataFrame | None = None) -> DataFrame:
    """The k players with the highest score for the game; ties go to the smaller id.

    With ``candidates`` only the players in its ``user_id`` column take part;
    repeated and NULL ids there add nothing.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    its own k best and only those reach the final merge.  A game without
    factors scores NULL everywhere and yields no rows.
    """
    pred = dot("u_features", "g_features", rank)
    users = _users(model)
    if candidates is not None:
        users = users.join(candidates.select("user_id"), "user_id", "left_semi")
    return (
        with_game_vector(users, model, game_id)
        .select(
            F.col("user_id").cast("int").alias("user_id"),
            F.lit(game_id).cast("int").alias("game_id"),
            pred.alias("prediction"),
        )
        .where(F.col("prediction").isNotNull())
        .orderBy(F.col("prediction").desc(), F.col("user_id").asc())
        .limit(k)
    )


def cold_start_report(activity: DataFrame, model: FactorModel, platform: int = TARGET_PLATFORM,
                      area: str = TARGET_AREA) -> DataFrame:
    """In-segment players and games the model cannot score, with their row counts."""
    seg = _segment(activity, platform, area)
    users = (
        seg.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
        .join(model.users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
        .select(F.lit("user").alias("kind"), F.col("user_id").cast("bigint").alias("id"), "rows")
    )
    games = (
        seg.groupBy("game_id").agg(F.count(F.lit(1)).alias("rows"))
        .join(_games(model).select("game_id"), "game_id", "left_anti")
        .select(F.lit("game").alias("kind"), F.col("game_id").cast("bigint").alias("id"), "rows")
    )
    return users.unionByName(games)


# --- per-game top-k over all players -------------------------------------------------

_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)


def _sequential_scores(users: np.ndarray, games: np.ndarray, dtype) -> np.ndarray:
    """Scores (n x m) summed element by element from 0, as the SQL dot product adds them."""
    u = users.astype(dtype, copy=False)
    g = games.astype(dtype, copy=False)
    total = np.zeros((u.shape[0], g.shape[0]), dtype=dtype)
    for i in range(u.shape[1]):
        total = total + np.multiply.outer(u[:, i], g[:, i])
    return total


def _select_best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (score descending, then id ascending) of one column, best first.

    Exact under ties: every row scoring above the k-th score is kept, and
    the rows tied at the k-th score are taken by ascending id.  NaN ranks
    above every number, as in Spark's ordering.
    """
    key = np.where(np.isnan(scores), np.inf, scores)
    n = key.shape[0]
    if n > k:
        part = np.argpartition(-key, k - 1)[:k]
        kth = key[part].min()
        above = np.nonzero(key > kth)[0]
        tied = np.nonzero(key == kth)[0]
        tied = tied[np.argsort(ids[tied], kind="stable")[: k - above.size]]
        cand = np.concatenate([above, tied])
    else:
        cand = np.arange(n)
    order = np.lexsort((ids[cand], -key[cand]))
    chosen = cand[order]
    return scores[chosen], ids[chosen]


# Games per output batch of the partial top-k.
_GAMES_PER_BATCH = 64


def _partial_top_k(game_ids: np.ndarray, game_vecs: np.ndarray, k: int, dtype):
    """A mapInPandas function keeping, per task, each game's k best players seen so far.

    State is one (score, id) list of at most k entries per game; each Arrow
    batch is scored against every game at once and merged into it.
    """
    m = game_vecs.shape[0]

    def run(batches):
        if not m:
            return
        best_scores = [np.empty(0, dtype=np.float64) for _ in range(m)]
        best_ids = [np.empty(0, dtype=np.int64) for _ in range(m)]
        for pdf in batches:
            if pdf.empty:
                continue
            vecs = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            ids = pdf["id"].to_numpy().astype(np.int64)
            scores = _sequential_scores(vecs, game_vecs, dtype).astype(np.float64)
            for j in range(m):
                best_scores[j], best_ids[j] = _select_best(
                    np.concatenate([best_scores[j], scores[:, j]]),
                    np.concatenate([best_ids[j], ids]),
                    k,
                )
        for lo in range(0, m, _GAMES_PER_BATCH):
            cols = range(lo, min(m, lo + _GAMES_PER_BATCH))
            sizes = [best_ids[j].size for j in cols]
            if sum(sizes) == 0:
                continue
            yield pd.DataFrame(
                {
                    "game_id": np.repeat(game_ids[lo : lo + len(sizes)], sizes).astype(np.int32),
                    "user_id": np.concatenate([best_ids[j] for j in cols]),
                    "prediction": np.concatenate([best_scores[j] for j in cols]),
                }
            )

    return run


def _local_game_matrix(model: FactorModel, rank: int | None):
    """The game side as numpy arrays; it is bounded (checked) and small by construction."""
    rows = model.games.limit(MAX_BROADCAST_GAMES + 1).collect()
    if len(rows) > MAX_BROADCAST_GAMES:
        raise ValueError(f"more than {MAX_BROADCAST_GAMES} games; rank per game with a shuffle")
    rows = [r for r in rows if r["features"] is not None]
    ids = np.array([r["id"] for r in rows], dtype=np.int64)
    width = rank or (len(rows[0]["features"]) if rows else 0)
    vecs = np.array([list(r["features"]) for r in rows], dtype=np.float64).reshape(len(rows), width)
    return ids, vecs


def _score_in_blocks(players: DataFrame, model: FactorModel, rank: int | None, size: int, name: str,
                     score: Callable[[DataFrame, np.ndarray, np.ndarray], DataFrame],
                     merge: Callable[[DataFrame], DataFrame] = lambda found: found) -> DataFrame:
    """What ``score`` finds for ``players`` and all games, given about ``size`` games at a time.

    Of several blocks each one's result is written before the next block is
    read, so neither the program nor a task holds more games than one block;
    ``merge`` then makes one result of theirs.
    """
    blocks = -(-model.games.count() // size)
    if blocks <= 1:
        return score(players, *_local_game_matrix(model, rank))
    players = cut_lineage(players, f"{name}-players")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    return merge(reduce(DataFrame.unionByName, [
        cut_lineage(score(players, *_local_game_matrix(FactorModel(model.users, model.games.where(block == i)), rank)), name)
        for i in range(blocks)]))


def _best_of(scored: DataFrame, k: int, *keys: str) -> DataFrame:
    """The k best players of each group, with their position."""
    w = Window.partitionBy(*keys).orderBy(F.col("prediction").desc(), F.col("user_id").asc())
    return scored.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)


def audience_all_games(model: FactorModel, k: int = AUDIENCE_SIZE, rank: int | None = None,
                       games_at_once: int = GAMES_AT_ONCE) -> DataFrame:
    """Each modelled game's k best players with their position (1 is best).

    Scoring every player against every game would make a players x games
    table; instead each task keeps only its local top k per game
    (``mapInPandas``), and only those candidates are shuffled.  They are merged
    for a few tasks at a time before the final ranking, so that no sort has
    the candidates of all tasks.  A large catalogue is ranked ``games_at_once``
    at a time.  Scores are summed in the same order as the SQL dot product, so
    they equal it bit for bit.
    """
    def merged(players: DataFrame, ids: np.ndarray, vecs: np.ndarray) -> DataFrame:
        partial = players.mapInPandas(_partial_top_k(ids, vecs, k, np.float64), _PARTIAL_SCHEMA)
        tasks = F.floor(F.spark_partition_id() / TASKS_AT_ONCE)
        return _best_of(partial.withColumn("tasks", tasks), k, "game_id", "tasks").drop("position")

    best = _score_in_blocks(model.users.select("id", "features"), model, rank, games_at_once, "audience", merged)
    return _best_of(best, k, "game_id").select(
        F.col("game_id").cast("int").alias("game"),
        F.col("user_id").cast("int").alias("player"),
        F.col("prediction").alias("pred"),
        F.col("position").cast("int").alias("position"),
    )


_APPROX_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("u_features", T.ArrayType(T.FloatType())),
    ]
)


def _float32_top_k(game_vec: np.ndarray, k: int):
    """A mapInPandas function keeping each task's k best players by a float32 score.

    The players' vectors travel with them, so the exact rescoring needs no
    join back to the player table.
    """
    g = game_vec.astype(np.float32)

    def run(batches):
        best_scores = np.empty(0, dtype=np.float64)
        best_ids = np.empty(0, dtype=np.int64)
        best_vecs = np.empty((0, g.shape[0]), dtype=np.float32)
        for pdf in batches:
            if pdf.empty:
                continue
            vecs = np.stack(pdf["features"].to_numpy()).astype(np.float32)
            ids = pdf["id"].to_numpy().astype(np.int64)
            scores = (vecs @ g).astype(np.float64)
            all_scores = np.concatenate([best_scores, scores])
            all_ids = np.concatenate([best_ids, ids])
            all_vecs = np.concatenate([best_vecs, vecs])
            order = np.argsort(-all_scores, kind="stable")[:k]
            best_scores, best_ids, best_vecs = all_scores[order], all_ids[order], all_vecs[order]
        if best_ids.size:
            yield pd.DataFrame({"user_id": best_ids, "u_features": list(best_vecs)})

    return run


def approx_top_users_for_game(model: FactorModel, game_id: int, k: int = AUDIENCE_SIZE,
                              rank: int | None = None) -> DataFrame:
    """Nearly the k best players for one game, scoring most players only in single precision.

    Each task ranks its players by a float32 score and keeps its k best,
    with their vectors; only those candidates are rescored exactly in double
    precision and merged (TakeOrderedAndProject).  Players whose float32 and
    double scores straddle the cut can be swapped, so the result is near,
    not exact.  The game's vector (one row) is read once on the driver.
    """
    rows = model.games.where(F.col("id") == F.lit(game_id)).limit(1).collect()
    if not rows:
        return model.users.sparkSession.createDataFrame(
            [], "user_id int, game_id int, prediction double"
        )
    vec = np.array(list(rows[0]["features"]), dtype=np.float64)
    candidates = model.users.select("id", "features").mapInPandas(
        _float32_top_k(vec, k), _APPROX_SCHEMA
    )
    exact = with_game_vector(candidates, model, game_id)
    return (
        exact.select(
            F.col("user_id").cast("int").alias("user_id"),
            F.lit(game_id).cast("int").alias("game_id"),
            dot("u_features", "g_features", rank).alias("prediction"),
        )
        .orderBy(F.col("prediction").desc(), F.col("user_id").asc())
        .limit(k)
    )


# --- reference SQL (DuckDB) for the default game 1057 and k = 5000 ------------------

SEGMENT_SQL = "web_mobile = 2 AND area = '港臺'"
# Dot product in double precision, summed left to right like the Spark expression.
DOT_SQL = (
    "list_reduce(list_transform(list_zip(u.features, g.features), "
    "lambda x: CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE)), lambda a, b: a + b)"
)
PAID_LABELS_SQL = (
    "SELECT user_id, game_id, CAST(CASE WHEN coalesce(save_sum_game, 0) > 0 THEN 1.0 ELSE 0.0 END "
    f"AS DOUBLE) AS rating FROM activity WHERE {SEGMENT_SQL}"
)

GAME_PLAYERS_SQL = "SELECT DISTINCT user_id FROM activity WHERE game_id = 1057"

CANDIDATE_USERS_SQL = (
    f"SELECT user_id, CAST(1057 AS INTEGER) AS game_id FROM activity WHERE {SEGMENT_SQL} "
    "GROUP BY user_id HAVING max(CASE WHEN game_id = 1057 THEN 1 ELSE 0 END) = 0"
)

SCORED_PAIRS_SQL = (
    f"WITH p AS (SELECT DISTINCT user_id, game_id FROM activity WHERE {SEGMENT_SQL}) "
    f"SELECT p.user_id, p.game_id, {DOT_SQL} AS prediction FROM p "
    "JOIN user_factors u ON u.id = p.user_id JOIN game_factors g ON g.id = p.game_id"
)

PREDICTIONS_VS_ACTUALS_SQL = (
    f"SELECT l.user_id, l.game_id, {DOT_SQL} AS prediction, l.rating FROM ({PAID_LABELS_SQL}) l "
    "JOIN user_factors u ON u.id = l.user_id JOIN game_factors g ON g.id = l.game_id"
)

TOP_USERS_SQL = (
    f"SELECT CAST(u.id AS INTEGER) AS user_id, CAST(1057 AS INTEGER) AS game_id, {DOT_SQL} "
    "AS prediction FROM user_factors u, game_factors g WHERE g.id = 1057 "
    "ORDER BY prediction DESC, user_id LIMIT 5000"
)

TOP_NEW_PLAYERS_SQL = (
    f"SELECT c.user_id, c.game_id, {DOT_SQL} AS prediction FROM ({CANDIDATE_USERS_SQL}) c "
    "JOIN user_factors u ON u.id = c.user_id JOIN game_factors g ON g.id = c.game_id "
    "ORDER BY prediction DESC, c.user_id LIMIT 5000"
)

POSITIVE_CANDIDATES_SQL = (
    f"SELECT c.user_id, c.game_id, {DOT_SQL} AS prediction FROM ({CANDIDATE_USERS_SQL}) c "
    "JOIN user_factors u ON u.id = c.user_id JOIN game_factors g ON g.id = c.game_id "
    f"WHERE {DOT_SQL} > 0 AND NOT isnan({DOT_SQL})"
)

POSITIVE_CANDIDATES_ALL_GAMES_SQL = (
    f"WITH seg AS (SELECT DISTINCT user_id, game_id FROM activity WHERE {SEGMENT_SQL}), "
    "players AS (SELECT DISTINCT user_id FROM seg), "
    f"pairs AS (SELECT p.user_id, g.id AS game_id, {DOT_SQL} AS prediction FROM players p "
    "JOIN user_factors u ON u.id = p.user_id CROSS JOIN game_factors g) "
    "SELECT pairs.user_id, CAST(pairs.game_id AS INTEGER) AS game_id, pairs.prediction FROM pairs "
    "ANTI JOIN seg ON seg.user_id = pairs.user_id AND seg.game_id = pairs.game_id "
    "WHERE pairs.prediction > 0 AND NOT isnan(pairs.prediction)"
)

AUDIENCE_ALL_GAMES_SQL = (
    f"SELECT game, player, pred, position FROM (SELECT CAST(g.id AS INTEGER) AS game, "
    f"CAST(u.id AS INTEGER) AS player, {DOT_SQL} AS pred, CAST(row_number() OVER "
    f"(PARTITION BY g.id ORDER BY {DOT_SQL} DESC, u.id) AS INTEGER) AS position "
    "FROM user_factors u CROSS JOIN game_factors g) WHERE position <= 5000"
)

COLD_START_SQL = (
    f"WITH seg AS (SELECT user_id, game_id FROM activity WHERE {SEGMENT_SQL}) "
    "SELECT 'user' AS kind, CAST(user_id AS BIGINT) AS id, count(*) AS rows FROM seg "
    "WHERE user_id NOT IN (SELECT id FROM user_factors) GROUP BY user_id "
    "UNION ALL SELECT 'game', CAST(game_id AS BIGINT), count(*) FROM seg "
    "WHERE game_id NOT IN (SELECT id FROM game_factors) GROUP BY game_id"
)

NEXT_GAMES_SQL = (
    f"WITH seg AS (SELECT DISTINCT user_id, game_id FROM activity WHERE {SEGMENT_SQL}), "
    "players AS (SELECT DISTINCT user_id FROM seg), offered AS (SELECT DISTINCT game_id FROM seg), "
    f"scored AS (SELECT u.id AS user_id, g.id AS game_id, {DOT_SQL} AS prediction FROM players p "
    "JOIN user_factors u ON u.id = p.user_id CROSS JOIN game_factors g SEMI JOIN offered o ON o.game_id = g.id), "
    "open AS (SELECT s.* FROM scored s ANTI JOIN seg ON seg.user_id = s.user_id AND seg.game_id = s.game_id) "
    "SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, game_id) AS INTEGER) "
    "AS position FROM open) WHERE position <= 10"
)
AUDIENCE_QUALITY_SQL = (
    f"WITH pos AS (SELECT DISTINCT user_id, game_id FROM activity WHERE {SEGMENT_SQL} AND save_sum_game > 0 "
    "AND user_id IN (SELECT id FROM user_factors)), "
    f"top AS ({AUDIENCE_ALL_GAMES_SQL}), "
    "c AS (SELECT g.id AS game_id, (SELECT count(*) FROM user_factors) AS players, "
    "(SELECT count(*) FROM pos WHERE pos.game_id = g.id) AS positives, "
    "(SELECT count(*) FROM top WHERE top.game = g.id) AS audience, "
    "(SELECT count(*) FROM top JOIN pos ON pos.user_id = top.player AND pos.game_id = top.game WHERE top.game = g.id) AS hits "
    "FROM game_factors g), r AS (SELECT *, coalesce(hits / nullif(audience, 0), 'NaN'::DOUBLE) AS hit_rate, "
    "coalesce(positives / nullif(players, 0), 'NaN'::DOUBLE) AS base_rate FROM c) "
    "SELECT *, coalesce(hit_rate / nullif(base_rate, 0), 'NaN'::DOUBLE) AS lift FROM r"
)
