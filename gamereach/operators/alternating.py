"""Alternating least squares for many players and a catalogue of games that fits one task.

Players are dealt to tasks once.  In each round a task solves its players'
vectors from those of the games, and adds up what the games' equations need of
them.  So only sums move between tasks, however many players a game has, and a
player's few ratings make a small system, whatever the rank.

If no number of a vector may be negative, each round also keeps which numbers
of the players' vectors are above zero, since few of these change in the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gamereach.operators import nonnegative
from gamereach.session import cut_lineage

#: Numbers in the equations of all games, up to which they are solved here.
EQUATION_NUMBERS = 8_000_000
#: Ratings for which a further task is worth its share of sums: at first, and once there are as many tasks as FEW_TASKS.
FIRST_RATINGS, MORE_RATINGS, FEW_TASKS = 20_000, 4_000_000, 12
#: Numbers that a step holds at once.
STEP_NUMBERS = 2_000_000
#: Parts of the catalogue whose equations are solved by a task each, if the sums of all tasks are more numbers than GATHERED_NUMBERS.
GAME_PARTS, GATHERED_NUMBERS = 12, 4_000_000
#: Rows of players that are packed together.
PACKED_ROWS = 100_000


def weights(rating: np.ndarray, settings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each rating its weight in the matrix, its weight on the right side, and whether it counts for regularization."""
    if not settings.implicit:
        return np.ones(len(rating)), rating, np.ones(len(rating), bool)
    extra = settings.alpha * np.abs(rating)
    return extra, np.where(rating > 0, 1 + extra, 0), rating > 0


def rounded(vectors: np.ndarray) -> np.ndarray:
    """Vectors as models keep them, without negative zeros."""
    return vectors.astype(np.float32) + np.float32(0)


def nonnegative_player_vectors(games: np.ndarray, counts: np.ndarray, place: np.ndarray, rating: np.ndarray, settings,
                               guess: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`player_vectors` without negative numbers, and which numbers are above zero; ``guess`` is that of the round before."""
    extra, pull, counted = weights(rating, settings)
    regular = settings.reg_param * np.add.reduceat(counted, np.cumsum(counts) - counts, dtype=np.int64)
    shared = games.T @ games if settings.implicit else np.zeros((games.shape[1],) * 2)
    return nonnegative.solve_players(games, shared, regular, counts, place, extra, pull, guess)


def player_vectors(games: np.ndarray, counts: np.ndarray, place: np.ndarray, rating: np.ndarray, settings) -> np.ndarray:
    """Solve the equations of players with ``counts`` ratings each, given the vectors of all games."""
    if settings.nonnegative:
        return nonnegative_player_vectors(games, counts, place, rating, settings)[0]
    extra, pull, counted = weights(rating, settings)
    first, rank = np.cumsum(counts) - counts, games.shape[1]
    regular = np.add.reduceat(counted, first, dtype=np.int64)
    # Along the axes of the part that all players share, it stays diagonal with any regularization.
    shared, axes = np.linalg.eigh(games.T @ games) if settings.implicit else (np.zeros(rank), np.eye(rank))
    base = np.maximum(shared, 0) + settings.reg_param * regular[:, None]
    if not base.all():
        raise np.linalg.LinAlgError("Singular matrix")
    turned, out = games @ axes, np.empty((len(counts), rank))
    for n in np.unique(counts).tolist():
        alike = np.flatnonzero(counts == n)
        for own in np.array_split(alike, -(-len(alike) * n * max(n, rank) // STEP_NUMBERS)):
            at = first[own][:, None] + np.arange(n)
            v = turned[place[at]]
            if n <= rank:
                # (B + V'CV)^-1 V'w = B^-1 V' (1 + CVB^-1V')^-1 w: as many unknowns as ratings.
                through = v / base[own][:, None, :]
                small = extra[at][:, :, None] * np.matmul(v, through.transpose(0, 2, 1)) + np.eye(n)
                out[own] = np.matmul(np.linalg.solve(small, pull[at][:, :, None]).transpose(0, 2, 1), through)[:, 0]
            else:
                full = np.matmul((v * extra[at][:, :, None]).transpose(0, 2, 1), v) + base[own][:, :, None] * np.eye(rank)
                out[own] = np.linalg.solve(full, np.matmul(pull[at][:, None, :], v).transpose(0, 2, 1))[:, :, 0]
    return out @ axes.T


class GameSums:
    """The equations of all games, as far as the players seen so far go."""

    def __init__(self, games: int, rank: int):
        self.matrix, self.side = np.zeros((games, rank, rank)), np.zeros((games, rank))
        self.regular, self.shared = np.zeros(games), np.zeros((rank, rank))

    def add(self, players: np.ndarray, counts: np.ndarray, place: np.ndarray, rating: np.ndarray, settings) -> None:
        extra, pull, counted = weights(rating, settings)
        order = np.argsort(place, kind="stable")
        who = np.repeat(np.arange(len(counts)), counts)[order]
        ends = np.cumsum(np.bincount(place, minlength=len(self.side)))
        for game in np.unique(place).tolist():
            own = slice(ends[game - 1] if game else 0, ends[game])
            x = players[who[own]]
            self.matrix[game] += (x * extra[order[own], None]).T @ x
            self.side[game] += pull[order[own]] @ x
        self.regular += np.bincount(place, counted, len(self.side))
        if settings.implicit:
            self.shared += players.T @ players

    def parts(self, parts: int) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
        upper = np.triu_indices(self.side.shape[1])
        for part, own in enumerate(np.array_split(np.arange(len(self.side)), parts)):
            if len(own):
                yield part, (self.matrix[own][:, *upper], self.side[own], self.regular[own], self.shared)


def game_vectors(sums: list[tuple[np.ndarray, ...]], settings) -> np.ndarray:
    """Solve the equations of some games from the sums of all tasks."""
    packed, side, regular, shared = (sum(x) for x in zip(*sums, strict=True))
    rank = side.shape[1]
    upper = np.triu_indices(rank)
    full = np.zeros((len(side), rank, rank))
    full[:, *upper] = packed
    full[:, upper[1], upper[0]] = packed
    full += shared + settings.reg_param * regular[:, None, None] * np.eye(rank)
    if settings.nonnegative:
        return nonnegative.solve_games(full, side)
    return np.linalg.solve(full, side[:, :, None])[:, :, 0]


def deal_players(ratings: DataFrame, start: DataFrame, game_ids: np.ndarray, tasks: int) -> DataFrame:
    """The ratings of some thousand players in each row, in the same ``tasks`` partitions for the same input.

    A player's first vector travels as a row before their ratings, so all of it is dealt and sorted once.
    """

    def pack(rows: pa.Table) -> pa.RecordBatch:
        rated = rows.filter(pc.is_valid(rows["game_id"]))
        ids, counts = np.unique(rated["user_id"].to_numpy(), return_counts=True)
        columns = [ids.astype(np.int32), counts.astype(np.int32), np.searchsorted(game_ids, rated["game_id"].to_numpy()).astype(np.int32),
                   rated["rating"].to_numpy().astype(np.float32), pc.list_flatten(rows["features"].drop_null()).to_numpy().astype(np.float32)]
        return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["ids", "counts", "places", "ratings", "start"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= PACKED_ROWS:
                rows = pa.Table.from_batches(held)
                users = rows["user_id"].to_numpy()
                whole = int(np.searchsorted(users, users[-1]))  # the last player may go on in the next batch
                if whole:
                    yield pack(rows.slice(0, whole))
                    held, n = rows.slice(whole).to_batches(), n - whole
        if n:
            yield pack(pa.Table.from_batches(held))

    firsts = start.select(F.col("id").alias("user_id"), F.lit(None).cast("int").alias("game_id"), F.lit(None).cast("float").alias("rating"), "features")
    rows = ratings.select("user_id", "game_id", "rating", F.lit(None).cast("array<float>").alias("features")).unionByName(firsts)
    return rows.repartition(tasks, "user_id").sortWithinPartitions("user_id", "game_id", "rating").mapInArrow(
        packed, "ids binary, counts binary, places binary, ratings binary, start binary")


def alternate(ratings: DataFrame, start: DataFrame, game_ids: np.ndarray, settings) -> tuple[DataFrame, DataFrame]:
    """Fit from the players' first vectors (``id``, ``features``); returns the vectors of players and games.

    ``game_ids`` are the games of the ratings, ascending.
    """
    spark, rank = ratings.sparkSession, settings.rank
    n, numbers = ratings.count(), len(game_ids) * rank * (rank + 3) // 2
    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + n // FIRST_RATINGS, max(FEW_TASKS, n // MORE_RATINGS))
    dealt = deal_players(ratings, start, game_ids, tasks).persist()

    def read(row: Row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.frombuffer(row["counts"], np.int32), np.frombuffer(row["places"], np.int32), np.frombuffer(row["ratings"], np.float32).astype(float)

    first, later = (dealt.select("counts", "places", "ratings", *more).rdd for more in (["start"], []))
    kept = []  # of each round, if vectors must not be negative: ratings with the numbers above zero, and sums
    parts = GAME_PARTS if tasks * numbers > GATHERED_NUMBERS else 1

    def one_round(games) -> np.ndarray:
        def summed(task: int, rows: Iterator[Row]) -> Iterator[tuple]:
            sums = GameSums(len(game_ids), rank)
            for row in rows:
                own = read(row)
                players = rounded(player_vectors(games.value, *own, settings)) if games else np.frombuffer(row["start"], np.float32)
                sums.add(players.reshape(-1, rank).astype(float), *own, settings)
            for part, values in sums.parts(parts):
                yield part, (task, values)

        def summed_and_kept(task: int, rows: Iterator[tuple]) -> Iterator[tuple]:
            sums = GameSums(len(game_ids), rank)
            for part, row in rows:
                if part is None:
                    own = read(row)
                    guess = np.unpackbits(row["above"], count=len(own[0]) * rank).reshape(-1, rank).astype(bool) if "above" in row else None
                    players, above = nonnegative_player_vectors(games.value, *own, settings, guess)
                    sums.add(rounded(players).astype(float), *own, settings)
                    yield None, {**row, "above": np.packbits(above)}
            for part, values in sums.parts(parts):
                yield part, (task, values)

        def solved(found) -> np.ndarray:
            return game_vectors([v for _, v in sorted(found, key=lambda x: x[0])], settings)

        if games and settings.nonnegative:
            before = kept[-1] if kept else later.map(lambda row: (None, row.asDict()))
            kept.append(before.mapPartitionsWithIndex(summed_and_kept).persist(StorageLevel.MEMORY_AND_DISK))
            if settings.checkpoint_interval > 0 and len(kept) % settings.checkpoint_interval == 0:
                kept[-1].checkpoint()
            sums = kept[-1].filter(lambda x: x[0] is not None)
        else:
            sums = (later if games else first).mapPartitionsWithIndex(summed)
        if parts == 1:
            return rounded(solved(v for _, v in sums.collect()))
        by_part = sums.groupByKey(min(parts, tasks)).mapValues(solved)
        found = by_part.collect()
        # The sums are not needed again; left to Spark's own cleaning, those of many rounds would fill the disks.
        by_part._jrdd.rdd().cleanShuffleDependencies(True)
        return rounded(np.concatenate([v for _, v in sorted(found, key=lambda x: x[0])]))

    games, sent = None, []
    try:
        for _ in range(settings.iterations):
            found = one_round(games)
            if len(kept) > 1:
                kept[-2].unpersist()
            if not kept or kept[-1].isCheckpointed():
                # Until then, a lost executor's part of what is kept is worked out again from the games of earlier rounds.
                while len(sent) > 1:
                    sent.pop(0).destroy()
            games = spark.sparkContext.broadcast(found.astype(float))
            sent.append(games)

        def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    vectors = rounded(player_vectors(games.value, *read(row), settings))
                    at = pa.array(np.arange(0, vectors.size + 1, rank, dtype=np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.frombuffer(row["ids"], np.int32)), pa.ListArray.from_arrays(at, pa.array(vectors.reshape(-1)))], ["id", "features"])

        players = cut_lineage(dealt.select("ids", "counts", "places", "ratings").mapInArrow(solved, "id int, features array<float>"), "player-vectors")
    finally:
        for cached in (dealt, *kept[-2:]):
            cached.unpersist()
        for games in sent:
            games.destroy()
    return players, spark.createDataFrame(list(zip(game_ids.tolist(), found.tolist(), strict=True)), "id int, features array<float>")
