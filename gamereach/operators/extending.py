"""Vectors for new players and games, solved against a saved model.

With one side of a factor model fixed, a vector of the other side is the
solution of a small linear system.  New players and newly launched games can
so be scored without a new fit.  Systems are built and solved in batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamereach.session import cut_lineage, sized_broadcast
from gamereach.sources.factors import FactorModel

# Numbers that the matrices of one batch may take up, 8 bytes each.
BATCH_CELLS = 4_000_000
# Factor rows that are sent to every task: the game side of any usual catalogue.
BROADCAST_FACTORS = 100_000


def _matrix(column: pa.Array, rank: int) -> np.ndarray:
    return np.array(column.flatten(), np.float64).reshape(-1, rank)


def squares(factors: DataFrame, rank: int) -> np.ndarray:
    """The sum over all vectors of their outer products; each task sends one number for each cell."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank, rank))
        for batch in batches:
            vectors = _matrix(batch.column("features"), rank)
            total += vectors.T @ vectors
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(rank * rank)), pa.array(total.reshape(-1))], ["cell", "value"])

    out = np.zeros(rank * rank)
    for cell, value in factors.select("features").mapInArrow(summed, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        out[cell] = value
    return out.reshape(rank, rank)


def _runs(ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))


def solve_vectors(liked: DataFrame, factors: DataFrame, rank: int, reg_param: float, alpha: float) -> DataFrame:
    """Solve the vector of every ``id`` in ``liked`` from the vectors of what it likes: ``id`` and ``features``.

    ``liked`` has ``id`` and ``other``, one row for each positive rating;
    ``factors`` has ``id`` and ``features`` of the other side.  Rows are dealt
    by ranges of both ids, so that the ratings of a game that most players like
    are added up in many tasks.
    """
    base = squares(factors, rank)
    size = max(1, BATCH_CELLS // (rank * rank))
    partial = "id long, n long, vectors array<double>, products array<double>"

    def added(ids: np.ndarray, count: np.ndarray, vectors: np.ndarray, products: np.ndarray) -> pa.RecordBatch:
        at = _runs(ids)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(np.add.reduceat(x, at).reshape(-1)), x.shape[1]).cast(pa.list_(pa.float64()))
                 for x in (vectors, products)]
        return pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(np.add.reduceat(count, at)), *lists], ["id", "n", "vectors", "products"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, size):
                part = batch.slice(low, size)
                vectors = _matrix(part.column("features"), rank)
                products = (vectors[:, :, None] * vectors[:, None, :]).reshape(len(vectors), -1)
                yield added(np.array(part.column("id")), np.ones(len(vectors), np.int64), vectors, products)

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: pa.RecordBatch) -> pa.RecordBatch:
            n = np.array(rows.column("n"))[:, None, None]
            left = base + alpha * np.array(rows.column("products").flatten()).reshape(-1, rank, rank) + reg_param * n * np.eye(rank)
            x = np.linalg.solve(left, (1 + alpha) * _matrix(rows.column("vectors"), rank)[:, :, None]).astype(np.float32)
            vectors = pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), rank).cast(pa.list_(pa.float32()))
            return pa.RecordBatch.from_arrays([rows.column("id"), vectors], ["id", "features"])

        rest = None  # sums of the last id so far; its next ones may follow
        for batch in batches:
            for low in range(0, batch.num_rows, size):
                part = pa.Table.from_batches(([rest] if rest else []) + [batch.slice(low, size)]).combine_chunks().to_batches()[0]
                sums = added(np.array(part.column("id")), np.array(part.column("n")), _matrix(part.column("vectors"), rank),
                             np.array(part.column("products").flatten()).reshape(-1, rank * rank))
                rest = sums.slice(sums.num_rows - 1)
                if sums.num_rows > 1:
                    yield result(sums.slice(0, sums.num_rows - 1))
        if rest:
            yield result(rest)

    tasks = int(liked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = sized_broadcast(factors.select(F.col("id").cast("long").alias("other"), "features"), BROADCAST_FACTORS)
    known = liked.join(others, "other").repartitionByRange(tasks, "id", "other").sortWithinPartitions("id").select("id", "features")
    return known.mapInArrow(counted, partial).repartition(tasks, "id").sortWithinPartitions("id").mapInArrow(solved, "id long, features array<float>")


def extend_model(ratings: DataFrame, model: FactorModel, reg_param: float, alpha: float) -> FactorModel:
    """The model with a vector for every rated player and game that it lacks; known vectors stay as they are.

    ``ratings`` has ``user_id``, ``game_id`` and ``rating`` (above 0: liked),
    repeated rows each counted.  New players are solved against the known
    games and new games against the known players; the two don't influence
    each other.  An id that likes nothing the model knows gets the zero vector.
    """
    rank = model.rank
    if not rank:
        raise ValueError("the model has no game vectors to solve new ones against")
    rated = cut_lineage(ratings.select(F.col("user_id").cast("long").alias("user"), F.col("game_id").cast("long").alias("game"), "rating"), "ratings")

    def extended(own: DataFrame, other: DataFrame, column: str, other_column: str) -> DataFrame:
        new = rated.join(own.select(F.col("id").cast("long").alias(column)), column, "left_anti").withColumnsRenamed(
            {column: "id", other_column: "other"})
        vectors = solve_vectors(new.where("rating > 0").select("id", "other"), other, rank, reg_param, alpha)
        zero = F.array_repeat(F.lit(0.0).cast("float"), rank)
        added = new.select("id").distinct().join(vectors, "id", "left").select(
            F.col("id").cast(own.schema["id"].dataType), F.coalesce("features", zero).alias("features"))
        return own.unionByName(added)

    return FactorModel(extended(model.users, model.games, "user", "game"), extended(model.games, model.users, "game", "user"))
