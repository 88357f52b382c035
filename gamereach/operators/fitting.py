"""Fitting factor models with Spark's distributed alternating least squares.

Three fits are used by the jobs: implicit feedback (preference = rating > 0,
confidence 1 + alpha * |rating|), the same with nonnegative factors, and
explicit least squares on observed ratings.  Seeds and block counts are
fixed so that a fit repeats exactly on the same input.  A reliable
checkpoint folder is required: long fits cut their lineage there, and on a
cluster it must be shared storage.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamereach.operators import alternating
from gamereach.session import checkpoint_root, cut_lineage
from gamereach.sources.factors import FactorModel, from_tables

INT_MAX = 2147483647
# Pairs of user and item blocks that an input task of a fit keeps buffers for, about 150 bytes each.
BLOCK_PAIRS = 1 << 18
LEAST_ITEM_BLOCKS = 64
# Ratings for which a nonnegative fit gets a further block beyond the first ones.
LEAST_BLOCKS, BLOCK_RATINGS = 12, 1_000_000

# Settings of the nonnegative fit on log-damped spend.
NONNEGATIVE_RANK = 60
NONNEGATIVE_ITERATIONS = 100
NONNEGATIVE_REG_PARAM = 0.01
NONNEGATIVE_ALPHA = 1.0
# Settings of the explicit least-squares fit.
EXPLICIT_RANK = 30
EXPLICIT_ITERATIONS = 20
EXPLICIT_REG_PARAM = 0.01
# Default number of training iterations.
ITERATIONS = 50


@dataclass
class FitSettings:
    rank: int
    reg_param: float
    alpha: float = 1.0
    iterations: int = ITERATIONS
    seed: int = 42
    implicit: bool = True
    nonnegative: bool = False
    blocks: int | None = None
    checkpoint_interval: int = 10


def als_input(ratings: DataFrame) -> DataFrame:
    """Ratings with 32-bit ids, failing clearly on NULL or out-of-range ids or ratings."""
    uid, gid, r = F.col("user_id"), F.col("game_id"), F.col("rating")
    bad_user = uid.isNull() | (uid < 0) | (uid > F.lit(INT_MAX))
    bad_game = gid.isNull() | (gid < 0)
    bad_rating = r.isNull() | F.isnan(r) | (F.abs(r) == F.lit(float("inf")))
    return ratings.select(
        F.when(bad_user, F.raise_error(F.lit("user_id is NULL or outside 0..2147483647")))
        .otherwise(uid.cast("int")).alias("user_id"),
        F.when(bad_game, F.raise_error(F.lit("game_id is NULL or negative")))
        .otherwise(gid.cast("int")).alias("game_id"),
        F.when(bad_rating, F.raise_error(F.lit("rating is NULL or not finite")))
        .otherwise(r.cast("float")).alias("rating"),
    )


def default_blocks(spark, games: int) -> tuple[int, int]:
    """User and item block counts from ``spark.sql.shuffle.partitions`` and the number of games.

    Each input task of a fit keeps a buffer for every pair of a user and an
    item block, so their product is bounded by ``BLOCK_PAIRS``; item blocks
    give way first, down to ``LEAST_ITEM_BLOCKS``.  A configured value rather
    than the cluster's core count, so a fit repeats exactly on any cluster
    run with the same configuration.
    """
    partitions = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    items = max(1, min(games, partitions, max(LEAST_ITEM_BLOCKS, BLOCK_PAIRS // partitions)))
    return min(partitions, BLOCK_PAIRS // items), items


@dataclass
class Observations:
    """Ratings made ready for any number of fits; ``ratings`` is a written table."""

    ratings: DataFrame  # every rating, with ids as the solver takes them
    positive: DataFrame  # those of players and games with a positive rating, without zeros
    games: int  # games with a positive rating


def observe(ratings: DataFrame) -> Observations:
    """Write ratings once and set apart what an implicit fit learns from.

    A rating of 0 adds nothing to an implicit fit, and players or games
    without a positive rating get zero vectors.  Such players and games have
    no regularization either, which can make the solver fail on them, so they
    stay out of the fit.
    """
    rows = cut_lineage(als_input(ratings), "ratings")
    liked = rows.where(F.col("rating") > 0)
    games = cut_lineage(liked.select("game_id").distinct(), "rated-games")
    # Refunds are few; they count only where both sides take part in the fit.
    disliked = rows.where(F.col("rating") < 0).join(games, "game_id", "left_semi").join(
        liked.select("user_id"), "user_id", "left_semi")
    return Observations(rows, liked.unionByName(disliked.select(*liked.columns)), games.count())


@dataclass
class FittedModel:
    """Both sides of a fitted model, one row per rated player and game: ``id, features``."""

    userFactors: DataFrame
    itemFactors: DataFrame


def with_zero_vectors(factors: DataFrame, rated: DataFrame, column: str, rank: int) -> DataFrame:
    """The factors, and a zero vector for every rated id that has none."""
    missing = rated.select(F.col(column).alias("id")).distinct().join(factors.select("id"), "id", "left_anti")
    zeros = F.array_repeat(F.lit(0.0).cast("float"), rank)
    return factors.unionByName(missing.select("id", zeros.alias("features")))


def estimator(settings: FitSettings, user_blocks: int, item_blocks: int) -> ALS:
    return ALS(
        rank=settings.rank,
        maxIter=settings.iterations,
        regParam=settings.reg_param,
        alpha=settings.alpha,
        implicitPrefs=settings.implicit,
        nonnegative=settings.nonnegative,
        seed=settings.seed,
        numUserBlocks=user_blocks,
        numItemBlocks=item_blocks,
        checkpointInterval=settings.checkpoint_interval,
        userCol="user_id",
        itemCol="game_id",
        ratingCol="rating",
        coldStartStrategy="drop",
    )


def fit(ratings: DataFrame | Observations, settings: FitSettings) -> FittedModel:
    """Fit one model; repeated rating rows each count, as separate observations.

    For several fits of the same ratings pass what :func:`observe` returns.
    An implicit fit without any positive rating has only zero vectors.
    """
    seen = ratings if isinstance(ratings, Observations) else observe(ratings)
    spark = seen.ratings.sparkSession
    checkpoint_root(spark)
    if not settings.implicit:
        return FittedModel(*_solve(seen.ratings, settings, seen.ratings.select("game_id").distinct().count()))
    if settings.rank > 0 and not seen.games:
        nothing = spark.createDataFrame([], "id int, features array<float>")
        sides = nothing, nothing
    else:
        sides = _solve(seen.positive, settings, seen.games)
    return FittedModel(with_zero_vectors(sides[0], seen.ratings, "user_id", settings.rank),
                       with_zero_vectors(sides[1], seen.ratings, "game_id", settings.rank))


def _solve(ratings: DataFrame, settings: FitSettings, games: int) -> tuple[DataFrame, DataFrame]:
    """Vectors of players and games: by Spark's solver if the catalogue is large.

    Both ways start from the same vectors and take the same steps.
    """
    users, items = _blocks(ratings.sparkSession, settings, games)
    large = games * max(games, settings.rank ** 2) > alternating.EQUATION_NUMBERS
    # Without regularization several nonnegative vectors may fit equally well, which only Spark's solver allows for.
    by_spark = settings.iterations < 1 or large or settings.nonnegative and settings.reg_param <= 0
    if (by_spark or settings.nonnegative) and not settings.blocks:
        # Each block of one side talks to each of the other in every iteration, which small data is not worth.
        most = LEAST_BLOCKS + ratings.count() // BLOCK_RATINGS
        users, items = min(users, most), min(items, most)
    if by_spark:
        model = estimator(settings, users, items).fit(ratings)
        return model.userFactors, model.itemFactors
    players = ratings.select("user_id").distinct().select("user_id", F.lit(0).alias("game_id"), F.lit(1.0).cast("float").alias("rating"))
    start = estimator(replace(settings, iterations=0), users, items if settings.nonnegative else 1).fit(players).userFactors
    game_ids = np.array(sorted(r[0] for r in ratings.select("game_id").distinct().collect()), np.int64)
    return alternating.alternate(ratings, start, game_ids, settings)


def _blocks(spark, settings: FitSettings, games: int) -> tuple[int, int]:
    return (settings.blocks, settings.blocks) if settings.blocks else default_blocks(spark, games)


def to_factor_model(model: FittedModel) -> FactorModel:
    return from_tables(model.userFactors, model.itemFactors)


def fit_implicit(ratings: DataFrame | Observations, rank: int, reg_param: float, alpha: float,
                 iterations: int = ITERATIONS, seed: int = 42, blocks: int | None = None) -> FittedModel:
    return fit(ratings, FitSettings(rank, reg_param, alpha, iterations, seed, blocks=blocks))


def finite_ratings(ratings: DataFrame) -> DataFrame:
    r = F.col("rating")
    return ratings.where(r.isNotNull() & ~F.isnan(r) & (F.abs(r) != F.lit(float("inf"))))


def fit_nonnegative(ratings: DataFrame, seed: int = 42, blocks: int | None = None,
                    rank: int = NONNEGATIVE_RANK, iterations: int = NONNEGATIVE_ITERATIONS) -> FittedModel:
    """Nonnegative implicit fit; ratings that are not finite numbers are left out."""
    settings = FitSettings(
        rank, NONNEGATIVE_REG_PARAM, NONNEGATIVE_ALPHA, iterations, seed,
        nonnegative=True, blocks=blocks,
    )
    return fit(finite_ratings(ratings), settings)


def fit_explicit(ratings: DataFrame, seed: int = 42, blocks: int | None = None,
                 rank: int = EXPLICIT_RANK, iterations: int = EXPLICIT_ITERATIONS) -> FittedModel:
    """Least squares on the observed ratings only (zero ratings are observed zeros)."""
    settings = FitSettings(
        rank, EXPLICIT_REG_PARAM, 1.0, iterations, seed, implicit=False, blocks=blocks
    )
    return fit(ratings, settings)


def factor_sides(model: FittedModel) -> DataFrame:
    """``side, id, features`` rows of a fitted model, players then games."""
    return to_factor_model(model).sides()
