"""Jobs that fit a model on all in-segment ratings and save it."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamereach.operators import fitting
from gamereach.operators.ratings import ratings_by_mode
from gamereach.operators.scoring import score_labels
from gamereach.operators.splits import random_split, side
from gamereach.session import cut_lineage
from gamereach.sources.activity import JOB_COLUMNS, scan_activity
from gamereach.sources.factors import load_model


def save_model(model: fitting.FittedModel, path: str) -> DataFrame:
    """Replace whatever model is at ``path``, and return both sides read back."""
    saved = fitting.to_factor_model(model)
    saved.save(path)
    return load_model(saved.users.sparkSession, path).sides()


def train_model(activity, mode: str, rank: int, reg_param: float, alpha: float,
                output_path: str, iterations: int = fitting.ITERATIONS, seed: int = 42,
                blocks: int | None = None) -> DataFrame:
    """Fit implicit factors on every game's in-segment ratings, save, and read back.

    ``activity`` may be a DataFrame, a path or a table name; its columns and
    types are checked before anything runs.  Returns the saved model's
    factors as ``side, id, features``.
    """
    df = scan_activity(_spark(activity), activity, JOB_COLUMNS)
    ratings = ratings_by_mode(df, "training", mode)
    model = fitting.fit_implicit(ratings, rank, reg_param, alpha, iterations, seed, blocks)
    return save_model(model, output_path)


@dataclass
class NormalizedTraining:
    factors: DataFrame
    left_out: int  # rows whose rating was not a finite number


def train_normalized_model(activity, mode: str, output_path: str, seed: int = 42,
                           blocks: int | None = None,
                           rank: int = fitting.NONNEGATIVE_RANK,
                           iterations: int = fitting.NONNEGATIVE_ITERATIONS) -> NormalizedTraining:
    """Nonnegative implicit fit on log-damped spend (or the login flag), saved and read back."""
    df = scan_activity(_spark(activity), activity, JOB_COLUMNS)
    ratings = ratings_by_mode(df, "normal", mode)
    r = F.col("rating")
    left_out = ratings.where(F.isnan(r) | (F.abs(r) == F.lit(float("inf")))).count()
    model = fitting.fit_nonnegative(ratings, seed, blocks, rank, iterations)
    return NormalizedTraining(save_model(model, output_path), left_out)


def promote_model(activity, mode: str, rank: int, reg_param: float, alpha: float, model_path: str,
                  iterations: int = fitting.ITERATIONS, seed: int = 42, blocks: int | None = None) -> DataFrame:
    """Fit a new model and put it in the place of the saved one only if it is better.

    Both are judged by F1 on the same held-out fifth of the ratings, of which
    only pairs that both can score count.  Returns one row for each: the counts,
    ``f`` (NaN without a true positive) and ``kept``.  The saved model stays if
    the fit fails.
    """
    spark = _spark(activity)
    saved = load_model(spark, model_path)
    split = cut_lineage(random_split(ratings_by_mode(scan_activity(spark, activity, JOB_COLUMNS), "training", mode), seed), "promotion-split")
    new = fitting.to_factor_model(fitting.fit_implicit(side(split, "train"), rank, reg_param, alpha, iterations, seed, blocks))
    test = score_labels(side(split, "test"), saved, saved.rank).withColumnRenamed("prediction", "saved")
    scored = score_labels(test, new, rank).withColumnRenamed("prediction", "new")
    said = lambda name, predicted, actual: F.count_if(((F.col(name) >= 0.5) == predicted) & ((F.col("rating") > 0) == actual))
    outcomes = {"tp": (True, True), "fp": (True, False), "fn": (False, True), "tn": (False, False)}
    counts = scored.agg(F.count("*").alias("n"), *(said(m, *o).alias(f"{m}_{c}") for m in ("saved", "new") for c, o in outcomes.items())).first()
    rows, f = [], {}
    for name in ("saved", "new"):
        tp, fp, fn, tn = (counts[f"{name}_{c}"] for c in outcomes)
        f[name] = 2 * tp / (2 * tp + fp + fn) if tp else math.nan
        rows.append((name, counts["n"], tp, fp, fn, tn, f[name]))
    better = not math.isnan(f["new"]) and not f["saved"] >= f["new"]
    if better:
        new.save(model_path)
    return spark.createDataFrame([(*r, (r[0] == "new") == better) for r in rows],
                                 "model string, n long, tp long, fp long, fn long, tn long, f double, kept boolean")


def _spark(activity):
    from pyspark.sql import SparkSession

    if isinstance(activity, DataFrame):
        return activity.sparkSession
    return SparkSession.getActiveSession()
