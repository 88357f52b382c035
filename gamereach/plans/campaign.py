"""From logged searches to a campaign list."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from gamereach.operators import fitting
from gamereach.operators.trials import best_trial
from gamereach.plans.audience import AUDIENCE_SIZE, export_audience
from gamereach.plans.training import train_model
from gamereach.sources.factors import load_model


@dataclass
class Campaign:
    audience: DataFrame  # player, game, pred; read back from the export
    trial: Row  # the logged trial whose hyperparameters were used


def campaign_from_search(activity: DataFrame, log: DataFrame, model_path: str, output_path: str, game_id: int | None = None,
                         mode: str | None = None, k: int = AUDIENCE_SIZE, iterations: int = fitting.ITERATIONS, seed: int = 42,
                         blocks: int | None = None) -> Campaign:
    """Fit with a game's best logged hyperparameters, save the model and export the game's top players.

    Without ``game_id`` or ``mode`` those of the best trial are used.  Each step
    replaces its own output only once its result is complete: without a trial
    with a defined F1, or if the fit fails, model and list stay as they are.  A
    game without ratings has an empty list.
    """
    best = best_trial(log, search="findgame", game_id=game_id, mode=mode)
    if best is None:
        raise ValueError("no per-game trial in the log has a defined F1 for this game and mode")
    train_model(activity, best["mode"], best["rank"], best["reg_param"], best["alpha"], model_path, iterations, seed, blocks)
    model = load_model(activity.sparkSession, model_path)
    return Campaign(export_audience(model, best["game_id"], output_path, k), best)
