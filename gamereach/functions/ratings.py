"""Segment predicate and rating expressions.

The targeted segment and the rating thresholds below are the business rules
of the recommender; they are keyword defaults everywhere they are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Targeted platform code (2 is mobile) and market label (Hong Kong and Taiwan).
TARGET_PLATFORM = 2
TARGET_AREA = "港臺"
# A paying player spent more than this amount in the game.
PAID_ABOVE = 0
# An active player logged in on at least this many days.
ACTIVE_MIN_DAYS = 7
# A returning player logged in at least this many times.
RETURNING_MIN_LOGINS = 2

ACTIONS = ("training", "normal", "findall", "findgame")
MODES = ("saving", "login")


def in_segment(platform: int = TARGET_PLATFORM, area: str = TARGET_AREA) -> Column:
    """Exact platform and market match; a NULL in either column excludes the row."""
    return (F.col("web_mobile") == F.lit(platform)) & (F.col("area") == F.lit(area))


def _measure(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def paid() -> Column:
    """1.0 when the player spent money in the game, else 0.0 (NULL spend is 0)."""
    return (_measure("save_sum_game") > PAID_ABOVE).cast("double")


def spend() -> Column:
    """Raw spend as a double; NULL is 0 and refunds stay negative."""
    return _measure("save_sum_game").cast("double")


def log_spend() -> Column:
    """ln(1 + spend): 0 for no spend, -Infinity at -1 and NaN below, as IEEE defines."""
    s = _measure("save_sum_game").cast("double")
    return (
        F.when(s == -1.0, F.lit(float("-inf")))
        .when(s < -1.0, F.lit(float("nan")))
        .otherwise(F.ln(F.lit(1.0) + s))
    )


def active_days() -> Column:
    """1.0 when the player logged in on at least seven days, else 0.0."""
    return (_measure("login_days_game") >= ACTIVE_MIN_DAYS).cast("double")


def returning() -> Column:
    """1.0 when the player logged in at least twice, else 0.0."""
    return (_measure("login_times_game") >= RETURNING_MIN_LOGINS).cast("double")


def rating_for(action: str, mode: str) -> Column:
    """The rating an action uses in a mode (the eight action-mode cells)."""
    if action not in ACTIONS:
        raise ValueError(f"unknown action {action!r}; expected one of {ACTIONS}")
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    if action in ("training", "findall"):
        return paid() if mode == "saving" else active_days()
    if action == "normal":
        return log_spend() if mode == "saving" else active_days()
    return spend() if mode == "saving" else returning()
