"""Segment filtering, ratings and rating rescaling.

Ratings are one row per in-segment activity row: repeated rows stay
repeated and are never summed, and zero ratings are kept because they are
the negatives of evaluation.  Everything here is a narrow projection that
Catalyst fuses with the scan, and the segment predicate reaches the Parquet
reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamereach.functions import ratings as R
from gamereach.functions.metrics import nan

RATING_COLUMNS = ["user_id", "game_id", "rating"]


def segment_filter(activity: DataFrame, platform: int = R.TARGET_PLATFORM,
                   area: str = R.TARGET_AREA) -> DataFrame:
    """Rows of one platform and one market label, compared exactly."""
    return activity.where(R.in_segment(platform, area))


def ratings_with(activity: DataFrame, rating: Column, platform: int = R.TARGET_PLATFORM,
                 area: str = R.TARGET_AREA) -> DataFrame:
    """One ``user_id, game_id, rating`` row per in-segment activity row."""
    return segment_filter(activity, platform, area).select(
        "user_id", "game_id", rating.alias("rating")
    )


def ratings_paid(activity: DataFrame, **segment) -> DataFrame:
    return ratings_with(activity, R.paid(), **segment)


def ratings_spend(activity: DataFrame, **segment) -> DataFrame:
    return ratings_with(activity, R.spend(), **segment)


def ratings_log1p(activity: DataFrame, **segment) -> DataFrame:
    return ratings_with(activity, R.log_spend(), **segment)


def ratings_login_days(activity: DataFrame, **segment) -> DataFrame:
    return ratings_with(activity, R.active_days(), **segment)


def ratings_login_times(activity: DataFrame, **segment) -> DataFrame:
    return ratings_with(activity, R.returning(), **segment)


def ratings_by_mode(activity: DataFrame, action: str, mode: str, **segment) -> DataFrame:
    """The ratings a job uses for ``action`` (training, normal, findall, findgame) and ``mode``."""
    return ratings_with(activity, R.rating_for(action, mode), **segment)


def _rescaled(ratings: DataFrame, centre: str) -> DataFrame:
    # The statistics are one scalar subquery: a global aggregation that each
    # task pre-aggregates, evaluated once and shared by every row.
    stats = ratings.select(
        F.struct(
            F.min("rating").alias("lo"), F.max("rating").alias("hi"), F.avg("rating").alias("mean")
        ).alias("s")
    ).scalar()
    lo, hi = stats.getField("lo"), stats.getField("hi")
    span = hi - lo
    scaled = F.when(span == 0.0, nan()).otherwise((F.col("rating") - stats.getField(centre)) / span)
    return ratings.select(*RATING_COLUMNS, scaled.alias("scaled"))


def scale_mean_range(ratings: DataFrame) -> DataFrame:
    """(rating - mean) / (max - min) over all rows; NaN when the range is 0."""
    return _rescaled(ratings, "mean")


def scale_min_max(ratings: DataFrame) -> DataFrame:
    """(rating - min) / (max - min) over all rows, so the values span 0 to 1."""
    return _rescaled(ratings, "lo")


# --- reference SQL (DuckDB) for the default segment ---------------------------------

SEGMENT_SQL = "web_mobile = 2 AND area = '港臺'"

ACTIVITY_COLUMNS_SQL = (
    "SELECT user_id, game_id, web_mobile, area, save_sum_game, login_days_game, "
    "login_times_game FROM activity"
)

SEGMENT_ROWS_SQL = f"SELECT * FROM activity WHERE {SEGMENT_SQL}"


def _rating_sql(expr: str) -> str:
    return f"SELECT user_id, game_id, CAST({expr} AS DOUBLE) AS rating FROM activity WHERE {SEGMENT_SQL}"


PAID_RATINGS_SQL = _rating_sql("CASE WHEN coalesce(save_sum_game, 0) > 0 THEN 1.0 ELSE 0.0 END")
SPEND_RATINGS_SQL = _rating_sql("coalesce(save_sum_game, 0)")
LOGIN_DAYS_RATINGS_SQL = _rating_sql(
    "CASE WHEN coalesce(login_days_game, 0) >= 7 THEN 1.0 ELSE 0.0 END"
)
LOGIN_TIMES_RATINGS_SQL = _rating_sql(
    "CASE WHEN coalesce(login_times_game, 0) >= 2 THEN 1.0 ELSE 0.0 END"
)
LOG_SPEND_RATINGS_SQL = _rating_sql(
    "CASE WHEN coalesce(save_sum_game, 0) = -1 THEN CAST('-inf' AS DOUBLE) "
    "WHEN coalesce(save_sum_game, 0) < -1 THEN CAST('nan' AS DOUBLE) "
    "ELSE ln(1 + CAST(coalesce(save_sum_game, 0) AS DOUBLE)) END"
)


def _rescaled_sql(centre: str) -> str:
    return (
        f"WITH r AS ({SPEND_RATINGS_SQL}), "
        "s AS (SELECT avg(rating) AS mean, min(rating) AS lo, max(rating) AS hi FROM r) "
        "SELECT user_id, game_id, rating, "
        f"CASE WHEN hi = lo THEN CAST('nan' AS DOUBLE) ELSE (rating - {centre}) / (hi - lo) END "
        "AS scaled FROM r, s"
    )


MEAN_RANGE_SCALED_SPEND_SQL = _rescaled_sql("mean")
MIN_MAX_SCALED_SPEND_SQL = _rescaled_sql("lo")
