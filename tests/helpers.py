"""Small builders for hand-made test tables."""

import datetime as dt

from pyspark.sql import SparkSession

ACTIVITY_DDL = (
    "user_id bigint, game_id int, web_mobile int, area string, save_sum_game int, "
    "login_days_game int, login_times_game int, updated_at timestamp"
)
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def activity(spark: SparkSession, rows):
    """Rows of (user, game, platform, area, spend, days, logins[, updated_at])."""
    full = [tuple(r) + ((at(0),) if len(r) == 7 else ()) for r in rows]
    return spark.createDataFrame(full, ACTIVITY_DDL)


# Activity rows covering every threshold boundary (made up for the tests).
BOUNDARY_ROWS = [
    (1, 44, 2, "港臺", 100, 7, 9),
    (1, 10, 2, "港臺", 0, 6, 6),
    (2, 10, 2, "港臺", None, None, None),
    (2, 20, 2, "港臺", 1, 1, 2),
    (3, 44, 2, "港臺", 0, 1, 1),
    (4, 10, 2, "港臺", 50, 8, 20),
    (4, 44, 1, "港臺", 30, 9, 9),
    (5, 20, 2, "other", 70, 10, 12),
    (6, 20, 2, None, 5, 7, 7),
]


def sorted_rows(df, *cols):
    """Rows as tuples in a stable order that tolerates NULLs."""
    rows = [tuple(r) for r in (df.select(*cols) if cols else df).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))
