"""Activity data quality: validation, current-state merge, duplicates and audits.

Rows are compared over all eight delivered columns with NULLs equal (the
semantics of GROUP BY).  Every check is an aggregation keyed by the full
row or by the delivery key, which Spark pre-aggregates in each task before
the shuffle; no check collects a group's rows into one place.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamereach.functions.ratings import ACTIVE_MIN_DAYS, TARGET_AREA, TARGET_PLATFORM, in_segment
from gamereach.session import repeat_rows
from gamereach.sources.activity import KEY_COLUMNS, ROW_COLUMNS
from gamereach.sources.batches import add_batch, read_merged

INT_MAX = 2147483647
# Ordering of deliveries for one key: newest first, then the larger totals.
RECENCY = ["updated_at", "save_sum_game", "login_days_game", "login_times_game"]
# Deliveries that one task merges, about 200 bytes each while it sorts them.
MERGED_ROWS = 250_000


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def bad_id() -> Column:
    uid, gid = F.col("user_id"), F.col("game_id")
    return (
        uid.isNull() | (uid < 0) | (uid > F.lit(INT_MAX)) | gid.isNull() | (gid < 0)
        | (gid.cast("bigint") > F.lit(INT_MAX))
    )


@dataclass
class Validation:
    output: DataFrame   # the eight columns, reason, and sink ('quarantine' or 'clean')
    flagged: DataFrame  # the eight columns plus reason
    clean: DataFrame    # rows that break no rule, one copy each
    counts: DataFrame   # reason, rows


def _outputs(n: Column, conflicting: Column) -> Column:
    """What to write of one distinct row seen ``n`` times, as (sink, reason, times) structs."""
    negative = F.coalesce(F.col("save_sum_game") < 0, F.lit(False))
    one = F.lit(1).cast("bigint")

    def entry(sink: str, reason: str | None, times: Column, when: Column) -> Column:
        return F.when(when, F.struct(
            F.lit(sink).alias("sink"), F.lit(reason).cast("string").alias("reason"), times.alias("times")))

    return F.array_compact(F.array(
        entry("quarantine", "bad_id", n, bad_id()),
        entry("quarantine", "negative_spend", n, negative),
        entry("quarantine", "repeated_row", n - 1, n > 1),
        entry("quarantine", "conflicting_key", one, conflicting),
        entry("clean", None, one, ~bad_id() & ~negative & ~conflicting),
    ))


def count_copies(rows: DataFrame) -> DataFrame:
    """Distinct activity rows and how often each occurs (``copies``).

    Rows that have a ``copies`` column already count that often, so counts of
    several batches can be counted together.
    """
    copies = F.sum("copies") if "copies" in rows.columns else F.count(F.lit(1))
    return rows.groupBy(*ROW_COLUMNS).agg(copies.alias("copies"))


def validate_activity(activity: DataFrame) -> Validation:
    """Rules: bad_id, negative_spend, repeated_row (copies beyond the first), conflicting_key."""
    return validate_counted(count_copies(activity.select(*ROW_COLUMNS)))


def validate_counted(counted: DataFrame) -> Validation:
    """:func:`validate_activity` for distinct rows with their number of copies.

    An aggregation counts the distinct versions of each delivery key and is
    joined back (NULL-safe) to mark conflicts.  Every output row, quarantined
    or clean, is then generated from that single annotated table.
    """
    versions = (
        counted.groupBy(*KEY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_versions"))
        .where(F.col("_versions") > 1)
    )
    g, v = counted.alias("g"), versions.alias("v")
    annotated = g.join(v, _null_safe_on(g, v, KEY_COLUMNS), "left").select(
        *[F.col(f"g.{c}").alias(c) for c in ROW_COLUMNS], F.col("g.copies").alias("copies"),
        F.col("v._versions").isNotNull().alias("_conflicting"),
    )
    entries = annotated.select(
        *ROW_COLUMNS, F.explode(_outputs(F.col("copies"), F.col("_conflicting"))).alias("_out")
    ).select(*ROW_COLUMNS, "_out.reason", "_out.sink", "_out.times")
    output = repeat_rows(entries, "times")
    flagged = output.where(F.col("sink") == F.lit("quarantine")).drop("sink")
    clean = output.where(F.col("sink") == F.lit("clean")).select(*ROW_COLUMNS)
    counts = entries.where("sink = 'quarantine'").groupBy("reason").agg(F.sum("times").alias("rows"))
    return Validation(output, flagged, clean, counts)


def validation_output(result: Validation) -> DataFrame:
    """Quarantined rows (``sink`` 'quarantine', with reason) and clean rows (``sink`` 'clean')."""
    return result.output


def write_validation(result: Validation, path: str) -> None:
    """Write both sets in one job, as ``path/sink=quarantine`` and ``path/sink=clean``.

    One job computes the shared per-row aggregation once for both sets.
    """
    validation_output(result).write.mode("errorifexists").partitionBy("sink").parquet(path)


def read_validation(spark, path: str, sink: str) -> DataFrame:
    cols = ROW_COLUMNS + (["reason"] if sink == "quarantine" else [])
    return spark.read.parquet(f"{path}/sink={sink}").select(*cols)


# --- current state ------------------------------------------------------------------


def latest_per_key(df: DataFrame) -> DataFrame:
    """One row per delivery key: greatest updated_at, then greatest totals, NULLs lowest.

    ``max`` of a struct orders field by field with NULL lowest, so the
    newest delivery wins whatever order rows arrive in, and merging a row
    twice changes nothing (max is idempotent).

    The aggregation sorts its rows, so they are dealt by key to as many tasks
    as their number asks for: a task's memory doesn't grow with the table.
    """
    dealt = df.repartition(1 + df.count() // MERGED_ROWS, *KEY_COLUMNS)
    newest = dealt.groupBy(*KEY_COLUMNS).agg(F.max(F.struct(*RECENCY)).alias("_v"))
    return newest.select(*KEY_COLUMNS, *[F.col(f"_v.{c}").alias(c) for c in RECENCY]).select(
        *ROW_COLUMNS
    )


def upsert_activity(batch: DataFrame, target_path: str, batch_number: int | None = None) -> None:
    """Merge a delivery batch into the current-state table at ``target_path``.

    The table is kept by batches, so a batch writes only its own newest rows and
    does not read the table.
    Late batches, repeated batches and a stop at any moment leave the same table.
    """
    add_batch(batch, target_path, latest_per_key, batch_number)


def read_state(spark, target_path: str) -> DataFrame:
    """The current row of every delivery key."""
    return read_merged(spark, target_path, latest_per_key)


# --- audits -------------------------------------------------------------------------


def duplicate_pairs(activity: DataFrame, platform: int = TARGET_PLATFORM,
                    area: str = TARGET_AREA) -> DataFrame:
    """Player-game pairs with two or more in-segment rows, and how many are distinct."""
    seg = activity.where(in_segment(platform, area)).select(*ROW_COLUMNS)
    per_row = seg.groupBy(*ROW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("user_id", "game_id")
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
    )


def _matches_label(target: str):
    @F.pandas_udf(T.BooleanType())
    def matches(labels: pd.Series) -> pd.Series:
        def same(v):
            return unicodedata.normalize("NFKC", v).strip(" \t　") == target

        return labels.map(same)

    return matches


def segment_label_audit(activity: DataFrame, area: str = TARGET_AREA,
                        platform: int = TARGET_PLATFORM) -> DataFrame:
    """Market labels equal to the target only after NFKC and trimming, with their row counts.

    Labels are first reduced to their distinct values with counts (one
    partially aggregated pass); only those few values are normalized.
    """
    labels = (
        activity.where(F.col("area").isNotNull() & (F.col("area") != F.lit(area)))
        .groupBy("area")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("web_mobile") == F.lit(platform)).alias("mobile_rows"),
        )
    )
    return labels.where(_matches_label(area)(F.col("area"))).select(
        "area", F.col("rows").cast("bigint"), F.col("mobile_rows").cast("bigint")
    )


def game_segment_summary(activity: DataFrame, platform: int = TARGET_PLATFORM,
                         area: str = TARGET_AREA) -> DataFrame:
    """Per game: in-segment rows, players, payers, active players and total spend.

    Distinct players are counted in two aggregation steps, first by
    (game, player) and then by game, so a game with a large share of
    players is spread over many tasks instead of one.
    """
    seg = activity.where(in_segment(platform, area))
    per_player = seg.groupBy("game_id", "user_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max((F.col("save_sum_game") > 0).cast("int")).alias("_paid"),
        F.max((F.col("login_days_game") >= ACTIVE_MIN_DAYS).cast("int")).alias("_active"),
        F.sum(F.col("save_sum_game").cast("bigint")).alias("_spend"),
    )
    return per_player.groupBy("game_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("players"),
        F.sum(F.coalesce(F.col("_paid"), F.lit(0))).cast("bigint").alias("payers"),
        F.sum(F.coalesce(F.col("_active"), F.lit(0))).cast("bigint").alias("active"),
        F.coalesce(F.sum("_spend"), F.lit(0)).cast("bigint").alias("total_spend"),
    )


# --- reference SQL (DuckDB) ---------------------------------------------------------

_ROW_SQL = ", ".join(ROW_COLUMNS)
_KEY_MATCH_SQL = " AND ".join(f"g.{c} IS NOT DISTINCT FROM v.{c}" for c in KEY_COLUMNS)
_SEGMENT_SQL = "web_mobile = 2 AND area = '港臺'"

ACTIVITY_FLAGS_SQL = (
    f"WITH r AS (SELECT {_ROW_SQL} FROM activity), "
    f"g AS (SELECT {_ROW_SQL}, count(*) AS n FROM r GROUP BY ALL), "
    f"v AS (SELECT {', '.join(KEY_COLUMNS)} FROM g GROUP BY ALL HAVING count(*) > 1) "
    "SELECT *, 'bad_id' AS reason FROM r WHERE user_id IS NULL OR user_id < 0 "
    "OR user_id > 2147483647 OR game_id IS NULL OR game_id < 0 "
    "UNION ALL SELECT *, 'negative_spend' FROM r WHERE save_sum_game < 0 "
    f"UNION ALL SELECT {', '.join('g.' + c for c in ROW_COLUMNS)}, 'repeated_row' "
    "FROM g, range(1, CAST(g.n AS BIGINT)) "
    f"UNION ALL SELECT {', '.join('g.' + c for c in ROW_COLUMNS)}, 'conflicting_key' "
    f"FROM g JOIN v ON {_KEY_MATCH_SQL}"
)

CURRENT_ACTIVITY_SQL = (
    f"SELECT {_ROW_SQL} FROM (SELECT *, row_number() OVER (PARTITION BY "
    f"{', '.join(KEY_COLUMNS)} ORDER BY updated_at DESC, save_sum_game DESC NULLS LAST, "
    "login_days_game DESC NULLS LAST, login_times_game DESC NULLS LAST) AS rn FROM activity) "
    "WHERE rn = 1"
)

DUPLICATE_PAIRS_SQL = (
    "SELECT user_id, game_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows FROM "
    f"(SELECT {_ROW_SQL}, count(*) AS n FROM activity WHERE {_SEGMENT_SQL} GROUP BY ALL) "
    "GROUP BY user_id, game_id HAVING sum(n) >= 2"
)

GAME_SEGMENT_SUMMARY_SQL = (
    "SELECT game_id, count(*) AS rows, count(DISTINCT user_id) AS players, "
    "count(DISTINCT user_id) FILTER (WHERE save_sum_game > 0) AS payers, "
    "count(DISTINCT user_id) FILTER (WHERE login_days_game >= 7) AS active, "
    "CAST(coalesce(sum(save_sum_game), 0) AS BIGINT) AS total_spend "
    f"FROM activity WHERE {_SEGMENT_SQL} GROUP BY game_id"
)

GAME_PLAYER_COUNTS_SQL = (
    "SELECT game_id, count(DISTINCT user_id) AS players FROM activity GROUP BY game_id"
)
