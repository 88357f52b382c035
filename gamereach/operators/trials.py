"""The hyperparameter search log: cleaning, summaries, rankings and report text.

Searches append one row per evaluated trial, in completion order; restarted
runs log some trials again with a later ``logged_at``.  The current row of a
trial is its latest one.  Per-trial groups are tiny, and per-run or
per-group results use partial aggregation (``max_by``) or a bounded window
limit, so a run holding a large share of the log does not stall one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gamereach.functions.metrics import f_score
from gamereach.functions.text import decimals, jvm_text
from gamereach.session import repeat_rows

METRICS = ["mse", "accuracy", "precision", "recall", "fallout", "sensitivity", "specificity", "f"]
LOG_COLUMNS = [
    "run_id", "search", "mode", "game_id", "trial", "rank", "reg_param", "alpha",
    *METRICS, "error", "logged_at",
]
# Size of the best-trials list per search kind, mode and judged game.
LEADERBOARD_SIZE = 10
# Width of the time buckets that split a run's replay into parallel pieces.
REPLAY_BUCKET_SECONDS = 3600


def is_number(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def number_or_null(c: str) -> Column:
    return F.when(is_number(c), F.col(c))


def clean_trial_log(log: DataFrame) -> DataFrame:
    """One current row per (run_id, trial): the latest by ``logged_at``.

    Ties on ``logged_at`` keep the greater ``f`` (NaN and NULL lowest), then
    the lexically smaller error (no error first), then the row that sorts
    first column by column (NULL first), so the choice is always the same.
    The choice is a
    ``min_by`` over an ordering struct, so each task pre-aggregates its rows
    and even a trial logged very many times is never gathered in one task.
    """
    f_rank = F.when(is_number("f"), -F.col("f")).otherwise(F.lit(float("inf")))
    cols = [c for c in log.columns if c not in ("run_id", "trial")]
    order = F.struct(
        (-F.unix_micros("logged_at")).alias("t"),
        f_rank.alias("f"),
        F.col("error").alias("e"),
        F.struct(*cols).alias("row"),
    )
    current = log.groupBy("run_id", "trial").agg(
        F.min_by(F.struct(*cols), order).alias("_row")
    )
    return current.select(
        *[F.col(f"_row.{c}").alias(c) if c not in ("run_id", "trial") else F.col(c)
          for c in log.columns]
    )


def improving_trials(log: DataFrame, last_f: float = 0.0,
                     bucket_seconds: int = REPLAY_BUCKET_SECONDS) -> DataFrame:
    """Per run, in ``logged_at`` then trial order, the rows whose F1 beats every earlier one."""
    return improving_rows(log, last_f, bucket_seconds).select(
        "run_id", "trial", "rank", "reg_param", "alpha", "f", "logged_at"
    )


def improving_rows(log: DataFrame, last_f: float = 0.0,
                   bucket_seconds: int = REPLAY_BUCKET_SECONDS) -> DataFrame:
    """The whole log rows of :func:`improving_trials`.

    The replay is a running maximum.  To keep a long run from being one
    sequential task, rows are cut into time buckets: a small per-bucket
    maximum gives the bar at the start of each bucket, and each bucket is
    then replayed on its own, in parallel.
    """
    rows = log.distinct().withColumn("_f", number_or_null("f"))
    rows = rows.withColumn(
        "_bucket", F.floor(F.unix_micros("logged_at") / F.lit(bucket_seconds * 1_000_000))
    )
    bucket_best = rows.groupBy("run_id", "_bucket").agg(F.max("_f").alias("_bucket_best"))
    before = Window.partitionBy("run_id").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bars = bucket_best.withColumn("_bar_in", F.max("_bucket_best").over(before)).drop(
        "_bucket_best"
    )
    rest = [F.col(c).asc_nulls_first() for c in LOG_COLUMNS if c not in ("run_id", "trial", "logged_at")]
    within = Window.partitionBy("run_id", "_bucket").orderBy(
        "logged_at", "trial", *rest
    ).rowsBetween(Window.unboundedPreceding, -1)
    replay = rows.join(bars, ["run_id", "_bucket"]).withColumn(
        "_bar",
        F.greatest(F.lit(float(last_f)), F.col("_bar_in"), F.max("_f").over(within)),
    )
    return replay.where(F.col("_f").isNotNull() & (F.col("_f") > F.col("_bar"))).select(*log.columns)


def best_trial(log: DataFrame, **wanted) -> Row | None:
    """The current trial with the greatest numeric F1 (ties: smaller run, then trial), or None.

    ``wanted`` names columns and the values they must have; None allows any.
    """
    current = clean_trial_log(log).where(is_number("f"))
    for column, value in wanted.items():
        if value is not None:
            current = current.where(F.col(column) == F.lit(value))
    return current.orderBy(F.desc("f"), "run_id", "trial").limit(1).first()


def best_trial_per_run(log: DataFrame) -> DataFrame:
    """Per run, the current trial with the greatest numeric F1 (ties: smaller trial)."""
    cols = ["search", "mode", "game_id", "trial", "rank", "reg_param", "alpha", "f"]
    current = clean_trial_log(log).where(is_number("f"))
    best = current.groupBy("run_id").agg(
        F.max_by(F.struct(*cols), F.struct(F.col("f"), -F.col("trial"))).alias("_b")
    )
    return best.select("run_id", *[F.col(f"_b.{c}").alias(c) for c in cols])


def trial_leaderboard(log: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """The ``size`` best current trials per (search, mode, game_id), with position."""
    current = clean_trial_log(log).where(is_number("f"))
    w = Window.partitionBy("search", "mode", "game_id").orderBy(
        F.col("f").desc(), F.col("run_id").asc(), F.col("trial").asc()
    )
    return (
        current.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= size)
        .select(
            "search", "mode", "game_id", F.col("position").cast("int").alias("position"),
            "run_id", "trial", "rank", "reg_param", "alpha", "f",
        )
    )


def f1_by_parameter(log: DataFrame) -> DataFrame:
    """Per search, mode, parameter and value: how many trials ran, failed or left F1 undefined, and F1 of the others.

    Exact repeats of a row count once; a trial logged again with other metrics
    was another fit.  Values are rounded to hundredths, the finest step of the
    grids.  Each task sums up its rows before the shuffle.
    """
    values = [F.struct(F.lit(p).alias("parameter"), F.round(F.col(p).cast("double"), 2).alias("value")) for p in ("rank", "reg_param", "alpha")]
    ran = F.col("error").isNull()
    f = F.when(ran & is_number("f"), F.col("f"))
    return log.distinct().withColumn("_p", F.explode(F.array(*values))).groupBy("search", "mode", "_p.parameter", "_p.value").agg(
        F.count("*").alias("trials"), F.count_if(~ran).alias("failed"), F.count_if(ran & ~is_number("f")).alias("undefined"),
        F.avg(f).alias("mean_f"), F.max(f).alias("best_f"))


def run_summary(log: DataFrame) -> DataFrame:
    """Per run: rows, trials, failures, undefined F1, re-logged trials and time span."""
    raw = log.groupBy("run_id").agg(
        F.max("search").alias("search"),
        F.max("mode").alias("mode"),
        F.max("game_id").alias("game_id"),
        F.count(F.lit(1)).alias("rows"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
    )
    current = clean_trial_log(log).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.count_if(F.col("error").isNull() & F.isnan("f")).alias("undefined_f"),
    )
    relogged = (
        log.distinct()
        .groupBy("run_id", "trial")
        .agg(F.count(F.lit(1)).alias("_versions"))
        .groupBy("run_id")
        .agg(F.count_if(F.col("_versions") > 1).alias("relogged"))
    )
    return raw.join(current, "run_id").join(relogged, "run_id").select(
        "run_id", "search", "mode", "game_id",
        F.col("rows").cast("bigint"), F.col("trials").cast("bigint"),
        F.col("failed").cast("bigint"), F.col("undefined_f").cast("bigint"),
        F.col("relogged").cast("bigint"), "first_logged", "last_logged",
    )


def failed_trials(log: DataFrame) -> DataFrame:
    """Trials whose current row failed, with the first line of the failure text."""
    head = F.regexp_replace(F.regexp_extract("error", r"^([^\r\n]*)", 1), r"\s+$", "")
    return (
        clean_trial_log(log)
        .where(F.col("error").isNotNull())
        .select("run_id", "trial", "rank", "reg_param", "alpha", "logged_at",
                head.alias("error_head"))
    )


# --- search grids -------------------------------------------------------------------


@dataclass(frozen=True)
class Grid:
    """rank in [rank_lo, rank_hi]; lambda and alpha as integer hundredths on arithmetic steps."""

    rank_lo: int
    rank_hi: int
    reg_start: int  # hundredths
    reg_step: int
    reg_count: int
    alpha_start: int
    alpha_step: int
    alpha_count: int

    @property
    def size(self) -> int:
        return (self.rank_hi - self.rank_lo + 1) * self.reg_count * self.alpha_count


# Search grids: rank 2-99 for both; global lambda 0.01-99.97 by 0.03 and
# alpha 0.01-0.28 by 0.03; per-game lambda 0.01-1.99 by 0.01 and alpha
# 0.10-0.99 by 0.01.
GRIDS = {
    "global": Grid(2, 99, 1, 3, 3333, 1, 3, 10),
    "game": Grid(2, 99, 1, 1, 199, 10, 1, 90),
}
SEARCH_GRID = {"findall": "global", "findgame": "game"}


def _shuffled(index: Column, n: int, seed: int) -> Column:
    """Another number below ``n`` for each number below ``n``, as if drawn at random.

    The number is cut into two digits, of bases whose product is ``n``.  Each
    in turn is shifted by a hash of the other, which can be undone step by
    step, so no two numbers meet (a Feistel network).
    """
    low = next(d for d in range(math.isqrt(n), 0, -1) if n % d == 0)
    bases = [low, n // low]
    digits = [F.floor(index / F.lit(bases[1])), index % F.lit(bases[1])]
    for step in range(6):
        own, other = step % 2, 1 - step % 2
        shift = F.pmod(F.xxhash64(F.lit(seed), F.lit(step), digits[other].cast("long")), F.lit(bases[own]))
        digits[own] = (digits[own] + shift) % F.lit(bases[own])
    return digits[0] * F.lit(bases[1]) + digits[1]


def resolve_grid(grid: str | Grid) -> Grid:
    return GRIDS[grid] if isinstance(grid, str) else grid


def grid_candidates(spark: SparkSession, grid: str | Grid, seed: int) -> DataFrame:
    """Every combination of the grid once, numbered 1..N in a seed-shuffled order.

    The order is a keyed permutation of the combination index, computed per
    row: no sort, no single-task window, and the same seed always gives the
    same numbering.  Lambda and alpha are the nearest doubles to their
    decimals (hundredths divided by 100).
    """
    g = resolve_grid(grid)
    n = g.size
    idx = F.col("id")
    per_rank = g.reg_count * g.alpha_count
    reg_i = F.floor(idx / F.lit(g.alpha_count)) % F.lit(g.reg_count)
    alpha_j = idx % F.lit(g.alpha_count)
    return spark.range(n).select(
        (_shuffled(idx, n, seed) + 1).cast("int").alias("trial"),
        (F.floor(idx / F.lit(per_rank)) + F.lit(g.rank_lo)).cast("int").alias("rank"),
        ((F.lit(g.reg_start) + F.lit(g.reg_step) * reg_i).cast("double") / F.lit(100.0)).alias(
            "reg_param"
        ),
        ((F.lit(g.alpha_start) + F.lit(g.alpha_step) * alpha_j).cast("double") / F.lit(100.0)).alias(
            "alpha"
        ),
    )


def param_candidates(spark: SparkSession, grid: str | Grid, seed: int, log: DataFrame | None = None,
                     runs: DataFrame | None = None) -> DataFrame:
    """The grid in shuffled trial order, minus trials already logged for the run(s).

    ``runs`` is a one-column DataFrame of ``run_id`` to resume (usually one
    row); every trial number with any log row for those runs is skipped.
    """
    cands = grid_candidates(spark, grid, seed)
    if log is None or runs is None:
        return cands
    done = log.join(runs.select("run_id").distinct(), "run_id").select("trial").distinct()
    return cands.join(done, "trial", "left_anti")


# --- validation ---------------------------------------------------------------------


def _on_axis(v: Column, start: int, step: int, count: int) -> Column:
    i = F.round((v * F.lit(100.0) - F.lit(float(start))) / F.lit(float(step)), 0)
    point = (F.lit(float(start)) + F.lit(float(step)) * i) / F.lit(100.0)
    return (i >= 0) & (i <= count - 1) & (F.abs(v - point) <= F.lit(1e-9))


def _on_grid(grid: Grid) -> Column:
    rank_ok = (F.col("rank") >= grid.rank_lo) & (F.col("rank") <= grid.rank_hi)
    return (
        rank_ok
        & _on_axis(F.col("reg_param"), grid.reg_start, grid.reg_step, grid.reg_count)
        & _on_axis(F.col("alpha"), grid.alpha_start, grid.alpha_step, grid.alpha_count)
    )


def _same(a: Column, b: Column) -> Column:
    return F.when(a.isNull() | b.isNull(), a.isNull() & b.isNull()).otherwise(
        F.when(F.isnan(a) | F.isnan(b), F.isnan(a) & F.isnan(b)).otherwise(a == b)
    )


def _close(f: Column, expected: Column, rel: float = 1e-9) -> Column:
    near = F.abs(f - expected) <= F.lit(rel) * F.greatest(F.abs(f), F.abs(expected))
    return F.when(f.isNull() | expected.isNull(), f.isNull() & expected.isNull()).otherwise(
        F.when(F.isnan(f) | F.isnan(expected), F.isnan(f) & F.isnan(expected)).otherwise(
            (f == expected) | near
        )
    )


def validate_trial_log(log: DataFrame) -> DataFrame:
    """One row per (log row, broken rule): off_grid, bad_game, inconsistent_metrics, repeated_row."""
    on_grid = (
        F.when(F.col("search") == F.lit("findall"), _on_grid(GRIDS["global"]))
        .when(F.col("search") == F.lit("findgame"), _on_grid(GRIDS["game"]))
        .otherwise(F.lit(False))
    )
    bad_game = (
        (F.col("search") == F.lit("findgame")) & F.col("game_id").isNull()
    ) | ((F.col("search") == F.lit("findall")) & F.col("game_id").isNotNull())
    expected_f = f_score(F.col("precision"), F.col("recall"))
    inconsistent = F.col("error").isNull() & (
        ~_same(F.col("sensitivity"), F.col("recall")) | ~_close(F.col("f"), expected_f)
    )
    rules = F.array_compact(
        F.array(
            F.when(~on_grid, F.lit("off_grid")),
            F.when(bad_game, F.lit("bad_game")),
            F.when(inconsistent, F.lit("inconsistent_metrics")),
        )
    )
    per_row = log.select("run_id", "trial", "logged_at", F.explode(rules).alias("reason"))
    copies = (
        log.groupBy(*LOG_COLUMNS)
        .agg((F.count(F.lit(1)) - 1).alias("_extra"))
        .select("run_id", "trial", "logged_at", F.lit("repeated_row").alias("reason"), "_extra")
    )
    return per_row.unionByName(repeat_rows(copies, "_extra"))


def reason_counts(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


# --- report text --------------------------------------------------------------------


def trial_report_line(log: DataFrame) -> DataFrame:
    """Each successful trial as the fixed-width search-log line.

    Layout: rank right-aligned in 3, lambda with 2 decimals after a sign
    space, alpha with 2 decimals, two spaces, then the eight metrics with 4
    decimals, comma separated.
    """
    ok = log.where(F.col("error").isNull())
    metrics = F.concat_ws(",", *[decimals(m, 4) for m in METRICS])
    line = F.concat(
        F.format_string("%3d", F.col("rank")), F.lit(","),
        decimals("reg_param", 2, space_sign=True), F.lit(","),
        decimals("alpha", 2), F.lit("  "), metrics,
    )
    return ok.select("run_id", "trial", line.alias("line"))


# Labels of the metrics report block, in print order.
REPORT_LABELS = ["MSE", "Accuracy", "Precision", "Recall", "Fallout", "Sensitivity",
                 "Specificity", "F"]


def metrics_report_block(log: DataFrame) -> DataFrame:
    """Each successful trial's metrics as a newline and eight 'Name = value' lines."""
    ok = log.where(F.col("error").isNull())
    lines = [F.concat(F.lit(f"{label} = "), jvm_text(m)) for label, m in zip(REPORT_LABELS, METRICS)]
    block = F.concat(F.lit("\n"), F.concat_ws("\n", *lines))
    return ok.select("run_id", "trial", block.alias("block"))


# --- reference SQL (DuckDB) ---------------------------------------------------------

_F_NUMBER_SQL = "CASE WHEN isnan(f) THEN NULL ELSE f END"

_REST_ORDER_SQL = ", ".join(
    f"{c} ASC NULLS FIRST" for c in LOG_COLUMNS if c not in ("run_id", "trial")
)
CURRENT_TRIALS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY run_id, trial "
    "ORDER BY logged_at DESC, CASE WHEN f IS NULL OR isnan(f) THEN 0 ELSE 1 END DESC, "
    f"{_F_NUMBER_SQL} DESC NULLS LAST, error ASC NULLS FIRST, {_REST_ORDER_SQL}) AS rn "
    "FROM trial_log) WHERE rn = 1"
)

_REPLAY_ORDER_SQL = ", ".join(
    f"{c} ASC NULLS FIRST" for c in LOG_COLUMNS if c not in ("run_id", "trial", "logged_at")
)
IMPROVING_TRIALS_SQL = (
    f"WITH x AS (SELECT *, {_F_NUMBER_SQL} AS fv FROM (SELECT DISTINCT * FROM trial_log)), "
    f"y AS (SELECT *, max(fv) OVER (PARTITION BY run_id ORDER BY logged_at, trial, {_REPLAY_ORDER_SQL} "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bar FROM x) "
    "SELECT run_id, trial, rank, reg_param, alpha, f, logged_at FROM y "
    "WHERE fv IS NOT NULL AND fv > 0 AND (bar IS NULL OR fv > bar)"
)

BEST_TRIAL_PER_RUN_SQL = (
    "SELECT run_id, search, mode, game_id, trial, rank, reg_param, alpha, f FROM "
    "(SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f DESC, trial) AS best "
    f"FROM ({CURRENT_TRIALS_SQL}) WHERE f IS NOT NULL AND NOT isnan(f)) WHERE best = 1"
)

TRIAL_LEADERBOARD_SQL = (
    "SELECT search, mode, game_id, CAST(position AS INTEGER) AS position, run_id, trial, rank, "
    "reg_param, alpha, f FROM (SELECT *, row_number() OVER (PARTITION BY search, mode, game_id "
    "ORDER BY f DESC, run_id, trial) AS position "
    f"FROM ({CURRENT_TRIALS_SQL}) WHERE f IS NOT NULL AND NOT isnan(f)) WHERE position <= 10"
)

RUN_SUMMARY_SQL = (
    "WITH raw AS (SELECT run_id, max(search) AS search, max(mode) AS mode, max(game_id) AS game_id, "
    "count(*) AS rows, min(logged_at) AS first_logged, max(logged_at) AS last_logged "
    "FROM trial_log GROUP BY run_id), "
    "cur AS (SELECT run_id, count(*) AS trials, count(*) FILTER (WHERE error IS NOT NULL) AS failed, "
    "count(*) FILTER (WHERE error IS NULL AND isnan(f)) AS undefined_f "
    f"FROM ({CURRENT_TRIALS_SQL}) GROUP BY run_id), "
    "rel AS (SELECT run_id, count(*) FILTER (WHERE versions > 1) AS relogged FROM "
    "(SELECT run_id, trial, count(*) AS versions FROM (SELECT DISTINCT * FROM trial_log) "
    "GROUP BY run_id, trial) GROUP BY run_id) "
    "SELECT raw.run_id, search, mode, game_id, rows, trials, failed, undefined_f, relogged, "
    "first_logged, last_logged FROM raw JOIN cur USING (run_id) JOIN rel USING (run_id)"
)

FAILED_TRIALS_SQL = (
    "SELECT run_id, trial, rank, reg_param, alpha, logged_at, "
    "regexp_replace(regexp_extract(error, '^([^\\r\\n]*)', 1), '\\s+$', '') AS error_head "
    f"FROM ({CURRENT_TRIALS_SQL}) WHERE error IS NOT NULL"
)


def _on_axis_sql(v: str, start: int, step: int, count: int) -> str:
    i = f"round(({v} * 100.0 - {start}) / {step})"
    return f"({i} >= 0 AND {i} <= {count - 1} AND abs({v} - ({start} + {step} * {i}) / 100.0) <= 1e-9)"


def _on_grid_sql(grid: Grid) -> str:
    return (
        f"rank BETWEEN {grid.rank_lo} AND {grid.rank_hi} AND "
        f"{_on_axis_sql('reg_param', grid.reg_start, grid.reg_step, grid.reg_count)} AND "
        f"{_on_axis_sql('alpha', grid.alpha_start, grid.alpha_step, grid.alpha_count)}"
    )


def _same_sql(a: str, b: str) -> str:
    return (
        f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN {a} IS NULL AND {b} IS NULL "
        f"WHEN isnan({a}) OR isnan({b}) THEN isnan({a}) AND isnan({b}) ELSE {a} = {b} END"
    )


_EXPECTED_F_SQL = (
    "2 * CASE WHEN (precision + recall) = 0 THEN CAST('nan' AS DOUBLE) "
    "ELSE (precision * recall) / (precision + recall) END"
)

TRIAL_LOG_FLAGS_SQL = (
    "SELECT run_id, trial, logged_at, 'off_grid' AS reason FROM trial_log WHERE NOT (CASE "
    f"WHEN search = 'findall' THEN {_on_grid_sql(GRIDS['global'])} "
    f"WHEN search = 'findgame' THEN {_on_grid_sql(GRIDS['game'])} ELSE FALSE END) "
    "UNION ALL SELECT run_id, trial, logged_at, 'bad_game' FROM trial_log "
    "WHERE (search = 'findgame' AND game_id IS NULL) OR (search = 'findall' AND game_id IS NOT NULL) "
    "UNION ALL SELECT run_id, trial, logged_at, 'inconsistent_metrics' FROM ("
    f"SELECT *, {_EXPECTED_F_SQL} AS e FROM trial_log) WHERE error IS NULL AND (NOT "
    f"({_same_sql('sensitivity', 'recall')}) OR NOT (CASE WHEN f IS NULL OR e IS NULL "
    "THEN f IS NULL AND e IS NULL WHEN isnan(f) OR isnan(e) THEN isnan(f) AND isnan(e) "
    "ELSE f = e OR abs(f - e) <= 1e-9 * greatest(abs(f), abs(e)) END)) "
    "UNION ALL SELECT run_id, trial, logged_at, 'repeated_row' FROM "
    "(SELECT *, count(*) AS n FROM trial_log GROUP BY ALL), range(1, CAST(n AS BIGINT))"
)

F1_BY_PARAMETER_SQL = (
    "WITH t AS (SELECT DISTINCT * FROM trial_log), p AS ("
    + " UNION ALL ".join(f"SELECT search, mode, '{p}' AS parameter, round(CAST({p} AS DOUBLE), 2) AS value, error, f FROM t"
                         for p in ("rank", "reg_param", "alpha"))
    + ") SELECT search, mode, parameter, value, count(*), count(error), count(*) FILTER (WHERE error IS NULL AND (f IS NULL OR isnan(f))), "
    "avg(f) FILTER (WHERE error IS NULL AND NOT isnan(f)), max(f) FILTER (WHERE error IS NULL AND NOT isnan(f)) FROM p GROUP BY ALL"
)
