"""Reading past evaluation dumps back into scored labels and metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamereach.functions import metrics as M
from gamereach.sources.dumps import DUMP_LINE, classify_lines, parsed_lines

PARSED_COLUMNS = ["dump_dir", "file", "user_id", "game_id", "prediction", "actual"]


@dataclass
class ParsedDumps:
    parsed: DataFrame       # dump_dir, file, user_id, game_id, prediction, actual
    counts: DataFrame       # status, lines
    quarantine_path: str | None


def parse_prediction_dumps(dumps: DataFrame, quarantine_path: str | None = None) -> ParsedDumps:
    """Parse dump lines; write malformed lines to ``quarantine_path`` and count each status.

    The classified lines are checkpointed once so that the quarantine
    write, the counts and the parsed rows all read one materialized copy.
    """
    classified = classify_lines(dumps)
    if quarantine_path is not None:
        from gamereach.session import cut_lineage

        classified = cut_lineage(classified)
        (
            classified.where(F.col("status") == F.lit("malformed"))
            .select("dump_dir", "file", "line")
            .write.mode("errorifexists")
            .parquet(quarantine_path)
        )
    counts = classified.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))
    parsed = classified.where(F.col("status") == F.lit("parsed")).select(*PARSED_COLUMNS)
    return ParsedDumps(parsed, counts, quarantine_path)


def dump_metrics(dumps: DataFrame) -> DataFrame:
    """Per dump folder: line count, confusion counts and the eight metrics."""
    labelled = parsed_lines(dumps).select(
        "dump_dir",
        M.outcome("actual", "prediction").alias("outcome"),
        F.col("actual").alias("rating"),
        "prediction",
    )
    summary = labelled.groupBy("dump_dir").agg(
        F.count(F.lit(1)).alias("n"), *M.count_aggs(), M.mean_squared().alias("mse")
    )
    return summary.select("dump_dir", "n", "tp", "fp", "fn", "tn", *M.metric_columns())


# --- reference SQL (DuckDB) ---------------------------------------------------------

_TRIMMED_SQL = "rtrim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
_FIELDS_SQL = ", ".join(
    f"try_cast(regexp_extract(t, '{DUMP_LINE}', {i}) AS {kind}) AS {name}"
    for i, (name, kind) in enumerate(
        [("user_id", "BIGINT"), ("game_id", "INTEGER"), ("prediction", "DOUBLE"),
         ("actual", "DOUBLE")], start=1)
)

PARSED_DUMP_LINES_SQL = (
    f"SELECT dump_dir, file, user_id, game_id, prediction, actual FROM (SELECT dump_dir, file, "
    f"{_FIELDS_SQL} FROM (SELECT *, {_TRIMMED_SQL} AS t FROM prediction_dumps) "
    f"WHERE regexp_matches(t, '{DUMP_LINE}')) WHERE user_id IS NOT NULL AND game_id IS NOT NULL "
    "AND prediction IS NOT NULL AND actual IS NOT NULL"
)

_OUTCOME_SQL = (
    "CASE WHEN isnan(actual) OR isnan(prediction) THEN 'tn' "
    "WHEN actual > 0 AND prediction >= 0.5 THEN 'tp' WHEN actual > 0 THEN 'fn' "
    "WHEN prediction >= 0.5 THEN 'fp' ELSE 'tn' END"
)


def _ratio_sql(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN CAST('nan' AS DOUBLE) ELSE CAST({num} AS DOUBLE) / ({den}) END"


_P = _ratio_sql("tp", "tp + fp")
_R = _ratio_sql("tp", "tp + fn")
_DUMP_COUNTS_SQL = (
    "SELECT dump_dir, count(*) AS n, count(*) FILTER (WHERE o = 'tp') AS tp, "
    "count(*) FILTER (WHERE o = 'fp') AS fp, count(*) FILTER (WHERE o = 'fn') AS fn, "
    "count(*) FILTER (WHERE o = 'tn') AS tn, avg(pow(actual - prediction, 2)) AS mse "
    f"FROM (SELECT *, {_OUTCOME_SQL} AS o FROM ({PARSED_DUMP_LINES_SQL})) GROUP BY dump_dir"
)
DUMP_METRICS_SQL = (
    f"SELECT dump_dir, n, tp, fp, fn, tn, mse, {_ratio_sql('tp + tn', 'n')} AS accuracy, "
    f"{_P} AS precision, {_R} AS recall, {_ratio_sql('fp', 'fp + tn')} AS fallout, "
    f"{_R} AS sensitivity, {_ratio_sql('tn', 'fp + tn')} AS specificity, "
    f"2 * {_ratio_sql(f'({_P}) * ({_R})', f'({_P}) + ({_R})')} AS f FROM ({_DUMP_COUNTS_SQL})"
)
STREAMED_DUMP_METRICS_SQL = (
    f"SELECT dump_dir, n, tp, fp, fn, tn, mse, {_P} AS precision, {_R} AS recall, "
    f"2 * {_ratio_sql(f'({_P}) * ({_R})', f'({_P}) + ({_R})')} AS f FROM ({_DUMP_COUNTS_SQL})"
)
