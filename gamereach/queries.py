"""Ready-to-run jobs over a data folder, one function per job.

Each function takes a session and a folder holding the tables
(``activity``, ``user_factors``, ``game_factors``, ``trial_log``,
``prediction_dumps``, one Parquet file or folder each) and returns the job's
result as a DataFrame, with the job's default parameters: the targeted
game, the ``saving`` mode, seed 42 and an audience of 5,000.  Jobs that
write (models, exports, dumps, logs, streams) put their output in a fresh
folder below the session's checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamereach.operators import campaigns, dumps, extending, fitting, quality, ratings, scoring
from gamereach.operators import trials
from gamereach.plans import audience, campaign, retention, training
from gamereach.session import work_path
from gamereach.sources.activity import JOB_COLUMNS, ROW_COLUMNS, scan_activity as scan
from gamereach.sources.catalog import read_table, table_path
from gamereach.sources.factors import FactorModel, load_model, load_model_tables
from gamereach.streaming import jobs as streams
from gamereach.streaming.sources import file_stream

# Default job parameters.
TARGET_GAME = 1057
MODE = "saving"
SEED = 42
AUDIENCE_SIZE = 5000
# Compact fit settings for the ready-to-run fits and searches.
QUICK_RANK = 10
QUICK_REG_PARAM = 0.01
QUICK_ALPHA = 1.0
QUICK_ITERATIONS = 10
QUICK_TRIALS = 3


def _report(counts: DataFrame, name: str) -> None:
    """Write a job's few summary rows as a table of their own, ``name-...`` beside the job's output."""
    counts.coalesce(1).write.parquet(work_path(counts.sparkSession, name))


def _activity(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return scan(spark, table_path(data_dir, "activity"), columns or JOB_COLUMNS)


def _activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan(spark, table_path(data_dir, "activity"), ROW_COLUMNS)


def _model(spark: SparkSession, data_dir: str) -> FactorModel:
    return load_model_tables(
        spark, table_path(data_dir, "user_factors"), table_path(data_dir, "game_factors")
    )


def _labels(spark: SparkSession, data_dir: str, action: str = "findall") -> DataFrame:
    return ratings.ratings_by_mode(_activity(spark, data_dir), action, MODE)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _model(spark, data_dir)
    return scoring.predictions_vs_actuals(_labels(spark, data_dir), model, model.rank)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trial_log")


def _dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_dumps")


# --- scans, filters, ratings --------------------------------------------------------


def scan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven job columns of activity, unchanged and unfiltered; fails clearly on a missing
    or mistyped column.
    """
    return _activity(spark, data_dir)


def segment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows of mobile players in Hong Kong and Taiwan (exact match), all eight columns."""
    return ratings.segment_filter(_activity_rows(spark, data_dir))


def ratings_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per in-segment row: 1.0 if the player spent money in the game, else 0.0."""
    return ratings.ratings_paid(_activity(spark, data_dir))


def ratings_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per in-segment row: the raw spend (NULL as 0, refunds negative)."""
    return ratings.ratings_spend(_activity(spark, data_dir))


def ratings_login_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per in-segment row: 1.0 with at least seven login days, else 0.0."""
    return ratings.ratings_login_days(_activity(spark, data_dir))


def ratings_login_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per in-segment row: 1.0 with at least two logins, else 0.0."""
    return ratings.ratings_login_times(_activity(spark, data_dir))


def ratings_log1p(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per in-segment row: ln(1 + spend), damping heavy spenders."""
    return ratings.ratings_log1p(_activity(spark, data_dir))


def ratings_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings the training action uses in saving mode (paid flags)."""
    return ratings.ratings_by_mode(_activity(spark, data_dir), "training", MODE)


def scale_mean_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-segment spend ratings centred on their mean and divided by their range."""
    return ratings.scale_mean_range(ratings.ratings_spend(_activity(spark, data_dir)))


def scale_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-segment spend ratings rescaled to span 0 to 1."""
    return ratings.scale_min_max(ratings.ratings_spend(_activity(spark, data_dir)))


# --- players, candidates, scoring ---------------------------------------------------


def game_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct players of the target game, any platform or market."""
    return scoring.game_players(_activity(spark, data_dir), TARGET_GAME)


def candidate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-segment players of other games with no in-segment row for the target game."""
    return scoring.candidate_users(_activity(spark, data_dir), TARGET_GAME)


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's score for every distinct in-segment player-game pair it knows."""
    model = _model(spark, data_dir)
    return scoring.score_pairs(_activity(spark, data_dir), model, rank=model.rank)


def predictions_vs_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each in-segment paid rating next to the saved model's score for its pair."""
    return _scored(spark, data_dir)


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-segment players and games the saved model cannot score, with their row counts."""
    return scoring.cold_start_report(_activity(spark, data_dir), _model(spark, data_dir))


def top_users_for_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 best-scoring modelled players for the target game."""
    model = _model(spark, data_dir)
    return scoring.top_users_for_game(model, TARGET_GAME, AUDIENCE_SIZE, model.rank)


def positive_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates for the target game whose score is above 0, without limit."""
    model = _model(spark, data_dir)
    return scoring.positive_candidates(_activity(spark, data_dir), model, TARGET_GAME,
                                       rank=model.rank)


def positive_candidates_all_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every modelled game, in-segment players not playing it who score above 0."""
    model = _model(spark, data_dir)
    return scoring.positive_candidates_all_games(_activity(spark, data_dir), model,
                                                 rank=model.rank)


def audience_all_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each modelled game's 5,000 best-scoring players with their position."""
    model = _model(spark, data_dir)
    return scoring.audience_all_games(model, AUDIENCE_SIZE, model.rank)


def next_games_for_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every modelled in-segment player, the ten best-scoring games they do not play yet."""
    model = _model(spark, data_dir)
    return scoring.next_games_for_players(_activity(spark, data_dir), model, rank=model.rank)


def audience_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per modelled game, how much likelier its 5,000 best players are to pay than all players."""
    model = _model(spark, data_dir)
    return scoring.audience_quality(_labels(spark, data_dir), model, AUDIENCE_SIZE, model.rank)


def extend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give players and games that the saved model lacks a vector, save the result and read it back."""
    path = work_path(spark, "extended-model")
    extending.extend_model(_labels(spark, data_dir), _model(spark, data_dir), QUICK_REG_PARAM, QUICK_ALPHA).save(path)
    return load_model(spark, path).sides().withColumn("id", F.col("id").cast("long"))


def games_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two games, how many in-segment players they share and how far that exceeds chance."""
    return campaigns.games_played_together(_activity(spark, data_dir))


def explain_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each player on the target game's list, the three games they pay for that speak most for it."""
    return campaigns.explain_audience(_labels(spark, data_dir), _model(spark, data_dir), TARGET_GAME, AUDIENCE_SIZE)


def assign_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One offer at most for each player, and 5,000 players at most for each game, best pairs first."""
    return campaigns.assign_campaigns(_activity(spark, data_dir), _model(spark, data_dir), AUDIENCE_SIZE)


def approx_top_users_for_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearly the 5,000 best players for the target game, with most players scored in float32."""
    model = _model(spark, data_dir)
    return scoring.approx_top_users_for_game(model, TARGET_GAME, AUDIENCE_SIZE, model.rank)


# --- exports and end-to-end jobs ----------------------------------------------------


def _saved_model_path(spark: SparkSession, data_dir: str) -> str:
    """Save the folder's factor tables as a model, as the training job would."""
    path = work_path(spark, "model")
    _model(spark, data_dir).save(path)
    return path


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the folder's factor tables as a model and return both sides read back."""
    return load_model(spark, _saved_model_path(spark, data_dir)).sides()


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a saved model and return its player and game factors."""
    return load_model(spark, _saved_model_path(spark, data_dir)).sides()


def export_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the target game's top 5,000 players from the saved model as one file, read back."""
    model = load_model(spark, _saved_model_path(spark, data_dir))
    return audience.export_audience(model, TARGET_GAME, work_path(spark, "audience"),
                                    AUDIENCE_SIZE)


def export_new_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 5,000 best-scoring players who do not play the target game yet, read back."""
    model = load_model(spark, _saved_model_path(spark, data_dir))
    return audience.export_new_players(table_path(data_dir, "activity"), model, TARGET_GAME,
                                       work_path(spark, "new-players"), AUDIENCE_SIZE)


def export_positive_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the target game's positive-scoring candidates as one file, read back."""
    model = load_model(spark, _saved_model_path(spark, data_dir))
    return audience.export_positive_candidates(
        _activity(spark, data_dir), model, TARGET_GAME, work_path(spark, "candidates")
    )


def target_players_for_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on in-segment paid ratings, then rank all fitted players for the game."""
    fitted = fitting.fit_implicit(
        ratings.ratings_paid(_activity(spark, data_dir)), QUICK_RANK, QUICK_REG_PARAM,
        QUICK_ALPHA, fitting.ITERATIONS, SEED,
    )
    model = fitting.to_factor_model(fitted)
    top = scoring.top_users_for_game(model, TARGET_GAME, AUDIENCE_SIZE, QUICK_RANK)
    return top.select(
        F.col("user_id").alias("player"), F.col("game_id").alias("game"),
        F.col("prediction").alias("pred"),
    )


def pipeline_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the folder's activity, save the model, then load it and export the audience."""
    model_path = work_path(spark, "trained-model")
    training.train_model(table_path(data_dir, "activity"), MODE, QUICK_RANK, QUICK_REG_PARAM,
                         QUICK_ALPHA, model_path, fitting.ITERATIONS, SEED)
    return audience.export_audience(load_model(spark, model_path), TARGET_GAME,
                                    work_path(spark, "audience"), AUDIENCE_SIZE)


# --- splits and samples -------------------------------------------------------------


# --- fits ---------------------------------------------------------------------------


def fit_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit-feedback factors fitted to the in-segment paid ratings."""
    fitted = fitting.fit_implicit(_labels(spark, data_dir, "training"), QUICK_RANK,
                                  QUICK_REG_PARAM, QUICK_ALPHA, QUICK_ITERATIONS, SEED)
    return fitting.factor_sides(fitted)


def fit_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nonnegative implicit factors (rank 60, 100 iterations) fitted to log-damped spend."""
    fitted = fitting.fit_nonnegative(_labels(spark, data_dir, "normal"), SEED)
    return fitting.factor_sides(fitted)


def fit_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit least-squares factors (rank 30, 20 iterations) fitted to the paid ratings."""
    fitted = fitting.fit_explicit(_labels(spark, data_dir, "training"), SEED)
    return fitting.factor_sides(fitted)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all in-segment paid ratings, save the model, and return it read back."""
    return training.train_model(
        table_path(data_dir, "activity"), MODE, QUICK_RANK, QUICK_REG_PARAM, QUICK_ALPHA,
        work_path(spark, "trained-model"), fitting.ITERATIONS, SEED,
    )


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on paid ratings, and replace the saved model only if the new one is better on held-out ones."""
    return training.promote_model(_activity(spark, data_dir), MODE, QUICK_RANK, QUICK_REG_PARAM, QUICK_ALPHA,
                                  _saved_model_path(spark, data_dir), seed=SEED)


def train_normalized_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nonnegative fit on log-damped spend, saved, and returned read back."""
    result = training.train_normalized_model(
        table_path(data_dir, "activity"), MODE, work_path(spark, "normalized-model"), SEED
    )
    _report(spark.range(1).select(F.lit(result.left_out).alias("rows_left_out")), "normalized-model-counts")
    return result.factors


# --- searches -----------------------------------------------------------------------


def _first_global_run(log: DataFrame) -> DataFrame:
    return log.where(F.col("search") == F.lit("findall")).agg(F.min("run_id").alias("run_id"))


def campaign_from_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with the best logged per-game trial, save the model and export that game's top 5,000 players."""
    made = campaign.campaign_from_search(_activity(spark, data_dir), _log(spark, data_dir), work_path(spark, "campaign-model"),
                                         work_path(spark, "campaign-audience"), k=AUDIENCE_SIZE, seed=SEED)
    used = spark.createDataFrame([made.trial], _log(spark, data_dir).schema)
    _report(used.select("run_id", "trial", "game_id", "mode", "rank", "reg_param", "alpha", "f"), "campaign-trial")
    return made.audience


# --- trial log ----------------------------------------------------------------------


def clean_trial_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per run and trial of the trial log."""
    return trials.clean_trial_log(_log(spark, data_dir))


def improving_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, in logged order, the trials whose F1 beats every earlier one and 0."""
    return trials.improving_trials(_log(spark, data_dir), 0.0)


def best_trial_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the current trial with the best numeric F1."""
    return trials.best_trial_per_run(_log(spark, data_dir))


def trial_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best current trials per search kind, mode and judged game."""
    return trials.trial_leaderboard(_log(spark, data_dir))


def f1_by_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every rank, lambda and alpha tried so far: failures, undefined F1, and how good the others were."""
    return trials.f1_by_parameter(_log(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows, trials, failures, undefined F1, re-logged trials and time span."""
    return trials.run_summary(_log(spark, data_dir))


def failed_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials whose current row failed, with the first line of the error."""
    return trials.failed_trials(_log(spark, data_dir))


def validate_trial_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial-log rows that break a rule (off grid, bad game, inconsistent metrics, repeats)."""
    flagged = trials.validate_trial_log(_log(spark, data_dir))
    _report(trials.reason_counts(flagged), "trial-log-counts")
    return flagged


def param_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global grid in shuffled trial order, minus trials logged for the first global run."""
    log = _log(spark, data_dir)
    return trials.param_candidates(spark, "global", SEED, log, _first_global_run(log))


def trial_report_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each successful trial as a fixed-width search-log line."""
    return trials.trial_report_line(_log(spark, data_dir))


def metrics_report_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each successful trial's metrics as a labelled text block."""
    return trials.metrics_report_block(_log(spark, data_dir))


# --- evaluation dumps ---------------------------------------------------------------


def parse_prediction_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed dump lines parsed into scored labels; malformed lines quarantined."""
    result = dumps.parse_prediction_dumps(_dumps(spark, data_dir), work_path(spark, "dump-quarantine"))
    _report(result.counts, "dump-line-counts")
    return result.parsed


def dump_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and the eight metrics of every past evaluation dump."""
    return dumps.dump_metrics(_dumps(spark, data_dir))


# --- data quality -------------------------------------------------------------------


def validate_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows that break a rule, with the rule; clean rows written beside them."""
    path = work_path(spark, "activity-validation")
    quality.write_validation(quality.validate_activity(_activity_rows(spark, data_dir)), path)
    flagged = quality.read_validation(spark, path, "quarantine")
    _report(flagged.groupBy("reason").agg(F.count("*").alias("rows")), "activity-validation-counts")
    return flagged


# Delivery time that splits the activity table into an earlier and a later delivery.
DELIVERY_CUT = "2026-01-01 00:00:00"


def upsert_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the activity table as two deliveries and read the current state back.

    The later deliveries are merged first and the earlier ones arrive
    afterwards, as late rows; the later batch is then merged again, as a
    replay after a restart would.  Together the batches hold every row.
    """
    rows = _activity_rows(spark, data_dir)
    target = work_path(spark, "activity-state")
    later = F.col("updated_at") >= F.to_timestamp(F.lit(DELIVERY_CUT))
    for batch in (rows.where(later), rows.where(~later), rows.where(later)):
        quality.upsert_activity(batch, target)
    return quality.read_state(spark, target)


def duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-segment player-game pairs with more than one row."""
    return quality.duplicate_pairs(_activity_rows(spark, data_dir))


def segment_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market labels equal to the target only after Unicode and white-space normalization."""
    return quality.segment_label_audit(_activity(spark, data_dir))


def game_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game: in-segment rows, players, payers, active players and total spend."""
    return quality.game_segment_summary(_activity(spark, data_dir))


# Players without activity since this time are removed.
RETENTION_CUTOFF = "2026-04-01 00:00:00"


def purge_inactive_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write activity, player factors and dumps without inactive players; returns what was removed from each."""
    return retention.purge_inactive_players(_activity_rows(spark, data_dir), read_table(spark, data_dir, "user_factors"), _dumps(spark, data_dir),
                                            RETENTION_CUTOFF, work_path(spark, "purged"))


# --- streams ------------------------------------------------------------------------


def _paths(spark: SparkSession, name: str) -> streams.StreamPaths:
    base = work_path(spark, name)
    return streams.StreamPaths(f"{base}/checkpoint", f"{base}/output")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.activity_stream(spark, table_path(data_dir, "activity"))


def stream_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream activity into in-segment paid ratings appended to a Parquet sink; returns the
    sink.
    """
    paths = _paths(spark, "stream-ratings")
    _run(streams.stream_ratings(_activity_stream(spark, data_dir), MODE, paths))
    return spark.read.parquet(paths.output)


def stream_game_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream activity into running distinct players per game; returns the final counts."""
    paths = _paths(spark, "stream-game-players")
    _run(streams.stream_game_players(_activity_stream(spark, data_dir), paths))
    return spark.read.parquet(paths.output)


def stream_activity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream activity deliveries into the current-state table; returns the state."""
    paths = _paths(spark, "stream-upsert")
    _run(streams.stream_activity_upsert(_activity_stream(spark, data_dir), paths))
    return quality.read_state(spark, paths.output)


def stream_validate_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream activity through validation; returns the quarantined rows with reasons."""
    paths = _paths(spark, "stream-validate")
    _run(streams.stream_validate_activity(_activity_stream(spark, data_dir), paths))
    quarantine = work_path(spark, "stream-quarantine")
    streams.publish_validation(spark, paths, quarantine, work_path(spark, "stream-clean"))
    return spark.read.parquet(quarantine)


def stream_positive_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream activity and keep the target game's positive candidates; returns them."""
    paths = _paths(spark, "stream-candidates")
    _run(streams.stream_positive_candidates(_activity_stream(spark, data_dir), TARGET_GAME, paths))
    return streams.positive_candidates_view(spark, paths, _model(spark, data_dir), TARGET_GAME)


def stream_trial_improvements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trial log and keep each run's improving trials; returns them."""
    paths = _paths(spark, "stream-improvements")
    log = read_table(spark, data_dir, "trial_log")
    stream = file_stream(spark, table_path(data_dir, "trial_log"), log.schema)
    _run(streams.stream_trial_improvements(stream, paths))
    return streams.improvements_view(spark, paths)


def stream_dump_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream dump lines into per-dump partial counts; returns the metrics per dump folder."""
    paths = _paths(spark, "stream-dump-metrics")
    lines = read_table(spark, data_dir, "prediction_dumps")
    stream = file_stream(spark, table_path(data_dir, "prediction_dumps"), lines.schema)
    _run(streams.stream_dump_metrics(stream, paths))
    return streams.dump_metrics_view(spark, paths)
