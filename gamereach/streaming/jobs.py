"""Streaming jobs over activity, the trial log and evaluation dumps.

Every job survives a stop and restart: progress is tracked in a checkpoint
folder, and each sink is idempotent per micro-batch.  A batch stores what
can be merged exactly with other batches (counts, sums, maxima, newest rows),
and reading a result merges what is stored; no batch reads the whole history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gamereach.functions import metrics as M
from gamereach.functions.ratings import in_segment, rating_for
from gamereach.functions.scoring import dot
from gamereach.operators.scoring import strictly_positive, with_game_vector
from gamereach.operators import quality
from gamereach.operators.trials import improving_rows
from gamereach.session import cut_lineage
from gamereach.sources.activity import ACTIVITY_SCHEMA, ROW_COLUMNS
from gamereach.sources.dumps import classify_lines
from gamereach.sources.factors import FactorModel
from gamereach.sources.batches import add_batch, read_merged
from gamereach.streaming.sources import read_batches, write_batch


@dataclass
class StreamPaths:
    """Where a streaming job keeps its progress and its output."""

    checkpoint: str
    output: str


def _start(df_writer, available_now: bool) -> StreamingQuery:
    if available_now:
        df_writer = df_writer.trigger(availableNow=True)
    return df_writer.start()


# --- ratings ------------------------------------------------------------------------


def stream_ratings(stream: DataFrame, mode: str, paths: StreamPaths,
                   available_now: bool = True) -> StreamingQuery:
    """Append in-segment ratings to a Parquet sink, exactly once across restarts.

    The file sink records committed batches in its own log, so a batch
    replayed after a restart is not written twice, and readers of the sink
    folder only see committed files.
    """
    ratings = stream.where(in_segment()).select(
        "user_id", "game_id", rating_for("findall", mode).alias("rating")
    )
    writer = (
        ratings.writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint)
        .option("path", paths.output)
        .outputMode("append")
    )
    return _start(writer, available_now)


# --- distinct players per game ------------------------------------------------------


def stream_game_players(stream: DataFrame, paths: StreamPaths,
                        available_now: bool = True) -> StreamingQuery:
    """Running distinct players per game, kept in the streaming state store.

    Player-game pairs are deduplicated in state (each pair is kept once,
    partitioned by pair), then counted per game.  The complete count table
    replaces the sink after every batch.
    """
    counts = (
        stream.select("game_id", "user_id")
        .dropDuplicates(["game_id", "user_id"])
        .groupBy("game_id")
        .agg(F.count(F.lit(1)).alias("players"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select("game_id", F.col("players").cast("bigint")).write.mode("overwrite").parquet(
            paths.output
        )

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(sink)
    )
    return _start(writer, available_now)


# --- current activity state ---------------------------------------------------------


def stream_activity_upsert(stream: DataFrame, paths: StreamPaths,
                           available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch into the current-state table (newest delivery wins)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        quality.upsert_activity(batch, paths.output, batch_id)

    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(merge)
    return _start(writer, available_now)


# --- validation ---------------------------------------------------------------------


def stream_validate_activity(stream: DataFrame, paths: StreamPaths,
                             available_now: bool = True) -> StreamingQuery:
    """Count the copies of each distinct row as rows arrive.

    Whether a row is repeated or in conflict can change with any later row.
    A batch therefore only adds its counts, and :func:`publish_validation`
    decides on all rows that arrived so far.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, paths.output, quality.count_copies, batch_id)

    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(merge)
    return _start(writer, available_now)


def publish_validation(spark: SparkSession, paths: StreamPaths, quarantine: str, clean: str) -> None:
    """Write the rows that break a rule to ``quarantine``, with the rule, and the others to ``clean``.

    Both folders must be new.  The rows are judged once, and both sets are read from the result.
    """
    judged = cut_lineage(quality.validate_counted(read_merged(spark, paths.output, quality.count_copies)).output, "judged-activity")
    judged.where(F.col("sink") == F.lit("quarantine")).drop("sink").write.parquet(quarantine)
    judged.where(F.col("sink") == F.lit("clean")).select(*ROW_COLUMNS).write.parquet(clean)


# --- positive candidates for one game -----------------------------------------------


def stream_positive_candidates(stream: DataFrame, game_id: int, paths: StreamPaths,
                               available_now: bool = True) -> StreamingQuery:
    """Track, per in-segment player, whether they already play the game.

    Each batch stores a per-player partial ``plays`` flag (max over the
    batch); the flag only ever rises, so combining partials with ``max`` in
    any order, with replays, is exact.  :func:`positive_candidates_view`
    scores the players whose flag is still 0.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        partial = (
            batch.where(in_segment())
            .groupBy("user_id")
            .agg(F.max((F.col("game_id") == F.lit(game_id)).cast("int")).alias("plays"))
        )
        write_batch(partial, paths.output, batch_id)

    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(merge)
    return _start(writer, available_now)


def positive_candidates_view(spark: SparkSession, paths: StreamPaths, model: FactorModel,
                             game_id: int) -> DataFrame:
    status = read_batches(spark, paths.output, "user_id bigint, plays int, batch_id int")
    players = status.groupBy("user_id").agg(F.max("plays").alias("plays")).where(
        F.col("plays") == 0
    )
    users = model.users.select(F.col("id").alias("user_id"), F.col("features").alias("u_features"))
    scored = with_game_vector(players.join(users, "user_id"), model, game_id)
    return scored.select(
        "user_id", F.lit(game_id).cast("int").alias("game_id"),
        dot("u_features", "g_features").alias("prediction"),
    ).where(strictly_positive("prediction"))


# --- trial improvements -------------------------------------------------------------


def stream_trial_improvements(stream: DataFrame, paths: StreamPaths, last_f: float = 0.0,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the trials that beat their run's best F1 so far, placed by ``logged_at``.

    A late row can demote rows logged after it, but never brings one back, so
    it is enough to keep each batch's improving rows and replay those together.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, paths.output, lambda rows: improving_rows(rows, last_f), batch_id)

    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(merge)
    return _start(writer, available_now)


def improvements_view(spark: SparkSession, paths: StreamPaths, last_f: float = 0.0) -> DataFrame:
    """The improving trials over all rows that arrived so far."""
    return read_merged(spark, paths.output, lambda rows: improving_rows(rows, last_f)).select(
        "run_id", "trial", "rank", "reg_param", "alpha", "f", "logged_at"
    )


# --- dump metrics -------------------------------------------------------------------


def stream_dump_metrics(stream: DataFrame, paths: StreamPaths,
                        available_now: bool = True) -> StreamingQuery:
    """Per dump folder, partial counts and squared-error sums per batch; bad lines quarantined.

    Counts and sums add up exactly across batches, so the metrics view is a
    plain aggregation of the partials; a replayed batch replaces its own
    partials.
    """
    partials = f"{paths.output}/partials"
    quarantine = f"{paths.output}/quarantine"

    def merge(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch)
        write_batch(
            classified.where(F.col("status") == F.lit("malformed")).select("dump_dir", "file", "line"),
            quarantine, batch_id,
        )
        parsed = classified.where(F.col("status") == F.lit("parsed")).select(
            "dump_dir", M.outcome("actual", "prediction").alias("outcome"),
            F.pow(F.col("actual") - F.col("prediction"), 2).alias("sq"),
        )
        partial = parsed.groupBy("dump_dir").agg(
            F.count(F.lit(1)).alias("n"), *M.count_aggs(), F.sum("sq").alias("sq_sum")
        )
        write_batch(partial, partials, batch_id)

    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(merge)
    return _start(writer, available_now)


def dump_metrics_view(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    schema = ("dump_dir string, n bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
              "sq_sum double, batch_id int")
    parts = read_batches(spark, f"{paths.output}/partials", schema)
    totals = parts.groupBy("dump_dir").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n", "tp", "fp", "fn", "tn")],
        F.sum("sq_sum").alias("sq_sum"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = M.ratio(tp, tp + fp)
    recall = M.ratio(tp, tp + fn)
    return totals.select(
        "dump_dir", "n", "tp", "fp", "fn", "tn",
        M.ratio(F.col("sq_sum"), F.col("n")).alias("mse"),
        precision.alias("precision"), recall.alias("recall"),
        M.f_score(precision, recall).alias("f"),
    )


def activity_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None):
    from gamereach.streaming.sources import file_stream

    return file_stream(spark, path, ACTIVITY_SCHEMA, max_files_per_trigger)
