import glob
import os
import shutil
import tempfile

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gamereach.operators import quality, trials
from gamereach.streaming import jobs
from gamereach.streaming.sources import file_stream
from tests.helpers import ACTIVITY_DDL, activity, at, sorted_rows
from tests.test_trials import LOG_DDL, _row


def _drop_file(df, folder: str, name: str) -> None:
    """Write ``df`` as one Parquet file named ``name`` into ``folder``."""
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(f"{tmp}/out")
    part = glob.glob(f"{tmp}/out/part-*.parquet")[0]
    shutil.copy(part, os.path.join(folder, f"{name}.parquet"))


def _paths(scratch):
    return jobs.StreamPaths(f"{scratch}/checkpoint", f"{scratch}/output")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


# Deliveries made up for the tests, with a repeat and a late row.
FIRST = [(1, 1, 2, "港臺", 5, 8, 1, at(0)), (2, 1, 2, "港臺", None, 1, 1, at(0)),
         (3, 2, 1, "港臺", 5, 8, 1, at(0)), (1, 1, 2, "港臺", 5, 8, 1, at(0))]
SECOND = [(1, 1, 2, "港臺", 2, 1, 1, at(-60)),  # late delivery with older totals
          (4, 2, 2, "港臺", 0, 9, 9, at(5)), (2, 1, 2, "港臺", 1, 1, 1, at(9))]


def _source(spark, scratch):
    src = f"{scratch}/source"
    os.makedirs(src)
    _drop_file(activity(spark, FIRST), src, "a")
    return src


def test_stream_ratings_survive_restart_without_loss_or_repeats(spark, scratch):
    src, paths = _source(spark, scratch), _paths(scratch)
    schema = spark.createDataFrame([], ACTIVITY_DDL).schema
    _run(jobs.stream_ratings(file_stream(spark, src, schema), "saving", paths))
    assert spark.read.parquet(paths.output).count() == 3
    _drop_file(activity(spark, SECOND), src, "b")
    _run(jobs.stream_ratings(file_stream(spark, src, schema), "saving", paths))
    _run(jobs.stream_ratings(file_stream(spark, src, schema), "saving", paths))
    got = sorted_rows(spark.read.parquet(paths.output))
    assert got == sorted([(1, 1, 1.0), (2, 1, 0.0), (1, 1, 1.0), (1, 1, 1.0), (4, 2, 0.0), (2, 1, 1.0)])


def test_stream_of_a_single_file(spark, scratch, data_root):
    path = str(data_root / "sf0.001" / "activity.parquet")
    paths = _paths(scratch)
    _run(jobs.stream_game_players(jobs.activity_stream(spark, path), paths))
    got = dict(sorted_rows(spark.read.parquet(paths.output)))
    expected = dict(sorted_rows(spark.read.parquet(path).groupBy("game_id")
                                .agg(F.countDistinct("user_id").alias("players"))))
    assert got == expected


def test_stream_upsert_and_validation_handle_late_partners(spark, scratch):
    src = _source(spark, scratch)
    schema = spark.createDataFrame([], ACTIVITY_DDL).schema
    up, val = _paths(f"{scratch}/up"), _paths(f"{scratch}/val")
    third = [(3, 2, 1, "港臺", 6, 8, 1, at(-5)), (5, 1, 2, "港臺", -1, 1, 1, at(1))]
    arrived = FIRST
    for step, later in enumerate([SECOND, third, []]):
        _run(jobs.stream_activity_upsert(file_stream(spark, src, schema), up))
        _run(jobs.stream_validate_activity(file_stream(spark, src, schema), val))
        assert sorted_rows(quality.read_state(spark, up.output)) == sorted_rows(
            quality.latest_per_key(activity(spark, arrived)))
        quarantine, clean = f"{scratch}/quarantine-{step}", f"{scratch}/clean-{step}"
        jobs.publish_validation(spark, val, quarantine, clean)
        expected = quality.validate_activity(activity(spark, arrived))
        assert sorted_rows(spark.read.parquet(quarantine)) == sorted_rows(expected.flagged)
        assert sorted_rows(spark.read.parquet(clean)) == sorted_rows(expected.clean)
        if later:
            _drop_file(activity(spark, later), src, f"later-{step}")
            arrived = arrived + later


def test_stream_improvements_place_late_rows_by_time(spark, scratch):
    src = f"{scratch}/source"
    os.makedirs(src)
    paths = _paths(scratch)
    first = [_row(1, 1, 0.3, 0), _row(1, 2, 0.5, 10)]
    late = [_row(1, 3, 0.6, 5), _row(1, 4, 0.55, 20)]
    schema = spark.createDataFrame([], LOG_DDL).schema
    _drop_file(spark.createDataFrame(first, LOG_DDL), src, "a")
    _run(jobs.stream_trial_improvements(file_stream(spark, src, schema), paths))
    assert sorted(r.trial for r in jobs.improvements_view(spark, paths).collect()) == [1, 2]
    _drop_file(spark.createDataFrame(late, LOG_DDL), src, "b")
    _run(jobs.stream_trial_improvements(file_stream(spark, src, schema), paths))
    got = sorted(r.trial for r in jobs.improvements_view(spark, paths).collect())
    batch = sorted(r.trial for r in trials.improving_trials(spark.createDataFrame(first + late, LOG_DDL)).collect())
    assert got == batch == [1, 3]
    # Another result under the same run, trial and time: each row counts once.
    same_key = [_row(1, 3, 0.7, 5)]
    _drop_file(spark.createDataFrame(same_key, LOG_DDL), src, "c")
    _run(jobs.stream_trial_improvements(file_stream(spark, src, schema), paths))
    whole = spark.createDataFrame(first + late + same_key, LOG_DDL)
    assert sorted_rows(jobs.improvements_view(spark, paths)) == sorted_rows(trials.improving_trials(whole))


def test_stream_dump_metrics_accumulate(spark, scratch):
    src = f"{scratch}/source"
    os.makedirs(src)
    paths = _paths(scratch)
    ddl = "dump_dir string, file string, line string"
    # Dump lines made up for the test.
    _drop_file(spark.createDataFrame([("d", "p", "PredictResult(1,2,0.9,1.0)"), ("d", "p", "bad")], ddl), src, "a")
    _run(jobs.stream_dump_metrics(file_stream(spark, src, spark.createDataFrame([], ddl).schema), paths))
    _drop_file(spark.createDataFrame([("d", "p", "PredictResult(1,3,0.1,1.0)")], ddl), src, "b")
    _run(jobs.stream_dump_metrics(file_stream(spark, src, spark.createDataFrame([], ddl).schema), paths))
    m = jobs.dump_metrics_view(spark, paths).first()
    assert (m.n, m.tp, m.fn) == (2, 1, 1) and abs(m.mse - (0.01 + 0.81) / 2) < 1e-12
    assert spark.read.parquet(f"{paths.output}/quarantine").count() == 1


def test_stream_positive_candidates_drop_new_players(spark, scratch):
    from tests.test_scoring import GAMES, USERS, _model

    src = f"{scratch}/source"
    os.makedirs(src)
    paths = _paths(scratch)
    model = _model(spark, USERS, GAMES)
    schema = spark.createDataFrame([], ACTIVITY_DDL).schema
    _drop_file(activity(spark, [(1, 10, 2, "港臺", 1, 1, 1), (2, 10, 2, "港臺", 1, 1, 1)]), src, "a")
    _run(jobs.stream_positive_candidates(file_stream(spark, src, schema), 44, paths))
    assert sorted(r.user_id for r in jobs.positive_candidates_view(spark, paths, model, 44).collect()) == [1, 2]
    _drop_file(activity(spark, [(1, 44, 2, "港臺", 0, 0, 0)]), src, "b")
    _run(jobs.stream_positive_candidates(file_stream(spark, src, schema), 44, paths))
    assert [r.user_id for r in jobs.positive_candidates_view(spark, paths, model, 44).collect()] == [2]


def test_stream_game_players_keeps_state_across_restarts(spark, scratch):
    src, paths = _source(spark, scratch), _paths(scratch)
    schema = spark.createDataFrame([], ACTIVITY_DDL).schema
    _run(jobs.stream_game_players(file_stream(spark, src, schema), paths))
    _drop_file(activity(spark, SECOND), src, "b")
    _run(jobs.stream_game_players(file_stream(spark, src, schema), paths))
    got = dict(sorted_rows(spark.read.parquet(paths.output)))
    everything = activity(spark, FIRST + SECOND)
    expected = dict(sorted_rows(everything.groupBy("game_id").agg(
        F.countDistinct("user_id").alias("players"))))
    assert got == expected == {1: 2, 2: 2}


def test_arrived_rows_are_judged_once(spark, scratch, monkeypatch):
    paths, read, write = _paths(scratch), [], DataFrameWriter.parquet
    schema = spark.createDataFrame([], ACTIVITY_DDL).schema
    _run(jobs.stream_validate_activity(file_stream(spark, _source(spark, scratch), schema), paths))
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: read.append(self._df.inputFiles()) or write(self, path, *a, **k))
    jobs.publish_validation(spark, paths, f"{scratch}/quarantine", f"{scratch}/clean")
    assert sum(any(paths.output in file for file in files) for files in read) == 1
