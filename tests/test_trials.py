
from pyspark.sql import functions as F

from gamereach.operators import trials
from tests.helpers import at

LOG_DDL = (
    "run_id bigint, search string, mode string, game_id int, trial int, rank int, "
    "reg_param double, alpha double, mse double, accuracy double, precision double, "
    "recall double, fallout double, sensitivity double, specificity double, f double, "
    "error string, logged_at timestamp"
)
NAN = float("nan")


# Trial-log rows below are made up for the tests, including failures.
def _row(run, trial, f, minute, error=None, search="findall", game=None, rank=5,
         reg=0.04, alpha=0.1, recall=0.5):
    metrics = [0.1, 0.5, 0.5, recall, 0.2, recall, 0.8, f]
    return (run, search, "saving", game, trial, rank, reg, alpha, *metrics, error, at(minute))


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG_DDL)


def test_improving_trials_in_logged_order(spark):
    fs = [0.2, None, 0.5, 0.5, 0.4, 0.7]
    log = _log(spark, [_row(1, i + 1, f, i) for i, f in enumerate(fs)])
    kept = [r.trial for r in trials.improving_trials(log, 0.3).orderBy("logged_at").collect()]
    assert kept == [3, 6]
    log_nan = _log(spark, [_row(1, i + 1, NAN if f is None else f, i) for i, f in enumerate(fs)])
    assert [r.trial for r in trials.improving_trials(log_nan, 0.3).orderBy("logged_at").collect()] == [3, 6]
    assert trials.improving_trials(log, 0.7).count() == 0


def test_improving_trials_across_time_buckets_and_runs(spark):
    # Trials hours apart land in different replay buckets.
    rows = [_row(1, 1, 0.3, 0), _row(1, 2, 0.2, 120), _row(1, 3, 0.4, 300), _row(2, 1, 0.1, 0),
            _row(1, 3, 0.4, 300)]
    got = sorted((r.run_id, r.trial) for r in trials.improving_trials(_log(spark, rows)).collect())
    assert got == [(1, 1), (1, 3), (2, 1)]


def test_clean_log_keeps_latest_attempt(spark):
    rows = [_row(1, 1, 0.3, 0), _row(1, 1, NAN, 5, error="failed\nstack"), _row(1, 2, 0.2, 1),
            _row(1, 2, 0.6, 9), _row(1, 2, 0.6, 9)]
    clean = trials.clean_trial_log(_log(spark, rows))
    got = {r.trial: (r.f, r.error) for r in clean.collect()}
    assert got[2] == (0.6, None) and got[1][1] == "failed\nstack"
    failed = trials.failed_trials(_log(spark, rows)).collect()
    assert [(r.trial, r.error_head) for r in failed] == [(1, "failed")]


def test_best_trial_leaderboard_and_summary(spark):
    rows = [_row(1, 1, 0.3, 0), _row(1, 2, 0.5, 1), _row(1, 3, 0.5, 2), _row(1, 4, NAN, 3),
            _row(2, 1, 0.9, 0, search="findgame", game=7), _row(1, 2, 0.1, 10)]
    log = _log(spark, rows)
    best = {r.run_id: r.trial for r in trials.best_trial_per_run(log).collect()}
    assert best == {1: 3, 2: 1}
    board = trials.trial_leaderboard(log).where(F.col("search") == "findall").orderBy("position")
    assert [(r.position, r.trial) for r in board.collect()] == [(1, 3), (2, 1), (3, 2)]
    summary = {r.run_id: r for r in trials.run_summary(log).collect()}
    s = summary[1]
    assert (s.rows, s.trials, s.failed, s.undefined_f, s.relogged) == (5, 4, 0, 1, 1)
    assert summary[2].game_id == 7


def test_grid_sizes_and_numbering(spark):
    for grid, size in (("global", 3_266_340), ("game", 1_755_180)):
        df = trials.grid_candidates(spark, grid, seed=3)
        stats = df.agg(F.count("*").alias("n"), F.countDistinct("trial").alias("d"),
                       F.min("trial").alias("lo"), F.max("trial").alias("hi"),
                       F.countDistinct("rank", "reg_param", "alpha").alias("combos")).first()
        assert (stats.n, stats.d, stats.lo, stats.hi, stats.combos) == (size, size, 1, size, size)
    g = trials.grid_candidates(spark, "global", 3)
    bounds = g.agg(F.min("reg_param"), F.max("reg_param"), F.max("alpha"), F.max("rank")).first()
    assert tuple(bounds) == (0.01, 99.97, 0.28, 99)
    again = trials.grid_candidates(spark, "global", 3).where("trial <= 5").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, g.where("trial <= 5").collect()))


def test_param_candidates_resume_skips_logged_trials(spark):
    log = _log(spark, [_row(9, 1, 0.1, 0), _row(9, 4, None, 1, error="x"), _row(8, 2, 0.1, 0)])
    runs = spark.createDataFrame([(9,)], "run_id bigint")
    cands = trials.param_candidates(spark, "game", 1, log, runs)
    assert cands.count() == 1_755_180 - 2
    assert cands.where("trial in (1, 4)").count() == 0
    assert cands.where("trial = 2").count() == 1


def test_validate_trial_log_rules(spark):
    rows = [
        _row(1, 1, 0.5, 0, reg=0.31000000000000005, alpha=0.28),
        _row(1, 2, 0.5, 1, reg=0.02),
        _row(1, 3, 0.9, 2),
        _row(1, 4, 0.5, 3, search="findgame", game=None, reg=0.5, alpha=0.5),
        _row(1, 5, 0.5, 4, rank=1),
        _row(1, 5, 0.5, 4, rank=1),
    ]
    flagged = trials.validate_trial_log(_log(spark, rows))
    got = sorted((r.trial, r.reason) for r in flagged.collect())
    assert got == [
        (2, "off_grid"), (3, "inconsistent_metrics"), (4, "bad_game"),
        (5, "off_grid"), (5, "off_grid"), (5, "repeated_row"),
    ]
    counts = {r.reason: r.rows for r in trials.reason_counts(flagged).collect()}
    assert counts["off_grid"] == 3
