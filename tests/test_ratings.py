import math

import pytest

from gamereach.operators import ratings, scoring
from tests.helpers import BOUNDARY_ROWS, activity


@pytest.fixture()
def rows(spark):
    return activity(spark, BOUNDARY_ROWS)


def _ratings(df):
    return [r["rating"] for r in df.collect()]


def test_segment_filter_keeps_exact_platform_and_market(spark, rows):
    kept = ratings.segment_filter(rows).collect()
    assert [(r.user_id, r.game_id) for r in kept] == [(1, 44), (1, 10), (2, 10), (2, 20), (3, 44), (4, 10)]
    assert len(ratings.segment_filter(rows).columns) == 8


def test_rating_thresholds(rows):
    assert _ratings(ratings.ratings_paid(rows)) == [1, 0, 0, 1, 0, 1]
    assert _ratings(ratings.ratings_spend(rows)) == [100, 0, 0, 1, 0, 50]
    assert _ratings(ratings.ratings_login_days(rows)) == [1, 0, 0, 0, 0, 1]
    assert _ratings(ratings.ratings_login_times(rows)) == [1, 1, 0, 1, 0, 1]


def test_log_spend_including_refund_edges(spark, rows):
    got = _ratings(ratings.ratings_log1p(rows))
    assert got == pytest.approx([4.615121, 0, 0, 0.693147, 0, 3.931826], abs=1e-6)
    refunds = activity(spark, [(1, 1, 2, "港臺", -1, 0, 0), (1, 2, 2, "港臺", -5, 0, 0)])
    minus_one, below = _ratings(ratings.ratings_log1p(refunds))
    assert minus_one == float("-inf") and math.isnan(below)


def test_ratings_by_mode_covers_every_action(rows):
    expected = {
        ("training", "saving"): [1, 0, 0, 1, 0, 1],
        ("findall", "login"): [1, 0, 0, 0, 0, 1],
        ("normal", "login"): [1, 0, 0, 0, 0, 1],
        ("findgame", "saving"): [100, 0, 0, 1, 0, 50],
        ("findgame", "login"): [1, 1, 0, 1, 0, 1],
    }
    for (action, mode), values in expected.items():
        assert _ratings(ratings.ratings_by_mode(rows, action, mode)) == values
    with pytest.raises(ValueError):
        ratings.ratings_by_mode(rows, "predict", "saving")


def test_repeated_rows_stay_repeated(spark):
    df = activity(spark, [(1, 1, 2, "港臺", 5, 0, 0)] * 3)
    assert ratings.ratings_paid(df).count() == 3


def test_game_players_and_candidates(rows):
    assert sorted(r.user_id for r in scoring.game_players(rows, 44).collect()) == [1, 3, 4]
    cands = scoring.candidate_users(rows, 44).collect()
    assert sorted(r.user_id for r in cands) == [2, 4]
    assert {r.game_id for r in cands} == {44}


def test_scaling_of_worksheet_numbers(spark):
    values = [1, 6, 7, 8, 4, 6, 5, 3, 1, 100]
    df = spark.createDataFrame([(i, 1, float(v)) for i, v in enumerate(values)],
                               "user_id bigint, game_id int, rating double")
    mean_range = {r.user_id: r.scaled for r in ratings.scale_mean_range(df).collect()}
    assert mean_range[0] == pytest.approx(-0.132323, abs=1e-6)
    assert mean_range[9] == pytest.approx(0.867677, abs=1e-6)
    min_max = {r.user_id: r.scaled for r in ratings.scale_min_max(df).collect()}
    assert min_max[0] == 0.0 and min_max[9] == 1.0
    const = spark.createDataFrame([(1, 1, 3.0), (2, 1, 3.0)], "user_id bigint, game_id int, rating double")
    assert all(math.isnan(r.scaled) for r in ratings.scale_min_max(const).collect())
