import random

import pytest

from gamereach.operators import scoring
from gamereach.sources.factors import from_tables
from tests.helpers import BOUNDARY_ROWS, activity


def _model(spark, users, games):
    u = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in users.items()],
                              "id bigint, features array<float>")
    g = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in games.items()],
                              "id int, features array<float>")
    return from_tables(u, g)


USERS = {1: [1, 0], 2: [0.5, 0.5], 3: [0, 1], 4: [-1, 0.5], 7: [0.25, 1]}
GAMES = {44: [1, 0.5]}


def test_top_users_break_ties_by_smaller_id(spark):
    model = _model(spark, USERS, GAMES)
    top = scoring.top_users_for_game(model, 44, 2).collect()
    assert [(r.user_id, r.prediction) for r in top] == [(1, 1.0), (2, 0.75)]
    everyone = scoring.top_users_for_game(model, 44, 10).collect()
    assert [r.user_id for r in everyone] == [1, 2, 7, 3, 4]
    assert scoring.top_users_for_game(model, 99, 5).count() == 0


def test_positive_candidates_of_boundary_rows(spark):
    model = _model(spark, USERS, GAMES)
    got = scoring.positive_candidates(activity(spark, BOUNDARY_ROWS), model, 44).collect()
    assert [(r.user_id, r.prediction) for r in got] == [(2, 0.75)]


def test_scores_drop_pairs_without_factors(spark):
    model = _model(spark, USERS, GAMES)
    labels = spark.createDataFrame([(1, 44, 1.0), (9, 44, 1.0), (1, 50, 0.0), (1, 44, 1.0)],
                                   "user_id bigint, game_id int, rating double")
    scored = scoring.predictions_vs_actuals(labels, model).collect()
    assert sorted((r.user_id, r.game_id, r.prediction) for r in scored) == [(1, 44, 1.0)] * 2


def _random_model(spark, n_users=300, n_games=7, rank=3, seed=5):
    rnd = random.Random(seed)
    # Scores on a coarse grid, so many players tie.
    users = {i: [rnd.choice([-1, 0, 0.5, 1]) for _ in range(rank)] for i in range(1, n_users + 1)}
    games = {g: [rnd.choice([0, 0.25, 1]) for _ in range(rank)] for g in range(100, 100 + n_games)}
    return _model(spark, users, games), users, games


def test_audience_all_games_matches_brute_force(spark):
    model, users, games = _random_model(spark)
    k = 25
    got = sorted((r.game, r.position, r.player, r.pred)
                 for r in scoring.audience_all_games(model.__class__(
                     model.users.repartition(4), model.games), k).collect())
    expected = []
    for g, gv in games.items():
        scored = sorted(((-sum(a * b for a, b in zip(uv, gv)), u) for u, uv in users.items()))
        expected += [(g, pos + 1, u, -s) for pos, (s, u) in enumerate(scored[:k])]
    assert got == sorted(expected)


def test_large_catalogues_are_scored_in_blocks(spark):
    """Blocks of two games give what all games at once give, with many ties."""
    model, users, games = _random_model(spark, n_users=80)
    model = model.__class__(model.users.repartition(40), model.games)
    act = activity(spark, [(u, g, 2, "港臺", 1, 1, 1) for u in users for g in games if (u + g) % 3 == 0])
    for job in (lambda size: scoring.audience_all_games(model, 25, games_at_once=size),
                lambda size: scoring.positive_candidates_all_games(act, model, games_at_once=size),
                lambda size: scoring.next_games_for_players(act, model, 3, games_at_once=size)):
        whole = sorted(map(tuple, job(1000).collect()))
        assert whole and sorted(map(tuple, job(2).collect())) == whole


def test_approx_top_users_is_nearly_exact(spark):
    model, users, games = _random_model(spark, n_users=500)
    k = 40
    got = scoring.approx_top_users_for_game(model, 100, k).collect()
    exact = sorted(sum(a * b for a, b in zip(uv, games[100])) for uv in users.values())
    kth = exact[-k]
    assert len(got) == k and len({r.user_id for r in got}) == k
    assert sum(r.prediction >= kth for r in got) >= 0.95 * k
    assert scoring.approx_top_users_for_game(model, 999, k).count() == 0


def test_positive_candidates_all_games_restricts_to_single_game(spark):
    model, users, games = _random_model(spark, n_users=60)
    rows = [(u, g, 2, "港臺", 1, 1, 1) for u in range(1, 61) for g in games if (u + g) % 3 == 0]
    act = activity(spark, rows)
    every = scoring.positive_candidates_all_games(act, model)
    for g in list(games)[:3]:
        one = sorted(tuple(r) for r in scoring.positive_candidates(act, model, g).collect())
        restricted = sorted(tuple(r) for r in every.where(f"game_id = {g}").collect())
        assert one == restricted


@pytest.mark.parametrize("rank", [None, 2])
def test_unrolled_and_generic_dot_agree(spark, rank):
    model = _model(spark, USERS, GAMES)
    got = scoring.top_users_for_game(model, 44, 10, rank).collect()
    assert [r.prediction for r in got] == [1.0, 0.75, 0.75, 0.5, -0.75]


def test_nan_scores_are_not_positive(spark):
    # A damaged player vector, made up for the test.
    model = _model(spark, {1: [float("nan"), 0.0], 2: [1.0, 1.0]}, {44: [1.0, 0.5], 45: [1.0, 1.0]})
    act = activity(spark, [(1, 10, 2, "港臺", 1, 1, 1), (2, 10, 2, "港臺", 1, 1, 1)])
    one = sorted(r.user_id for r in scoring.positive_candidates(act, model, 44).collect())
    every = sorted(r.user_id for r in scoring.positive_candidates_all_games(act, model)
                   .where("game_id = 44").collect())
    assert one == every == [2]
