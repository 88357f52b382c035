"""Offers, reasons and promotions against plain versions; players, games and vectors are made up."""

import math

import numpy as np
import pandas as pd
import pytest

from gamereach.operators import campaigns
from gamereach.plans import training
from gamereach.sources.factors import from_tables, load_model
from tests.helpers import activity


def _model(spark, users, games, seed=0, steps=None):
    rng = np.random.default_rng(seed)
    draw = lambda: (rng.integers(-2, 3, size=3) if steps else rng.normal(size=3)).astype(float).tolist()
    return from_tables(spark.createDataFrame([(i, draw()) for i in users], "id long, features array<float>"),
                       spark.createDataFrame([(i, draw()) for i in games], "id int, features array<float>"))


def _vectors(model):
    return [{r.id: np.array(r.features, np.float64) for r in side.collect()} for side in (model.users, model.games)]


@pytest.mark.parametrize("k", [1, 7, 100])
def test_offers_are_those_of_the_best_pairs_first(spark, k):
    """Whole numbers as vectors, so that many pairs tie."""
    rng = np.random.default_rng(k)
    rows = [(int(u), int(g), 2, "港臺", 1, 1, 1) for u in range(120) for g in range(9) if rng.random() < 0.2]
    model = _model(spark, range(100), range(1, 12), steps=True)
    users, games = _vectors(model)
    played = {(r[0], r[1]) for r in rows}
    pairs = sorted((-float(users[u] @ games[g]), u, g) for u in {p[0] for p in played} & set(users) for g in {p[1] for p in played} & set(games)
                   if (u, g) not in played and users[u] @ games[g] > 0)
    plan, taken = {}, {}
    for score, u, g in pairs:
        if u not in plan and taken.get(g, 0) < k:
            plan[u], taken[g] = (g, -score), taken.get(g, 0) + 1
    got = campaigns.assign_campaigns(activity(spark, rows), model, k).collect()
    assert {r.player: (r.game, r.pred) for r in got} == plan and len(got) == len(plan)


def test_reasons_add_up_to_the_score_of_a_refitted_player(spark):
    rng = np.random.default_rng(5)
    ratings = [(int(u), int(g), float(rng.integers(0, 2))) for u in range(30) for g in range(8) if rng.random() < 0.6]
    ratings += ratings[:30]
    model = _model(spark, range(25), range(7), 2)
    users, games = _vectors(model)
    got = campaigns.explain_audience(spark.createDataFrame(ratings, "user_id long, game_id int, rating double"), model, 3, k=10, n=2,
                                     reg_param=0.1, alpha=2.0).collect()
    listed = sorted((-float(users[u] @ games[3]), u) for u in users)[:10]
    want = {}
    for _, u in listed:
        liked = [g for p, g, r in ratings if p == u and r > 0 and g in games]
        system = sum(np.outer(y, y) for y in games.values()) + sum(2.0 * np.outer(games[g], games[g]) + 0.1 * np.eye(3) for g in liked)
        parts = {g: sum(3.0 * games[3] @ np.linalg.inv(system) @ games[g] for other in liked if other == g) for g in set(liked) - {3}}
        for i, g in enumerate(sorted(parts, key=lambda g: (-parts[g], g))[:2]):
            want[u, g] = (i + 1, parts[g])
    assert {(r.player, r.reason) for r in got} == set(want)
    assert all(r.position == want[r.player, r.reason][0] and abs(r.contribution - want[r.player, r.reason][1]) < 1e-9 for r in got)


def test_only_a_better_model_is_promoted(spark, scratch):
    """Payments follow two groups of players, which random vectors don't know."""
    act = activity(spark, [(u, g, 2, "港臺", int(u % 2 == g % 2), 7, 7) for u in range(60) for g in range(12)])
    path = f"{scratch}/model"
    _model(spark, range(50), range(12), 1).save(path)
    first = {r.model: r for r in training.promote_model(act, "saving", 2, 0.01, 1.0, path, 10, 1, 2).collect()}
    assert first["new"].kept and not first["saved"].kept and first["new"].f > 0.9
    assert first["new"].n == first["saved"].n == sum(first["saved"][c] for c in ("tp", "fp", "fn", "tn")) > 0
    promoted = sorted(load_model(spark, path).sides().collect())
    assert len(promoted) == 72
    second = {r.model: r for r in training.promote_model(act, "saving", 2, 500.0, 1.0, path, 10, 1, 2).collect()}
    assert second["saved"].kept and not second["new"].kept and math.isnan(second["new"].f)
    assert sorted(load_model(spark, path).sides().collect()) == promoted


def test_played_games_are_looked_up_for_all_players_at_once():
    ids = np.array([3, 5, 8])
    games = pd.Series([np.array([8, 3, 9]), np.array([], np.int32), np.array([1, 5])])
    rows, places = campaigns.played_places(ids, games)
    assert sorted(zip(rows.tolist(), places.tolist(), strict=True)) == [(0, 0), (0, 2), (2, 1)]
