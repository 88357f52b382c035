"""New vectors against the linear system that defines each of them."""

import numpy as np
import pytest

from gamereach.operators import extending
from gamereach.sources.factors import from_tables, load_model


@pytest.mark.parametrize("cells", [4_000_000, 30])
def test_new_vectors_solve_their_systems(spark, scratch, monkeypatch, cells):
    """Small batches cut the sums of an id in two; most players like game 100, which is new."""
    monkeypatch.setattr(extending, "BATCH_CELLS", cells)
    rng = np.random.default_rng(3)
    users = {i: rng.normal(size=3).astype(np.float32) for i in range(200)}
    games = {i: rng.normal(size=3).astype(np.float32) for i in range(12)}
    ratings = [(int(u), int(g), float(rng.integers(0, 2))) for u in range(150, 300) for g in range(8, 16) if rng.random() < 0.6]
    ratings += [(u, 100, 1.0) for u in range(180)] + ratings[:40] + [(500, 100, 1.0), (501, 3, 0.0)]
    sides = [spark.createDataFrame([(i, v.tolist()) for i, v in side.items()], f"id {kind}, features array<float>")
             for side, kind in ((users, "long"), (games, "int"))]
    model = from_tables(*sides)
    extending.extend_model(spark.createDataFrame(ratings, "user_id long, game_id int, rating double"), model, 0.1, 2.0).save(f"{scratch}/model")
    got = load_model(spark, f"{scratch}/model")
    for place, side, known, others in ((0, got.users, users, games), (1, got.games, games, users)):
        vectors = {r.id: np.array(r.features) for r in side.collect()}
        assert set(vectors) == set(known) | {r[place] for r in ratings}
        base = sum(np.outer(v, v) for v in np.array(list(others.values()), np.float64))
        for i, x in vectors.items():
            liked = [others[r[1 - place]].astype(np.float64) for r in ratings if r[place] == i and r[2] > 0 and r[1 - place] in others]
            if i in known:
                assert np.array_equal(x.astype(np.float32), known[i])
            elif not liked:
                assert not x.any()
            else:
                left = base + 2.0 * sum(np.outer(y, y) for y in liked) + 0.1 * len(liked) * np.eye(3)
                assert np.allclose(x, np.linalg.solve(left, 3.0 * sum(liked)), rtol=1e-4, atol=1e-5)
