import numpy as np
import pytest
from pyspark import RDD

from gamereach.operators import fitting, nonnegative
from gamereach.plans import training
from gamereach.sources.factors import load_model
from tests.helpers import activity


def _planted(spark):
    # Two planted groups of players, made up for the test: each likes its own games.
    rows = [(u, g, 1.0 if u % 2 == g % 2 else 0.0, u % 5 == g % 5) for u in range(40) for g in range(10)]
    return spark.createDataFrame(rows, "user_id bigint, game_id int, rating double, held_out boolean")


def _factors(model):
    users = {r.id: np.array(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    games = {r.id: np.array(r.features, dtype=np.float64) for r in model.itemFactors.collect()}
    return users, games


def test_implicit_user_vectors_solve_their_normal_equations(spark):
    rng = np.random.default_rng(0)
    rows = [(int(u), int(g), float(rng.choice([0, 0, 1, 2])))
            for u in range(30) for g in range(12) if rng.random() < 0.5]
    rows += rows[:5]  # repeated rows count twice
    ratings = spark.createDataFrame(rows, "user_id bigint, game_id int, rating double")
    rank, reg, alpha = 3, 0.1, 0.5
    model = fitting.fit_implicit(ratings, rank, reg, alpha, iterations=5, seed=1, blocks=2)
    users, games = _factors(model)
    ys = np.array(list(games.values()))
    yty = ys.T @ ys
    for u, x in users.items():
        mine = [(g, r) for uu, g, r in rows if uu == u]
        a = yty.copy()
        b = np.zeros(rank)
        positives = 0
        for g, r in mine:
            y = games[g]
            a += alpha * abs(r) * np.outer(y, y)
            if r > 0:
                b += (1 + alpha * r) * y
                positives += 1
        a += reg * positives * np.eye(rank)
        if positives == 0:
            assert np.allclose(x, 0)
            continue
        expected = np.linalg.solve(a, b)
        assert np.allclose(x, expected, rtol=1e-3, atol=1e-4)


def test_explicit_user_vectors_solve_least_squares(spark):
    rng = np.random.default_rng(1)
    rows = [(int(u), int(g), float(rng.choice([0, 1]))) for u in range(20) for g in range(8)
            if rng.random() < 0.6]
    ratings = spark.createDataFrame(rows, "user_id bigint, game_id int, rating double")
    model = fitting.fit_explicit(ratings, seed=3, blocks=2, rank=4, iterations=5)
    users, games = _factors(model)
    for u, x in users.items():
        mine = [(g, r) for uu, g, r in rows if uu == u]
        a = sum(np.outer(games[g], games[g]) for g, _ in mine) + 0.01 * len(mine) * np.eye(4)
        b = sum(r * games[g] for g, r in mine)
        assert np.allclose(x, np.linalg.solve(a, b), rtol=1e-3, atol=1e-4)


def test_nonnegative_fit_leaves_out_non_finite_ratings(spark, scratch):
    rows = [(u, g, 2, "港臺", (u * g) % 7 - 1, 7, 7) for u in range(1, 30) for g in range(1, 6)]
    act = activity(spark, rows)
    result = training.train_normalized_model(act, "saving", f"{scratch}/model", seed=1, blocks=2,
                                             rank=4, iterations=5)
    assert result.left_out == sum(1 for r in rows if r[4] <= -1)
    values = [v for r in result.factors.collect() for v in r.features]
    assert min(values) >= 0 and all(np.isfinite(values))


def test_trained_model_round_trips(spark, scratch):
    rows = [(u, g, 2, "港臺", (u + g) % 3, 7, 7) for u in range(1, 25) for g in range(1, 6)]
    path = f"{scratch}/model"
    sides = training.train_model(activity(spark, rows), "saving", rank=3, reg_param=0.1,
                                 alpha=1.0, output_path=path, iterations=3, seed=2, blocks=2)
    first = sorted((r.side, r.id, tuple(r.features)) for r in sides.collect())
    again = training.train_model(activity(spark, rows), "saving", rank=3, reg_param=0.1,
                                 alpha=1.0, output_path=path, iterations=3, seed=2, blocks=2)
    assert sorted((r.side, r.id, tuple(r.features)) for r in again.collect()) == first
    assert {s for s, _, _ in first} == {"user", "game"}
    assert all(len(f) == 3 for _, _, f in first)
    reloaded = load_model(spark, path).sides()
    assert sorted((r.side, r.id, tuple(r.features)) for r in reloaded.collect()) == first


def test_fit_rejects_ids_beyond_32_bits(spark):
    bad = spark.createDataFrame([(2**40, 1, 1.0)], "user_id bigint, game_id int, rating double")
    with pytest.raises(Exception, match="user_id"):
        fitting.fit_implicit(bad, 2, 0.1, 1.0, iterations=1).userFactors.count()


def _law_check(spark, folder, job, implicit: bool, rank: int, reg: float, alpha: float):
    from gamereach import queries as q

    sides = job(spark, folder).collect()
    users = {r.id: np.array(r.features, dtype=np.float64) for r in sides if r.side == "user"}
    games = {r.id: np.array(r.features, dtype=np.float64) for r in sides if r.side == "game"}
    ratings = q._labels(spark, folder, "training").collect()
    assert set(users) == {r.user_id for r in ratings} and set(games) == {r.game_id for r in ratings}
    by_user = {}
    for r in ratings:
        by_user.setdefault(r.user_id, []).append((r.game_id, r.rating))
    ys = np.array(list(games.values()))
    checked = 0
    for u, mine in by_user.items():
        a = ys.T @ ys if implicit else np.zeros((rank, rank))
        b = np.zeros(rank)
        count = 0
        for g, r in mine:
            y = games[g]
            if implicit:
                a += alpha * abs(r) * np.outer(y, y)
                if r > 0:
                    b += (1 + alpha * r) * y
                    count += 1
            else:
                a += np.outer(y, y)
                b += r * y
                count += 1
        if count == 0:
            assert np.allclose(users[u], 0)
            continue
        a += reg * count * np.eye(rank)
        expected = np.linalg.solve(a, b)
        scale = max(np.abs(expected).max(), 1e-6)
        assert np.abs(users[u] - expected).max() <= 1e-3 * scale + 1e-5
        checked += 1
    assert checked > 0


def test_registered_implicit_fit_obeys_its_law(spark, data_root):
    from gamereach import queries as q

    _law_check(spark, str(data_root / "sf0.001"), q.fit_implicit, True,
               q.QUICK_RANK, q.QUICK_REG_PARAM, q.QUICK_ALPHA)


def test_registered_explicit_fit_obeys_its_law(spark, data_root):
    from gamereach import queries as q

    _law_check(spark, str(data_root / "sf0.001"), q.fit_explicit, False,
               fitting.EXPLICIT_RANK, fitting.EXPLICIT_REG_PARAM, 0.0)


def test_registered_nonnegative_fit_solves_its_constrained_problem(spark, data_root):
    from gamereach import queries as q

    folder = str(data_root / "sf0.001")
    sides = q.fit_nonnegative(spark, folder).collect()
    users = {r.id: np.array(r.features, dtype=np.float64) for r in sides if r.side == "user"}
    games = {r.id: np.array(r.features, dtype=np.float64) for r in sides if r.side == "game"}
    assert all(len(v) == fitting.NONNEGATIVE_RANK for v in users.values())
    assert min(v.min() for v in list(users.values()) + list(games.values())) >= 0
    by_user = {}
    for r in q._labels(spark, folder, "normal").collect():
        if np.isfinite(r.rating):
            by_user.setdefault(r.user_id, []).append((r.game_id, r.rating))
    ys = np.array(list(games.values()))
    alpha, reg, rank = fitting.NONNEGATIVE_ALPHA, fitting.NONNEGATIVE_REG_PARAM, fitting.NONNEGATIVE_RANK
    for u, mine in by_user.items():
        h = ys.T @ ys
        c = np.zeros(rank)
        positives = 0
        for g, r in mine:
            y = games[g]
            h += alpha * abs(r) * np.outer(y, y)
            if r > 0:
                c += (1 + alpha * r) * y
                positives += 1
        h += reg * positives * np.eye(rank)
        x = users[u]
        grad = h @ x - c
        scale = max(np.abs(c).max(), 1e-6)
        # Optimality of min 1/2 x'Hx - c'x over x >= 0: zero gradient where x > 0,
        # non-negative gradient where x = 0.
        assert np.all(np.abs(grad[x > 1e-6]) <= 1e-3 * scale + 1e-4)
        assert np.all(grad[x <= 1e-6] >= -1e-3 * scale - 1e-4)


@pytest.mark.parametrize("implicit", [True, False])
def test_fits_match_sparks_solver_and_move_only_sums(spark, implicit, monkeypatch):
    # Made up for the test: one game that everybody rates, a player with more ratings than the rank, repeats and refunds.
    rng = np.random.default_rng(5)
    rows = [(u, g, float(rng.choice([-1, 0, 1, 3]))) for u in range(60) for g in range(12) if g == 3 or u == 7 or rng.random() < 0.2]
    ratings = spark.createDataFrame(rows + rows[:9], "user_id bigint, game_id int, rating double")
    settings = fitting.FitSettings(4, 0.1, 0.5, iterations=4, seed=1, implicit=implicit, blocks=2)
    fit_by_spark = fitting.ALS.fit
    fits = []
    monkeypatch.setattr(fitting.ALS, "fit", lambda self, data: fits.append(self.getMaxIter()) or fit_by_spark(self, data))
    found = _factors(fitting.fit(ratings, settings))
    assert fits == [0]
    monkeypatch.setattr(fitting.alternating, "EQUATION_NUMBERS", 0)
    expected = _factors(fitting.fit(ratings, settings))
    assert fits == [0, 4]
    for own, other in zip(found, expected, strict=True):
        assert own.keys() == other.keys()
        assert all(np.allclose(own[i], other[i], rtol=1e-4, atol=1e-5) for i in own)


def test_small_nonnegative_fits_use_few_blocks(spark, monkeypatch):
    ratings = spark.createDataFrame([(u, g, 1.0) for u in range(3) for g in range(40)], "user_id bigint, game_id int, rating double")
    fit_by_spark, blocks = fitting.ALS.fit, []
    monkeypatch.setattr(fitting.ALS, "fit", lambda self, data: blocks.append((self.getNumUserBlocks(), self.getNumItemBlocks())) or fit_by_spark(self, data))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    try:
        fitting.fit_nonnegative(ratings, rank=2, iterations=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert blocks == [(fitting.LEAST_BLOCKS, fitting.LEAST_BLOCKS)]


def test_players_are_packed_whole_and_dealt_once(spark, monkeypatch):
    # Made up for the test: packs end within players, and one player has more ratings than a pack.
    monkeypatch.setattr(fitting.alternating, "PACKED_ROWS", 7)
    rows = [(u, 3 * g, float(g)) for u in range(9) for g in range(20 if u == 4 else 1 + u % 3)]
    ratings = spark.createDataFrame(rows, "user_id int, game_id int, rating float")
    start = spark.createDataFrame([(u, [float(u), 0.5]) for u in range(9)], "id int, features array<float>")
    dealt = fitting.alternating.deal_players(ratings, start, np.arange(0, 60, 3), 2)
    assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    found, firsts = [], {}
    for row in dealt.collect():
        ids, counts, places = (np.frombuffer(row[c], np.int32) for c in ("ids", "counts", "places"))
        found += zip(np.repeat(ids, counts).tolist(), (3 * places).tolist(), np.frombuffer(row["ratings"], np.float32).tolist(), strict=True)
        firsts |= dict(zip(ids.tolist(), np.frombuffer(row["start"], np.float32).reshape(-1, 2).tolist(), strict=True))
    assert sorted(found) == sorted(rows)
    assert firsts == {u: [float(u), 0.5] for u in range(9)}


def test_small_sums_are_added_up_in_one_stage(spark, monkeypatch):
    # Made up for the test: both ways to add up the games' sums give the same vectors, the short one without a shuffle in each round.
    ratings = spark.createDataFrame([(u, g, 1.0) for u in range(30) for g in range(8) if (u + g) % 3], "user_id bigint, game_id int, rating double")
    grouped, group = [], RDD.groupByKey
    monkeypatch.setattr(RDD, "groupByKey", lambda self, *a: grouped.append(1) or group(self, *a))
    settings = fitting.FitSettings(3, 0.1, iterations=3, seed=1, blocks=2)
    short = _factors(fitting.fit(ratings, settings))
    assert not grouped
    monkeypatch.setattr(fitting.alternating, "GATHERED_NUMBERS", 0)
    long = _factors(fitting.fit(ratings, settings))
    assert len(grouped) == 3
    for own, other in zip(short, long, strict=True):
        assert all(np.allclose(own[i], other[i], rtol=1e-4, atol=1e-6) for i in own)


@pytest.mark.parametrize("implicit", [True, False])
def test_nonnegative_fits_match_sparks_solver_in_small_steps(spark, implicit, monkeypatch):
    # Made up for the test: one game that everybody rates, a player with more ratings than the rank, repeats and refunds.
    rng = np.random.default_rng(6)
    rows = [(u, g, float(rng.choice([-1, 0, 1, 3]))) for u in range(60) for g in range(14) if g == 3 or u == 7 or rng.random() < 0.2]
    ratings = spark.createDataFrame(rows + rows[:9], "user_id bigint, game_id int, rating double")
    settings = fitting.FitSettings(5, 0.1, 0.5, iterations=5, seed=1, implicit=implicit, nonnegative=True, blocks=2, checkpoint_interval=2)
    fit_by_spark, fits = fitting.ALS.fit, []
    monkeypatch.setattr(fitting.ALS, "fit", lambda self, data: fits.append(self.getMaxIter()) or fit_by_spark(self, data))
    found = _factors(fitting.fit(ratings, settings))
    assert fits == [0]
    monkeypatch.setattr(fitting.alternating, "EQUATION_NUMBERS", 0)
    expected = _factors(fitting.fit(ratings, settings))
    assert fits == [0, 5]
    for own, other in zip(found, expected, strict=True):
        assert own.keys() == other.keys()
        assert all(min(own[i]) >= 0 and np.allclose(own[i], other[i], rtol=1e-3, atol=1e-4) for i in own)


def test_constrained_systems_are_solved_from_any_guess():
    rng = np.random.default_rng(7)
    spread = rng.normal(size=(50, 9, 6))
    full, side = np.matmul(spread.transpose(0, 2, 1), spread) + 0.01 * np.eye(6), rng.normal(size=(50, 6))
    side[0] = -1  # nothing above zero
    block = lambda rows, at: full[rows[:, None, None], at[:, :, None], at[:, None, :]]
    product = lambda rows, x: np.matmul(full[rows], x[:, :, None])[:, :, 0]
    for guess in (np.zeros, np.ones):
        above = guess((50, 6), bool)
        x = nonnegative.solve(side, above, block, product)
        slope = product(np.arange(50), x) - side
        assert np.array_equal(above, x > 0) and not x[0].any()
        assert np.abs(slope[above]).max() < 1e-8 and slope[~above].min() > -1e-8


def test_sums_of_earlier_rounds_leave_the_disk(spark, monkeypatch):
    ratings = spark.createDataFrame([(u, g, 1.0) for u in range(30) for g in range(8) if (u + g) % 3], "user_id bigint, game_id int, rating double")
    monkeypatch.setattr(fitting.alternating, "GATHERED_NUMBERS", 0)
    held, group = [], RDD.groupByKey  # held, so that Spark's own cleaning cannot free them
    monkeypatch.setattr(RDD, "groupByKey", lambda self, *a: held.append(group(self, *a)) or held[-1])

    def shuffles() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f.rsplit("/", 1)[-1].split("_")[1] for f in files.splitlines() if "/shuffle_" in f}

    before = shuffles()
    fitting.fit(ratings, fitting.FitSettings(3, 0.1, iterations=25, seed=1, blocks=2))
    assert len(held) == 25
    assert len(shuffles() - before) < 25
