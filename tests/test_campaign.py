"""From activity or a search log to an exported list, against the vectors that were saved on the way."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamereach import queries
from gamereach.plans import audience, campaign, training
from gamereach.session import checkpoint_root
from gamereach.sources.factors import load_model
from tests.helpers import activity
from tests.test_trials import LOG_DDL, _row


def _best(model, game, k):
    users = {r.id: np.array(r.features, np.float64) for r in model.users.collect()}
    vector = np.array(model.games.where(F.col("id") == game).first().features, np.float64)
    return sorted(((-float(sum(v * vector)), u) for u, v in users.items()))[:k]


def _same(rows, game, want):
    assert {r.game for r in rows} == {game}
    assert [r.player for r in sorted(rows, key=lambda r: (-r.pred, r.player))] == [u for _, u in want]
    assert np.allclose(sorted(r.pred for r in rows), sorted(-s for s, _ in want))


def test_campaign_uses_the_best_trial_and_replaces_nothing_on_failure(spark, scratch):
    # Payments made up for the test: they depend on player and game.
    act = activity(spark, [(u, g, 2, "港臺", (u * g) % 3, 7, 7) for u in range(1, 40) for g in range(1, 7)])
    log = spark.createDataFrame([_row(1, 1, 0.5, 0, search="findgame"), _row(1, 2, 0.8, 1, search="findgame"), _row(9, 1, 0.9, 1, search="findall")],
                                LOG_DDL).withColumn("game_id", F.lit(4))
    paths = f"{scratch}/model", f"{scratch}/list"
    made = campaign.campaign_from_search(act, log, *paths, k=10, iterations=3, blocks=2)
    assert (made.trial.run_id, made.trial.trial) == (1, 2)
    _same(made.audience.collect(), 4, _best(load_model(spark, paths[0]), 4, 10))
    before = made.audience.collect(), load_model(spark, paths[0]).sides().collect()
    with pytest.raises(ValueError, match="F1"):
        campaign.campaign_from_search(act, log, *paths, game_id=5, k=10)
    with pytest.raises(Exception, match="user_id"):
        campaign.campaign_from_search(act.withColumn("user_id", F.lit(2**40)), log, *paths, k=10, iterations=1, blocks=2)
    assert (audience.read_audience(spark, paths[1]).collect(), load_model(spark, paths[0]).sides().collect()) == before


def test_a_new_model_takes_the_place_of_the_old_one(spark, scratch):
    act = activity(spark, [(u, g, 2, "港臺", (u + g) % 3, 7, 7) for u in range(1, 25) for g in range(1, 6)])
    for rank in (2, 3):
        training.train_model(act, "saving", rank, 0.1, 1.0, f"{scratch}/model", 2, 1, 2)
        assert load_model(spark, f"{scratch}/model").rank == rank


def test_ready_made_chains_rank_by_their_saved_model(spark, data_root):
    folder = str(data_root / "sf0.001")
    rows = queries.pipeline_audience(spark, folder).collect()
    saved = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/gamereach/trained-model-*")
    fs = saved.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    newest = max(fs.globStatus(saved), key=lambda s: s.getModificationTime()).getPath().toString()
    want = _best(load_model(spark, newest), queries.TARGET_GAME, queries.AUDIENCE_SIZE)
    assert len(rows) == len(want) and rows
    assert np.allclose(sorted(r.pred for r in rows), sorted(-s for s, _ in want))
    fresh = queries.target_players_for_game(spark, folder).collect()
    assert {r.player for r in fresh} == {r.player for r in rows}
