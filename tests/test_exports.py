from pathlib import Path

from gamereach.plans import audience
from gamereach.sources.factors import FactorModel
from tests.helpers import BOUNDARY_ROWS, activity


def _model(spark):
    users = spark.createDataFrame([(i, [float(i % 3), -1.0]) for i in range(1, 7)], "id bigint, features array<float>")
    games = spark.createDataFrame([(44, [1.0, 1.0])], "id int, features array<float>")
    return FactorModel(users, games)


def test_new_players_replace_the_folder_with_one_file(spark, scratch):
    rows, out = f"{scratch}/activity", f"{scratch}/out"
    # Players 2 and 7 play other games only; 7 has no factors, and 4 plays game 44 outside the segment.
    activity(spark, [*BOUNDARY_ROWS, (7, 10, 2, "港臺", 1, 1, 1)]).write.parquet(rows)
    spark.range(3).write.parquet(out)
    found = audience.export_new_players(f"parquet.`{rows}`", _model(spark), 44, out)
    assert [tuple(r) for r in found.orderBy("player").collect()] == [(2, 44, 1.0), (4, 44, 0.0)]
    assert len(list(Path(out).glob("part-*.parquet"))) == 1


def test_given_candidates_may_repeat_be_null_or_play_the_game(spark, scratch):
    given = spark.createDataFrame([(1,), (5,), (5,), (None,), (3,), (99,)], "user_id bigint")
    found = audience.export_new_players(None, _model(spark), 44, f"{scratch}/out", 2, given)
    assert [tuple(r) for r in found.orderBy("player").collect()] == [(1, 44, 0.0), (5, 44, 1.0)]
