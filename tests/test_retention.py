from pyspark.sql import functions as F

from gamereach.plans.retention import purge_inactive_players
from tests.helpers import activity, at, sorted_rows


def test_inactive_players_leave_every_table(spark, scratch):
    """Player 1 has an old and a recent row, 2 only an old one, 3 none; the dump lines are made up, some cut off."""
    act = activity(spark, [(1, 1, 1, "x", 1, 1, 1, at(0)), (1, 2, 2, None, 1, 1, 1, at(90)), (2, 1, 2, "x", 1, 1, 1, at(59)), (2, 1, 2, "x", 1, 1, 1, at(59))])
    factors = spark.createDataFrame([(i, [0.5]) for i in (1, 2, 3)], "id long, features array<float>")
    lines = ["PredictResult(1,4,0.5,1.0)", "PredictResult(2,", "PredictResult(2", "PredictResult(3,1,NaN,0.0)\r", "", "PredictResult(99999999999999999999,1"]
    dumps = spark.createDataFrame([("d", "f", x) for x in lines], "dump_dir string, file string, line string")
    cutoff = at(60).strftime("%Y-%m-%d %H:%M:%S")
    counts = purge_inactive_players(act, factors, dumps, cutoff, f"{scratch}/a").collect()
    assert {tuple(r) for r in counts} == {("activity", 4, 2, 1), ("user_factors", 3, 2, 2), ("prediction_dumps", 6, 3, 3)}
    kept = [spark.read.parquet(f"{scratch}/a/{name}") for name in ("activity", "user_factors", "prediction_dumps")]
    assert sorted_rows(kept[0]) == sorted_rows(act.where("user_id = 1")) and kept[0].schema == act.schema
    assert [r.id for r in kept[1].collect()] == [1]
    assert sorted(r.line for r in kept[2].collect()) == sorted([lines[0], lines[2], lines[4]])
    again = purge_inactive_players(*kept, cutoff, f"{scratch}/b")
    assert again.agg(F.sum("rows_removed")).first()[0] == 0
