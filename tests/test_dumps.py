import math

from gamereach.operators import dumps

# Dump lines below are made up for the test, including damaged ones.
LINES = [
    "PredictResult(1,10,0.75,1.0)",
    "PredictResult(2,10,1.2E-5,0.0)\r",
    "PredictResult(3,10,NaN,1.0)",
    "PredictResult(4,10,-0.5,350.0)  ",
    "",
    "  ",
    "PredictResult(5,10,0.5",
    "Pred",
    "PredictResult(99999999999999999999,1,0.5,1.0)",
    "PredictResult(1,10,0.75,1.0)",
]


def _dumps(spark):
    return spark.createDataFrame([("d1", "part-0", line) for line in LINES],
                                 "dump_dir string, file string, line string")


def test_parse_quarantines_malformed_lines(spark, scratch):
    parsed = dumps.parse_prediction_dumps(_dumps(spark), f"{scratch}/bad")
    rows = sorted((r.user_id, r.prediction, r.actual) for r in parsed.parsed.collect())
    assert len(rows) == 5
    assert rows[1] == (1, 0.75, 1.0) and rows[2][1] == 1.2e-05 and math.isnan(rows[3][1])
    counts = {r.status: r.lines for r in parsed.counts.collect()}
    assert counts == {"parsed": 5, "empty": 2, "malformed": 3}
    assert spark.read.parquet(f"{scratch}/bad").count() == 3


def test_dump_metrics(spark):
    m = dumps.dump_metrics(_dumps(spark)).first()
    assert (m.n, m.tp, m.fp, m.fn, m.tn) == (5, 2, 0, 1, 2)
    assert math.isnan(m.mse)
    assert m.precision == 1.0 and m.recall == 2 / 3 and m.fallout == 0.0
