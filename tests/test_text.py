import pytest
from gamereach.operators import trials


def test_report_text_columns(spark):
    cols = ", ".join(f"{k} double" for k in trials.METRICS)
    log = spark.createDataFrame(
        [(1, 1, 7, 1.3800000000000001, 0.12000000000000001, 0.5, 12.0, 1.5e-4, 2.0e7,
          float("nan"), 0.25, 0.75, 0.125, None),
         (1, 2, 7, 0.5, 0.5, *[None] * 8, "boom")],
        f"run_id bigint, trial int, rank int, reg_param double, alpha double, {cols}, error string",
    )
    line = trials.trial_report_line(log).collect()
    assert len(line) == 1
    assert line[0].line.startswith("  7, 1.38,0.12  0.5000,12.0000,0.0002,20000000.0000,NaN,")
    block = trials.metrics_report_block(log).first().block
    assert block == ("\nMSE = 0.5\nAccuracy = 12.0\nPrecision = 1.5E-4\nRecall = 2.0E7\n"
                     "Fallout = NaN\nSensitivity = 0.25\nSpecificity = 0.75\nF = 0.125")
