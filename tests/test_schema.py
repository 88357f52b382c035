import pytest

from gamereach.sources.activity import SchemaError, scan_activity


def test_scan_keeps_job_columns_unchanged(spark, data_root):
    df = scan_activity(spark, str(data_root / "sf0.001" / "activity.parquet"))
    assert df.columns == ["user_id", "game_id", "web_mobile", "area", "save_sum_game",
                          "login_days_game", "login_times_game"]
    plan = df.where("web_mobile = 2")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "updated_at" not in plan.split("ReadSchema")[1]


def test_scan_reads_named_tables(spark, data_root):
    spark.read.parquet(str(data_root / "sf0.001" / "activity.parquet")).createOrReplaceTempView("activity_view")
    assert scan_activity(spark, "activity_view").count() > 0


def test_missing_or_mistyped_columns_fail_clearly(spark):
    df = spark.createDataFrame([(1, "x")], "user_id string, game_id string")
    with pytest.raises(SchemaError, match="user_id.*string.*bigint"):
        scan_activity(spark, df)
    with pytest.raises(SchemaError, match="missing column 'area'"):
        scan_activity(spark, spark.createDataFrame([(1, 2)], "user_id bigint, game_id int"))
