"""Summary tables that jobs write beside their output, and settings that follow the configuration."""

import pytest

from gamereach import queries
from gamereach.operators import fitting, scoring
from gamereach.session import checkpoint_root
from gamereach.sources.factors import from_tables


@pytest.mark.parametrize("job,name,column", [
    ("validate_activity", "activity-validation-counts", "rows"),
    ("validate_trial_log", "trial-log-counts", None),
    ("parse_prediction_dumps", "dump-line-counts", "lines"),
])
def test_counts_add_up(spark, data_root, job, name, column):
    flagged = getattr(queries, job)(spark, str(data_root / "sf0.001"))
    counts = spark.read.parquet(f"{checkpoint_root(spark)}/gamereach/{name}-*")
    total = counts.groupBy().sum(column or counts.columns[-1]).first()[0]
    assert total >= flagged.count() > 0


@pytest.mark.parametrize("partitions, games, blocks", [
    (64, 500, (64, 64)), (64, 3, (64, 3)), (4000, 465, (4000, 65)), (50_000, 465, (4096, 64)), (1, 0, (1, 1)),
])
def test_blocks_follow_partitions_and_games(spark, partitions, games, blocks):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        assert fitting.default_blocks(spark, games) == blocks
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_no_games_give_no_audience(spark):
    users = spark.createDataFrame([(1, [1.0, 2.0])], "id long, features array<float>")
    games = spark.createDataFrame([], "id int, features array<float>")
    assert scoring.audience_all_games(from_tables(users, games), 5).count() == 0
