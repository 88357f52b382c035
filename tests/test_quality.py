import os

from pyspark.sql import functions as F

from gamereach.operators import quality
from gamereach.session import repeat_rows
from gamereach.sources import batches
from tests.helpers import activity, at, sorted_rows


def test_validation_rules_and_clean_set(spark, scratch):
    rows = [
        (1, 1, 2, "港臺", 5, 1, 1, at(0)),
        (1, 1, 2, "港臺", 5, 1, 1, at(0)),      # exact repeat
        (1, 1, 2, "港臺", 9, 1, 1, at(5)),      # same key, newer totals
        (None, 2, None, None, 1, 1, 1, at(0)),  # NULL id
        (2, 3, 2, "港台", -4, 0, 0, at(0)),     # refund
        (3, 3, None, None, 1, 1, 1, at(1)),
        (3, 3, None, None, 2, 1, 1, at(2)),     # NULL keys compare equal
        (4, 4, 2, "港臺", 1, 1, 1, at(0)),
    ]
    result = quality.validate_activity(activity(spark, rows))
    got = sorted((r.user_id or -1, r.save_sum_game, r.reason) for r in result.flagged.collect())
    assert got == sorted([
        (1, 5, "repeated_row"), (1, 5, "conflicting_key"), (1, 9, "conflicting_key"),
        (-1, 1, "bad_id"), (2, -4, "negative_spend"),
        (3, 1, "conflicting_key"), (3, 2, "conflicting_key"),
    ])
    assert sorted_rows(result.clean, "user_id") == [(4,)]
    counts = {r.reason: r.rows for r in result.counts.collect()}
    assert counts == {"repeated_row": 1, "conflicting_key": 4, "bad_id": 1, "negative_spend": 1}
    quality.write_validation(result, f"{scratch}/v")
    assert quality.read_validation(spark, f"{scratch}/v", "quarantine").count() == 7
    assert quality.read_validation(spark, f"{scratch}/v", "clean").count() == 1


def test_upsert_is_order_free_and_idempotent(spark, scratch):
    rows = [
        (1, 1, 2, "港臺", 5, 1, 1, at(10)),
        (1, 1, 2, "港臺", 7, 1, 1, at(3)),      # late, older
        (1, 1, 2, "港臺", 6, 2, 2, at(10)),     # tie on time: larger spend wins
        (2, 1, None, None, 1, 1, 1, at(1)),
        (2, 1, None, None, None, 9, 9, at(2)),
        (3, 1, 2, "港臺", 1, 1, 1, at(0)),
    ]
    df = activity(spark, rows)
    batches = [activity(spark, rows[:2]), activity(spark, rows[2:4]), activity(spark, rows[4:])]
    a, b = f"{scratch}/a", f"{scratch}/b"
    for batch in batches:
        quality.upsert_activity(batch, a)
    for batch in reversed(batches + [batches[0]]):
        quality.upsert_activity(batch, b)
    expected = sorted_rows(quality.latest_per_key(df))
    assert sorted_rows(quality.read_state(spark, a)) == expected
    assert sorted_rows(quality.read_state(spark, b)) == expected
    state = {(r.user_id, r.web_mobile): (r.save_sum_game, r.login_days_game)
             for r in quality.read_state(spark, a).collect()}
    assert state[(1, 2)] == (6, 2) and state[(2, None)] == (None, 9)


def test_duplicate_pairs_and_summary(spark):
    rows = [(1, 1, 2, "港臺", 5, 8, 1, at(0)), (1, 1, 2, "港臺", 5, 8, 1, at(0)),
            (1, 1, 2, "港臺", None, 1, 1, at(1)), (2, 1, 2, "港臺", None, None, 1, at(0)),
            (3, 2, 2, "港臺", -2, 7, 1, at(0)), (3, 2, 1, "港臺", 50, 7, 1, at(0))]
    df = activity(spark, rows)
    assert sorted_rows(quality.duplicate_pairs(df)) == [(1, 1, 3, 2)]
    summary = {r.game_id: tuple(r)[1:] for r in quality.game_segment_summary(df).collect()}
    assert summary == {1: (4, 2, 1, 1, 10), 2: (1, 1, 0, 1, -2)}


def test_label_audit_finds_whitespace_and_width_variants(spark):
    # Market labels below are made-up variants for the test.
    labels = ["港臺", " 港臺", "港臺　", "港臺 ", "港台", "HK/TW", "ＨＫ／ＴＷ", "\t港臺"]
    rows = [(i, 1, 2 if i % 2 else 1, a, 1, 1, 1) for i, a in enumerate(labels)]
    got = sorted_rows(quality.segment_label_audit(activity(spark, rows)))
    assert got == sorted([(" 港臺", 1, 1), ("港臺　", 1, 0), ("港臺 ", 1, 1), ("\t港臺", 1, 1)])


def test_state_survives_stops_repeats_and_a_rewrite(spark, scratch):
    """Twenty small deliveries, with an unfinished write before each of them."""
    rows = [(i % 7, 1, 2, "港臺", i, 1, 1, at((i * 11) % 20)) for i in range(20)]
    table, unfinished = f"{scratch}/state", activity(spark, [(99, 9, 2, "港臺", 1, 1, 1)]).toPandas()
    for i, row in enumerate(rows):
        stopped = f"{table}/batch={i}/_temporary/0/task"
        os.makedirs(stopped, exist_ok=True)
        unfinished.to_parquet(f"{stopped}/part-0.parquet")
        quality.upsert_activity(activity(spark, [row]), table, batch_number=i if i % 2 else None)
    quality.upsert_activity(activity(spark, rows[3:4]), table, batch_number=3)
    expected = sorted_rows(quality.latest_per_key(activity(spark, rows)))
    assert sorted_rows(quality.read_state(spark, table)) == expected
    batches.rewrite(spark, table, f"{scratch}/rewritten", quality.latest_per_key)
    quality.upsert_activity(activity(spark, rows[:5]), f"{scratch}/rewritten")
    assert sorted_rows(quality.read_state(spark, f"{scratch}/rewritten")) == expected


def test_copies_of_one_row_spread_over_tasks(spark):
    df = spark.sql("select 1 as id, 50001L as n union all select 2, 3L union all select 3, 0L union all select 4, 20000L")
    out = repeat_rows(df, "n").select("id", F.spark_partition_id().alias("task"))
    got = {r.id: (r.n, r.tasks) for r in out.groupBy("id").agg(F.count("*").alias("n"), F.countDistinct("task").alias("tasks")).collect()}
    assert {i: n for i, (n, _) in got.items()} == {1: 50001, 2: 3, 4: 20000}
    assert got[1][1] > 1


def test_validation_of_a_row_repeated_very_often(spark):
    row = activity(spark, [(1, 1, 2, "港臺", 5, 1, 1)])
    result = quality.validate_activity(row.crossJoin(spark.range(300_000)).drop("id"))
    assert result.flagged.count() == 299_999 and result.clean.count() == 1
    assert [tuple(r) for r in result.counts.collect()] == [("repeated_row", 299_999)]


def test_merges_deal_deliveries_to_tasks_by_their_number(spark, scratch, monkeypatch):
    monkeypatch.setattr(quality, "MERGED_ROWS", 10)
    rows = [(u, 1, 2, "港臺", 5, 7, 7, at(m)) for u in range(200) for m in (0, 1)]
    quality.upsert_activity(activity(spark, rows), f"{scratch}/state")
    for merged in (spark.read.parquet(f"{scratch}/state"), quality.read_state(spark, f"{scratch}/state")):
        sizes = [r["count"] for r in merged.groupBy(F.spark_partition_id() if "batch" not in merged.columns else F.input_file_name()).count().collect()]
        assert sum(sizes) == 200 and max(sizes) <= 40
