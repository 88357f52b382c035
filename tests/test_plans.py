"""Physical-plan shape of the core jobs: pushdown, top-k operator, no Python evaluation."""

import pytest

from gamereach import queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("job, reads_time", [
    (q.candidate_users, False), (q.ratings_paid, False), (q.score_pairs, False),
    (q.game_segment_summary, False),
    (q.duplicate_pairs, True),
])
def test_segment_filters_reach_the_scan_and_stay_in_the_jvm(spark, folder, job, reads_time):
    plan = _plan(job(spark, folder))
    assert "EqualTo(web_mobile,2)" in plan and "EqualTo(area,港臺)" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    # Only jobs comparing whole delivered rows read the delivery time.
    assert ("updated_at" in plan) == reads_time


def test_top_k_keeps_k_per_task(spark, folder):
    plan = _plan(q.top_users_for_game(spark, folder))
    assert "TakeOrderedAndProject" in plan or "limit=5000" in plan.replace(" ", "")


def test_candidates_need_one_shuffle_keyed_by_player(spark, folder):
    plan = _plan(q.candidate_users(spark, folder))
    assert plan.count("Exchange hashpartitioning(user_id") == 1
    assert "Join" not in plan


@pytest.mark.parametrize("job", [
    q.top_users_for_game, q.positive_candidates, q.positive_candidates_all_games,
    q.audience_all_games, q.approx_top_users_for_game, q.scale_mean_range, q.score_pairs,
    q.cold_start_report, q.validate_activity, q.duplicate_pairs,
])
def test_no_cartesian_products(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
