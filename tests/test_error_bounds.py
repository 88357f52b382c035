"""Approximate and sampled jobs on the sample tables, checked against exact answers."""

import bisect

import pytest

from gamereach import queries as q
from gamereach.functions.ratings import in_segment


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def test_approximate_top_players_are_nearly_exact(spark, folder):
    got = q.approx_top_users_for_game(spark, folder).collect()
    exact = q.top_users_for_game(spark, folder).collect()
    assert len(got) == len(exact) == len({r.user_id for r in got})
    kth = exact[-1].prediction
    assert sum(r.prediction >= kth for r in got) >= 0.95 * len(got)
