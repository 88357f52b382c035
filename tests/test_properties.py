import math

from hypothesis import given, settings
from hypothesis import strategies as st

finite = st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=2**31), st.integers(1, 5), st.integers(1, 7),
       st.integers(1, 6))
def test_grid_numbering_is_a_permutation(spark, seed, ranks, lambdas, alphas):
    from pyspark.sql import functions as F

    from gamereach.operators.trials import Grid, grid_candidates

    grid = Grid(2, 1 + ranks, 1, 3, lambdas, 10, 1, alphas)
    df = grid_candidates(spark, grid, seed)
    n = ranks * lambdas * alphas
    stats = df.agg(F.count("*").alias("rows"), F.countDistinct("trial").alias("trials"),
                   F.min("trial").alias("lo"), F.max("trial").alias("hi"),
                   F.countDistinct("rank", "reg_param", "alpha").alias("combos")).first()
    assert tuple(stats) == (n, n, 1, n, n)
