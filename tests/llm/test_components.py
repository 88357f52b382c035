import random

from gamereach.llm.components import components


def test_components_of_stars_chains_and_repeated_edges(spark):
    draw = random.Random(4)
    chain = list(range(100, 160))
    shuffled = draw.sample(range(200, 260), 60)
    edges = [(1, leaf) for leaf in range(2, 40)] + list(zip(chain, chain[1:])) + list(zip(shuffled, shuffled[1:]))
    edges += [(39, 50), (50, 39), (50, 39), (7, 7), (900, 900)]
    found = dict(tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect())
    expected = dict.fromkeys([*range(1, 40), 50], 1) | dict.fromkeys(chain, 100) | dict.fromkeys(shuffled, 200)
    assert found == expected


def test_no_edges_have_no_components(spark):
    assert components(spark.createDataFrame([(3, 3)], "a long, b long")).collect() == []
