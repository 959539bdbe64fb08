import random

from quoteworks.operators.graph import connected_components


def components(spark, vertices, edges):
    v = spark.createDataFrame([(i,) for i in vertices], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    return dict(map(tuple, connected_components(v, e).collect()))


def test_long_chain_star_loops_and_repeats(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1400)]
    found = components(spark, [*range(301), *range(1000, 1400), 5000], [*chain, *chain[:5], *star, (7, 7), (None, 3)])
    assert found == {**dict.fromkeys(range(301), 0), **dict.fromkeys(range(1000, 1400), 1000), 5000: 5000}


def test_random_graph(spark):
    chance = random.Random(2)
    edges = [(chance.randrange(400), chance.randrange(400)) for _ in range(260)]
    group = list(range(400))
    for a, b in edges:
        old, new = sorted((group[a], group[b]), reverse=True)
        group = [new if g == old else g for g in group]
    assert components(spark, range(400), edges) == dict(enumerate(group))
