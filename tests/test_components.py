"""Connected components against a plain union-find."""

import random

from vendalake.operators.components import connected_components


def brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def check(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    assert {r.node: r.component for r in connected_components(df, "a", "b").collect()} == brute(edges)


def test_random_graph_with_nulls_repeats_and_self_links(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    check(spark, edges + edges[:5] + [(7, 7), (None, 3), (4, None)])


def test_long_chain_and_hub(spark):
    chain = [(i, i + 1) for i in range(1000)]
    random.Random(1).shuffle(chain)
    check(spark, chain + [(5000, 5000 + i) for i in range(1, 300)])


def test_no_edges(spark):
    check(spark, [])
