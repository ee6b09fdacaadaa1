"""Connected components against plain reachability, on graphs made up for the tests."""

import random

from commission_engine.operators.components import connected_components


def _reachable(nodes, edges):
    near = {n: set() for n in nodes}
    for a, b in edges:
        if a is not None and b is not None:
            near[a].add(b)
            near[b].add(a)
    least = {}
    for start in sorted(nodes):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in least:
                least[node] = start
                waiting += near[node]
    return least


def _check(spark, nodes, edges):
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string")).collect()
    assert len(got) == len(set(nodes))
    assert {r.node: r.component for r in got} == _reachable(nodes, edges)


def test_random_graph_with_odd_links(spark):
    rng = random.Random(4)
    nodes = [f"n{i:03}" for i in range(200)]
    edges = [tuple(rng.sample(nodes, 2)) for _ in range(120)]
    _check(spark, nodes + nodes[:3], edges + edges[:5] + [("n001", "n001"), ("n002", None), (None, None)])


def test_long_chain(spark):
    order = [f"n{i:03}" for i in range(150)]
    random.Random(6).shuffle(order)
    _check(spark, order, list(zip(order, order[1:])))


def test_no_links(spark):
    _check(spark, ["a", "b"], [])
