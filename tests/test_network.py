"""Route-network algorithms against brute force on made-up graphs and on the tables."""

import numpy as np
from pyspark.sql import functions as F

from tarmac.operators.network import airport_hub_pagerank, min_hops_from_top_hub, route_network_components
from tarmac.sources.tables import read_table


def flights_from_routes(spark, routes):
    rows = [(o, d, 0) for o, d in routes]
    return spark.createDataFrame(rows, "origin string, dest string, cancelled int")


def pagerank_by_hand(edges):
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for o, d in edges:
        if o != d:
            m[idx[o], idx[d]] += 1
    out = m.sum(1)
    n = len(nodes)
    x = np.full(n, 1 / n)
    for _ in range(3000):
        inflow = (x[out > 0, None] * m[out > 0] / out[out > 0, None]).sum(0)
        x = 0.15 / n + 0.85 * (inflow + x[out == 0].sum() / n)
    return dict(zip(nodes, x))


def test_pagerank_small_graph(spark):
    routes = [("A", "B"), ("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "E"), ("E", "A")]
    got = {r.airport: r.score for r in airport_hub_pagerank(flights_from_routes(spark, routes)).collect()}
    want = pagerank_by_hand([r for r in routes if r[0] != r[1]])
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) / v < 1e-4
    assert abs(sum(got.values()) - 1) < 1e-9


def test_pagerank_on_table(spark, sf0001):
    flights = read_table(spark, sf0001, "flights")
    result = airport_hub_pagerank(flights).collect()
    edges = [(r.origin, r.dest) for r in flights.where(
        F.col("origin").isNotNull() & F.col("dest").isNotNull() & (F.col("origin") != F.col("dest")))
        .select("origin", "dest").collect()]
    want = pagerank_by_hand(edges)
    assert len(result) == len(want)
    for r in result:
        assert abs(r.score - want[r.airport]) / want[r.airport] < 1e-4
    ranks = sorted(result, key=lambda r: r.rank)
    assert all(a.score >= b.score for a, b in zip(ranks, ranks[1:]))


def test_components_and_hops(spark):
    routes = [("A", "B"), ("B", "C"), ("X", "Y"), ("A", "B"), ("C", "D"), ("D", "A"), ("Q", "Q")]
    comps = {r.airport: (r.component, r.size) for r in
             route_network_components(flights_from_routes(spark, routes)).collect()}
    assert comps == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "D": ("A", 4),
                     "X": ("X", 2), "Y": ("X", 2)}
    hops = {r.airport: r.hops for r in min_hops_from_top_hub(flights_from_routes(spark, routes)).collect()}
    # A and B both have 4 visits; B wins on the code order and reaches C, D, A.
    assert hops == {"B": 0, "C": 1, "D": 2, "A": 3}
