"""The route network: hub importance, connected parts and hop distances.

The flight history is first reduced to weighted route edges, which is the
only pass over the facts.  The graph algorithms then iterate over the edge
and node DataFrames; each iteration is a join plus an aggregation, and the
lineage is cut with reliable checkpoints in the shared checkpoint folder so
that a lost executor only costs the iterations since the last checkpoint.  The driver only sees
one scalar per round (a change or a frontier size) to decide when to stop.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.common import order_desc
from tarmac.operators.traffic import top_airports
from tarmac.session import materialize

DAMPING = 0.85
# PageRank stops when no score moves by more than this fraction in a round; with damping
# 0.85 the remaining error is then below about six times that fraction.
PAGERANK_TOLERANCE = 1e-7
# Rounds are cached and checkpointed every this many rounds (and at the end), so a lost
# executor recomputes at most this many rounds from the last checkpoint.
CHECKPOINT_EVERY = 5


def route_edges(flights: DataFrame) -> DataFrame:
    """(src, dst, weight): rows from src to dst, both ends known and different."""
    return (flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull()
                          & (F.col("origin") != F.col("dest")))
            .groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def _pagerank_round(scores: DataFrame, links: DataFrame, n_nodes: int, dangling: float) -> DataFrame:
    """One power-iteration round over (node, score, has_out).

    ``dangling`` is the total score of airports without outgoing routes in
    ``scores``; it is spread evenly over all airports.
    """
    incoming = (links.join(scores.select(F.col("node").alias("src"), "score"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("score") * F.col("p")).alias("inflow")))
    base = (1.0 - DAMPING) / n_nodes + DAMPING * dangling / n_nodes
    return (scores.join(incoming, "node", "left")
            .select("node",
                    (F.lit(base) + F.lit(DAMPING) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score"),
                    "has_out",
                    F.col("score").alias("prev")))


def airport_hub_pagerank(flights: DataFrame, tolerance: float = PAGERANK_TOLERANCE) -> DataFrame:
    """(airport, score, rank): traffic-weighted PageRank of the route network.

    Edge weights are flight counts; airports without outgoing routes spread
    their score evenly over all airports.  Scores sum to 1.  Each round is
    one join and aggregation over the route edges, cached; one small
    aggregation over the new scores returns the largest relative change and
    the dangling mass to the driver.  Every ``CHECKPOINT_EVERY`` rounds the
    scores are stored in the shared checkpoint folder, which cuts the
    lineage.
    """
    spark = flights.sparkSession
    edges = materialize(route_edges(flights))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = materialize(edges.join(out_weight, "src")
                        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")))
    nodes = (edges.select(F.col("src").alias("node"))
             .union(edges.select(F.col("dst").alias("node"))).distinct()
             .join(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out")),
                   "node", "left")
             .select("node", F.coalesce(F.col("has_out"), F.lit(False)).alias("has_out")))
    scores = materialize(nodes.select("node", F.lit(1.0).alias("score"), "has_out"))
    n_nodes, n_dangling = scores.agg(F.count(F.lit(1)), F.count_if(~F.col("has_out"))).first()
    if n_nodes == 0:
        return spark.createDataFrame([], "airport string, score double, rank int")
    scores = scores.select("node", (F.col("score") / n_nodes).alias("score"), "has_out")
    dangling = n_dangling / n_nodes
    cached = None
    for round_no in count(1):
        step = _pagerank_round(scores, links, n_nodes, dangling).persist(StorageLevel.MEMORY_AND_DISK)
        change, dangling = step.agg(
            F.max(F.abs(F.col("score") - F.col("prev")) / F.col("score")),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("score"))), F.lit(0.0))).first()
        done = change is None or change < tolerance
        if done or round_no % CHECKPOINT_EVERY == 0:
            step = materialize(step)
        if cached is not None:
            cached.unpersist()
        cached = step
        scores = step.select("node", "score", "has_out")
        if done:
            break
    return (scores.select(F.col("node").alias("airport"), "score")
            .withColumn("rank", F.row_number().over(Window.orderBy(*order_desc("score", "airport"))))
            .select("airport", "score", "rank"))


def route_network_components(flights: DataFrame) -> DataFrame:
    """(airport, component, size): connected parts of the undirected route network.

    A component is named by its smallest code.  Labels spread by min-label
    propagation with pointer jumping (each node also adopts its label's
    label), which needs a number of rounds logarithmic in the diameter.
    """
    edges = route_edges(flights).select("src", "dst")
    both = materialize(
        edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = materialize(both.groupBy(F.col("src").alias("node"))
                         .agg(F.least(F.min("dst"), F.first("src")).alias("label")))
    while True:
        neighbour_min = (both.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("nl")), "dst")
                         .groupBy(F.col("src").alias("node")).agg(F.min("nl").alias("nl")))
        spread = (labels.join(neighbour_min, "node")
                  .select("node", F.least("label", "nl").alias("label"), F.col("label").alias("old")))
        jumped = materialize(
            spread.join(spread.select(F.col("node").alias("label"), F.col("label").alias("ll")),
                        "label", "left")
            .select("node", F.least(F.col("label"), F.coalesce(F.col("ll"), F.col("label"))).alias("label"),
                    "old"))
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("airport"), F.col("label").alias("component"), "size"))


def min_hops_from_top_hub(flights: DataFrame) -> DataFrame:
    """(airport, hops): fewest flown legs from the busiest airport to every reachable airport.

    Edges are flights that were not cancelled.  Breadth-first search: each
    round joins the frontier with the edges and drops airports already
    reached.
    """
    edges = materialize(flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull()
                                      & (F.col("cancelled") == 0))
                        .select(F.col("origin").alias("src"), F.col("dest").alias("dst")).distinct())
    frontier = materialize(top_airports(flights, 1).select("airport", F.lit(0).alias("hops")))
    reached = frontier
    for depth in count(1):
        frontier = materialize(
            frontier.select(F.col("airport").alias("src")).join(edges, "src")
            .select(F.col("dst").alias("airport")).distinct()
            .join(reached.select("airport"), "airport", "left_anti")
            .select("airport", F.lit(depth).alias("hops")))
        if frontier.limit(1).count() == 0:
            break
        reached = reached.unionByName(frontier)
    return reached.select("airport", F.col("hops").cast("int").alias("hops"))


# DuckDB statement over a view named flights: breadth-first search by recursion.
MIN_HOPS_FROM_TOP_HUB_SQL = """WITH RECURSIVE visits AS (
  SELECT origin AS airport FROM flights WHERE origin IS NOT NULL
  UNION ALL SELECT dest FROM flights WHERE dest IS NOT NULL),
hub AS (SELECT airport FROM visits GROUP BY airport ORDER BY count(*) DESC, airport DESC LIMIT 1),
e AS (SELECT DISTINCT origin AS src, dest AS dst FROM flights
      WHERE origin IS NOT NULL AND dest IS NOT NULL AND cancelled = 0),
bfs(airport, hops) AS (
  SELECT airport, 0 FROM hub
  UNION
  SELECT e.dst, bfs.hops + 1 FROM bfs JOIN e ON e.src = bfs.airport WHERE bfs.hops < 64)
SELECT airport, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY airport"""

# DuckDB statement over a view named flights: components by recursive label spreading.
ROUTE_NETWORK_COMPONENTS_SQL = """WITH RECURSIVE e AS (
  SELECT DISTINCT origin AS a, dest AS b FROM flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND origin <> dest),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, other) AS (
  SELECT a, a FROM u
  UNION
  SELECT reach.node, u.b FROM reach JOIN u ON u.a = reach.other),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS airport, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""
