"""Approximate aggregates stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from tarmac.functions.columns import is_known_tail
from tarmac.operators.sketches import approx_delay_quantiles_by_carrier, approx_distinct_tails_by_origin_year
from tarmac.sources.tables import read_table


def test_distinct_tails_within_five_percent(spark, sf001):
    flights = read_table(spark, sf001, "flights")
    exact = {(r.origin, r.year): r.n for r in flights
             .where(F.col("origin").isNotNull() & is_known_tail("tail_num"))
             .groupBy("origin", "year").agg(F.count_distinct("tail_num").alias("n")).collect()}
    approx = {(r.origin, r.year): r.distinct_tails
              for r in approx_distinct_tails_by_origin_year(flights).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_quantiles_within_rank_error(spark, sf001):
    flights = read_table(spark, sf001, "flights")
    values = {}
    for r in flights.where(F.col("carrier").isNotNull() & F.col("dep_delay").isNotNull()) \
            .select("carrier", "dep_delay").collect():
        values.setdefault(r.carrier, []).append(r.dep_delay)
    for r in approx_delay_quantiles_by_carrier(flights).collect():
        data = sorted(values[r.carrier])
        n = len(data)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for x in data if x < v)
            at_or_below = sum(1 for x in data if x <= v)
            target = math.ceil(q * n)
            assert v in data
            assert below + 1 - 0.01 * n <= target <= at_or_below + 0.01 * n
