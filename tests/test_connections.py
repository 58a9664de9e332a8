"""Journeys between airports against a search through all of them, on made-up legs."""

import random
import tracemalloc
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from tarmac.operators import connections
from tarmac.operators.connections import fastest_itineraries

LEGS = "leg_id bigint, origin string, dest string, sched_dep timestamp, sched_arr timestamp, cancelled int"


def all_journeys(legs):
    """{(origin, dest): (minutes, legs)} by following every way onward."""
    best = {}
    def follow(start, left, at, landed, count):
        if landed - left > 1440:
            return
        if at != start:
            best[start, at] = min(best.get((start, at), (1e9, 0)), (landed - left, count))
        for origin, dest, leaves, lands in legs:
            if origin == at and leaves >= landed + 45:
                follow(start, left, dest, lands, count + 1)
    for origin, dest, leaves, lands in legs:
        follow(origin, leaves, dest, lands, 1)
    return best


@pytest.mark.parametrize("seed", range(3))
def test_journeys_equal_all_ways(spark, seed):
    draw, begin, legs = random.Random(seed), datetime(2008, 3, 8, tzinfo=timezone.utc), []
    for _ in range(45):
        origin, dest = draw.sample("ABCDEF", 2)
        leaves = draw.randrange(0, 3 * 1440, 15)
        legs.append((origin, dest, leaves, leaves + draw.randrange(15, 400, 15)))
    at = lambda minutes: begin + timedelta(minutes=minutes)
    rows = [(n, o, d, at(a), at(b), n % 2) for n, (o, d, a, b) in enumerate([*legs, legs[0]])]
    rows += [(90, "A", "A", at(0), at(60), 0), (91, "A", "B", at(60), at(60), 0), (92, None, "B", at(0), at(60), 0)]
    found = {(r.origin, r.dest): r for r in fastest_itineraries(spark.createDataFrame(rows, LEGS)).collect()}
    expected = all_journeys(legs)
    assert {key: (row.minutes, row.legs) for key, row in found.items()} == expected
    direct = {key: min((b - a for o, d, a, b in legs if (o, d) == key), default=None) for key in expected}
    assert {key: row.direct_minutes for key, row in found.items()} == direct


def test_search_holds_few_arrivals_at_once(monkeypatch):
    draw, rows = random.Random(5), []
    for _ in range(4000):
        origin, dest = draw.sample([f"A{n:03}" for n in range(200)], 2)
        leaves = draw.randrange(2880) * 60_000_000
        rows.append((origin, dest, leaves, leaves + draw.randrange(30, 300) * 60_000_000, 0))
    legs = pd.DataFrame(rows, columns=["origin", "dest", "leaves", "lands", "day"])
    key = ["origin", "dest"]
    whole = connections._shortest_from_one_day(legs).sort_values(key, ignore_index=True)
    monkeypatch.setattr(connections, "MOST_ARRIVALS", 20_000)
    tracemalloc.start()
    in_parts = connections._shortest_from_one_day(legs).sort_values(key, ignore_index=True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    pd.testing.assert_frame_equal(in_parts, whole)
    # All arrivals at once are 4,000 times 200 numbers and take 9 to 11 MB.
    assert peak < 7_000_000
