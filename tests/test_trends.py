"""Forecasts on held-out months, and turning points planted in made-up series."""

import itertools
from math import log

import numpy as np
import pytest

from tarmac.operators.trends import airport_traffic_forecast, hub_turning_points, turning_points
from tarmac.sources.tables import read_table
from tests.oracle import duck_frame

VISITS = """SELECT airport, year * 12 + month - 1 AS number, count(*) AS visits
FROM (SELECT unnest([origin, dest]) AS airport, year, month FROM flights) WHERE airport IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_last_years_visits(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = airport_traffic_forecast(read_table(spark, data_dir, "flights")).toPandas()
    visits = duck_frame(VISITS, data_dir).set_index(["airport", "number"])["visits"].to_dict()
    start = 2007 * 12 + 6
    known = {airport for airport, number in visits if number < start}
    assert sorted(zip(found.airport, found.year * 12 + found.month - 1)) == sorted(itertools.product(known, range(start, start + 12)))
    assert (found.forecast >= 0).all()
    keys = list(zip(found.airport, found.year * 12 + found.month - 1))
    assert found.actual.tolist() == [visits.get(key, 0) for key in keys]
    last_year = np.array([visits.get((airport, number - 12), 0) for airport, number in keys])
    assert (found.forecast - found.actual).abs().sum() <= np.abs(last_year - found.actual).sum()


def test_later_flights_change_no_forecast(spark, sf001):
    flights = read_table(spark, sf001, "flights")
    columns = ["airport", "year", "month", "forecast"]
    whole = airport_traffic_forecast(flights).select(*columns).collect()
    before = airport_traffic_forecast(flights.where("year * 12 + month < 2007 * 12 + 7")).select(*columns).collect()
    assert sorted(whole) == sorted(before)


def best_split(shares):
    """Every way to split a series, tried out."""
    size = len(shares)
    x = shares - np.resize([shares[month::12].mean() for month in range(12)], size)
    price = 3 * log(size) * ((x[12:] - x[:-12]) ** 2).mean() / 2
    options = [(0, *cuts) for count in range(size // 12) for cuts in itertools.combinations(range(12, size - 11), count)
               if all(b - a >= 12 for a, b in itertools.pairwise((0, *cuts, size)))]
    def cost(starts):
        return sum(((part - part.mean()) ** 2).sum() + price for part in np.split(x, starts[1:]))
    least = min(map(cost, options))
    return min((len(starts), starts) for starts in options if cost(starts) <= least + 1e-12 * (x @ x))[1]


def test_periods_equal_all_splits():
    draw = np.random.default_rng(3)
    for _ in range(30):
        series = draw.normal(size=44) * 0.1 + np.repeat(draw.normal(size=4) * draw.choice([0, 1]), 11) + np.resize(draw.normal(size=12), 44)
        assert tuple(turning_points(series)) == best_split(series)
    assert turning_points(np.full(60, 0.1)) == [0] and turning_points(np.arange(23.0)) == [0]


def test_planted_turn_is_found_and_months_add_up(spark):
    rows = []
    for number in range(60):
        rows += [("AAA", "BBB")] * (30 if number < 30 else 60) + [("CCC", "DDD")] * 100
    counts = [130] * 30 + [160] * 30
    months = [number for number, count in enumerate(counts) for _ in range(count)]
    flights = spark.createDataFrame([(2000 + number // 12, number % 12 + 1, *ends) for number, ends in zip(months, rows)],
                                    "year int, month int, origin string, dest string")
    found = sorted(map(tuple, hub_turning_points(flights).where("airport = 'AAA'").collect()))
    assert [row[:5] for row in found] == [("AAA", 1, 2000, 1, 30), ("AAA", 2, 2002, 7, 30)]
    assert [row[5] for row in found] == pytest.approx([30 / 260, 60 / 320])
