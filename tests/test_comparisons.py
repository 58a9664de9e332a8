"""Adjusted means against a full regression, and ranges against draws made one by one."""

import random

import numpy as np
import pandas as pd
import pytest

from tarmac.operators.comparisons import carrier_ranking_confidence, plane_age_delay_adjusted
from tarmac.operators.fleet import FLIGHT_PLANE_AGE_SQL
from tarmac.operators.sketches import rolling_delay_percentiles, store_delay_distributions
from tarmac.sources.tables import read_table
from tests.oracle import duck_frame


def regression(rows):
    """Adjusted mean per age class from all flights with one column for every term; None if it isn't determined."""
    old = (rows.age_class == "old").to_numpy(float)
    terms = [pd.get_dummies(rows[c].astype(str)).to_numpy(float) for c in ("route", "carrier", "number")]
    others = np.hstack(terms)
    own = old - others @ np.linalg.lstsq(others, old, rcond=None)[0]
    if own @ own < 1e-6:
        return None
    difference, mean, share = own @ rows.arr_delay / (own @ own), rows.arr_delay.mean(), old.mean()
    return {"old": mean + difference * (1 - share), "new": mean - difference * share}


def test_adjusted_delay_equals_a_full_regression(spark, sf0001):
    data_dir = sf0001
    rows = duck_frame(f"SELECT *, origin || '-' || dest AS route, year * 12 + month AS number FROM ({FLIGHT_PLANE_AGE_SQL}) "
                      "WHERE origin || dest || carrier IS NOT NULL AND month IS NOT NULL AND arr_delay IS NOT NULL", data_dir)
    expected = regression(rows)
    found = plane_age_delay_adjusted(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "planes")).collect()
    assert {r.age_class: (r.flights, round(r.avg_delay, 6)) for r in found} == {
        name: (len(own), round(own.arr_delay.mean(), 6)) for name, own in rows.groupby("age_class")}
    for r in found:
        assert r.adjusted_delay == (expected and pytest.approx(expected[r.age_class], abs=1e-4))


FLIGHTS = "year int, month int, origin string, dest string, carrier string, tail_num string, arr_delay int"


def test_misleading_means_are_set_right(spark):
    # Old aircraft fly the punctual route more often, but arrive ten minutes later on both.
    rows = [(2005, month, "AAA", dest, "XX", tail, base + late + month) for month in (1, 2) for dest, base, shares in
            (("BBB", 0, (9, 1)), ("CCC", 60, (1, 9))) for tail, late, count in (("OLD", 10, shares[0]), ("NEW", 0, shares[1]))
            for _ in range(count)]
    planes = spark.createDataFrame([("OLD", "1970"), ("NEW", "2000")], "tail_num string, year string")
    found = {r.age_class: r for r in plane_age_delay_adjusted(spark.createDataFrame(rows, FLIGHTS), planes).collect()}
    assert found["old"].avg_delay < found["new"].avg_delay
    assert found["old"].adjusted_delay - found["new"].adjusted_delay == pytest.approx(10)
    apart = [row for row in rows if (row[5] == "OLD") == (row[3] == "BBB")]
    assert {r.adjusted_delay for r in plane_age_delay_adjusted(spark.createDataFrame(apart, FLIGHTS), planes).collect()} == {None}


def test_ranges_equal_plain_draws(spark):
    draw = random.Random(6)
    rows = [(2005, draw.choice([1, None]), draw.randint(1, 12), draw.choice("ABC"), draw.choice([None, 0, 5, 20, 90])) for _ in range(400)]
    flights = spark.createDataFrame([*rows, (2005, 3, 1, "D", 30)], "year int, month int, day_of_month int, carrier string, carrier_delay int")
    found = {r.carrier: r for r in carrier_ranking_confidence(flights).collect()}
    dates = {}
    for _, month, day, carrier, delay in [*rows, (2005, 3, 1, "D", 30)]:
        if delay:
            dates.setdefault((month, day), []).append((carrier, delay))
    dates, means, worst = list(dates.values()), {}, {}
    for _ in range(4000):
        picked = {}
        for carrier, delay in (flight for date in draw.choices(dates, k=len(dates)) for flight in date):
            picked.setdefault(carrier, []).append(delay)
        own = {carrier: sum(delays) / len(delays) for carrier, delays in picked.items()}
        for carrier, mean in own.items():
            means.setdefault(carrier, []).append(mean)
        top = max(own, key=lambda carrier: (own[carrier], carrier))
        worst[top] = worst.get(top, 0) + 1 / 4000
    assert set(found) == set(means)
    for carrier, row in found.items():
        own = np.array(means[carrier])
        assert (own < row.low).mean() <= 0.04 and (own <= row.low).mean() >= 0.01
        assert (own > row.high).mean() <= 0.04 and (own >= row.high).mean() >= 0.01
        assert abs(row.worst_share - worst.get(carrier, 0)) < 0.05 and row.low <= row.high
    assert sum(row.worst_share for row in found.values()) == pytest.approx(1)


def test_percentiles_of_rolling_years(spark, sf001, scratch):
    found = rolling_delay_percentiles(store_delay_distributions(read_table(spark, sf001, "flights"), scratch)).collect()
    delays = duck_frame("SELECT carrier, year * 12 + month - 1 AS number, dep_delay FROM flights "
                        "WHERE carrier IS NOT NULL AND month IS NOT NULL AND dep_delay IS NOT NULL", sf001)
    assert len(found) == len(delays.drop_duplicates(["carrier", "number"]))
    by_carrier = dict(list(delays.groupby("carrier")))
    for row in found:
        own = by_carrier[row.carrier]
        number = row.year * 12 + row.month - 1
        period = own.dep_delay[(own.number <= number) & (own.number > number - 12)]
        assert row.flights == len(period)
        for value, share in ((row.p50, 0.5), (row.p90, 0.9)):
            assert (period < value).sum() <= (share + 0.01) * len(period) and (period <= value).sum() >= (share - 0.01) * len(period)
