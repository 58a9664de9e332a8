"""Aircraft legs on made-up rows: slices of time must not show in any result."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from tarmac.operators import rotations
from tarmac.operators.disruptions import airport_disruption_episodes
from tarmac.operators.rotations import aircraft_delay_chains, conflicting_tail_numbers, peak_aircraft_on_ground
from tarmac.schemas import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from tarmac.sources.tables import read_table
from tests.oracle import compare

LEGS = ("leg_id bigint, tail_num string, origin string, dest string, sched_dep timestamp, sched_arr timestamp, "
        "act_dep timestamp, act_arr timestamp, cancelled int")


@pytest.mark.parametrize("days", [0.1, 1, 400])
def test_chains_and_stays_do_not_depend_on_slices(spark, sf001, days):
    legs, zones = read_table(spark, sf001, "flight_legs"), read_table(spark, sf001, "airport_time_zones")
    ok, message = compare(aircraft_delay_chains(legs, days), rotations.AIRCRAFT_DELAY_CHAINS_SQL, sf001)
    assert ok, message
    ok, message = compare(peak_aircraft_on_ground(legs, zones, days), rotations.PEAK_AIRCRAFT_ON_GROUND_SQL, sf001)
    assert ok, message


def test_chain_of_a_placeholder_over_many_slices(spark):
    start = datetime(2008, 3, 8, tzinfo=timezone.utc)
    legs = []
    for number in range(200):
        due = start + timedelta(hours=3 * number)
        late = timedelta(minutes=0 if number == 120 else 45)
        legs.append((number, "UNKNOW", "AB"[number % 2], "BA"[number % 2], due, due + timedelta(hours=3), due + late,
                     due + late + timedelta(hours=3), 0))
    found = sorted(map(tuple, aircraft_delay_chains(spark.createDataFrame(legs, LEGS), 1).collect()))
    assert found == [(0, "UNKNOW", 119, 119, 119 * 45), (121, "UNKNOW", 199, 78, 78 * 45)]


def test_conflicts_equal_brute_force(spark):
    draw, rows = random.Random(3), []
    for number in range(400):
        day = draw.randint(1, 12)
        values = dict.fromkeys(FLIGHT_COLUMNS) | {
            "year": 2008, "month": 3, "day_of_month": day, "crs_dep_time": draw.randint(0, 23) * 100, "dep_delay": draw.choice([0, 5, 60]),
            "crs_elapsed_time": draw.choice([60, 120, 3000]), "arr_delay": 0, "tail_num": draw.choice(["0", "N1", "N2", ""]),
            "origin": draw.choice(["AAA", "BBB"]), "flight_num": number, "cancelled": 0, "diverted": draw.choice([0, 0, 0, 1])}
        rows += [tuple(values[c] for c in FLIGHT_COLUMNS)] * draw.choice([1, 1, 2])
    zones = spark.createDataFrame([("AAA", "UTC"), ("BBB", "+05:00")], "iata string, time_zone string")
    flights, spans = spark.createDataFrame(rows, FLIGHT_SCHEMA), {}
    for row in set(rows):
        v = dict(zip(FLIGHT_COLUMNS, row))
        if v["origin"] == "AAA" and not v["diverted"] and v["tail_num"]:
            due = v["day_of_month"] * 1440 + v["crs_dep_time"] // 100 * 60
            if v["crs_elapsed_time"] > v["dep_delay"]:
                spans.setdefault(v["tail_num"], []).append((due + v["dep_delay"], due + v["crs_elapsed_time"]))
    expected = {tail: (len(own), sum(any(a != b and own[a][0] < own[b][1] and own[b][0] < own[a][1] for b in range(len(own)))
                                     for a in range(len(own)))) for tail, own in spans.items()}
    for days in (0.2, 3, 100):
        found = {r.tail_num: (r.flights, r.conflicting) for r in conflicting_tail_numbers(flights, zones, days).collect()}
        assert found == expected


def test_flights_that_differ_by_where_a_null_is_conflict(spark):
    values = dict.fromkeys(FLIGHT_COLUMNS) | {
        "year": 2008, "month": 3, "day_of_month": 1, "crs_dep_time": 900, "dep_delay": 0, "crs_elapsed_time": 60, "arr_delay": 0,
        "tail_num": "N1", "origin": "AAA", "flight_num": 1, "cancelled": 0, "diverted": 0}
    rows = [tuple((values | more)[c] for c in FLIGHT_COLUMNS) for more in ({"taxi_in": 7}, {"taxi_out": 7}, {"taxi_out": 7})]
    zones = spark.createDataFrame([("AAA", "UTC")], "iata string, time_zone string")
    found = conflicting_tail_numbers(spark.createDataFrame(rows, FLIGHT_SCHEMA), zones)
    assert [tuple(row) for row in found.collect()] == [("N1", 2, 2, 1.0)]
    # Copies are found by hashes: no aggregation has the whole rows as its key.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert all("security_delay" not in line for line in plan.splitlines() if "Aggregate [" in line)


def test_episodes_end_at_dates_without_legs(spark):
    def leg(number, day, hour, cancelled):
        at = datetime(2008, 3, day, hour, tzinfo=timezone.utc)
        return number, "N1", "AAA", "BBB", at, at, at, at, cancelled
    # Days 1, 2 and 4 are bad; at 03:00 UTC it is still the day before in Chicago.
    legs = [leg(day * 10 + n, day, 15, int(n < 2)) for day in (1, 2, 4) for n in range(5)] + [leg(99, 3, 3, 1)]
    zones = spark.createDataFrame([("AAA", "America/Chicago")], "iata string, time_zone string")
    found = sorted((str(r.first_date), str(r.last_date), r.legs, r.cancelled_legs)
                   for r in airport_disruption_episodes(spark.createDataFrame(legs, LEGS), zones).collect())
    assert found == [("2008-03-01", "2008-03-02", 11, 5), ("2008-03-04", "2008-03-04", 5, 2)]
