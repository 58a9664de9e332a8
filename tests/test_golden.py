"""Expected results on the hand-made CSV fixture, worked out from the rules by hand."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators import carriers, delays, fleet, traffic, weather
from tarmac.operators.common import airport_visits
from tarmac.sources import ingest_airports, ingest_planes, read_airports_csv, read_flight_csv, read_planes_csv
from tests.fixture_rows import write_fixture


@pytest.fixture(scope="module")
def fixture(spark, tmp_path_factory):
    paths = write_fixture(str(tmp_path_factory.mktemp("fixture")))
    flights = read_flight_csv(spark, paths["flights"]).cache()
    planes_raw = spark.read.csv(paths["planes"], header=False).toDF(
        "tail_num", "type", "manufacturer", "issue_date", "model", "status", "aircraft_type",
        "engine_type", "year")
    planes_raw = planes_raw.where(F.col("tail_num") != "tailnum")
    airports_raw = spark.read.csv(paths["airports"], header=True, quote='"', escape='"')
    return {"flights": flights, "planes_csv": paths["planes"], "airports_csv": paths["airports"],
            "planes_raw": planes_raw, "airports_raw": airports_raw}


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_sources(spark, fixture):
    assert fixture["flights"].count() == 8
    planes = ingest_planes(read_planes_csv(spark, fixture["planes_csv"]))
    assert rows(planes, "tail_num", "manufacture_year") == [("N1", 1977), ("N2", 2000), ("N4", 0)]
    airports = ingest_airports(read_airports_csv(spark, fixture["airports_csv"]))
    assert airports.count() == 6
    assert rows(airports.where("iata = 'BTR'"), "city") == [("Baton Rouge",)]
    assert rows(airports.where("iata = 'DEN'"), "city") == [(None,)]


def test_fan_outs(fixture):
    assert airport_visits(fixture["flights"]).count() == 15
    assert delays.delay_observations(fixture["flights"]).count() == 20


def test_delay_buckets(fixture):
    f = fixture["flights"]
    assert rows(delays.delay_by_month(f), "month", "total_delay", "flights") == [
        (1, 30, 2), (2, 46, 2), (9, 30, 1), (12, 30, 1)]
    assert rows(delays.delay_by_day_of_week(f), "day_of_week", "total_delay", "flights") == [
        (1, 30, 2), (2, -4, 1), (3, 50, 1), (5, 60, 2), (6, 2, 1)]
    assert rows(delays.delay_by_hour(f), "hour", "total_delay", "flights") == [
        (0, 30, 2), (1, -4, 1), (9, 50, 1), (12, 2, 1), (17, 60, 2)]


def test_best_and_worst(fixture):
    f = fixture["flights"]
    assert rows(delays.best_time_to_fly(f), "dimension", "bucket", "avg_delay") == [
        ("day_of_week", 2, -4.0), ("hour", 1, -4.0), ("month", 1, 15.0)]
    # Month 12 ties month 9 at 30.0; 9 wins as the greater decimal string.
    assert rows(delays.worst_time_to_fly(f), "dimension", "bucket", "avg_delay") == [
        ("day_of_week", 3, 50.0), ("hour", 9, 50.0), ("month", 9, 30.0)]


def test_airport_rankings(fixture):
    f = fixture["flights"]
    assert rows(traffic.top_airports(f), "rank", "airport", "visits") == [
        (1, "ORD", 5), (2, "ATL", 4), (3, "MDW", 2), (4, "DEN", 2), (5, "XXX", 1), (6, "BTR", 1)]
    assert rows(traffic.top_airports_by_era(f), "era", "airport", "visits") == sorted([
        ("before", "ORD", 1), ("before", "ATL", 1), ("on_or_after", "ORD", 4),
        ("on_or_after", "ATL", 3), ("on_or_after", "MDW", 2), ("on_or_after", "DEN", 2),
        ("on_or_after", "XXX", 1), ("on_or_after", "BTR", 1)])
    assert rows(traffic.top_airports_by_era_collapsed(f), "era", "airport", "visits") == sorted([
        ("before", "ORD", 1), ("on_or_after", "ORD", 4), ("on_or_after", "ATL", 3),
        ("on_or_after", "MDW", 2), ("on_or_after", "XXX", 1)])
    changes = rows(traffic.hub_rank_change(f), "airport", "rank_before", "rank_after")
    assert ("ORD", 1, 1) in changes and ("ATL", 2, 2) in changes
    assert sorted(a for a, b, _ in changes if b is None) == ["BTR", "DEN", "MDW", "XXX"]


def test_monthly_traffic_and_states(fixture):
    f = fixture["flights"]
    assert rows(traffic.airport_traffic_by_month(f), "month", "airport", "visits") == sorted([
        (1, "ORD", 2), (1, "ATL", 2), (2, "MDW", 2), (2, "DEN", 1), (2, "ATL", 1),
        (9, "XXX", 1), (9, "ORD", 1), (12, "ORD", 2), (12, "DEN", 1), (12, "BTR", 1)])
    assert rows(traffic.state_traffic_by_month(f, fixture["airports_raw"]), "month", "state", "visits") == \
        sorted([(1, "GA", 2), (1, "IL", 2), (2, "CO", 1), (2, "GA", 1), (2, "IL", 2), (9, "IL", 1),
                (12, "CO", 1), (12, "IL", 2), (12, "LA", 1)])


def test_carriers(fixture):
    f = fixture["flights"]
    assert rows(carriers.carrier_delay_stats(f), "carrier", "delayed_flights", "total_minutes",
                "avg_delay") == [("AA", 2, 30, 15.0), ("DL", 1, 5, 5.0), ("UA", 1, 45, 45.0)]
    assert rows(carriers.top_delayed_carriers_collapsed(f), "carrier") == [("AA",), ("UA",)]
    assert rows(carriers.worst_average_carrier(f), "carrier", "avg_delay") == [("UA", 45.0)]


def test_carriers_without_delays_give_no_rows(spark, fixture):
    first_only = fixture["flights"].where("year = 1997")
    assert carriers.worst_average_carrier(first_only).count() == 0
    assert carriers.top_delayed_carriers(first_only).count() == 0


def test_plane_age(fixture):
    got = rows(fleet.plane_age_delay(fixture["flights"], fixture["planes_raw"]),
               "age_class", "flights", "total_delay", "avg_delay")
    assert got == [("new", 2, 4, 2.0), ("old", 2, 70, 35.0)]


def test_weather(fixture):
    f, a = fixture["flights"], fixture["airports_raw"]
    assert rows(weather.weather_delay_by_airport(f), "airport", "weather_delays") == sorted([
        ("ORD", 3), ("ATL", 1), ("BTR", 1), ("DEN", 1), ("MDW", 1), ("XXX", 1)])
    assert rows(weather.top_weather_airports(f, a), "rank", "city_label", "airport", "weather_delays") == [
        (1, "Chicago", "ORD", 3), (2, "Chicago", "MDW", 1), (3, "Baton-Rouge", "BTR", 1),
        (4, "Atlanta", "ATL", 1), (5, "Salt-Lake-City", "SLC", 0)]
    assert rows(weather.top_weather_airports_collapsed(f, a), "city_label", "weather_delays") == [
        ("Chicago", 1), ("Chicago", 3), ("Salt-Lake-City", 0)]
    assert rows(weather.top_weather_cities(f, a), "rank", "city", "weather_delays") == [
        (1, "Chicago", 4), (2, "Baton Rouge", 1), (3, "Atlanta", 1), (4, "Salt Lake City", 0)]
