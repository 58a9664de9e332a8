"""Small hand-built rows for the diversion, padding, manufacturer, route-share, distance and late-aircraft queries.

Every row is made up for the test; tails, makers and airports are invented.
"""

from pyspark.sql import Row

from tarmac.operators import delays, fleet, quality, routes


def _flight(**kw):
    base = dict(year=2005, month=1, day_of_month=1, carrier="AA", flight_num=1, tail_num="T1",
                origin="AAA", dest="BBB", arr_delay=0, diverted=0, cancelled=0,
                crs_elapsed_time=None, actual_elapsed_time=None)
    base.update(kw)
    return Row(**base)


SCHEMA = ("year int, month int, day_of_month int, carrier string, flight_num int, tail_num string, "
          "origin string, dest string, arr_delay int, diverted int, cancelled int, "
          "crs_elapsed_time int, actual_elapsed_time int")


def test_diversions_count_every_flight_bound_for_the_airport(spark):
    flights = spark.createDataFrame([
        _flight(), _flight(diverted=1), _flight(cancelled=1), _flight(dest=None, diverted=1),
        _flight(year=2006, diverted=1)], SCHEMA)
    got = sorted(tuple(r) for r in routes.diversions_by_destination_year(flights).collect())
    assert got == [("BBB", 2005, 3, 1, 1 / 3), ("BBB", 2006, 1, 1, 1.0)]


def test_padding_uses_flights_with_both_times(spark):
    flights = spark.createDataFrame([
        _flight(crs_elapsed_time=100, actual_elapsed_time=90),
        _flight(crs_elapsed_time=100, actual_elapsed_time=110),
        _flight(crs_elapsed_time=100, actual_elapsed_time=None),
        _flight(crs_elapsed_time=80, actual_elapsed_time=70)], SCHEMA)
    got = [tuple(r) for r in routes.schedule_padding_by_route(flights).collect()]
    assert got == [("AAA", "BBB", 2005, 3, 280 / 3, 270 / 3, 10 / 3)]


def test_manufacturer_groups_follow_registry_rules(spark):
    flights = spark.createDataFrame([
        _flight(tail_num="T1", arr_delay=10), _flight(tail_num="T1", arr_delay=-4),
        _flight(tail_num="T2", arr_delay=30), _flight(tail_num="T3", arr_delay=5),
        _flight(tail_num="T4", arr_delay=7), _flight(tail_num="", arr_delay=50),
        _flight(tail_num="T2", arr_delay=None)], SCHEMA)
    planes = spark.createDataFrame([
        ("T1", "MAKER B", "Turbo-Fan"), ("T1", "MAKER A", "Turbo-Jet"),  # greatest maker wins
        ("T2", "MAKER B", "None"), ("T2", "MAKER B", "Turbo-Fan"),       # known engine beats unknown
        ("T3", "None", "Turbo-Fan"),                                     # unknown maker: dropped
        ("NA", "MAKER C", "Turbo-Fan")], "tail_num string, manufacturer string, engine_type string")
    got = sorted(tuple(r) for r in fleet.arrival_delay_by_manufacturer(flights, planes).collect())
    assert got == [("MAKER B", "Turbo-Fan", 2, 3, 36, 12.0)]


def test_route_share_sums_to_one_per_route_year(spark):
    flights = spark.createDataFrame([
        _flight(carrier="AA"), _flight(carrier="AA"), _flight(carrier="UA"),
        _flight(carrier=None), _flight(year=2006, carrier="UA")], SCHEMA)
    got = sorted(tuple(r) for r in routes.carrier_route_share_by_year(flights).collect())
    assert got == [("AAA", "BBB", 2005, "AA", 2, 3, 2 / 3), ("AAA", "BBB", 2005, "UA", 1, 3, 1 / 3),
                   ("AAA", "BBB", 2006, "UA", 1, 1, 1.0)]


def test_distance_check_flags_only_far_off_routes(spark):
    # Made-up airports one degree of latitude apart (about 69.1 miles) on the same meridian.
    airports = spark.createDataFrame(
        [("AAA", 40.0, -100.0), ("BBB", 41.0, -100.0), ("BBB", 10.0, -100.0)],
        "iata string, lat double, long double")
    flights = spark.createDataFrame(
        [("AAA", "BBB", 69), ("AAA", "BBB", 69), ("AAA", "BBB", 150), ("AAA", "CCC", 500)],
        "origin string, dest string, distance int")
    got = [tuple(r) for r in quality.distance_vs_great_circle(flights, airports).collect()]
    assert len(got) == 1
    origin, dest, distance, n, great_circle, difference = got[0]
    assert (origin, dest, distance, n) == ("AAA", "BBB", 150, 1)
    assert abs(great_circle - 69.09) < 0.01 and abs(difference - (150 - great_circle)) < 1e-9


def test_late_aircraft_share_uses_fully_stated_delays(spark):
    schema = ("origin string, year int, carrier_delay int, weather_delay int, nas_delay int, "
              "security_delay int, late_aircraft_delay int")
    flights = spark.createDataFrame([
        ("AAA", 2005, 10, 0, 0, 0, 30), ("AAA", 2005, 0, 0, 20, 0, 0),
        ("AAA", 2005, 0, 0, 0, 0, 0),            # no delay minutes: left out
        ("AAA", 2005, None, 0, 0, 0, 99),        # a cause unstated: left out
        ("AAA", 2006, 0, 0, 0, 0, 15)], schema)
    got = sorted(tuple(r) for r in delays.late_aircraft_delay_share_by_airport(flights).collect())
    assert got == [("AAA", 2005, 2, 60, 30, 0.5), ("AAA", 2006, 1, 15, 15, 1.0)]
