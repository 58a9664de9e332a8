"""Instants of made-up flights, also around clock changes, in a session with another time zone."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tarmac.operators.timeline import flight_timeline_utc

SCHEMA = ("flight_num int, year int, month int, day_of_month int, crs_dep_time int, dep_delay int, "
          "crs_elapsed_time int, arr_delay int, origin string, carrier string, tail_num string, dest string")
INSTANTS = ["sched_dep_utc", "act_dep_utc", "sched_arr_utc", "act_arr_utc"]


def _utc(*parts):
    return int(datetime(*parts, tzinfo=timezone.utc).timestamp())


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_instants(spark, session_zone):
    rows = [(1, 2008, 1, 31, 2330, 45, 90, -10, "AAA"),   # crosses midnight and the month
            (2, 2008, 3, 9, 230, 0, 60, 0, "AAA"),        # skipped by the clock change
            (3, 2007, 11, 4, 130, None, 60, 5, "AAA"),    # occurs twice
            (4, 2008, 7, 1, 2400, 0, None, 0, "AAA"),     # midnight at the start of the date
            (5, 2008, 2, 30, 900, 0, 60, 0, "AAA"), (6, 2008, 2, 1, 1275, 0, 60, 0, "AAA"),
            (7, 2008, 2, 1, -5, 0, 60, 0, "AAA"), (8, 2008, 2, 1, 900, 0, 60, 0, "BBB"),
            (9, 2008, None, 1, 900, 0, 60, 0, "AAA"), (10, 2008, 2, 1, 900, 0, 60, 0, None),
            (11, 2008, 2, 1, 900, 0, 60, 0, "DDD"), (12, 2008, 2, 1, 900, 0, 60, 0, "EEE"), (13, 2008, 2, 1, 900, 0, 60, 0, "FFF")]
    flights = spark.createDataFrame([(*r, "XX", "T1", "CCC") for r in rows], SCHEMA)
    zones = spark.createDataFrame([("AAA", "America/Chicago"), ("BBB", None), ("DDD", "NA"), ("EEE", ""), ("FFF", "+05:00")], "iata string, time_zone string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        found = flight_timeline_utc(flights, zones).select("flight_num", *[F.unix_seconds(c) for c in INSTANTS])
        got = {r[0]: tuple(r)[1:] for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[1] == (_utc(2008, 2, 1, 5, 30), _utc(2008, 2, 1, 6, 15), _utc(2008, 2, 1, 7), _utc(2008, 2, 1, 6, 50))
    assert got[2][0] == _utc(2008, 3, 9, 8, 30)
    assert got[3] == (_utc(2007, 11, 4, 6, 30), None, _utc(2007, 11, 4, 7, 30), _utc(2007, 11, 4, 7, 35))
    assert got[4] == (_utc(2008, 7, 1, 5), _utc(2008, 7, 1, 5), None, None)
    assert all(got[n] == (None,) * 4 for n in range(5, 14))
