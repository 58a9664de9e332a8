"""Versions of flight records, on made-up deliveries."""

import glob
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tarmac.plans.versions import flight_version_history, flights_known_at, monthly_figure_revisions
from tarmac.schemas import FLIGHT_COLUMNS, FLIGHT_SCHEMA, LANDING_SCHEMA
from tests.test_landing import line
from tests.test_merge import as_df, flight


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_versions_reproduce_the_past(spark, scratch, session_zone):
    july, august, october = (datetime(2008, month, 20, tzinfo=timezone.utc) for month in (7, 8, 10))
    first, late = (line(f22="", f14=delay, f15=delay, f9="10") for delay in ("5", "50"))
    deliveries = [("a", 1, first, july), ("a", 1, first, august), ("b", 1, late, october), ("b", 2, line(f9="11", f16="NA"), october)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        lines = spark.createDataFrame(deliveries, LANDING_SCHEMA)
        versions = flight_version_history(as_df(spark, [flight(1, 10, 3), flight(1, 10, 3), flight(2, 20, 7)], FLIGHT_SCHEMA), lines, scratch)
        def known(month):
            instant = F.timestamp_seconds(F.lit(int(datetime(2008, month, 25, tzinfo=timezone.utc).timestamp())))
            return sorted((r.flight_num, r.arr_delay) for r in flights_known_at(versions, instant).collect())
        assert known(1) == [(10, 3), (20, 7)]
        assert known(7) == known(8) == known(9) == [(10, 5), (20, 7)]
        assert known(10) == [(10, 50), (11, 5), (20, 7)]
        # The row without an origin is a flight of July as well.
        moves = [(r.s, r.revision, r.flights, r.avg_dep_delay) for r in monthly_figure_revisions(versions, lines)
                 .withColumn("s", F.unix_seconds("known_at")).orderBy("known_at").collect()]
        days = [int(datetime(2008, month, 1, tzinfo=timezone.utc).timestamp()) for month in (7, 8, 11)]
        assert moves == [(days[0], 0, 2, None), (days[1], 1, 2, 5.0), (days[2], 2, 3, 27.5)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_versions_are_written_without_a_shuffle_by_year(spark, scratch):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        versions = flight_version_history(as_df(spark, [flight(1, n, 5) for n in range(100)], FLIGHT_SCHEMA), spark.createDataFrame([], LANDING_SCHEMA), scratch)
        assert versions.count() == 100
        # Shuffled by year, the rows of the only year would lie in one file.
        assert len(glob.glob(f"{scratch}/year=2008/*.parquet")) > 1
    finally:
        spark.conf.set(setting, before)


def test_flights_are_read_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    july, august = (datetime(2008, month, 20, tzinfo=timezone.utc) for month in (7, 8))
    flights = as_df(spark, [flight(1, n, 5) for n in range(10)], FLIGHT_SCHEMA)
    lines = spark.createDataFrame([("a", 1, line(), july), ("a", 1, line(f14="9"), august)], LANDING_SCHEMA)
    versions = flight_version_history(flights.mapInArrow(counted, flights.schema), lines, scratch)
    assert versions.count() == 12 and read.value == 10


def test_versions_of_odd_rows(spark, scratch):
    july, august, october = (datetime(2008, month, 20, tzinfo=timezone.utc) for month in (7, 8, 10))
    stored = [flight(1, 10, 3), flight(1, 10, 3), flight(1, 10, 4), flight(2, 20, 7, origin=None), flight(2, 20, 7, origin=None), flight(3, 30, 1)]
    # Made-up lines; the last field only has to be there.
    def said(day, number, delay, origin="ORD"):
        values = flight(day, number, delay, origin) | {"late_aircraft_delay": 0}
        return ",".join("" if values[c] is None else str(values[c]) for c in FLIGHT_COLUMNS)
    lines = [("a", 1, said(1, 10, 3), None), ("a", 2, said(1, 10, 3), july), ("a", 3, said(1, 10, 8), august),
             ("b", 1, said(4, 40, 2, origin=None), october), ("b", 2, said(4, 40, 2, origin=None), august), ("b", 3, said(4, 40, 2, origin=None), None)]
    versions = flight_version_history(as_df(spark, stored, FLIGHT_SCHEMA), spark.createDataFrame(lines, LANDING_SCHEMA), scratch)
    month = lambda c: F.month(F.col(c)).alias(c)
    got = sorted(map(tuple, versions.select("flight_num", "arr_delay", month("known_from"), month("known_to")).collect()), key=str)
    assert got == sorted([(10, 3, None, 7), (10, 4, None, 7), (10, 3, None, 8), (10, 8, 8, None), (20, 7, None, None), (30, 1, None, None),
                          (40, 2, 8, None)], key=str)
