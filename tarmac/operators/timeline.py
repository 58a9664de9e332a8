"""Flights on one time line: local clock readings turned into instants."""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.common import broadcast_if_bounded


# Listed names that Java's time zone rules lack; the first and last stand for no place anyway.
NAMES_WITHOUT_RULES = {"Factory", "ROC", "localtime"}


def known_zones(time_zones: DataFrame, airport: str = "airport") -> DataFrame:
    """(airport, time_zone) of the airports whose zone has an IANA name; offsets and other text are no names.

    Broadcast when few enough.
    """
    named = time_zones.where(F.col("time_zone").isin(sorted(available_timezones() - NAMES_WITHOUT_RULES)))
    return broadcast_if_bounded(named.select(F.col("iata").alias(airport), "time_zone"), probe=time_zones)


def local_date(instant: Column, zone: Column) -> Column:
    """The date that clocks in ``zone`` show at an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.from_utc_timestamp(instant, zone)) / 86400).cast("int"))


def start_of_date(date: Column, zone: Column) -> Column:
    """The instant at which a date begins in ``zone``."""
    return F.timestamp_seconds(F.unix_timestamp(F.convert_timezone(zone, F.lit("UTC"), date.cast("timestamp_ntz"))))


def flight_timeline_utc(flights: DataFrame, time_zones: DataFrame, *keep: str) -> DataFrame:
    """Each flight with its scheduled and actual departure and arrival as instants.

    The scheduled departure is read as local time at the origin, with that
    date's daylight saving rules: a time that a clock change skips moves later
    by the skipped length, one that occurs twice means the earlier.  The other
    three follow from it by delays and the scheduled duration, so they cross
    midnight and time zones.  An instant is null when something it needs is
    missing or no valid time.  The session's time zone plays no part.  ``keep``
    columns are carried along.
    """
    zones = known_zones(time_zones, "origin")
    clock = F.when(F.col("crs_dep_time") >= 0, F.col("crs_dep_time"))
    local = F.try_make_timestamp_ntz(F.col("year"), F.col("month"), F.col("day_of_month"),
                                     F.floor(clock / 100).cast("int") % 24, clock % 100, F.lit(0))
    departure = F.unix_timestamp(F.convert_timezone(F.col("time_zone"), F.lit("UTC"), local))
    arrival = F.col("departure") + F.col("crs_elapsed_time") * 60
    return (flights.join(zones, "origin", "left").withColumn("departure", departure)
            .select("year", "month", "day_of_month", "carrier", "flight_num", "tail_num", "origin", "dest",
                    F.timestamp_seconds("departure").alias("sched_dep_utc"),
                    F.timestamp_seconds(F.col("departure") + F.col("dep_delay") * 60).alias("act_dep_utc"),
                    F.timestamp_seconds(arrival).alias("sched_arr_utc"),
                    F.timestamp_seconds(arrival + F.col("arr_delay") * 60).alias("act_arr_utc"), *keep))
