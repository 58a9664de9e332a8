"""Weather delays by airport and city.

A weather-delayed flight has ``weather_delay`` above 0.  Counts are of
flights, not minutes, at both ends of the flight.  The airport list is a
small dimension and is broadcast only after its size has been checked;
flight counts are reduced to one row per airport before they meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.common import (
    airport_visits,
    broadcast_if_bounded,
    collapse_ties,
    delayed_flights,
    order_desc,
    top_k,
)
from tarmac.operators.traffic import _AIRPORT_LIST
from tarmac.sources.registry import ingest_airports


def weather_delay_by_airport(flights: DataFrame) -> DataFrame:
    """(airport, weather_delays): weather-delayed flights touching each airport."""
    return (airport_visits(delayed_flights(flights, "weather"))
            .groupBy("airport").agg(F.count(F.lit(1)).alias("weather_delays")))


def airport_weather_cities(flights: DataFrame, airports_raw: DataFrame) -> DataFrame:
    """(airport, city, state, weather_delays) for every listed airport with a city, 0 when none.

    Counts at codes that are not listed, or listed without a city, are dropped.
    """
    cities = (ingest_airports(airports_raw).where(F.col("city").isNotNull())
              .select(F.col("iata").alias("airport"), "city", "state"))
    counts = weather_delay_by_airport(flights)
    return (cities.join(counts, "airport", "left")
            .select("airport", "city", "state",
                    F.coalesce(F.col("weather_delays"), F.lit(0)).cast("bigint").alias("weather_delays")))


def _labelled(flights: DataFrame | None, airports_raw: DataFrame | None,
              cities: DataFrame | None = None) -> DataFrame:
    base = cities if cities is not None else airport_weather_cities(flights, airports_raw)
    return base.withColumn("city_label", F.translate("city", " ", "-"))


def top_weather_airports(flights: DataFrame | None, airports_raw: DataFrame | None, k: int = 10,
                         cities: DataFrame | None = None) -> DataFrame:
    """(rank, city_label, airport, weather_delays): airports ranked, each shown with its city.

    A city with two airports can appear twice; spaces in the label become
    hyphens.  ``cities`` may pass a stored :func:`airport_weather_cities` result.
    """
    return (top_k(_labelled(flights, airports_raw, cities),
                  order_desc("weather_delays", "city_label", "airport"), k)
            .select("rank", "city_label", "airport", "weather_delays"))


def top_weather_airports_collapsed(flights: DataFrame, airports_raw: DataFrame,
                                   k: int = 10) -> DataFrame:
    """As :func:`top_weather_airports`, one airport per distinct count (greatest label, code)."""
    collapsed = collapse_ties(_labelled(flights, airports_raw), [], "weather_delays",
                              ["city_label", "airport"])
    return (top_k(collapsed, [F.col("weather_delays").desc()], k)
            .select("rank", "city_label", "airport", "weather_delays"))


def top_weather_cities(flights: DataFrame, airports_raw: DataFrame, k: int = 10) -> DataFrame:
    """(rank, city, state, weather_delays): cities ranked after adding up their airports.

    Namesake cities in different states stay apart.
    """
    per_city = (airport_weather_cities(flights, airports_raw)
                .groupBy("city", "state").agg(F.sum("weather_delays").alias("weather_delays")))
    return (top_k(per_city, order_desc("weather_delays", "city", "state"), k)
            .select("rank", "city", "state", "weather_delays"))


def weather_delay_minutes_by_city(flights: DataFrame, airports_raw: DataFrame) -> DataFrame:
    """(city, state, delayed_departures, weather_minutes), attributed to the origin only."""
    per_origin = (flights.where((F.col("weather_delay") > 0) & F.col("origin").isNotNull())
                  .groupBy("origin")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("weather_delay").alias("m")))
    cities = (ingest_airports(airports_raw).where(F.col("city").isNotNull())
              .select(F.col("iata").alias("origin"), "city", "state"))
    return (per_origin.join(broadcast_if_bounded(cities, probe=airports_raw), "origin")
            .groupBy("city", "state")
            .agg(F.sum("n").alias("delayed_departures"), F.sum("m").alias("weather_minutes")))


# DuckDB statements over views named flights and airports that state each result independently.
_WEATHER = f"""{_AIRPORT_LIST}, wv AS (
  SELECT origin AS airport FROM flights WHERE weather_delay > 0 AND origin IS NOT NULL
  UNION ALL
  SELECT dest FROM flights WHERE weather_delay > 0 AND dest IS NOT NULL),
wc AS (SELECT airport, count(*) AS n FROM wv GROUP BY airport),
cities AS (
  SELECT l.iata AS airport, l.city, l.state, coalesce(wc.n, 0)::BIGINT AS weather_delays,
         replace(l.city, ' ', '-') AS city_label
  FROM airport_list l LEFT JOIN wc ON wc.airport = l.iata WHERE l.city IS NOT NULL)"""

WEATHER_DELAY_BY_AIRPORT_SQL = """SELECT airport, count(*)::BIGINT AS weather_delays FROM (
  SELECT origin AS airport FROM flights WHERE weather_delay > 0 AND origin IS NOT NULL
  UNION ALL
  SELECT dest FROM flights WHERE weather_delay > 0 AND dest IS NOT NULL) GROUP BY airport"""

AIRPORT_WEATHER_CITIES_SQL = f"""WITH {_WEATHER}
SELECT airport, city, state, weather_delays FROM cities"""

TOP_WEATHER_AIRPORTS_SQL = f"""WITH {_WEATHER}
SELECT CAST(row_number() OVER (ORDER BY weather_delays DESC, city_label DESC, airport DESC)
       AS INTEGER) AS "rank", city_label, airport, weather_delays
FROM cities QUALIFY "rank" <= 10"""

TOP_WEATHER_AIRPORTS_COLLAPSED_SQL = f"""WITH {_WEATHER}, c AS (
  SELECT weather_delays, max((city_label, airport)) AS w FROM cities GROUP BY weather_delays)
SELECT CAST(row_number() OVER (ORDER BY weather_delays DESC) AS INTEGER) AS "rank",
       w[1] AS city_label, w[2] AS airport, weather_delays
FROM c QUALIFY "rank" <= 10"""

TOP_WEATHER_CITIES_SQL = f"""WITH {_WEATHER}, pc AS (
  SELECT city, state, sum(weather_delays)::BIGINT AS weather_delays FROM cities GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY weather_delays DESC, city DESC, state DESC) AS INTEGER)
       AS "rank", city, state, weather_delays
FROM pc QUALIFY "rank" <= 10"""

WEATHER_DELAY_MINUTES_BY_CITY_SQL = f"""WITH {_AIRPORT_LIST}
SELECT l.city, l.state, count(*)::BIGINT AS delayed_departures,
       sum(f.weather_delay)::BIGINT AS weather_minutes
FROM flights f JOIN airport_list l ON l.iata = f.origin
WHERE f.weather_delay > 0 AND l.city IS NOT NULL GROUP BY 1, 2"""
