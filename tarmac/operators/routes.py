"""Routes and airport operations: route traffic, busiest routes, departure hours, taxi-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import departure_hour
from tarmac.operators.common import order_desc, pick_per_group, top_k_per_group


def route_traffic(flights: DataFrame) -> DataFrame:
    """(origin, dest, flights, cancelled, avg_arr_delay) per directed route."""
    return (flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
            .groupBy("origin", "dest")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("cancelled") == 1).alias("cancelled"),
                 F.avg("arr_delay").alias("avg_arr_delay")))


def top_routes_by_year(flights: DataFrame, k: int = 10) -> DataFrame:
    """(year, rank, origin, dest, flights): the k busiest directed routes of each year."""
    counts = (flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
              .groupBy("year", "origin", "dest").agg(F.count(F.lit(1)).alias("flights")))
    return (top_k_per_group(counts, ["year"], order_desc("flights", "origin", "dest"), k)
            .select("year", "rank", "origin", "dest", "flights"))


def busiest_departure_hour_by_airport(flights: DataFrame) -> DataFrame:
    """(origin, hour, departures): each origin's scheduled departure hour with the most departures."""
    per_hour = (flights.where(F.col("origin").isNotNull())
                .select("origin", departure_hour("crs_dep_time").alias("hour"))
                .groupBy("origin", "hour").agg(F.count(F.lit(1)).alias("departures")))
    return pick_per_group(per_hour, ["origin"], "hour", "departures", highest=True)


def taxi_out_by_airport_year(flights: DataFrame) -> DataFrame:
    """(origin, year, departures, avg_taxi_out, max_taxi_out): a congestion signal."""
    return (flights.where(F.col("origin").isNotNull() & F.col("taxi_out").isNotNull())
            .groupBy("origin", "year")
            .agg(F.count(F.lit(1)).alias("departures"),
                 (F.sum("taxi_out") / F.count(F.lit(1))).alias("avg_taxi_out"),
                 F.max("taxi_out").alias("max_taxi_out")))


def diversions_by_destination_year(flights: DataFrame) -> DataFrame:
    """(dest, year, flights, diverted, diversion_rate): flights pushed away from each destination.

    Every flight bound for the airport counts, cancelled ones included; the
    rate is diverted over all of them.
    """
    return (flights.where(F.col("dest").isNotNull())
            .groupBy("dest", "year")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("diverted") == 1).alias("diverted"))
            .withColumn("diversion_rate", F.col("diverted") / F.col("flights")))


def carrier_route_share_by_year(flights: DataFrame) -> DataFrame:
    """(origin, dest, year, carrier, flights, route_flights, share) per directed route and year.

    Flights are counted per (route, year, carrier) first; the route totals
    come from a window over those counts, whose partitions hold one row per
    carrier on the route, so a busy route never gathers its raw flights.
    """
    per_carrier = (flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull()
                                 & F.col("carrier").isNotNull())
                   .groupBy("origin", "dest", "year", "carrier")
                   .agg(F.count(F.lit(1)).alias("flights")))
    route = Window.partitionBy("origin", "dest", "year")
    return (per_carrier.withColumn("route_flights", F.sum("flights").over(route))
            .withColumn("share", F.col("flights") / F.col("route_flights")))


def schedule_padding_by_route(flights: DataFrame) -> DataFrame:
    """(origin, dest, year, flights, avg_scheduled_minutes, avg_actual_minutes, avg_padding).

    Padding is scheduled minus actual elapsed time, over flights where both
    are known; a growing padding on a route means its schedule absorbs
    delays that would otherwise show as late arrivals.
    """
    return (flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull()
                          & F.col("crs_elapsed_time").isNotNull() & F.col("actual_elapsed_time").isNotNull())
            .groupBy("origin", "dest", "year")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.sum("crs_elapsed_time").alias("_sched"), F.sum("actual_elapsed_time").alias("_actual"))
            .select("origin", "dest", "year", "flights",
                    (F.col("_sched") / F.col("flights")).alias("avg_scheduled_minutes"),
                    (F.col("_actual") / F.col("flights")).alias("avg_actual_minutes"),
                    ((F.col("_sched") - F.col("_actual")) / F.col("flights")).alias("avg_padding")))


# DuckDB statements over a view named flights that state each result independently.
ROUTE_TRAFFIC_SQL = """SELECT origin, dest, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE cancelled = 1)::BIGINT AS cancelled, avg(arr_delay) AS avg_arr_delay
FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY 1, 2"""

TOP_ROUTES_BY_YEAR_SQL = """WITH t AS (
  SELECT year, origin, dest, count(*)::BIGINT AS flights FROM flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY flights DESC, origin DESC, dest DESC)
       AS INTEGER) AS "rank", origin, dest, flights
FROM t QUALIFY "rank" <= 10"""

BUSIEST_DEPARTURE_HOUR_BY_AIRPORT_SQL = """WITH h AS (
  SELECT origin, CAST(((crs_dep_time // 100) % 24 + 24) % 24 AS INTEGER) AS hour,
         count(*)::BIGINT AS departures
  FROM flights WHERE origin IS NOT NULL GROUP BY 1, 2)
SELECT origin, hour, departures FROM h
QUALIFY row_number() OVER (PARTITION BY origin ORDER BY departures DESC, CAST(hour AS VARCHAR) DESC) = 1"""

TAXI_OUT_BY_AIRPORT_YEAR_SQL = """SELECT origin, year, count(*)::BIGINT AS departures,
       sum(taxi_out) / count(*) AS avg_taxi_out, max(taxi_out) AS max_taxi_out
FROM flights WHERE origin IS NOT NULL AND taxi_out IS NOT NULL GROUP BY 1, 2"""

DIVERSIONS_BY_DESTINATION_YEAR_SQL = """SELECT dest, year, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE diverted = 1)::BIGINT AS diverted,
       (count(*) FILTER (WHERE diverted = 1)) / count(*) AS diversion_rate
FROM flights WHERE dest IS NOT NULL GROUP BY 1, 2"""

SCHEDULE_PADDING_BY_ROUTE_SQL = """SELECT origin, dest, year, count(*)::BIGINT AS flights,
       avg(crs_elapsed_time) AS avg_scheduled_minutes, avg(actual_elapsed_time) AS avg_actual_minutes,
       avg(crs_elapsed_time - actual_elapsed_time) AS avg_padding
FROM flights
WHERE origin IS NOT NULL AND dest IS NOT NULL AND crs_elapsed_time IS NOT NULL
  AND actual_elapsed_time IS NOT NULL
GROUP BY 1, 2, 3"""

CARRIER_ROUTE_SHARE_BY_YEAR_SQL = """WITH c AS (
  SELECT origin, dest, year, carrier, count(*)::BIGINT AS flights FROM flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT *, (sum(flights) OVER (PARTITION BY origin, dest, year))::BIGINT AS route_flights,
       flights / sum(flights) OVER (PARTITION BY origin, dest, year) AS share
FROM c"""
