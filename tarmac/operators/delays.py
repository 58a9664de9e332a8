"""Departure delay by time bucket: the best and worst times to fly.

Means are always the overall sum divided by the overall count, never a mean
of partial means, so results do not depend on how the input is split.
Early (negative) and zero delays count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import departure_hour
from tarmac.operators.common import complete_rows, pick_per_group

DIMENSIONS = ("month", "day_of_week", "hour")


def _sum_count_mean(value: str) -> list[Column]:
    return [F.sum(value).alias("total_delay"), F.count(F.lit(1)).alias("flights")]


def _with_mean(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_delay", F.col("total_delay") / F.col("flights"))


def delay_by_month(flights: DataFrame) -> DataFrame:
    """(month, total_delay, flights, avg_delay), all years pooled."""
    return _with_mean(complete_rows(flights, "month", "dep_delay")
                      .groupBy("month").agg(*_sum_count_mean("dep_delay")))


def delay_by_day_of_week(flights: DataFrame) -> DataFrame:
    """(day_of_week, total_delay, flights, avg_delay); 1 = Monday."""
    return _with_mean(complete_rows(flights, "day_of_week", "dep_delay")
                      .groupBy("day_of_week").agg(*_sum_count_mean("dep_delay")))


def delay_by_hour(flights: DataFrame) -> DataFrame:
    """(hour, total_delay, flights, avg_delay) by hour of actual departure."""
    return _with_mean(complete_rows(flights, "dep_time", "dep_delay")
                      .select(departure_hour("dep_time").alias("hour"), "dep_delay")
                      .groupBy("hour").agg(*_sum_count_mean("dep_delay")))


def delay_observations(flights: DataFrame, *keep: str) -> DataFrame:
    """(*keep, dimension, bucket, dep_delay): up to three observations per flight with a delay.

    The fan-out is a generator fused with the scan, so the three groupings
    share one scan and one shuffle.
    """
    buckets = F.array(
        F.struct(F.lit("month").alias("dimension"), F.col("month").alias("bucket")),
        F.struct(F.lit("day_of_week").alias("dimension"), F.col("day_of_week").alias("bucket")),
        F.struct(F.lit("hour").alias("dimension"), departure_hour("dep_time").alias("bucket")),
    )
    return (flights.where(F.col("dep_delay").isNotNull())
            .select(*keep, "dep_delay", F.explode(buckets).alias("_b"))
            .select(*keep, "_b.dimension", "_b.bucket", "dep_delay")
            .where(F.col("bucket").isNotNull()))


def delay_profile(flights: DataFrame) -> DataFrame:
    """(dimension, bucket, total_delay, flights, avg_delay) for all month, weekday and hour buckets."""
    return _with_mean(delay_observations(flights)
                      .groupBy("dimension", "bucket").agg(*_sum_count_mean("dep_delay")))


def delay_profile_by_year(flights: DataFrame) -> DataFrame:
    """(year, dimension, bucket, total_delay, flights, avg_delay)."""
    return _with_mean(delay_observations(flights, "year")
                      .groupBy("year", "dimension", "bucket").agg(*_sum_count_mean("dep_delay")))


def best_time_to_fly(flights: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """(dimension, bucket, avg_delay): the lowest-mean bucket of each dimension."""
    p = profile if profile is not None else delay_profile(flights)
    return pick_per_group(p, ["dimension"], "bucket", "avg_delay", highest=False)


def worst_time_to_fly(flights: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """(dimension, bucket, avg_delay): the highest-mean bucket of each dimension."""
    p = profile if profile is not None else delay_profile(flights)
    return pick_per_group(p, ["dimension"], "bucket", "avg_delay", highest=True)


def best_hour_by_origin(flights: DataFrame) -> DataFrame:
    """(origin, hour, flights, avg_delay): each origin's departure hour with the lowest mean delay."""
    per_hour = _with_mean(
        flights.where(F.col("origin").isNotNull() & F.col("dep_time").isNotNull()
                      & F.col("dep_delay").isNotNull())
        .select("origin", departure_hour("dep_time").alias("hour"), "dep_delay")
        .groupBy("origin", "hour").agg(*_sum_count_mean("dep_delay")))
    return (pick_per_group(per_hour, ["origin"], "hour", "avg_delay", highest=False, carry=["flights"])
            .select("origin", "hour", "flights", "avg_delay"))


def origin_delay_by_year(flights: DataFrame) -> DataFrame:
    """(origin, year, departures, avg_dep_delay, late_share): late means 15 or more minutes."""
    return (flights.where(F.col("origin").isNotNull() & F.col("dep_delay").isNotNull())
            .groupBy("origin", "year")
            .agg(F.count(F.lit(1)).alias("departures"),
                 F.sum("dep_delay").alias("_sum"),
                 F.count_if(F.col("dep_delay") >= 15).alias("_late"))
            .select("origin", "year", "departures",
                    (F.col("_sum") / F.col("departures")).alias("avg_dep_delay"),
                    (F.col("_late") / F.col("departures")).alias("late_share")))



# The five stated causes of delay minutes on a flight record.
DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")


def late_aircraft_delay_share_by_airport(flights: DataFrame) -> DataFrame:
    """(origin, year, delayed_departures, cause_minutes, late_aircraft_minutes, late_aircraft_share).

    Over departures whose cause minutes are all stated and add up to more
    than zero, the share of those minutes stated as late-aircraft delay: the
    part of an airport's delay that arrived with the aircraft rather than
    being made there.
    """
    stated = F.lit(True)
    for cause in DELAY_CAUSES:
        stated = stated & F.col(f"{cause}_delay").isNotNull()
    total = sum((F.col(f"{cause}_delay") for cause in DELAY_CAUSES[1:]), F.col(f"{DELAY_CAUSES[0]}_delay"))
    return (flights.where(F.col("origin").isNotNull() & stated)
            .select("origin", "year", total.cast("bigint").alias("minutes"),
                    F.col("late_aircraft_delay").cast("bigint").alias("late"))
            .where(F.col("minutes") > 0)
            .groupBy("origin", "year")
            .agg(F.count(F.lit(1)).alias("delayed_departures"), F.sum("minutes").alias("cause_minutes"),
                 F.sum("late").alias("late_aircraft_minutes"))
            .withColumn("late_aircraft_share", F.col("late_aircraft_minutes") / F.col("cause_minutes")))

# DuckDB statements over a view named flights that state each result independently.
_HOUR = "CAST(((dep_time // 100) % 24 + 24) % 24 AS INTEGER)"

_OBSERVATIONS = f"""obs AS (
  SELECT year, 'month' AS dimension, month AS bucket, dep_delay FROM flights
  WHERE dep_delay IS NOT NULL AND month IS NOT NULL
  UNION ALL
  SELECT year, 'day_of_week', day_of_week, dep_delay FROM flights
  WHERE dep_delay IS NOT NULL AND day_of_week IS NOT NULL
  UNION ALL
  SELECT year, 'hour', {_HOUR}, dep_delay FROM flights
  WHERE dep_delay IS NOT NULL AND dep_time IS NOT NULL)"""

_PROFILE = f"""{_OBSERVATIONS}, profile AS (
  SELECT dimension, bucket, sum(dep_delay)::BIGINT AS total_delay, count(*)::BIGINT AS flights,
         sum(dep_delay) / count(*) AS avg_delay
  FROM obs GROUP BY 1, 2)"""

DELAY_BY_MONTH_SQL = """SELECT month, sum(dep_delay)::BIGINT AS total_delay, count(*)::BIGINT AS flights,
       sum(dep_delay) / count(*) AS avg_delay
FROM flights WHERE dep_delay IS NOT NULL AND month IS NOT NULL GROUP BY month"""

DELAY_BY_DAY_OF_WEEK_SQL = """SELECT day_of_week, sum(dep_delay)::BIGINT AS total_delay,
       count(*)::BIGINT AS flights, sum(dep_delay) / count(*) AS avg_delay
FROM flights WHERE dep_delay IS NOT NULL AND day_of_week IS NOT NULL GROUP BY day_of_week"""

DELAY_BY_HOUR_SQL = f"""SELECT {_HOUR} AS hour, sum(dep_delay)::BIGINT AS total_delay,
       count(*)::BIGINT AS flights, sum(dep_delay) / count(*) AS avg_delay
FROM flights WHERE dep_delay IS NOT NULL AND dep_time IS NOT NULL GROUP BY 1"""

DELAY_PROFILE_SQL = f"""WITH {_PROFILE}
SELECT dimension, bucket, total_delay, flights, avg_delay FROM profile"""

DELAY_PROFILE_BY_YEAR_SQL = f"""WITH {_OBSERVATIONS}
SELECT year, dimension, bucket, sum(dep_delay)::BIGINT AS total_delay, count(*)::BIGINT AS flights,
       sum(dep_delay) / count(*) AS avg_delay
FROM obs GROUP BY 1, 2, 3"""

BEST_TIME_TO_FLY_SQL = f"""WITH {_PROFILE}
SELECT dimension, bucket, avg_delay FROM profile
QUALIFY row_number() OVER (PARTITION BY dimension
                           ORDER BY avg_delay ASC, CAST(bucket AS VARCHAR) DESC) = 1"""

WORST_TIME_TO_FLY_SQL = f"""WITH {_PROFILE}
SELECT dimension, bucket, avg_delay FROM profile
QUALIFY row_number() OVER (PARTITION BY dimension
                           ORDER BY avg_delay DESC, CAST(bucket AS VARCHAR) DESC) = 1"""

BEST_HOUR_BY_ORIGIN_SQL = f"""WITH h AS (
  SELECT origin, {_HOUR} AS hour, count(*)::BIGINT AS flights, sum(dep_delay) / count(*) AS avg_delay
  FROM flights WHERE origin IS NOT NULL AND dep_time IS NOT NULL AND dep_delay IS NOT NULL
  GROUP BY 1, 2)
SELECT origin, hour, flights, avg_delay FROM h
QUALIFY row_number() OVER (PARTITION BY origin ORDER BY avg_delay ASC, CAST(hour AS VARCHAR) DESC) = 1"""

ORIGIN_DELAY_BY_YEAR_SQL = """SELECT origin, year, count(*)::BIGINT AS departures,
       sum(dep_delay) / count(*) AS avg_dep_delay,
       count(*) FILTER (WHERE dep_delay >= 15) / count(*) AS late_share
FROM flights WHERE origin IS NOT NULL AND dep_delay IS NOT NULL GROUP BY 1, 2"""

LATE_AIRCRAFT_DELAY_SHARE_BY_AIRPORT_SQL = """WITH d AS (
  SELECT origin, year,
         (carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay)::BIGINT AS minutes,
         late_aircraft_delay::BIGINT AS late
  FROM flights
  WHERE origin IS NOT NULL AND carrier_delay IS NOT NULL AND weather_delay IS NOT NULL
    AND nas_delay IS NOT NULL AND security_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL)
SELECT origin, year, count(*)::BIGINT AS delayed_departures, sum(minutes)::BIGINT AS cause_minutes,
       sum(late)::BIGINT AS late_aircraft_minutes, sum(late) / sum(minutes) AS late_aircraft_share
FROM d WHERE minutes > 0 GROUP BY 1, 2"""
