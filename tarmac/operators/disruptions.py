"""Days on which an airport's departures broke down."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.timeline import known_zones, local_date

LATE_MINUTES = 60
LEAST_LEGS = 5
DISRUPTED_SHARE = 0.25


def airport_disruption_episodes(legs: DataFrame, time_zones: DataFrame) -> DataFrame:
    """(airport, first_date, last_date, legs, cancelled_legs, late_legs): runs of disrupted local dates.

    A date is disrupted when the airport has at least five departures and a
    quarter of them are cancelled or an hour late.  A date without departures
    ends an episode.  Only one row per airport and date reaches the windows.
    """
    cancelled = F.col("cancelled") != 0
    late = ~cancelled & (F.unix_micros("act_dep") - F.unix_micros("sched_dep") >= LATE_MINUTES * 60_000_000)
    daily = (legs.join(known_zones(time_zones, "origin"), "origin")
             .groupBy(F.col("origin").alias("airport"), local_date(F.col("sched_dep"), F.col("time_zone")).alias("date"))
             .agg(F.count(F.lit(1)).alias("legs"), F.count_if(cancelled).alias("cancelled_legs"), F.count_if(late).alias("late_legs"))
             .where((F.col("legs") >= LEAST_LEGS)
                    & (F.col("cancelled_legs") + F.col("late_legs") >= DISRUPTED_SHARE * F.col("legs"))))
    # Consecutive dates less their number have the same value.
    episode = F.date_sub("date", F.row_number().over(Window.partitionBy("airport").orderBy("date")))
    return (daily.withColumn("episode", episode).groupBy("airport", "episode")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("legs").alias("legs"),
                 F.sum("cancelled_legs").alias("cancelled_legs"), F.sum("late_legs").alias("late_legs"))
            .drop("episode"))


# DuckDB statement over views named flight_legs and airport_time_zones that states the result independently.
AIRPORT_DISRUPTION_EPISODES_SQL = """WITH dated AS (
  SELECT origin AS airport, (sched_dep AT TIME ZONE time_zone)::DATE AS date, cancelled <> 0 AS off,
         cancelled = 0 AND coalesce(act_dep >= sched_dep + INTERVAL 60 minute, false) AS late
  FROM flight_legs JOIN airport_time_zones ON iata = origin WHERE time_zone IN (SELECT name FROM pg_timezone_names())),
bad AS (SELECT airport, date, count(*) AS legs, count(*) FILTER (WHERE off) AS cancelled_legs, count(*) FILTER (WHERE late) AS late_legs
        FROM dated GROUP BY 1, 2 HAVING count(*) >= 5 AND 4 * count(*) FILTER (WHERE off OR late) >= count(*)),
marked AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY airport ORDER BY date) AS episode
           FROM (SELECT *, lag(date) OVER (PARTITION BY airport ORDER BY date) IS DISTINCT FROM date - 1 AS fresh FROM bad))
SELECT airport, min(date) AS first_date, max(date) AS last_date, sum(legs)::BIGINT AS legs, sum(cancelled_legs)::BIGINT AS cancelled_legs,
       sum(late_legs)::BIGINT AS late_legs
FROM marked GROUP BY airport, episode"""
