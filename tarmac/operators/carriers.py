"""Carriers: carrier-caused delays, punctuality, cancellations and delay causes.

A carrier-caused delay is a flight with ``carrier_delay`` above 0 (null and 0
are not delays).  The carrier with a tenth of all rows is combined map-side
like every other key, so it never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.common import collapse_ties, delayed_flights, order_desc, top_k

CAUSE_COLUMNS = ("carrier_delay", "weather_delay", "nas_delay", "security_delay",
                 "late_aircraft_delay")
# Cancellation codes: A carrier, B weather, C national air system, D security.
CANCELLATION_CODES = (("by_carrier", "A"), ("by_weather", "B"), ("by_nas", "C"),
                      ("by_security", "D"))


def carrier_delay_stats(flights: DataFrame) -> DataFrame:
    """(carrier, delayed_flights, total_minutes, avg_delay) over carrier-caused delays."""
    return (delayed_flights(flights, "carrier").where(F.col("carrier").isNotNull())
            .groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("delayed_flights"),
                 F.sum("carrier_delay").alias("total_minutes"))
            .withColumn("avg_delay", F.col("total_minutes") / F.col("delayed_flights")))


def top_delayed_carriers(flights: DataFrame, k: int = 10,
                         stats: DataFrame | None = None) -> DataFrame:
    """(rank, carrier, delayed_flights, total_minutes) ranked by delayed flights."""
    s = stats if stats is not None else carrier_delay_stats(flights)
    return (top_k(s, order_desc("delayed_flights", "carrier"), k)
            .select("rank", "carrier", "delayed_flights", "total_minutes"))


def top_delayed_carriers_collapsed(flights: DataFrame, k: int = 10,
                                   stats: DataFrame | None = None) -> DataFrame:
    """As :func:`top_delayed_carriers`, one carrier (the greatest code) per distinct count."""
    s = stats if stats is not None else carrier_delay_stats(flights)
    collapsed = collapse_ties(s, [], "delayed_flights", ["carrier"], carry=["total_minutes"])
    return (top_k(collapsed, [F.col("delayed_flights").desc()], k)
            .select("rank", "carrier", "delayed_flights", "total_minutes"))


def worst_average_carrier(flights: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """(carrier, avg_delay): the highest mean carrier delay; greatest code on ties; no rows when none."""
    s = stats if stats is not None else carrier_delay_stats(flights)
    return top_k(s, order_desc("avg_delay", "carrier"), 1).select("carrier", "avg_delay")


def carrier_on_time_by_month(flights: DataFrame) -> DataFrame:
    """(carrier, year, month, flights, on_time, on_time_rate); on time = under 15 minutes late."""
    on_time = ((F.col("cancelled") == 0) & (F.col("diverted") == 0)
               & F.col("arr_delay").isNotNull() & (F.col("arr_delay") < 15))
    return (flights.where(F.col("carrier").isNotNull() & F.col("month").isNotNull())
            .groupBy("carrier", "year", "month")
            .agg(F.count(F.lit(1)).alias("flights"), F.count_if(on_time).alias("on_time"))
            .withColumn("on_time_rate", F.col("on_time") / F.col("flights")))


def cancellations_by_carrier_year(flights: DataFrame) -> DataFrame:
    """(carrier, year, flights, cancelled, cancel_rate, by_carrier, by_weather, by_nas, by_security)."""
    cancelled = F.col("cancelled") == 1
    by_code = [F.count_if(cancelled & (F.col("cancellation_code") == code)).alias(name)
               for name, code in CANCELLATION_CODES]
    return (flights.where(F.col("carrier").isNotNull())
            .groupBy("carrier", "year")
            .agg(F.count(F.lit(1)).alias("flights"), F.count_if(cancelled).alias("cancelled"), *by_code)
            .select("carrier", "year", "flights", "cancelled",
                    (F.col("cancelled") / F.col("flights")).alias("cancel_rate"),
                    *[name for name, _ in CANCELLATION_CODES]))


def delay_cause_minutes_by_carrier_year(flights: DataFrame) -> DataFrame:
    """(carrier, year, reported, <cause>_minutes...) over rows reporting any cause."""
    any_cause = F.coalesce(*[F.col(c) for c in CAUSE_COLUMNS]).isNotNull()
    names = ["carrier_minutes", "weather_minutes", "nas_minutes", "security_minutes",
             "late_aircraft_minutes"]
    return (flights.where(F.col("carrier").isNotNull() & any_cause)
            .groupBy("carrier", "year")
            .agg(F.count(F.lit(1)).alias("reported"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n)
                   for c, n in zip(CAUSE_COLUMNS, names)]))


# DuckDB statements over a view named flights that state each result independently.
_STATS = """stats AS (
  SELECT carrier, count(*)::BIGINT AS delayed_flights, sum(carrier_delay)::BIGINT AS total_minutes,
         sum(carrier_delay) / count(*) AS avg_delay
  FROM flights WHERE carrier IS NOT NULL AND carrier_delay > 0 GROUP BY carrier)"""

CARRIER_DELAY_STATS_SQL = f"""WITH {_STATS} SELECT * FROM stats"""

TOP_DELAYED_CARRIERS_SQL = f"""WITH {_STATS}
SELECT CAST(row_number() OVER (ORDER BY delayed_flights DESC, carrier DESC) AS INTEGER) AS "rank",
       carrier, delayed_flights, total_minutes
FROM stats QUALIFY "rank" <= 10"""

TOP_DELAYED_CARRIERS_COLLAPSED_SQL = f"""WITH {_STATS}, c AS (
  SELECT delayed_flights, max(carrier) AS carrier FROM stats GROUP BY delayed_flights)
SELECT CAST(row_number() OVER (ORDER BY c.delayed_flights DESC) AS INTEGER) AS "rank",
       c.carrier, c.delayed_flights, s.total_minutes
FROM c JOIN stats s ON s.carrier = c.carrier QUALIFY "rank" <= 10"""

WORST_AVERAGE_CARRIER_SQL = f"""WITH {_STATS}
SELECT carrier, avg_delay FROM stats ORDER BY avg_delay DESC, carrier DESC LIMIT 1"""

CARRIER_ON_TIME_BY_MONTH_SQL = """SELECT carrier, year, month, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND arr_delay < 15)::BIGINT AS on_time,
       count(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND arr_delay < 15) / count(*)
         AS on_time_rate
FROM flights WHERE carrier IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3"""

CANCELLATIONS_BY_CARRIER_YEAR_SQL = """SELECT carrier, year, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE cancelled = 1)::BIGINT AS cancelled,
       count(*) FILTER (WHERE cancelled = 1) / count(*) AS cancel_rate,
       count(*) FILTER (WHERE cancelled = 1 AND cancellation_code = 'A')::BIGINT AS by_carrier,
       count(*) FILTER (WHERE cancelled = 1 AND cancellation_code = 'B')::BIGINT AS by_weather,
       count(*) FILTER (WHERE cancelled = 1 AND cancellation_code = 'C')::BIGINT AS by_nas,
       count(*) FILTER (WHERE cancelled = 1 AND cancellation_code = 'D')::BIGINT AS by_security
FROM flights WHERE carrier IS NOT NULL GROUP BY 1, 2"""

DELAY_CAUSE_MINUTES_BY_CARRIER_YEAR_SQL = """SELECT carrier, year, count(*)::BIGINT AS reported,
       coalesce(sum(carrier_delay), 0)::BIGINT AS carrier_minutes,
       coalesce(sum(weather_delay), 0)::BIGINT AS weather_minutes,
       coalesce(sum(nas_delay), 0)::BIGINT AS nas_minutes,
       coalesce(sum(security_delay), 0)::BIGINT AS security_minutes,
       coalesce(sum(late_aircraft_delay), 0)::BIGINT AS late_aircraft_minutes
FROM flights
WHERE carrier IS NOT NULL AND (carrier_delay IS NOT NULL OR weather_delay IS NOT NULL
      OR nas_delay IS NOT NULL OR security_delay IS NOT NULL OR late_aircraft_delay IS NOT NULL)
GROUP BY 1, 2"""
