"""Airport traffic: visits (departures plus arrivals) and rankings of airports.

A flight counts once at its origin and once at its destination; a null end
is skipped; cancelled, diverted and repeated rows all count.  Every count is
a partial-then-final aggregation, so the hub that holds a large share of all
visits is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import ERA_AFTER, ERA_BEFORE, ERA_SPLIT_YEAR, era
from tarmac.operators.common import (
    airport_visits,
    broadcast_if_bounded,
    collapse_ties,
    order_desc,
    top_k,
    top_k_per_group,
)
from tarmac.sources.registry import ingest_airports


def airport_traffic(flights: DataFrame) -> DataFrame:
    """(airport, visits) over all time."""
    return airport_visits(flights).groupBy("airport").agg(F.count(F.lit(1)).alias("visits"))


def airport_traffic_by_era(flights: DataFrame, split_year: int = ERA_SPLIT_YEAR) -> DataFrame:
    """(era, airport, visits): 'before' the split year and 'on_or_after' it."""
    return (airport_visits(flights.withColumn("era", era("year", split_year)), "era")
            .groupBy("era", "airport").agg(F.count(F.lit(1)).alias("visits")))


def airport_traffic_by_month(flights: DataFrame) -> DataFrame:
    """(month, airport, visits), all years pooled; flights without a month are left out."""
    return (airport_visits(flights.where(F.col("month").isNotNull()), "month")
            .groupBy("month", "airport").agg(F.count(F.lit(1)).alias("visits")))


def top_airports(flights: DataFrame, k: int = 10) -> DataFrame:
    """(rank, airport, visits): the k busiest airports, code descending on ties."""
    return (top_k(airport_traffic(flights), order_desc("visits", "airport"), k)
            .select("rank", "airport", "visits"))


def top_airports_by_era(flights: DataFrame | None, k: int = 10,
                        split_year: int = ERA_SPLIT_YEAR, by_era: DataFrame | None = None) -> DataFrame:
    """(era, rank, airport, visits): the k busiest airports of each era.

    ``by_era`` may pass a stored :func:`airport_traffic_by_era` result instead of flights.
    """
    counts = by_era if by_era is not None else airport_traffic_by_era(flights, split_year)
    return (top_k_per_group(counts, ["era"], order_desc("visits", "airport"), k)
            .select("era", "rank", "airport", "visits"))


def top_airports_by_era_collapsed(flights: DataFrame, k: int = 10,
                                  split_year: int = ERA_SPLIT_YEAR) -> DataFrame:
    """As :func:`top_airports_by_era`, but airports with equal visits collapse to the greatest code."""
    collapsed = collapse_ties(airport_traffic_by_era(flights, split_year), ["era"], "visits", ["airport"])
    return (top_k_per_group(collapsed, ["era"], [F.col("visits").desc()], k)
            .select("era", "rank", "airport", "visits"))


def top_airports_by_month(flights: DataFrame | None, k: int = 100,
                          by_month: DataFrame | None = None) -> DataFrame:
    """(month, rank, airport, visits): the k busiest airports of each calendar month.

    ``by_month`` may pass a stored :func:`airport_traffic_by_month` result instead of flights.
    """
    counts = by_month if by_month is not None else airport_traffic_by_month(flights)
    return (top_k_per_group(counts, ["month"], order_desc("visits", "airport"), k)
            .select("month", "rank", "airport", "visits"))


def top_airports_by_month_collapsed(flights: DataFrame, k: int = 100) -> DataFrame:
    """As :func:`top_airports_by_month`, one airport (the greatest code) per distinct count."""
    collapsed = collapse_ties(airport_traffic_by_month(flights), ["month"], "visits", ["airport"])
    return (top_k_per_group(collapsed, ["month"], [F.col("visits").desc()], k)
            .select("month", "rank", "airport", "visits"))


def hub_rank_change(flights: DataFrame, k: int = 10,
                    split_year: int = ERA_SPLIT_YEAR) -> DataFrame:
    """(airport, rank_before, rank_after, rank_change) for airports in either era's top k.

    A null rank means outside that era's list; the change is before minus
    after, so a positive value means the airport climbed.
    """
    ranked = top_airports_by_era(flights, k, split_year)
    return (ranked.groupBy("airport")
            .agg(F.min(F.when(F.col("era") == ERA_BEFORE, F.col("rank"))).alias("rank_before"),
                 F.min(F.when(F.col("era") == ERA_AFTER, F.col("rank"))).alias("rank_after"))
            .withColumn("rank_change", (F.col("rank_before") - F.col("rank_after")).cast("int")))


def hub_share_by_year(flights: DataFrame) -> DataFrame:
    """(year, airport, visits, share, rank): each airport's share of its year's visits."""
    counts = (airport_visits(flights, "year")
              .groupBy("year", "airport").agg(F.count(F.lit(1)).alias("visits")))
    by_year = Window.partitionBy("year")
    ranked = Window.partitionBy("year").orderBy(*order_desc("visits", "airport"))
    return (counts
            .withColumn("share", F.col("visits") / F.sum("visits").over(by_year))
            .withColumn("rank", F.row_number().over(ranked))
            .select("year", "airport", "visits", "share", "rank"))


def month_over_month_traffic_shift(flights: DataFrame) -> DataFrame:
    """(airport, month, visits, month_share, prev_visits, change) for all 12 months of every airport.

    One pivoting aggregation gives each airport its 12 monthly counts (0 when
    none), so no join is needed to fill empty months; month 12 precedes month 1.
    """
    months = list(range(1, 13))
    wide = (airport_visits(flights.where(F.col("month").isNotNull()), "month")
            .groupBy("airport").pivot("month", months).agg(F.count(F.lit(1)))
            .na.fill(0, [str(m) for m in months]))
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("month"),
                 F.col(str(m)).cast("bigint").alias("visits"),
                 F.col(str(12 if m == 1 else m - 1)).cast("bigint").alias("prev_visits"))
        for m in months]))
    long = wide.select("airport", rows.alias("_r")).select("airport", "_r.*")
    month_total = F.sum("visits").over(Window.partitionBy("month"))
    return (long
            .withColumn("month_share",
                        F.when(month_total > 0, F.col("visits") / month_total).otherwise(F.lit(0.0)))
            .withColumn("change", F.col("visits") - F.col("prev_visits"))
            .select("airport", "month", "visits", "month_share", "prev_visits", "change"))


def yearly_traffic_trend(flights: DataFrame) -> DataFrame:
    """(year, flights, prev_flights, change, growth): flights per year against the year before."""
    counts = flights.groupBy("year").agg(F.count(F.lit(1)).alias("flights"))
    w = Window.orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("flights").over(w))
    return (counts.withColumn("prev_flights", prev)
            .withColumn("change", F.col("flights") - F.col("prev_flights"))
            .withColumn("growth", F.col("change") / F.col("prev_flights"))
            .select("year", "flights", "prev_flights", "change", "growth"))


def _airport_states(airports_raw: DataFrame) -> DataFrame:
    states = ingest_airports(airports_raw).select(F.col("iata").alias("airport"), "state")
    return broadcast_if_bounded(states, probe=airports_raw)


def monthly_top_airports_with_state(flights: DataFrame | None, airports_raw: DataFrame, k: int = 100,
                                    by_month: DataFrame | None = None) -> DataFrame:
    """(month, rank, airport, state, visits): each month's top k with the airport's state.

    An airport missing from the list keeps a null state.
    """
    return (top_airports_by_month(flights, k, by_month)
            .join(_airport_states(airports_raw), "airport", "left")
            .select("month", "rank", "airport", "state", "visits"))


def state_traffic_by_month(flights: DataFrame | None, airports_raw: DataFrame, k: int = 100,
                           by_month: DataFrame | None = None) -> DataFrame:
    """(month, state, visits): visits summed per state over each month's top k airports."""
    return (monthly_top_airports_with_state(flights, airports_raw, k, by_month)
            .where(F.col("state").isNotNull())
            .groupBy("month", "state").agg(F.sum("visits").alias("visits")))


def state_traffic_by_month_all(flights: DataFrame, airports_raw: DataFrame) -> DataFrame:
    """(month, state, visits) over all listed airports; unlisted or stateless codes are dropped.

    Traffic is reduced to (month, airport) before the join with the list.
    """
    return (airport_traffic_by_month(flights)
            .join(_airport_states(airports_raw).where(F.col("state").isNotNull()), "airport")
            .groupBy("month", "state").agg(F.sum("visits").alias("visits")))


# DuckDB statements over views named flights and airports that state each result independently.
_VISITS = """visits AS (
  SELECT origin AS airport, year, month FROM flights WHERE origin IS NOT NULL
  UNION ALL
  SELECT dest AS airport, year, month FROM flights WHERE dest IS NOT NULL)"""

_AIRPORT_LIST = """airport_list AS (
  SELECT iata, city, state FROM (
    SELECT iata, CASE WHEN city = 'NA' THEN NULL ELSE city END AS city,
           CASE WHEN state = 'NA' THEN NULL ELSE state END AS state
    FROM airports WHERE iata IS NOT NULL AND iata <> 'NA')
  QUALIFY row_number() OVER (PARTITION BY iata ORDER BY city DESC NULLS LAST,
                                                       state DESC NULLS LAST) = 1)"""

AIRPORT_TRAFFIC_SQL = f"""WITH {_VISITS}
SELECT airport, count(*)::BIGINT AS visits FROM visits GROUP BY airport"""

AIRPORT_TRAFFIC_BY_ERA_SQL = f"""WITH {_VISITS}
SELECT CASE WHEN year < 1998 THEN 'before' ELSE 'on_or_after' END AS era, airport,
       count(*)::BIGINT AS visits
FROM visits GROUP BY 1, 2"""

AIRPORT_TRAFFIC_BY_MONTH_SQL = f"""WITH {_VISITS}
SELECT month, airport, count(*)::BIGINT AS visits FROM visits WHERE month IS NOT NULL GROUP BY 1, 2"""

TOP_AIRPORTS_SQL = f"""WITH {_VISITS}, t AS (
  SELECT airport, count(*)::BIGINT AS visits FROM visits GROUP BY airport)
SELECT CAST(row_number() OVER (ORDER BY visits DESC, airport DESC) AS INTEGER) AS "rank",
       airport, visits
FROM t QUALIFY "rank" <= 10"""

TOP_AIRPORTS_BY_ERA_SQL = f"""WITH {_VISITS}, t AS (
  SELECT CASE WHEN year < 1998 THEN 'before' ELSE 'on_or_after' END AS era, airport,
         count(*)::BIGINT AS visits FROM visits GROUP BY 1, 2)
SELECT era, CAST(row_number() OVER (PARTITION BY era ORDER BY visits DESC, airport DESC) AS INTEGER)
       AS "rank", airport, visits
FROM t QUALIFY "rank" <= 10"""

TOP_AIRPORTS_BY_ERA_COLLAPSED_SQL = f"""WITH {_VISITS}, t AS (
  SELECT CASE WHEN year < 1998 THEN 'before' ELSE 'on_or_after' END AS era, airport,
         count(*)::BIGINT AS visits FROM visits GROUP BY 1, 2),
c AS (SELECT era, visits, max(airport) AS airport FROM t GROUP BY era, visits)
SELECT era, CAST(row_number() OVER (PARTITION BY era ORDER BY visits DESC) AS INTEGER) AS "rank",
       airport, visits
FROM c QUALIFY "rank" <= 10"""

TOP_AIRPORTS_BY_MONTH_SQL = f"""WITH {_VISITS}, t AS (
  SELECT month, airport, count(*)::BIGINT AS visits FROM visits WHERE month IS NOT NULL GROUP BY 1, 2)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY visits DESC, airport DESC)
       AS INTEGER) AS "rank", airport, visits
FROM t QUALIFY "rank" <= 100"""

TOP_AIRPORTS_BY_MONTH_COLLAPSED_SQL = f"""WITH {_VISITS}, t AS (
  SELECT month, airport, count(*)::BIGINT AS visits FROM visits WHERE month IS NOT NULL GROUP BY 1, 2),
c AS (SELECT month, visits, max(airport) AS airport FROM t GROUP BY month, visits)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY visits DESC) AS INTEGER) AS "rank",
       airport, visits
FROM c QUALIFY "rank" <= 100"""

HUB_RANK_CHANGE_SQL = f"""WITH {_VISITS}, t AS (
  SELECT CASE WHEN year < 1998 THEN 'before' ELSE 'on_or_after' END AS era, airport,
         count(*)::BIGINT AS visits FROM visits GROUP BY 1, 2),
r AS (SELECT era, airport,
             row_number() OVER (PARTITION BY era ORDER BY visits DESC, airport DESC) AS rk
      FROM t QUALIFY rk <= 10)
SELECT airport,
       CAST(min(rk) FILTER (WHERE era = 'before') AS INTEGER) AS rank_before,
       CAST(min(rk) FILTER (WHERE era = 'on_or_after') AS INTEGER) AS rank_after,
       CAST(min(rk) FILTER (WHERE era = 'before') - min(rk) FILTER (WHERE era = 'on_or_after')
            AS INTEGER) AS rank_change
FROM r GROUP BY airport"""

HUB_SHARE_BY_YEAR_SQL = f"""WITH {_VISITS}, t AS (
  SELECT year, airport, count(*)::BIGINT AS visits FROM visits GROUP BY 1, 2)
SELECT year, airport, visits, visits / sum(visits) OVER (PARTITION BY year) AS share,
       CAST(row_number() OVER (PARTITION BY year ORDER BY visits DESC, airport DESC) AS INTEGER)
       AS "rank"
FROM t"""

MONTH_OVER_MONTH_TRAFFIC_SHIFT_SQL = f"""WITH {_VISITS}, v AS (
  SELECT airport, month FROM visits WHERE month IS NOT NULL),
a AS (SELECT DISTINCT airport FROM v),
m AS (SELECT unnest(range(1, 13)) AS month),
c AS (SELECT airport, month, count(*) AS n FROM v GROUP BY 1, 2),
g AS (SELECT a.airport, m.month, coalesce(c.n, 0)::BIGINT AS visits
      FROM a CROSS JOIN m LEFT JOIN c ON c.airport = a.airport AND c.month = m.month),
tot AS (SELECT month, sum(visits) AS total FROM g GROUP BY month)
SELECT g.airport, CAST(g.month AS INTEGER) AS month, g.visits,
       CASE WHEN tot.total > 0 THEN g.visits / tot.total ELSE 0.0 END AS month_share,
       p.visits AS prev_visits, g.visits - p.visits AS change
FROM g JOIN tot ON tot.month = g.month
JOIN g AS p ON p.airport = g.airport AND p.month = CASE WHEN g.month = 1 THEN 12 ELSE g.month - 1 END"""

YEARLY_TRAFFIC_TREND_SQL = """WITH t AS (SELECT year, count(*)::BIGINT AS flights FROM flights GROUP BY year)
SELECT t.year, t.flights, p.flights AS prev_flights, t.flights - p.flights AS change,
       (t.flights - p.flights) / p.flights AS growth
FROM t LEFT JOIN t AS p ON p.year = t.year - 1"""

MONTHLY_TOP_AIRPORTS_WITH_STATE_SQL = f"""WITH {_VISITS}, {_AIRPORT_LIST}, t AS (
  SELECT month, airport, count(*)::BIGINT AS visits FROM visits WHERE month IS NOT NULL GROUP BY 1, 2),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY visits DESC, airport DESC)
             AS INTEGER) AS "rank", airport, visits FROM t QUALIFY "rank" <= 100)
SELECT r.month, r."rank", r.airport, l.state, r.visits
FROM r LEFT JOIN airport_list l ON l.iata = r.airport"""

STATE_TRAFFIC_BY_MONTH_SQL = f"""WITH {_VISITS}, {_AIRPORT_LIST}, t AS (
  SELECT month, airport, count(*)::BIGINT AS visits FROM visits WHERE month IS NOT NULL GROUP BY 1, 2),
r AS (SELECT month, airport, visits,
             row_number() OVER (PARTITION BY month ORDER BY visits DESC, airport DESC) AS rk
      FROM t QUALIFY rk <= 100)
SELECT r.month, l.state, sum(r.visits)::BIGINT AS visits
FROM r JOIN airport_list l ON l.iata = r.airport WHERE l.state IS NOT NULL GROUP BY 1, 2"""

STATE_TRAFFIC_BY_MONTH_ALL_SQL = f"""WITH {_VISITS}, {_AIRPORT_LIST}
SELECT v.month, l.state, count(*)::BIGINT AS visits
FROM visits v JOIN airport_list l ON l.iata = v.airport
WHERE v.month IS NOT NULL AND l.state IS NOT NULL GROUP BY 1, 2"""
