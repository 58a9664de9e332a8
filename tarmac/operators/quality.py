"""Data quality: repeated flight rows, dangling reference keys, route distances, landed-file validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.columns import is_known_tail
from tarmac.operators.common import broadcast_if_bounded
from tarmac.schemas import FLIGHT_COLUMNS, FLIGHT_FIELD_COUNT, FLIGHT_FIELDS
from tarmac.sources.landing import bad_number, field_count, is_header


def duplicate_flight_rows(flights: DataFrame) -> DataFrame:
    """The 29 columns of every flight row stored more than once, with ``copies``.

    Nulls compare equal to nulls, as in any grouping.
    """
    return (flights.groupBy(*FLIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def unmatched_reference_keys(flights: DataFrame, planes_raw: DataFrame,
                             airports_raw: DataFrame) -> DataFrame:
    """(kind, value, flights): airport codes and tail numbers that flights use but the lists lack.

    A flight whose origin and destination are the same unknown code counts
    once for it.  Flights are reduced to one row per key before the
    anti-joins; the airport list is broadcast after a size check, the
    registry (which grows with the data) is left to a shuffle join.
    """
    codes = (flights.select(F.explode(F.array_distinct(F.array("origin", "dest"))).alias("value"))
             .where(F.col("value").isNotNull())
             .groupBy("value").agg(F.count(F.lit(1)).alias("flights")))
    listed = broadcast_if_bounded(airports_raw.select(F.col("iata").alias("value")), probe=airports_raw)
    airports = (codes.join(listed, "value", "left_anti")
                .select(F.lit("airport").alias("kind"), "value", "flights"))
    tails = (flights.where(is_known_tail("tail_num"))
             .groupBy(F.col("tail_num").alias("value")).agg(F.count(F.lit(1)).alias("flights")))
    registered = planes_raw.select(F.col("tail_num").alias("value"))
    unknown_tails = (tails.join(registered, "value", "left_anti")
                     .select(F.lit("tail").alias("kind"), "value", "flights"))
    return airports.unionByName(unknown_tails)


def landing_quality_report(lines: DataFrame) -> DataFrame:
    """One row per landed delivery (file_name, received_at) with line counts by outcome.

    (file_name, received_at, total_lines, header_lines, rejected_lines,
    accepted_lines, bad_number_lines); exact repeated rows count once.  Each
    line is reduced to flags first, so no text is shuffled.
    """
    line = F.col("line")
    flags = lines.select("file_name", "line_no", "received_at", is_header(line).alias("header"),
                         (field_count(line) < FLIGHT_FIELD_COUNT).alias("short"), bad_number(line).alias("bad"))
    header = F.col("header")
    rejected = ~header & F.col("short")
    accepted = ~header & ~F.col("short")
    return (flags.distinct().groupBy("file_name", "received_at")
            .agg(F.count(F.lit(1)).alias("total_lines"),
                 F.count_if(header).alias("header_lines"),
                 F.count_if(rejected).alias("rejected_lines"),
                 F.count_if(accepted).alias("accepted_lines"),
                 F.count_if(accepted & F.col("bad")).alias("bad_number_lines")))


def write_quality_report(report: DataFrame, path: str) -> DataFrame:
    """Store the report, one row per delivery, and return the stored table."""
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)


# Mean Earth radius in statute miles, the unit of the flights' distance column.
EARTH_RADIUS_MILES = 3958.8
# A stated route distance further than this share from the great-circle distance is suspect ...
DISTANCE_TOLERANCE = 0.05
# ... unless it is off by fewer miles than this (short hops are stated with a floor).
DISTANCE_MIN_MILES = 30.0


def airport_coordinates(airports_raw: DataFrame) -> DataFrame:
    """(iata, lat, long), one row per code; with several rows the greatest (lat, long) wins."""
    return (airports_raw.where(F.col("iata").isNotNull() & F.col("lat").isNotNull()
                               & F.col("long").isNotNull())
            .groupBy("iata").agg(F.max(F.struct("lat", "long")).alias("c"))
            .select("iata", "c.lat", "c.long"))


def _great_circle_miles(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    dlat = F.radians(F.col(lat2) - F.col(lat1))
    dlon = F.radians(F.col(lon2) - F.col(lon1))
    h = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(F.col(lat1))) * F.cos(F.radians(F.col(lat2))) * F.pow(F.sin(dlon / 2), 2))
    return 2 * F.lit(EARTH_RADIUS_MILES) * F.asin(F.sqrt(h))


def distance_vs_great_circle(flights: DataFrame, airports_raw: DataFrame,
                             tolerance: float = DISTANCE_TOLERANCE,
                             min_miles: float = DISTANCE_MIN_MILES) -> DataFrame:
    """Route distances that disagree with the airports' coordinates.

    Returns (origin, dest, distance, flights, great_circle_miles,
    difference_miles) for every stated (origin, dest, distance) whose
    distance is more than ``tolerance`` (a share) and more than
    ``min_miles`` away from the great-circle distance between the two
    airports.  Flights are reduced to one row per
    stated route distance before meeting the airport list, which is
    broadcast only when its size is within the bound.
    """
    routes = (flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull()
                            & F.col("distance").isNotNull())
              .groupBy("origin", "dest", "distance").agg(F.count(F.lit(1)).alias("flights")))
    coords = broadcast_if_bounded(airport_coordinates(airports_raw), airports_raw)
    ends = (routes
            .join(coords.select(F.col("iata").alias("origin"), F.col("lat").alias("o_lat"),
                                F.col("long").alias("o_long")), "origin")
            .join(coords.select(F.col("iata").alias("dest"), F.col("lat").alias("d_lat"),
                                F.col("long").alias("d_long")), "dest")
            .withColumn("great_circle_miles", _great_circle_miles("o_lat", "o_long", "d_lat", "d_long")))
    return (ends.withColumn("difference_miles", F.col("distance") - F.col("great_circle_miles"))
            .where(F.abs(F.col("difference_miles"))
                   > F.greatest(F.lit(tolerance) * F.col("great_circle_miles"), F.lit(min_miles)))
            .select("origin", "dest", "distance", "flights", "great_circle_miles", "difference_miles"))

# DuckDB statements over views named flights, planes, airports and ontime_lines.
DUPLICATE_FLIGHT_ROWS_SQL = """SELECT *, count(*)::BIGINT AS copies FROM flights GROUP BY ALL
HAVING count(*) > 1"""

UNMATCHED_REFERENCE_KEYS_SQL = """SELECT 'airport' AS kind, code AS value, count(*)::BIGINT AS flights
FROM (SELECT origin AS code FROM flights WHERE origin IS NOT NULL
      UNION ALL
      SELECT dest FROM flights WHERE dest IS NOT NULL AND (origin IS NULL OR dest <> origin))
WHERE code NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL)
GROUP BY code
UNION ALL
SELECT 'tail', tail_num, count(*)::BIGINT FROM flights
WHERE tail_num IS NOT NULL AND tail_num <> ''
  AND tail_num NOT IN (SELECT tail_num FROM planes WHERE tail_num IS NOT NULL)
GROUP BY tail_num"""


def _bad_number_sql() -> str:
    checks = []
    for i, (_, dtype) in enumerate(FLIGHT_FIELDS, start=1):
        if isinstance(dtype, T.IntegerType):
            f = f"p[{i}]"
            checks.append(f"NOT ({f} IN ('NA', '') OR regexp_matches({f}, '^ *[+-]?[0-9]+ *$'))")
    return " OR ".join(checks)


LANDING_QUALITY_REPORT_SQL = f"""WITH d AS (
  SELECT DISTINCT file_name, line_no, line, received_at FROM ontime_lines),
k AS (
  SELECT file_name, received_at, string_split(line, ',') AS p,
         split_part(line, ',', 1) = 'Year' AS is_header,
         len(string_split(regexp_replace(line, ',+$', ''), ',')) AS nf
  FROM d)
SELECT file_name, received_at, count(*)::BIGINT AS total_lines,
       count(*) FILTER (WHERE is_header)::BIGINT AS header_lines,
       count(*) FILTER (WHERE NOT is_header AND nf < 29)::BIGINT AS rejected_lines,
       count(*) FILTER (WHERE NOT is_header AND nf >= 29)::BIGINT AS accepted_lines,
       count(*) FILTER (WHERE NOT is_header AND nf >= 29 AND ({_bad_number_sql()}))::BIGINT
         AS bad_number_lines
FROM k GROUP BY 1, 2"""

DISTANCE_VS_GREAT_CIRCLE_SQL = """WITH c AS (
  SELECT iata, max_by(lat, (lat, long)) AS lat, max_by(long, (lat, long)) AS long FROM airports
  WHERE iata IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL GROUP BY iata),
r AS (
  SELECT origin, dest, distance, count(*)::BIGINT AS flights FROM flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND distance IS NOT NULL GROUP BY 1, 2, 3),
g AS (
  SELECT r.*, 2 * 3958.8 * asin(sqrt(pow(sin(radians(d.lat - o.lat) / 2), 2)
         + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.long - o.long) / 2), 2)))
         AS great_circle_miles
  FROM r JOIN c o ON o.iata = r.origin JOIN c d ON d.iata = r.dest)
SELECT *, distance - great_circle_miles AS difference_miles FROM g
WHERE abs(distance - great_circle_miles) > greatest(0.05 * great_circle_miles, 30.0)"""
