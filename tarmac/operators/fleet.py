"""Aircraft: arrival delay by aircraft age, utilisation and delay propagation.

The registry grows with the flight history, so it is never assumed small.
Flights are first reduced to one row per (tail, year) — an aircraft flies a
few thousand times a year — and only that summary meets the registry, in a
join whose strategy adaptive execution picks from run-time sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import is_known_tail, sentinel_to_null
from tarmac.sources.registry import ingest_planes

# An aircraft more than this many years old at flight time is old; exactly this age is new.
OLD_AFTER_YEARS = 20


def age_class(age, old_after: int = OLD_AFTER_YEARS):
    return F.when(age > old_after, F.lit("old")).otherwise(F.lit("new"))


def tail_year_delay(flights: DataFrame) -> DataFrame:
    """(tail_num, year, total_delay, flights): signed arrival-delay sum and count per aircraft and year."""
    return (flights.where(is_known_tail("tail_num") & F.col("arr_delay").isNotNull())
            .groupBy("tail_num", "year")
            .agg(F.sum("arr_delay").alias("total_delay"), F.count(F.lit(1)).alias("flights")))


def join_planes(df: DataFrame, planes: DataFrame) -> DataFrame:
    """Inner join on exact tail number with the ingested registry (one build year per tail)."""
    return df.join(planes, "tail_num", "inner")


def with_age_class(df: DataFrame, old_after: int = OLD_AFTER_YEARS) -> DataFrame:
    """Adds ``age`` (flight year minus build year) and ``age_class``."""
    return (df.withColumn("age", (F.col("year") - F.col("manufacture_year")).cast("int"))
            .withColumn("age_class", age_class(F.col("age"), old_after)))


def flight_plane_age(flights: DataFrame, planes_raw: DataFrame,
                     old_after: int = OLD_AFTER_YEARS) -> DataFrame:
    """Each flight with a registered aircraft, with its build year, age and age class."""
    cols = ["year", "month", "day_of_month", "carrier", "flight_num", "tail_num", "origin", "dest",
            "arr_delay"]
    known = flights.where(is_known_tail("tail_num")).select(*cols)
    return (with_age_class(join_planes(known, ingest_planes(planes_raw)), old_after)
            .select(*cols, "manufacture_year", "age", "age_class"))


def _aged_summary(flights: DataFrame, planes_raw: DataFrame, old_after: int) -> DataFrame:
    return with_age_class(join_planes(tail_year_delay(flights), ingest_planes(planes_raw)), old_after)


def _finish(df: DataFrame, by: list[str]) -> DataFrame:
    return (df.groupBy(*by)
            .agg(F.sum("flights").alias("flights"), F.sum("total_delay").alias("total_delay"))
            .withColumn("avg_delay", F.col("total_delay") / F.col("flights")))


def plane_age_delay(flights: DataFrame, planes_raw: DataFrame,
                    old_after: int = OLD_AFTER_YEARS) -> DataFrame:
    """(age_class, flights, total_delay, avg_delay): mean arrival delay of old and new aircraft."""
    return _finish(_aged_summary(flights, planes_raw, old_after), ["age_class"])


def plane_age_delay_by_year(flights: DataFrame, planes_raw: DataFrame,
                            old_after: int = OLD_AFTER_YEARS) -> DataFrame:
    """(year, age_class, flights, total_delay, avg_delay)."""
    return _finish(_aged_summary(flights, planes_raw, old_after), ["year", "age_class"])


def arrival_delay_by_plane_age(flights: DataFrame, planes_raw: DataFrame) -> DataFrame:
    """(age, flights, total_delay, avg_delay) for every aircraft age in years."""
    return _finish(_aged_summary(flights, planes_raw, OLD_AFTER_YEARS), ["age"])


def aircraft_utilization_by_year(flights: DataFrame) -> DataFrame:
    """(tail_num, year, flights, flying_days, total_distance) per aircraft and year.

    Flying days count distinct dates of flights that were not cancelled;
    distance adds up flights that were not cancelled.
    """
    flew = F.col("cancelled") != 1
    day = F.when(flew & F.col("month").isNotNull(), F.col("month") * 100 + F.col("day_of_month"))
    return (flights.where(is_known_tail("tail_num"))
            .groupBy("tail_num", "year")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_distinct(day).alias("flying_days"),
                 F.coalesce(F.sum(F.when(flew, F.col("distance"))), F.lit(0)).cast("bigint")
                 .alias("total_distance")))


# Bands of the inbound (previous leg's) arrival delay, in minutes.
INBOUND_BANDS = (("early", None, 0), ("on_time", 0, 15), ("late_15_59", 15, 60),
                 ("late_60_plus", 60, None))


def delay_propagation_by_tail(flights: DataFrame, planes_raw: DataFrame) -> DataFrame:
    """How a late inbound arrival carries into the same aircraft's next departure that day.

    Legs are ordered per aircraft and day by scheduled departure.  Only
    registered aircraft count, which keeps placeholder tail numbers (such as
    ``0``) that stand for many aircraft out of the result.  Returns one row
    per inbound-delay band and ``connected``, which says whether the inbound
    leg ended where the next one starts: (inbound_band, connected, legs,
    avg_inbound_delay, avg_next_dep_delay, next_late_share, propagated_share),
    where propagated_share is the mean of min(next dep delay, inbound delay)
    over the inbound delay for late inbound legs.  A leg without a known
    airport isn't connected.

    Stored copies of a leg are collapsed first (a copy would otherwise become
    its own inbound leg).  Legs are shuffled by aircraft and day, summed per
    aircraft, and only those sums meet the registry.
    """
    legs = (flights.where(is_known_tail("tail_num") & (F.col("cancelled") == 0)
                          & F.col("month").isNotNull())
            .select("tail_num", "year", "month", "day_of_month", "crs_dep_time", "dep_time",
                    "dep_delay", "arr_delay", "origin", "dest")
            .distinct())
    # Legs are distinct, so ordering by every leg column is a total order.
    w = Window.partitionBy("tail_num", "year", "month", "day_of_month").orderBy(
        "crs_dep_time", "dep_time", "dep_delay", "arr_delay", "origin", "dest")
    pairs = (legs.withColumn("inbound_delay", F.lag("arr_delay").over(w))
             .withColumn("connected", F.coalesce(F.lag("dest").over(w) == F.col("origin"), F.lit(False)))
             .where(F.col("inbound_delay").isNotNull() & F.col("dep_delay").isNotNull()))
    band = None
    for name, lo, hi in INBOUND_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("inbound_delay") >= lo)
        if hi is not None:
            cond = cond & (F.col("inbound_delay") < hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    carried = F.when(F.col("inbound_delay") >= 15,
                     F.least(F.greatest(F.col("dep_delay"), F.lit(0)), F.col("inbound_delay"))
                     / F.col("inbound_delay"))
    per_tail = (pairs.groupBy("tail_num", band.alias("inbound_band"), "connected")
                .agg(F.count(F.lit(1)).alias("legs"), F.sum("inbound_delay").alias("inbound"),
                     F.sum("dep_delay").alias("next"), F.count_if(F.col("dep_delay") >= 15).alias("late"),
                     F.sum(carried).alias("carried"), F.count(carried).alias("carriers")))
    legs_total = F.sum("legs")
    return (per_tail.join(ingest_planes(planes_raw).select("tail_num"), "tail_num", "left_semi")
            .groupBy("inbound_band", "connected")
            .agg(legs_total.alias("legs"),
                 (F.sum("inbound") / legs_total).alias("avg_inbound_delay"),
                 (F.sum("next") / legs_total).alias("avg_next_dep_delay"),
                 (F.sum("late") / legs_total).alias("next_late_share"),
                 F.try_divide(F.sum("carried"), F.sum("carriers")).alias("propagated_share")))


# Text the registry uses for an unknown manufacturer or engine type.
UNKNOWN_TEXT = ("NA", "", "None")


def plane_makes(planes_raw: DataFrame) -> DataFrame:
    """(tail_num, manufacturer, engine_type), one row per registered tail with a known manufacturer.

    With several rows for one tail the greatest (manufacturer, engine_type)
    wins, a known engine type above an unknown one.
    """
    make = sentinel_to_null("manufacturer", UNKNOWN_TEXT)
    engine = sentinel_to_null("engine_type", UNKNOWN_TEXT)
    return (planes_raw.where(F.col("tail_num").isNotNull() & (F.col("tail_num") != "NA"))
            .select("tail_num", make.alias("manufacturer"), engine.alias("engine_type"))
            .where(F.col("manufacturer").isNotNull())
            .groupBy("tail_num")
            .agg(F.max(F.struct("manufacturer", "engine_type")).alias("m"))
            .select("tail_num", "m.manufacturer", "m.engine_type"))


def arrival_delay_by_manufacturer(flights: DataFrame, planes_raw: DataFrame) -> DataFrame:
    """(manufacturer, engine_type, aircraft, flights, total_delay, avg_arr_delay).

    Flights with a known arrival delay are first summed per aircraft, so a
    tail number that stands for a third of all flights is combined map-side
    and only one row per aircraft meets the registry.
    """
    per_tail = (tail_year_delay(flights).groupBy("tail_num")
                .agg(F.sum("total_delay").alias("total_delay"), F.sum("flights").alias("flights")))
    return (join_planes(per_tail, plane_makes(planes_raw))
            .groupBy("manufacturer", "engine_type")
            .agg(F.count(F.lit(1)).alias("aircraft"), F.sum("flights").alias("flights"),
                 F.sum("total_delay").alias("total_delay"))
            .withColumn("avg_arr_delay", F.col("total_delay") / F.col("flights")))


# DuckDB statements over views named flights and planes that state each result independently.
_PLANE_LIST = """plane_list AS (
  SELECT tail_num, max(TRY_CAST(trim(year) AS INTEGER)) AS manufacture_year
  FROM planes
  WHERE tail_num <> 'NA' AND regexp_matches(year, '^ *[+-]?[0-9]+ *$')
    AND TRY_CAST(trim(year) AS INTEGER) IS NOT NULL
  GROUP BY tail_num)"""

_AGED = f"""{_PLANE_LIST}, aged AS (
  SELECT f.year, f.arr_delay, f.year - p.manufacture_year AS age,
         CASE WHEN f.year - p.manufacture_year > 20 THEN 'old' ELSE 'new' END AS age_class
  FROM flights f JOIN plane_list p ON p.tail_num = f.tail_num
  WHERE f.tail_num IS NOT NULL AND f.tail_num <> '' AND f.arr_delay IS NOT NULL)"""

TAIL_YEAR_DELAY_SQL = """SELECT tail_num, year, sum(arr_delay)::BIGINT AS total_delay,
       count(*)::BIGINT AS flights
FROM flights WHERE tail_num IS NOT NULL AND tail_num <> '' AND arr_delay IS NOT NULL GROUP BY 1, 2"""

FLIGHT_PLANE_AGE_SQL = f"""WITH {_PLANE_LIST}
SELECT f.year, f.month, f.day_of_month, f.carrier, f.flight_num, f.tail_num, f.origin, f.dest,
       f.arr_delay, p.manufacture_year, CAST(f.year - p.manufacture_year AS INTEGER) AS age,
       CASE WHEN f.year - p.manufacture_year > 20 THEN 'old' ELSE 'new' END AS age_class
FROM flights f JOIN plane_list p ON p.tail_num = f.tail_num
WHERE f.tail_num IS NOT NULL AND f.tail_num <> ''"""

PLANE_AGE_DELAY_SQL = f"""WITH {_AGED}
SELECT age_class, count(*)::BIGINT AS flights, sum(arr_delay)::BIGINT AS total_delay,
       sum(arr_delay) / count(*) AS avg_delay
FROM aged GROUP BY age_class"""

PLANE_AGE_DELAY_BY_YEAR_SQL = f"""WITH {_AGED}
SELECT year, age_class, count(*)::BIGINT AS flights, sum(arr_delay)::BIGINT AS total_delay,
       sum(arr_delay) / count(*) AS avg_delay
FROM aged GROUP BY 1, 2"""

ARRIVAL_DELAY_BY_PLANE_AGE_SQL = f"""WITH {_AGED}
SELECT CAST(age AS INTEGER) AS age, count(*)::BIGINT AS flights, sum(arr_delay)::BIGINT AS total_delay,
       sum(arr_delay) / count(*) AS avg_delay
FROM aged GROUP BY 1"""

AIRCRAFT_UTILIZATION_BY_YEAR_SQL = """SELECT tail_num, year, count(*)::BIGINT AS flights,
       count(DISTINCT CASE WHEN cancelled <> 1 AND month IS NOT NULL
                           THEN month * 100 + day_of_month END)::BIGINT AS flying_days,
       coalesce(sum(CASE WHEN cancelled <> 1 THEN distance END), 0)::BIGINT AS total_distance
FROM flights WHERE tail_num IS NOT NULL AND tail_num <> '' GROUP BY 1, 2"""

ARRIVAL_DELAY_BY_MANUFACTURER_SQL = """WITH makes AS (
  SELECT tail_num, manufacturer, engine_type FROM (
    SELECT tail_num,
           CASE WHEN manufacturer IN ('NA', '', 'None') THEN NULL ELSE manufacturer END AS manufacturer,
           CASE WHEN engine_type IN ('NA', '', 'None') THEN NULL ELSE engine_type END AS engine_type
    FROM planes WHERE tail_num IS NOT NULL AND tail_num <> 'NA')
  WHERE manufacturer IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tail_num
                             ORDER BY manufacturer DESC, engine_type DESC NULLS LAST) = 1),
per_tail AS (
  SELECT tail_num, sum(arr_delay) AS total_delay, count(*) AS flights FROM flights
  WHERE tail_num IS NOT NULL AND tail_num <> '' AND arr_delay IS NOT NULL GROUP BY 1)
SELECT m.manufacturer, m.engine_type, count(*)::BIGINT AS aircraft, sum(p.flights)::BIGINT AS flights,
       sum(p.total_delay)::BIGINT AS total_delay, sum(p.total_delay) / sum(p.flights) AS avg_arr_delay
FROM per_tail p JOIN makes m ON m.tail_num = p.tail_num GROUP BY 1, 2"""
