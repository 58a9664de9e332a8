"""The aircraft registry and the airport list, one row per key.

Dimension keys can repeat in the raw files.  Instead of letting an arbitrary
row win, each key keeps a deterministic value: the greatest usable build year
for a tail number, and the greatest (city, state) for an airport code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import parse_int
from tarmac.schemas import AIRPORTS_RAW_SCHEMA, PLANES_RAW_SCHEMA


def ingest_planes(planes: DataFrame) -> DataFrame:
    """(tail_num, manufacture_year), one row per tail number.

    Rows with tail ``NA`` or a build year that is not an integer (null, empty,
    ``None``, junk) are dropped; ``0000`` is kept as 0.
    """
    year = parse_int(F.col("year"))
    return (planes
            .where(F.col("tail_num").isNotNull() & (F.col("tail_num") != "NA"))
            .select("tail_num", year.alias("manufacture_year"))
            .where(F.col("manufacture_year").isNotNull())
            .groupBy("tail_num")
            .agg(F.max("manufacture_year").alias("manufacture_year")))


def ingest_airports(airports: DataFrame) -> DataFrame:
    """(iata, city, state), one row per airport code.

    Codes that are null or ``NA`` are dropped; a city or state of ``NA`` is
    null.  With several rows for one code the greatest city, then state, wins
    (nulls lowest).  Values are kept as stored.
    """
    def na_null(c: str):
        return F.when(F.col(c) == "NA", F.lit(None).cast("string")).otherwise(F.col(c))

    return (airports
            .where(F.col("iata").isNotNull() & (F.col("iata") != "NA"))
            .select("iata", na_null("city").alias("city"), na_null("state").alias("state"))
            .groupBy("iata")
            .agg(F.max(F.struct("city", "state")).alias("_w"))
            .select("iata", F.col("_w.city").alias("city"), F.col("_w.state").alias("state")))


def _read_quoted(spark: SparkSession, path: str, schema) -> DataFrame:
    # Columns go by position, whatever the header calls them; a doubled quote inside quotes is a quote.
    return spark.read.csv(path, schema=schema, header=True, enforceSchema=True, quote='"', escape='"')


def read_planes_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw registry columns from CSV files with a header, as :func:`ingest_planes` takes them."""
    return _read_quoted(spark, path, PLANES_RAW_SCHEMA)


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw airport columns from CSV files with a header, as :func:`ingest_airports` takes them."""
    return _read_quoted(spark, path, AIRPORTS_RAW_SCHEMA)


# DuckDB statements over views named planes and airports that state the ingest rules independently.
INGEST_PLANES_SQL = """SELECT tail_num, max(TRY_CAST(trim(year) AS INTEGER)) AS manufacture_year
FROM planes
WHERE tail_num IS NOT NULL AND tail_num <> 'NA' AND regexp_matches(year, '^ *[+-]?[0-9]+ *$')
  AND TRY_CAST(trim(year) AS INTEGER) IS NOT NULL
GROUP BY tail_num"""

INGEST_AIRPORTS_SQL = """SELECT iata, city, state FROM (
  SELECT iata, CASE WHEN city = 'NA' THEN NULL ELSE city END AS city,
         CASE WHEN state = 'NA' THEN NULL ELSE state END AS state
  FROM airports WHERE iata IS NOT NULL AND iata <> 'NA')
QUALIFY row_number() OVER (PARTITION BY iata ORDER BY city DESC NULLS LAST, state DESC NULLS LAST) = 1"""
