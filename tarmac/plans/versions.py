"""Every version of each flight record, with the time during which it was known.

A version is valid from ``known_from`` (null: since before the first delivery)
until ``known_to`` (null: still).  Reports of the past are reproduced by reading
the flights as known at an instant.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.common import broadcast_if_bounded
from tarmac.schemas import FLIGHT_COLUMNS, FLIGHT_MATCH_KEY
from tarmac.sources.landing import INGEST_FLIGHT_LINES_SQL, parse_flight_lines

REVISIONS = ("year int, month int, known_at timestamp, revision int, flights bigint, cancelled bigint, "
             "avg_dep_delay double")
_VALUES = [c for c in FLIGHT_COLUMNS if c not in FLIGHT_MATCH_KEY]


def _key_known() -> Column:
    return reduce(and_, (F.col(c).isNotNull() for c in FLIGHT_MATCH_KEY))


def flight_version_history(flights: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Store all versions of the flights at ``path``, partitioned by year, and return them.

    ``flights`` are the first versions, ``lines`` all deliveries of landed lines.
    Of the lines that one delivery time has for a flight (year, month, day,
    carrier, number, origin and destination), the last in order of file and line
    counts; it is a new version only if it says something new.  A row with a
    null in that key can't be told from others, so nothing replaces it.

    Deliveries are reduced to one row per flight and delivery time before any
    window, and copies are dropped before the shuffle.  Flights are read once
    and shuffled once, by key, which serves to drop copies and to find their
    first delivery.  Each task writes the versions it has worked out, by year,
    without another shuffle.
    """
    landed = parse_flight_lines(lines)
    values = F.struct(*_VALUES).alias("said")
    delivered = (landed.where(_key_known()).groupBy(*FLIGHT_MATCH_KEY, "received_at")
                 .agg(F.max_by(values, F.struct("file_name", "line_no")).alias("said")))
    by_time = Window.partitionBy(*FLIGHT_MATCH_KEY).orderBy("received_at")
    always = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    repeats = (F.row_number().over(by_time) > 1) & F.lag("said").over(by_time).eqNullSafe(F.col("said"))
    news = delivered.select("*", repeats.alias("repeats"), F.min("received_at").over(always).alias("first")).where("NOT repeats")
    versions = news.select(*FLIGHT_MATCH_KEY, "said", F.col("received_at").alias("known_from"),
                           F.lead("received_at").over(by_time).alias("known_to"))
    # Taken from the new versions, so that both use the same shuffled deliveries.
    first = broadcast_if_bounded(news.groupBy(*FLIGHT_MATCH_KEY).agg(F.min("first").alias("known_to")), probe=lines)
    # Of equal rows, the one known first; a stored one has always been known.
    loose = landed.where(~_key_known()).groupBy(*FLIGHT_COLUMNS).agg(F.min("received_at").alias("known_from"))
    rows = (flights.select(*FLIGHT_COLUMNS, F.lit(None).cast("timestamp").alias("known_from")).unionByName(loose)
            .repartition(*FLIGHT_MATCH_KEY).select(*FLIGHT_MATCH_KEY, values, "known_from"))
    by_values = Window.partitionBy(*FLIGHT_MATCH_KEY).orderBy("said", "known_from")
    stored = (rows.withColumn("copy", F.lag("said").over(by_values).eqNullSafe(F.col("said"))).where("NOT copy")
              .join(first, FLIGHT_MATCH_KEY, "left"))
    columns = [*FLIGHT_COLUMNS, "known_from", "known_to"]
    (versions.unionByName(stored.select(*versions.columns)).select(*FLIGHT_MATCH_KEY, "said.*", "known_from", "known_to").select(*columns)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").parquet(path))
    spark = flights.sparkSession
    return spark.read.parquet(path).select(F.col("year").cast("int").alias("year"), *columns[1:])


def flights_known_at(versions: DataFrame, instant: Column) -> DataFrame:
    """The flights as known at an instant; equal rows once."""
    return (versions.where((F.col("known_from").isNull() | (F.col("known_from") <= instant))
                           & (F.col("known_to").isNull() | (F.col("known_to") > instant)))
            .select(*FLIGHT_COLUMNS).distinct())


def _publication(instant: Column) -> Column:
    """Number of the first publication at or after an instant: months since year 0."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))
    on_time = (F.unix_micros(instant) % 86_400_000_000 == 0) & (F.dayofmonth(day) == 1)
    return F.year(day) * 12 + F.month(day) - F.when(on_time, 1).otherwise(0)


def monthly_figure_revisions(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """(year, month, known_at, revision, flights, cancelled, avg_dep_delay): how published monthly figures moved.

    Figures are published at midnight UTC on the first of each month, from the
    month of the first delivery to the one after the last.  A flight month has a
    row for each publication that shows it first or changes one of its figures.

    A version enters the figures with the first publication that knows it and
    leaves them with the first that knows better.  So versions are read once,
    and only sums per flight month and publication are put in order.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.min("received_at")) / 86400).cast("int"))
    first = lines.agg(F.year(day) * 12 + F.month(day) - 1).first()[0]
    if first is None:
        return versions.sparkSession.createDataFrame([], REVISIONS)
    enters = F.coalesce(_publication(F.col("known_from")), F.lit(first))
    moves = F.array(F.struct(enters.alias("publication"), F.lit(1).alias("sign")),
                    F.struct(_publication(F.col("known_to")).alias("publication"), F.lit(-1).alias("sign")))
    sums = (versions.where("year IS NOT NULL AND month IS NOT NULL")
            .select("year", "month", "cancelled", "dep_delay", F.inline(moves)).where("publication IS NOT NULL")
            .groupBy("year", "month", "publication")
            .agg(F.sum("sign").alias("flights"), F.sum(F.when(F.col("cancelled") == 1, F.col("sign")).otherwise(0)).alias("cancelled"),
                 F.sum(F.col("dep_delay") * F.col("sign")).alias("minutes"),
                 F.sum(F.when(F.col("dep_delay").isNotNull(), F.col("sign"))).alias("delays")))
    order = Window.partitionBy("year", "month").orderBy("publication")
    running = sums.select("year", "month", "publication", *[F.sum(c).over(order).alias(c) for c in ("flights", "cancelled", "minutes", "delays")])
    figures = F.struct("flights", "cancelled", F.try_divide("minutes", "delays").alias("avg_dep_delay"))
    known = running.where("flights > 0").withColumn("figures", figures)
    changed = known.withColumn("same", F.lag("figures").over(order).eqNullSafe(F.col("figures"))).where("NOT same")
    first_day = F.make_date(F.floor(F.col("publication") / 12).cast("int"), F.col("publication") % 12 + 1, F.lit(1))
    return changed.select("year", "month", F.timestamp_seconds(F.unix_date(first_day) * 86400).alias("known_at"),
                          (F.row_number().over(order) - 1).alias("revision"), "figures.*")


# DuckDB statements over views named flights and ontime_lines that state each result independently.
def _versions_sql() -> str:
    columns, key = ", ".join(FLIGHT_COLUMNS), ", ".join(FLIGHT_MATCH_KEY)
    known = " AND ".join(f"{c} IS NOT NULL" for c in FLIGHT_MATCH_KEY)
    # Every delivery is parsed by itself, so a delivery's time becomes part of its file's name.
    parsed = INGEST_FLIGHT_LINES_SQL.replace("GROUP BY file_name, line_no)", "GROUP BY file_name, line_no, received_at)").replace(
        "max(received_at) AS received_at, arg_max(line, received_at) AS line", "received_at, any_value(line) AS line")
    return f"""WITH landed AS MATERIALIZED ({parsed}),
said AS (SELECT *, ROW({columns}) AS said FROM landed WHERE {known}
         QUALIFY row_number() OVER (PARTITION BY {key}, received_at ORDER BY file_name DESC, line_no DESC) = 1),
news AS (SELECT * FROM said WINDOW w AS (PARTITION BY {key} ORDER BY received_at)
         QUALIFY row_number() OVER w = 1 OR lag(said) OVER w IS DISTINCT FROM said),
firsts AS (SELECT {key}, min(received_at) AS known_to FROM said GROUP BY ALL)
SELECT {columns}, received_at AS known_from, lead(received_at) OVER (PARTITION BY {key} ORDER BY received_at) AS known_to FROM news
UNION ALL
SELECT DISTINCT {columns}, NULL::TIMESTAMPTZ, known_to FROM flights LEFT JOIN firsts USING ({key}) WHERE {known}
UNION ALL
SELECT {columns}, CASE WHEN count(*) = count(received_at) THEN min(received_at) END, NULL
FROM (SELECT {columns}, NULL::TIMESTAMPTZ AS received_at FROM flights UNION ALL SELECT {columns}, received_at FROM landed)
WHERE NOT ({known}) GROUP BY {columns}"""


FLIGHT_VERSION_HISTORY_SQL = _versions_sql()

MONTHLY_FIGURE_REVISIONS_SQL = f"""WITH versions AS MATERIALIZED ({FLIGHT_VERSION_HISTORY_SQL}),
publications AS (SELECT unnest(generate_series(date_trunc('month', min(received_at) AT TIME ZONE 'UTC'),
                   date_trunc('month', max(received_at) AT TIME ZONE 'UTC') + INTERVAL 1 month, INTERVAL 1 month)) AS known_at FROM ontime_lines),
figures AS (SELECT year, month, known_at, count(*) AS flights, count(*) FILTER (WHERE cancelled = 1) AS cancelled,
                   sum(dep_delay) / count(dep_delay) AS avg_dep_delay
            FROM publications JOIN versions ON coalesce(known_from AT TIME ZONE 'UTC' <= known_at, true)
                                           AND coalesce(known_to AT TIME ZONE 'UTC' > known_at, true)
            WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3),
moved AS (SELECT * FROM figures QUALIFY lag(ROW(flights, cancelled, avg_dep_delay)) OVER (PARTITION BY year, month ORDER BY known_at)
                                        IS DISTINCT FROM ROW(flights, cancelled, avg_dep_delay))
SELECT year, month, known_at AT TIME ZONE 'UTC' AS known_at,
       (row_number() OVER (PARTITION BY year, month ORDER BY known_at) - 1)::INTEGER AS revision, flights, cancelled, avg_dep_delay
FROM moved"""
