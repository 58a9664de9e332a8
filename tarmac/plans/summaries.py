"""Six summaries from one scan of the flights, stored so that rankings reread them.

Each flight fans out into up to eleven tagged partial rows — three
departure-delay buckets, two era visits, one carrier delay, one aircraft-year
delay, two weather-delay visits and two month visits — and a single grouped
aggregation over (tag, keys) produces all six summaries' partial sums in one
scan and one shuffle, with map-side combining.  The combined aggregate is
small; it is written once, and each summary is finished from it (the
aircraft-age join and the airport-list join happen on the reduced rows) and
written as its own table.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import departure_hour, era, is_known_tail
from tarmac.operators import carriers, delays, fleet, traffic, weather
from tarmac.plans.merge import UPSERT_FLIGHT_CORRECTIONS_SQL
from tarmac.session import materialize
from tarmac.sources.registry import ingest_airports, ingest_planes

# Each summary and the tag of the partial rows it is finished from.
SUMMARY_TAGS = {"delay_profile": "profile", "airport_traffic_by_era": "era", "carrier_delay_stats": "carrier",
                "plane_age_delay": "tail", "airport_weather_cities": "weather", "airport_traffic_by_month": "month"}
SUMMARIES = tuple(SUMMARY_TAGS)


def _part(when: Column, tag: str, k1: Column | None = None, k2: Column | None = None,
          k3: Column | None = None, value: Column | None = None) -> tuple[str, Column]:
    body = F.struct(
        F.lit(tag).alias("tag"),
        (k1 if k1 is not None else F.lit(None)).cast("string").alias("k1"),
        (k2 if k2 is not None else F.lit(None)).cast("string").alias("k2"),
        (k3 if k3 is not None else F.lit(None)).cast("int").alias("k3"),
        (value if value is not None else F.lit(0)).cast("bigint").alias("value"))
    return tag, F.when(when, body)


def tagged_partials(flights: DataFrame, names: tuple[str, ...] = SUMMARIES, sign: str | None = None) -> DataFrame:
    """(tag, k1, k2, k3, total, n): partial sums for the named summaries in one aggregation.

    ``sign`` may name a column that says how often a flight counts, -1 to take one away.
    """
    times = F.lit(1) if sign is None else F.col(sign)
    tags = {SUMMARY_TAGS[name] for name in names}
    delay = F.col("dep_delay").isNotNull()
    hour = departure_hour("dep_time")
    period = era("year")
    weather_hit = F.col("weather_delay") > 0
    ends = [("origin", F.col("origin")), ("dest", F.col("dest"))]
    parts = [
        _part(delay & F.col("month").isNotNull(), "profile", F.lit("month"), None, F.col("month"),
              F.col("dep_delay")),
        _part(delay & F.col("day_of_week").isNotNull(), "profile", F.lit("day_of_week"), None,
              F.col("day_of_week"), F.col("dep_delay")),
        _part(delay & hour.isNotNull(), "profile", F.lit("hour"), None, hour, F.col("dep_delay")),
        _part(F.col("carrier").isNotNull() & (F.col("carrier_delay") > 0), "carrier", F.col("carrier"),
              None, None, F.col("carrier_delay")),
        _part(is_known_tail("tail_num") & F.col("arr_delay").isNotNull(), "tail", F.col("tail_num"),
              None, F.col("year"), F.col("arr_delay")),
    ]
    for _, end in ends:
        parts.append(_part(end.isNotNull(), "era", period, end))
        parts.append(_part(end.isNotNull() & weather_hit, "weather", None, end))
        parts.append(_part(end.isNotNull() & F.col("month").isNotNull(), "month", None, end,
                           F.col("month")))
    return (flights.select(times.alias("times"), F.explode(F.array(*[part for tag, part in parts if tag in tags])).alias("p"))
            .where(F.col("p").isNotNull())
            .select("times", "p.*")
            .groupBy("tag", "k1", "k2", "k3")
            .agg(F.sum(F.col("value") * F.col("times")).alias("total"), F.sum("times").alias("n")))


def _plane_ages(tails: DataFrame, planes_raw: DataFrame) -> DataFrame:
    tail_years = tails.select(F.col("k1").alias("tail_num"), F.col("k3").alias("year"),
                              F.col("total").alias("total_delay"), F.col("n").alias("flights"))
    return (fleet.with_age_class(fleet.join_planes(tail_years, ingest_planes(planes_raw)))
            .groupBy("age_class")
            .agg(F.sum("flights").alias("flights"), F.sum("total_delay").alias("total_delay"))
            .withColumn("avg_delay", F.col("total_delay") / F.col("flights")))


def _weather_cities(counts: DataFrame, airports_raw: DataFrame) -> DataFrame:
    cities = (ingest_airports(airports_raw).where(F.col("city").isNotNull())
              .select(F.col("iata").alias("airport"), "city", "state"))
    return (cities.join(counts.select(F.col("k2").alias("airport"), "n"), "airport", "left")
            .select("airport", "city", "state",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("weather_delays")))


def _finish(name: str, partials: DataFrame, planes_raw: DataFrame | None,
            airports_raw: DataFrame | None) -> DataFrame:
    """One summary from its partial sums."""
    rows = partials.where(F.col("tag") == SUMMARY_TAGS[name])
    if name == "delay_profile":
        return (rows.select(F.col("k1").alias("dimension"), F.col("k3").alias("bucket"),
                            F.col("total").alias("total_delay"), F.col("n").alias("flights"))
                .withColumn("avg_delay", F.col("total_delay") / F.col("flights")))
    if name == "airport_traffic_by_era":
        return rows.select(F.col("k1").alias("era"), F.col("k2").alias("airport"), F.col("n").alias("visits"))
    if name == "carrier_delay_stats":
        return (rows.select(F.col("k1").alias("carrier"), F.col("n").alias("delayed_flights"),
                            F.col("total").alias("total_minutes"))
                .withColumn("avg_delay", F.col("total_minutes") / F.col("delayed_flights")))
    if name == "plane_age_delay":
        return _plane_ages(rows, planes_raw)
    if name == "airport_weather_cities":
        return _weather_cities(rows, airports_raw)
    return rows.select(F.col("k3").alias("month"), F.col("k2").alias("airport"), F.col("n").alias("visits"))


def store_summaries(flights: DataFrame, planes_raw: DataFrame | None, airports_raw: DataFrame | None,
                    path: str, names: tuple[str, ...] = SUMMARIES) -> DataFrame:
    """Compute and store the named summaries below ``path``; return (summary, rows).

    ``path/<summary>`` holds each table.  The flights are scanned once.  The
    registry is needed for ``plane_age_delay`` only, the airport list for
    ``airport_weather_cities`` only.
    """
    tagged_partials(flights, names).write.mode("overwrite").parquet(f"{path}/_partials")
    return _store_finished(flights.sparkSession.read.parquet(f"{path}/_partials"), planes_raw, airports_raw, path, names)


def refresh_summaries(changes: DataFrame, planes_raw: DataFrame | None, airports_raw: DataFrame | None,
                      path: str, names: tuple[str, ...] = SUMMARIES) -> DataFrame:
    """Bring summaries stored at ``path`` up to date without reading the flights again; return (summary, rows).

    ``changes`` are all flights added (``sign`` 1) and replaced (-1) since
    :func:`store_summaries` ran.  They are added to the partial sums stored
    then, which stay as they are: running this twice, or again after it
    stopped midway, gives the same tables.
    """
    keys = ["tag", "k1", "k2", "k3"]
    stored = changes.sparkSession.read.parquet(f"{path}/_partials")
    partials = (stored.unionByName(tagged_partials(changes, names, "sign")).groupBy(*keys)
                .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n <> 0"))
    return _store_finished(materialize(partials), planes_raw, airports_raw, path, names)


def _store_finished(partials: DataFrame, planes_raw: DataFrame | None, airports_raw: DataFrame | None,
                    path: str, names: tuple[str, ...]) -> DataFrame:
    spark, counts = partials.sparkSession, []
    for name in names:
        _finish(name, partials, planes_raw, airports_raw).write.mode("overwrite").parquet(f"{path}/{name}")
        counts.append((name, spark.read.parquet(f"{path}/{name}").count()))
    return spark.createDataFrame(counts, "summary string, rows bigint")


def read_summaries(spark: SparkSession, path: str, names: tuple[str, ...] = SUMMARIES) -> dict[str, DataFrame]:
    """The stored summaries by name."""
    return {name: spark.read.parquet(f"{path}/{name}") for name in names}


# Each ranking: the summary it reads and how it is taken from that summary.
_RANKINGS = {
    "best_time_to_fly": ("delay_profile", lambda s: delays.best_time_to_fly(None, profile=s)),
    "worst_time_to_fly": ("delay_profile", lambda s: delays.worst_time_to_fly(None, profile=s)),
    "top_airports_by_era": ("airport_traffic_by_era", lambda s: traffic.top_airports_by_era(None, by_era=s)),
    "top_delayed_carriers": ("carrier_delay_stats", lambda s: carriers.top_delayed_carriers(None, stats=s)),
    "worst_average_carrier": ("carrier_delay_stats", lambda s: carriers.worst_average_carrier(None, stats=s)),
    "top_weather_airports": ("airport_weather_cities",
                             lambda s: weather.top_weather_airports(None, None, cities=s)),
    "top_airports_by_month": ("airport_traffic_by_month", lambda s: traffic.top_airports_by_month(None, by_month=s)),
}


def rankings_from_summaries(stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every ranking that the stored summaries allow, computed without touching the flights."""
    return {name: rank(stored[source]) for name, (source, rank) in _RANKINGS.items() if source in stored}


# Rankings whose moves are reported: the section, label and value columns of each.
_MOVES = {
    "top_airports_by_era": ("era", "airport", "visits"),
    "top_airports_by_month": ("month", "airport", "visits"),
    "top_delayed_carriers": (None, "carrier", "delayed_flights"),
    "top_weather_airports": (None, "airport", "weather_delays"),
}


def _positions(stored: dict[str, DataFrame]) -> DataFrame:
    """(ranking, section, position, label, value) of all rankings in ``_MOVES``."""
    rankings, rows = rankings_from_summaries(stored), []
    for name, (section, label, value) in _MOVES.items():
        rows.append(rankings[name].select(
            F.lit(name).alias("ranking"), (F.col(section).cast("string") if section else F.lit("")).alias("section"),
            F.col("rank").alias("position"), F.col(label).alias("label"), F.col(value).alias("value")))
    return reduce(DataFrame.unionByName, rows)


def refresh_rankings(changes: DataFrame, planes_raw: DataFrame, airports_raw: DataFrame, path: str) -> DataFrame:
    """Refresh the summaries stored at ``path`` and show how every ranking moved.

    One row per ranked label: (ranking, section, position, label, value,
    previous_position), the last one null for labels that weren't ranked
    before.  The rankings read stored summaries only.
    """
    spark = changes.sparkSession
    before = materialize(_positions(read_summaries(spark, path)))
    refresh_summaries(changes, planes_raw, airports_raw, path)
    previous = before.select("ranking", "section", "label", F.col("position").alias("previous_position"))
    return (_positions(read_summaries(spark, path)).join(previous, ["ranking", "section", "label"], "left")
            .select("ranking", "section", "position", "label", "value", "previous_position"))


def _summary_counts_sql() -> str:
    statements = {
        "delay_profile": delays.DELAY_PROFILE_SQL,
        "airport_traffic_by_era": traffic.AIRPORT_TRAFFIC_BY_ERA_SQL,
        "carrier_delay_stats": carriers.CARRIER_DELAY_STATS_SQL,
        "plane_age_delay": fleet.PLANE_AGE_DELAY_SQL,
        "airport_weather_cities": weather.AIRPORT_WEATHER_CITIES_SQL,
        "airport_traffic_by_month": traffic.AIRPORT_TRAFFIC_BY_MONTH_SQL,
    }
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS summary, count(*)::BIGINT AS rows FROM ({sql})"
                                for name, sql in statements.items())


# DuckDB statement over views named flights, planes and airports: the size of each summary.
STORE_SUMMARIES_SQL = _summary_counts_sql()


def _ranking_moves_sql() -> str:
    statements = {"top_airports_by_era": traffic.TOP_AIRPORTS_BY_ERA_SQL, "top_airports_by_month": traffic.TOP_AIRPORTS_BY_MONTH_SQL,
                  "top_delayed_carriers": carriers.TOP_DELAYED_CARRIERS_SQL, "top_weather_airports": weather.TOP_WEATHER_AIRPORTS_SQL}
    def positions(table: str) -> str:
        return " UNION ALL ".join(
            f"SELECT '{name}' AS ranking, {section + '::VARCHAR' if section else repr('')} AS section, \"rank\" AS position, "
            f"{label} AS label, {value} AS value FROM ({re.sub('FROM flights', 'FROM ' + table, statements[name])})"
            for name, (section, label, value) in _MOVES.items())
    return f"""WITH merged AS MATERIALIZED ({UPSERT_FLIGHT_CORRECTIONS_SQL}),
earlier AS ({positions('flights')}), later AS ({positions('merged')})
SELECT ranking, section, l.position, label, l.value, e.position AS previous_position
FROM later l LEFT JOIN earlier e USING (ranking, section, label)"""


# DuckDB statement over views named flights, planes, airports and ontime_lines: rankings before and after the merge.
REFRESH_RANKINGS_AFTER_LANDING_SQL = _ranking_moves_sql()
