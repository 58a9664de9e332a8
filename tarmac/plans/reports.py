"""The two text reports: delays (questions about time, carriers and aircraft age) and airports.

A report is a DataFrame of (seq, section, position, label, value) rows in a
fixed section order, built by stacking small rankings of the stored summaries
(:mod:`tarmac.plans.summaries`), so the flights are scanned once, when those
are made.  Written reports are one tab-separated file with a header, rows in
``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.columns import ERA_AFTER, ERA_BEFORE
from tarmac.plans.summaries import rankings_from_summaries

DELAY_SUMMARIES = ("delay_profile", "carrier_delay_stats", "plane_age_delay")
AIRPORT_SUMMARIES = ("airport_traffic_by_era", "airport_weather_cities")

_DIMENSION_ORDER = ("month", "day_of_week", "hour")


def _section(df: DataFrame, order: int, section: str, position, label, value,
             value_type: str) -> DataFrame:
    return df.select(F.lit(order).alias("_order"), F.lit(section).alias("section"),
                     position.cast("int").alias("position"), label.cast("string").alias("label"),
                     value.cast(value_type).alias("value"))


def _number(parts: list[DataFrame]) -> DataFrame:
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    # A report holds a few dozen rows, so one ordered window over it is cheap.
    seq = F.row_number().over(Window.orderBy("_order", "position"))
    return stacked.select(seq.alias("seq"), "section", "position", "label", "value")


def delay_report(stored: dict[str, DataFrame]) -> DataFrame:
    """(seq, section, position, label, value double) from the summaries in ``DELAY_SUMMARIES``, in this order:

    plane_age (new, then old: mean arrival delay); best_month,
    best_day_of_week, best_hour; worst_month, worst_day_of_week, worst_hour
    (label = bucket, value = mean departure delay);
    top_carrier_delayed_flights and top_carrier_delay_minutes (top ten
    carriers by delayed flights); worst_average_carrier.  Sections with
    nothing to show have no rows.
    """
    rankings = rankings_from_summaries(stored)
    age_pos = F.row_number().over(Window.orderBy("age_class"))
    parts = [_section(stored["plane_age_delay"], 0, "plane_age", age_pos, F.col("age_class"), F.col("avg_delay"),
                      "double")]
    for offset, prefix in enumerate(("best", "worst")):
        chosen = rankings[f"{prefix}_time_to_fly"]
        for i, dim in enumerate(_DIMENSION_ORDER):
            parts.append(_section(chosen.where(F.col("dimension") == dim), 1 + offset * 3 + i,
                                  f"{prefix}_{dim}", F.lit(1), F.col("bucket"), F.col("avg_delay"),
                                  "double"))
    top = rankings["top_delayed_carriers"]
    parts.append(_section(top, 7, "top_carrier_delayed_flights", F.col("rank"), F.col("carrier"),
                          F.col("delayed_flights"), "double"))
    parts.append(_section(top, 8, "top_carrier_delay_minutes", F.col("rank"), F.col("carrier"),
                          F.col("total_minutes"), "double"))
    parts.append(_section(rankings["worst_average_carrier"], 9, "worst_average_carrier", F.lit(1), F.col("carrier"),
                          F.col("avg_delay"), "double"))
    return _number(parts)


def airport_report(stored: dict[str, DataFrame]) -> DataFrame:
    """(seq, section, position, label, value bigint) from the summaries in ``AIRPORT_SUMMARIES``, in this order:

    top_airports_before_1998 and top_airports_from_1998 (label = airport,
    value = visits), then top_weather_cities (the ten airports with most
    weather-delayed flights, label = hyphenated city, value = count).
    """
    rankings = rankings_from_summaries(stored)
    eras = rankings["top_airports_by_era"]
    parts = [_section(eras.where(F.col("era") == period), order, section, F.col("rank"), F.col("airport"),
                      F.col("visits"), "bigint")
             for order, (period, section) in enumerate(((ERA_BEFORE, "top_airports_before_1998"),
                                                        (ERA_AFTER, "top_airports_from_1998")))]
    parts.append(_section(rankings["top_weather_airports"], 2, "top_weather_cities", F.col("rank"),
                          F.col("city_label"), F.col("weather_delays"), "bigint"))
    return _number(parts)


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report as one tab-separated file in ``seq`` order and return the stored rows."""
    value_type = report.schema["value"].dataType
    (report.repartition(1).sortWithinPartitions("seq")
     .write.mode("overwrite").csv(path, sep="\t", header=True, ignoreLeadingWhiteSpace=False,
                                   ignoreTrailingWhiteSpace=False))
    schema = T.StructType([
        T.StructField("seq", T.IntegerType()), T.StructField("section", T.StringType()),
        T.StructField("position", T.IntegerType()), T.StructField("label", T.StringType()),
        T.StructField("value", value_type)])
    return report.sparkSession.read.csv(path, sep="\t", header=True, schema=schema)
