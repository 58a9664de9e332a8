"""Airport traffic month by month: a forecast for the year ahead, and lasting turns of the past."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.common import airport_visits

# Years whose calendar months show an airport's seasons, and the visits that the network's seasons count for beside them.
SEASON_YEARS = 3
NETWORK_VISITS = 1000

# A period between two turns lasts at least this many months.
LEAST_MONTHS = 12
PERIODS = "airport string, period int, first_year int, first_month int, months int, avg_share double"


def monthly_visits(flights: DataFrame) -> DataFrame:
    """(airport, number, visits): departures plus arrivals per month, months counted from year 0."""
    return (airport_visits(flights.where(F.col("month").between(1, 12)), "year", "month")
            .groupBy("airport", (F.col("year") * 12 + F.col("month") - 1).alias("number")).agg(F.count(F.lit(1)).alias("visits")))


def airport_traffic_forecast(flights: DataFrame, year: int = 2007, month: int = 7) -> DataFrame:
    """(airport, year, month, forecast, actual): expected visits in the twelve months from the given one on.

    An airport keeps its level of the last twelve months.  How that spreads over
    the year follows its own last three years and, the less traffic it has, the
    whole network's.  There are rows for every airport with a visit before;
    later flights only count as ``actual``.

    After one aggregation of the flights, each airport is one row with its months in a map.
    """
    start = year * 12 + month - 1
    ahead = F.col("number")

    def visits(number: Column) -> Column:
        return F.coalesce(F.try_element_at("visits", number), F.lit(0).cast("bigint"))

    def last_months(count: int) -> Column:
        return F.aggregate(F.sequence(F.lit(start - count), F.lit(start - 1)), F.lit(0).cast("bigint"), lambda total, n: total + visits(n))

    season = sum((visits(ahead - 12 * back) for back in range(1, SEASON_YEARS + 1)), F.lit(0))
    months = (monthly_visits(flights).groupBy("airport")
              .agg(F.map_from_entries(F.collect_list(F.struct("number", "visits"))).alias("visits"), F.min("number").alias("first"))
              .where(F.col("first") < start)
              .select("airport", "visits", last_months(12).alias("level"), last_months(12 * SEASON_YEARS).alias("total"),
                      F.explode(F.sequence(F.lit(start), F.lit(start + 11))).alias("number"))
              .select("airport", "number", "level", "total", season.alias("season"), visits(ahead).alias("actual")))
    # Every airport has a row for each of the twelve months, which together hold all of the network's.
    network = months.withColumn("network", F.sum("season").over(Window.partitionBy("number")))
    usual = F.coalesce(F.try_divide("network", F.sum("network").over(Window.partitionBy("airport"))), F.lit(1 / 12))
    share = (F.col("season") + NETWORK_VISITS * usual) / (F.col("total") + NETWORK_VISITS)
    return network.select("airport", F.floor(ahead / 12).cast("int").alias("year"), (ahead % 12 + 1).cast("int").alias("month"),
                          (F.col("level") * share).alias("forecast"), "actual")


def turning_points(shares: np.ndarray) -> list[int]:
    """First months of the periods that describe a monthly series best, its seasons set aside.

    Periods have a constant mean each.  Another period has to lower the squared
    deviations by more than the noise would let it: three times the variance
    left between years times the logarithm of the length.  Of equal solutions,
    the one with fewer, then with earlier periods is taken.
    """
    size = len(shares)
    if size < 2 * LEAST_MONTHS:
        return [0]
    seasons = np.array([shares[month::12].mean() for month in range(12)])
    x = shares - np.resize(seasons, size)
    price = 3 * log(size) * ((x[12:] - x[:-12]) ** 2).mean() / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(values)]) for values in (x, x * x))
    close = 1e-12 * squares[-1]
    # Least cost of the months before each, and the periods that it takes.
    costs, starts = np.full(size + 1, np.inf), [()] * (size + 1)
    costs[0] = 0
    for end in range(LEAST_MONTHS, size + 1):
        begin = np.arange(end - LEAST_MONTHS + 1)
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = costs[begin] + np.maximum(spread, 0) + price
        best = np.flatnonzero(total <= total.min() + close)
        chosen = min((len(starts[at]), (*starts[at], int(at))) for at in best)[1]
        costs[end], starts[end] = total[chosen[-1]], chosen
    return list(starts[size])


def hub_turning_points(flights: DataFrame) -> DataFrame:
    """(airport, period, first_year, first_month, months, avg_share): when an airport's share of traffic changed for good.

    A month's share is the airport's visits by all visits then; months run
    without gaps from the table's first to its last.  What reaches a single
    task is one airport's months.
    """
    monthly = monthly_visits(flights)
    first, last = monthly.agg(F.min("number"), F.max("number")).first()
    if first is None:
        return flights.sparkSession.createDataFrame([], PERIODS)
    shares = monthly.withColumn("share", F.col("visits") / F.sum("visits").over(Window.partitionBy("number")))

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(last - first + 1)
        series[rows["number"] - first] = rows["share"]
        starts = turning_points(series)
        numbers = first + np.array(starts)
        return pd.DataFrame({"airport": rows["airport"].iloc[0], "period": range(1, len(starts) + 1), "first_year": numbers // 12,
                             "first_month": numbers % 12 + 1, "months": np.diff([*starts, len(series)]),
                             "avg_share": [part.mean() for part in np.split(series, starts[1:])]})

    return shares.select("airport", "number", "share").groupBy("airport").applyInPandas(
        periods, PERIODS)
