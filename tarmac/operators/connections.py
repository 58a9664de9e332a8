"""Changing planes: connections that carriers offer at their hubs, and journeys made of them."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scheduled minutes between landing and the next departure that make a connection, and the least that it takes.
SHORTEST_WAIT, LONGEST_WAIT = 45, 180
CHANGE_MINUTES = 30
_MINUTE = 60_000_000
_DAY = 1440 * _MINUTE
# Low bits of an arrival that count the legs up to it.
_LEG_BITS = 10
# Arrivals that a search holds at once, of eight bytes each.
MOST_ARRIVALS = 1 << 25


def missed_connections_by_hub(legs: DataFrame) -> DataFrame:
    """(airport, carrier, connections, cancelled, missed, unknown, failed_share) per airport and carrier with connections.

    A connection is a leg and one that leaves 45 to 180 minutes after it lands,
    by schedule, with the same carrier and not back to where the first came from.
    It is cancelled if either leg is, unknown if an actual time is missing, and
    missed with less than 30 minutes to change.

    Legs meet in buckets of time as long as the waiting times' range, so a hub's
    legs spread over many tasks, and pairs are counted where they are found.
    """
    width = (LONGEST_WAIT - SHORTEST_WAIT) * _MINUTE
    due = F.unix_micros("sched_arr")
    first, last = (F.floor((due + wait * _MINUTE) / width) for wait in (SHORTEST_WAIT, LONGEST_WAIT))
    inbound = (legs.where("sched_arr IS NOT NULL")
               .select("carrier", F.col("dest").alias("airport"), F.col("origin").alias("came_from"), due.alias("due"),
                       (F.unix_micros("act_arr") + CHANGE_MINUTES * _MINUTE).alias("ready"), (F.col("cancelled") != 0).alias("first_off"),
                       F.explode(F.sequence(first, last)).alias("bucket")))
    leaves = F.unix_micros("sched_dep")
    outbound = legs.select("carrier", F.col("origin").alias("airport"), F.col("dest").alias("goes_to"), leaves.alias("leaves"),
                           F.unix_micros("act_dep").alias("left"), (F.col("cancelled") != 0).alias("second_off"),
                           F.floor(leaves / width).alias("bucket"))
    wait = F.col("leaves") - F.col("due")
    off = F.col("first_off") | F.col("second_off")
    unknown = ~off & (F.col("ready").isNull() | F.col("left").isNull())
    counts = (inbound.join(outbound, ["carrier", "airport", "bucket"])
              .where((F.col("came_from") != F.col("goes_to")) & wait.between(SHORTEST_WAIT * _MINUTE, LONGEST_WAIT * _MINUTE))
              .groupBy("airport", "carrier")
              .agg(F.count(F.lit(1)).alias("connections"), F.count_if(off).alias("cancelled"),
                   F.count_if(~off & (F.col("left") < F.col("ready"))).alias("missed"), F.count_if(unknown).alias("unknown")))
    return counts.withColumn("failed_share", F.try_divide(F.col("cancelled") + F.col("missed"), F.col("connections") - F.col("unknown")))


def _shortest_from_one_day(legs: pd.DataFrame) -> pd.DataFrame:
    """Shortest journeys that begin on the first of two days, whose legs these are; length and legs are one number.

    From the last departure to the first, each leg learns where it leads: to its
    destination, and where later legs from there lead that can be reached in time.
    An arrival and the legs up to it are one number, so the least is the earliest
    and, of equal ones, that with the fewest legs.  What can be reached is kept for
    every time of departure, so of many legs only some destinations are searched at a time.
    """
    number, airports = pd.factorize(pd.concat([legs["origin"], legs["dest"]]))
    origin, dest = np.split(number, 2)
    begin = int(legs["day"].iloc[0]) * _DAY
    leaves, lands = (legs[c].to_numpy() - begin for c in ("leaves", "lands"))
    order = np.argsort(-leaves, kind="stable")
    legs_by_departure = list(zip(*(values[order].tolist() for values in (origin, dest, leaves, lands))))
    departures = len(legs[["origin", "leaves"]].drop_duplicates()) + len(airports)
    width = max(1, MOST_ARRIVALS // departures)
    found = [_arrivals(legs_by_departure, len(airports), first, min(first + width, len(airports)))
             for first in range(0, len(airports), width)]
    start, goal, best = (np.concatenate(values) for values in zip(*found))
    return pd.DataFrame({"origin": airports[start], "dest": airports[goal], "best": best})[start != goal]


def _arrivals(legs: list[tuple[int, int, int, int]], airports: int, first: int, stop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(origin, dest, length and legs) of the shortest journeys to the destinations from ``first`` to before ``stop``."""
    never = np.full(stop - first, 1 << 62)
    best = np.tile(never, (airports, 1))
    # Per airport: its times of departure from late to early, as negative numbers, and where one can get from each on.
    times, reached = [[] for _ in range(airports)], [[never] for _ in range(airports)]
    for start, goal, leaves, lands in legs:
        onward = reached[goal][bisect_right(times[goal], -(lands + SHORTEST_WAIT * _MINUTE))] + 1
        if first <= goal < stop:
            onward[goal - first] = min(onward[goal - first], (lands << _LEG_BITS) + 1)
        if leaves < _DAY:
            np.minimum(best[start], onward - (leaves << _LEG_BITS), out=best[start])
        if times[start] and times[start][-1] == -leaves:
            np.minimum(reached[start][-1], onward, out=reached[start][-1])
        else:
            times[start].append(-leaves)
            reached[start].append(np.minimum(reached[start][-1], onward))
    start, goal = np.nonzero(best >> _LEG_BITS <= _DAY)
    return start, goal + first, best[start, goal]


def fastest_itineraries(legs: DataFrame) -> DataFrame:
    """(origin, dest, minutes, legs, direct_minutes): the shortest scheduled journey between every two airports.

    Changing takes 45 minutes, and a journey at most 24 hours; any carriers and
    number of legs will do.  ``legs`` is the fewest among journeys of that
    length, ``direct_minutes`` the shortest single leg.

    A journey ends by the day after it begins, so the legs of each pair of days
    are searched by a task of their own.  Of legs that leave at one time for one
    airport, the first to land is enough.
    """
    leaves, lands = F.unix_micros("sched_dep"), F.unix_micros("sched_arr")
    day = F.floor(leaves / _DAY)
    usable = (legs.where((F.col("origin") != F.col("dest")) & (lands > leaves) & (lands - leaves <= _DAY))
              .groupBy("origin", "dest", leaves.alias("leaves"), day.alias("day")).agg(F.min(lands).alias("lands")))
    direct = usable.groupBy("origin", "dest").agg((F.min(F.col("lands") - F.col("leaves")) / _MINUTE).alias("direct_minutes"))
    found = (usable.withColumn("day", F.explode(F.array(F.col("day") - 1, "day"))).groupBy("day")
             .applyInPandas(_shortest_from_one_day, "origin string, dest string, best bigint")
             .groupBy("origin", "dest").agg(F.min("best").alias("best")))
    return (found.join(direct, ["origin", "dest"], "left")
            .select("origin", "dest", (F.shiftright("best", _LEG_BITS) / _MINUTE).alias("minutes"),
                    F.col("best").bitwiseAND((1 << _LEG_BITS) - 1).cast("int").alias("legs"), "direct_minutes"))


# DuckDB statement over a view named flight_legs that states the result independently.
MISSED_CONNECTIONS_BY_HUB_SQL = """WITH pairs AS (
  SELECT a.dest AS airport, a.carrier,
         CASE WHEN a.cancelled <> 0 OR b.cancelled <> 0 THEN 'cancelled' WHEN a.act_arr IS NULL OR b.act_dep IS NULL THEN 'unknown'
              WHEN b.act_dep < a.act_arr + INTERVAL 30 minute THEN 'missed' ELSE 'kept' END AS kind
  FROM flight_legs a JOIN flight_legs b ON b.carrier = a.carrier AND b.origin = a.dest AND b.dest <> a.origin
   AND b.sched_dep BETWEEN a.sched_arr + INTERVAL 45 minute AND a.sched_arr + INTERVAL 180 minute)
SELECT airport, carrier, count(*) AS connections, count(*) FILTER (WHERE kind = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE kind = 'missed') AS missed, count(*) FILTER (WHERE kind = 'unknown') AS unknown,
       count(*) FILTER (WHERE kind IN ('cancelled', 'missed')) / nullif(count(*) FILTER (WHERE kind <> 'unknown'), 0) AS failed_share
FROM pairs GROUP BY 1, 2"""
