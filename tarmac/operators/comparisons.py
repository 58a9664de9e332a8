"""Comparisons on equal terms, and how far they can be trusted.

Flights are first summed to tables whose size the calendar and the route network
bound, not the number of flights; the statistics run on those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import is_known_tail
from tarmac.operators.common import delayed_flights
from tarmac.operators.fleet import join_planes, with_age_class
from tarmac.session import materialize
from tarmac.sources.registry import ingest_planes

# Draws behind each range: the share beyond a bound is then known to about 0.2%.
DRAWS = 10_000
RANGE = (0.025, 0.975)
CONFIDENCE = "carrier string, delayed_flights bigint, avg_delay double"


def carrier_ranking_confidence(flights: DataFrame, draws: int = DRAWS) -> DataFrame:
    """(carrier, delayed_flights, avg_delay, low, high, worst_share): which differences between carriers are more than chance.

    Each draw picks as many dates as there are, with replacement, and takes all
    carrier-delayed flights of a date once per pick, since flights of one day
    share its weather and crowds.  ``low`` and ``high`` hold 95% of a carrier's
    means over the draws, and ``worst_share`` is how often its mean is the
    highest (of equal ones, the greatest code's).

    The tasks share the draws; each gets the sums per date and carrier.
    """
    spark, date = flights.sparkSession, ["year", "month", "day_of_month"]
    daily = (delayed_flights(flights, "carrier").where("carrier IS NOT NULL").groupBy("carrier", *date)
             .agg(F.count(F.lit(1)).alias("flights"), F.sum("carrier_delay").alias("minutes")).toArrow().to_pandas())
    carriers = sorted(daily["carrier"].unique())
    dates = daily.fillna({c: -1 for c in date}).groupby(date).ngroup().to_numpy()
    days = int(dates.max(initial=-1)) + 1
    # A column of flights, then one of minutes, for each carrier.
    sums = np.zeros((days, 2 * len(carriers)))
    place = np.searchsorted(carriers, daily["carrier"])
    sums[dates, place], sums[dates, place + len(carriers)] = daily["flights"], daily["minutes"]

    def draw(batches):
        for batch in batches:
            for number in batch.column("id").to_pylist():
                picks = np.bincount(np.random.default_rng([7, number]).integers(0, days, days), minlength=days)
                count, minutes = np.split(picks @ sums, 2)
                seen = np.flatnonzero(count)
                means = minutes[seen] / count[seen]
                worst = seen[len(seen) - 1 - means[::-1].argmax()]
                yield pa.RecordBatch.from_arrays([pa.array([carriers[at] for at in seen]), pa.array(means), pa.array(seen == worst)],
                                                 names=["carrier", "mean", "worst"])

    low, high = (F.expr(f"percentile_disc({bound}) WITHIN GROUP (ORDER BY mean)") for bound in RANGE)
    ranges = (spark.range(draws if days else 0).mapInArrow(draw, "carrier string, mean double, worst boolean").groupBy("carrier")
              .agg(low.alias("low"), high.alias("high"), (F.count_if("worst") / F.lit(draws)).alias("worst_share")))
    totals = daily.groupby("carrier")[["flights", "minutes"]].sum()
    found = [(carrier, int(row.flights), float(row.minutes / row.flights)) for carrier, row in totals.iterrows()]
    return spark.createDataFrame(found, CONFIDENCE).join(ranges, "carrier")


def age_difference(routes: DataFrame, flights: int) -> float | None:
    """Minutes that old aircraft arrive later than new ones on the same routes, for the same carriers, in the same months.

    ``routes`` has one row per route with its ``cells``, sums per carrier, month
    and age class.  Least squares with a term for each of them: a route's term
    is its mean, taken off on the way, so what is added up over all routes is one
    small matrix of carriers and months.  None if the flights don't determine it.
    """
    levels = routes.select(F.explode("cells").alias("cell")).agg(F.sort_array(F.collect_set("cell.carrier")),
                                                                F.sort_array(F.collect_set("cell.number"))).first()
    carriers, months = ({level: at for at, level in enumerate(values)} for values in levels)
    # Columns: old or not, carriers, months, and last the delay.
    size = 2 + len(carriers) + len(months)

    def add_up(batches):
        total = np.zeros((size, size))
        for batch in batches:
            for cells in batch.column("cells").to_pylist():
                at = np.array([(0, 1 + carriers[c["carrier"]], 1 + len(carriers) + months[c["number"]], size - 1) for c in cells])
                count, minutes = (np.array([c[name] for c in cells], float) for name in ("flights", "minutes"))
                old = np.array([c["old"] for c in cells], float)
                weight = np.stack([old, np.ones_like(old), np.ones_like(old), minutes / count], 1)
                np.add.at(total, (at[:, :, None], at[:, None, :]), count[:, None, None] * weight[:, :, None] * weight[:, None, :])
                own = np.zeros(size)
                np.add.at(own, at, count[:, None] * weight)
                total -= np.outer(own, own) / count.sum()
        row, column = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])], names=["row", "column", "value"])

    sums = (routes.select("cells").mapInArrow(add_up, "row bigint, column bigint, value double").groupBy("row", "column")
            .agg(F.sum("value").alias("value")).toArrow().to_pandas())
    products = np.zeros((size, size))
    products[sums["row"], sums["column"]] = sums["value"]
    others = slice(1, size - 1)
    explained = np.linalg.pinv(products[others, others], rcond=1e-12, hermitian=True) @ products[others, 0]
    own = products[0, 0] - products[0, others] @ explained
    return float((products[0, -1] - products[others, -1] @ explained) / own) if own > 1e-9 * flights else None


def plane_age_delay_adjusted(flights: DataFrame, planes_raw: DataFrame) -> DataFrame:
    """(age_class, flights, avg_delay, adjusted_delay): old and new aircraft compared on equal terms.

    ``adjusted_delay`` is the mean arrival delay to expect had that class flown
    all these flights: the same routes, for the same carriers, in the same months.
    """
    known = (flights.where(is_known_tail("tail_num")).select("tail_num", "year", "month", "origin", "dest", "carrier", "arr_delay")
             .dropna(subset=["month", "origin", "dest", "carrier", "arr_delay"]))
    cells = (with_age_class(join_planes(known, ingest_planes(planes_raw)))
             .groupBy("origin", "dest", "carrier", (F.col("year") * 12 + F.col("month")).alias("number"), (F.col("age_class") == "old").alias("old"))
             .agg(F.count(F.lit(1)).alias("flights"), F.sum("arr_delay").alias("minutes")))
    routes = materialize(cells.groupBy("origin", "dest")
                         .agg(F.collect_list(F.struct("carrier", "number", "old", "flights", "minutes")).alias("cells")))
    classes = (routes.select(F.inline("cells")).groupBy("old").agg(F.sum("flights").alias("flights"), F.sum("minutes").alias("minutes"))
               .collect())
    flown, minutes = sum(row["flights"] for row in classes), sum(row["minutes"] for row in classes)
    difference = age_difference(routes, flown) if len(classes) == 2 else None
    rows = []
    for row in classes:
        # How far the class lies from the mean of both, weighted by their flights.
        others = 1 - row["flights"] / flown
        moved = None if difference is None else minutes / flown + (others if row["old"] else -others) * difference
        rows.append(("old" if row["old"] else "new", row["flights"], row["minutes"] / row["flights"], moved))
    return flights.sparkSession.createDataFrame(rows, "age_class string, flights bigint, avg_delay double, adjusted_delay double")
