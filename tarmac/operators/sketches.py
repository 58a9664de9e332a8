"""Aggregates whose answers may be approximate within a stated error.

Partial states merge across tasks, so a hot key is combined map-side and no
group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import is_known_tail

# Accuracy of the quantile sketch: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Size of a stored distribution: at 1000, ranks are off by less than half a percent in 99 of 100 cases.
DISTRIBUTION_SIZE = 1000
PERIOD_MONTHS = 12


def approx_distinct_tails_by_origin_year(flights: DataFrame) -> DataFrame:
    """(origin, year, distinct_tails): distinct aircraft departing each airport each year.

    The count is exact, from a two-level aggregation: (origin, year, tail)
    triples are deduplicated map-side and shuffled once, then counted per
    (origin, year).  A HyperLogLog sketch per group was rejected: its dense
    registers cost 12-50 KB for each of the many small (origin, year) groups,
    and below about a hundred aircraft its error exceeds 5%, whereas the
    exact count moves only distinct triples.
    """
    return (flights.where(F.col("origin").isNotNull() & is_known_tail("tail_num"))
            .select("origin", "year", "tail_num").distinct()
            .groupBy("origin", "year")
            .agg(F.count(F.lit(1)).cast("double").alias("distinct_tails")))


def approx_delay_quantiles_by_carrier(flights: DataFrame,
                                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(carrier, n, p50, p90): approximate median and 90th percentile of departure delay.

    Each returned value is an actual delay of that carrier; ``n`` is exact.
    """
    q = F.percentile_approx("dep_delay", [0.5, 0.9], accuracy)
    return (flights.where(F.col("carrier").isNotNull() & F.col("dep_delay").isNotNull())
            .groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("carrier", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def store_delay_distributions(flights: DataFrame, path: str) -> DataFrame:
    """Store the departure delays of each carrier and flight date as a quantile sketch; return them.

    A sketch holds a few thousand values however many flights it stands for, and
    sketches merge, so any period's percentiles follow without the flights.
    """
    (flights.where("carrier IS NOT NULL AND dep_delay IS NOT NULL").where(F.col("month").between(1, 12))
     .groupBy("carrier", "year", "month", "day_of_month")
     .agg(F.kll_sketch_agg_bigint(F.col("dep_delay").cast("bigint"), DISTRIBUTION_SIZE).alias("delays"))
     .write.mode("overwrite").parquet(path))
    return flights.sparkSession.read.parquet(path)


def rolling_delay_percentiles(distributions: DataFrame) -> DataFrame:
    """(carrier, year, month, flights, p50, p90) over each month and the eleven before it.

    Reads stored distributions only.  They are merged by month first, then a
    month's merged sketch goes to the periods of the carrier that hold it.
    """
    number = F.col("year") * 12 + F.col("month") - 1
    monthly = distributions.groupBy("carrier", number.alias("number")).agg(F.kll_merge_agg_bigint("delays").alias("delays"))
    periods = monthly.withColumn("number", F.explode(F.sequence("number", F.col("number") + PERIOD_MONTHS - 1)))
    whole = (periods.join(monthly.select("carrier", "number"), ["carrier", "number"], "left_semi")
             .groupBy("carrier", "number").agg(F.kll_merge_agg_bigint("delays").alias("delays")))
    p50, p90 = (F.kll_sketch_get_quantile_bigint("delays", F.lit(share)).cast("double") for share in (0.5, 0.9))
    return whole.select("carrier", F.floor(F.col("number") / 12).cast("int").alias("year"), (F.col("number") % 12 + 1).alias("month"),
                        F.kll_sketch_get_n_bigint("delays").alias("flights"), p50.alias("p50"), p90.alias("p90"))
