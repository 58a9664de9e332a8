"""A rolling picture of departures and delays per airport, kept up to date as legs arrive.

Spark's own windowed aggregation keeps the running sums in its state store,
which the stream's checkpoint covers.  There is no watermark: a leg counts
however late it arrives, and the state grows with airports and hours, not with legs.

Each batch yields new totals for the windows that its legs fall into.  They are
written to a folder named for the batch, which a repeated batch replaces, and
readers take each window's latest totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarmac.streaming.landing import read_or_empty

WINDOW_LENGTH, WINDOW_STEP = "3 hours", "1 hour"
LATE_MINUTES = 15
_MINUTE = 60_000_000

TOTALS = ("airport string, window_start timestamp, departures bigint, cancelled_legs bigint, late_legs bigint, "
          "delay_micros bigint, delays bigint")


def airport_delay_windows(legs: DataFrame) -> DataFrame:
    """Totals per airport and window, for a stream of legs or a table: see ``TOTALS``."""
    flown = F.col("cancelled") == 0
    delay = F.when(flown, F.unix_micros("act_dep") - F.unix_micros("sched_dep"))
    return (legs.where("origin IS NOT NULL").withColumn("delay", delay)
            .groupBy(F.col("origin").alias("airport"), F.window("sched_dep", WINDOW_LENGTH, WINDOW_STEP).alias("hours"))
            .agg(F.count(F.lit(1)).alias("departures"), F.count_if(~flown).alias("cancelled_legs"),
                 F.count_if(F.col("delay") >= LATE_MINUTES * _MINUTE).alias("late_legs"),
                 F.sum("delay").alias("delay_micros"), F.count("delay").alias("delays"))
            .select("airport", F.col("hours.start").alias("window_start"), "departures", "cancelled_legs", "late_legs",
                    "delay_micros", "delays"))


def run_airport_delay_windows(legs: DataFrame, output_path: str, checkpoint_path: str) -> StreamingQuery:
    """Take in all legs that have arrived, then stop; the next call resumes there."""
    def store(totals: DataFrame, batch: int) -> None:
        totals.write.mode("overwrite").parquet(f"{output_path}/batch={batch}")

    query = (airport_delay_windows(legs).writeStream.outputMode("update").foreachBatch(store)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_airport_delay_windows(spark: SparkSession, output_path: str) -> DataFrame:
    """(airport, window_start, departures, cancelled_legs, late_legs, avg_delay) as of the last batch."""
    totals = read_or_empty(spark, output_path, StructType.fromDDL(f"{TOTALS}, batch bigint"))
    columns = ["departures", "cancelled_legs", "late_legs", "delay_micros", "delays"]
    return (totals.groupBy("airport", "window_start").agg(F.max_by(F.struct(*columns), "batch").alias("latest"))
            .select("airport", "window_start", "latest.departures", "latest.cancelled_legs", "latest.late_legs",
                    (F.try_divide("latest.delay_micros", "latest.delays") / _MINUTE).alias("avg_delay")))
