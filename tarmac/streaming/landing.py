"""Structured Streaming over landing deliveries.

Landing deliveries arrive as files of raw lines (file_name, line_no, line,
received_at) in a landing folder.  A stream reads them, and each
micro-batch is merged into state tables through ``foreachBatch``:

* ``landed`` – the latest delivery of every file line with its outcome, and
  typed flight columns for accepted lines; the typed landing table and the
  quarantine of short lines are its two views;
* one table of per-file partial sums for each maintained summary, and the
  summary result itself.

All state tables are partitioned by ``file_name`` and a batch rewrites only
the partitions of the files it carries (dynamic partition overwrite), so the
cost of a batch follows the batch, not the history.  Merging keeps, per file
line, the delivery with the latest ``received_at`` whatever order batches
arrive in; running a batch twice leaves every table as it was.  Together
with the stream checkpoint, a stop or a lost executor between or within
batches neither loses nor doubles a line.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tarmac.operators.common import airport_visits
from tarmac.operators.delays import delay_observations
from tarmac.schemas import LANDED_FLIGHT_SCHEMA, LANDING_SCHEMA
from tarmac.session import materialize
from tarmac.sources.landing import latest_deliveries, line_kind, parse_flight_lines, typed_fields

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("line", T.StringType())])


def landing_stream(spark: SparkSession, landing_path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed lines from Parquet delivery files under ``landing_path``."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` read with ``schema``, or an empty DataFrame before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def overwrite_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` and leave the others untouched.

    Rows are rebalanced by the partition columns, so adaptive execution
    splits a partition value that holds a large share of the rows (one huge
    delivery file) over several write tasks.
    """
    (df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


# Up to this many file names are written into the filter of a state table, which then reads only their partitions.
MAX_NAMED_FILES = 2000


def _touched(spark: SparkSession, path: str, schema: T.StructType, files: DataFrame) -> DataFrame:
    """Rows of the state table for the files of a batch."""
    state = read_or_empty(spark, path, schema)
    names = [row["file_name"] for row in files.limit(MAX_NAMED_FILES + 1).collect()]
    if len(names) > MAX_NAMED_FILES:
        return state.join(files, "file_name", "left_semi")
    return state.where(F.col("file_name").isin(names))


@dataclass(frozen=True)
class Summary:
    """A summary kept up to date from per-file partial sums.

    ``partial`` maps typed flights (with ``file_name``) to partial rows keyed
    by ``file_name`` plus ``keys``; ``finish`` turns the sum of partials over
    all files into the result.
    """

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    partial: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


def _delay_profile_partial(flights: DataFrame) -> DataFrame:
    return (delay_observations(flights, "file_name")
            .groupBy("file_name", "dimension", "bucket")
            .agg(F.sum("dep_delay").alias("total_delay"), F.count(F.lit(1)).alias("flights")))


def _delay_profile_finish(sums: DataFrame) -> DataFrame:
    return sums.select("dimension", "bucket", "total_delay", "flights",
                       (F.col("total_delay") / F.col("flights")).alias("avg_delay"))


def _traffic_partial(flights: DataFrame) -> DataFrame:
    return (airport_visits(flights.where(F.col("month").isNotNull()), "file_name", "year", "month")
            .groupBy("file_name", "year", "month", "airport").agg(F.count(F.lit(1)).alias("visits")))


def _carrier_partial(flights: DataFrame) -> DataFrame:
    return (flights.where(F.col("carrier").isNotNull() & (F.col("carrier_delay") > 0))
            .groupBy("file_name", "carrier")
            .agg(F.count(F.lit(1)).alias("delayed_flights"),
                 F.sum("carrier_delay").alias("total_minutes")))


def _carrier_finish(sums: DataFrame) -> DataFrame:
    return sums.select("carrier", "delayed_flights", "total_minutes",
                       (F.col("total_minutes") / F.col("delayed_flights")).alias("avg_delay"))


DELAY_PROFILE = Summary("delay_profile", ("dimension", "bucket"), ("total_delay", "flights"),
                        _delay_profile_partial, _delay_profile_finish)
AIRPORT_TRAFFIC_BY_MONTH = Summary("airport_traffic_by_month", ("year", "month", "airport"),
                                   ("visits",), _traffic_partial,
                                   lambda s: s.select("year", "month", "airport", "visits"))
CARRIER_DELAYS = Summary("carrier_delays", ("carrier",), ("delayed_flights", "total_minutes"),
                         _carrier_partial, _carrier_finish)


LANDED_STATE_SCHEMA = T.StructType(
    list(LANDING_SCHEMA.fields) + [T.StructField("kind", T.StringType())]
    + [f for f in LANDED_FLIGHT_SCHEMA.fields if f.name not in LANDING_SCHEMA.names])


class LandingIngest:
    """``foreachBatch`` handler that keeps the landing state tables below ``base_path``.

    ``landed`` holds the latest delivery of every file line with its outcome
    (``kind``: header, rejected or accepted) and, for accepted lines, the
    typed flight columns.  Every file of a batch has at least one line, so
    its partition is always rewritten whole.
    """

    def __init__(self, base_path: str, summaries: tuple[Summary, ...] = ()):
        self.base_path = base_path.rstrip("/")
        self.summaries = summaries

    def path(self, name: str) -> str:
        return f"{self.base_path}/{name}"

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.select("file_name").distinct()
        known = _touched(spark, self.path("landed"), LANDED_STATE_SCHEMA, files)
        lines = latest_deliveries(known.select(*LANDING_SCHEMA.names)
                                  .unionByName(batch.select(*LANDING_SCHEMA.names)))
        landed = materialize(lines.select(*LANDING_SCHEMA.names, line_kind(F.col("line")).alias("kind"),
                                          *typed_fields(F.col("line"))))
        overwrite_partitions(landed, self.path("landed"), ["file_name"])
        accepted = landed.where(F.col("kind") == "accepted").select(*LANDED_FLIGHT_SCHEMA.names)
        for summary in self.summaries:
            self._update(spark, summary, accepted, files)

    def _update(self, spark: SparkSession, summary: Summary, flights: DataFrame,
                files: DataFrame) -> None:
        partial_path = self.path(f"partials_{summary.name}")
        partials = summary.partial(flights).withColumn("_marker", F.lit(False))
        # A touched file that no longer contributes keeps a marker row, so that
        # its old partials are replaced rather than left behind.
        marker = (files.join(partials.select("file_name").distinct(), "file_name", "left_anti")
                  .withColumn("_marker", F.lit(True)))
        for c in partials.columns:
            if c not in ("file_name", "_marker"):
                marker = marker.withColumn(c, F.lit(None).cast(partials.schema[c].dataType))
        overwrite_partitions(partials.unionByName(marker), partial_path, ["file_name"])
        stored = spark.read.parquet(partial_path).where(~F.col("_marker"))
        sums = stored.groupBy(*summary.keys).agg(*[F.sum(m).alias(m) for m in summary.measures])
        summary.finish(sums).write.mode("overwrite").parquet(self.path(summary.name))

    def _landed(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.path("landed"), LANDED_STATE_SCHEMA)

    def read_flights(self, spark: SparkSession) -> DataFrame:
        """The typed landing table: one row per accepted (file_name, line_no), latest delivery."""
        return (self._landed(spark).where(F.col("kind") == "accepted")
                .select(*LANDED_FLIGHT_SCHEMA.names))

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        """Non-header lines with too few fields, from their latest delivery."""
        return (self._landed(spark).where(F.col("kind") == "rejected")
                .select(*QUARANTINE_SCHEMA.names))

    def read_summary(self, spark: SparkSession, summary: Summary) -> DataFrame:
        return spark.read.parquet(self.path(summary.name))


class RedeliveryLog:
    """``foreachBatch`` handler keeping, per file line, its first and last arrival and delivery count.

    State is the set of distinct (file_name, line_no, received_at) arrivals,
    partitioned by file; the log is recomputed for the touched files only.
    Header and rejected lines are logged too.
    """

    ARRIVALS = T.StructType([T.StructField("file_name", T.StringType()),
                             T.StructField("line_no", T.LongType()),
                             T.StructField("received_at", T.TimestampType())])
    LOG = T.StructType([T.StructField("file_name", T.StringType()),
                        T.StructField("line_no", T.LongType()),
                        T.StructField("first_received_at", T.TimestampType()),
                        T.StructField("last_received_at", T.TimestampType()),
                        T.StructField("deliveries", T.LongType())])

    def __init__(self, base_path: str):
        self.base_path = base_path.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.select("file_name").distinct()
        known = _touched(spark, f"{self.base_path}/arrivals", self.ARRIVALS, files)
        arrivals = materialize(known.unionByName(batch.select(*self.ARRIVALS.names)).distinct())
        overwrite_partitions(arrivals, f"{self.base_path}/arrivals", ["file_name"])
        log = (arrivals.groupBy("file_name", "line_no")
               .agg(F.min("received_at").alias("first_received_at"),
                    F.max("received_at").alias("last_received_at"),
                    F.count(F.lit(1)).alias("deliveries")))
        overwrite_partitions(log, f"{self.base_path}/log", ["file_name"])

    def read_log(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, f"{self.base_path}/log", self.LOG).select(*self.LOG.names)


class HistoryMerge:
    """``foreachBatch`` handler merging each batch's accepted flights into the flight history.

    The history must already be stored in the mergeable layout
    (:func:`tarmac.plans.merge.init_history`).  Only the latest delivery of
    each file line in the batch takes part; the merge rule itself makes a
    later delivery win over an earlier batch, also one that is no flight any
    more, and a replay change nothing.
    """

    def __init__(self, history_path: str):
        self.history_path = history_path

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        from tarmac.plans.merge import merge_into_history
        latest = latest_deliveries(batch.select(*LANDING_SCHEMA.names))
        merge_into_history(self.history_path, parse_flight_lines(latest),
                           withdrawn=latest.where(line_kind(F.col("line")) != "accepted"))


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint_path: str, name: str | None = None) -> StreamingQuery:
    """Process everything that has landed, in as many micro-batches as the source makes, then stop.

    The checkpoint records processed files and committed batches, so the
    next call resumes where this one stopped.
    """
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint_path)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


# Windows of the daily flight count stay open this long after the latest flight date seen.  Files
# come up to two months after the month they report.
DAILY_WATERMARK = "100 days"


def daily_flights_by_flight_date(stream: DataFrame, watermark: str = DAILY_WATERMARK) -> DataFrame:
    """Streaming count of accepted landed flights per flight date, in event-time windows.

    Event time is the flight date.  The watermark closes a day once flights
    more than ``watermark`` later have been seen; corrections to flights of
    closed days are dropped as late.  A line of a file counts once, however often it is delivered.
    Output rows: (flight_date, window_start, window_end, flights).
    """
    accepted = parse_flight_lines(stream)
    dated = accepted.withColumn(
        "flight_ts",
        F.try_to_timestamp(F.concat_ws("-", "year", "month", "day_of_month"), F.lit("y-M-d")))
    return (dated.where(F.col("flight_ts").isNotNull())
            .withWatermark("flight_ts", watermark)
            .dropDuplicatesWithinWatermark(["file_name", "line_no"])
            .groupBy(F.window("flight_ts", "1 day"))
            .agg(F.count(F.lit(1)).alias("flights"))
            .select(F.to_date(F.col("window.start")).alias("flight_date"),
                    F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "flights"))


def start_daily_flights(stream: DataFrame, output_path: str, checkpoint_path: str,
                        watermark: str = DAILY_WATERMARK) -> StreamingQuery:
    """Append closed daily windows to a Parquet table; runs until caught up."""
    query = (daily_flights_by_flight_date(stream, watermark).writeStream
             .outputMode("append").format("parquet")
             .option("path", output_path).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def daily_flights_so_far(spark: SparkSession, landing_path: str, output_path: str) -> DataFrame:
    """Closed days from the stream's output, and the days still open counted from the landed files.

    Columns: flight_date, window_start, window_end, flights.
    """
    schema = "flight_date date, window_start timestamp, window_end timestamp, flights bigint"
    closed = read_or_empty(spark, output_path, T.StructType.fromDDL(schema))
    last = closed.agg(F.max("flight_date")).first()[0]
    date = F.try_to_timestamp(F.concat_ws("-", "year", "month", "day_of_month"), F.lit("y-M-d"))
    landed = parse_flight_lines(latest_deliveries(spark.read.schema(LANDING_SCHEMA).parquet(landing_path)))
    still_open = (landed.select(date.alias("flight_ts")).where(F.col("flight_ts").isNotNull())
                  .where(F.lit(True) if last is None else F.to_date("flight_ts") > F.lit(last))
                  .groupBy(F.window("flight_ts", "1 day").alias("day")).agg(F.count(F.lit(1)).alias("flights"))
                  .select(F.to_date("day.start").alias("flight_date"), F.col("day.start").alias("window_start"),
                          F.col("day.end").alias("window_end"), "flights"))
    return closed.select("flight_date", "window_start", "window_end", "flights").unionByName(still_open)
