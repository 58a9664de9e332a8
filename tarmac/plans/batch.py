"""Batch entry points over raw landing files.

* :func:`delay_buckets_from_landing` – the standalone delay job: mean
  departure delay of every month, weekday and hour bucket.
* :func:`busiest_airports_from_landing` – the standalone busiest-airports job.
* :func:`seven_questions_batch` – everything at once: ingest the landing
  lines, write the delay report, the airport report, the monthly top-airport
  files and the monthly state traffic, and return a manifest.
* :func:`answers_from_csv` – the same answers from three raw text inputs.

Any failure raises.

Run from the command line with ``python -m tarmac.plans.batch``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import delays, traffic
from tarmac.plans import exports, reports, summaries
from tarmac.session import build_session
from tarmac.sources import landing, registry


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def delay_buckets_from_landing(lines: DataFrame, output_path: str) -> DataFrame:
    """(dimension, bucket, total_delay, flights, avg_delay) from raw landing lines, stored."""
    return _write(delays.delay_profile(landing.ingest_flight_lines(lines)), output_path)


def busiest_airports_from_landing(lines: DataFrame, output_path: str, k: int = 10) -> DataFrame:
    """(rank, airport, visits) of the k busiest airports from raw landing lines, stored."""
    return _write(traffic.top_airports(landing.ingest_flight_lines(lines), k), output_path)


def write_answers(flights: DataFrame, planes_raw: DataFrame, airports_raw: DataFrame,
                  output_dir: str) -> dict[str, DataFrame]:
    """Answer all seven questions from typed flights; return the written outputs by name.

    The flights are scanned once, for the ``summaries``; everything else
    reads those: ``delay_report`` and ``airport_report`` (tab-separated),
    ``monthly_top_airports`` (one CSV per month) and ``state_traffic_by_month``.
    """
    spark = flights.sparkSession
    summaries.store_summaries(flights, planes_raw, airports_raw, f"{output_dir}/summaries")
    stored = summaries.read_summaries(spark, f"{output_dir}/summaries")
    by_month = stored["airport_traffic_by_month"]
    exports.write_monthly_csv(traffic.top_airports_by_month(None, by_month=by_month),
                              f"{output_dir}/monthly_top_airports")
    return {
        "delay_report": reports.write_report(reports.delay_report(stored), f"{output_dir}/delay_report"),
        "airport_report": reports.write_report(reports.airport_report(stored), f"{output_dir}/airport_report"),
        "monthly_top_airports": exports.read_monthly_csv(spark, f"{output_dir}/monthly_top_airports"),
        "state_traffic_by_month": _write(traffic.state_traffic_by_month(None, airports_raw, by_month=by_month),
                                         f"{output_dir}/state_traffic_by_month"),
    }


def seven_questions_batch(lines: DataFrame, planes_raw: DataFrame, airports_raw: DataFrame,
                          output_dir: str) -> DataFrame:
    """Ingest landing lines and answer all seven questions below ``output_dir``.

    Besides the outputs of :func:`write_answers` there are ``flights`` (typed
    rows) and ``quarantine``.  Returns one row per output: (output, path, rows).
    """
    flights = landing.ingest_flight_lines(lines, f"{output_dir}/flights", f"{output_dir}/quarantine")
    written = {"flights": flights, **write_answers(flights, planes_raw, airports_raw, output_dir)}
    manifest = [(name, f"{output_dir}/{name}", df.count()) for name, df in written.items()]
    return lines.sparkSession.createDataFrame(manifest, "output string, path string, rows bigint")


def answers_from_csv(spark: SparkSession, flights_path: str, planes_path: str, airports_path: str,
                     output_dir: str) -> DataFrame:
    """Answer all seven questions from three raw text inputs.

    Flight lines have 29 fields, the registry and the airport list a header.
    Writes the outputs of :func:`write_answers` and returns their rows as
    (report, section, position, label, value): report ``delay``, ``airport``
    or ``month`` (section = month, position = rank).
    """
    written = write_answers(landing.read_flight_csv(spark, flights_path),
                            registry.read_planes_csv(spark, planes_path),
                            registry.read_airports_csv(spark, airports_path), output_dir)
    value = F.col("value").cast("double").alias("value")
    delay, airport = [written[f"{name}_report"].select(F.lit(name).alias("report"), "section", "position", "label", value)
                      for name in ("delay", "airport")]
    month = written["monthly_top_airports"].select(
        F.lit("month").alias("report"), F.col("month").cast("string").alias("section"),
        F.col("rank").alias("position"), F.col("airport").alias("label"), F.col("visits").cast("double").alias("value"))
    return delay.unionByName(airport).unionByName(month)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Answer the seven on-time questions from raw text files.")
    parser.add_argument("--flights", required=True, help="flight lines: text files of 29 comma-separated fields")
    parser.add_argument("--planes", required=True, help="aircraft registry: CSV with a header")
    parser.add_argument("--airports", required=True, help="airport list: CSV with a header")
    parser.add_argument("--out", required=True, help="output folder (its outputs are replaced)")
    args = parser.parse_args(argv)
    answers = answers_from_csv(build_session("tarmac-seven-questions"), args.flights, args.planes, args.airports,
                               args.out)
    for row in answers.where("report <> 'month'").orderBy("report", "section", "position").collect():
        print(f"{row.section}\t{row.position}\t{row.label}\t{row.value}")


if __name__ == "__main__":
    main()


# DuckDB statements over a view named ontime_lines that state the landing jobs independently.
DELAY_BUCKETS_FROM_LANDING_SQL = (
    f"WITH flights AS ({landing.INGEST_FLIGHT_LINES_SQL}), "
    + delays.DELAY_PROFILE_SQL.removeprefix("WITH "))

BUSIEST_AIRPORTS_FROM_LANDING_SQL = (
    f"WITH flights AS ({landing.INGEST_FLIGHT_LINES_SQL}), "
    + traffic.TOP_AIRPORTS_SQL.removeprefix("WITH "))
