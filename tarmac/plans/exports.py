"""Export of the monthly top airports as one CSV file per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.common import order_desc
from tarmac.operators.traffic import TOP_AIRPORTS_BY_MONTH_SQL, top_airports_by_month

_FILE_SCHEMA = T.StructType([
    T.StructField("month", T.IntegerType()),
    T.StructField("airport", T.StringType()),
    T.StructField("count", T.LongType()),
])


def write_monthly_csv(ranked: DataFrame, path: str) -> None:
    """Write (month, rank, airport, visits) as ``path/m=<month>/part-*.csv``.

    Each month's file has the header ``month,airport,count`` and its rows in
    rank order.  Rows are routed by month (at most k per month) and sorted
    within each task; the partition column is a copy of the month so that
    the files keep it.  The folder is replaced as a whole on every run, also
    months that this run lacks; blanks in codes are kept.
    """
    (ranked.withColumn("m", F.col("month"))
     .repartition("m")
     .sortWithinPartitions("m", "rank")
     .select("month", "airport", F.col("visits").alias("count"), "m")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("m")
     .csv(path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))


def read_monthly_csv(spark, path: str) -> DataFrame:
    """The exported rows as (month, rank, airport, visits), rank restated from the file order rule."""
    schema = T.StructType([*_FILE_SCHEMA.fields, T.StructField("m", T.IntegerType())])
    rows = spark.read.csv(path, header=True, schema=schema, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    rank = F.row_number().over(Window.partitionBy("month").orderBy(*order_desc("count", "airport")))
    return rows.select("month", rank.alias("rank"), "airport", F.col("count").alias("visits"))


def monthly_top_airports_export(flights: DataFrame, path: str, k: int = 100) -> DataFrame:
    """Write each month's k busiest airports as a CSV file and return the written rows."""
    write_monthly_csv(top_airports_by_month(flights, k), path)
    return read_monthly_csv(flights.sparkSession, path)


# DuckDB statement over a view named flights: the exported rows are the monthly ranking.
MONTHLY_TOP_AIRPORTS_EXPORT_SQL = TOP_AIRPORTS_BY_MONTH_SQL
