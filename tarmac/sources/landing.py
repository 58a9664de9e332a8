"""Raw flight text to typed flight rows.

Landing files arrive as comma-separated lines in the 29-field on-time layout.
The rules:

* A line whose first field is exactly ``Year`` is a header, wherever it occurs.
* A line with fewer than 29 fields, not counting trailing empty fields, is
  rejected (so an empty 29th field rejects it) and goes to the quarantine.
* Fields are split on every comma, with no quoting; fields after the 29th
  are ignored.
* ``NA`` or an empty field is null.  An integer field is an optional sign and
  decimal digits, blanks around it ignored; any other text is null and the
  row stays.  Strings are kept exactly as written.

When a file line is delivered more than once, the delivery with the latest
``received_at`` wins; exact copies count once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.columns import parse_int, sentinel_to_null
from tarmac.schemas import FLIGHT_FIELD_COUNT, FLIGHT_FIELDS

HEADER_FIRST_FIELD = "Year"


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, trailing empty fields not counted."""
    return F.size(F.split(F.regexp_replace(line, r",+\z", ""), ",", -1))


def is_header(line: Column) -> Column:
    return F.substring_index(line, ",", 1) == HEADER_FIRST_FIELD


def line_kind(line: Column) -> Column:
    """'header', 'rejected' or 'accepted' for one raw line."""
    return (F.when(is_header(line), F.lit("header"))
            .when(field_count(line) < FLIGHT_FIELD_COUNT, F.lit("rejected"))
            .otherwise(F.lit("accepted")))


def typed_fields(line: Column) -> list[Column]:
    """The 29 typed flight columns of an accepted line."""
    parts = F.split(line, ",", -1)
    cols = []
    for i, (name, dtype) in enumerate(FLIGHT_FIELDS):
        raw = F.get(parts, i)
        if isinstance(dtype, T.IntegerType):
            value = F.when(raw.isin("NA", ""), F.lit(None).cast("int")).otherwise(parse_int(raw))
        else:
            value = sentinel_to_null(raw)
        cols.append(value.cast(dtype).alias(name))
    return cols


def bad_number(line: Column) -> Column:
    """True when an integer field holds text that is neither a sentinel nor a number."""
    parts = F.split(line, ",", -1)
    checks = []
    for i, (_, dtype) in enumerate(FLIGHT_FIELDS):
        if isinstance(dtype, T.IntegerType):
            raw = F.get(parts, i)
            checks.append(~raw.isin("NA", "") & ~raw.rlike(r"^ *[+-]?[0-9]+ *\z"))
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): the line of its latest delivery.

    A single aggregation on the line key; exact copies collapse map-side
    before the shuffle.
    """
    return (lines
            .groupBy("file_name", "line_no")
            .agg(F.max(F.struct("received_at", "line")).alias("_w"))
            .select("file_name", "line_no",
                    F.col("_w.received_at").alias("received_at"),
                    F.col("_w.line").alias("line")))


def parse_flight_lines(lines: DataFrame, line_col: str = "line",
                       keep: tuple[str, ...] = ("file_name", "line_no", "received_at")) -> DataFrame:
    """Accepted lines as typed flight rows, carrying the ``keep`` columns in front."""
    line = F.col(line_col)
    kept = [c for c in keep if c in lines.columns]
    return (lines
            .where(line.isNotNull() & ~is_header(line) & (field_count(line) >= FLIGHT_FIELD_COUNT))
            .select(*kept, *typed_fields(line)))


def rejected_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-header lines with too few fields: the quarantine."""
    line = F.col(line_col)
    return lines.where(line.isNotNull() & ~is_header(line)
                       & (field_count(line) < FLIGHT_FIELD_COUNT))


def ingest_flight_lines(lines: DataFrame, table_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Landing lines to typed flight rows, one per (file_name, line_no).

    With ``table_path`` the typed rows are written there as Parquet and the
    stored table is returned; with ``quarantine_path`` the rejected lines
    (file_name, line_no, received_at, line) are written there too.
    """
    latest = latest_deliveries(lines)
    typed = parse_flight_lines(latest)
    if table_path is None:
        return typed
    spark = lines.sparkSession
    if quarantine_path is not None:
        # Both writes read these rows; a lost block is computed again.
        latest = latest.persist(StorageLevel.MEMORY_AND_DISK)
        typed = parse_flight_lines(latest)
        (rejected_lines(latest).select("file_name", "line_no", "received_at", "line")
         .write.mode("overwrite").parquet(quarantine_path))
    typed.write.mode("overwrite").parquet(table_path)
    if quarantine_path is not None:
        latest.unpersist()
    return spark.read.parquet(table_path)


def read_flight_csv(spark: SparkSession, path: str) -> DataFrame:
    """Flight CSV text files (with header lines) as typed flight rows."""
    return parse_flight_lines(spark.read.text(path).withColumnRenamed("value", "line"), keep=())


def _typed_fields_sql() -> str:
    cols = []
    for i, (name, dtype) in enumerate(FLIGHT_FIELDS, start=1):
        f = f"p[{i}]"
        if isinstance(dtype, T.IntegerType):
            cols.append(f"CASE WHEN {f} IN ('NA', '') THEN NULL "
                        f"WHEN regexp_matches({f}, '^ *[+-]?[0-9]+ *$') "
                        f"THEN TRY_CAST(trim({f}) AS INTEGER) END AS {name}")
        else:
            cols.append(f"CASE WHEN {f} IN ('NA', '') THEN NULL ELSE {f} END AS {name}")
    return ",\n       ".join(cols)


# DuckDB statement over a view named ontime_lines that states the ingest rules independently.
INGEST_FLIGHT_LINES_SQL = f"""WITH latest AS (
  SELECT file_name, line_no, max(received_at) AS received_at, arg_max(line, received_at) AS line
  FROM ontime_lines GROUP BY file_name, line_no),
k AS (
  SELECT file_name, line_no, received_at, string_split(line, ',') AS p FROM latest
  WHERE split_part(line, ',', 1) <> 'Year'
    AND len(string_split(regexp_replace(line, ',+$', ''), ',')) >= 29)
SELECT file_name, line_no, received_at,
       {_typed_fields_sql()}
FROM k"""
