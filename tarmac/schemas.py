"""Declared schemas of the inputs and of the typed flight table.

Nothing is inferred: raw text is split by position into these columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 flight fields in the order of the public on-time layout, with their types.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day_of_month", T.IntegerType()),
    ("day_of_week", T.IntegerType()),
    ("dep_time", T.IntegerType()),
    ("crs_dep_time", T.IntegerType()),
    ("arr_time", T.IntegerType()),
    ("crs_arr_time", T.IntegerType()),
    ("carrier", T.StringType()),
    ("flight_num", T.IntegerType()),
    ("tail_num", T.StringType()),
    ("actual_elapsed_time", T.IntegerType()),
    ("crs_elapsed_time", T.IntegerType()),
    ("air_time", T.IntegerType()),
    ("arr_delay", T.IntegerType()),
    ("dep_delay", T.IntegerType()),
    ("origin", T.StringType()),
    ("dest", T.StringType()),
    ("distance", T.IntegerType()),
    ("taxi_in", T.IntegerType()),
    ("taxi_out", T.IntegerType()),
    ("cancelled", T.IntegerType()),
    ("cancellation_code", T.StringType()),
    ("diverted", T.IntegerType()),
    ("carrier_delay", T.IntegerType()),
    ("weather_delay", T.IntegerType()),
    ("nas_delay", T.IntegerType()),
    ("security_delay", T.IntegerType()),
    ("late_aircraft_delay", T.IntegerType()),
]

FLIGHT_COLUMNS: list[str] = [name for name, _ in FLIGHT_FIELDS]
FLIGHT_INT_COLUMNS: list[str] = [n for n, t in FLIGHT_FIELDS if isinstance(t, T.IntegerType)]
FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_FIELDS])

# A flight row is accepted only when it has at least this many fields.
FLIGHT_FIELD_COUNT = len(FLIGHT_FIELDS)

# Identity of a flight for merges of corrections into the history.
FLIGHT_MATCH_KEY: list[str] = [
    "year", "month", "day_of_month", "carrier", "flight_num", "origin", "dest",
]

LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

LANDED_FLIGHT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), True),
     T.StructField("line_no", T.LongType(), True),
     T.StructField("received_at", T.TimestampType(), True)]
    + list(FLIGHT_SCHEMA.fields))

# The registry columns in file order; all are text.
PLANE_COLUMNS: list[str] = [
    "tail_num", "type", "manufacturer", "issue_date", "model", "status",
    "aircraft_type", "engine_type", "year",
]
PLANES_RAW_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in PLANE_COLUMNS])

AIRPORTS_RAW_SCHEMA = T.StructType([
    T.StructField("iata", T.StringType(), True),
    T.StructField("airport", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("long", T.DoubleType(), True),
])
