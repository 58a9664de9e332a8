"""Readers and ingest rules for the inputs.

* ``tables``   – the typed Parquet tables (flights, planes, airports, landing lines).
* ``landing``  – raw landing lines and flight CSV text to typed flight rows.
* ``registry`` – the aircraft registry and the airport list as one row per key.
"""

from tarmac.sources.landing import (
    ingest_flight_lines,
    latest_deliveries,
    parse_flight_lines,
    read_flight_csv,
)
from tarmac.sources.registry import (
    ingest_airports,
    ingest_planes,
    read_airports_csv,
    read_planes_csv,
)
from tarmac.sources.tables import read_table

__all__ = [
    "ingest_airports",
    "ingest_flight_lines",
    "ingest_planes",
    "latest_deliveries",
    "parse_flight_lines",
    "read_airports_csv",
    "read_flight_csv",
    "read_planes_csv",
    "read_table",
]
