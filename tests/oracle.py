"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import date

import duckdb
import pandas as pd

TABLES = ("flights", "planes", "airports", "ontime_lines", "airport_time_zones", "flight_legs")


def duck_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if out[c].map(lambda v: type(v) is date).any():
            out[c] = pd.to_datetime(out[c])
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _missing(v) -> bool:
    if v is None or v is pd.NA or v is pd.NaT:
        return True
    return isinstance(v, float) and math.isnan(v)


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(None if _missing(v) else v for v in rec))
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if hasattr(a, "item"):
        a = a.item()
    if hasattr(b, "item"):
        b = b.item()
    return a == b


def compare(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> tuple[bool, str]:
    """(equal, message): rows compared as multisets, floats to ``rel``."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(duck_frame(sql, data_dir))
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    g, w = _rows(got), _rows(want)
    if len(g) != len(w):
        return False, f"row counts differ: {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        if not all(_same(x, y, rel) for x, y in zip(a, b)):
            return False, f"first differing row: {a} vs {b}"
    return True, f"{len(g)} rows equal"
