"""Building blocks shared by the analyses: airport fan-out, rankings, bounded broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import label_order

# Upper bound on rows of a dimension that may be broadcast to every executor.
MAX_BROADCAST_ROWS = 200_000


def complete_rows(flights: DataFrame, *cols: str) -> DataFrame:
    """Only ``cols``, and only the rows where every one of them is present.

    Each analysis applies this to the columns it needs, so a flight with no
    delay still counts as traffic elsewhere.  The null tests reach the
    Parquet scan as pushed filters.
    """
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return flights.select(*cols).where(present)


def delayed_flights(flights: DataFrame, cause: str) -> DataFrame:
    """Flights whose delay from ``cause`` (``carrier``, ``weather``, ...) is above zero."""
    return flights.where(F.col(f"{cause}_delay") > 0)


def airport_visits(flights: DataFrame, *keep: str) -> DataFrame:
    """One row per flight end: a flight counts at its origin and at its destination.

    A null end is skipped.  ``keep`` columns are carried along.  The fan-out
    is a generator in the same codegen stage as the scan and the partial
    aggregation that usually follows, so it doubles no shuffle data.
    """
    return (flights
            .select(*keep, F.explode(F.array("origin", "dest")).alias("airport"))
            .where(F.col("airport").isNotNull()))


def broadcast_if_bounded(dim: DataFrame, probe: DataFrame | None = None,
                         max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only when it provably holds at most ``max_rows`` rows.

    ``probe`` is a cheaper DataFrame with at least as many rows as ``dim``
    (for example the raw file a dimension is derived from, whose row count
    Parquet answers from its footers).  Beyond the bound the plain join is
    left to Spark, which shuffles both sides and lets adaptive execution
    pick the strategy from run-time sizes.
    """
    source = probe if probe is not None else dim
    if source.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def order_desc(measure: str, *labels: str) -> list[Column]:
    """Measure descending, then labels descending (compared as strings)."""
    return [F.col(measure).desc()] + [label_order(F.col(lbl)).desc() for lbl in labels]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` by ``order`` with a 1-based rank.

    ``limit`` after ``orderBy`` plans as a bounded top-k (each task keeps k
    rows), so only k rows per task cross the network; the final numbering
    runs over at most k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows of each group with a 1-based rank.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so each task forwards at most k rows per group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def collapse_ties(df: DataFrame, by: Sequence[str], measure: str,
                  labels: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Rows with equal ``measure`` within a group collapse to the greatest label tuple.

    ``carry`` columns come from the surviving row.
    """
    winner = F.max(F.struct(*[F.col(c) for c in labels], *[F.col(c) for c in carry]))
    return (df.groupBy(*by, measure).agg(winner.alias("_w"))
            .select(*by, measure, *[F.col(f"_w.{c}").alias(c) for c in [*labels, *carry]]))


def pick_per_group(df: DataFrame, by: Sequence[str], bucket: str, measure: str,
                   highest: bool, carry: Sequence[str] = ()) -> DataFrame:
    """For each group, the bucket with the highest (or lowest) measure.

    Ties on the measure go to the greatest bucket compared as a decimal
    string (9 beats 12).
    """
    m = F.col(measure) if highest else -F.col(measure)
    key = F.struct(m, label_order(F.col(bucket)))
    chosen = F.max_by(F.struct(F.col(bucket), F.col(measure), *[F.col(c) for c in carry]), key)
    return (df.groupBy(*by).agg(chosen.alias("_w"))
            .select(*by, *[F.col(f"_w.{c}").alias(c) for c in [bucket, measure, *carry]]))
