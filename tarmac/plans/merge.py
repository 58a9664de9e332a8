"""Merging landed and corrected flights into the flight history.

A history folder holds two Parquet tables: ``flights``, the stored history, and
``deliveries``, every landed line merged since.  A merge only
appends its own lines, so its cost follows the landed lines and not the
history, and a merge that stops midway leaves the history as it was: Spark
publishes the appended files when the whole write is done.
:func:`read_history` applies the deliveries to the history, and
:func:`fold_deliveries` stores the outcome as the new history.  Its tables go to
a folder of their own; ``versions`` lists those folders, and a row appended
there switches all readers to the new one at once.

Rules: per (file_name, line_no) the latest delivery counts; if that one is no
flight any more, the line counts as withdrawn.  The match key is (year, month,
day_of_month, carrier, flight_num, origin, dest), compared exactly; a row with
a null in the key matches nothing.  Per key, the row with the greatest
(received_at, file_name, line_no) replaces every history row with that key, or
is inserted.  Rows with a null in the key are inserted once each.  The order
of merges doesn't matter, and merging the same rows twice changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.common import MAX_BROADCAST_ROWS
from tarmac.schemas import FLIGHT_COLUMNS, FLIGHT_MATCH_KEY, FLIGHT_SCHEMA, LANDED_FLIGHT_SCHEMA

DELIVERY_ORDER = ["received_at", "file_name", "line_no"]
DELIVERY_SCHEMA = T.StructType([*LANDED_FLIGHT_SCHEMA.fields, T.StructField("withdrawn", T.BooleanType())])
VERSIONS = "version int, folder string"
# Years that a task writes side by side; rows of further years are sorted first.
YEARS_AT_ONCE = 40
# Size of the bitmap of delivered keys: 32 MB.
KEY_BITS = 1 << 28


def init_history(flights: DataFrame, history_path: str) -> None:
    """Store the flight history, replacing any at that path together with its deliveries."""
    _store(flights, history_path)
    flights.sparkSession.createDataFrame([(0, "")], VERSIONS).write.mode("overwrite").parquet(f"{history_path}/versions")


@contextmanager
def _files_open_at_once(spark: SparkSession, files: int) -> Iterator[None]:
    """Let each task write that many partitions side by side, so that it needn't sort its rows by partition first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(files))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _store(flights: DataFrame, folder: str) -> None:
    """Store flights, in files by year, and no deliveries.

    Every task writes its rows where they are: the history is neither
    shuffled nor sorted.
    """
    spark = flights.sparkSession
    spark.createDataFrame([], DELIVERY_SCHEMA).write.mode("overwrite").parquet(f"{folder}/deliveries")
    with _files_open_at_once(spark, YEARS_AT_ONCE):
        (flights.select(*FLIGHT_COLUMNS)
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("year").parquet(f"{folder}/flights"))


def _latest_version(spark: SparkSession, history_path: str) -> tuple[int, str]:
    """Number and folder of the version that readers see."""
    version, folder = spark.read.parquet(f"{history_path}/versions").agg(F.max(F.struct("version", "folder"))).first()[0]
    return version, f"{history_path}/{folder}".rstrip("/")


def fold_deliveries(spark: SparkSession, history_path: str) -> None:
    """Apply all deliveries to the stored history for good, so that readers needn't any more.

    Nothing merges into the history meanwhile.  A line that is delivered
    again later counts as a new line, so fold files once they are final.
    """
    version, current = _latest_version(spark, history_path)
    folder = f"version-{uuid.uuid4().hex[:12]}"
    # Stored first, so that what the deliveries come to is worked out once.
    _delivered(spark, current).write.parquet(f"{history_path}/{folder}/changes")
    changes = spark.read.schema(FLIGHT_SCHEMA).parquet(f"{history_path}/{folder}/changes")
    _store(_apply(_stored(spark, current), changes), f"{history_path}/{folder}")
    (spark.createDataFrame([(version + 1, folder)], VERSIONS).coalesce(1)
     .write.mode("append").parquet(f"{history_path}/versions"))


def merge_into_history(history_path: str, landed: DataFrame, withdrawn: DataFrame | None = None) -> None:
    """Merge typed landed rows (file_name, line_no, received_at + 29 flight columns) into the history.

    ``withdrawn`` may name deliveries (file_name, line_no, received_at) whose
    line is no flight; they end what earlier deliveries of that line said.
    """
    rows = landed.withColumn("withdrawn", F.lit(False))
    if withdrawn is not None:
        rows = rows.unionByName(withdrawn.select(*DELIVERY_ORDER, F.lit(True).alias("withdrawn")),
                                allowMissingColumns=True)
    _, folder = _latest_version(landed.sparkSession, history_path)
    rows.select(*DELIVERY_SCHEMA.names).write.mode("append").parquet(f"{folder}/deliveries")


def _latest_per(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the greatest (received_at, file_name, line_no) per ``keys``.

    An aggregation, not a window: partial maxima are taken map-side, so even
    a key delivered a huge number of times reaches the shuffle as one row
    per task.
    """
    order = [c for c in DELIVERY_ORDER if c not in keys]
    rest = [c for c in rows.columns if c not in keys and c not in order]
    return (rows.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_latest"))
            .select(*keys, "_latest.*").select(*rows.columns))


def _key_known() -> Column:
    known = F.lit(True)
    for c in FLIGHT_MATCH_KEY:
        known = known & F.col(c).isNotNull()
    return known


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    """The stored flights, without deliveries."""
    return (spark.read.parquet(f"{folder}/flights")
            .select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FLIGHT_SCHEMA.fields]))


def _delivered(spark: SparkSession, folder: str) -> DataFrame:
    """The flights that all deliveries come to: one per match key, and those with a null in the key."""
    delivered = spark.read.schema(DELIVERY_SCHEMA).parquet(f"{folder}/deliveries")
    current = _latest_per(delivered, ["file_name", "line_no"]).where(~F.col("withdrawn"))
    winners = _latest_per(current.where(_key_known()), FLIGHT_MATCH_KEY)
    return winners.select(*FLIGHT_COLUMNS).unionByName(current.where(~_key_known()).select(*FLIGHT_COLUMNS))


def _by_key(stored: DataFrame, delivered: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """The delivered match keys, the stored flights that may have one of them, and those that surely don't.

    Few keys are broadcast, and all stored flights may have one.  Of more keys,
    a bitmap of their hashes is broadcast, which has a fixed size: stored
    flights whose bit isn't set need no shuffle to be told apart.
    """
    keys = delivered.where(_key_known()).select(*FLIGHT_MATCH_KEY)
    if keys.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        return F.broadcast(keys), stored, None
    place = 1 + F.pmod(F.xxhash64(*FLIGHT_MATCH_KEY), F.lit(KEY_BITS))
    bitmaps = (keys.groupBy(F.bitmap_bucket_number(place).alias("_bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")))
    position = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1, F.lit(False))
    marked = (stored.withColumn("_bucket", F.bitmap_bucket_number(place))
              .join(F.broadcast(bitmaps), "_bucket", "left").withColumn("_set", is_set))
    return keys, marked.where("_set").select(*FLIGHT_COLUMNS), marked.where("NOT _set").select(*FLIGHT_COLUMNS)


def _apply(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The stored flights that no delivered one replaces, and the delivered ones."""
    keys, doubtful, untouched = _by_key(stored, delivered)
    kept = doubtful.join(keys, FLIGHT_MATCH_KEY, "left_anti").select(*FLIGHT_COLUMNS)
    return (kept if untouched is None else untouched.unionByName(kept)).unionByName(delivered)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The history with all deliveries applied, as the 29 flight columns.

    The history streams through its scan.  Only delivered rows are shuffled,
    and where these are too many to broadcast their keys, the stored rows that
    they may replace.
    """
    _, folder = _latest_version(spark, history_path)
    return _apply(_stored(spark, folder), _delivered(spark, folder))


def changes_since_stored(spark: SparkSession, history_path: str) -> DataFrame:
    """What deliveries change about the stored history: flights with ``sign`` 1 if added, -1 if replaced."""
    _, folder = _latest_version(spark, history_path)
    delivered = _delivered(spark, folder)
    keys, doubtful, _ = _by_key(_stored(spark, folder), delivered)
    return (doubtful.join(keys, FLIGHT_MATCH_KEY, "left_semi")
            .select(*FLIGHT_COLUMNS, F.lit(-1).alias("sign"))
            .unionByName(delivered.withColumn("sign", F.lit(1))))


def upsert_flight_corrections(flights: DataFrame, landed: DataFrame, history_path: str) -> DataFrame:
    """Store ``flights`` as the history at ``history_path``, merge ``landed`` into it for good, return it."""
    init_history(flights, history_path)
    merge_into_history(history_path, landed)
    fold_deliveries(flights.sparkSession, history_path)
    return read_history(flights.sparkSession, history_path)


def _upsert_sql() -> str:
    from tarmac.sources.landing import INGEST_FLIGHT_LINES_SQL
    cols = ", ".join(FLIGHT_COLUMNS)
    known = " AND ".join(f"{c} IS NOT NULL" for c in FLIGHT_MATCH_KEY)
    match = " AND ".join(f"w.{c} = f.{c}" for c in FLIGHT_MATCH_KEY)
    key = ", ".join(FLIGHT_MATCH_KEY)
    return f"""WITH src AS ({INGEST_FLIGHT_LINES_SQL}),
w AS (SELECT * FROM src WHERE {known}
      QUALIFY row_number() OVER (PARTITION BY {key}
                                 ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1)
SELECT {cols} FROM flights f WHERE NOT EXISTS (SELECT 1 FROM w WHERE {match})
UNION ALL SELECT {cols} FROM w
UNION ALL SELECT {cols} FROM src WHERE NOT ({known})"""


# DuckDB statement over views named flights and ontime_lines that states the merge independently.
UPSERT_FLIGHT_CORRECTIONS_SQL = _upsert_sql()
