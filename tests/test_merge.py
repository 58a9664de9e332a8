"""Merging corrections into the flight history, on made-up rows."""

import glob
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tarmac.plans import merge
from tarmac.plans.merge import changes_since_stored, fold_deliveries, init_history, merge_into_history, read_history
from tarmac.plans.summaries import read_summaries, refresh_summaries, store_summaries
from tarmac.schemas import FLIGHT_COLUMNS, FLIGHT_SCHEMA, LANDED_FLIGHT_SCHEMA
from tarmac.sources.landing import ingest_flight_lines
from tarmac.sources.tables import read_table


def flight(day, flight_num, arr_delay, origin="ORD"):
    values = {c: None for c in FLIGHT_COLUMNS}
    values.update(year=2008, month=7, day_of_month=day, day_of_week=1, carrier="AA",
                  flight_num=flight_num, origin=origin, dest="ATL", arr_delay=arr_delay,
                  cancelled=0, diverted=0, crs_dep_time=900, crs_arr_time=1100)
    return values


def landed(received, file_name, line_no, **values):
    row = {"file_name": file_name, "line_no": line_no, "received_at": received}
    row.update(flight(**values))
    return row


def as_df(spark, dicts, schema):
    return spark.createDataFrame([tuple(d[f.name] for f in schema.fields) for d in dicts], schema)


def test_merge_rules(spark, scratch):
    history = [flight(1, 10, 5), flight(1, 10, 5), flight(2, 20, 7), flight(3, 30, 9, origin=None)]
    init_history(as_df(spark, history, FLIGHT_SCHEMA), scratch)
    t1, t2 = datetime(2008, 8, 1), datetime(2008, 9, 1)
    source = [
        landed(t1, "a", 1, day=1, flight_num=10, arr_delay=50),   # replaces both copies
        landed(t2, "b", 1, day=1, flight_num=10, arr_delay=60),   # later delivery wins
        landed(t1, "a", 2, day=4, flight_num=40, arr_delay=1),    # new flight inserted
        landed(t1, "a", 3, day=5, flight_num=50, arr_delay=2, origin=None),  # null key: inserted
    ]
    merge_into_history(scratch, as_df(spark, source, LANDED_FLIGHT_SCHEMA))
    first = sorted((r.day_of_month, r.flight_num, r.arr_delay) for r in read_history(spark, scratch).collect())
    assert first == [(1, 10, 60), (2, 20, 7), (3, 30, 9), (4, 40, 1), (5, 50, 2)]
    # An older delivery arriving later does not displace the newer one; a rerun changes nothing.
    merge_into_history(scratch, as_df(spark, source[:1] + source[2:], LANDED_FLIGHT_SCHEMA))
    merge_into_history(scratch, as_df(spark, source, LANDED_FLIGHT_SCHEMA))
    again = sorted((r.day_of_month, r.flight_num, r.arr_delay) for r in read_history(spark, scratch).collect())
    assert again == first
    assert read_history(spark, scratch).where(F.col("origin").isNull()).count() == 2


def test_init_replaces_whole_table(spark, scratch):
    rows = [flight(1, 10, 5), dict(flight(1, 11, 6), month=8)]
    init_history(as_df(spark, rows, FLIGHT_SCHEMA), scratch)
    init_history(as_df(spark, rows[:1], FLIGHT_SCHEMA), scratch)
    assert [(r.month, r.flight_num) for r in read_history(spark, scratch).collect()] == [(7, 10)]


def test_merge_leaves_stored_history_alone_and_collapses_copies(spark, scratch):
    rows = [flight(1, 10, 5), dict(flight(1, 11, 6), month=8)]
    init_history(as_df(spark, rows, FLIGHT_SCHEMA), scratch)
    stored = {p: os.path.getmtime(p) for p in glob.glob(f"{scratch}/flights/year=2008/*.parquet")}
    assert stored
    t1 = datetime(2008, 8, 1)
    copies = [landed(t1, "a", 1, day=1, flight_num=10, arr_delay=70) for _ in range(50)]
    loose = [landed(t1, "a", 2, day=2, flight_num=12, arr_delay=3, origin=None) for _ in range(20)]
    merge_into_history(scratch, as_df(spark, copies + loose, LANDED_FLIGHT_SCHEMA))
    got = sorted((r.month, r.flight_num, r.arr_delay) for r in read_history(spark, scratch).collect())
    assert got == [(7, 10, 70), (7, 12, 3), (8, 11, 6)]
    assert {p: os.path.getmtime(p) for p in glob.glob(f"{scratch}/flights/year=2008/*.parquet")} == stored


def _numbers(spark, path):
    return sorted((r.flight_num, r.arr_delay) for r in read_history(spark, path).collect())


def test_merge_that_stops_midway_changes_nothing(spark, scratch):
    init_history(as_df(spark, [flight(1, 10, 5)], FLIGHT_SCHEMA), scratch)
    rows = as_df(spark, [landed(datetime(2008, 8, 1), "a", i, day=1, flight_num=i, arr_delay=i)
                         for i in range(1, 21)], LANDED_FLIGHT_SCHEMA).repartition(4, "line_no")
    broken = rows.withColumn("arr_delay", F.when(F.col("line_no") == 20, F.raise_error(F.lit("stopped")).cast("int"))
                             .otherwise(F.col("arr_delay")))
    with pytest.raises(Exception, match="stopped"):
        merge_into_history(scratch, broken)
    assert _numbers(spark, scratch) == [(10, 5)]
    merge_into_history(scratch, rows)
    assert _numbers(spark, scratch) == [(i, i) for i in range(1, 21)]


def test_redelivered_line_leaves_no_older_version(spark, scratch):
    """A line that names another flight later, or none, takes back what it said before."""
    init_history(as_df(spark, [flight(1, 10, 5)], FLIGHT_SCHEMA), scratch)
    t1, t2, t3 = datetime(2008, 8, 1), datetime(2008, 9, 1), datetime(2008, 10, 1)
    merge_into_history(scratch, as_df(spark, [landed(t1, "a", 1, day=1, flight_num=10, arr_delay=50),
                                              landed(t1, "a", 2, day=1, flight_num=20, arr_delay=1)],
                                      LANDED_FLIGHT_SCHEMA))
    assert _numbers(spark, scratch) == [(10, 50), (20, 1)]
    merge_into_history(scratch, as_df(spark, [landed(t2, "a", 1, day=1, flight_num=11, arr_delay=60)],
                                      LANDED_FLIGHT_SCHEMA))
    assert _numbers(spark, scratch) == [(10, 5), (11, 60), (20, 1)]
    withdrawn = spark.createDataFrame([("a", 2, t3)], "file_name string, line_no bigint, received_at timestamp")
    merge_into_history(scratch, as_df(spark, [], LANDED_FLIGHT_SCHEMA), withdrawn)
    assert _numbers(spark, scratch) == [(10, 5), (11, 60)]


def test_folded_history_is_the_same_and_takes_further_deliveries(spark, scratch):
    init_history(as_df(spark, [flight(1, 10, 5), flight(2, 20, 7), flight(3, 30, 9, origin=None)], FLIGHT_SCHEMA), scratch)
    t1, t2 = datetime(2008, 8, 1), datetime(2008, 9, 1)
    merge_into_history(scratch, as_df(spark, [landed(t1, "a", 1, day=1, flight_num=10, arr_delay=50),
                                              landed(t1, "a", 2, day=4, flight_num=40, arr_delay=1, origin=None)], LANDED_FLIGHT_SCHEMA))
    expected = [(10, 50), (20, 7), (30, 9), (40, 1)]
    assert _numbers(spark, scratch) == expected
    fold_deliveries(spark, scratch)
    assert _numbers(spark, scratch) == expected and changes_since_stored(spark, scratch).count() == 0
    merge_into_history(scratch, as_df(spark, [landed(t2, "b", 1, day=2, flight_num=20, arr_delay=70)], LANDED_FLIGHT_SCHEMA))
    assert _numbers(spark, scratch) == [(10, 50), (20, 70), (30, 9), (40, 1)]
    assert sorted((r.arr_delay, r.sign) for r in changes_since_stored(spark, scratch).collect()) == [(7, -1), (70, 1)]


def test_refreshed_summaries_equal_new_ones_and_stay_when_repeated(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    flights, planes, airports, lines = (read_table(spark, data_dir, name) for name in ("flights", "planes", "airports", "ontime_lines"))
    init_history(flights, f"{scratch}/history")
    store_summaries(flights, planes, airports, f"{scratch}/summaries")
    landed_rows = ingest_flight_lines(lines).persist()
    tables = []
    for _ in range(2):
        merge_into_history(f"{scratch}/history", landed_rows)
        refresh_summaries(changes_since_stored(spark, f"{scratch}/history"), planes, airports, f"{scratch}/summaries")
        tables.append({name: sorted(map(tuple, table.collect()), key=str)
                       for name, table in read_summaries(spark, f"{scratch}/summaries").items()})
    store_summaries(read_history(spark, f"{scratch}/history"), planes, airports, f"{scratch}/anew")
    anew = {name: sorted(map(tuple, table.collect()), key=str) for name, table in read_summaries(spark, f"{scratch}/anew").items()}
    assert tables == [anew, anew]


def test_many_deliveries_leave_the_stored_history_where_it_is(spark, scratch, monkeypatch):
    monkeypatch.setattr(merge, "MAX_BROADCAST_ROWS", 5)
    monkeypatch.setattr(merge, "KEY_BITS", 1 << 17)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = [flight(1 + n % 28, n, 5) for n in range(3000)] + [flight(3, 30, 9, origin=None)] * 2
        init_history(as_df(spark, history, FLIGHT_SCHEMA), scratch)
        source = [landed(datetime(2008, 8, 1), "a", n, day=1 + n % 28, flight_num=n, arr_delay=50) for n in range(0, 4000, 10)]
        merge_into_history(scratch, as_df(spark, source, LANDED_FLIGHT_SCHEMA))
        expected = sorted([(n, 50 if n % 10 == 0 else 5) for n in range(3000)] + [(n, 50) for n in range(3000, 4000, 10)] + [(30, 9)] * 2)
        read = lambda: read_history(spark, scratch)
        assert sorted((r.flight_num, r.arr_delay) for r in read().collect()) == expected
        changes = changes_since_stored(spark, scratch).groupBy("sign").count().collect()
        assert {r.sign: r["count"] for r in changes} == {1: 400, -1: 300}
        # Flights that no delivery can replace reach the result without an exchange.
        keys, doubtful, untouched = merge._by_key(merge._stored(spark, scratch), merge._delivered(spark, scratch))
        assert 300 <= doubtful.count() < 330 and doubtful.count() + untouched.count() == len(history)
        fold_deliveries(spark, scratch)
        assert sorted((r.flight_num, r.arr_delay) for r in read().collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_storing_a_history_shuffles_nothing(spark, scratch):
    rows = [flight(1, n, 5) | {"year": 1987 + n % 22} for n in range(100)]
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    init_history(as_df(spark, rows, FLIGHT_SCHEMA).coalesce(2), scratch)
    assert spark.conf.get(setting) == before
    # Shuffled by year, a year's few rows would lie in one file; both tasks write their own.
    assert len(glob.glob(f"{scratch}/flights/year=1990/*.parquet")) == 2
    assert read_history(spark, scratch).count() == 100
