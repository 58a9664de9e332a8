"""The two reports and the all-questions batch, checked against DuckDB statements of their parts."""

import glob
import math
import os

import pytest

from tarmac.operators import carriers, delays, fleet, traffic, weather
from tarmac.plans import batch, reports
from tarmac.plans.exports import read_monthly_csv, write_monthly_csv
from tarmac.plans.summaries import SUMMARIES, read_summaries, store_summaries
from tarmac.sources.tables import read_table
from tests.fixture_rows import write_fixture
from tests.oracle import compare, duck_frame

SUMMARY_SQL = {
    "delay_profile": delays.DELAY_PROFILE_SQL,
    "airport_traffic_by_era": traffic.AIRPORT_TRAFFIC_BY_ERA_SQL,
    "carrier_delay_stats": carriers.CARRIER_DELAY_STATS_SQL,
    "plane_age_delay": fleet.PLANE_AGE_DELAY_SQL,
    "airport_weather_cities": weather.AIRPORT_WEATHER_CITIES_SQL,
    "airport_traffic_by_month": traffic.AIRPORT_TRAFFIC_BY_MONTH_SQL,
}


def _sections(report):
    out = {}
    for r in report.orderBy("seq").collect():
        out.setdefault(r.section, []).append((r.position, r.label, r.value))
    return out


def _close(a, b):
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_report_matches_its_parts(spark, data_root, folder, scratch):
    data_dir = f"{data_root}/{folder}"
    store_summaries(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "planes"), None, scratch,
                    reports.DELAY_SUMMARIES)
    got = _sections(reports.delay_report(read_summaries(spark, scratch, reports.DELAY_SUMMARIES)))
    ages = duck_frame(fleet.PLANE_AGE_DELAY_SQL, data_dir).sort_values("age_class")
    assert [(p, lbl) for p, lbl, _ in got["plane_age"]] == list(enumerate(ages.age_class, 1))
    assert all(_close(v, w) for (_, _, v), w in zip(got["plane_age"], ages.avg_delay))
    for prefix, sql in (("best", delays.BEST_TIME_TO_FLY_SQL), ("worst", delays.WORST_TIME_TO_FLY_SQL)):
        for r in duck_frame(sql, data_dir).itertuples():
            [(pos, label, value)] = got[f"{prefix}_{r.dimension}"]
            assert pos == 1 and label == str(r.bucket) and _close(value, r.avg_delay)
    top = duck_frame(carriers.TOP_DELAYED_CARRIERS_SQL, data_dir).sort_values("rank")
    assert [(p, lbl) for p, lbl, _ in got["top_carrier_delayed_flights"]] == list(zip(top["rank"], top.carrier))
    assert [v for _, _, v in got["top_carrier_delayed_flights"]] == [float(x) for x in top.delayed_flights]
    assert [v for _, _, v in got["top_carrier_delay_minutes"]] == [float(x) for x in top.total_minutes]
    worst = duck_frame(carriers.WORST_AVERAGE_CARRIER_SQL, data_dir)
    [(_, label, value)] = got["worst_average_carrier"]
    assert label == worst.carrier[0] and _close(value, worst.avg_delay[0])


def test_airport_report_matches_its_parts(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    store_summaries(read_table(spark, data_dir, "flights"), None, read_table(spark, data_dir, "airports"), scratch,
                    reports.AIRPORT_SUMMARIES)
    got = _sections(reports.airport_report(read_summaries(spark, scratch, reports.AIRPORT_SUMMARIES)))
    eras = duck_frame(traffic.TOP_AIRPORTS_BY_ERA_SQL, data_dir)
    for era, section in (("before", "top_airports_before_1998"), ("on_or_after", "top_airports_from_1998")):
        want = eras[eras.era == era].sort_values("rank")
        assert got[section] == list(zip(want["rank"], want.airport, want.visits))
    storms = duck_frame(weather.TOP_WEATHER_AIRPORTS_SQL, data_dir).sort_values("rank")
    assert got["top_weather_cities"] == list(zip(storms["rank"], storms.city_label, storms.weather_delays))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_summaries_hold_what_their_statements_say(spark, data_root, folder, scratch):
    data_dir = f"{data_root}/{folder}"
    store_summaries(*[read_table(spark, data_dir, name) for name in ("flights", "planes", "airports")], scratch)
    assert set(SUMMARY_SQL) == set(SUMMARIES)
    for name, stored in read_summaries(spark, scratch).items():
        ok, message = compare(stored, SUMMARY_SQL[name], data_dir)
        assert ok, f"{name}: {message}"


def test_answers_from_text_files(spark, scratch):
    """The expected rows are worked out by hand from the made-up fixture files."""
    files = write_fixture(scratch)
    answers = batch.answers_from_csv(spark, files["flights"], files["planes"], files["airports"], f"{scratch}/out")
    got = {(r.report, r.section, r.position): (r.label, r.value) for r in answers.collect()}
    assert got["delay", "plane_age", 1] == ("new", 2.0)
    assert got["delay", "plane_age", 2] == ("old", 35.0)
    assert got["delay", "best_month", 1] == ("1", 15.0)
    assert got["delay", "best_day_of_week", 1] == ("2", -4.0)
    assert got["delay", "worst_day_of_week", 1] == ("3", 50.0)
    assert got["delay", "worst_hour", 1] == ("9", 50.0)
    assert got["delay", "top_carrier_delayed_flights", 1] == ("AA", 2.0)
    assert got["delay", "worst_average_carrier", 1] == ("UA", 45.0)
    assert got["airport", "top_airports_from_1998", 1] == ("ORD", 4.0)
    assert got["airport", "top_weather_cities", 1] == ("Chicago", 3.0)
    assert got["month", "12", 1] == ("ORD", 2.0)


def test_batch_writes_every_output(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    manifest = {r.output: r for r in batch.seven_questions_batch(
        read_table(spark, data_dir, "ontime_lines"), read_table(spark, data_dir, "planes"),
        read_table(spark, data_dir, "airports"), scratch).collect()}
    assert set(manifest) == {"flights", "delay_report", "airport_report", "monthly_top_airports",
                             "state_traffic_by_month"}
    assert all(r.rows > 0 for r in manifest.values())
    assert len(glob.glob(f"{scratch}/monthly_top_airports/**/*.csv", recursive=True)) == 12


def test_monthly_export_replaces_months_and_keeps_blanks(spark, scratch):
    """A rerun with fewer months leaves none behind; files have a header and come busiest first."""
    path = f"{scratch}/monthly"
    columns = "month int, rank int, airport string, visits bigint"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_monthly_csv(spark.createDataFrame([(1, 1, "AA", 5), (2, 1, "BB", 4)], columns), path)
        write_monthly_csv(spark.createDataFrame([(1, 2, " CC", 3), (1, 1, "BB", 9)], columns), path)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert sorted(name for name in os.listdir(path) if name.startswith("m=")) == ["m=1"]
    lines = [row.value for row in spark.read.text(f"{path}/m=1").collect()]
    assert lines == ["month,airport,count", "1,BB,9", "1, CC,3"]
    assert [row.airport for row in read_monthly_csv(spark, path).orderBy("rank").collect()] == ["BB", " CC"]
