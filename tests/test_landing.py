"""Parsing rules for raw landing lines, on made-up lines."""

from datetime import datetime

from tarmac.operators.quality import landing_quality_report
from tarmac.schemas import LANDING_SCHEMA
from tarmac.sources.landing import ingest_flight_lines

HEADER = ("Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,"
          "FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,"
          "Distance,TaxiIn,TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,WeatherDelay,"
          "NASDelay,SecurityDelay,LateAircraftDelay")


def line(**over):
    fields = ["2008", "7", "1", "2", "930", "925", "1100", "1055", "AA", "12", "N1", "90", "90", "70",
              "5", "5", "ORD", "ATL", "600", "5", "10", "0", "NA", "0", "0", "0", "0", "0", "0"]
    for idx, value in over.items():
        fields[int(idx[1:])] = value
    return ",".join(fields)


T1 = datetime(2008, 8, 1, 12, 0, 0)
T2 = datetime(2008, 9, 1, 12, 0, 0)


def test_rules(spark):
    rows = [
        ("f1", 1, HEADER, T1),
        ("f1", 2, line(), T1),
        ("f1", 2, line(), T1),  # exact copy counts once
        ("f1", 3, line(f4=" 15", f15="12a", f14="1e3", f9="N/A"), T1),
        ("f1", 4, ",".join(line().split(",")[:28]) + ",", T1),  # empty 29th field
        ("f1", 5, "2008,7,1", T1),
        ("f1", 6, HEADER, T1),  # header mid-file
        ("f1", 7, line(f10="", f8="NA", f16=" ORD") + "," + "x" * 4000, T1),
        ("f1", 8, line(f0="+2008", f1="-3"), T1),
    ]
    lines = spark.createDataFrame(rows, LANDING_SCHEMA)
    out = {r.line_no: r for r in ingest_flight_lines(lines).collect()}
    assert sorted(out) == [2, 3, 7, 8]
    assert out[3].dep_time == 15 and out[3].dep_delay is None and out[3].arr_delay is None
    assert out[3].flight_num is None
    assert out[7].tail_num is None and out[7].carrier is None and out[7].origin == " ORD"
    assert out[8].year == 2008 and out[8].month == -3
    report = landing_quality_report(lines).collect()[0]
    assert (report.total_lines, report.header_lines, report.rejected_lines, report.accepted_lines,
            report.bad_number_lines) == (8, 2, 2, 4, 1)


def test_latest_delivery_wins(spark):
    rows = [("f1", 2, line(f14="5"), T1), ("f1", 2, line(f14="50"), T2), ("f1", 3, line(), T1)]
    out = {r.line_no: r for r in ingest_flight_lines(spark.createDataFrame(rows, LANDING_SCHEMA)).collect()}
    assert out[2].arr_delay == 50 and out[2].received_at == T2
    assert out[3].received_at == T1


def test_ingest_writes_table_and_quarantine(spark, scratch):
    rows = [("f1", 1, HEADER, T1), ("f1", 2, line(), T1), ("f1", 3, "2008,7", T1)]
    lines = spark.createDataFrame(rows, LANDING_SCHEMA)
    typed = ingest_flight_lines(lines, f"{scratch}/flights", f"{scratch}/quarantine")
    assert typed.count() == 1
    quarantine = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert [(q.file_name, q.line_no, q.line) for q in quarantine] == [("f1", 3, "2008,7")]


def test_carriage_return_at_the_end_is_text(spark):
    cut = ",".join(line().split(",")[:28])
    rows = [("f1", 1, line(f28="7\r"), T1), ("f1", 2, cut + ",\r", T1), ("f1", 3, cut + ",", T1)]
    out = {r.line_no: r for r in ingest_flight_lines(spark.createDataFrame(rows, LANDING_SCHEMA)).collect()}
    assert sorted(out) == [1, 2] and out[1].late_aircraft_delay is None and out[2].late_aircraft_delay is None
