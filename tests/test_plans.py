"""Physical plans: built-in operators only, partial aggregation, group limits, bounded broadcasts."""

from tarmac import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_hot_paths(spark, sf0001):
    for name in ("delay_profile", "top_airports_by_month", "plane_age_delay", "top_weather_cities",
                 "ingest_flight_lines", "state_traffic_by_month_all"):
        text = plan(getattr(jobs, name)(spark, sf0001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_per_group_top_k_limits_before_shuffle(spark, sf0001):
    text = jobs.top_airports_by_month(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_airport_list_is_broadcast(spark, sf0001):
    text = jobs.state_traffic_by_month_all(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in text


def test_delay_profile_scans_once(spark, sf0001):
    text = jobs.delay_profile(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert text.count("FileScan parquet") == 1
    assert "partial_sum" in text
