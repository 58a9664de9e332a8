"""Learned models: held-out quality, exact encodings and brute-force cluster summaries."""

import math
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tarmac.functions.columns import departure_hour
from tarmac.operators import models
from tarmac.sources.tables import read_table


def test_risk_model_scores_every_later_flight_with_useful_ranking(spark, sf001, scratch):
    flights = read_table(spark, sf001, "flights")
    scored = models.arrival_delay_risk_model(flights, f"{scratch}/model")
    eligible = flights.where((F.col("cancelled") == 0) & (F.col("diverted") == 0)
                             & F.col("arr_delay").isNotNull() & (F.col("year") >= 2007))
    assert scored.count() == eligible.count()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                        metricName="areaUnderROC").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.60
    assert os.path.isdir(f"{scratch}/model/classifier")


def test_encodings_equal_direct_group_counts(spark, sf001, scratch):
    rows = models._risk_rows(read_table(spark, sf001, "flights")).where(F.col("year") <= 2006)
    models._write_encodings(rows, f"{scratch}/enc")
    late, total = rows.agg(F.sum("label"), F.count(F.lit(1))).first()
    prior = (late + 1.0) / (total + 2.0)
    stored = spark.read.parquet(f"{scratch}/enc")
    for keys in (("origin", "dest"), ("month",), ("carrier", "month")):
        name = models._encoding_name(keys)
        got = {tuple(r[k] for k in keys): r.log_odds
               for r in stored.where(F.col("feature_group") == name).collect()}
        direct = rows.groupBy(*keys).agg(F.sum("label").alias("late"), F.count(F.lit(1)).alias("n")).collect()
        assert len(got) == len(direct)
        for r in direct:
            rate = (r.late + models.SMOOTHING * prior) / (r.n + models.SMOOTHING)
            want = math.log(rate / (1 - rate)) - math.log(prior / (1 - prior))
            assert math.isclose(got[tuple(r[k] for k in keys)], want, rel_tol=1e-9, abs_tol=1e-12)


def test_clusters_summarise_each_airport_exactly(spark, sf001):
    flights = read_table(spark, sf001, "flights")
    k = 4
    result = {r.airport: r for r in models.airport_delay_profile_clusters(flights, k=k).collect()}
    base = (flights.where(F.col("origin").isNotNull() & F.col("dep_delay").isNotNull())
            .select("origin", departure_hour("crs_dep_time").alias("hour"), "dep_delay").collect())
    per_airport = {}
    for r in base:
        per_airport.setdefault(r.origin, []).append((r.hour, r.dep_delay))
    assert set(result) == set(per_airport)
    assert {r.cluster for r in result.values()} <= set(range(k))
    for airport, obs in per_airport.items():
        row = result[airport]
        assert row.departures == len(obs)
        assert math.isclose(row.avg_dep_delay, sum(d for _, d in obs) / len(obs), rel_tol=1e-9)
        by_hour = {}
        for h, d in obs:
            by_hour.setdefault(h, []).append(d)
        means = {h: sum(v) / len(v) for h, v in by_hour.items()}
        assert math.isclose(row.peak_hour_delay, max(means.values()), rel_tol=1e-9)
        assert math.isclose(means[row.peak_hour], row.peak_hour_delay, rel_tol=1e-9)
