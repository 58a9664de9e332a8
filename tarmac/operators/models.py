"""Learned models over the flight history, trained and applied with Spark ML.

Both models train on distributed DataFrames (no sampling, no driver-side
fitting) and store what they learn, so scoring can run as a separate job.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import departure_hour
from tarmac.operators.common import broadcast_if_bounded

# Flight years up to this one train the delay-risk model; later years are scored.
LAST_TRAINING_YEAR = 2006
# An arrival this many minutes late or more counts as late.
LATE_MINUTES = 15

# Feature groups: each becomes the smoothed log-odds of a late arrival for its key values.
ENCODED_KEYS: tuple[tuple[str, ...], ...] = (
    ("carrier",), ("origin",), ("dest",), ("month",), ("dep_hour",), ("arr_hour",),
    ("carrier", "month"), ("origin", "dep_hour"), ("origin", "dest"),
)
# Pseudo-count that pulls rare key values towards the overall late rate.
SMOOTHING = 100.0
SCORED_COLUMNS = ("year", "month", "day_of_month", "carrier", "flight_num", "origin", "dest",
                  "crs_dep_time")


def _risk_rows(flights: DataFrame) -> DataFrame:
    """Completed flights with the late label and the facts known before departure."""
    return (flights
            .where((F.col("cancelled") == 0) & (F.col("diverted") == 0) & F.col("arr_delay").isNotNull())
            .select(*SCORED_COLUMNS,
                    (F.col("arr_delay") >= LATE_MINUTES).cast("int").alias("label"),
                    departure_hour("crs_dep_time").alias("dep_hour"),
                    departure_hour("crs_arr_time").alias("arr_hour"),
                    F.coalesce(F.col("distance").cast("double"), F.lit(0.0)).alias("f_distance"),
                    F.coalesce(F.col("crs_elapsed_time").cast("double"), F.lit(0.0)).alias("f_elapsed")))


def _encoding_name(keys: tuple[str, ...]) -> str:
    return "enc_" + "_".join(keys)


def _encoded_columns() -> list[str]:
    columns: list[str] = []
    for keys in ENCODED_KEYS:
        columns += [k for k in keys if k not in columns]
    return columns


def _apply_encodings(rows: DataFrame, encodings_path: str) -> DataFrame:
    """Add one encoded column per feature group from the stored encoding table."""
    table = rows.sparkSession.read.parquet(encodings_path)
    out = rows
    for keys in ENCODED_KEYS:
        name = _encoding_name(keys)
        group = (table.where(F.col("feature_group") == name)
                 .select(*keys, F.col("log_odds").alias(name)))
        out = (out.join(broadcast_if_bounded(group), list(keys), "left")
               .withColumn(name, F.coalesce(F.col(name), F.lit(0.0))))
    return out


def _write_encodings(rows: DataFrame, encodings_path: str) -> None:
    """Smoothed log-odds of lateness against the overall rate, for every feature group.

    All groups come from one grouping-sets aggregation, so the rows are
    scanned once and partial counts are combined map-side before a single
    shuffle; the table is partitioned by feature group, so applying one
    group reads only its partition.
    """
    late, total = rows.agg(F.sum("label"), F.count(F.lit(1))).first()
    prior = ((late or 0) + 1.0) / ((total or 0) + 2.0)
    prior_logit = math.log(prior / (1.0 - prior))
    columns = _encoded_columns()
    # grouping_id sets bit i (counting from the last column) when column i is not grouped.
    group_ids = {sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in keys):
                 _encoding_name(keys) for keys in ENCODED_KEYS}
    group_name = None
    for gid, name in group_ids.items():
        cond = F.col("_gid") == gid
        group_name = F.when(cond, F.lit(name)) if group_name is None else group_name.when(cond, F.lit(name))
    rate = (F.col("late") + F.lit(SMOOTHING * prior)) / (F.col("n") + F.lit(SMOOTHING))
    (rows.groupingSets([list(keys) for keys in ENCODED_KEYS], *columns)
     .agg(F.sum("label").alias("late"), F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid"))
     .select(*columns, (F.log(rate / (1 - rate)) - F.lit(prior_logit)).alias("log_odds"),
             group_name.alias("feature_group"))
     .write.mode("overwrite").partitionBy("feature_group").parquet(encodings_path))


def _classifier() -> Pipeline:
    inputs = [_encoding_name(k) for k in ENCODED_KEYS] + ["f_distance", "f_elapsed"]
    raw = VectorAssembler(inputCols=inputs, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-3)
    return Pipeline(stages=[raw, scaler, model])


def train_delay_risk_model(flights: DataFrame, model_path: str,
                           last_training_year: int = LAST_TRAINING_YEAR,
                           weighting_years: int = 2) -> PipelineModel:
    """Fit the late-arrival model on flights up to ``last_training_year`` and store it.

    The model is a set of encoding tables, one per feature group, holding the
    smoothed log-odds of a late arrival for each key value (one grouped
    aggregation each, stored as Parquet), and a logistic regression that
    weighs them, stored as a Spark ML pipeline.  So that the weights are not
    fit on encodings that already saw the same labels, they are learned on
    the last ``weighting_years`` training years with encodings from the years
    before; the stored encodings then use all training years.
    """
    rows = _risk_rows(flights).where(F.col("year") <= last_training_year)
    split = last_training_year - weighting_years
    _write_encodings(rows.where(F.col("year") <= split), f"{model_path}/encodings_early")
    # Read by the scaler and by the regression.
    weighting = _apply_encodings(rows.where(F.col("year") > split), f"{model_path}/encodings_early").persist(StorageLevel.MEMORY_AND_DISK)
    model = _classifier().fit(weighting)
    weighting.unpersist()
    model.write().overwrite().save(f"{model_path}/classifier")
    _write_encodings(rows, f"{model_path}/encodings")
    return model


def score_delay_risk(flights: DataFrame, model_path: str,
                     first_scored_year: int = LAST_TRAINING_YEAR + 1) -> DataFrame:
    """Apply the stored model to every completed flight from ``first_scored_year`` on."""
    rows = _apply_encodings(_risk_rows(flights).where(F.col("year") >= first_scored_year),
                            f"{model_path}/encodings")
    scored = PipelineModel.load(f"{model_path}/classifier").transform(rows)
    return scored.select(*SCORED_COLUMNS, "label", vector_to_array("probability")[1].alias("score"))


def arrival_delay_risk_model(flights: DataFrame, model_path: str,
                             last_training_year: int = LAST_TRAINING_YEAR) -> DataFrame:
    """Train on earlier years, store the model, and score later flights.

    One row per scored flight: (year, month, day_of_month, carrier,
    flight_num, origin, dest, crs_dep_time, label, score), where ``score`` is
    the predicted chance of arriving 15 or more minutes late.  Only facts
    known before departure are used: calendar, schedule, carrier, route,
    distance and scheduled duration.
    """
    train_delay_risk_model(flights, model_path, last_training_year)
    return score_delay_risk(flights, model_path, last_training_year + 1)


def airport_delay_profile_clusters(flights: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster departure airports by their hourly departure-delay profile.

    Each airport is described by its mean departure delay in each of the 24
    hours of scheduled departure (hours without departures take the
    airport's overall mean), standardised, then grouped with k-means.
    Returns (airport, cluster, departures, avg_dep_delay, peak_hour,
    peak_hour_delay).  The facts are scanned once, into delay sums and
    counts per (airport, hour); the overall means and the 24-hour profile
    both derive from that small table.
    """
    hours = list(range(24))
    hourly = (flights.where(F.col("origin").isNotNull() & F.col("dep_delay").isNotNull())
              .groupBy("origin", departure_hour("crs_dep_time").alias("hour"))
              .agg(F.sum("dep_delay").alias("total_delay"), F.count(F.lit(1)).alias("n")))
    profile = hourly.groupBy("origin").agg(
        F.sum("n").alias("departures"), (F.sum("total_delay") / F.sum("n")).alias("avg_dep_delay"),
        *[F.max(F.when(F.col("hour") == h, F.col("total_delay") / F.col("n"))).alias(str(h))
          for h in hours])
    # One row per airport: cached so the scaler fit, the k-means fit and the
    # final assignment do not each rescan the flights.
    profile = profile.persist(StorageLevel.MEMORY_AND_DISK)
    filled = profile.select(
        "origin", "departures", "avg_dep_delay",
        *[F.coalesce(F.col(str(h)), F.col("avg_dep_delay")).alias(f"h{h}") for h in hours])
    assembled = VectorAssembler(inputCols=[f"h{h}" for h in hours], outputCol="raw").transform(filled)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True) \
        .fit(assembled).transform(assembled)
    clustered = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster") \
        .fit(scaled).transform(scaled)
    peak = F.array_max(F.array(*[F.struct(F.col(f"h{h}").alias("d"), F.lit(h).alias("hour"))
                                 for h in hours]))
    return clustered.select(F.col("origin").alias("airport"), F.col("cluster").cast("int"),
                            "departures", "avg_dep_delay",
                            peak["hour"].alias("peak_hour"), peak["d"].alias("peak_hour_delay"))
