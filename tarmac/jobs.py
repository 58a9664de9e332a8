"""Runnable jobs: each reads the tables it needs from a data folder and returns its result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds
``flights.parquet``, ``planes.parquet``, ``airports.parquet``,
``ontime_lines.parquet``, ``flight_legs.parquet`` and ``airport_time_zones.parquet``.  Jobs that store output write below the shared
folder named by ``spark.checkpoint.dir``, in a fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import (
    carriers,
    comparisons,
    connections,
    delays,
    disruptions,
    fleet,
    models,
    network,
    quality,
    rotations,
    routes,
    sketches,
    timeline,
    traffic,
    trends,
    weather,
)
from tarmac.plans import batch, exports, merge, reports, summaries, versions
from tarmac.session import new_work_path
from tarmac.sources import landing, registry
from tarmac.sources.tables import read_table


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def _planes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "planes")


def _airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airports")


def _legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_legs")


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airport_time_zones")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ontime_lines")


# Ingest

def ingest_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight rows from the landing lines, stored with a quarantine of short lines."""
    base = new_work_path(spark, "ingest")
    return landing.ingest_flight_lines(_lines(spark, data_dir), f"{base}/flights",
                                       f"{base}/quarantine")


def ingest_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.ingest_planes(_planes(spark, data_dir))


def ingest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.ingest_airports(_airports(spark, data_dir))


# Traffic

def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airport_traffic(_flights(spark, data_dir))


def airport_traffic_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airport_traffic_by_era(_flights(spark, data_dir))


def airport_traffic_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.airport_traffic_by_month(_flights(spark, data_dir))


def top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_airports(_flights(spark, data_dir))


def top_airports_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_airports_by_era(_flights(spark, data_dir))


def top_airports_by_era_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_airports_by_era_collapsed(_flights(spark, data_dir))


def top_airports_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_airports_by_month(_flights(spark, data_dir))


def top_airports_by_month_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_airports_by_month_collapsed(_flights(spark, data_dir))


def hub_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hub_rank_change(_flights(spark, data_dir))


def hub_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hub_share_by_year(_flights(spark, data_dir))


def month_over_month_traffic_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.month_over_month_traffic_shift(_flights(spark, data_dir))


def yearly_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.yearly_traffic_trend(_flights(spark, data_dir))


def monthly_top_airports_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.monthly_top_airports_with_state(_flights(spark, data_dir), _airports(spark, data_dir))


def state_traffic_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.state_traffic_by_month(_flights(spark, data_dir), _airports(spark, data_dir))


def state_traffic_by_month_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.state_traffic_by_month_all(_flights(spark, data_dir), _airports(spark, data_dir))


def airport_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.airport_traffic_forecast(_flights(spark, data_dir))


def hub_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.hub_turning_points(_flights(spark, data_dir))


# Delays

def delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.delay_by_month(_flights(spark, data_dir))


def delay_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.delay_by_day_of_week(_flights(spark, data_dir))


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.delay_by_hour(_flights(spark, data_dir))


def delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.delay_profile(_flights(spark, data_dir))


def delay_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.delay_profile_by_year(_flights(spark, data_dir))


def best_time_to_fly(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.best_time_to_fly(_flights(spark, data_dir))


def worst_time_to_fly(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.worst_time_to_fly(_flights(spark, data_dir))


def best_hour_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.best_hour_by_origin(_flights(spark, data_dir))


def origin_delay_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.origin_delay_by_year(_flights(spark, data_dir))


# Carriers

def carrier_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return carriers.carrier_delay_stats(_flights(spark, data_dir))


def top_delayed_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return carriers.top_delayed_carriers(_flights(spark, data_dir))


def top_delayed_carriers_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return carriers.top_delayed_carriers_collapsed(_flights(spark, data_dir))


def worst_average_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return carriers.worst_average_carrier(_flights(spark, data_dir))


def carrier_on_time_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return carriers.carrier_on_time_by_month(_flights(spark, data_dir))


def cancellations_by_carrier_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return carriers.cancellations_by_carrier_year(_flights(spark, data_dir))


def delay_cause_minutes_by_carrier_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return carriers.delay_cause_minutes_by_carrier_year(_flights(spark, data_dir))


# Fleet

def tail_year_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.tail_year_delay(_flights(spark, data_dir))


def flight_plane_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.flight_plane_age(_flights(spark, data_dir), _planes(spark, data_dir))


def plane_age_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.plane_age_delay(_flights(spark, data_dir), _planes(spark, data_dir))


def plane_age_delay_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.plane_age_delay_by_year(_flights(spark, data_dir), _planes(spark, data_dir))


def arrival_delay_by_plane_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.arrival_delay_by_plane_age(_flights(spark, data_dir), _planes(spark, data_dir))


def aircraft_utilization_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.aircraft_utilization_by_year(_flights(spark, data_dir))


def delay_propagation_by_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.delay_propagation_by_tail(_flights(spark, data_dir), _planes(spark, data_dir))


# Weather

def weather_delay_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_delay_by_airport(_flights(spark, data_dir))


def airport_weather_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.airport_weather_cities(_flights(spark, data_dir), _airports(spark, data_dir))


def top_weather_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.top_weather_airports(_flights(spark, data_dir), _airports(spark, data_dir))


def top_weather_airports_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.top_weather_airports_collapsed(_flights(spark, data_dir), _airports(spark, data_dir))


def top_weather_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.top_weather_cities(_flights(spark, data_dir), _airports(spark, data_dir))


def weather_delay_minutes_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_delay_minutes_by_city(_flights(spark, data_dir), _airports(spark, data_dir))


# Routes and operations

def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_traffic(_flights(spark, data_dir))


def top_routes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.top_routes_by_year(_flights(spark, data_dir))


def busiest_departure_hour_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.busiest_departure_hour_by_airport(_flights(spark, data_dir))


def taxi_out_by_airport_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.taxi_out_by_airport_year(_flights(spark, data_dir))


def late_aircraft_delay_share_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.late_aircraft_delay_share_by_airport(_flights(spark, data_dir))


def diversions_by_destination_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.diversions_by_destination_year(_flights(spark, data_dir))


def carrier_route_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.carrier_route_share_by_year(_flights(spark, data_dir))


def distance_vs_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distance_vs_great_circle(_flights(spark, data_dir), _airports(spark, data_dir))


def schedule_padding_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.schedule_padding_by_route(_flights(spark, data_dir))


def arrival_delay_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.arrival_delay_by_manufacturer(_flights(spark, data_dir), _planes(spark, data_dir))


def flight_timeline_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.flight_timeline_utc(_flights(spark, data_dir), _zones(spark, data_dir))


# Aircraft legs

def aircraft_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return rotations.aircraft_delay_chains(_legs(spark, data_dir))


def peak_aircraft_on_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    return rotations.peak_aircraft_on_ground(_legs(spark, data_dir), _zones(spark, data_dir))


def conflicting_tail_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rotations.conflicting_tail_numbers(_flights(spark, data_dir), _zones(spark, data_dir))


def missed_connections_by_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    return connections.missed_connections_by_hub(_legs(spark, data_dir))


def fastest_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    return connections.fastest_itineraries(_legs(spark, data_dir))


def airport_disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return disruptions.airport_disruption_episodes(_legs(spark, data_dir), _zones(spark, data_dir))


# Quality and sketches

def duplicate_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_flight_rows(_flights(spark, data_dir))


def unmatched_reference_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmatched_reference_keys(_flights(spark, data_dir), _planes(spark, data_dir),
                                            _airports(spark, data_dir))


def landing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-delivery validation counts, stored as a report table."""
    return quality.write_quality_report(quality.landing_quality_report(_lines(spark, data_dir)),
                                        new_work_path(spark, "landing-quality"))


def approx_distinct_tails_by_origin_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_tails_by_origin_year(_flights(spark, data_dir))


def approx_delay_quantiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_delay_quantiles_by_carrier(_flights(spark, data_dir))


def rolling_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the delay distributions per carrier and date, then reads the percentiles of rolling years from them."""
    stored = sketches.store_delay_distributions(_flights(spark, data_dir), new_work_path(spark, "delay-distributions"))
    return sketches.rolling_delay_percentiles(stored)


# Comparisons

def carrier_ranking_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.carrier_ranking_confidence(_flights(spark, data_dir))


def plane_age_delay_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.plane_age_delay_adjusted(_flights(spark, data_dir), _planes(spark, data_dir))


# Route network

def airport_hub_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.airport_hub_pagerank(_flights(spark, data_dir))


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.route_network_components(_flights(spark, data_dir))


def min_hops_from_top_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.min_hops_from_top_hub(_flights(spark, data_dir))


# Learned models

def arrival_delay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains on years up to 2006, stores the model in a fresh shared folder, scores 2007 on."""
    return models.arrival_delay_risk_model(_flights(spark, data_dir),
                                           new_work_path(spark, "delay-risk-model"))


def airport_delay_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.airport_delay_profile_clusters(_flights(spark, data_dir))


# Reports, stored summaries, exports, merges and batch entry points

def delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay report from freshly stored summaries, written as one tab-separated file."""
    base = new_work_path(spark, "delay-report")
    summaries.store_summaries(_flights(spark, data_dir), _planes(spark, data_dir), None, f"{base}/summaries",
                              reports.DELAY_SUMMARIES)
    stored = summaries.read_summaries(spark, f"{base}/summaries", reports.DELAY_SUMMARIES)
    return reports.write_report(reports.delay_report(stored), f"{base}/report")


def airport_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport report from freshly stored summaries, written as one tab-separated file."""
    base = new_work_path(spark, "airport-report")
    summaries.store_summaries(_flights(spark, data_dir), None, _airports(spark, data_dir), f"{base}/summaries",
                              reports.AIRPORT_SUMMARIES)
    stored = summaries.read_summaries(spark, f"{base}/summaries", reports.AIRPORT_SUMMARIES)
    return reports.write_report(reports.airport_report(stored), f"{base}/report")


def store_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.store_summaries(_flights(spark, data_dir), _planes(spark, data_dir),
                                     _airports(spark, data_dir), new_work_path(spark, "summaries"))


def monthly_top_airports_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.monthly_top_airports_export(_flights(spark, data_dir),
                                               new_work_path(spark, "monthly-top-airports"))


def upsert_flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies the history into a mergeable table, then merges the landed corrections into it."""
    landed = landing.ingest_flight_lines(_lines(spark, data_dir))
    return merge.upsert_flight_corrections(_flights(spark, data_dir), landed,
                                           new_work_path(spark, "flight-history"))


def flight_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.flight_version_history(_flights(spark, data_dir), _lines(spark, data_dir), new_work_path(spark, "flight-versions"))


def monthly_figure_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.monthly_figure_revisions(flight_version_history(spark, data_dir), _lines(spark, data_dir))


def refresh_rankings_after_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores summaries of the history, merges the landed lines, and refreshes the summaries by the difference."""
    base = new_work_path(spark, "ranking-refresh")
    merge.init_history(_flights(spark, data_dir), f"{base}/history")
    summaries.store_summaries(merge.read_history(spark, f"{base}/history"), _planes(spark, data_dir), _airports(spark, data_dir),
                              f"{base}/summaries")
    merge.merge_into_history(f"{base}/history", landing.ingest_flight_lines(_lines(spark, data_dir)))
    return summaries.refresh_rankings(merge.changes_since_stored(spark, f"{base}/history"), _planes(spark, data_dir),
                                      _airports(spark, data_dir), f"{base}/summaries")


def delay_buckets_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.delay_buckets_from_landing(_lines(spark, data_dir),
                                            new_work_path(spark, "delay-buckets"))


def busiest_airports_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.busiest_airports_from_landing(_lines(spark, data_dir),
                                               new_work_path(spark, "busiest-airports"))


def seven_questions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.seven_questions_batch(_lines(spark, data_dir), _planes(spark, data_dir),
                                       _airports(spark, data_dir), new_work_path(spark, "seven-questions"))
