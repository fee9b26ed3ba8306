"""Job entry points: each reads the ride tables of a folder and returns a report.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the seven
tables as ``<name>.parquet``, and returns a DataFrame without running it.
"""

from __future__ import annotations

import os
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

from ridepulse.plans import (consistency, cube, daily_forecast, dashboard, demand, forecast, mistyped_fares as mistyped, passengers, pricing, quality, ratings,
                             reconciliation, repeat_factors, restatement, revenue, revenue_drivers, runs, segments, sketches, targets)
from ridepulse.session import job_folder
from ridepulse.sources import load_catalog_tables, load_tables, register_catalog_tables


def city_fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return revenue.city_fare_summary(t.trips, t.cities)


def trip_target_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return targets.trip_target_performance(t.trips, t.trip_targets, t.cities)


def repeat_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return passengers.repeat_frequency_distribution(t.distribution, t.cities)


def top_bottom_cities_by_new_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return passengers.top_bottom_cities_by_new_passengers(t.summary, t.cities)


def peak_revenue_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return revenue.peak_revenue_month(t.trips, t.cities)


def monthly_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return passengers.monthly_repeat_rate(t.summary, t.cities)


def city_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return passengers.city_repeat_rate(t.summary, t.cities)


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return revenue.monthly_revenue_growth(t.trips)


def top_bottom_cities_by_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return revenue.top_bottom_cities_by_trips(t.trips, t.cities)


def city_fare_vs_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return revenue.city_fare_vs_distance(t.trips, t.cities)


def passenger_rating_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ratings.passenger_rating_extremes(t.trips, t.cities)


def driver_rating_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ratings.driver_rating_extremes(t.trips, t.cities)


def peak_low_demand_months(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return demand.peak_low_demand_months(t.trips, t.cities)


def weekday_weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return demand.weekday_weekend_split(t.trips, t.cities)


def top_repeat_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return passengers.top_repeat_frequencies(t.distribution, t.cities)


def tourism_new_passenger_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return targets.tourism_new_passenger_targets(t.summary, t.new_passenger_targets, t.cities)


def business_new_passenger_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return targets.business_new_passenger_targets(t.summary, t.new_passenger_targets, t.cities)


def tourism_trip_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return targets.tourism_trip_targets(t.trips, t.trip_targets, t.cities)


def business_trip_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return targets.business_trip_targets(t.trips, t.trip_targets, t.cities)


def tourism_rating_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return targets.tourism_rating_targets(t.trips, t.rating_targets, t.cities)


def business_rating_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return targets.business_rating_targets(t.trips, t.rating_targets, t.cities)


def top_bottom_cities_by_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return passengers.top_bottom_cities_by_repeat_rate(t.summary, t.cities)


def repeat_rate_extreme_months(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return passengers.repeat_rate_extreme_months(t.summary, t.cities)


def city_and_monthly_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return passengers.city_and_monthly_repeat_rate(t.summary, t.cities)


def all_city_monthly_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return passengers.all_city_monthly_repeat_rate(t.summary)


def fare_per_trip_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return revenue.fare_per_trip_extremes(t.trips, t.cities)


def city_monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return revenue.city_monthly_revenue_growth(t.trips, t.cities)


def rating_target_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return targets.rating_target_gap(t.trips, t.rating_targets, t.cities)


def city_rating_by_passenger_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return ratings.city_rating_by_passenger_type(t.trips, t.cities)


def city_type_target_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return targets.city_type_target_achievement(t.trips, t.summary, t.trip_targets, t.new_passenger_targets,
                                                t.cities)


def city_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return dashboard.city_month_scorecard(t.trips, t.summary, t.trip_targets, t.new_passenger_targets, t.cities)


def city_type_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return dashboard.city_type_kpis(t.trips, t.cities)


def passenger_type_trip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return demand.passenger_type_trip_mix(t.trips, t.cities)


def city_daily_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return demand.city_daily_trip_trend(t.trips, t.cities)


def target_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return targets.target_coverage_gaps(t.trips, t.trip_targets)


def unknown_city_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    tables = {
        "fact_trips": t.trips,
        "fact_passenger_summary": t.summary,
        "dim_repeat_trip_distribution": t.distribution,
        "monthly_target_trips": t.trip_targets,
        "monthly_target_new_passengers": t.new_passenger_targets,
        "city_target_passenger_rating": t.rating_targets,
    }
    return quality.unknown_city_rows(tables, t.cities)


def duplicate_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_trip_ids(load_tables(spark, data_dir).trips)


def passenger_summary_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.passenger_summary_checks(t.summary, t.cities)


def approx_distinct_trips_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_trips_city_month(load_tables(spark, data_dir).trips)


def approx_fare_quantiles_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_fare_quantiles_city(load_tables(spark, data_dir).trips)


def _run_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The folder a run writes to: the caller's, or a new one, so that runs never touch each other's results."""
    return out_dir or job_folder(spark, job, uuid.uuid4().hex)


def star_schema_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw tables into the main and targets namespaces of ``out_dir``."""
    return runs.star_schema_load(spark, data_dir, _run_folder(spark, "star_schema_load", out_dir))


def _reports_run(spark: SparkSession, data_dir: str, job: str, reports: dict, out_dir: str | None) -> DataFrame:
    root = _run_folder(spark, job, out_dir)
    tables = runs.separate_targets(spark, data_dir, os.path.join(root, "warehouse"))
    return runs.run_reports(tables, reports, os.path.join(root, "reports"))


def adhoc_reports_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the eight ad hoc reports under ``out_dir``; returns the manifest."""
    return _reports_run(spark, data_dir, "adhoc_reports_run", runs.ADHOC_REPORTS, out_dir)


def analysis_reports_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fifteen analysis reports under ``out_dir``; returns the manifest."""
    return _reports_run(spark, data_dir, "analysis_reports_run", runs.ANALYSIS_REPORTS, out_dir)


def trips_quality_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean and quarantined trips under ``out_dir``; returns rows per status."""
    t = load_tables(spark, data_dir)
    root = _run_folder(spark, "trips_quality_split", out_dir)
    return quality.trips_quality_split(t.trips, t.cities, os.path.join(root, "trips"),
                                       os.path.join(root, "quarantine"))


def monthly_trip_target_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return forecast.monthly_trip_target_forecast(t.trips, t.trip_targets, t.cities)


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return revenue_drivers.revenue_change_drivers(t.trips, t.cities)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return cube.dashboard_cube(t.trips, t.cities)


def passenger_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return reconciliation.passenger_source_reconciliation(t.trips, t.summary, t.distribution)


def trips_restatement(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the repaired trips under ``out_dir``; returns monthly figures before and after the repair."""
    t = load_tables(spark, data_dir)
    return restatement.trips_restatement(t.trips, t.cities, os.path.join(_run_folder(spark, "trips_restatement", out_dir), "trips"))


def catalog_target_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables in two catalog databases of their own and read them by name."""
    folder = f"{zlib.crc32(data_dir.encode()):08x}"
    main_db, targets_db = f"rides_{folder}", f"rides_{folder}_targets"
    register_catalog_tables(spark, data_dir, main_db, targets_db)
    return consistency.target_consistency(load_catalog_tables(spark, main_db, targets_db))


def city_fare_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return pricing.city_fare_formula(t.trips, t.cities)


def city_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return segments.city_demand_segments(t.trips, t.cities)


def city_daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return daily_forecast.city_daily_demand_forecast(t.trips, t.cities)


def mistyped_fares(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the trips with suspect fares under ``out_dir``; returns the revenue that rests on them."""
    t = load_tables(spark, data_dir)
    folder = os.path.join(_run_folder(spark, "mistyped_fares", out_dir), f"suspects-{uuid.uuid4().hex}")
    return mistyped.mistyped_fares(t.trips, folder)


def repeat_rate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return repeat_factors.repeat_rate_factors(t.trips, t.summary, t.cities)
