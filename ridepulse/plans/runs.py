"""Batch runs: load the raw tables into two namespaces, then write report sets.

``star_schema_load`` reads the seven raw tables with their declared schemas
and writes them unchanged, the target tables into their own namespace. The
report runs read those typed tables and write each report as a Parquet table
and a CSV export, returning a manifest of rows per report.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.util import inheritable_thread_target

from pyspark.sql import DataFrame, SparkSession

from ridepulse.plans import demand, passengers, ratings, revenue, targets
from ridepulse.plans.trip_totals import trip_cube
from ridepulse.sources.schemas import MAIN_TABLES, TARGET_TABLES
from ridepulse.sources.sinks import write_report
from ridepulse.sources.tables import RideTables, load_tables, read_table, table_path

MAIN_NAMESPACE = "main"
TARGETS_NAMESPACE = "targets"

Report = Callable[[RideTables], DataFrame]

# Reports written at the same time. Each report is small once the trip cube
# exists, so its jobs leave most executors idle; several at once fill them.
CONCURRENT_REPORTS = 4

# The eight ad hoc reports, in report order.
ADHOC_REPORTS: dict[str, Report] = {
    "city_fare_summary": lambda t: revenue.city_fare_summary(t.trips, t.cities),
    "trip_target_performance": lambda t: targets.trip_target_performance(t.trips, t.trip_targets, t.cities),
    "repeat_frequency_distribution": lambda t: passengers.repeat_frequency_distribution(t.distribution, t.cities),
    "top_bottom_cities_by_new_passengers":
        lambda t: passengers.top_bottom_cities_by_new_passengers(t.summary, t.cities),
    "peak_revenue_month": lambda t: revenue.peak_revenue_month(t.trips, t.cities),
    "monthly_repeat_rate": lambda t: passengers.monthly_repeat_rate(t.summary, t.cities),
    "city_repeat_rate": lambda t: passengers.city_repeat_rate(t.summary, t.cities),
    "monthly_revenue_growth": lambda t: revenue.monthly_revenue_growth(t.trips),
}

# The fifteen primary and secondary analysis reports, in report order.
ANALYSIS_REPORTS: dict[str, Report] = {
    "top_bottom_cities_by_trips": lambda t: revenue.top_bottom_cities_by_trips(t.trips, t.cities),
    "city_fare_vs_distance": lambda t: revenue.city_fare_vs_distance(t.trips, t.cities),
    "passenger_rating_extremes": lambda t: ratings.passenger_rating_extremes(t.trips, t.cities),
    "driver_rating_extremes": lambda t: ratings.driver_rating_extremes(t.trips, t.cities),
    "peak_low_demand_months": lambda t: demand.peak_low_demand_months(t.trips, t.cities),
    "weekday_weekend_split": lambda t: demand.weekday_weekend_split(t.trips, t.cities),
    "top_repeat_frequencies": lambda t: passengers.top_repeat_frequencies(t.distribution, t.cities),
    "tourism_new_passenger_targets":
        lambda t: targets.tourism_new_passenger_targets(t.summary, t.new_passenger_targets, t.cities),
    "business_new_passenger_targets":
        lambda t: targets.business_new_passenger_targets(t.summary, t.new_passenger_targets, t.cities),
    "tourism_trip_targets": lambda t: targets.tourism_trip_targets(t.trips, t.trip_targets, t.cities),
    "business_trip_targets": lambda t: targets.business_trip_targets(t.trips, t.trip_targets, t.cities),
    "tourism_rating_targets": lambda t: targets.tourism_rating_targets(t.trips, t.rating_targets, t.cities),
    "business_rating_targets": lambda t: targets.business_rating_targets(t.trips, t.rating_targets, t.cities),
    "top_bottom_cities_by_repeat_rate": lambda t: passengers.top_bottom_cities_by_repeat_rate(t.summary, t.cities),
    "repeat_rate_extreme_months": lambda t: passengers.repeat_rate_extreme_months(t.summary, t.cities),
}


def namespace_dirs(warehouse: str) -> tuple[str, str]:
    """Folders of the main and targets namespaces under ``warehouse``."""
    return os.path.join(warehouse, MAIN_NAMESPACE), os.path.join(warehouse, TARGETS_NAMESPACE)


def star_schema_load(spark: SparkSession, raw_dir: str, warehouse: str) -> DataFrame:
    """Write the seven raw tables of ``raw_dir``, unchanged, into two namespaces of ``warehouse``.

    Each table is read with its declared schema (a missing or retyped column
    fails the load) and written with every row kept. Rerunning replaces the
    tables. Returns ``table_name, namespace, rows`` with the written counts.
    """
    main_dir, targets_dir = namespace_dirs(warehouse)
    written = []
    for namespace, folder, tables in ((MAIN_NAMESPACE, main_dir, MAIN_TABLES),
                                      (TARGETS_NAMESPACE, targets_dir, TARGET_TABLES)):
        for name, schema in tables.items():
            out = os.path.join(folder, name)
            read_table(spark, table_path(spark, raw_dir, name), schema).write.mode("overwrite").parquet(out)
            written.append((name, namespace, out))
    counts = [(name, namespace, spark.read.parquet(path).count()) for name, namespace, path in written]
    return spark.createDataFrame(counts, "table_name string, namespace string, rows long")


def separate_targets(spark: SparkSession, raw_dir: str, warehouse: str) -> RideTables:
    """The ride tables with the three small target tables copied to their own namespace, the others read in place."""
    targets_dir = namespace_dirs(warehouse)[1]
    for name, schema in TARGET_TABLES.items():
        (read_table(spark, table_path(spark, raw_dir, name), schema)
         .write.mode("overwrite").parquet(os.path.join(targets_dir, name)))
    return load_tables(spark, raw_dir, targets_dir)


def load_warehouse(spark: SparkSession, warehouse: str) -> RideTables:
    """The ride tables as ``star_schema_load`` wrote them."""
    main_dir, targets_dir = namespace_dirs(warehouse)
    return load_tables(spark, main_dir, targets_dir)


class CubedTables:
    """The ride tables with trips replaced by a daily trip cube read from a written table."""

    def __init__(self, tables: RideTables, cube: DataFrame):
        self.spark = tables.spark
        self.trips = cube
        self.cities = tables.cities
        self.summary = tables.summary
        self.distribution = tables.distribution
        self.trip_targets = tables.trip_targets
        self.new_passenger_targets = tables.new_passenger_targets
        self.rating_targets = tables.rating_targets


def run_reports(tables: RideTables, reports: dict[str, Report], out_root: str,
                concurrent: int = CONCURRENT_REPORTS) -> DataFrame:
    """Write each report to ``out_root/tables/<name>`` and ``out_root/csv/<name>``.

    The trips are scanned once: their daily cube is written to
    ``out_root/trip_cube`` and every report is derived from that table, which
    also cuts the lineage back to the raw trips. Up to ``concurrent`` reports
    are written at once, each from its own driver thread. Returns the manifest
    ``report, rows``, counted from the written tables.
    """
    spark = tables.spark
    cube_path = os.path.join(out_root, "trip_cube")
    trip_cube(tables.trips).write.mode("overwrite").parquet(cube_path)
    inputs = CubedTables(tables, spark.read.parquet(cube_path))
    written = [(name, os.path.join(out_root, "tables", name)) for name in reports]

    @inheritable_thread_target(spark)
    def write_one(name: str, table_out: str) -> None:
        write_report(reports[name](inputs), table_out, os.path.join(out_root, "csv", name))

    with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
        for done in [pool.submit(write_one, name, path) for name, path in written]:
            done.result()
    counts = [(name, spark.read.parquet(path).count()) for name, path in written]
    return spark.createDataFrame(counts, "report string, rows long")
