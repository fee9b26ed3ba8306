"""Declared-schema reads, namespaced loading and report exports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridepulse import jobs
from ridepulse.plans import revenue, runs
from ridepulse.sources import MAIN_TABLES, SCHEMAS, TARGET_TABLES, load_catalog_tables, read_table
from ridepulse.sources import tables
from ridepulse.sources.tables import SchemaMismatch, table_path


def test_read_fails_on_missing_or_retyped_column(spark, small_dir, scratch):
    trips = spark.read.parquet(table_path(spark, small_dir, "fact_trips"))
    missing = os.path.join(scratch, "missing")
    trips.drop("fare_amount").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="missing column fare_amount"):
        read_table(spark, missing, SCHEMAS["fact_trips"])
    retyped = os.path.join(scratch, "retyped")
    trips.withColumn("fare_amount", F.col("fare_amount").cast("double")).write.parquet(retyped)
    with pytest.raises(SchemaMismatch, match="fare_amount is double"):
        read_table(spark, retyped, SCHEMAS["fact_trips"])


def test_star_load_keeps_rows_and_replaces(spark, small_dir, scratch):
    warehouse = os.path.join(scratch, "warehouse")
    first = {r["table_name"]: (r["namespace"], r["rows"]) for r in
             runs.star_schema_load(spark, small_dir, warehouse).collect()}
    again = {r["table_name"]: (r["namespace"], r["rows"]) for r in
             runs.star_schema_load(spark, small_dir, warehouse).collect()}
    assert first == again
    for name, (namespace, rows) in first.items():
        assert rows == spark.read.parquet(table_path(spark, small_dir, name)).count()
        assert namespace == ("targets" if name in ("monthly_target_trips", "monthly_target_new_passengers",
                                                   "city_target_passenger_rating") else "main")
        assert os.path.isdir(os.path.join(warehouse, namespace, name))


def test_report_run_writes_tables_and_csv(spark, small_dir, scratch):
    warehouse = os.path.join(scratch, "warehouse")
    runs.star_schema_load(spark, small_dir, warehouse)
    tables = runs.load_warehouse(spark, warehouse)
    out = os.path.join(scratch, "reports")
    manifest = {r["report"]: r["rows"] for r in runs.run_reports(tables, runs.ADHOC_REPORTS, out).collect()}
    assert list(manifest) == list(runs.ADHOC_REPORTS)
    for name, rows in manifest.items():
        assert spark.read.parquet(os.path.join(out, "tables", name)).count() == rows
        table = spark.read.parquet(os.path.join(out, "tables", name))
        csv = spark.read.option("header", True).schema(table.schema).csv(os.path.join(out, "csv", name))
        assert sorted(map(str, csv.collect())) == sorted(map(str, table.collect()))
    again = {r["report"]: r["rows"] for r in runs.run_reports(tables, runs.ADHOC_REPORTS, out).collect()}
    assert again == manifest


def test_read_fails_when_one_file_lacks_a_column(spark, small_dir, scratch):
    trips = spark.read.parquet(table_path(spark, small_dir, "fact_trips")).limit(20)
    folder = os.path.join(scratch, "mixed")
    trips.write.parquet(folder)
    trips.drop("fare_amount").write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="missing column fare_amount"):
        read_table(spark, folder, SCHEMAS["fact_trips"])


@pytest.mark.parametrize(("column", "kind"), [("passenger_rating", "short"), ("fare_amount", "int"), ("fare_amount", "decimal(10,2)"),
                                              ("trip_id", "binary"), ("date", "timestamp")])
def test_read_fails_when_one_file_stores_another_type(spark, small_dir, scratch, column, kind):
    trips = spark.read.parquet(table_path(spark, small_dir, "fact_trips")).limit(20)
    folder = os.path.join(scratch, "retyped")
    trips.write.parquet(folder)
    assert read_table(spark, folder, SCHEMAS["fact_trips"]).count() == 20
    trips.withColumn(column, F.col(column).cast(kind)).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match=f"column {column} is"):
        read_table(spark, folder, SCHEMAS["fact_trips"])


@pytest.mark.parametrize("columns", [["city_id"], ["date"], ["passenger_type", "passenger_rating"]])
def test_partitioned_tables_load(spark, small_dir, scratch, columns):
    trips = read_table(spark, table_path(spark, small_dir, "fact_trips"), SCHEMAS["fact_trips"]).limit(300)
    folder = os.path.join(scratch, "by=folder")
    trips.write.partitionBy(*columns).parquet(folder)
    stored = read_table(spark, folder, SCHEMAS["fact_trips"])
    assert stored.schema == trips.schema
    assert sorted(map(str, stored.collect())) == sorted(map(str, trips.collect()))


def test_footers_are_read_once_per_version(spark, small_dir, scratch, monkeypatch):
    checks = []
    monkeypatch.setattr(tables, "sample_files", lambda spark, files: checks.append(len(files)) or files[:1])
    trips = spark.read.parquet(table_path(spark, small_dir, "fact_trips")).limit(20)
    folder = os.path.join(scratch, "growing")
    trips.write.parquet(folder)
    for _ in range(3):
        read_table(spark, folder, SCHEMAS["fact_trips"])
    trips.write.mode("append").parquet(folder)
    assert read_table(spark, folder, SCHEMAS["fact_trips"]).count() == 40
    assert checks == [1, 2]


def test_any_store_that_spark_reads_will_do(spark, small_dir, scratch):
    """A store that only Hadoop's classes know; its tables of several files load too."""
    conf = spark._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.rides.link./data", f"file://{scratch}")
    spark.read.parquet(table_path(spark, small_dir, "fact_trips")).repartition(3).write.parquet(os.path.join(scratch, "fact_trips"))
    assert read_table(spark, "viewfs://rides/data/fact_trips", SCHEMAS["fact_trips"]).count() > 0


def test_tables_are_found_by_uri_and_in_two_catalog_databases(spark, small_dir):
    want = sorted(map(str, jobs.city_fare_summary(spark, small_dir).collect()))
    assert sorted(map(str, jobs.city_fare_summary(spark, f"file://{small_dir}").collect())) == want
    for db, names in (("rides_main", MAIN_TABLES), ("rides_targets", TARGET_TABLES)):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        for name in names:
            spark.read.parquet(table_path(spark, small_dir, name)).write.mode("overwrite").saveAsTable(f"{db}.{name}")
    t = load_catalog_tables(spark, "rides_main", "rides_targets")
    assert sorted(map(str, revenue.city_fare_summary(t.trips, t.cities).collect())) == want
    assert t.trip_targets.count() > 0


def test_a_later_run_leaves_an_earlier_result_readable(spark, small_dir):
    first = jobs.star_schema_load(spark, small_dir)
    jobs.star_schema_load(spark, small_dir)
    assert first.count() == 7
