"""Quality checks on hand-made rows with copies, conflicts and unknown cities."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from ridepulse.plans import quality
from ridepulse.sources import load_tables, schemas

D = Decimal


def trips(spark):
    jan = date(2025, 1, 3)
    base = ("T1", jan, "C1", "new", D("5.00"), D("100.00"), 8, 9)
    rows = [
        base, base, base,                                         # one clean row and two repeated copies
        ("T2", jan, "C1", "new", D("5.00"), D("100.00"), 8, 9),
        ("T2", jan, "C1", "new", D("5.00"), D("120.00"), 8, 9),  # corrected version of T2
        ("T2", jan, "C1", "new", D("5.00"), D("120.00"), 8, 9),  # and a copy of that correction
        (None, jan, "C1", "new", D("1.00"), D("10.00"), 5, 5),
        (None, jan, "C1", "new", D("1.00"), D("10.00"), 5, 5),   # NULL ids stay NULL ids, copies too
        ("T3", jan, "c1", "new", D("1.00"), D("10.00"), 5, 5),   # city id differs in case only
        ("T4", None, "C1", "new", D("1.00"), D("10.00"), 5, 5),
        ("T5", jan, "C1", "new", D("-1.00"), D("10.00"), 5, 5),
        ("T6", jan, "C1", None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, schemas.FACT_TRIPS)


def cities(spark):
    return spark.createDataFrame([("C1", "Jaipur")], schemas.DIM_CITY)


def test_status_counts(spark):
    counts = {r["status"]: r["rows"] for r in
              quality.trip_status_counts(quality.classify_trip_rows(trips(spark), cities(spark))).collect()}
    assert counts == {"clean": 2, "repeated_row": 3, "conflicting_trip_id": 2, "null_trip_id": 2,
                      "unknown_city": 1, "null_date": 1, "negative_measure": 1}


def test_split_writes_what_it_counts(spark, scratch):
    clean, quarantine = os.path.join(scratch, "trips"), os.path.join(scratch, "quarantine")
    counts = {r["status"]: r["rows"] for r in
              quality.trips_quality_split(trips(spark), cities(spark), clean, quarantine).collect()}
    assert sum(counts.values()) == 12
    assert spark.read.parquet(clean).count() == counts["clean"]
    written = {r["status"]: r["count"] for r in spark.read.parquet(quarantine).groupBy("status").count().collect()}
    assert written == {k: v for k, v in counts.items() if k != "clean"}
    # A rerun replaces both outputs.
    quality.trips_quality_split(trips(spark), cities(spark), clean, quarantine)
    assert spark.read.parquet(quarantine).count() == 12 - counts["clean"]


def test_expand_copies_spreads_a_hot_row(spark):
    df = spark.createDataFrame([("hot", 250), ("cold", 1), ("none", 0)], "k string, n long")
    out = quality.expand_copies(df, "n", per_task=40)
    got = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert got == {"hot": 250, "cold": 1}
    parts = out.where(F.col("k") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1


def test_duplicate_trip_ids(spark):
    got = {r["trip_id"]: (r["copies"], r["versions"]) for r in quality.duplicate_trip_ids(trips(spark)).collect()}
    assert got == {"T1": (3, 1), "T2": (3, 2)}


def test_versions_of_ids_on_two_and_more_rows(spark):
    jan = date(2025, 1, 3)
    # Made-up versions of each trip, by fare; a trip can come without one.
    fares = {"once": [1], "copy": [1, 1], "change": [1, 2], "no fare": [1, None], "three copies": [1] * 3, "two pairs": [1, 1, 2, 2],
             "all differ": [1, 2, 3, None], "common": [i % 50 for i in range(500)], None: [1, 1, 2], "": [None, None]}
    rows = [(i, jan, None, "new", D("5.00"), None if f is None else D(f), 8, None) for i, values in fares.items() for f in values]
    table = spark.createDataFrame(rows, schemas.FACT_TRIPS)
    got = {r["trip_id"]: (r["copies"], r["versions"]) for r in quality.duplicate_trip_ids(table).collect()}
    assert got == {i: (len(v), len(set(v))) for i, v in fares.items() if i is not None and len(v) > 1}
    assert quality.duplicate_trip_ids(table.limit(0)).collect() == []


def test_only_rows_of_few_ids_are_shuffled_to_count_versions(spark, medium_dir):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "100k")  # far below the size of the trips
    try:
        plan = quality.duplicate_trip_ids(load_tables(spark, medium_dir).trips)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin [trip_id" in plan and "SortMergeJoin" not in plan


def test_passenger_summary_checks(spark):
    jan, feb = date(2025, 1, 1), date(2025, 2, 1)
    summary = spark.createDataFrame(
        [("C1", jan, 1, 2, 3), ("C1", jan, 1, 2, 3), ("C1", feb, 1, 2, 4), ("C1", date(2025, 3, 1), 1, None, 3),
         ("C1", date(2025, 4, 1), 1, 2, 3), ("C9", jan, 1, 2, 3)],
        schemas.FACT_PASSENGER_SUMMARY)
    got = {(r["city_id"], r["month"]): (r["copies"], r["bad_sum"], r["unknown_city"])
           for r in quality.passenger_summary_checks(summary, cities(spark)).collect()}
    assert got == {("C1", jan): (2, False, False), ("C1", feb): (1, True, False),
                   ("C1", date(2025, 3, 1)): (1, True, False), ("C9", jan): (1, False, True)}


def test_unknown_city_rows(spark):
    got = {r["table_name"]: (r["rows"], r["distinct_ids"])
           for r in quality.unknown_city_rows({"fact_trips": trips(spark)}, cities(spark)).collect()}
    assert got == {"fact_trips": (1, 1)}
