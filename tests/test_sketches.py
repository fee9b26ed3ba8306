"""Sketch results against exact brute-force answers over the whole tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ridepulse.functions import month_start
from ridepulse.plans import sketches
from ridepulse.sources import load_tables


def test_approx_distinct_within_bounds(spark, medium_dir):
    trips = load_tables(spark, medium_dir).trips
    exact = {(r["city_id"], r["month"]): r["n"] for r in
             trips.where(F.col("date").isNotNull()).groupBy("city_id", month_start("date").alias("month"))
             .agg(F.count_distinct("trip_id").alias("n")).collect()}
    got = {(r["city_id"], r["month"]): r["distinct_trips"]
           for r in sketches.approx_distinct_trips_city_month(trips).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        if n < 1000:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_approx_distinct_large_group(spark):
    ids = spark.range(200_000).select(F.lit("C1").alias("city_id"), F.lit("2025-01-05").cast("date").alias("date"),
                                      F.concat(F.lit("T"), F.col("id").cast("string")).alias("trip_id"))
    got = sketches.approx_distinct_trips_city_month(ids).first()["distinct_trips"]
    assert abs(got - 200_000) <= 0.05 * 200_000


def test_approx_quantiles_ranks(spark, medium_dir):
    trips = load_tables(spark, medium_dir).trips
    fares = {}
    for r in trips.where(F.col("fare_amount").isNotNull()).select("city_id", "fare_amount").collect():
        fares.setdefault(r["city_id"], []).append(r["fare_amount"])
    got = {r["city_id"]: r for r in sketches.approx_fare_quantiles_city(trips).collect()}
    assert got.keys() == fares.keys()
    for city, values in fares.items():
        values.sort()
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "fare_p50"), (0.9, "fare_p90"), (0.99, "fare_p99")):
            want_rank = math.ceil(q * n)
            value = got[city][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (city, col)
            assert min(abs(r - want_rank) for r in ranks) <= slack


def test_empty_trip_ids_count(spark):
    rows = spark.createDataFrame([("C1", i) for i in ("", "a", "b", None)], "city_id string, trip_id string")
    got = sketches.approx_distinct_trips_city_month(rows.withColumn("date", F.lit("2025-01-05").cast("date"))).first()
    assert got["distinct_trips"] == 3
