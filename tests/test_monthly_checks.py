"""Exact differences of fractions, unbroken runs, and repairs that are stable."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from ridepulse.functions import fraction_difference
from ridepulse.operators import longest_runs
from ridepulse.plans import restatement
from ridepulse.plans.restatement import repair_trips
from ridepulse.plans.revenue_drivers import revenue_change_drivers
from ridepulse.sources import SCHEMAS, load_tables


def half_away(x: Fraction) -> int:
    whole = (2 * abs(x.numerator) + x.denominator) // (2 * x.denominator)
    return whole if x >= 0 else -whole


def test_differences_of_fractions_round_from_the_exact_value(spark):
    values = [0, 1, -1, 2, 3, -7, 10**15 + 1, -(10**24)]
    rows = [(a, b, c, d) for a in values for b in (1, 2, -3, 10**13) for c in values for d in (0, 1, 2, 6, 10**10 + 1)]
    df = spark.createDataFrame([tuple(map(Decimal, r)) for r in rows], ", ".join(f"{c} decimal(38,0)" for c in "abcd"))
    for r in df.withColumn("found", fraction_difference(*map(F.col, "abcd"))).collect():
        a, b, c, d = map(int, r[:4])
        assert r.found == (half_away(Fraction(a, b) - Fraction(c, d)) if d else None), r


def test_longest_runs(spark):
    rows = [("a", x) for x in (1, 2, 3, 7, 8, 12)] + [("b", 5), (None, 1), (None, 2)]
    found = {r.k: r.longest_run for r in longest_runs(spark.createDataFrame(rows, "k string, x int"), ["k"], F.col("x")).collect()}
    assert found == {"a": 3, "b": 1, None: 2}


def test_repairing_twice_changes_nothing(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "odd"))
    once = repair_trips(t.trips, t.cities)
    assert once.count() < t.trips.count()
    assert once.exceptAll(repair_trips(once, t.cities)).isEmpty() and repair_trips(once, t.cities).exceptAll(once).isEmpty()


def test_ambiguous_ids_stay(spark):
    cities = spark.createDataFrame([("C1", "a"), ("c1 ", "b"), ("C2", "c")], SCHEMAS["dim_city"])
    ids = [" C1", "C1", " c2 ", "C9", None]  # misspelled for the test
    trips = spark.createDataFrame([(f"t{i}", date(2025, 1, 1), c, " NEW", None, None, 1, 1) for i, c in enumerate(ids)], SCHEMAS["fact_trips"])
    repaired = {r.trip_id: (r.city_id, r.passenger_type) for r in repair_trips(trips, cities).collect()}
    assert repaired == {f"t{i}": (c, "new") for i, c in enumerate([" C1", "C1", "C2", "C9", None])}


def test_tasks_of_a_repair_grow_with_the_trips(spark, small_dir, monkeypatch):
    t = load_tables(spark, small_dir)
    monkeypatch.setattr(restatement, "ROWS_PER_TASK", 100)
    repaired, rows = repair_trips(t.trips, t.cities), t.trips.count()
    sizes = [r["count"] for r in repaired.groupBy(F.spark_partition_id()).count().collect()]
    assert rows > 1000 and sum(sizes) == t.trips.distinct().count() and max(sizes) < 200


def test_effects_add_up_to_the_change(spark, small_dir):
    t = load_tables(spark, small_dir)
    rows = revenue_change_drivers(t.trips, t.cities).collect()
    assert rows and all(abs(r.trips_effect + r.distance_effect + r.fare_effect - r.revenue_change) <= Decimal("0.02")
                        for r in rows if r.distance_effect is not None)
