"""Fare formulas, demand segments and daily forecasts against plain or exhaustive versions."""

from __future__ import annotations

import os
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridepulse.plans.daily_forecast import city_daily_demand_forecast
from ridepulse.plans.pricing import city_fare_formula, least_deviation_line
from ridepulse.plans.segments import city_demand_segments, far_apart, split_along
from ridepulse.sources import SCHEMAS, load_tables


def least_error(x: np.ndarray, y: np.ndarray) -> float:
    """The least mean absolute error of any line, by trying every line through two points."""
    best = np.abs(y - np.median(y)).mean()
    for i, j in combinations(range(len(x)), 2):
        if x[i] != x[j]:
            rate = (y[j] - y[i]) / (x[j] - x[i])
            best = min(best, np.abs(y - y[i] - rate * (x - x[i])).mean())
    return best


def test_line_search_equals_all_pairs():
    rng = np.random.default_rng(4)
    for size in (1, 2, 3, 9, 40, 60):
        x, y = rng.integers(0, 12, size).astype(float), rng.integers(0, 90, size) * rng.choice([1.0, 50.0], size, p=[0.9, 0.1])
        assert least_deviation_line(x, y, np.ones(size))[2] / size == pytest.approx(least_error(x, y), rel=1e-6, abs=1e-9)


def made_up_trips(spark, rows):
    """Trips of (city, km, fare); a fare of 5000 is one mistyped for the test."""
    return spark.createDataFrame([(f"t{i}", date(2025, 1, 1), c, "new", None if k is None else Decimal(str(k)), None if f is None else Decimal(str(f)), 5, 5)
                                  for i, (c, k, f) in enumerate(rows)], SCHEMAS["fact_trips"])


def test_fare_formula_is_the_best_line(spark):
    rng = np.random.default_rng(1)
    rows = [("A", k, 50 + 12 * k) for k in range(1, 30)] + [("A", 3, 5000), ("A", None, 9), ("A", 5, None), ("A", -1, 5)]
    rows += [("B", round(float(k), 1), int(40 + 15 * k + e)) for k, e in zip(rng.gamma(2, 5, 90), rng.normal(0, 20, 90))]
    rows += [("C", 4, 80)] * 3 + [("C", 4, 90)] + [("D", 0, 0), ("X", 1, 1)]
    cities = spark.createDataFrame([(c, f"city {c}") for c in "ABCDE"], SCHEMAS["dim_city"])
    found = {r.city_id: r for r in city_fare_formula(made_up_trips(spark, rows), cities).collect()}
    assert set(found) == set("ABCD")
    assert (round(found["A"].base_fare, 6), round(found["A"].fare_per_km, 6), found["A"].trips) == (50, 12, 30)
    for city, r in found.items():
        x, y = np.array([(k, f) for c, k, f in rows if c == city and k is not None and f is not None and k >= 0], float).T
        assert r.mean_abs_error == pytest.approx(np.abs(y - r.base_fare - r.fare_per_km * x).mean(), abs=1e-9)
        assert r.mean_abs_error <= least_error(x, y) * 1.001 + 1e-9


def test_split_is_the_best_of_all_splits():
    rng = np.random.default_rng(7)
    for n, spread in ((2, 1), (5, 0), (9, 1), (11, 3)):
        points = rng.random((n, 19)) + spread * (rng.random(n) < 0.4)[:, None]
        error = lambda rows: ((points[rows] - points[rows].mean(0)) ** 2).sum()
        everything = set(range(n))
        least = min(error(list(s)) + error(list(everything - set(s))) for k in range(1, n) for s in combinations(range(n), k))
        found = min(split_along(points, points[a] - points[b])[0] for a, b in combinations(far_apart(points, 48), 2))
        assert found <= least * 1.01 + 1e-12


def test_segments_follow_the_weekend(spark, medium_dir):
    t = load_tables(spark, medium_dir)
    rows = city_demand_segments(t.trips, t.cities).collect()
    assert {r.segment for r in rows} == {"leisure", "workday"} and all(0 <= r.weekend_share <= 1 for r in rows)
    share = {s: np.mean([r.weekend_share for r in rows if r.segment == s]) for s in ("leisure", "workday")}
    assert share["leisure"] > share["workday"]
    assert {r.segment for r in city_demand_segments(t.trips.where("city_id = 'CY005'"), t.cities).collect()} == {"workday"}
    assert city_demand_segments(t.trips.limit(0), t.cities).collect() == []


def test_forecast_beats_the_last_four_weeks_and_ignores_what_comes_later(spark, medium_dir):
    t = load_tables(spark, medium_dir)
    rows = city_daily_demand_forecast(t.trips, t.cities).collect()
    tested = [r for r in rows if r.window == "test"]
    start = date(2025, 6, 3)
    before = (t.trips.where((F.col("date") < F.lit(start)) & (F.col("date") >= F.lit(start - timedelta(28))))
              .groupBy("city_id").agg((F.count("trip_id") / 28).alias("mean")).collect())
    means = {r.city_id: r["mean"] for r in before}
    error = sum((r.actual_trips - r.predicted_trips) ** 2 for r in tested)
    assert error < 0.9 * sum((r.actual_trips - means.get(r.city_id, 0)) ** 2 for r in tested)
    assert len(rows) == 2 * len(tested) == 56 * len({r.city_id for r in rows}) and min(r.predicted_trips for r in rows) >= 0

    later = t.trips.unionByName(t.trips.where(F.col("date") >= F.lit(start)))  # twice as many trips from the window on
    again = {(r.city_id, r.date): r.predicted_trips for r in city_daily_demand_forecast(later, t.cities).collect() if r.window == "test"}
    assert again == pytest.approx({(r.city_id, r.date): r.predicted_trips for r in tested})
    assert city_daily_demand_forecast(t.trips.limit(0), t.cities).collect() == []


def test_formula_on_the_odd_tables(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "odd"))
    rows = city_fare_formula(t.trips, t.cities).collect()
    trips = t.trips.where("distance_travelled_km >= 0 AND fare_amount >= 0").join(t.cities, "city_id")
    assert {r.city_id: r.trips for r in rows} == {r.city_id: r["count"] for r in trips.groupBy("city_id").count().collect()}
