"""Exact medians, suspect fares and repeat-rate factors against plain versions in Python."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date
from decimal import Decimal
from statistics import correlation, median_low

import pytest
from pyspark.sql import functions as F

from ridepulse.operators import lower_medians
from ridepulse.plans.mistyped_fares import mistyped_fares, suspect_trips
from ridepulse.plans.repeat_factors import repeat_rate_factors
from ridepulse.sources import SCHEMAS, load_tables


def test_medians_of_hot_small_and_null_groups(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that groups span several parts
    try:
        rows = [("hot", i * 37 % 1000 // 3) for i in range(3000)] + [("one", 5), (None, 2), (None, 1), ("even", 1), ("even", 1), ("even", 9), ("even", 10)]
        found = {r.k: r.v for r in lower_medians(spark.createDataFrame(rows, "k string, v int"), "k", "v").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    values = defaultdict(list)
    for k, v in rows:
        values[k].append(v)
    assert found == {k: median_low(v) for k, v in values.items()}


@pytest.mark.parametrize("step", ["0", "floor(log2(v) * 4)", "v"])
def test_medians_searched_by_steps(spark, step):
    rows = [("hot", i * 37 % 1000 // 3 + 1) for i in range(3000)] + [("one", 5), (None, 2), (None, 1), ("even", 1), ("even", 1), ("even", 900), ("even", 901)]
    df = spark.createDataFrame(rows, "k string, v int")
    values = defaultdict(list)
    for k, v in rows:
        values[k].append(v)
    assert {r.k: r.v for r in lower_medians(df, "k", "v", F.expr(step)).collect()} == {k: median_low(v) for k, v in values.items()}
    assert lower_medians(df.limit(0), "k", "v", F.expr(step)).collect() == []


def test_trips_are_not_shuffled_to_find_suspects(spark, medium_dir):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "100k")  # above the size of one row per city, far below that of the trips
    try:
        plan = suspect_trips(load_tables(spark, medium_dir).trips)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_suspects_are_written_whole_and_do_not_depend_on_the_currency(spark, data_root, scratch):
    trips = load_tables(spark, os.path.join(data_root, "odd")).trips
    # The last two fares are mistyped for the test; the very last is just at the limit of 10 * (100 + 10 * 10).
    made_up = [(f"t{i}", None if i == 1 else date(2025, 1, 5), "T", "new", Decimal(10), Decimal(f), None, 5)
               for i, f in enumerate([100, 100, 100, 100, 2001, 2000])]
    trips = trips.unionByName(spark.createDataFrame(made_up, SCHEMAS["fact_trips"]))
    result = {(r.city_id, r.month): r for r in mistyped_fares(trips, f"{scratch}/suspects").collect()}
    written = spark.read.parquet(f"{scratch}/suspects")
    assert [tuple(r) for r in written.where("city_id = 'T'").collect()] == [made_up[4]]
    assert tuple(result["T", date(2025, 1, 1)])[2:] == (1, Decimal("2001.00"), Decimal("4301.00"))
    assert sum(r.suspect_rows for r in result.values()) == written.count()
    double = trips.withColumn("fare_amount", (F.col("fare_amount") * 2).cast("decimal(12,2)"))
    again = suspect_trips(double).drop("fare_amount")
    assert sorted(map(str, again.collect())) == sorted(map(str, written.drop("fare_amount").collect()))
    assert suspect_trips(trips.limit(0)).collect() == []


def plain_factors(trips, summary, cities):
    """(factor, view) -> points and correlation, from collected rows."""
    known = {c.city_id for c in cities}
    rates = {(s.city_id, s.month): s.repeat_passengers / s.total_passengers for s in summary
             if s.city_id in known and s.total_passengers and s.repeat_passengers is not None}
    groups = defaultdict(list)
    for t in trips:
        if t.date:
            groups[t.city_id, t.date.replace(day=1)].append(t)
    mean = lambda v: float(sum(v)) / len(v) if v else None

    def values(rows):
        pairs = [(r.fare_amount, r.distance_travelled_km) for r in rows if r.fare_amount is not None and r.distance_travelled_km is not None]
        km = sum(k for _, k in pairs)
        yield "fare_per_km", float(sum(f for f, _ in pairs)) / float(km) if km else None
        for name, column in (("distance", "distance_travelled_km"), ("passenger_rating",) * 2, ("driver_rating",) * 2):
            yield name, mean([r[column] for r in rows if r[column] is not None])
        yield "weekend_share", mean([r.date.weekday() > 4 for r in rows])

    points = defaultdict(lambda: defaultdict(list))
    for key, rate in rates.items():
        for name, value in values(groups[key]) if key in groups else ():
            if value is not None:
                points[name][key[0]].append((rate, value))
    found = {}
    for name, by_city in points.items():
        means = {c: tuple(map(mean, zip(*p))) for c, p in by_city.items()}
        within = [(r - means[c][0], v - means[c][1]) for c, p in by_city.items() for r, v in p]
        for view, pairs in (("between", list(means.values())), ("within", within)):
            found[name, view] = (len(pairs), correlation(*zip(*pairs)))
    return found


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_factors_equal_a_plain_version(spark, data_root, tables):
    t = load_tables(spark, os.path.join(data_root, tables))
    found = {(r.factor, r.view): (r.points, r.correlation) for r in repeat_rate_factors(t.trips, t.summary, t.cities).collect()}
    want = plain_factors(t.trips.collect(), t.summary.collect(), t.cities.collect())
    assert len(found) == 10 and set(found) == set(want)
    for key, (points, value) in want.items():
        assert found[key] == (points, pytest.approx(value, abs=1e-9)), key


def test_constant_values_have_no_correlation(spark):
    day = lambda m: date(2025, m, 3)
    trips = spark.createDataFrame([(f"{c}{m}", day(m), c, "new", Decimal("0.1") * m, Decimal("0.3") * m, 7, m) for c in "AB" for m in (1, 2, 3)],
                                  SCHEMAS["fact_trips"])
    summary = spark.createDataFrame([(c, date(2025, m, 1), 0, m, 10) for c in "AB" for m in (1, 2, 3) for _ in range(m)], SCHEMAS["fact_passenger_summary"])
    cities = spark.createDataFrame([("A", "a"), ("B", "b")], SCHEMAS["dim_city"])
    found = {(r.factor, r.view): (r.points, r.correlation) for r in repeat_rate_factors(trips, summary, cities).collect()}
    assert found["driver_rating", "within"] == (6, pytest.approx(1)) and found["distance", "within"] == (6, pytest.approx(1))
    assert found["fare_per_km", "within"] == found["passenger_rating", "within"] == (6, None)
    assert all(found[name, "between"] == (2, None) for name, _ in found)
    empty = repeat_rate_factors(trips.limit(0), summary, cities).collect()
    assert [(r.points, r.correlation) for r in empty] == [(0, None)] * 10
