"""The dashboard's subtotals against a plain count in Python, and how trips are handed between tasks."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import combinations

from ridepulse.plans.cube import DIMENSIONS, dashboard_cube
from ridepulse.sources import SCHEMAS, load_tables


def made_up_trips():
    """Made-up trips: ids on one, two and more rows, in one cell or several, and NULLs in every dimension."""
    jan, saturday, feb = date(2025, 1, 6), date(2025, 1, 4), date(2025, 2, 3)
    places = {
        "one row": [(jan, "A", "new")],
        "copies": [(jan, "A", "new")] * 3,
        "two cells": [(jan, "A", "new"), (feb, "A", "new")],
        "two cells, copied": [(jan, "A", "new"), (feb, "B", None)] * 2,
        "three cells": [(jan, "A", "new"), (saturday, "A", "new"), (None, "B", "new")],
        "partly unknown city": [(jan, "A", "new"), (jan, "a", "new"), (jan, None, "new")],
        None: [(jan, "A", "new"), (feb, "B", None), (feb, "B", None)],
    }
    return [(i, day, city, kind, Decimal("1.50"), Decimal("20.00"), 7, 8) for i, rows in places.items() for day, city, kind in rows]


def test_distinct_trips_of_ids_in_several_cells(spark):
    rows = made_up_trips()
    trips = spark.createDataFrame(rows, SCHEMAS["fact_trips"])
    cities = spark.createDataFrame([("A", "a"), ("B", "b")], SCHEMAS["dim_city"])
    want = {}
    for i, day, city, kind, *_ in rows:
        if city in ("A", "B"):
            values = (city, day and day.replace(day=1), "Weekend" if day and day.weekday() > 4 else "Weekday", kind)
            for inside in (s for n in range(5) for s in combinations(range(4), n)):
                key = ",".join(DIMENSIONS[k] for k in inside), *[v if k in inside else None for k, v in enumerate(values)]
                want.setdefault(key, []).append(i)
    found = {(r.grouped_by, *[r[d] for d in DIMENSIONS]): (r.trips, r.distinct_trips) for r in dashboard_cube(trips, cities).collect()}
    assert found == {key: (sum(i is not None for i in ids), len({*ids} - {None})) for key, ids in want.items()}
    assert dashboard_cube(trips.limit(0), cities).collect() == []


def test_trips_are_not_shuffled_again_for_repeated_ids(spark, medium_dir):
    tables, limit = load_tables(spark, medium_dir), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "100k")  # far below the size of the trips
    try:
        plan = dashboard_cube(tables.trips, tables.cities)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "SortMergeJoin [trip_id" not in plan
