"""The daily trend: trailing sums over calendar days, worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from ridepulse.plans.demand import city_daily_trip_trend
from ridepulse.sources import schemas


def test_trailing_window_counts_calendar_days(spark):
    d = Decimal
    trips = spark.createDataFrame([
        ("t1", date(2024, 1, 1), "C1", "new", d("1.00"), d("10.00"), 8, 9),
        ("t2", date(2024, 1, 1), "C1", "new", d("1.00"), d("20.00"), 8, 9),
        ("t3", date(2024, 1, 7), "C1", "new", d("1.00"), None, 8, 9),        # NULL fare
        (None, date(2024, 1, 8), "C1", "new", d("1.00"), d("5.00"), 8, 9),   # NULL trip id is not a trip
        ("t5", None, "C1", "new", d("1.00"), d("100.00"), 8, 9),             # no day
        ("t6", date(2024, 1, 3), "C9", "new", d("1.00"), d("7.00"), 8, 9),   # city not in the dimension
    ], schemas.FACT_TRIPS)
    cities = spark.createDataFrame([("C1", "Jaipur"), ("C2", "Kochi")], schemas.DIM_CITY)
    got = sorted(tuple(r) for r in city_daily_trip_trend(trips, cities).collect())
    assert got == [
        ("C1", "Jaipur", date(2024, 1, 1), 2, d("30.00"), 2, d("30.00")),
        # Jan 1 is the sixth day back, so still inside the 7-day window.
        ("C1", "Jaipur", date(2024, 1, 7), 1, None, 3, d("30.00")),
        # Jan 1 is now seven days back and falls out.
        ("C1", "Jaipur", date(2024, 1, 8), 0, d("5.00"), 1, d("5.00")),
    ]


def test_window_length_is_a_parameter(spark):
    trips = spark.createDataFrame([
        ("t1", date(2024, 1, 1), "C1", "new", None, Decimal("1.00"), None, None),
        ("t2", date(2024, 1, 2), "C1", "new", None, Decimal("2.00"), None, None),
        ("t3", date(2024, 1, 3), "C1", "new", None, Decimal("4.00"), None, None),
    ], schemas.FACT_TRIPS)
    cities = spark.createDataFrame([("C1", "Jaipur")], schemas.DIM_CITY)
    got = [r["trailing_revenue"] for r in city_daily_trip_trend(trips, cities, days=2).orderBy("date").collect()]
    assert got == [Decimal("1.00"), Decimal("3.00"), Decimal("6.00")]
