"""The reports on hand-made tables, against results worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from ridepulse.plans import dashboard, demand, passengers, ratings, revenue, targets
from ridepulse.sources import schemas
from tests.fixture_tables import fixture_tables


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def d2(x):
    return Decimal(x)


JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


def test_city_fare_summary(t):
    got = rows(revenue.city_fare_summary(t["trips"], t["cities"]))
    assert got == [("Jaipur", 3, d2("7.50"), d2("150.00"), d2("75.00")),
                   ("Northtown", 1, d2("11.00"), d2("99.00"), d2("25.00"))]


def test_trip_target_performance(t):
    got = rows(targets.trip_target_performance(t["trips"], t["trip_targets"], t["cities"]))
    assert got == [("Jaipur", "January", 2, 1, "ABOVE TARGET", d2("-100.00")),
                   ("Jaipur", "February", 1, 1, "BELOW TARGET", d2("0.00")),
                   ("Northtown", "January", 1, 0, "ABOVE TARGET", None)]


def test_repeat_frequency_distribution(t):
    got = {r["city_name"]: r.asDict() for r in
           passengers.repeat_frequency_distribution(t["distribution"], t["cities"]).collect()}
    jaipur, north = got["Jaipur"], got["Northtown"]
    for n in range(2, 11):
        col = f"{n}_Trips"
        assert jaipur[col] == ("33.33 %" if n in (2, 3, 10) else "0.00 %")
        assert north[col] == {2: "62.50 %", 3: "25.00 %"}.get(n, "0.00 %")


def test_top_bottom_cities_by_new_passengers(t):
    got = rows(passengers.top_bottom_cities_by_new_passengers(t["summary"], t["cities"]))
    assert got == [("Jaipur", 147, "TOP-3"), ("Northtown", 0, "TOP-3")]


def test_bottom_cities_by_new_passengers(spark):
    summary = spark.createDataFrame([(f"C{n}", JAN, 10 * n, 0, 10 * n) for n in range(1, 8)],
                                    schemas.FACT_PASSENGER_SUMMARY)
    cities = spark.createDataFrame([(f"C{n}", f"City {n}") for n in range(1, 8)], schemas.DIM_CITY)
    assert rows(passengers.top_bottom_cities_by_new_passengers(summary, cities)) == [
        ("City 7", 70, "TOP-3"), ("City 6", 60, "TOP-3"), ("City 5", 50, "TOP-3"),
        ("City 3", 30, "BOTTOM-3"), ("City 2", 20, "BOTTOM-3"), ("City 1", 10, "BOTTOM-3")]


def test_peak_revenue_month(t):
    got = set(rows(revenue.peak_revenue_month(t["trips"], t["cities"])))
    assert got == {("Jaipur", "January", d2("300.00"), "66.67 %"), ("Northtown", "January", d2("99.00"), "100.00 %")}


def test_monthly_repeat_rate(t):
    got = rows(passengers.monthly_repeat_rate(t["summary"], t["cities"]))
    assert got == [("Jaipur", "January", 160, 23, "14.38 %"), ("Jaipur", "February", 40, 30, "75.00 %"),
                   ("Northtown", "January", 8, 8, "100.00 %")]


def test_city_repeat_rate(t):
    got = rows(passengers.city_repeat_rate(t["summary"], t["cities"]))
    assert got == [("Northtown", 8, 8, "100.00 %"), ("Jaipur", 200, 53, "26.50 %")]


def test_monthly_revenue_growth(t):
    got = {r["month"]: r for r in revenue.monthly_revenue_growth(t["trips"]).collect()}
    assert set(got) == {"January", "February", "April"}
    assert got["January"]["monthly_growth_rate"] is None
    assert got["February"]["monthly_growth_rate"] == "-62.41 %"
    assert got["April"]["monthly_growth_rate"] == "-66.67 %"
    assert all(r["previous_month_revenue"] == "0.00 Cr" and r["current_month_revenue"] == "0.00 Cr"
               for r in got.values())


def test_top_bottom_cities_by_trips(t):
    got = rows(revenue.top_bottom_cities_by_trips(t["trips"], t["cities"]))
    assert got == [("Jaipur", "60.00 %"), ("Northtown", "20.00 %")]


def test_city_fare_vs_distance(t):
    got = rows(revenue.city_fare_vs_distance(t["trips"], t["cities"]))
    # Text order: '₹ 150.00' sorts before '₹ 99.00'.
    assert got == [("Jaipur", "20.00 KM", "₹ 150.00"), ("Northtown", "9.00 KM", "₹ 99.00")]


def test_passenger_rating_extremes(t):
    got = rows(ratings.passenger_rating_extremes(t["trips"], t["cities"]))
    assert got == [("Northtown", "new", d2("6.00")), ("Jaipur", "new", d2("8.50"))]


def test_driver_rating_extremes(t):
    got = rows(ratings.driver_rating_extremes(t["trips"], t["cities"]))
    assert got == [("Jaipur", "new", d2("9.00")), ("Jaipur", "repeated", d2("9.00")),
                   ("Northtown", "new", d2("6.00"))]


def test_peak_low_demand_months(t):
    got = rows(demand.peak_low_demand_months(t["trips"], t["cities"]))
    assert got == [("Jaipur", "January", "February"), ("Northtown", "January", "January")]


def test_weekday_weekend_split(t):
    got = rows(demand.weekday_weekend_split(t["trips"], t["cities"]))
    assert got == [("Jaipur", "Weekend", "66.67%"), ("Jaipur", "Weekday", "33.33%"),
                   ("Northtown", "Weekday", "100.00%")]


def test_top_repeat_frequencies(t):
    got = set(rows(passengers.top_repeat_frequencies(t["distribution"], t["cities"])))
    assert got == {("Jaipur", "2-Trips,3-Trips,10-Trips", "99.99%"), ("Northtown", "2-Trips,3-Trips", "87.50%")}


def test_new_passenger_targets(t):
    tour = rows(targets.tourism_new_passenger_targets(t["summary"], t["new_targets"], t["cities"]))
    assert tour == [("Jaipur", "January", 137, 100, d2("27.01")), ("Jaipur", "February", 10, 20, d2("-100.00"))]
    biz = rows(targets.business_new_passenger_targets(t["summary"], t["new_targets"], t["cities"]))
    assert biz == [("Northtown", "January", 0, 5, None)]


def test_trip_targets(t):
    tour = rows(targets.tourism_trip_targets(t["trips"], t["trip_targets"], t["cities"]))
    assert tour == [("Jaipur", "January", 2, 1, d2("50.00")), ("Jaipur", "February", 1, 1, d2("0.00"))]
    biz = rows(targets.business_trip_targets(t["trips"], t["trip_targets"], t["cities"]))
    assert biz == [("Northtown", "January", 1, 0, d2("100.00"))]


def test_rating_targets(t):
    tour = set(rows(targets.tourism_rating_targets(t["trips"], t["rating_targets"], t["cities"])))
    assert tour == {("Jaipur", "January", d2("8.00"), d2("8.25")), ("Jaipur", "February", d2("8.00"), d2("8.25"))}
    biz = rows(targets.business_rating_targets(t["trips"], t["rating_targets"], t["cities"]))
    assert biz == [("Northtown", "January", d2("6.00"), d2("7.00"))]


def test_top_bottom_cities_by_repeat_rate(t):
    got = set(rows(passengers.top_bottom_cities_by_repeat_rate(t["summary"], t["cities"])))
    assert got == {("Northtown", "100.00 %"), ("Jaipur", "26.50 %")}


def test_repeat_rate_extreme_months(t):
    got = rows(passengers.repeat_rate_extreme_months(t["summary"], t["cities"]))
    assert got == [("Jaipur", "February", "75.00 %"), ("Jaipur", "January", "14.38 %"),
                   ("Northtown", "January", "100.00 %")]


def test_city_and_monthly_repeat_rate(t):
    got = rows(passengers.city_and_monthly_repeat_rate(t["summary"], t["cities"]))
    assert got == [("Jaipur", "January", 160, 23, "14.38 %", "26.50 %"),
                   ("Jaipur", "February", 40, 30, "75.00 %", "26.50 %"),
                   ("Northtown", "January", 8, 8, "100.00 %", "100.00 %")]


def test_all_city_monthly_repeat_rate(t):
    got = set(rows(passengers.all_city_monthly_repeat_rate(t["summary"])))
    assert got == {(JAN, 168, 31, d2("18.45")), (FEB, 40, 30, d2("75.00"))}


def test_fare_per_trip_extremes(t):
    got = set(rows(revenue.fare_per_trip_extremes(t["trips"], t["cities"])))
    assert got == {("C1", "Jaipur", d2("150.00"), d2("20.00"), "HIGHEST"),
                   ("C2", "Northtown", d2("99.00"), d2("9.00"), "LOWEST")}


def test_city_monthly_revenue_growth(t):
    got = set(rows(revenue.city_monthly_revenue_growth(t["trips"], t["cities"])))
    assert got == {("C1", "Jaipur", JAN, d2("300.00"), None, None),
                   ("C1", "Jaipur", FEB, d2("150.00"), d2("300.00"), d2("-50.00")),
                   ("C2", "Northtown", JAN, d2("99.00"), None, None)}


def test_rating_target_gap(t):
    got = set(rows(targets.rating_target_gap(t["trips"], t["rating_targets"], t["cities"])))
    assert got == {("C1", "Jaipur", "tourism", JAN, d2("8.00"), d2("8.25"), d2("-0.25")),
                   ("C1", "Jaipur", "tourism", FEB, d2("8.00"), d2("8.25"), d2("-0.25")),
                   ("C2", "Northtown", "business", JAN, d2("6.00"), d2("7.00"), d2("-1.00"))}


def test_city_rating_by_passenger_type(t):
    got = set(rows(ratings.city_rating_by_passenger_type(t["trips"], t["cities"])))
    assert got == {("Jaipur", "new", 2, d2("8.50"), d2("9.00")), ("Jaipur", "repeated", 1, d2("7.00"), d2("9.00")),
                   ("Northtown", "new", 1, d2("6.00"), d2("6.00"))}


def test_city_type_target_achievement(t):
    got = set(rows(targets.city_type_target_achievement(t["trips"], t["summary"], t["trip_targets"],
                                                        t["new_targets"], t["cities"])))
    assert got == {("tourism", JAN, 1, 1, 1, 1), ("tourism", FEB, 1, 0, 1, 0), ("business", JAN, 1, 1, 1, 0)}


def test_target_coverage_gaps(t):
    got = set(rows(targets.target_coverage_gaps(t["trips"], t["trip_targets"])))
    assert got == {("C9", date(2024, 4, 1), True, False), ("C3", JAN, False, True)}


def test_city_month_scorecard(t):
    got = set(rows(dashboard.city_month_scorecard(t["trips"], t["summary"], t["trip_targets"], t["new_targets"],
                                                  t["cities"])))
    assert got == {
        ("C1", "Jaipur", JAN, 2, d2("300.00"), d2("40.00"), d2("8.00"), d2("8.50"), 137, 23, 160, 1, 100),
        ("C1", "Jaipur", FEB, 1, d2("150.00"), d2("20.00"), d2("8.00"), d2("10.00"), 10, 30, 40, 1, 20),
        ("C2", "Northtown", JAN, 1, d2("99.00"), d2("9.00"), d2("6.00"), d2("6.00"), 0, 8, 8, 0, 5)}


def test_city_type_kpis(t):
    got = set(rows(dashboard.city_type_kpis(t["trips"], t["cities"])))
    assert got == {("tourism", 3, d2("450.00"), d2("150.00"), d2("20.00"), d2("66.67"), d2("8.00")),
                   ("business", 1, d2("99.00"), d2("99.00"), d2("9.00"), d2("0.00"), d2("6.00"))}


def test_passenger_type_trip_mix(t):
    got = set(rows(demand.passenger_type_trip_mix(t["trips"], t["cities"])))
    assert got == {("C1", JAN, 1, 1, 0, d2("50.00")), ("C1", FEB, 1, 0, 0, d2("100.00")),
                   ("C2", JAN, 1, 0, 0, d2("100.00"))}


def test_tourism_list_is_a_parameter(t):
    got = rows(targets.tourism_trip_targets(t["trips"], t["trip_targets"], t["cities"], tourism=["Northtown"]))
    assert got == [("Northtown", "January", 1, 0, d2("100.00"))]


def test_empty_inputs_keep_schema(spark, t):
    empty = {k: v.limit(0) for k, v in t.items()}
    df = revenue.city_fare_summary(empty["trips"], empty["cities"])
    assert df.count() == 0
    assert df.columns == ["city_name", "total_trips", "avg_fare_per_km", "avg_fare_per_trip",
                          "%_contribution_to_total_trips"]
    assert passengers.top_repeat_frequencies(empty["distribution"], empty["cities"]).count() == 0
    assert ratings.passenger_rating_extremes(empty["trips"], empty["cities"]).count() == 0
