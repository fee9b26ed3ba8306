"""The trip forecast on held-out months."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridepulse.plans import forecast
from ridepulse.sources import load_tables


def test_holdout_beats_last_month(spark, medium_dir):
    t = load_tables(spark, medium_dir)
    err = forecast.holdout_error(forecast.city_month_history(t.trips, t.trip_targets, t.cities)).first()
    assert err["cities"] > 10
    assert err["model_mape"] < 0.25
    assert err["model_mape"] <= err["last_month_mape"]


def test_every_known_city_with_trips_gets_a_proposal(spark, medium_dir):
    t = load_tables(spark, medium_dir)
    out = forecast.monthly_trip_target_forecast(t.trips, t.trip_targets, t.cities)
    known = {r[0] for r in t.trips.where("date is not null").join(t.cities, "city_id").select("city_id").distinct().collect()}
    got = out.collect()
    assert {r["city_id"] for r in got} == known
    assert all(r["proposed_target_trips"] % forecast.TARGET_STEP == 0 for r in got)
    assert all(r["predicted_trips"] >= 0 for r in got)
    following = t.trip_targets.agg(F.add_months(F.max("month"), 1)).first()[0]
    assert {r["month"] for r in got} == {following}
