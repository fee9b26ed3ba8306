"""Each city's trips per day over the next weeks, learned from its level and its week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.session import work_root

#: Trips of the common week that are added to each city's own, so that a small city's week is not made of chance.
COMMON_TRIPS = 200
WEEKDAYS = range(7)


def predict_days(daily: DataFrame, start: date, days: int) -> DataFrame:
    """Columns ``city_id``, ``date`` and ``predicted_trips`` for ``days`` days from ``start``, for every city of ``daily``.

    ``daily`` has trips per ``city_id`` and ``date``, all before ``start``. The level is the mean of the last four
    weeks. It is spread over the week as the city's trips were in all whole weeks so far.
    """
    first = daily.agg(F.min("date")).first()[0]
    if first is None:
        return daily.select("city_id", "date", F.lit(0.0).alias("predicted_trips"))
    whole_weeks = F.col("date") >= F.lit(start - timedelta(days=(start - first).days // 7 * 7))
    on = [F.coalesce(F.sum(F.when(whole_weeks & (F.weekday("date") == d), F.col("trips"))), F.lit(0)).alias(f"on_{d}") for d in WEEKDAYS]
    common = daily.agg(*on).first()
    recent = F.sum(F.when(F.col("date") >= F.lit(start - timedelta(days=28)), F.col("trips")).otherwise(0)) / 28
    total = sum(F.col(f"on_{d}") for d in WEEKDAYS) + COMMON_TRIPS
    week = F.array(*[7 * (F.col(f"on_{d}") + COMMON_TRIPS * (common[d] / sum(common) if sum(common) else 1 / 7)) / total for d in WEEKDAYS])
    ahead = F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1)))
    return (daily.groupBy("city_id").agg(recent.alias("level"), *on).select("city_id", "level", week.alias("week"), F.explode(ahead).alias("date"))
            .select("city_id", "date", (F.col("level") * F.col("week")[F.weekday("date")]).alias("predicted_trips")))


def city_daily_demand_forecast(trips: DataFrame, cities: DataFrame, last_day: date = date(2025, 6, 30), horizon: int = 28) -> DataFrame:
    """Predicted trips per city and day for the ``horizon`` days after ``last_day``, and for as many days up to it.

    The second window, ``test``, shows the actual trips beside a prediction made without them; in ``future`` they are
    NULL. Each window is predicted from trips dated before it alone. A city takes part if it has a trip before both.
    """
    work_root(trips.sparkSession)
    test = last_day - timedelta(days=horizon - 1)
    daily = (trips.where(F.col("date").isNotNull()).join(cities.select("city_id"), "city_id", "left_semi")
             .groupBy("city_id", "date").agg(F.count("trip_id").alias("trips")).checkpoint())
    known = daily.where(F.col("date") < F.lit(test)).select("city_id").distinct()
    tested = (predict_days(daily.where(F.col("date") < F.lit(test)), test, horizon).join(daily, ["city_id", "date"], "left")
              .select("city_id", "date", F.lit("test").alias("window"), F.coalesce("trips", F.lit(0)).alias("actual_trips"), "predicted_trips"))
    future = (predict_days(daily.where(F.col("date") <= F.lit(last_day)), last_day + timedelta(days=1), horizon).join(known, "city_id", "left_semi")
              .select("city_id", "date", F.lit("future").alias("window"), F.lit(None).cast("long").alias("actual_trips"), "predicted_trips"))
    return tested.unionByName(future)
