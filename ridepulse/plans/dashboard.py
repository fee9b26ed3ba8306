"""Dashboard tables: a city-month scorecard and tourism-versus-business KPIs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import is_weekend, month_start, ratio_half_up
from ridepulse.plans.targets import TOURISM_CITIES, city_type
from ridepulse.plans.trip_totals import trip_totals


def city_month_scorecard(trips: DataFrame, summary: DataFrame, trip_targets: DataFrame,
                         new_passenger_targets: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per city id and month with trips: trips, revenue, distance, ratings, passengers, targets.

    Summary and target rows equal in city and month are copies, so each key
    contributes once; a missing row leaves its columns NULL.
    """
    activity = (trip_totals(trips.where(F.col("date").isNotNull()), "city_id", month_start("date").alias("month"))
                .select("city_id", "month", "trips", F.col("fare").alias("revenue"), F.col("km").alias("distance_km"),
                        F.col("p_sum").alias("_p_sum"), F.col("p_n").alias("_p_n"),
                        F.col("d_sum").alias("_d_sum"), F.col("d_n").alias("_d_n")))
    keys = ["city_id", "month"]
    passengers = summary.select(*keys, "new_passengers", "repeat_passengers", "total_passengers") \
        .dropDuplicates(keys)
    trip_goal = trip_targets.select(*keys, F.col("total_target_trips").alias("target_trips")).dropDuplicates(keys)
    np_goal = new_passenger_targets.select(*keys, "target_new_passengers").dropDuplicates(keys)
    card = (activity.join(cities, "city_id")
            .join(passengers, keys, "left").join(trip_goal, keys, "left").join(np_goal, keys, "left"))
    return card.select(
        "city_id", "city_name", "month", "trips",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        F.col("distance_km").cast("decimal(20,2)").alias("distance_km"),
        ratio_half_up(F.col("_p_sum"), F.col("_p_n"), precision=10).alias("avg_passenger_rating"),
        ratio_half_up(F.col("_d_sum"), F.col("_d_n"), precision=10).alias("avg_driver_rating"),
        "new_passengers", "repeat_passengers", "total_passengers", "target_trips", "target_new_passengers")


def city_type_kpis(trips: DataFrame, cities: DataFrame, tourism: Sequence[str] = TOURISM_CITIES) -> DataFrame:
    """Tourism versus business cities: trips, revenue, fare per trip, distance, weekend share, rating."""
    by_day = trip_totals(trips, "city_id", F.coalesce(is_weekend("date"), F.lit(False)).alias("_weekend"))
    per_id = by_day.groupBy("city_id").agg(
        F.sum("trips").alias("trips"),
        F.sum(F.when(F.col("_weekend"), F.col("trips")).otherwise(0)).alias("weekend_trips"),
        F.sum("fare").alias("revenue"),
        F.sum("km").alias("km"), F.sum("km_n").alias("km_n"),
        F.sum("p_sum").alias("p_sum"), F.sum("p_n").alias("p_n"))
    typed = per_id.join(cities, "city_id").where(F.col("city_name").isNotNull()).withColumn(
        "city_type", city_type(F.col("city_name"), tourism))
    per_type = typed.groupBy("city_type").agg(
        *[F.sum(c).alias(c) for c in ("trips", "weekend_trips", "revenue", "km", "km_n", "p_sum", "p_n")])
    return per_type.select(
        "city_type", "trips",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        ratio_half_up(F.col("revenue"), F.col("trips")).alias("fare_per_trip"),
        ratio_half_up(F.col("km"), F.col("km_n")).alias("avg_distance"),
        ratio_half_up(F.col("weekend_trips") * F.lit(100), F.col("trips")).alias("weekend_pct"),
        ratio_half_up(F.col("p_sum"), F.col("p_n"), precision=10).alias("avg_passenger_rating"))
