"""Demand patterns: peak and low months, weekends, passenger mix, daily trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions import day_type, month_name, month_start, ratio_half_up, with_unit
from ridepulse.operators import group_extremes, share_of_group
from ridepulse.plans.trip_totals import trip_totals


def peak_low_demand_months(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Each city's peak and low month by trip count, folded to one row per city name.

    Months are month names, so the same month of different years merges. Ties
    and names shared by several ids fold to the alphabetically last month.
    """
    monthly = trip_totals(trips, "city_id", month_name("date").alias("month_name")).select(
        "city_id", "month_name", "trips")
    tagged = group_extremes(monthly, ["city_id"], F.col("trips")).where("is_high OR is_low")
    return (tagged.join(cities, "city_id").groupBy("city_name").agg(
        F.max(F.when(F.col("is_high"), F.col("month_name"))).alias("peak_month"),
        F.max(F.when(F.col("is_low"), F.col("month_name"))).alias("low_month"))
        .orderBy(F.col("city_name").asc_nulls_first()))


def weekday_weekend_split(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city name, the share of its trips on weekends and on weekdays (``28.57%``)."""
    per_id = trip_totals(trips, "city_id", day_type("date").alias("day_type")).select(
        "city_id", "day_type", F.col("trips").alias("n"))
    per_name = per_id.join(cities, "city_id").groupBy("city_name", "day_type").agg(F.sum("n").alias("n"))
    shares = per_name.withColumn("_total", share_of_group("n", "city_name"))
    return (shares.orderBy(F.col("city_name").asc_nulls_first(), F.col("n").desc(), "day_type")
            .select(F.col("city_name").alias("City"), F.col("day_type").alias("Day_Type"),
                    with_unit(ratio_half_up(F.col("n") * F.lit(100), F.col("_total")), "%").alias("percent_of_trips")))


def passenger_type_trip_mix(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city id and month: trips by new, repeated and other passenger types, and the new share."""
    by_type = trip_totals(trips.where(F.col("date").isNotNull()), "city_id", month_start("date").alias("month"),
                          "passenger_type")
    ptype = F.col("passenger_type")
    mix = by_type.groupBy("city_id", "month").agg(
        F.sum(F.when(ptype == "new", F.col("trips")).otherwise(0)).alias("new_trips"),
        F.sum(F.when(ptype == "repeated", F.col("trips")).otherwise(0)).alias("repeated_trips"),
        F.sum(F.when(ptype.isNull() | ~ptype.isin("new", "repeated"), F.col("trips")).otherwise(0))
        .alias("other_trips"))
    mix = mix.join(cities.select("city_id"), "city_id", "left_semi")
    return mix.withColumn(
        "new_share_pct",
        ratio_half_up(F.col("new_trips") * F.lit(100), F.col("new_trips") + F.col("repeated_trips")))


# Length of the trailing window of the daily trend, in calendar days.
TREND_DAYS = 7


def city_daily_trip_trend(trips: DataFrame, cities: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Per city id and day with dated trips: trips and revenue, and their sums over the trailing ``days`` days.

    The trailing window covers calendar days, so a day without trips still
    counts as one of the ``days``. Trips are reduced to one row per city and
    day before the window, which therefore sorts at most one row per calendar
    day of each city, however many trips the city has.
    """
    daily = (trip_totals(trips.where(F.col("date").isNotNull()), "city_id", "date")
             .select("city_id", "date", "trips", F.col("fare").alias("revenue"))
             .join(cities, "city_id"))
    trailing = Window.partitionBy("city_id").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "city_id", "city_name", "date", "trips",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("trips").over(trailing).alias("trailing_trips"),
        F.sum("revenue").over(trailing).cast("decimal(22,2)").alias("trailing_revenue"))
