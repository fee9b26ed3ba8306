"""Actuals against trip, new-passenger and rating targets.

Tourism and business reports share one implementation: the tourism list is a
parameter, names are compared exactly, and a NULL city name is in neither.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.plans.trip_totals import trip_totals
from ridepulse.functions import (
    month_name,
    month_number,
    month_start,
    ratio_half_up,
    target_shortfall,
    target_surplus,
)

# City names of the tourism cities; every other named city is a business city.
TOURISM_CITIES = ("Jaipur", "Chandigarh", "Mysore", "Kochi")


def in_city_type(name: Column, tourism: Sequence[str], want_tourism: bool) -> Column:
    """True when ``name`` is (or is not) a tourism city; NULL for a NULL name."""
    listed = name.isin(*tourism)
    return listed if want_tourism else ~listed


def city_type(name: Column, tourism: Sequence[str] = TOURISM_CITIES) -> Column:
    """``tourism`` or ``business`` by city name; NULL for a NULL name."""
    return F.when(name.isin(*tourism), F.lit("tourism")).when(name.isNotNull(), F.lit("business"))


def monthly_trips(trips: DataFrame) -> DataFrame:
    """Trip count per city id and calendar month (NULL-dated trips form a NULL month)."""
    return trip_totals(trips, "city_id", month_start("date").alias("month")).select("city_id", "month", "trips")


def trip_target_rows(trips: DataFrame, trip_targets: DataFrame, cities: DataFrame) -> DataFrame:
    """Monthly trips joined to every trip-target row of the city and month, then to the city."""
    return monthly_trips(trips).join(trip_targets, ["city_id", "month"]).join(cities, "city_id")


def trip_target_performance(trips: DataFrame, trip_targets: DataFrame, cities: DataFrame) -> DataFrame:
    """Monthly trips per city against the trip target, with a status and the shortfall.

    ``ABOVE TARGET`` only when trips exceed the target; meeting it exactly or a
    NULL target is ``BELOW TARGET``. The difference is ``100 * (1 - actual/target)``.
    """
    rows = trip_target_rows(trips, trip_targets, cities)
    return (rows
            .orderBy(F.col("city_name").asc_nulls_first(), month_number("month"), "city_id", "month")
            .select("city_name", month_name("month").alias("month_name"),
                    F.col("trips").alias("actual_trips"), F.col("total_target_trips").alias("target_trips"),
                    F.when(F.col("trips") > F.col("total_target_trips"), F.lit("ABOVE TARGET"))
                    .otherwise(F.lit("BELOW TARGET")).alias("performance_status"),
                    target_shortfall(F.col("trips"), F.col("total_target_trips")).alias("%_difference")))


def _new_passenger_targets(summary, new_passenger_targets, cities, tourism, want_tourism):
    rows = (summary.join(new_passenger_targets, ["city_id", "month"]).join(cities, "city_id")
            .where(in_city_type(F.col("city_name"), tourism, want_tourism)))
    return (rows.orderBy(F.col("city_name").asc_nulls_first(), month_number("month"), "city_id", "month")
            .select("city_name", month_name("month").alias("month"),
                    F.col("new_passengers").alias("np"), F.col("target_new_passengers").alias("tnp"),
                    target_surplus(F.col("new_passengers"), F.col("target_new_passengers")).alias("pct_difference")))


def tourism_new_passenger_targets(summary: DataFrame, new_passenger_targets: DataFrame, cities: DataFrame,
                                  tourism: Sequence[str] = TOURISM_CITIES) -> DataFrame:
    """Monthly new passengers against target for tourism cities; ``100 * (1 - target/actual)``."""
    return _new_passenger_targets(summary, new_passenger_targets, cities, tourism, True)


def business_new_passenger_targets(summary: DataFrame, new_passenger_targets: DataFrame, cities: DataFrame,
                                   tourism: Sequence[str] = TOURISM_CITIES) -> DataFrame:
    """Monthly new passengers against target for business cities."""
    return _new_passenger_targets(summary, new_passenger_targets, cities, tourism, False)


def _trip_targets(trips, trip_targets, cities, tourism, want_tourism):
    rows = trip_target_rows(trips, trip_targets, cities).where(
        in_city_type(F.col("city_name"), tourism, want_tourism))
    return (rows.orderBy("city_id", month_number("month"), "month")
            .select("city_name", month_name("month").alias("month"), F.col("trips").alias("total_trips"),
                    "total_target_trips",
                    target_surplus(F.col("trips"), F.col("total_target_trips")).alias("pct_difference")))


def tourism_trip_targets(trips: DataFrame, trip_targets: DataFrame, cities: DataFrame,
                         tourism: Sequence[str] = TOURISM_CITIES) -> DataFrame:
    """Monthly trips against trip targets for tourism cities, sorted by city id and month."""
    return _trip_targets(trips, trip_targets, cities, tourism, True)


def business_trip_targets(trips: DataFrame, trip_targets: DataFrame, cities: DataFrame,
                          tourism: Sequence[str] = TOURISM_CITIES) -> DataFrame:
    """Monthly trips against trip targets for business cities, sorted by city id and month."""
    return _trip_targets(trips, trip_targets, cities, tourism, False)


def monthly_ratings(trips: DataFrame) -> DataFrame:
    """Mean passenger rating per city id and calendar month, rounded to 2 decimals."""
    return trip_totals(trips, "city_id", month_start("date").alias("month")).select(
        "city_id", "month", ratio_half_up(F.col("p_sum"), F.col("p_n"), precision=10).alias("avg_passenger_rating"))


def _rating_targets(trips, rating_targets, cities, tourism, want_tourism):
    rows = (monthly_ratings(trips).join(rating_targets, "city_id").join(cities, "city_id")
            .where(in_city_type(F.col("city_name"), tourism, want_tourism)))
    return rows.select(F.col("city_name").alias("City"), month_name("month").alias("month"),
                       "avg_passenger_rating", "target_avg_passenger_rating")


def tourism_rating_targets(trips: DataFrame, rating_targets: DataFrame, cities: DataFrame,
                           tourism: Sequence[str] = TOURISM_CITIES) -> DataFrame:
    """Monthly mean passenger rating beside the city's rating target, for tourism cities."""
    return _rating_targets(trips, rating_targets, cities, tourism, True)


def business_rating_targets(trips: DataFrame, rating_targets: DataFrame, cities: DataFrame,
                            tourism: Sequence[str] = TOURISM_CITIES) -> DataFrame:
    """Monthly mean passenger rating beside the city's rating target, for business cities."""
    return _rating_targets(trips, rating_targets, cities, tourism, False)


def rating_target_gap(trips: DataFrame, rating_targets: DataFrame, cities: DataFrame,
                      tourism: Sequence[str] = TOURISM_CITIES) -> DataFrame:
    """Monthly mean passenger rating per city against its target, with the gap and city type."""
    rows = (monthly_ratings(trips.where(F.col("date").isNotNull()))
            .join(rating_targets, "city_id").join(cities, "city_id"))
    return rows.select(
        "city_id", "city_name", city_type(F.col("city_name"), tourism).alias("city_type"), "month",
        "avg_passenger_rating", "target_avg_passenger_rating",
        (F.col("avg_passenger_rating") - F.col("target_avg_passenger_rating")).cast("decimal(11,2)").alias("gap"))


def city_type_target_achievement(trips: DataFrame, summary: DataFrame, trip_targets: DataFrame,
                                 new_passenger_targets: DataFrame, cities: DataFrame,
                                 tourism: Sequence[str] = TOURISM_CITIES) -> DataFrame:
    """Per city type and month: city-months on each target side, and how many beat the target."""
    trip_side = (trip_target_rows(trips, trip_targets, cities)
                 .select(city_type(F.col("city_name"), tourism).alias("city_type"), "month",
                         (F.col("trips") > F.col("total_target_trips")).alias("_above"))
                 .groupBy("city_type", "month")
                 .agg(F.count(F.lit(1)).alias("trip_rows"), F.count(F.when(F.col("_above"), 1)).alias("trip_above")))
    # Each summary row pairs with each target row of its city-month. The pairs are
    # counted, not built: both sides fold to distinct values with their copies,
    # and a matched pair of values stands for copies times copies rows.
    actual = summary.groupBy("city_id", "month", "new_passengers").agg(F.count(F.lit(1)).alias("_n_actual"))
    target = new_passenger_targets.groupBy("city_id", "month", "target_new_passengers").agg(
        F.count(F.lit(1)).alias("_n_target"))
    pairs = F.col("_n_actual") * F.col("_n_target")
    np_side = (actual.join(target, ["city_id", "month"]).join(cities, "city_id")
               .select(city_type(F.col("city_name"), tourism).alias("city_type"), "month", pairs.alias("_pairs"),
                       (F.col("new_passengers") > F.col("target_new_passengers")).alias("_above"))
               .groupBy("city_type", "month")
               .agg(F.sum("_pairs").alias("np_rows"),
                    F.sum(F.when(F.col("_above"), F.col("_pairs")).otherwise(F.lit(0))).alias("np_above")))
    joined = trip_side.join(np_side, ["city_type", "month"], "full").where(F.col("city_type").isNotNull())
    return joined.select("city_type", "month",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                           for c in ("trip_rows", "trip_above", "np_rows", "np_above")])


def target_coverage_gaps(trips: DataFrame, trip_targets: DataFrame) -> DataFrame:
    """City-months with trips but no usable trip target, or with a target row but no trips."""
    with_trips = (trip_totals(trips.where(F.col("city_id").isNotNull() & F.col("date").isNotNull()),
                              "city_id", month_start("date").alias("month"))
                  .select("city_id", "month", F.lit(True).alias("has_trips")))
    with_target = trip_targets.groupBy("city_id", "month").agg(
        F.max(F.col("total_target_trips").isNotNull()).alias("has_target"))
    both = with_trips.join(with_target, ["city_id", "month"], "full")
    return (both.select("city_id", "month",
                        F.coalesce(F.col("has_trips"), F.lit(False)).alias("has_trips"),
                        F.coalesce(F.col("has_target"), F.lit(False)).alias("has_target"))
            .where(~(F.col("has_trips") & F.col("has_target"))))
