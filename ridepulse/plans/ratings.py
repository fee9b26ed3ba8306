"""Passenger and driver ratings per city and passenger type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import ratio_half_up, round_half_up
from ridepulse.operators import mark_rank_ends
from ridepulse.plans.trip_totals import trip_totals


def _rating_sums(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city name and stored passenger type: trips and sums and counts of both ratings."""
    per_id = trip_totals(trips, "city_id", "passenger_type")
    return per_id.join(cities, "city_id").groupBy("city_name", "passenger_type").agg(
        *[F.sum(c).alias(c) for c in ("trips", "p_sum", "p_n", "d_sum", "d_n")])


def _rating_extremes(trips: DataFrame, cities: DataFrame, total: str, count: str, out: str,
                     descending: bool) -> DataFrame:
    groups = _rating_sums(trips, cities).withColumn(
        "m", ratio_half_up(F.col(total), F.col(count), scale=3))
    kept = mark_rank_ends(groups, F.col("m"), 1, 1).where("is_top OR is_bottom")
    shown = round_half_up(F.col("m"), 2)
    order = shown.desc_nulls_last() if descending else shown.asc_nulls_first()
    return (kept.orderBy(order, F.col("city_name").asc_nulls_first(), F.col("passenger_type").asc_nulls_first())
            .select(F.col("city_name").alias("City"), "passenger_type", shown.alias(out)))


def passenger_rating_extremes(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Groups with the highest and lowest mean passenger rating, over all groups at once.

    The mean is rounded to 3 decimals, ranked, then shown rounded to 2, so
    7.4449 shows as 7.45. Sorted ascending.
    """
    return _rating_extremes(trips, cities, "p_sum", "p_n", "average_passenger_rating", descending=False)


def driver_rating_extremes(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Groups with the highest and lowest mean driver rating; as the passenger report, sorted descending."""
    return _rating_extremes(trips, cities, "d_sum", "d_n", "average_driver_rating", descending=True)


def city_rating_by_passenger_type(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Trips and mean passenger and driver ratings for every city name and passenger type."""
    return _rating_sums(trips, cities).select(
        "city_name", "passenger_type", "trips",
        ratio_half_up(F.col("p_sum"), F.col("p_n"), precision=10).alias("avg_passenger_rating"),
        ratio_half_up(F.col("d_sum"), F.col("d_n"), precision=10).alias("avg_driver_rating"))
