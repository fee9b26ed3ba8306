"""Trips, fares and revenue per city and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions import (
    growth_pct,
    month_name,
    month_number,
    month_start,
    ratio_half_up,
    ratio_key,
    scale_to_crore,
    with_unit,
)
from ridepulse.operators import grand_total, group_extremes, mark_rank_ends
from ridepulse.plans.trip_totals import trip_totals
from ridepulse.session import work_root


def trips_by_city(trips: DataFrame) -> DataFrame:
    """Per ``city_id``: trip count (non-NULL ``trip_id``), fare sum, distance sum and count."""
    return trip_totals(trips, "city_id").select("city_id", "trips", "fare", "km", F.col("km_n").alias("km_rows"))


def city_fare_summary(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Trips, fare per km, fare per trip and share of all trips, per city name.

    The share's total counts only trips whose city is in the dimension. Sorted
    by the rounded share, descending.
    """
    per_name = (trips_by_city(trips).join(cities, "city_id")
                .groupBy("city_name")
                .agg(F.sum("trips").alias("trips"), F.sum("fare").alias("fare"), F.sum("km").alias("km")))
    share = ratio_half_up(F.col("trips") * F.lit(100), F.col("_total"))
    return (per_name.withColumn("_total", grand_total(per_name, "trips"))
            .select(
                "city_name",
                F.col("trips").alias("total_trips"),
                ratio_half_up(F.col("fare"), F.col("km")).alias("avg_fare_per_km"),
                ratio_half_up(F.col("fare"), F.col("trips")).alias("avg_fare_per_trip"),
                share.alias("%_contribution_to_total_trips"))
            .orderBy(F.col("%_contribution_to_total_trips").desc_nulls_last(), F.col("city_name").asc_nulls_first()))


def peak_revenue_month(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Each city's highest-revenue calendar month (ties kept) and its share of the city's revenue."""
    monthly = trip_totals(trips, "city_id", month_start("date").alias("month")).select(
        "city_id", "month", F.col("fare").alias("revenue"))
    ranked = group_extremes(monthly, ["city_id"], F.col("revenue")).withColumn(
        "city_revenue", F.sum("revenue").over(Window.partitionBy("city_id")))
    peaks = ranked.where("is_high")
    return peaks.join(cities, "city_id").select(
        "city_name",
        month_name("month").alias("highest_revenue_month"),
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        with_unit(ratio_half_up(F.col("revenue") * F.lit(100), F.col("city_revenue")), " %")
        .alias("percent_contribution"),
    )


def monthly_revenue_growth(trips: DataFrame) -> DataFrame:
    """Revenue per month of the year over all cities, the previous month's, and growth.

    The same month of different years merges, and NULL-dated trips form a
    group ordered before January. Revenue is shown in crore.
    """
    monthly = trip_totals(trips, month_number("date").alias("month_no"), month_name("date").alias("month")).select(
        "month_no", "month", F.col("fare").alias("revenue"))
    # At most 13 rows, bounded by the calendar, so one ordered window is cheap.
    w = Window.orderBy(F.col("month_no").asc_nulls_first())
    with_prev = monthly.withColumn("previous", F.lag("revenue", 1, 0).over(w))
    return with_prev.select(
        "month",
        with_unit(scale_to_crore(F.col("previous")), " Cr").alias("previous_month_revenue"),
        with_unit(scale_to_crore(F.col("revenue")), " Cr").alias("current_month_revenue"),
        F.when(F.col("previous") != 0, with_unit(growth_pct(F.col("revenue"), F.col("previous")), " %"))
        .alias("monthly_growth_rate"),
    )


def top_bottom_cities_by_trips(trips: DataFrame, cities: DataFrame, k: int = 3) -> DataFrame:
    """Cities with the ``k`` highest and ``k`` lowest distinct trip counts, with their share.

    Counts, ranks and the total include unknown and NULL city ids; those drop
    only at the final join with the dimension.
    """
    counts = trip_totals(trips, "city_id").select("city_id", "trips")
    marked = (mark_rank_ends(counts, F.col("trips"), k, k).where("is_top OR is_bottom")
              .withColumn("_total", grand_total(counts, "trips")))
    share = ratio_half_up(F.col("trips") * F.lit(100), F.col("_total"))
    return (marked.join(cities, "city_id")
            .select(F.col("city_name").alias("City"), share.alias("_share"))
            .orderBy(F.col("_share").desc_nulls_last(), F.col("City").asc_nulls_first())
            .select("City", with_unit(F.col("_share"), " %").alias("percent_of_trips")))


def city_fare_vs_distance(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city id: mean distance as ``12.34 KM`` and fare per trip as ``₹ 123.45``.

    Sorted by the fare text, so ``₹ 100.00`` comes before ``₹ 99.00``.
    """
    per_id = trips_by_city(trips).join(cities, "city_id")
    return (per_id
            .select(
                "city_id", "city_name",
                with_unit(ratio_half_up(F.col("km"), F.col("km_rows")), " KM").alias("average_distance"),
                with_unit(ratio_half_up(F.col("fare"), F.col("trips")), prefix="₹ ").alias("average_fare"))
            .orderBy(F.col("average_fare").asc_nulls_first(), F.col("city_name").asc_nulls_first(), "city_id")
            .select("city_name", "average_distance", "average_fare"))


def fare_per_trip_extremes(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Cities with the highest and the lowest exact fare per trip, beside their mean distance.

    The ranking and the result need different columns, so the few rows per
    city are checkpointed: the trips are read once.
    """
    work_root(trips.sparkSession)
    per_id = trips_by_city(trips).join(cities, "city_id").withColumn(
        "_f", ratio_key(F.col("fare"), F.col("trips"))).checkpoint()
    marked = mark_rank_ends(per_id.where(F.col("_f").isNotNull()), F.col("_f"), 1, 1)
    return marked.where("is_top OR is_bottom").select(
        "city_id", "city_name",
        ratio_half_up(F.col("fare"), F.col("trips")).alias("average_fare"),
        ratio_half_up(F.col("km"), F.col("km_rows")).alias("average_distance"),
        F.when(F.col("is_top"), F.lit("HIGHEST")).otherwise(F.lit("LOWEST")).alias("category"),
    )


def city_monthly_revenue_growth(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Revenue per city and calendar month, with growth over the same city's previous month.

    The previous month is the calendar month just before; when the city has no
    trips in it, the previous revenue and growth are NULL.
    """
    monthly = (trip_totals(trips.where(F.col("date").isNotNull()), "city_id", month_start("date").alias("month"))
               .select("city_id", "month", F.col("fare").alias("revenue")))
    by_month = Window.partitionBy("city_id").orderBy("month")  # one row per city and month
    previous = F.when(F.lag("month").over(by_month) == F.add_months("month", -1), F.lag("revenue").over(by_month))
    return (monthly.withColumn("previous_revenue", previous)
            .join(cities, "city_id")
            .select(
                "city_id", "city_name", "month",
                F.col("revenue").cast("decimal(22,2)").alias("revenue"),
                F.col("previous_revenue").cast("decimal(22,2)").alias("previous_revenue"),
                growth_pct(F.col("revenue"), F.col("previous_revenue")).alias("growth_pct")))
