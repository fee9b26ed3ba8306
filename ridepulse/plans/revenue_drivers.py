"""Why a city's revenue changed: more trips, longer trips or dearer kilometres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions import fraction_difference, month_start


def revenue_change_drivers(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Each city's revenue change over the previous calendar month, split into three effects that add up to it.

    First the number of trips changes at the old revenue per trip (``trips_effect``), then the distance per trip at
    the old revenue per km (``distance_effect``), then the revenue per km (``fare_effect``). Only trips with an id,
    a date, a distance and a fare count. A month whose previous month has none has no row; the last two effects are
    NULL where the previous month's distances add up to 0. Every effect is rounded from its exact value.
    """
    usable = trips.dropna(subset=["trip_id", "date", "distance_travelled_km", "fare_amount"])
    hundredths = lambda name: (F.sum(name) * F.lit(100)).cast("decimal(38,0)")
    monthly = usable.groupBy("city_id", month_start("date").alias("month")).agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("n"), hundredths("distance_travelled_km").alias("km"),
        hundredths("fare_amount").alias("fare"))
    by_month = Window.partitionBy("city_id").orderBy("month")
    pairs = monthly.select("*", *[F.lag(c).over(by_month).alias(f"{c}0") for c in ("month", "n", "km", "fare")]).where(
        F.col("month0") == F.add_months("month", -1))
    n, km, fare, n0, km0, fare0 = (F.col(c) for c in ("n", "km", "fare", "n0", "km0", "fare0"))
    one = F.lit(1).cast("decimal(38,0)")
    money = lambda c, name: (c * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(22,2)").alias(name)

    def product(a: Column, b: Column) -> Column:
        return (a * b).cast("decimal(38,0)")

    return pairs.join(cities, "city_id").select(
        "city_id", "city_name", "month",
        money(fare - fare0, "revenue_change"),
        money(fraction_difference(product(n, fare0), n0, fare0, one), "trips_effect"),
        money(fraction_difference(product(km, fare0), km0, product(n, fare0), n0), "distance_effect"),
        money(fraction_difference(fare, one, product(km, fare0), km0), "fare_effect"))
