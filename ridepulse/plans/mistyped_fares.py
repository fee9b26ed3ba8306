"""Fares that are far too high for their city and distance, and the revenue that rests on them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import month_start
from ridepulse.operators import lower_medians
from ridepulse.session import job_folder


def _step(amount: Column) -> Column:
    """Number of the step of about 1 % in which an amount above 0 lies, in any currency."""
    return F.floor(F.log2(amount) * 64)


def _rates(judged: DataFrame) -> DataFrame:
    """Each trip's city id and, in ``_rate``, its fare per km in an exactly sortable form, with the fare and km behind it.

    That form is the whole quotient and 24 further digits, eight at a time, so that long integers hold every step.
    Two quotients of different value differ in the first 20 digits, as distances are below 10**10 hundredths.
    """
    digits = judged.select("city_id", "fare_amount", "distance_travelled_km",
                           (F.col("fare_amount") * 100).cast("long").alias("rest"), (F.col("distance_travelled_km") * 100).cast("long").alias("km"))
    places = ["whole", "next", "after", "last"]
    for place in places:
        digits = digits.withColumns({place: F.expr("rest div km"), "rest": F.expr("rest % km * 100000000")})
    return digits.select("city_id", F.struct(*places, "fare_amount", "distance_travelled_km").alias("_rate"))


def suspect_trips(trips: DataFrame, factor: int = 10) -> DataFrame:
    """The trips, whole, whose fare is above ``factor`` times what their city's usual fares suggest.

    That is the median fare plus the median fare per km times the trip's distance. Only trips with a distance and a
    fare above 0 are judged or count in the medians. All comparisons are exact, so the same trips are found in any
    currency. NULL city ids are one city.
    """
    km, fare = F.col("distance_travelled_km"), F.col("fare_amount")
    judged = trips.where((km > 0) & (fare > 0))
    fares = lower_medians(judged.select("city_id", fare.alias("_usual_fare")), "city_id", "_usual_fare", _step(F.col("_usual_fare")))
    # Longs divide to the nearest double, so a higher rate never has a lower step.
    rate = (F.col("_rate.fare_amount") * 100).cast("long") / (F.col("_rate.distance_travelled_km") * 100).cast("long")
    rates = lower_medians(_rates(judged), "city_id", "_rate", _step(rate))
    # Written first, so that the join knows how few cities there are and need not shuffle all trips.
    folder = job_folder(trips.sparkSession, "usual_fares", uuid.uuid4().hex)
    (fares.withColumnRenamed("city_id", "_city")
     .join(rates.withColumnRenamed("city_id", "_rate_city"), F.col("_city").eqNullSafe(F.col("_rate_city"))).write.parquet(folder))
    usual = trips.sparkSession.read.parquet(folder)
    above = (fare - factor * F.col("_usual_fare")) * F.col("_rate.distance_travelled_km") > factor * F.col("_rate.fare_amount") * km
    return judged.join(usual, F.col("city_id").eqNullSafe(F.col("_city")) & above).select(trips.columns)


def mistyped_fares(trips: DataFrame, suspects_path: str, factor: int = 10) -> DataFrame:
    """Write the suspect trips to the new table ``suspects_path``, for correction; return what rests on them.

    One row per city id and month with a suspect trip: their number, their revenue, and the revenue of all trips of
    that city and month. Trips without a date form a month of their own.
    """
    suspect_trips(trips, factor).write.parquet(suspects_path)
    suspects = trips.sparkSession.read.schema(trips.schema).parquet(suspects_path)
    keys = ["city_id", month_start("date").alias("month")]
    found = suspects.groupBy(*keys).agg(F.count(F.lit(1)).alias("suspect_rows"), F.sum("fare_amount").alias("suspect_revenue"))
    everything = trips.groupBy(*keys).agg(F.sum("fare_amount").alias("revenue"))
    money = lambda name: F.sum(name).cast("decimal(22,2)").alias(name)
    return (found.unionByName(everything, allowMissingColumns=True).groupBy("city_id", "month")
            .agg(F.sum("suspect_rows").alias("suspect_rows"), money("suspect_revenue"), money("revenue"))
            .where("suspect_rows > 0"))
