"""Repair of mis-keyed and re-sent trips, and what it changes in the monthly figures."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import month_start

PASSENGER_TYPES = ("new", "repeated")
#: Trips that one task compares with each other.
ROWS_PER_TASK = 1_000_000


def plain(c: Column | str) -> Column:
    """``c`` without outer spaces and with a to z for A to Z; all other characters stay."""
    return F.translate(F.trim(c), string.ascii_uppercase, string.ascii_lowercase)


def repair_trips(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """The trips with city ids and passenger types that differ only in case or outer spaces put right, each row once.

    An id that is no city's becomes the one city id that is plainly equal; with none or several such ids it stays.
    Then rows that are equal in all columns become one; rows that share a trip id but differ elsewhere all stay.
    Repairing repaired trips changes nothing.

    The trips are counted first and dealt out by that, so that a task holds about as many rows whatever the table's size.
    """
    by_plain_id = cities.groupBy(plain("city_id").alias("_plain")).agg(F.collect_list("city_id").alias("_ids"))
    misspelled = (F.size("_ids") == 1) & ~F.array_contains("_ids", F.col("city_id"))
    kind = plain("passenger_type")
    tasks = max(trips.sparkSession.sparkContext.defaultParallelism, trips.count() // ROWS_PER_TASK + 1)
    return (trips.join(F.broadcast(by_plain_id), plain("city_id") == F.col("_plain"), "left")
            .withColumn("city_id", F.when(misspelled, F.col("_ids")[0]).otherwise(F.col("city_id")))
            .withColumn("passenger_type", F.when(kind.isin(*PASSENGER_TYPES), kind).otherwise(F.col("passenger_type")))
            .select(trips.columns).repartition(tasks, *trips.columns).distinct())


def trips_restatement(trips: DataFrame, cities: DataFrame, repaired_path: str) -> DataFrame:
    """Write the repaired trips to ``repaired_path``; return each city-month's trips and revenue before and after.

    Rows without a date belong to no month; rows without a city id form a group of their own.
    """
    repair_trips(trips, cities).write.mode("overwrite").parquet(repaired_path)
    repaired = trips.sparkSession.read.schema(trips.schema).parquet(repaired_path)

    def totals(rows: DataFrame, prefix: str) -> DataFrame:
        return (rows.where(F.col("date").isNotNull()).groupBy("city_id", month_start("date").alias("month"))
                .agg(F.count("trip_id").alias(f"{prefix}_trips"), F.sum("fare_amount").alias(f"{prefix}_revenue")))

    both = totals(trips, "reported").unionByName(totals(repaired, "restated"), allowMissingColumns=True)
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    return both.groupBy("city_id", "month").agg(
        total("reported_trips", "long"), total("restated_trips", "long"),
        total("reported_revenue", "decimal(22,2)"), total("restated_revenue", "decimal(22,2)"))
