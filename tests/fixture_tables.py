"""A hand-made set of the seven tables, small enough to work results out by hand.

All dates are in 2024. The summary is independent of the trips. C9 is a city
id missing from the dimension, and Emptyville has no trips.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from ridepulse.sources import schemas


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def fixture_tables(spark: SparkSession) -> dict:
    trips = [
        ("t1", date(2024, 1, 5), "C1", "new", D(10), D(100), 9, 8),
        ("t2", date(2024, 1, 6), "C1", "repeated", D(30), D(200), 7, 9),
        ("t3", date(2024, 2, 4), "C1", "new", D(20), D(150), 8, 10),
        ("t4", date(2024, 1, 8), "C2", "new", D(9), D(99), 6, 6),
        ("t5", date(2024, 4, 1), "C9", "new", D(5), D(50), 5, 5),
    ]
    jan, feb = date(2024, 1, 1), date(2024, 2, 1)
    return {
        "trips": spark.createDataFrame(trips, schemas.FACT_TRIPS),
        "cities": spark.createDataFrame([("C1", "Jaipur"), ("C2", "Northtown"), ("C3", "Emptyville")],
                                        schemas.DIM_CITY),
        "summary": spark.createDataFrame(
            [("C1", jan, 137, 23, 160), ("C1", feb, 10, 30, 40), ("C2", jan, 0, 8, 8)],
            schemas.FACT_PASSENGER_SUMMARY),
        "distribution": spark.createDataFrame(
            [(jan, "C1", "2-Trips", 1), (jan, "C1", "3-Trips", 1), (jan, "C1", "10-Trips", 1),
             (jan, "C2", "2-Trips", 3), (feb, "C2", "2-Trips", 2), (jan, "C2", "3-Trips", 2),
             (jan, "C2", "11-Trips", 1)],
            schemas.DIM_REPEAT_TRIP_DISTRIBUTION),
        "trip_targets": spark.createDataFrame(
            [("C1", jan, 1), ("C1", feb, 1), ("C2", jan, 0), ("C3", jan, 5)], schemas.MONTHLY_TARGET_TRIPS),
        "new_targets": spark.createDataFrame(
            [("C1", jan, 100), ("C1", feb, 20), ("C2", jan, 5)], schemas.MONTHLY_TARGET_NEW_PASSENGERS),
        "rating_targets": spark.createDataFrame(
            [("C1", D(8.25)), ("C2", D(7.00))], schemas.CITY_TARGET_PASSENGER_RATING),
    }
