"""Declared schemas of the seven ride tables.

Four tables live in the main namespace and the three target tables in a
separate targets namespace, as the reports read them from two databases.
Every field is nullable: the raw tables are not cleaned.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DIM_CITY = _struct(("city_id", StringType()), ("city_name", StringType()))

FACT_TRIPS = _struct(
    ("trip_id", StringType()),
    ("date", DateType()),
    ("city_id", StringType()),
    ("passenger_type", StringType()),
    ("distance_travelled_km", DecimalType(10, 2)),
    ("fare_amount", DecimalType(12, 2)),
    ("passenger_rating", IntegerType()),
    ("driver_rating", IntegerType()),
)

FACT_PASSENGER_SUMMARY = _struct(
    ("city_id", StringType()),
    ("month", DateType()),
    ("new_passengers", LongType()),
    ("repeat_passengers", LongType()),
    ("total_passengers", LongType()),
)

DIM_REPEAT_TRIP_DISTRIBUTION = _struct(
    ("month", DateType()),
    ("city_id", StringType()),
    ("trip_count", StringType()),
    ("repeat_passenger_count", LongType()),
)

MONTHLY_TARGET_TRIPS = _struct(
    ("city_id", StringType()),
    ("month", DateType()),
    ("total_target_trips", LongType()),
)

MONTHLY_TARGET_NEW_PASSENGERS = _struct(
    ("city_id", StringType()),
    ("month", DateType()),
    ("target_new_passengers", LongType()),
)

CITY_TARGET_PASSENGER_RATING = _struct(
    ("city_id", StringType()),
    ("target_avg_passenger_rating", DecimalType(4, 2)),
)

MAIN_TABLES: dict[str, StructType] = {
    "fact_trips": FACT_TRIPS,
    "dim_city": DIM_CITY,
    "fact_passenger_summary": FACT_PASSENGER_SUMMARY,
    "dim_repeat_trip_distribution": DIM_REPEAT_TRIP_DISTRIBUTION,
}

TARGET_TABLES: dict[str, StructType] = {
    "monthly_target_trips": MONTHLY_TARGET_TRIPS,
    "monthly_target_new_passengers": MONTHLY_TARGET_NEW_PASSENGERS,
    "city_target_passenger_rating": CITY_TARGET_PASSENGER_RATING,
}

SCHEMAS: dict[str, StructType] = {**MAIN_TABLES, **TARGET_TABLES}
