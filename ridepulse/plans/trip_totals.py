"""Trip measures per group, from raw trips or from a daily trip cube.

Every trip report reduces ``fact_trips`` with the same sums and counts. A
daily cube (one row per city id, date and passenger type) holds them all and
is far smaller than the trips; a batch run writes it once and derives every
report from it instead of scanning the trips once per report. Sums and counts
re-aggregate exactly, so a report gives the same rows from either input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUBE_KEYS = ["city_id", "date", "passenger_type"]

# Measure name -> (aggregate over raw trips, how cube rows combine).
MEASURES = {
    "rows": (lambda: F.count(F.lit(1)), "sum"),
    "trips": (lambda: F.count("trip_id"), "sum"),
    "fare": (lambda: F.sum("fare_amount"), "sum"),
    "km": (lambda: F.sum("distance_travelled_km"), "sum"),
    "km_n": (lambda: F.count("distance_travelled_km"), "sum"),
    "p_sum": (lambda: F.sum("passenger_rating"), "sum"),
    "p_n": (lambda: F.count("passenger_rating"), "sum"),
    "d_sum": (lambda: F.sum("driver_rating"), "sum"),
    "d_n": (lambda: F.count("driver_rating"), "sum"),
}


def is_cube(df: DataFrame) -> bool:
    """True for a daily trip cube, False for raw trips."""
    return "trip_id" not in df.columns and "trips" in df.columns


def trip_cube(trips: DataFrame) -> DataFrame:
    """All trip measures per city id, date and passenger type."""
    return trips.groupBy(*CUBE_KEYS).agg(*[make().alias(name) for name, (make, _) in MEASURES.items()])


def trip_totals(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """All trip measures per ``keys`` (names or expressions over the cube keys).

    ``trips`` is either raw trips or a daily cube. Unused measures are pruned
    by the optimizer, so a report pays only for what it selects.
    """
    if is_cube(trips):
        return trips.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in MEASURES])
    return trips.groupBy(*keys).agg(*[make().alias(name) for name, (make, _) in MEASURES.items()])
