"""Mergeable sketches for large volumes: distinct trip ids and fare quantiles.

Both aggregate with partial (map-side) sketches that merge after the shuffle,
so a city holding a large share of all trips is summarised in every task that
reads its rows instead of in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import month_start

# Theta sketches keep exact hashes up to 2**lg entries, with a relative
# standard error near 1/sqrt(2**lg) beyond that: 2**14 entries give about 0.8 %.
THETA_LG_NOMINAL_ENTRIES = 14

# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 2000


def approx_distinct_trips_city_month(trips: DataFrame, lg_nominal_entries: int = THETA_LG_NOMINAL_ENTRIES) -> DataFrame:
    """Estimated distinct trip ids per city id and calendar month; exact for small groups.

    The sketch skips empty strings, so it gets every id with a prefix.
    """
    return (trips.where(F.col("date").isNotNull())
            .groupBy("city_id", month_start("date").alias("month"))
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("id:"), "trip_id"), lg_nominal_entries))
                 .cast("long").alias("distinct_trips")))


def approx_fare_quantiles_city(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per city id; each is a fare of the group."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    per_city = (trips.where(F.col("fare_amount").isNotNull())
                .groupBy("city_id").agg(q.alias("_q")))
    return per_city.select("city_id", *[F.col("_q")[i].cast("decimal(12,2)").alias(name)
                                        for i, name in enumerate(["fare_p50", "fare_p90", "fare_p99"])])
