"""Do the trips, the passenger summary and the repeat distribution of a city-month agree?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import month_start

KEYS = ["city_id", "month"]


def passenger_source_reconciliation(trips: DataFrame, summary: DataFrame, distribution: DataFrame) -> DataFrame:
    """One row per city and month that any of the three sources has, with their figures side by side.

    ``least_trips`` is how many trips the passengers must have taken: one for each new passenger, and the number in
    front of its label for each repeat passenger. A figure is NULL, not 0, where its source has no row or only NULLs;
    only ``trips`` is 0 then. Copies of summary and distribution rows count once, repeated trips each time.
    """
    by_trips = (trips.where(F.col("city_id").isNotNull() & F.col("date").isNotNull())
                .groupBy("city_id", month_start("date").alias("month")).agg(F.count("trip_id").alias("trips")))
    by_summary = summary.groupBy(*KEYS).agg(F.max("repeat_passengers").alias("summary_repeat"), F.max("new_passengers").alias("new_passengers"))
    label = F.coalesce(F.regexp_extract("trip_count", r"^(\d+)", 1).try_cast("long"), F.lit(0))
    count = F.col("repeat_passenger_count")
    by_label = distribution.select(*KEYS, "trip_count", "repeat_passenger_count").distinct()
    by_distribution = by_label.groupBy(*KEYS).agg(F.sum(count).alias("distribution_repeat"), F.sum(label * count).alias("repeat_trips"))
    # Each source has one row per city and month, so the maximum of each figure is the figure.
    sources = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (by_trips, by_summary, by_distribution))
    figures = ["trips", "summary_repeat", "new_passengers", "distribution_repeat", "repeat_trips"]
    matched = sources.groupBy(*KEYS).agg(*[F.max(f).alias(f) for f in figures])
    return (matched.withColumn("trips", F.coalesce("trips", F.lit(0))).withColumn("least_trips", F.col("new_passengers") + F.col("repeat_trips"))
            .select(*KEYS, "trips", "summary_repeat", "distribution_repeat", "least_trips",
                    (F.col("distribution_repeat") - F.col("summary_repeat")).alias("repeat_gap"),
                    (F.col("trips") - F.col("least_trips")).alias("trips_gap")))
