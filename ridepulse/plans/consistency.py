"""How steadily each city beats its monthly targets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import month_start
from ridepulse.operators import longest_runs
from ridepulse.sources import RideTables

KEYS = ["city_id", "metric"]


def judged_months(tables: RideTables) -> DataFrame:
    """Columns ``city_id``, ``metric``, ``month`` and ``above`` for every month with an actual value and a target."""
    monthly = tables.trips.where(F.col("date").isNotNull()).groupBy("city_id", month_start("date").alias("month")).agg(
        F.count("trip_id").alias("trips"), F.sum("passenger_rating").alias("ratings"), F.count("passenger_rating").alias("rated"))

    def judged(metric: str, rows: DataFrame, above: Column) -> DataFrame:
        return rows.select("city_id", F.lit(metric).alias("metric"), "month", above.alias("above")).where(F.col("above").isNotNull())

    # Rows that repeat in a summary or target table are copies.
    months = ["city_id", "month"]
    new = tables.summary.select(*months, "new_passengers").distinct().join(tables.new_passenger_targets.distinct(), months)
    target = F.col("target_avg_passenger_rating") * F.col("rated")  # compares the exact mean without dividing
    return reduce(DataFrame.unionByName, (
        judged("trips", monthly.join(tables.trip_targets.distinct(), months), F.col("trips") > F.col("total_target_trips")),
        judged("new_passengers", new, F.col("new_passengers") > F.col("target_new_passengers")),
        judged("passenger_rating", monthly.where("rated > 0").join(tables.rating_targets, "city_id"), F.col("ratings") > target)))


def target_consistency(tables: RideTables) -> DataFrame:
    """Per city and metric: months judged, months above target, and the longest run of successive months that were not.

    Equality is not above. A month that cannot be judged breaks a run; December and January follow each other.
    """
    judged = judged_months(tables).where(F.col("month").isNotNull())
    counts = judged.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("months_judged"), F.count_if("above").alias("months_above"))
    runs = longest_runs(judged.where(~F.col("above")), KEYS, F.year("month") * 12 + F.month("month"))
    return (counts.join(runs, KEYS, "left").join(tables.cities, "city_id")
            .select("city_id", "city_name", "metric", "months_judged", "months_above",
                    F.coalesce("longest_run", F.lit(0)).alias("longest_below_run")))
