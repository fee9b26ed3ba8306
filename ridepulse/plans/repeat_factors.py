"""What goes along with higher repeat-passenger rates, between cities and within each city over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions import is_weekend, month_start

VIEWS = ("between", "within")

#: Values whose spread is below this share of their size differ by the rounding of doubles alone.
ROUNDING = 1e-12


def _factors() -> dict[str, Column]:
    """Each factor of a city-month, from its trips; NULL where it has none."""
    both = F.col("fare_amount").isNotNull() & F.col("distance_travelled_km").isNotNull()
    sum_of = lambda c: F.sum(F.when(both, F.col(c))).cast("double")
    mean = lambda c: F.sum(c).cast("double") / F.nullif(F.count(c), F.lit(0))
    return {
        "fare_per_km": sum_of("fare_amount") / F.nullif(sum_of("distance_travelled_km"), F.lit(0.0)),
        "distance": mean("distance_travelled_km"),
        "passenger_rating": mean("passenger_rating"),
        "driver_rating": mean("driver_rating"),
        "weekend_share": F.count_if(is_weekend("date")) / F.count(F.lit(1)),
    }


def repeat_rate_factors(trips: DataFrame, summary: DataFrame, cities: DataFrame) -> DataFrame:
    """Correlation of five factors with the repeat-passenger rate, in two views: ``factor``, ``view``, ``points``, ``correlation``.

    ``between`` compares the cities' means over their months; ``within`` compares city-months with their own city's
    mean, so lasting differences between cities play no part. A city-month counts for a factor if it has both values.
    The correlation is NULL when the rate or the factor does not vary. There are always ten rows.
    """
    factors = _factors()
    measured = (trips.where(F.col("date").isNotNull()).groupBy("city_id", month_start("date").alias("month"))
                .agg(*[value.alias(name) for name, value in factors.items()]))
    rates = (summary.join(cities.select("city_id"), "city_id", "left_semi").dropDuplicates(["city_id", "month"])
             .select("city_id", "month", (F.col("repeat_passengers") / F.nullif("total_passengers", F.lit(0))).alias("rate")))
    named = F.array(*[F.struct(F.lit(name).alias("factor"), F.col(name).alias("value")) for name in factors])
    points = (rates.join(measured, ["city_id", "month"]).select("city_id", "rate", F.inline(named)).dropna(subset=["rate", "value"]))

    own = Window.partitionBy("factor", "city_id")
    between = (points.groupBy("factor", "city_id").agg(F.avg("rate").alias("rate"), F.avg("value").alias("value"))
               .select("factor", F.lit("between").alias("view"), "rate", "value", F.abs("rate").alias("rate_size"), F.abs("value").alias("value_size")))
    within = points.select("factor", F.lit("within").alias("view"), (F.col("rate") - F.avg("rate").over(own)).alias("rate"),
                           (F.col("value") - F.avg("value").over(own)).alias("value"),
                           F.abs("rate").alias("rate_size"), F.abs("value").alias("value_size"))
    varies = lambda c: F.max(c) - F.min(c) > ROUNDING * F.max(f"{c}_size")
    correlation = F.try_divide(F.covar_pop("rate", "value"), F.stddev_pop("rate") * F.stddev_pop("value"))
    found = between.unionByName(within).groupBy("factor", "view").agg(
        F.count(F.lit(1)).alias("points"), F.when(varies("rate") & varies("value"), correlation).alias("correlation"))
    rows = trips.sparkSession.createDataFrame([(name, view) for name in factors for view in VIEWS], "factor string, view string")
    return (rows.join(found, ["factor", "view"], "left")
            .select("factor", "view", F.coalesce("points", F.lit(0)).cast("long").alias("points"), "correlation"))
