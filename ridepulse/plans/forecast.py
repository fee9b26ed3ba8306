"""Trip-target proposals: learn next month's trips per city from its past months.

The history has one row per known city with trips and month of the target calendar; a
month without trips counts as 0. A linear regression without intercept learns a month's
trips from the city's two previous months, so the forecast scales with the city's size.
Every example weighs by its relative error, so large cities do not decide alone. Proposed
targets are the forecast rounded to a multiple of 5, like the existing targets.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import month_start
from ridepulse.session import work_root

FEATURES = ["lag1", "lag2"]
TARGET_STEP = 5


def city_month_history(trips: DataFrame, trip_targets: DataFrame, cities: DataFrame) -> DataFrame:
    """Trips per known city and month of the target calendar, with the two months before (NULL before the calendar)."""
    first, last = trip_targets.agg(F.min("month"), F.max("month")).first()
    monthly = (trips.where(F.col("city_id").isNotNull() & F.col("date").isNotNull())
               .groupBy("city_id", month_start("date").alias("month")).agg(F.count("trip_id").alias("trips"))
               .join(cities.select("city_id"), "city_id", "left_semi"))
    per_city = monthly.groupBy("city_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "trips"))).alias("by_month"))
    calendar = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    dense = per_city.select("city_id", "by_month", F.explode(calendar).alias("month"))
    back = lambda n: F.add_months("month", -n)
    count = lambda month: F.coalesce(F.col("by_month")[month], F.lit(0))
    return dense.select("city_id", "month", count(F.col("month")).alias("trips"),
                        F.when(back(1) >= F.lit(first), count(back(1))).alias("lag1"),
                        F.when(back(2) >= F.lit(first), count(back(2))).alias("lag2")
                        ).withColumn("lag2", F.coalesce("lag2", "lag1"))


def _examples(history: DataFrame) -> DataFrame:
    usable = history.where(F.col("lag1").isNotNull())
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        usable.select(*[F.col(c).cast("double").alias(c) for c in FEATURES], F.col("trips").cast("double").alias("label"),
                      (1 / F.pow(F.greatest("trips", F.lit(1)), 2)).alias("weight"), "city_id", "month"))


def fit_trip_model(history: DataFrame) -> LinearRegressionModel:
    """Fit trips ~ previous month + the month before (no intercept), over all cities."""
    return LinearRegression(featuresCol="features", labelCol="label", weightCol="weight", fitIntercept=False, regParam=0.0,
                            solver="normal").fit(_examples(history))


def holdout_error(history: DataFrame) -> DataFrame:
    """Mean absolute percentage error of the model and of last month's trips, on the latest month.

    The model is fitted without the latest month and judged on it.
    """
    last = history.agg(F.max("month")).first()[0]
    model = fit_trip_model(history.where(F.col("month") < F.lit(last)))
    scored = model.transform(_examples(history.where(F.col("month") == F.lit(last))))
    return scored.where(F.col("label") > 0).agg(
        F.avg(F.abs(F.col("prediction") - F.col("label")) / F.col("label")).alias("model_mape"),
        F.avg(F.abs(F.col("lag1") - F.col("label")) / F.col("label")).alias("last_month_mape"),
        F.count(F.lit(1)).alias("cities"))


def monthly_trip_target_forecast(trips: DataFrame, trip_targets: DataFrame, cities: DataFrame) -> DataFrame:
    """Per known city with trips: the month after the target calendar, forecast trips and a proposed trip target."""
    work_root(trips.sparkSession)
    history = city_month_history(trips, trip_targets, cities).checkpoint()
    model = fit_trip_model(history)
    latest = history.where(F.col("month") == F.lit(history.agg(F.max("month")).first()[0]))
    ahead = latest.select(
        "city_id", F.add_months("month", 1).alias("month"),
        F.col("trips").alias("last_month_trips"),
        F.col("trips").alias("lag1"), F.coalesce("lag1", "trips").alias("lag2"))
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        ahead.select("city_id", "month", "last_month_trips",
                     *[F.col(c).cast("double").alias(c) for c in FEATURES])))
    predicted = F.greatest(F.round("prediction"), F.lit(0.0)).cast("long")
    return scored.select(
        "city_id", "month", "last_month_trips", predicted.alias("predicted_trips"),
        (F.round(predicted / TARGET_STEP) * TARGET_STEP).cast("long").alias("proposed_target_trips"))
