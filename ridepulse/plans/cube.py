"""All subtotals that an interactive dashboard can ask for, in one table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions import day_type, month_start, ratio_half_up
from ridepulse.session import job_folder, work_root

DIMENSIONS = ["city_id", "month", "day_type", "passenger_type"]
SUMS = ["trips", "revenue", "distance_km", "rating_sum", "ratings"]


def dashboard_cube(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Trips, revenue, distance and mean passenger rating for every subset of city, month, day type and passenger type.

    ``grouped_by`` names the subset; columns outside it are NULL. Values are taken as stored, and NULL is a value.

    The trips are first folded to one row per combination of all four dimensions (a cell), and the subtotals come
    from these. Distinct trip ids do not add up, so ids are told apart by their cells: an id of one cell counts once
    in every subset, and only the few ids with several cells are counted subset by subset.
    """
    work_root(trips.sparkSession)
    rows = trips.join(cities.select("city_id"), "city_id", "left_semi").select(
        "trip_id", "city_id", month_start("date").alias("month"), day_type("date").alias("day_type"), "passenger_type",
        "fare_amount", "distance_travelled_km", "passenger_rating")
    # Hashes skip NULLs, so which dimensions are NULL is hashed too.
    rows = rows.withColumn("cell", F.xxhash64(*DIMENSIONS, *[F.col(c).isNull() for c in DIMENSIONS]))
    cells = rows.groupBy("cell", *DIMENSIONS).agg(
        F.count("trip_id").alias("trips"), F.sum("fare_amount").alias("revenue"), F.sum("distance_travelled_km").alias("distance_km"),
        F.sum("passenger_rating").alias("rating_sum"), F.count("passenger_rating").alias("ratings")).checkpoint()

    spark, folder = trips.sparkSession, job_folder(trips.sparkSession, "dashboard_cube", uuid.uuid4().hex)
    # One row per cell counts the ids that lie in it alone; every other id has a row of its own.
    alone = F.col("cell") == F.col("last")
    (rows.where(F.col("trip_id").isNotNull()).groupBy("trip_id")
     .agg(F.count(F.lit(1)).alias("rows"), F.min("cell").alias("cell"), F.max("cell").alias("last"))
     .withColumns({"trip_id": F.when(~alone, F.col("trip_id")), "rows": F.when(~alone, F.col("rows"))})
     .groupBy("cell", "last", "trip_id", "rows").agg(F.count(F.lit(1)).alias("distinct_trips")).write.parquet(f"{folder}/ids"))
    ids = spark.read.parquet(f"{folder}/ids")
    single = ids.where(alone).select("cell", "distinct_trips")

    # An id on two rows has just the two cells at hand. The cells of ids on more rows are looked up in the trips. Those
    # ids are written first, so that the join knows how few they are and need not shuffle all trips.
    pairs = ids.where(~alone & (F.col("rows") == 2)).select("trip_id", F.explode(F.array("cell", "last")).alias("cell"))
    ids.where(~alone & (F.col("rows") > 2)).select("trip_id").write.parquet(f"{folder}/looked_up")
    others = rows.join(spark.read.parquet(f"{folder}/looked_up"), "trip_id", "left_semi").select("trip_id", "cell").distinct()
    several = (pairs.unionByName(others).join(cells.select("cell", *DIMENSIONS), "cell")
               .cube(*DIMENSIONS).agg(F.grouping_id().alias("left_out"), F.count_distinct("trip_id").alias("distinct_trips")))
    folded = (cells.join(single, "cell", "left").cube(*DIMENSIONS)
              .agg(F.grouping_id().alias("left_out"), F.sum("distinct_trips").alias("distinct_trips"), *[F.sum(c).alias(c) for c in SUMS]))
    totals = (folded.unionByName(several, allowMissingColumns=True).groupBy("left_out", *DIMENSIONS)
              .agg(F.sum("distinct_trips").alias("distinct_trips"), *[F.sum(c).alias(c) for c in SUMS])
              .where(F.col("trips").isNotNull()))  # a cube of no rows still has a grand total
    inside = [F.when(F.col("left_out").bitwiseAND(8 >> i) == 0, F.lit(name)) for i, name in enumerate(DIMENSIONS)]
    return totals.select(
        F.concat_ws(",", *inside).alias("grouped_by"), *DIMENSIONS, "trips", F.coalesce("distinct_trips", F.lit(0)).alias("distinct_trips"),
        F.col("revenue").cast("decimal(22,2)").alias("revenue"), F.col("distance_km").cast("decimal(20,2)").alias("distance_km"),
        ratio_half_up(F.col("rating_sum"), F.col("ratings"), precision=10).alias("avg_passenger_rating"))
