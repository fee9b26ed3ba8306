"""Trips stored by month, delivery by delivery.

Every delivery is written once, to a folder of its own with one folder per month, and then entered in the store's list
of deliveries. Readers take the last entry of each name. So a delivery appears whole or not at all, one that is sent
again takes the place of its earlier rows, deliveries may be written at the same time, and no stored file is changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ridepulse.functions import month_start
from ridepulse.sources.schemas import FACT_TRIPS

_STORED = StructType([*FACT_TRIPS.fields, StructField("month", DateType())])
_ENTRY = "delivery string, number long, load string"


def _deliveries(spark: SparkSession, store: str) -> DataFrame:
    """All entries of the list; of equal names the highest number counts."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/deliveries")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], _ENTRY)
    return spark.read.schema(_ENTRY).parquet(f"{store}/deliveries")


def store_delivery(trips: DataFrame, store: str, delivery: str) -> None:
    """Add the trips of ``delivery`` to the store, every row as it is; they replace what came under that name before.

    A month with most of the rows is written by several tasks, small months by one each. The rows that a delivery
    replaces stay on disk, unread.
    """
    spark, load = trips.sparkSession, uuid.uuid4().hex
    (trips.select(*FACT_TRIPS.names, month_start("date").alias("month")).hint("rebalance", "month")
     .write.partitionBy("month").parquet(f"{store}/trips/load={load}"))
    last = _deliveries(spark, store).agg(F.max("number")).first()[0] or 0
    (spark.createDataFrame([(delivery, last + 1)], "delivery string, number long").coalesce(1)
     .write.parquet(f"{store}/deliveries/load={load}"))


def stored_trips(spark: SparkSession, store: str, months: Collection[date | None] | None = None) -> DataFrame:
    """The trips of the store with the columns of the trip table and their ``month``.

    With ``months`` (first days; None for trips without a date) only the files of those months are opened, and so
    it is with a later filter on ``month``. An empty store gives no rows.
    """
    current = (_deliveries(spark, store).groupBy("delivery").agg(F.max_by("load", F.struct("number", "load")).alias("load")).collect())
    if not current:
        return spark.createDataFrame([], _STORED)
    trips = (spark.read.schema(_STORED).option("basePath", f"{store}/trips")
             .parquet(*[f"{store}/trips/load={entry.load}" for entry in current]).select(*_STORED.names))
    if months is None:
        return trips
    wanted = F.col("month").isin([m for m in months if m is not None])
    return trips.where(wanted | F.col("month").isNull() if None in months else wanted)


def stored_months(trips: DataFrame) -> DataFrame:
    """What ``stored_trips`` holds of each month: rows, trips with an id, revenue, first and last date."""
    return trips.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.count("trip_id").alias("trips"), F.sum("fare_amount").cast("decimal(22,2)").alias("revenue"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
