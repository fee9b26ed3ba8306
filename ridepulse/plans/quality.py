"""Data-quality checks: unknown cities, repeated and conflicting trips, summary sums.

Copies of a row are counted by an aggregate over all columns, so a group of
identical rows, however large, is combined map-side and never gathered into
one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.session import job_folder
from ridepulse.sources.schemas import FACT_TRIPS

TRIP_COLUMNS = [f.name for f in FACT_TRIPS.fields]

# Largest number of identical output rows emitted by one task from one row.
COPIES_PER_TASK = 100_000


def distinct_trip_rows(trips: DataFrame) -> DataFrame:
    """Each distinct trip row (all columns, NULLs equal) with its number of copies, ``_copies``."""
    return trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_trip_ids(trips: DataFrame) -> DataFrame:
    """Trip ids on two or more rows: rows (``copies``) and distinct rows (``versions``).

    The least and greatest digest of an id's rows settle most ids in one aggregate: if they are equal, all rows are,
    and two rows with different digests are two versions. Only ids on more rows that differ are looked up again, and
    their versions counted from the rows.
    """
    # A digest stands for the other columns in the shuffle. Hashes skip NULLs, so which columns are NULL is hashed too.
    rest = [c for c in TRIP_COLUMNS if c != "trip_id"]
    digest = F.xxhash64(*rest, *[F.col(c).isNull() for c in rest])
    rows = trips.where(F.col("trip_id").isNotNull()).select("trip_id", digest.alias("_version"))
    spark, folder = trips.sparkSession, job_folder(trips.sparkSession, "duplicate_trip_ids", uuid.uuid4().hex)
    (rows.groupBy("trip_id").agg(F.min("_version").alias("_least"), F.max("_version").alias("_greatest"), F.count(F.lit(1)).alias("copies"))
     .where(F.col("copies") >= 2).write.parquet(f"{folder}/repeated"))
    repeated = spark.read.parquet(f"{folder}/repeated")
    settled = (F.col("_least") == F.col("_greatest")) | (F.col("copies") == 2)
    versions = F.when(F.col("_least") == F.col("_greatest"), 1).otherwise(2).cast("long")

    # Written first, so that Spark sees their size: if they are few, it joins them to the trips before it counts.
    repeated.where(~settled).select("trip_id").write.parquet(f"{folder}/looked_up")
    counted = (rows.groupBy("trip_id", "_version").agg(F.count(F.lit(1)).alias("_copies"))
               .groupBy("trip_id").agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
               .join(spark.read.parquet(f"{folder}/looked_up"), "trip_id", "left_semi"))
    return repeated.where(settled).select("trip_id", "copies", versions.alias("versions")).unionByName(counted)


def unknown_city_rows(tables: dict[str, DataFrame], cities: DataFrame) -> DataFrame:
    """Per table: rows whose city id is NULL or not a city id, and their distinct non-NULL ids."""
    known = cities.select("city_id")
    parts = []
    for name, df in tables.items():
        unknown = df.select("city_id").join(known, "city_id", "left_anti")
        parts.append(unknown.agg(F.count(F.lit(1)).alias("rows"),
                                 F.count_distinct("city_id").alias("distinct_ids"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_ids"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def passenger_summary_checks(summary: DataFrame, cities: DataFrame) -> DataFrame:
    """Summary city-months that repeat, do not add up, or name an unknown city."""
    bad_row = (F.col("new_passengers").isNull() | F.col("repeat_passengers").isNull()
               | F.col("total_passengers").isNull()
               | (F.col("new_passengers") + F.col("repeat_passengers") != F.col("total_passengers")))
    per_key = summary.groupBy("city_id", "month").agg(
        F.count(F.lit(1)).alias("copies"), F.max(bad_row).alias("bad_sum"))
    known = cities.select("city_id", F.lit(True).alias("_known"))
    checked = per_key.join(known, "city_id", "left").withColumn("unknown_city", F.col("_known").isNull())
    return (checked.where((F.col("copies") > 1) | F.col("bad_sum") | F.col("unknown_city"))
            .select("city_id", "month", "copies", F.coalesce(F.col("bad_sum"), F.lit(True)).alias("bad_sum"),
                    "unknown_city"))


def classify_trip_rows(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Trip rows with their status and, in ``_repeats``, how many further copies of the row there are.

    Statuses, first match wins: ``null_trip_id``; ``repeated_row`` for second
    and later copies; ``conflicting_trip_id`` when the id appears with other
    values; ``unknown_city``; ``null_date``; ``negative_measure``; ``clean``.
    A row takes ``status`` and its ``_repeats`` copies take ``repeated_row``.

    Only rows whose id occurs on several rows are compared with others. Their
    ids are found by a count over that column alone, and the rows are written
    to a table of their own first, so that a hot id can be split over tasks.
    Rows without an id take no part in either.
    """
    spark = trips.sparkSession
    folder = job_folder(spark, "repeated_trips", uuid.uuid4().hex)
    named = trips.where(F.col("trip_id").isNotNull())
    (named.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).select("trip_id")
     .write.parquet(f"{folder}/ids"))
    ids = spark.read.parquet(f"{folder}/ids")
    named.join(ids, "trip_id", "left_semi").write.parquet(f"{folder}/rows")
    several = distinct_trip_rows(spark.read.parquet(f"{folder}/rows"))
    versions = several.groupBy("trip_id").agg((F.count(F.lit(1)) > 1).alias("_conflict"))

    known = cities.select("city_id", F.lit(True).alias("_known")).distinct()
    by_values = (F.when(F.col("_known").isNull(), F.lit("unknown_city"))
                 .when(F.col("date").isNull(), F.lit("null_date"))
                 .when((F.col("distance_travelled_km") < 0) | (F.col("fare_amount") < 0), F.lit("negative_measure"))
                 .otherwise(F.lit("clean")))
    none = F.lit(0).cast("long").alias("_repeats")
    single = (named.join(known, "city_id", "left").withColumn("status", by_values)
              .join(ids, "trip_id", "left_anti").select(*TRIP_COLUMNS, "status", none))
    compared = (several.join(versions, "trip_id").join(known, "city_id", "left")
                .select(*TRIP_COLUMNS,
                        F.when(F.col("_conflict"), F.lit("conflicting_trip_id")).otherwise(by_values).alias("status"),
                        (F.col("_copies") - 1).alias("_repeats")))
    nameless = trips.where(F.col("trip_id").isNull()).select(
        *TRIP_COLUMNS, F.lit("null_trip_id").alias("status"), none)
    return single.unionByName(compared).unionByName(nameless)


def trip_status_counts(classified: DataFrame) -> DataFrame:
    """Rows per status from ``classify_trip_rows``; statuses with no rows are left out."""
    first = classified.select("status", F.lit(1).cast("long").alias("n"))
    repeats = classified.select(F.lit("repeated_row").alias("status"), F.col("_repeats").alias("n"))
    return (first.unionByName(repeats).groupBy("status").agg(F.sum("n").alias("rows"))
            .where(F.col("rows") > 0))


def expand_copies(df: DataFrame, count_col: str, per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Emit ``count_col`` identical copies of each row.

    Large counts are first cut into chunks of at most ``per_task`` rows and the
    chunks are spread over partitions, so one huge group of copies is written
    by many tasks.
    """
    chunked = (df.where(F.col(count_col) > 0)
               .withColumn("_chunk", F.explode(F.sequence(
                   F.lit(0).cast("long"), F.floor((F.col(count_col) - 1) / F.lit(per_task)).cast("long"))))
               .withColumn("_n", F.least(F.lit(per_task).cast("long"),
                                         F.col(count_col) - F.col("_chunk") * F.lit(per_task))))
    # Hash on the chunk number with the row, so one row's chunks land in different partitions.
    # The chunk table is small, so the partition count is explicit: AQE must not merge it into one.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunked.repartition(parts, *[F.col(c) for c in chunked.columns])
    return (spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))))
            .drop("_chunk", "_n", "_i", count_col))


def trips_quality_split(trips: DataFrame, cities: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean trips and quarantined rows with their status; return rows per status.

    Both outputs are replaced on each run. The returned counts are read back
    from what was written, so they equal the written rows.
    """
    spark = trips.sparkSession
    classified = classify_trip_rows(trips, cities)
    clean = classified.where(F.col("status") == "clean").select(*TRIP_COLUMNS)
    clean.write.mode("overwrite").parquet(clean_path)
    first = classified.where(F.col("status") != "clean").select(*TRIP_COLUMNS, "status")
    repeats = classified.select(*TRIP_COLUMNS, F.lit("repeated_row").alias("status"), "_repeats")
    first.unionByName(expand_copies(repeats, "_repeats")).write.mode("overwrite").parquet(quarantine_path)
    return written_status_counts(spark, clean_path, quarantine_path)


def written_status_counts(spark: SparkSession, clean_path: str, quarantine_path: str) -> DataFrame:
    """Rows per status in the written clean and quarantine tables."""
    quarantined = spark.read.parquet(quarantine_path).groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
    clean = spark.read.parquet(clean_path).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("clean").alias("status"), "rows")
    return quarantined.unionByName(clean).where(F.col("rows") > 0)
