"""Streaming trips: exactly-once deduplicated ingest, running totals, target progress.

Trips arrive as Parquet files in a folder. Every query keeps its progress in a
checkpoint folder, so a stopped query restarts where it left off: the file
sink of the ingest commits each micro-batch once, and the totals are state
that the checkpoint restores before a replayed batch is applied.

No watermark is set, because late trips must still count in their own month.
The deduplication state therefore holds a digest of every distinct row seen.
The queries keep their state in RocksDB, on disk, whatever the session's store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ridepulse.functions import month_start
from ridepulse.session import STATE_STORE_CONF
from ridepulse.sources.schemas import FACT_TRIPS
from ridepulse.sources.versions import version_writer

TRIP_COLUMNS = [f.name for f in FACT_TRIPS.fields]


def _start(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a query with its state on disk. A query copies the session's settings when it starts."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    before = {key: spark.conf.get(key, None) for key in STATE_STORE_CONF}
    try:
        for key, value in STATE_STORE_CONF.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def trip_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trips arriving as Parquet files in ``source_dir``, read with the declared schema."""
    reader = spark.readStream.schema(FACT_TRIPS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def ingest_trips(trips: DataFrame, table_path: str, checkpoint_path: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append each distinct trip row once to the Parquet table at ``table_path``.

    Rows equal in every column (NULLs equal) are re-sent copies and are
    written once; corrected rows that reuse a trip id differ and are all kept.
    """
    # JSON leaves out NULL fields and quotes text, so only equal rows have equal JSON.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*TRIP_COLUMNS)), 256))
    distinct_rows = trips.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")
    writer = (distinct_rows.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint_path))
    return _start(trips.sparkSession, writer, available_now)


def city_month_counts(trips: DataFrame) -> DataFrame:
    """Running trips (non-NULL ``trip_id``) and revenue per city id and calendar month of dated rows."""
    return (trips.where(F.col("date").isNotNull())
            .groupBy("city_id", month_start("date").alias("month"))
            .agg(F.count("trip_id").alias("trips"), F.sum("fare_amount").cast("decimal(22,2)").alias("revenue")))


def write_running_totals(trips: DataFrame, table_path: str, checkpoint_path: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``table_path`` equal to the totals of all trips read so far.

    Each micro-batch writes the full totals as a new version, which ``read_current``
    finds; a batch replayed after a restart writes the same totals again, so nothing
    is counted twice. A new checkpoint needs a new ``table_path``.
    """
    writer = (city_month_counts(trips).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_path).foreachBatch(version_writer(table_path)))
    return _start(trips.sparkSession, writer, available_now)


def target_progress(totals: DataFrame, trip_targets: DataFrame) -> DataFrame:
    """Each target row beside the trips so far of its city and month, with a status."""
    return (trip_targets.join(totals.select("city_id", "month", F.col("trips").alias("actual_trips")),
                              ["city_id", "month"])
            .select("city_id", "month", "actual_trips", "total_target_trips",
                    F.when(F.col("actual_trips") > F.col("total_target_trips"), F.lit("ABOVE TARGET"))
                    .otherwise(F.lit("BELOW TARGET")).alias("status")))


def write_target_progress(trips: DataFrame, trip_targets: DataFrame, table_path: str, checkpoint_path: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``table_path`` equal to every target row's progress so far.

    The running counts are streaming state; each micro-batch joins them to
    the static targets and writes a new version, as ``write_running_totals`` does.
    """
    write = version_writer(table_path)

    def replace(batch: DataFrame, batch_id: int) -> None:
        write(target_progress(batch, trip_targets), batch_id)

    writer = (city_month_counts(trips).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_path).foreachBatch(replace))
    return _start(trips.sparkSession, writer, available_now)


def run_to_completion(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an available-now query to read everything, then stop it; re-raise its failure."""
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
