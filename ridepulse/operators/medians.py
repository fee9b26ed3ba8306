"""Exact medians of groups of any size."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.session import job_folder


def _middles(counts: DataFrame, by: str) -> DataFrame:
    """The row of each ``_group`` that reaches the group's middle, when its rows are sorted by ``by``.

    A row stands for ``_rows`` values. Of the group's ``_all`` values, ``_before`` come before every row of ``counts``;
    in the result, they are those before the row.
    """
    reached = F.col("_before") + F.sum("_rows").over(Window.partitionBy("_group").orderBy(by))
    return counts.withColumn("_before", reached - F.col("_rows")).where("2 * _before < _all AND 2 * (_before + _rows) >= _all")


def lower_medians(rows: DataFrame, group: str, value: str, step: Column | None = None) -> DataFrame:
    """Per ``group`` (NULL is one) the smallest ``value`` that at least half of its values do not exceed, as ``value``.

    ``value`` is never NULL; it may be a struct, which sorts by its first field, then the next. ``step`` is a number of
    few different values that never falls when ``value`` rises. Rows are first only counted by it, and then just those
    of the step with their group's middle are shuffled; without it, all are.

    A group with most of the rows is spread over many tasks: the distinct values are written in sorted parts, the sizes
    of the parts tell in which one a group's middle lies, and only that part is searched.
    """
    spark, folder = rows.sparkSession, job_folder(rows.sparkSession, "medians", uuid.uuid4().hex)
    rows = rows.withColumns({"_group": F.col(group), "_value": F.col(value), "_step": F.lit(0) if step is None else step})
    steps = rows.groupBy("_group", "_step").agg(F.count(F.lit(1)).alias("_rows")).withColumns(
        {"_before": F.lit(0), "_all": F.sum("_rows").over(Window.partitionBy("_group"))})
    # Written first, so that the join knows how small they are and need not shuffle all rows.
    (_middles(steps, "_step").select(F.col("_group").alias("_of"), F.col("_step").alias("_in"), "_before", "_all")
     .write.parquet(f"{folder}/steps"))
    near = rows.join(spark.read.parquet(f"{folder}/steps"), F.col("_group").eqNullSafe(F.col("_of")) & (F.col("_step") == F.col("_in")))
    (near.groupBy("_group", "_value", "_before", "_all").agg(F.count(F.lit(1)).alias("_rows"))
     .repartitionByRange("_group", "_value").withColumn("_part", F.spark_partition_id()).write.parquet(f"{folder}/parts"))
    parts = spark.read.parquet(f"{folder}/parts")
    sizes = parts.groupBy("_group", "_part", "_before", "_all").agg(F.sum("_rows").alias("_rows"))
    middles = _middles(sizes, "_part").select(F.col("_group").alias("_of"), F.col("_part").alias("_in"), "_before", "_all")
    searched = parts.drop("_before", "_all").join(middles, F.col("_group").eqNullSafe(F.col("_of")) & (F.col("_part") == F.col("_in")))
    return _middles(searched, "_value").select(F.col("_group").alias(group), F.col("_value").alias(value))
