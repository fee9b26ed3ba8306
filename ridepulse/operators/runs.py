"""Unbroken runs of positions within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def longest_runs(df: DataFrame, keys: list[str], position: Column) -> DataFrame:
    """Per group of ``keys``: ``longest_run``, the most rows at successive integer positions.

    Within a run, the position and the row's rank grow alike, so their difference names the run. Meant for rows
    already aggregated, with no position twice in a group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(position))
    return (df.withColumn("_run", position - rank).groupBy(*keys, "_run").agg(F.count(F.lit(1)).alias("_length"))
            .groupBy(*keys).agg(F.max("_length").alias("longest_run")))
