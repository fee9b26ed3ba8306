"""Dense-rank selections: both ends of a ranking, extremes and top-k per group.

Every selection keeps ties, as a dense rank does, and treats NULL as the
lowest value: it is last in a descending ranking and first in an ascending one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mark_rank_ends(df: DataFrame, key: Column, top: int, bottom: int,
                   top_flag: str = "is_top", bottom_flag: str = "is_bottom") -> DataFrame:
    """Add flags for rows whose ``key`` is among the ``top`` highest or ``bottom`` lowest distinct values.

    Equivalent to a dense rank over all rows in each direction, but without a
    single-partition window: the distinct values are found by an aggregate,
    each end by a distributed top-k (``orderBy().limit()``), and the at most
    ``top + bottom`` marked values are broadcast back. NULL counts as lowest.
    """
    values = df.select(key.alias("_rank_value")).distinct()
    highest = (values.orderBy(F.col("_rank_value").desc_nulls_last()).limit(top)
               .select("_rank_value", F.lit(True).alias(top_flag), F.lit(False).alias(bottom_flag)))
    lowest = (values.orderBy(F.col("_rank_value").asc_nulls_first()).limit(bottom)
              .select("_rank_value", F.lit(False).alias(top_flag), F.lit(True).alias(bottom_flag)))
    marks = (highest.unionByName(lowest).groupBy("_rank_value")
             .agg(F.max(top_flag).alias(top_flag), F.max(bottom_flag).alias(bottom_flag)))
    keyed = df.withColumn("_rank_key", key)
    joined = keyed.join(F.broadcast(marks), keyed["_rank_key"].eqNullSafe(marks["_rank_value"]), "left")
    return (joined.drop("_rank_key", "_rank_value")
            .withColumn(top_flag, F.coalesce(F.col(top_flag), F.lit(False)))
            .withColumn(bottom_flag, F.coalesce(F.col(bottom_flag), F.lit(False))))


def group_extremes(df: DataFrame, keys: list[str], key: Column,
                   high_flag: str = "is_high", low_flag: str = "is_low") -> DataFrame:
    """Flag each group's rows holding its highest and its lowest ``key`` (ties kept).

    NULL counts as lowest, so a group with a NULL key has only NULL rows as
    lowest, and a group of NULLs only is both. Meant for rows already aggregated,
    few per group: one window finds the bounds without reading the rows twice.
    """
    group = Window.partitionBy(*keys)
    high, low, nulls = F.max(key).over(group), F.min(key).over(group), F.count_if(key.isNull()).over(group)
    return (df.withColumn("_ext_high", high).withColumn("_ext_low", low).withColumn("_ext_nulls", nulls)
            .withColumn(high_flag, F.when(F.col("_ext_high").isNull(), key.isNull())
                        .otherwise(F.coalesce(key == F.col("_ext_high"), F.lit(False))))
            .withColumn(low_flag, F.when(F.col("_ext_nulls") > 0, key.isNull())
                        .otherwise(F.coalesce(key == F.col("_ext_low"), F.lit(False))))
            .drop("_ext_high", "_ext_low", "_ext_nulls"))


def top_per_group(df: DataFrame, keys: list[str], key: Column, k: int) -> DataFrame:
    """Keep each group's rows whose ``key`` is among its ``k`` highest distinct values."""
    w = Window.partitionBy(*keys).orderBy(key.desc_nulls_last())
    return df.withColumn("_group_rank", F.dense_rank().over(w)).where(F.col("_group_rank") <= k).drop("_group_rank")
