"""Totals beside grouped rows, for percentage shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def grand_total(df: DataFrame, measure: str) -> Column:
    """The sum of ``measure`` over all rows of ``df``, as a scalar subquery.

    Unlike a window over an empty partition spec, this keeps the rows spread
    over their partitions: the total is computed by a partial aggregate and
    used as a constant.
    """
    return df.select(F.sum(measure)).scalar()


def share_of_group(measure: str, *keys: str) -> Column:
    """The sum of ``measure`` over each group of ``keys``, beside every row.

    Meant for rows already aggregated; the window shuffles by ``keys``.
    """
    return F.sum(measure).over(Window.partitionBy(*keys))
