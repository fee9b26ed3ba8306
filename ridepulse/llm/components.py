"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.session import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node with an edge: columns ``node`` and ``component``.

    ``edges`` has columns ``a`` and ``b`` of one orderable type, in any direction; loops, copies and NULLs do
    no harm. Each round hangs the larger neighbours of every node, then the smaller ones, on the smallest
    node next to it, until only stars are left; the number of rounds grows with the logarithm of the nodes.
    The smallest neighbours are written before they are joined, so that the edges of a hub can be split over tasks.
    """
    work_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()

    def state(graph: DataFrame) -> tuple:
        return tuple(graph.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("n")).agg(F.least(F.col("n"), F.min("b")).alias("least")).checkpoint()
        edges = (both.join(least, F.col("a") == F.col("n")).where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = edges.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("least")).checkpoint()
        joined = edges.join(least, F.col("a") == F.col("n"))
        edges = (joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select(F.col("n").alias("a"), F.col("least").alias("b"))).distinct().checkpoint())
        after = state(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
