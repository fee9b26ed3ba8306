"""Leisure and workday cities, told apart by when their trips happen."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.plans.targets import TOURISM_CITIES, city_type
from ridepulse.session import work_root

#: Up to so many profiles (152 bytes each) are sent to every task.
MOST_PROFILES = 100_000
#: Splits start from the directions between so many cities, chosen far apart.
LANDMARKS = 48


def far_apart(points: np.ndarray, count: int) -> list[int]:
    """Indices of up to ``count`` different points, each the farthest from those before it."""
    chosen = [int(np.argmax(((points - points.mean(0)) ** 2).sum(1)))]
    distance = ((points - points[chosen[0]]) ** 2).sum(1)
    while len(chosen) < count and distance.max() > 0:
        chosen.append(int(np.argmax(distance)))
        distance = np.minimum(distance, ((points - points[chosen[-1]]) ** 2).sum(1))
    return chosen


def split_along(points: np.ndarray, direction: np.ndarray) -> tuple[float, np.ndarray]:
    """The best split by a plane across ``direction``, improved by moving single points as long as that helps.

    Returns the sum of squared distances to the segments' means, and which points are in the second segment.
    """
    n = len(points)
    order = np.argsort(points @ direction, kind="stable")
    sums, total = np.cumsum(points[order], 0)[:-1], points.sum(0)
    sizes = np.arange(1, n)
    between = (sums**2).sum(1) / sizes + ((total - sums) ** 2).sum(1) / (n - sizes)
    second = np.ones(n, bool)
    second[order[:int(np.argmax(between)) + 1]] = False
    while True:
        counts = np.array([n - second.sum(), second.sum()])
        means = np.stack([points[~second].mean(0), points[second].mean(0)])
        distances = ((points[:, None] - means) ** 2).sum(2)
        own, other = second.astype(int), 1 - second.astype(int)
        rows = np.arange(n)
        leaving = distances[rows, own] * counts[own] / np.maximum(counts[own] - 1, 1)
        gain = np.where(counts[own] > 1, leaving - distances[rows, other] * counts[other] / (counts[other] + 1), 0)
        best = int(np.argmax(gain))
        if gain[best] <= 1e-12:
            return float(distances[rows, own].sum()), second
        second[best] = ~second[best]


def segment_means(profiles: DataFrame) -> np.ndarray | None:
    """The mean profiles of the two segments with the least sum of squared distances; None if all profiles are equal."""
    spark = profiles.sparkSession
    if profiles.count() > MOST_PROFILES:
        vectors = profiles.select(array_to_vector("profile").alias("features")).checkpoint()
        models = [KMeans(k=2, seed=seed, maxIter=100, tol=0).fit(vectors) for seed in range(8)]
        return np.array(min(models, key=lambda m: m.summary.trainingCost).clusterCenters())
    points = np.array([r.profile for r in profiles.select("profile").collect()])
    landmarks = far_apart(points, LANDMARKS) if len(points) else []
    if len(landmarks) < 2:
        return None
    held = spark.sparkContext.broadcast(points)
    pairs = spark.createDataFrame(list(combinations(landmarks, 2)), "a long, b long").repartition(spark.sparkContext.defaultParallelism)

    def best_split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        points = held.value
        for batch in batches:
            splits = [split_along(points, points[b] - points[a]) for a, b in zip(batch.a, batch.b)]
            if splits:
                error, second = min(splits, key=lambda s: s[0])
                yield pd.DataFrame({"error": [error], "means": [[*points[~second].mean(0), *points[second].mean(0)]]})

    best = pairs.mapInPandas(best_split, "error double, means array<double>").orderBy("error").first()
    return np.array(best.means).reshape(2, -1)


def city_demand_segments(trips: DataFrame, cities: DataFrame, tourism: Sequence[str] = TOURISM_CITIES) -> DataFrame:
    """Per city with trips: its segment by demand, the type it is listed as, and its share of weekend trips.

    A city's profile holds the shares of its trips on each weekday and in each month of the year. The cities are split
    in two so that profiles lie close to the mean of their segment; the segment with more weekend trips is ``leisure``.
    The search starts from up to a thousand directions, so it does not depend on one lucky start. If all profiles are
    equal, all cities are ``workday``. Trips without an id or a date do not count, repeated rows count each time.
    """
    work_root(trips.sparkSession)
    share = lambda condition: F.count_if(condition) / F.count(F.lit(1))
    daily = trips.dropna(subset=["trip_id", "date"]).join(cities.select("city_id"), "city_id", "left_semi")
    profiles = daily.groupBy("city_id").agg(F.array(
        *[share(F.weekday("date") == d) for d in range(7)], *[share(F.month("date") == m) for m in range(1, 13)]).alias("profile")).checkpoint()
    weekend = F.col("profile")[5] + F.col("profile")[6]
    means = segment_means(profiles)
    leisure = F.lit(False)
    if means is not None:
        workday, free = sorted(means, key=lambda m: m[5] + m[6])
        # Nearer to the leisure mean than to the other one.
        across = F.array(*[F.lit(float(x)) for x in free - workday])
        along = F.aggregate(F.zip_with("profile", across, lambda p, d: p * d), F.lit(0.0), lambda total, x: total + x)
        leisure = along > float((free @ free - workday @ workday) / 2)
    return profiles.join(cities, "city_id").select(
        "city_id", "city_name", city_type(F.col("city_name"), tourism).alias("listed_type"),
        F.when(leisure, F.lit("leisure")).otherwise(F.lit("workday")).alias("segment"), weekend.alias("weekend_share"))
