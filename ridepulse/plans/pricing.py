"""Each city's fare formula, learned so that a few mistyped fares cannot bend it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.session import work_root

#: A formula is good when its mean error is proven to be within this share of the least possible one.
TOLERANCE = 5e-4

_LINE = "city_id string, base double, rate double, bound double, trips double, fineness double"


def weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    total = np.cumsum(weights[order])
    return float(values[order[np.searchsorted(total, total[-1] / 2)]])


def least_deviation_line(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[float, float, float]:
    """Base, rate and error of the line with the least sum of weighted absolute deviations of a few thousand points.

    For a given rate the best base is a median, and the error is convex in the rate, so a search narrows the rate
    down. A best line runs through two of the points; the last step tries the lines through the nearest ones.
    """
    def error(rate: float) -> tuple[float, float]:
        base = weighted_median(y - rate * x, w)
        return float(w @ np.abs(y - base - rate * x)), base

    middle = float(w @ y) / max(float(w @ x), 1e-9)
    step = abs(middle) + 1.0
    while min(error(middle - step)[0], error(middle + step)[0]) < error(middle)[0]:
        middle = min((middle - step, middle + step), key=lambda r: error(r)[0])
        step *= 2
    low, high, golden = middle - step, middle + step, (np.sqrt(5) - 1) / 2
    for _ in range(45):
        a, b = high - golden * (high - low), low + golden * (high - low)
        low, high = (low, b) if error(a)[0] <= error(b)[0] else (a, high)
    rate = (low + high) / 2
    least, base = error(rate)
    near = np.argsort(np.abs(y - base - rate * x), kind="stable")[:10]
    for i in near:
        for j in near[x[near] > x[i]]:
            through = float((y[j] - y[i]) / (x[j] - x[i]))
            least, base, rate = min((least, base, rate), (*error(through), through))
    return base, rate, least


def _fit_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """The best line through the cells' centres; its error there is a lower bound for every line over the trips."""
    w = cells["trips"].to_numpy(float)
    base, rate, least = least_deviation_line(cells["km"].to_numpy(float) / w, cells["fare"].to_numpy(float) / w, w)
    return pd.DataFrame({"city_id": cells["city_id"].iloc[:1], "base": base, "rate": rate, "bound": least / w.sum(),
                         "trips": w.sum(), "fineness": cells["fineness"].iloc[:1] * 4})


def _deviation() -> Column:
    """Sum of absolute deviations of the pairs from their city's line."""
    return F.sum(F.col("n") * F.abs(F.col("fare") - F.col("base") - F.col("rate") * F.col("km")))


def city_fare_formula(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city: ``base_fare`` and ``fare_per_km`` with the least mean absolute error over its trips, and that error.

    Trips with a NULL or negative distance or fare are left out; repeated rows count each time.

    The trips are folded to distinct pairs of distance and fare, and these to a few thousand cells per city, fine near
    the last line and coarse far from it. A line through the cells' centres costs a single task little. By convexity no
    line has a smaller error over the trips than the best one over the centres, so comparing that error with the
    line's true one proves how good it is; cities that are not within ``TOLERANCE`` get finer cells and another turn.
    """
    work_root(trips.sparkSession)
    km, fare = F.col("distance_travelled_km"), F.col("fare_amount")
    pairs = (trips.where((km >= 0) & (fare >= 0)).join(cities.select("city_id"), "city_id", "left_semi")
             .groupBy("city_id", km.cast("double").alias("km"), fare.cast("double").alias("fare")).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    weighted = lambda c: F.sum(F.col("n") * F.col(c))
    rate = F.when(weighted("km") > 0, weighted("fare") / weighted("km")).otherwise(F.lit(0.0))
    lines = pairs.groupBy("city_id").agg(F.lit(0.0).alias("base"), rate.alias("rate"), F.lit(0.0).alias("bound"),
                                         F.sum("n").cast("double").alias("trips"), F.lit(4.0).alias("fineness"))
    scale = pairs.groupBy(F.col("city_id").alias("_city")).agg((weighted("km") / F.sum("n") + 0.01).alias("usual_km"),
                                                               (weighted("fare") / F.sum("n") + 0.01).alias("usual_fare"))
    tasks = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # the cells are few, but fitting takes a while
    done = None
    while True:
        around = lines.join(scale, F.col("city_id") == F.col("_city")).drop("_city")
        placed = pairs.join(around, "city_id").withColumn("off", F.col("fare") - F.col("base") - F.col("rate") * F.col("km"))
        # Cells widen with the distance from the line: asinh is linear near 0 and a logarithm far away.
        column = F.floor(F.asinh(F.col("km") / F.col("usual_km")) * F.col("fineness") * 2)
        row = F.floor(F.asinh(F.col("off") / F.col("usual_fare") * F.col("fineness") * 4) * F.col("fineness"))
        cells = placed.groupBy("city_id", "fineness", column.alias("column"), row.alias("row")).agg(
            F.sum("n").alias("trips"), weighted("km").alias("km"), weighted("fare").alias("fare"))
        lines = cells.repartition(tasks, "city_id").groupBy("city_id").applyInPandas(_fit_cells, _LINE).checkpoint()
        errors = (pairs.join(lines, "city_id")
                  .groupBy("city_id", "base", "rate", "bound", "trips", "fineness")
                  .agg((_deviation() / F.first("trips")).alias("error")).checkpoint())
        proven = F.col("error") <= F.col("bound") * (1 + TOLERANCE) + 1e-9
        done = errors.where(proven) if done is None else done.unionByName(errors.where(proven))
        lines = errors.where(~proven).drop("error")
        if lines.isEmpty():
            break
    return done.join(cities, "city_id").select("city_id", "city_name", F.col("trips").cast("long").alias("trips"), F.col("base").alias("base_fare"),
                                               F.col("rate").alias("fare_per_km"), F.col("error").alias("mean_abs_error"))
