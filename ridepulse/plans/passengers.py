"""New and repeat passengers: repeat rates and trip-frequency buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions import month_name, month_number, ratio_half_up, ratio_key, with_unit
from ridepulse.operators import group_extremes, mark_rank_ends, top_per_group

# Trip-frequency bucket labels, as stored: "2-Trips" to "10-Trips".
FREQUENCY_BUCKETS = [f"{n}-Trips" for n in range(2, 11)]


def _pct_text(num, den, sep: str = " "):
    return with_unit(ratio_half_up(num * F.lit(100), den), sep + "%")


def repeat_frequency_distribution(distribution: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city name, each bucket's share of the city's repeat passengers.

    The denominator sums every count of the city, whatever its label, so
    labels outside the nine buckets lower the shares. Months merge.
    """
    bucket_sums = [
        F.sum(F.when(F.col("trip_count") == label, F.col("repeat_passenger_count")).otherwise(F.lit(0)))
        .alias(f"b{label}") for label in FREQUENCY_BUCKETS
    ]
    per_id = distribution.groupBy("city_id").agg(F.sum("repeat_passenger_count").alias("d"), *bucket_sums)
    per_name = per_id.join(cities, "city_id").groupBy("city_name").agg(
        F.sum("d").alias("d"), *[F.sum(f"b{label}").alias(f"b{label}") for label in FREQUENCY_BUCKETS])
    return per_name.select(
        "city_name",
        *[_pct_text(F.col(f"b{label}"), F.col("d")).alias(label.replace("-", "_")) for label in FREQUENCY_BUCKETS])


def top_bottom_cities_by_new_passengers(summary: DataFrame, cities: DataFrame, k: int = 3) -> DataFrame:
    """Cities with the ``k`` highest (``TOP-k``) and ``k`` lowest (``BOTTOM-k``) distinct new-passenger totals."""
    per_id = summary.groupBy("city_id").agg(F.sum("new_passengers").alias("n"))
    per_name = per_id.join(cities, "city_id").groupBy("city_name").agg(
        F.sum("n").alias("total_new_passengers"))
    marked = mark_rank_ends(per_name, F.col("total_new_passengers"), k, k).where("is_top OR is_bottom")
    return (marked
            .select("city_name", "total_new_passengers",
                    F.when(F.col("is_top"), F.lit(f"TOP-{k}")).otherwise(F.lit(f"BOTTOM-{k}")).alias("city_category"))
            .orderBy(F.col("total_new_passengers").desc_nulls_last(), F.col("city_name").asc_nulls_first()))


def monthly_repeat_rate(summary: DataFrame, cities: DataFrame) -> DataFrame:
    """Repeat-passenger rate of every summary row, with no aggregation."""
    return (summary.join(cities, "city_id")
            .orderBy(F.col("city_name").asc_nulls_first(), month_number("month").asc_nulls_first(),
                     "city_id", "month")
            .select("city_name", month_name("month").alias("month_name"), "total_passengers", "repeat_passengers",
                    _pct_text(F.col("repeat_passengers"), F.col("total_passengers"))
                    .alias("monthly_repeat_passengers_rate")))


def _repeat_totals_by_name(summary: DataFrame, cities: DataFrame) -> DataFrame:
    per_id = summary.groupBy("city_id").agg(
        F.sum("total_passengers").alias("total"), F.sum("repeat_passengers").alias("repeat"))
    return per_id.join(cities, "city_id").groupBy("city_name").agg(
        F.sum("total").alias("total_passengers"), F.sum("repeat").alias("repeat_passengers"))


def city_repeat_rate(summary: DataFrame, cities: DataFrame) -> DataFrame:
    """Overall repeat rate per city name: a ratio of sums, sorted by the exact rate."""
    per_name = _repeat_totals_by_name(summary, cities)
    rate_key = ratio_key(F.col("repeat_passengers") * F.lit(100), F.col("total_passengers"))
    return (per_name
            .orderBy(rate_key.desc_nulls_last(), F.col("city_name").asc_nulls_first())
            .select("city_name", "total_passengers", "repeat_passengers",
                    _pct_text(F.col("repeat_passengers"), F.col("total_passengers"))
                    .alias("overall_repeat_passenger_rate")))


def top_repeat_frequencies(distribution: DataFrame, cities: DataFrame, k: int = 2) -> DataFrame:
    """Per city, the buckets with the ``k`` highest passenger counts and their combined share.

    Shares are rounded before they are summed, so three thirds give 99.99.
    Labels are joined by passengers descending, then the label's number.
    """
    per_label = distribution.groupBy("city_id", "trip_count").agg(
        F.sum("repeat_passenger_count").alias("p"))
    per_label = per_label.withColumn("a", F.sum("p").over(Window.partitionBy("city_id")))
    kept = top_per_group(per_label, ["city_id"], F.col("p"), k).join(cities, "city_id")
    kept = kept.withColumn("share", ratio_half_up(F.col("p") * F.lit(100), F.col("a"))).withColumn(
        "label_no", F.expr("try_cast(regexp_extract(trip_count, '^[0-9]+', 0) AS INT)"))
    return kept.groupBy("city_name").agg(
        F.expr("listagg(trip_count, ',') WITHIN GROUP "
               "(ORDER BY p DESC NULLS LAST, label_no ASC NULLS LAST, trip_count)").alias("top_2_trip_counts"),
        with_unit(F.sum("share"), "%").alias("pct_of_passengers"),
    )


def top_bottom_cities_by_repeat_rate(summary: DataFrame, cities: DataFrame, k: int = 2) -> DataFrame:
    """Cities with the ``k`` highest and ``k`` lowest distinct overall repeat rates."""
    per_name = _repeat_totals_by_name(summary, cities)
    rate_key = ratio_key(F.col("repeat_passengers") * F.lit(100), F.col("total_passengers"))
    marked = mark_rank_ends(per_name, rate_key, k, k).where("is_top OR is_bottom")
    return marked.select("city_name", _pct_text(F.col("repeat_passengers"), F.col("total_passengers"))
                         .alias("repeat_rate"))


def repeat_rate_extreme_months(summary: DataFrame, cities: DataFrame) -> DataFrame:
    """For each city id, its summary rows with the highest and the lowest exact repeat rate."""
    rated = summary.withColumn("_rate", ratio_key(F.col("repeat_passengers") * F.lit(100), F.col("total_passengers")))
    extremes = group_extremes(rated, ["city_id"], F.col("_rate")).where("is_high OR is_low")
    rate = ratio_half_up(F.col("repeat_passengers") * F.lit(100), F.col("total_passengers"))
    return (extremes.join(cities, "city_id")
            .select("city_name", month_name("month").alias("month_name"), rate.alias("_rounded"), "city_id", "month")
            .orderBy(F.col("city_name").asc_nulls_first(), F.col("_rounded").desc_nulls_last(), "city_id", "month")
            .select("city_name", "month_name", with_unit(F.col("_rounded"), " %").alias("repeat_passenger_rate")))


def city_and_monthly_repeat_rate(summary: DataFrame, cities: DataFrame) -> DataFrame:
    """Each summary row's repeat rate beside its city name's overall repeat rate.

    The per-name totals are an aggregate joined back on the name, so a city
    with most of the rows is not gathered into one task.
    """
    rows = summary.join(cities, "city_id")
    per_name = rows.groupBy("city_name").agg(F.sum("repeat_passengers").alias("_city_repeat"),
                                             F.sum("total_passengers").alias("_city_total"))
    with_totals = rows.join(per_name, rows["city_name"].eqNullSafe(per_name["city_name"])).drop(
        per_name["city_name"])
    return (with_totals
            .orderBy(F.col("city_name").asc_nulls_first(), month_number("month").asc_nulls_first(),
                     "city_id", "month")
            .select("city_name", month_name("month").alias("month_name"), "total_passengers", "repeat_passengers",
                    _pct_text(F.col("repeat_passengers"), F.col("total_passengers"))
                    .alias("monthly_repeat_passengers_rate"),
                    _pct_text(F.col("_city_repeat"), F.col("_city_total")).alias("city_repeat_passengers_rate")))


def all_city_monthly_repeat_rate(summary: DataFrame) -> DataFrame:
    """Repeat rate per month over all summary rows, whatever their city."""
    return summary.groupBy("month").agg(
        F.sum("total_passengers").alias("total_passengers"),
        F.sum("repeat_passengers").alias("repeat_passengers"),
    ).select("month", "total_passengers", "repeat_passengers",
             ratio_half_up(F.col("repeat_passengers") * F.lit(100), F.col("total_passengers")).alias("repeat_rate"))
