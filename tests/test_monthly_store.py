"""The monthly trip store: replaced deliveries, untouched months, and reports that read one month's files only."""

from __future__ import annotations

import glob
import os
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from ridepulse.plans import revenue
from ridepulse.sources import load_tables, store_delivery, stored_months, stored_trips


def rows(df) -> Counter:
    return Counter(map(str, df.collect()))


@pytest.fixture(scope="module")
def odd(spark, data_root):
    """Trips with repeated rows, NULL dates and odd values."""
    return load_tables(spark, os.path.join(data_root, "odd"))


def files(store: str) -> dict[str, float]:
    return {f: os.path.getmtime(f) for f in glob.glob(f"{store}/**/*.parquet", recursive=True)}


def test_cuts_and_order_of_deliveries_change_nothing(spark, odd, scratch):
    parts = [odd.trips.where(F.pmod(F.hash("trip_id"), F.lit(3)) == i) for i in range(3)]
    store_delivery(odd.trips, f"{scratch}/whole", "all")
    for i in (2, 0, 1, 0):
        store_delivery(parts[i], f"{scratch}/parts", f"part {i}")
    for name in ("whole", "parts"):
        stored = stored_trips(spark, f"{scratch}/{name}")
        assert rows(stored.drop("month")) == rows(odd.trips)
        assert rows(stored_months(stored)) == rows(stored_months(odd.trips.withColumn("month", F.trunc("date", "month"))))
        assert rows(revenue.city_fare_summary(stored, odd.cities)) == rows(revenue.city_fare_summary(odd.trips, odd.cities))


def test_a_delivery_sent_again_replaces_its_rows_in_all_months(spark, odd, scratch):
    other = odd.trips.where("month(date) = 2")
    store_delivery(odd.trips.where("month(date) IN (1, 2) OR date IS NULL"), scratch, "corrected")
    store_delivery(other, scratch, "other")
    before = files(scratch)
    store_delivery(odd.trips.where("month(date) = 3"), scratch, "corrected")
    assert rows(stored_trips(spark, scratch).drop("month")) == rows(other.unionByName(odd.trips.where("month(date) = 3")))
    assert before.items() <= files(scratch).items()
    store_delivery(odd.trips.limit(0), scratch, "corrected")
    assert rows(stored_trips(spark, scratch).drop("month")) == rows(other)


def test_a_report_on_one_month_opens_no_other_file(spark, odd, scratch):
    store_delivery(odd.trips, scratch, "all")
    dated = odd.trips.where(F.col("date").isNotNull())
    first = dated.agg(F.min(F.trunc("date", "month"))).first()[0]
    for path in files(f"{scratch}/trips"):
        if f"month={first}" not in path and "month=__" not in path:
            with open(path, "r+b") as fh:  # broken for the test: whoever opens the file fails
                fh.write(b"x" * os.path.getsize(path))
    wanted = F.trunc("date", "month") == F.lit(first)
    assert rows(stored_trips(spark, scratch, [first]).drop("month")) == rows(odd.trips.where(wanted))
    assert rows(stored_trips(spark, scratch).where(F.col("month") == F.lit(first)).drop("month")) == rows(odd.trips.where(wanted))
    assert rows(stored_trips(spark, scratch, [first, None]).drop("month")) == rows(odd.trips.where(wanted | F.col("date").isNull()))
    with pytest.raises(Exception):
        stored_trips(spark, scratch).agg(F.sum("fare_amount")).collect()


def test_an_empty_store_has_no_trips(spark, odd, scratch):
    assert stored_trips(spark, f"{scratch}/none").collect() == []
    store_delivery(odd.trips.limit(0), scratch, "empty")
    assert stored_trips(spark, scratch).collect() == [] and stored_trips(spark, scratch, [date(2025, 1, 1)]).collect() == []
