"""Streaming ingest and totals on hand-made arriving files, across a restart."""

from __future__ import annotations

import collections
import os
from datetime import date
from decimal import Decimal

import pytest

from ridepulse.sources import read_current, schemas
from ridepulse.sources.versions import version_writer
from ridepulse.streaming import (
    ingest_trips,
    run_to_completion,
    trip_stream,
    write_running_totals,
    write_target_progress,
)

D = Decimal


def arrive(spark, folder, rows):
    """Write ``rows`` as one more arriving file."""
    spark.createDataFrame(rows, schemas.FACT_TRIPS).coalesce(1).write.mode("append").parquet(folder)


# Made up for the test: what arrives before a query stops, and what arrives while it is down.
BEFORE = [("T1", date(2025, 1, 2), "C1", "new", D("2.00"), D("50.00"), 8, 9),
          ("T2", date(2025, 1, 3), "C1", "repeated", D("3.00"), D("60.00"), 7, 9),
          ("T6", date(2025, 1, 4), "C1", None, None, D("5.00"), None, 9)]
WHILE_DOWN = [("T1", date(2025, 1, 2), "C1", "new", D("2.00"), D("50.00"), 8, 9),  # re-sent copy
              ("T2", date(2025, 1, 3), "C1", "repeated", D("3.00"), D("65.00"), 7, 9),  # correction
              ("T6", date(2025, 1, 4), "C1", None, D("5.00"), None, None, 9),  # the same but for where the NULLs are
              ("T3", date(2025, 2, 1), "C2", "new", D("4.00"), D("70.00"), 9, 9),
              ("T4", None, "C2", "new", D("4.00"), D("70.00"), 9, 9),
              ("T5", date(2025, 1, 1), "C1", "new", D("1.00"), D("40.00"), 6, 7)]  # late row


def test_ingest_dedupes_across_restart(spark, scratch):
    incoming, table, checkpoint = (os.path.join(scratch, n) for n in ("incoming", "trips", "cp"))
    for rows, expected in ((BEFORE, set(BEFORE)), (WHILE_DOWN, set(BEFORE + WHILE_DOWN))):
        arrive(spark, incoming, rows)
        run_to_completion(ingest_trips(trip_stream(spark, incoming, 1), table, checkpoint), 120)
        got = collections.Counter(tuple(r) for r in spark.read.parquet(table).collect())
        assert got == collections.Counter(expected)


def test_running_totals_and_progress_survive_restart(spark, scratch):
    incoming, totals, cp, progress, cp2 = (os.path.join(scratch, n) for n in ("incoming", "totals", "cp", "progress", "cp2"))
    jan, feb = date(2025, 1, 1), date(2025, 2, 1)
    targets = spark.createDataFrame([("C1", jan, 4), ("C1", jan, 4), ("C2", feb, 1), ("C3", jan, 9)],
                                    schemas.MONTHLY_TARGET_TRIPS)
    before = ({("C1", jan): (3, D("115.00"))}, [("C1", jan, 3, 4, "BELOW TARGET")] * 2)
    after = ({("C1", jan): (7, D("270.00")), ("C2", feb): (1, D("70.00"))},
             [("C1", jan, 7, 4, "ABOVE TARGET")] * 2 + [("C2", feb, 1, 1, "BELOW TARGET")])
    for rows, (sums, rated) in ((BEFORE, before), (WHILE_DOWN, after)):
        arrive(spark, incoming, rows)
        run_to_completion(write_running_totals(trip_stream(spark, incoming), totals, cp), 120)
        run_to_completion(write_target_progress(trip_stream(spark, incoming), targets, progress, cp2), 120)
        got = {(r["city_id"], r["month"]): (r["trips"], r["revenue"]) for r in read_current(spark, totals).collect()}
        assert got == sums
        assert sorted(tuple(r) for r in read_current(spark, progress).collect()) == rated


def test_readers_find_the_newest_complete_version(spark, scratch):
    table = os.path.join(scratch, "table")
    with pytest.raises(FileNotFoundError):
        read_current(spark, table)
    write = version_writer(table, kept=2)
    for n in (9, 10, 11):
        write(spark.range(n), n)
    assert len(os.listdir(table)) == 2
    os.makedirs(os.path.join(table, "000000000012-unfinished"))  # made up: a writer that crashed
    assert read_current(spark, table).count() == 11
