"""Reports give the same rows from the daily trip cube as from raw trips."""

from __future__ import annotations

import collections
import os

import pytest

from ridepulse.plans.runs import ADHOC_REPORTS, ANALYSIS_REPORTS, CubedTables
from ridepulse.plans.trip_totals import is_cube, trip_cube
from ridepulse.sources import load_tables

REPORTS = {**ADHOC_REPORTS, **ANALYSIS_REPORTS}


@pytest.fixture(scope="module")
def both(spark, data_root):
    tables = load_tables(spark, os.path.join(data_root, "odd"))
    cube = trip_cube(tables.trips).cache()
    yield tables, CubedTables(tables, cube)
    cube.unpersist()


def test_cube_is_smaller_and_detected(both):
    raw, cubed = both
    assert is_cube(cubed.trips) and not is_cube(raw.trips)
    assert cubed.trips.count() < raw.trips.count()


@pytest.mark.parametrize("name", list(REPORTS))
def test_same_rows(both, name):
    raw, cubed = both
    build = REPORTS[name]
    want = collections.Counter(tuple(r) for r in build(raw).collect())
    got = collections.Counter(tuple(r) for r in build(cubed).collect())
    assert got == want
