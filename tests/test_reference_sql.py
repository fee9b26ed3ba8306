"""Every report with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

from ridepulse import jobs
from ridepulse.plans.reference_sql import reference_names, reference_sql
from ridepulse.sources.schemas import SCHEMAS

# Jobs that write outputs; their results are checked in their own tests.
WRITING_JOBS = {"star_schema_load", "adhoc_reports_run", "analysis_reports_run", "trips_quality_split"}


def duck(folder: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con


def compare(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = collections.Counter(tuple(r) for r in df.collect())
    rel = duck(folder).sql(reference_sql(name))
    want = collections.Counter(rel.fetchall())
    assert df.columns == rel.columns
    assert got == want


@pytest.mark.parametrize("name", [n for n in reference_names()])
def test_matches_reference_on_small_tables(spark, small_dir, name):
    compare(spark, small_dir, name)


@pytest.mark.parametrize("name", [n for n in reference_names() if n not in WRITING_JOBS])
def test_matches_reference_on_odd_tables(spark, data_root, name):
    compare(spark, os.path.join(data_root, "odd"), name)
