"""Plan shape: no Python UDFs, no cartesian products, pruned scans, trips reduced before joins."""

from __future__ import annotations

import pytest

from ridepulse import jobs
from ridepulse.plans.runs import ADHOC_REPORTS, ANALYSIS_REPORTS


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", list(ADHOC_REPORTS) + list(ANALYSIS_REPORTS))
def test_report_plans(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = physical_plan(df)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The trips scan reads only the columns the report needs.
    for line in plan.splitlines():
        if "FileScan parquet" in line and "fact_trips" in line:
            assert "passenger_type" not in line or "passenger" in name or "rating" in name


def test_trip_aggregate_comes_before_city_join(spark, small_dir):
    df = jobs.city_fare_summary(spark, small_dir)
    plan = physical_plan(df)
    join_at = plan.find("BroadcastHashJoin")
    assert join_at > 0
    # Below the join (later in the text), the trips side is aggregated by city id first.
    assert "HashAggregate(keys=[city_id" in plan[join_at:]


def trip_scans(df) -> int:
    """Scans of the trips in the plan as it ran; exchanges that were reused do not count."""
    df.collect()
    final = physical_plan(df).split("== Initial Plan ==")[0]
    return sum("FileScan" in line and ("trip_id" in line or "fare_amount" in line) for line in final.splitlines())


@pytest.mark.parametrize("name", ["peak_revenue_month", "peak_low_demand_months", "city_monthly_revenue_growth"])
def test_trips_are_read_once(spark, small_dir, name):
    assert trip_scans(getattr(jobs, name)(spark, small_dir)) == 1


def test_fare_extremes_read_trips_only_for_their_checkpoint(spark, small_dir):
    assert trip_scans(jobs.fare_per_trip_extremes(spark, small_dir)) == 0
