"""Physical plans: no Python in the hot path, no cartesian products, filters at the scan."""

from __future__ import annotations

import pytest

from atelier import jobs
from tests.conftest import data_dir

PLAN_JOBS = [
    jobs.available_dresses,
    jobs.search_dresses,
    jobs.rank_dresses,
    jobs.monthly_revenue,
    jobs.revenue_by_year_month,
    jobs.daily_movements,
    jobs.first_free_slot,
    jobs.calendar_anomalies,
    jobs.seamstress_workload,
    jobs.classify_alteration_requests,
    jobs.workload_after_assignment,
    jobs.duplicate_bride_registrations,
    jobs.approx_price_quantiles_by_category,
    jobs.audit_sample_rentals,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLAN_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_price_band_reaches_the_scan(spark):
    plan = _plan(jobs.filter_dresses(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(dress_price), GreaterThanOrEqual(dress_price,2500)" in plan
    assert "ReadSchema: struct<dress_id:bigint,category_id:int,dress_name:string,dress_price:int,arrived_on:date>" in plan


def test_purge_reaches_the_scan(spark):
    plan = _plan(jobs.purge_old_appointments(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(turn_date,2026-06-10)" in plan


def _unpartitioned_windows(df) -> list[str]:
    import re

    found = []
    for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines():
        m = re.search(r"windowspecdefinition\(([^,()]+)", line)
        if m and any(t in m.group(1) for t in (" ASC", " DESC", "specifiedwindowframe")):
            found.append(line.strip())
    return found


@pytest.mark.parametrize("job", PLAN_JOBS, ids=lambda j: j.__name__)
def test_windows_are_partitioned(spark, job):
    assert _unpartitioned_windows(job(spark, data_dir("sf0.001"))) == []


def test_only_the_top_list_numbers_without_partition(spark):
    # The top list numbers its rows after cutting to 100, so the window sees at most 100 rows.
    assert len(_unpartitioned_windows(jobs.top_dresses_by_revenue(spark, data_dir("sf0.001")))) == 1


def test_daily_list_filters_reach_the_scans(spark):
    plan = _plan(jobs.pickups_due(spark, data_dir("sf0.001")))
    assert "EqualTo(turn_date,2026-06-16)" in plan and "EqualTo(turn_type,Pic" in plan
    assert "ReadSchema: struct<rental_id:bigint,bride_id:bigint,dress_id:bigint,paid:boolean,taken_on:date>" in plan
    plan = _plan(jobs.overdue_returns(spark, data_dir("sf0.001")))
    assert "LessThanOrEqual(event_date,2026-06-15)" in plan
    plan = _plan(jobs.dresses_in_buffer(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(event_date,2026-07-01)" in plan


@pytest.mark.parametrize("job", [jobs.available_dresses, jobs.dress_next_free_date, jobs.rental_status], ids=lambda j: j.__name__)
def test_rentals_are_scanned_once(spark, job):
    import re

    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", _plan(job(spark, data_dir("sf0.001"))))
    assert sum("rental_id" in columns for columns in scans) == 1
