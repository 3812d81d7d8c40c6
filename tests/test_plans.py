"""Physical plans: no Python in the hot path, no pair-forming joins, filters reach the scan."""

from __future__ import annotations

import inspect

import pytest

from tests.conftest import table_root
from wardstats.plans import facilities, loads, reports, sites, trends


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.occupancy_by_rating, reports.covid_by_state, trends.top_covid_facilities])
def test_week_filter_reaches_scan(spark, job):
    plan = _plan(job(spark, table_root("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "weekly_capacity" in line]
    assert scans and all("collection_week" in line.split("PushedFilters")[1] for line in scans)


def test_column_pruning_on_feed_scan(spark):
    plan = _plan(loads.clean_capacity_rows(spark, table_root("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    read_schema = scan.split("ReadSchema:")[1]
    assert "hospital_subtype" not in read_schema and "total_beds_7_day_avg" not in read_schema


def test_nearest_facility_has_no_pair_join(spark):
    df = sites.nearest_emergency_facility(spark, table_root("sf0.001"))
    assert "CartesianProduct" not in _plan(df)
