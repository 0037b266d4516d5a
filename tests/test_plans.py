"""Plan shapes: filters reach the scan, the district join broadcasts, no
Python runs in batch plans, and no plan has a Cartesian product."""

from __future__ import annotations

import os

import pytest

from roadlens.plans import jobs

BATCH_JOBS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
              and not n.startswith("stream_") and n not in ("live_road_state", "run_task")]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_and_no_cartesian(spark, base, name):
    text = plan(getattr(jobs, name)(spark, base))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_date_filter_is_pushed_to_the_scan(spark, base):
    text = plan(jobs.area_top_roads(spark, base))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in text


def test_district_join_broadcasts(spark, base):
    text = plan(jobs.road_flow(spark, base))
    assert "BroadcastHashJoin" in text


def test_projection_is_pruned(spark, base):
    text = plan(jobs.monitor_flow(spark, base))
    assert "ReadSchema: struct<pass_id:bigint,monitor_id:string>" in text


@pytest.mark.parametrize("name", ["area_top_roads", "route_conversion", "route_prefix_counts",
                                  "monitor_state_report", "area_time_matches",
                                  "cars_in_both_zones", "passes_at_monitors",
                                  "sample_cars_by_hour", "sampled_car_details"])
def test_task_date_range_reaches_the_scan(spark, base, name):
    text = plan(getattr(jobs, name)(spark, base))
    scans = [line for line in text.splitlines() if "monitor_flow_action" in line]
    assert scans and all("GreaterThanOrEqual(date," in line and "LessThanOrEqual(date," in line
                         for line in scans), scans
