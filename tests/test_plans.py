"""Checks on executed plans: no Python row functions, one window in the common anomaly plan,
broadcast lookups, and filters and projections reaching the Parquet scan."""

from __future__ import annotations

import pytest

from assayline.operators.sequences import unique_in_blocks
from assayline.operators.usage import fault_free_spells
from assayline.plans import jobs
from assayline.plans.inputs import Warehouse


def _executed(df) -> str:
    """The final adaptive plan after running ``df`` (the initial plan is cut off)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", ["detect_anomalies", "anomaly_events", "equipment_health", "incident_impact",
                                  "machine_site_history", "error_episodes", "site_daily_availability"])
def test_no_python_functions_in_plans(spark, data_dir, name):
    plan = _executed(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_common_anomaly_plan_has_one_window(spark, data_dir):
    plan = _executed(jobs.detect_anomalies(spark, f"{data_dir}/sf0.001"))
    windows = [line for line in plan.splitlines() if line.strip().lstrip("+- ").startswith("Window ")]
    assert len(windows) == 1


def test_lookups_are_broadcast(spark, data_dir):
    plan = _executed(jobs.anomaly_events(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    plan = _executed(jobs.site_daily_availability(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan


def test_machine_filter_and_projection_reach_the_scan(spark, data_dir):
    from pyspark.sql import functions as F

    df = jobs.clean_readings(spark, f"{data_dir}/sf0.001").where(F.col("machine_id") == "QX-000-00001").select(
        "machine_id", "temperature_c")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(machine_id), EqualTo(machine_id,QX-000-00001)]" in plan
    assert "ReadSchema: struct<machine_id:string,temperature_c:double>" in plan


@pytest.mark.parametrize("name", ["mean_throughput", "mean_availability", "normalize_metrics"])
def test_unordered_panels_do_not_sort_the_fleet(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan and "hashpartitioning" in plan


@pytest.mark.parametrize("name", ["mean_time_between_failures", "stuck_sensor_runs", "error_episodes"])
def test_runs_of_readings_are_found_in_one_pass(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == (2 if name == "stuck_sensor_runs" else 1)     # the archive is a table of its own


def test_fault_free_spells_are_found_in_one_pass(spark, data_dir):
    readings = unique_in_blocks(Warehouse(spark, f"{data_dir}/sf0.001").readings, ["status", "model"])
    plan = fault_free_spells(readings)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
