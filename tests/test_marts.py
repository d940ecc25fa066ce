"""The refresh job, the data checks, incident laws and the risk model's held-out score."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from assayline.operators.incidents import merged_incident_windows
from assayline.operators.quality import check_accepted_values, check_not_null, check_unique
from assayline.plans import jobs
from assayline.plans.marts import DataQualityError, publish_layers, refresh_marts
from assayline.sources.tables import scan_table


def test_refresh_fails_on_dirty_input_and_rerun_replaces(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    target = tempfile.mkdtemp(prefix="marts-")
    with pytest.raises(DataQualityError):
        refresh_marts(spark, root, target)
    first = scan_table(spark, target, "equipment_health").count()
    report = refresh_marts(spark, root, target, fail_on_violation=False)
    assert scan_table(spark, target, "equipment_health").count() == first
    assert report.count() == 6
    assert scan_table(spark, target, "hourly_dashboard").count() == jobs.hourly_dashboard(spark, root).count()
    assert scan_table(spark, target, "anomaly_events").count() == jobs.anomaly_events(spark, root).count()
    views = publish_layers(spark, root, target)
    assert spark.sql("SELECT count(*) FROM equipment_health").first()[0] == first
    assert "clean_readings" in views and spark.table("hourly_metrics").count() > 0


def test_checks_fail_on_dirty_rows(spark):
    df = spark.createDataFrame([("a", "running"), (None, "Running"), ("a", None)], "id string, status string")
    assert check_not_null(df, "id").count() == 1
    assert check_unique(df, "id").collect()[0]["count"] == 2
    assert [r.status for r in check_accepted_values(df, "status", ["running"]).collect()] == ["Running"]


def test_merged_windows_never_overlap_and_cover_all(spark, data_dir):
    incidents = scan_table(spark, f"{data_dir}/odd", "incidents")
    merged = merged_incident_windows(incidents)
    assert merged.agg(F.sum("incidents")).first()[0] == incidents.count()
    rows = sorted(merged.collect(), key=lambda r: (r.machine_id, r.window_start))
    for a, b in zip(rows, rows[1:]):
        if a.machine_id == b.machine_id:
            assert a.window_end is not None and a.window_end < b.window_start


def test_tag_progress_in_unit_interval(spark, data_dir):
    tagged = jobs.tag_incidents(spark, f"{data_dir}/odd")
    bad = tagged.where(F.col("progress").isNotNull() & ((F.col("progress") < 0) | (F.col("progress") >= 1)))
    assert bad.count() == 0


def test_outage_exclusion_law(spark, data_dir):
    root = f"{data_dir}/odd"
    kept = jobs.exclude_outages(spark, root).count()
    total = jobs.clean_readings(spark, root).count()
    inside = jobs.tag_incidents(spark, root).where("incident_type = 'connectivity_loss'")
    # readings inside at least one outage window, each counted once
    from assayline.operators.incidents import outages, readings_in_incidents
    from assayline.plans.inputs import Warehouse
    w = Warehouse(spark, root)
    inside_once = readings_in_incidents(w.readings, outages(w.incidents), "left_semi").count()
    assert kept + inside_once == total
    assert inside.count() >= inside_once


def test_stored_marts_equal_their_specification(spark, data_dir):
    from assayline.operators.anomalies import ANOMALY_EVENTS_SQL
    from assayline.operators.health import EQUIPMENT_HEALTH_SQL
    from assayline.operators.rollups import HOURLY_DASHBOARD_SQL
    from tests.frames import assert_same_multiset, duck, duck_rows, spark_rows

    root = f"{data_dir}/odd"
    target = tempfile.mkdtemp(prefix="marts-")
    refresh_marts(spark, root, target, fail_on_violation=False)
    con = duck(root)
    for table, sql in (("equipment_health", EQUIPMENT_HEALTH_SQL), ("hourly_dashboard", HOURLY_DASHBOARD_SQL),
                       ("anomaly_events", ANOMALY_EVENTS_SQL)):
        assert_same_multiset(spark_rows(scan_table(spark, target, table)), duck_rows(con, sql), table)
