"""Every job that SQL can state is compared with its specification SQL run by DuckDB.

Runs on the small scale and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from assayline.operators import (
    anomalies,
    cleaning,
    fleet,
    health,
    incidents,
    neighbours,
    profiling,
    quality,
    rollups,
    sequences,
    temperatures,
    upkeep,
    usage,
)
from assayline.plans import jobs
from assayline.sources import files, loads
from assayline.streaming import machine_store
from tests.frames import assert_same_multiset, duck, duck_rows, spark_rows

CASES = {
    "clean_readings": (jobs.clean_readings, cleaning.CLEAN_READINGS_SQL),
    "clean_machines": (jobs.clean_machines, cleaning.CLEAN_MACHINES_SQL),
    "hourly_metrics": (jobs.hourly_metrics, rollups.HOURLY_METRICS_SQL),
    "detect_anomalies": (jobs.detect_anomalies, anomalies.DETECT_ANOMALIES_SQL),
    "hourly_dashboard": (jobs.hourly_dashboard, rollups.HOURLY_DASHBOARD_SQL),
    "anomaly_events": (jobs.anomaly_events, anomalies.ANOMALY_EVENTS_SQL),
    "equipment_health": (jobs.equipment_health, health.EQUIPMENT_HEALTH_SQL),
    "attention_list": (jobs.attention_list, health.ATTENTION_LIST_SQL),
    "deduplicate_readings": (jobs.deduplicate_readings, sequences.DEDUPLICATE_READINGS_SQL),
    "export_readings_json": (jobs.export_readings_json, files.EXPORTED_READINGS_SQL),
    "write_readings_by_date": (jobs.write_readings_by_date, files.READINGS_BY_DATE_SQL),
    "merged_incident_windows": (jobs.merged_incident_windows, incidents.MERGED_INCIDENT_WINDOWS_SQL),
    "unregistered_machines": (jobs.unregistered_machines, profiling.UNREGISTERED_MACHINES_SQL),
    "silent_register_machines": (jobs.silent_register_machines, profiling.SILENT_REGISTER_MACHINES_SQL),
    "reading_key_conflicts": (jobs.reading_key_conflicts, sequences.READING_KEY_CONFLICTS_SQL),
    "status_profile": (jobs.status_profile, profiling.STATUS_PROFILE_SQL),
    "late_readings_report": (jobs.late_readings_report, profiling.LATE_READINGS_REPORT_SQL),
    "site_daily_availability": (jobs.site_daily_availability, rollups.SITE_DAILY_AVAILABILITY_SQL),
    "site_hourly_summary": (jobs.site_hourly_summary, rollups.SITE_HOURLY_SUMMARY_SQL),
    "error_code_daily": (jobs.error_code_daily, profiling.ERROR_CODE_DAILY_SQL),
    "health_history": (jobs.health_history, health.HEALTH_HISTORY_SQL),
    "health_transitions": (jobs.health_transitions, health.HEALTH_TRANSITIONS_SQL),
    "anomaly_rate_by_model": (jobs.anomaly_rate_by_model, anomalies.ANOMALY_RATE_BY_MODEL_SQL),
    "top_anomalous_machines": (jobs.top_anomalous_machines, anomalies.TOP_ANOMALOUS_MACHINES_SQL),
    "availability_rank_within_site": (jobs.availability_rank_within_site, health.AVAILABILITY_RANK_WITHIN_SITE_SQL),
    "glitch_rate_daily": (jobs.glitch_rate_daily, profiling.GLITCH_RATE_DAILY_SQL),
    "machine_site_history": (jobs.machine_site_history, sequences.MACHINE_SITE_HISTORY_SQL),
    "filter_fleet": (jobs.filter_fleet, fleet.FILTER_FLEET_SQL),
    "fleet_overview": (jobs.fleet_overview, fleet.FLEET_OVERVIEW_SQL),
    "anomaly_count": (jobs.anomaly_count, fleet.ANOMALY_COUNT_SQL),
    "mean_throughput": (jobs.mean_throughput, fleet.MEAN_THROUGHPUT_SQL),
    "mean_availability": (jobs.mean_availability, fleet.MEAN_AVAILABILITY_SQL),
    "machine_options": (jobs.machine_options, fleet.MACHINE_OPTIONS_SQL),
    "site_options": (jobs.site_options, fleet.SITE_OPTIONS_SQL),
    "status_board": (jobs.status_board, fleet.STATUS_BOARD_SQL),
    "tag_incidents": (jobs.tag_incidents, incidents.TAG_INCIDENTS_SQL),
    "exclude_outages": (jobs.exclude_outages, incidents.EXCLUDE_OUTAGES_SQL),
    "outage_loss_counts": (jobs.outage_loss_counts, incidents.OUTAGE_LOSS_COUNTS_SQL),
    "incident_impact": (jobs.incident_impact, incidents.INCIDENT_IMPACT_SQL),
    "mark_calibration": (jobs.mark_calibration, cleaning.MARK_CALIBRATION_SQL),
    "conform_measures": (jobs.conform_measures, cleaning.CONFORM_MEASURES_SQL),
    "build_machine_dimension": (jobs.build_machine_dimension, cleaning.BUILD_MACHINE_DIMENSION_SQL),
    "silent_gaps": (jobs.silent_gaps, sequences.SILENT_GAPS_SQL),
    "error_episodes": (jobs.error_episodes, sequences.ERROR_EPISODES_SQL),
    "mean_time_between_failures": (jobs.mean_time_between_failures, sequences.MEAN_TIME_BETWEEN_FAILURES_SQL),
    "load_audit": (jobs.load_audit, loads.LOAD_AUDIT_SQL),
    "preview_reading": (jobs.preview_reading, loads.PREVIEW_READING_SQL),
    "refresh_marts": (jobs.refresh_marts, quality.QUALITY_REPORT_SQL),
    "quality_report": (jobs.quality_report, quality.QUALITY_REPORT_SQL),
    "validate_readings": (jobs.validate_readings, quality.VALIDATE_READINGS_SQL),
    "temperature_trend": (jobs.temperature_trend, fleet.TEMPERATURE_TREND_SQL),
    "vibration_trend": (jobs.vibration_trend, fleet.VIBRATION_TREND_SQL),
    "power_trend": (jobs.power_trend, fleet.POWER_TREND_SQL),
    "recent_anomalies": (jobs.recent_anomalies, fleet.RECENT_ANOMALIES_SQL),
    "machine_snapshot": (jobs.machine_snapshot, fleet.MACHINE_SNAPSHOT_SQL),
    "machine_history": (jobs.machine_history, fleet.MACHINE_HISTORY_SQL),
    "normalize_metrics": (jobs.normalize_metrics, fleet.NORMALIZE_METRICS_SQL),
    "incident_detection_rate": (jobs.incident_detection_rate, incidents.INCIDENT_DETECTION_RATE_SQL),
    "site_health_summary": (jobs.site_health_summary, health.SITE_HEALTH_SUMMARY_SQL),
    "machine_daily_summary": (jobs.machine_daily_summary, rollups.MACHINE_DAILY_SUMMARY_SQL),
    "maintenance_due": (jobs.maintenance_due, upkeep.MAINTENANCE_DUE_SQL),
    "incident_precursors": (jobs.incident_precursors, upkeep.INCIDENT_PRECURSORS_SQL),
    "site_local_hourly_dashboard": (jobs.site_local_hourly_dashboard, rollups.SITE_LOCAL_HOURLY_DASHBOARD_SQL),
    "stuck_sensor_runs": (jobs.stuck_sensor_runs, temperatures.STUCK_SENSOR_RUNS_SQL),
    "machine_daily_usage": (jobs.machine_daily_usage, usage.MACHINE_DAILY_USAGE_SQL),
    "production_lost_to_faults": (jobs.production_lost_to_faults, usage.PRODUCTION_LOST_TO_FAULTS_SQL),
    "failure_free_time": (jobs.failure_free_time, usage.FAILURE_FREE_TIME_SQL),
    "reading_vs_neighbour": (jobs.reading_vs_neighbour, neighbours.READING_VS_NEIGHBOUR_SQL),
    "incident_overlap_depth": (jobs.incident_overlap_depth, incidents.INCIDENT_OVERLAP_DEPTH_SQL),
    "fault_sequences": (jobs.fault_sequences, sequences.FAULT_SEQUENCES_SQL),
    "maintenance_effect": (jobs.maintenance_effect, upkeep.MAINTENANCE_EFFECT_SQL),
    "machine_bucketed_store": (jobs.machine_bucketed_store, machine_store.STORED_READINGS_SQL),
    "slow_overheat_episodes": (jobs.slow_overheat_episodes, temperatures.SLOW_OVERHEAT_EPISODES_SQL),
}

SCALES = ["odd", "sf0.001"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_specification_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    job, sql = CASES[name]
    got = spark_rows(job(spark, root))
    want = duck_rows(duck(root), sql)
    assert_same_multiset(got, want, f"{name}@{scale}")
