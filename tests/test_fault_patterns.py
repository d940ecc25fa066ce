"""Faults that follow each other, what a service changes and faults that announce themselves (made-up rows)."""

from __future__ import annotations

import datetime as dt

import pytest

from assayline.operators.anomalies import score_readings
from assayline.operators.incidents import hours_for_incidents, incident_impact, readings_of_hours
from assayline.operators.rollups import hourly_metrics
from assayline.operators.sequences import error_episodes, fault_sequences
from assayline.operators.upkeep import maintenance_effect
from tests.builders import clean_frame, reading

START = dt.datetime(2026, 5, 4)


def hours(n: float) -> dt.datetime:
    return START + dt.timedelta(hours=n)


def test_sequences_count_each_episode_once(spark):
    episodes = spark.createDataFrame([
        ("M-01", hours(0), hours(1), 3, "A"), ("M-01", hours(2), hours(2), 1, "B"), ("M-01", hours(5), hours(5), 1, "B"),
        ("M-01", hours(26), hours(27), 1, "B"),     # within a day of the B before, not of A
        ("M-02", hours(0), hours(1), 2, "A"), ("M-02", hours(25), hours(25), 1, "C"),      # exactly 24 hours later
        ("M-02", hours(1), hours(1), 1, "C"),       # starts as A ends: does not follow it
        ("M-03", hours(3), hours(3), 1, None), ("M-03", hours(4), hours(4), 1, "A"),
    ], "machine_id string, episode_start timestamp, episode_end timestamp, error_readings long, error_code string")
    got = {(r.first_code, r.next_code): r for r in fault_sequences(episodes).collect()}
    assert {pair: r.followed for pair, r in got.items()} == {("A", "B"): 1, ("B", "B"): 2, ("A", "C"): 1, ("C", "C"): 1}
    assert got["A", "B"].follow_rate == pytest.approx(1 / 3) and got["A", "B"].usual_rate == pytest.approx(3 / 8)
    assert got["A", "B"].lift == pytest.approx(8 / 9)


def test_service_effect_is_measured_against_machines_without_service(spark):
    register = spark.createDataFrame([
        ("M-01", "X", "20/04/2026"), ("M-02", "X", None), ("M-03", "X", "2026-01-05"), ("M-04", "X", "2026-03-30"), ("M-05", "X", "2026-04-06"),
    ], "machine_id string, model string, last_maintenance string")
    before = [reading(machine=m, temp=t) for m, t in (("M-01", 60.0), ("M-02", 50.0), ("M-03", 50.0), ("M-04", 10.0))]
    after = [reading(machine=m, temp=t) for m, t in (("M-01", 55.0), ("M-01", None), ("M-02", 52.0), ("M-03", 54.0), ("M-04", 90.0), ("M-05", 1.0))]
    after.append(reading(machine="M-01", temp=500.0, status="error"))
    (row,) = maintenance_effect(clean_frame(spark, after), clean_frame(spark, before), register).collect()
    assert (row.machine_id, row.last_maintenance) == ("M-01", dt.date(2026, 4, 20))
    assert row.temp_effect == pytest.approx(-5 - 3) and row.vibration_effect == pytest.approx(0)


def test_an_episode_goes_on_across_blocks_of_time(spark):
    at = ["05:50", "05:55", "06:05", "12:10", "12:20", "12:30"]
    status = ["running", "error", "error", "error", "running", "error"]
    rows = spark.createDataFrame([("M", f"2026-01-01 {t}", s, "E1") for t, s in zip(at, status)],
                                 "machine_id string, t string, status string, error_code string").selectExpr(
        "machine_id", "to_timestamp(t) AS reading_timestamp", "status", "error_code")
    found = error_episodes(rows).selectExpr(
        "date_format(episode_start, 'HH:mm')", "date_format(episode_end, 'HH:mm')", "error_readings").collect()
    assert sorted(map(tuple, found)) == [("05:55", "12:10", 3), ("12:30", "12:30", 1)]


def test_only_hours_near_an_incident_are_scored_for_it(spark):
    rows = spark.range(600).selectExpr(     # a reading a minute, with one hot one just inside the incident
        "'M' AS machine_id", "timestamp_seconds(1767225600 + id * 60) AS reading_timestamp", "'running' AS status",
        "IF(id = 300, 90.0D, 40.0D) AS temperature_c", "1.0D AS vibration_mm_s", "NULL::timestamp AS _ingested_at",
        "'S' AS site", "'X' AS model", "1.0D AS power_draw_kw", "1L AS throughput_samples_hr", "NULL::string AS error_code")
    windows = spark.sql("SELECT 1L AS incident_id, 'M' AS machine_id, 'overheat' AS incident_type, "
                        "TIMESTAMP'2026-01-01 05:00:00' AS start_ts, TIMESTAMP'2026-01-01 05:10:00' AS end_ts")
    near = readings_of_hours(rows, hours_for_incidents(rows, windows))
    assert near.count() == 120
    got, want = (incident_impact(score_readings(r), windows).collect() for r in (near, rows))
    assert got == want and got[0].anomalies == 1
