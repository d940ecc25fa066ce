"""Jobs that promise an order return their rows in it."""

from __future__ import annotations

import pytest

from assayline.plans import jobs

SEVERITY = {"critical": 0, "warning": 1, "healthy": 2}


def last(value):
    """Sort key that puts nulls last."""
    return (value is None, value if value is not None else 0)


def first(value):
    """Sort key that puts nulls first."""
    return (value is not None, value if value is not None else 0)


def newest(value):
    return last(value and -value.timestamp())


ORDERS = {
    "hourly_dashboard": lambda r: (last(r.machine_id), last(r.hour_timestamp)),
    "anomaly_events": lambda r: newest(r.reading_timestamp),
    "recent_anomalies": lambda r: (newest(r.reading_timestamp), r.machine_id, first(r.temperature_c), first(r.vibration_mm_s)),
    "attention_list": lambda r: (SEVERITY[r.health_status], first(r.machine_id), first(r.site), first(r.model)),
    "machine_history": lambda r: last(r.hour_timestamp),
    "machine_options": lambda r: r[0],
    "site_options": lambda r: r[0],
    "status_board": lambda r: (first(r.machine_id), first(r.site)),
    "temperature_trend": lambda r: (first(r.hour_timestamp), first(r.machine_id)),
    "vibration_trend": lambda r: (first(r.hour_timestamp), first(r.machine_id)),
    "power_trend": lambda r: (first(r.hour_timestamp), first(r.machine_id)),
    "production_lost_to_faults": lambda r: -r.samples_lost,
}


@pytest.mark.parametrize("name", sorted(ORDERS))
def test_rows_come_in_order(spark, data_dir, name):
    rows = getattr(jobs, name)(spark, f"{data_dir}/sf0.001").collect()
    places = [ORDERS[name](r) for r in rows]
    assert len(set(places)) > 1
    assert places == sorted(places)


def test_local_hours_come_in_order_of_the_instant(spark, data_dir):
    import datetime as dt

    rows = jobs.site_local_hourly_dashboard(spark, f"{data_dir}/sf0.001").collect()
    places = [(last(r.machine_id), last(r.local_hour and r.local_hour - dt.timedelta(seconds=r.utc_offset_seconds))) for r in rows]
    assert places == sorted(places)
