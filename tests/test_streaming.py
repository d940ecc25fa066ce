"""Continuous jobs on small hand-built streams: restarts, late readings and replayed batches.

The readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile
from pathlib import Path

import pytest

from assayline.operators.anomalies import detect_anomalies
from assayline.operators.cleaning import clean_machines, clean_readings
from assayline.operators.health import equipment_health
from assayline.operators.rollups import hourly_metrics
from assayline.schemas import RAW_TELEMETRY
from assayline.streaming import hourly, merge
from tests.frames import assert_same_multiset, spark_rows

T0 = dt.datetime(2026, 5, 4, 0, 0, 0)


def _raw(i, machine="M-1", temp=50.0, vib=1.0, status="running", arrived_min=0):
    ts = (T0 + dt.timedelta(minutes=i)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return (ts, machine, "S", "X1", temp, vib, 10.0, 30, status, None, T0 + dt.timedelta(minutes=arrived_min))


def _waves(spark, folder):
    early = [_raw(i, temp=50.0 + (i % 3)) for i in range(0, 150) if i not in (40, 41, 42)]
    early += [_raw(i, machine="M-2", temp=60.0) for i in range(0, 20)]
    late = [_raw(i, temp=75.0, vib=4.0, status="error", arrived_min=300) for i in (40, 41, 42)]
    late += [_raw(i, temp=90.0) for i in range(150, 160)]
    return [early, late]


def _land(spark, rows, folder, wave):
    spark.createDataFrame(rows, RAW_TELEMETRY).coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging-{wave}")
    import glob
    import shutil
    for i, f in enumerate(sorted(glob.glob(f"{folder}/staging-{wave}/part-*.parquet"))):
        shutil.copyfile(f, f"{folder}/landing/wave-{wave}-{i}.parquet")


def test_hourly_merge_is_exact_after_each_batch(spark):
    """Made-up batches: a late reading, one without a time, one of another day, and a batch sent again."""
    table = tempfile.mkdtemp(prefix="merge-")
    untimed = (None, *_raw(0)[1:])
    batches = [[_raw(i) for i in range(5)], [_raw(2, temp=70.0), _raw(1500)], [untimed, _raw(1501, status="error")],
               [untimed, _raw(1501, status="error")]]
    keys = [0, 1, 2, 2]
    arrived = {}
    for key, rows in zip(keys, batches):
        arrived[key] = rows
        raw = spark.createDataFrame(rows, RAW_TELEMETRY).selectExpr("*", f"{key} AS batch_key")
        merge.apply_batches(spark, table, raw)
        want = hourly_metrics(clean_readings(spark.createDataFrame(sum(arrived.values(), []), RAW_TELEMETRY)))
        assert_same_multiset(spark_rows(merge.read_merged_hourly(spark, table)), spark_rows(want), f"batch {key}")
    written = {p.parent.name + "/" + p.name for p in Path(table, "state").glob("version=*/day=*")}
    assert written == {"version=0/day=2026-05-04", "version=1/day=2026-05-04", "version=1/day=2026-05-05",
                       "version=2/day=2026-05-05", "version=2/day=untimed"}
