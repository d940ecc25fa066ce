"""Small hand-built reading tables for rule-level tests (values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from assayline.schemas import CLEAN_READINGS, RAW_TELEMETRY

T0 = dt.datetime(2026, 3, 7, 0, 0, 0)


def reading(i: int = 0, machine="M-01", temp=50.0, vib=1.0, status="running", code=None, site="North Pit, WA",
            model="Unit-X1", power=12.5, thr=30, ts=None, ingested=None, step_s=30):
    t = ts if ts is not None else (T0 + dt.timedelta(seconds=step_s * i) if i is not None else None)
    arrived = ingested if ingested is not None else (t or T0) + dt.timedelta(minutes=5)
    return (machine, site, model, t, temp, vib, power, thr, status, code, arrived)


def clean_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, CLEAN_READINGS)


def raw_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw rows from (timestamp text, machine, site, model, temp, vib, power, thr, status, code, ingested)."""
    return spark.createDataFrame(rows, RAW_TELEMETRY)
