"""Thresholds, accepted values and session settings shared by all jobs.

The numeric defaults are the published rules of the telemetry warehouse; each
dataclass can be replaced by the caller to tune a job without editing code.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Statuses a device is allowed to report (exact, lower case).
ACCEPTED_STATUSES = ("running", "idle", "calibrating", "error", "warning")

# Grades the health mart may contain.
HEALTH_GRADES = ("healthy", "warning", "critical")

# Temperature value devices send when the sensor glitched.
TEMPERATURE_SENTINEL = -9999.0


@dataclass(frozen=True)
class AnomalyRules:
    """Rolling-baseline anomaly detection settings."""

    preceding_rows: int = 60          # frame is the current row plus this many before it
    temp_spike_delta: float = 10.0    # temperature above rolling mean by more than this
    vibration_ratio: float = 2.0      # vibration above rolling mean times this
    critical_at: int = 2              # severity at or above which an alert is critical


@dataclass(frozen=True)
class HealthRules:
    """Fixed thresholds applied to a machine's hour, first match wins."""

    critical_temp: float = 85.0
    warning_temp: float = 75.0
    warning_vibration: float = 5.0
    min_availability: float = 80.0
    trailing_hours: int = 24


@dataclass(frozen=True)
class CalibrationRule:
    """Recurring calibration window: the first `minutes` of every `every_hours`."""

    every_hours: int = 6
    minutes: int = 11


@dataclass(frozen=True)
class InstallRules:
    """Install dates assigned by a model-name substring when deriving a machine lookup."""

    model_substring: str = "X1"
    matched_install: str = "2024-06-15"
    default_install: str = "2025-01-20"
    last_maintenance: str = "2026-01-10"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: all event times are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster for written tables and streaming checkpoints.

    Uses the session's ``spark.checkpoint.dir`` (or a checkpoint folder already
    registered with the context).  When neither is set, a local run gets a private
    folder, registered for checkpoints; on a cluster, whose machines could not read
    each other's folders, this is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    if not configured:
        configured = tempfile.mkdtemp(prefix="assayline-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """Name of a new folder under the shared one, so that no run overwrites another's result."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
