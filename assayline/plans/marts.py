"""Refresh of the warehouse: clean layers, the three marts, then the data checks.

One Spark application builds everything.  The hourly rollup is stored once and
read back by both marts that need it, so the readings are aggregated a single
time.  Marts are fully replaced on every run; the checks run on what was
built, and a violation fails the run after the marts are written.
"""

from __future__ import annotations

import argparse
import re

from pyspark.sql import DataFrame, SparkSession

from assayline.config import shared_dir, use_utc
from assayline.operators.anomalies import anomaly_events, detect_anomalies
from assayline.operators.cleaning import clean_machines, clean_readings
from assayline.operators.health import equipment_health
from assayline.operators.quality import quality_report
from assayline.operators.rollups import hourly_dashboard, hourly_metrics
from assayline.sources.files import replace_table
from assayline.sources.tables import scan_table, table_path

MARTS = ("hourly_dashboard", "anomaly_events", "equipment_health")


class DataQualityError(RuntimeError):
    """Raised when a data check finds violations; carries the collected report rows."""

    def __init__(self, failed: list):
        super().__init__("data checks failed: " + ", ".join(f"{r.check_name}={r.failures}" for r in failed))
        self.failed = failed


def refresh_marts(spark: SparkSession, raw_root: str, target_root: str, fail_on_violation: bool = True) -> DataFrame:
    """Rebuilds and stores the marts under ``target_root`` and returns the check report."""
    use_utc(spark)
    readings = clean_readings(scan_table(spark, raw_root, "raw_telemetry"))
    machines = clean_machines(scan_table(spark, raw_root, "raw_machines"))
    codes = scan_table(spark, raw_root, "raw_error_codes")

    replace_table(hourly_metrics(readings), table_path(target_root, "hourly_metrics"))
    hourly = scan_table(spark, target_root, "hourly_metrics")

    replace_table(hourly_dashboard(hourly, machines), table_path(target_root, "hourly_dashboard"))
    replace_table(anomaly_events(detect_anomalies(readings), codes), table_path(target_root, "anomaly_events"))
    replace_table(equipment_health(hourly, machines), table_path(target_root, "equipment_health"))

    report = quality_report(readings, scan_table(spark, target_root, "equipment_health"))
    replace_table(report, table_path(target_root, "quality_report"))
    stored = scan_table(spark, target_root, "quality_report")
    if fail_on_violation:
        failed = stored.where("failures > 0").collect()
        if failed:
            raise DataQualityError(failed)
    return stored


def publish_layers(spark: SparkSession, raw_root: str, target_root: str) -> list[str]:
    """Exposes the staging and intermediate layers as temporary views and the stored
    marts of ``target_root`` as views over their Parquet tables; returns the view names."""
    use_utc(spark)
    readings = clean_readings(scan_table(spark, raw_root, "raw_telemetry"))
    layers = {
        "clean_readings": readings,
        "clean_machines": clean_machines(scan_table(spark, raw_root, "raw_machines")),
        "hourly_metrics": hourly_metrics(readings),
        "detect_anomalies": detect_anomalies(readings),
    }
    for name in MARTS:
        layers[name] = scan_table(spark, target_root, name)
    for name, df in layers.items():
        df.createOrReplaceTempView(name)
    return list(layers)


def default_target(spark: SparkSession, raw_root: str) -> str:
    """A stable folder for one raw root's marts inside the cluster's shared folder."""
    name = re.sub(r"[^A-Za-z0-9]+", "_", raw_root).strip("_")
    return f"{shared_dir(spark)}/marts/{name}"


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(description="Rebuild the telemetry marts and run the data checks.")
    parser.add_argument("raw_root", help="folder holding the raw tables as Parquet")
    parser.add_argument("target_root", help="folder the marts are written to")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("assayline-refresh").getOrCreate()
    try:
        refresh_marts(spark, args.raw_root, args.target_root).show(truncate=False)
    except DataQualityError as err:
        print(err)
        return 1
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
