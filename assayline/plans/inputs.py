"""Shared inputs of the jobs, built lazily from the raw tables under one root."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.config import shared_dir, use_utc
from assayline.functions.times import hour_start
from assayline.operators.anomalies import anomaly_events, describe_events, detect_anomalies
from assayline.operators.cleaning import clean_machines, clean_readings
from assayline.operators.health import equipment_health
from assayline.operators.rollups import dashboard_rows, hourly_dashboard, hourly_metrics
from assayline.operators.sequences import deduplicate_readings
from assayline.sources.tables import scan_table


class Warehouse:
    """The raw tables of one warehouse root and the layers derived from them.

    Properties are lazy plans, except that ``hourly_stored``, and with it ``health``, computes and
    stores the hourly rollup when it is asked for.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)

    @property
    def raw_telemetry(self) -> DataFrame:
        return self.raw("raw_telemetry")

    @property
    def readings(self) -> DataFrame:
        return clean_readings(self.raw_telemetry)

    @property
    def all_raw_telemetry(self) -> DataFrame:
        """Current and archived raw readings together."""
        return self.raw_telemetry.unionByName(self.raw("raw_telemetry_archive"))

    @property
    def machines(self) -> DataFrame:
        return clean_machines(self.raw("raw_machines"))

    @property
    def error_codes(self) -> DataFrame:
        return self.raw("raw_error_codes")

    @property
    def sites(self) -> DataFrame:
        return self.raw("raw_sites")

    @property
    def incidents(self) -> DataFrame:
        return self.raw("incidents")

    @property
    def hourly(self) -> DataFrame:
        return hourly_metrics(self.readings)

    @property
    def machine_sizes(self) -> DataFrame:
        """Raw rows per machine: an upper bound on any derived per-machine row count, read
        from the machine_id column alone."""
        return self.raw_telemetry.groupBy("machine_id").count()

    @property
    def hourly_stored(self) -> DataFrame:
        """The hourly rollup materialised once in the shared folder, for jobs that read it
        several times (latest hour, trailing period, fleet anchor)."""
        shared_dir(self.spark)
        return self.hourly.checkpoint(eager=True)

    @property
    def reporting_machines(self) -> DataFrame:
        """Machines with a reading at a valid time: those that equipment health grades."""
        return self.readings.where(F.col("reading_timestamp").isNotNull()).select("machine_id").distinct()

    @property
    def dashboard(self) -> DataFrame:
        return hourly_dashboard(self.hourly, self.machines)

    @property
    def unordered_dashboard(self) -> DataFrame:
        """The hourly dashboard for jobs that aggregate it or order it themselves."""
        return dashboard_rows(self.hourly, self.machines)

    @property
    def health(self) -> DataFrame:
        return equipment_health(self.hourly_stored, self.machines)

    def health_of(self, machine_id: str | Column) -> DataFrame:
        """Health of one machine, from its own readings and the time of the fleet's latest one."""
        timed = self.readings.where(F.col("machine_id").isNotNull())
        latest = hour_start(timed.select(F.max("reading_timestamp")).scalar())
        return equipment_health(hourly_metrics(timed.where(F.col("machine_id") == machine_id)), self.machines, latest_hour=latest)

    @property
    def anomalies(self) -> DataFrame:
        return detect_anomalies(self.readings)

    @property
    def events(self) -> DataFrame:
        return anomaly_events(self.anomalies, self.error_codes)

    @property
    def unordered_events(self) -> DataFrame:
        """The anomaly feed for jobs that count it or take its newest rows."""
        return describe_events(self.anomalies, self.error_codes)

    @property
    def unique_readings(self) -> DataFrame:
        return deduplicate_readings(self.readings)
