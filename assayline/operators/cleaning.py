"""Staging layer: typed readings and machine register, plus table-shaped rules.

``clean_readings`` is the single projection every other job starts from: it
parses the event time and turns the temperature glitch sentinel into NULL.
It keeps every row, so counts downstream always reconcile with the raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.config import TEMPERATURE_SENTINEL, CalibrationRule, InstallRules
from assayline.functions.grading import is_status
from assayline.functions.sqltext import with_layers
from assayline.functions.times import parse_event_time
from assayline.schemas import CLEAN_READING_COLUMNS


def null_sentinel(value: Column, sentinel: float = TEMPERATURE_SENTINEL) -> Column:
    """NULL where the value is exactly the sentinel, else the value."""
    return F.when(value == F.lit(sentinel), F.lit(None).cast("double")).otherwise(value)


def clean_readings(raw: DataFrame) -> DataFrame:
    """Typed readings: event time parsed, glitch sentinel nulled, nothing filtered."""
    return raw.select(
        "machine_id",
        "site",
        "model",
        parse_event_time(F.col("timestamp")).alias("reading_timestamp"),
        null_sentinel(F.col("temperature_c")).alias("temperature_c"),
        "vibration_mm_s",
        "power_draw_kw",
        "throughput_samples_hr",
        "status",
        "error_code",
        "_ingested_at",
    )


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; any other form (such as dd/mm/yyyy) gives NULL."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))


def clean_machines(raw: DataFrame) -> DataFrame:
    """Typed machine register without the load stamp."""
    return raw.select(
        "machine_id",
        "site",
        "model",
        parse_iso_date(F.col("install_date")).alias("install_date"),
        parse_iso_date(F.col("last_maintenance")).alias("last_maintenance"),
    )


def mark_calibration(readings: DataFrame, rule: CalibrationRule = CalibrationRule()) -> DataFrame:
    """Running readings inside the recurring calibration window become calibrating with zero throughput."""
    ts = F.col("reading_timestamp")
    minute_of_cycle = F.pmod(F.hour(ts) * 60 + F.minute(ts), F.lit(rule.every_hours * 60))
    inside = F.coalesce(minute_of_cycle < rule.minutes, F.lit(False)) & is_status(F.col("status"), "running")
    return readings.select(
        *[
            F.when(inside, F.lit("calibrating")).otherwise(F.col("status")).alias("status") if c == "status"
            else F.when(inside, F.lit(0).cast("bigint")).otherwise(F.col(c)).alias(c) if c == "throughput_samples_hr"
            else F.col(c)
            for c in CLEAN_READING_COLUMNS
        ]
    )


def conform_measures(readings: DataFrame) -> DataFrame:
    """No negative vibration, power or throughput; temperature, vibration and power to 2, 3 and 2 places.

    ``F.round`` rounds halves away from zero on the value's shortest decimal text.
    """
    def floor0(name: str, kind: str) -> Column:
        c = F.col(name)
        return F.when(c < 0, F.lit(0).cast(kind)).otherwise(c)

    rounded = {
        "temperature_c": F.round(F.col("temperature_c"), 2),
        "vibration_mm_s": F.round(floor0("vibration_mm_s", "double"), 3),
        "power_draw_kw": F.round(floor0("power_draw_kw", "double"), 2),
        "throughput_samples_hr": floor0("throughput_samples_hr", "bigint"),
    }
    return readings.select(*[rounded[c].alias(c) if c in rounded else F.col(c) for c in CLEAN_READING_COLUMNS])


def build_machine_dimension(readings: DataFrame, rules: InstallRules = InstallRules()) -> DataFrame:
    """One row per machine, site and model seen in the readings, install dates chosen by model."""
    return (
        readings.where(F.col("machine_id").isNotNull())
        .select("machine_id", "site", "model")
        .distinct()
        .select(
            "machine_id",
            "site",
            "model",
            F.when(F.coalesce(F.col("model").contains(rules.model_substring), F.lit(False)),
                   F.lit(rules.matched_install).cast("date"))
            .otherwise(F.lit(rules.default_install).cast("date")).alias("install_date"),
            F.lit(rules.last_maintenance).cast("date").alias("last_maintenance"),
        )
    )


# Specification SQL (DuckDB over the raw tables) for the staging layer and the rules above.
ISO_DATETIME_RE2 = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?"


def parsed_time_sql(column: str) -> str:
    """SQL reading ISO-8601 text as a UTC wall-clock timestamp, NULL when it cannot."""
    return (f"CASE WHEN regexp_full_match({column}, '{ISO_DATETIME_RE2}') "
            f"THEN timezone('UTC', try_cast({column} AS TIMESTAMPTZ)) END")


CLEAN_READINGS_SQL = f"""
SELECT machine_id, site, model,
       {parsed_time_sql('"timestamp"')} AS reading_timestamp,
       CASE WHEN temperature_c = -9999.0 THEN NULL ELSE temperature_c END AS temperature_c,
       vibration_mm_s, power_draw_kw, throughput_samples_hr, status, error_code,
       timezone('UTC', _ingested_at) AS _ingested_at
FROM raw_telemetry"""

CLEAN_MACHINES_SQL = r"""
SELECT machine_id, site, model,
       CASE WHEN regexp_full_match(install_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(install_date AS DATE) END AS install_date,
       CASE WHEN regexp_full_match(last_maintenance, '\d{4}-\d{2}-\d{2}') THEN try_cast(last_maintenance AS DATE) END AS last_maintenance
FROM raw_machines"""

CLEAN_READINGS_LAYER = ("clean_readings", CLEAN_READINGS_SQL)
CLEAN_MACHINES_LAYER = ("clean_machines", CLEAN_MACHINES_SQL)

MARK_CALIBRATION_SQL = with_layers(CLEAN_READINGS_LAYER, select="""
SELECT machine_id, site, model, reading_timestamp, temperature_c, vibration_mm_s, power_draw_kw,
       CASE WHEN cal THEN 0 ELSE throughput_samples_hr END AS throughput_samples_hr,
       CASE WHEN cal THEN 'calibrating' ELSE status END AS status,
       error_code, _ingested_at
FROM (SELECT *, coalesce((hour(reading_timestamp) * 60 + minute(reading_timestamp)) % 360 < 11
                         AND status = 'running', false) AS cal
      FROM clean_readings)""")

CONFORM_MEASURES_SQL = with_layers(CLEAN_READINGS_LAYER, select="""
SELECT machine_id, site, model, reading_timestamp,
       round(CAST(CAST(temperature_c AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS temperature_c,
       round(CAST(CAST(CASE WHEN vibration_mm_s < 0 THEN 0 ELSE vibration_mm_s END AS VARCHAR) AS DECIMAL(38, 12)), 3)::DOUBLE AS vibration_mm_s,
       round(CAST(CAST(CASE WHEN power_draw_kw < 0 THEN 0 ELSE power_draw_kw END AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS power_draw_kw,
       CASE WHEN throughput_samples_hr < 0 THEN 0 ELSE throughput_samples_hr END AS throughput_samples_hr,
       status, error_code, _ingested_at
FROM clean_readings""")

BUILD_MACHINE_DIMENSION_SQL = with_layers(CLEAN_READINGS_LAYER, select="""
SELECT machine_id, site, model,
       CASE WHEN coalesce(contains(model, 'X1'), false) THEN DATE '2024-06-15' ELSE DATE '2025-01-20' END AS install_date,
       DATE '2026-01-10' AS last_maintenance
FROM (SELECT DISTINCT machine_id, site, model FROM clean_readings WHERE machine_id IS NOT NULL)""")
