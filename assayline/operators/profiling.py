"""Profiles of the delivered data: statuses, lateness, codes, glitches, register coverage
and approximate distributions.

Approximate figures use Spark's mergeable sketches (``percentile_approx``,
``approx_count_distinct``), which aggregate map-side and never gather a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.config import TEMPERATURE_SENTINEL
from assayline.functions.grading import is_status, status_accepted
from assayline.functions.texts import stripped
from assayline.functions.times import parse_event_time, seconds_between, utc_date
from assayline.operators.anomalies import describe_errors
from assayline.functions.sqltext import with_layers
from assayline.operators.cleaning import CLEAN_READINGS_LAYER, parsed_time_sql


def status_profile(raw: DataFrame) -> DataFrame:
    """Every exact status text with its readings, machines and whether it is accepted."""
    return raw.groupBy("status").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("machine_id").alias("machines"),
    ).select("status", "readings", "machines", status_accepted(F.col("status")).alias("accepted"))


def _delay_seconds() -> F.Column:
    return seconds_between(F.col("_ingested_at"), F.col("reading_timestamp"))


def late_readings_report(readings: DataFrame, late_after_seconds: float = 3600) -> DataFrame:
    """Per machine: readings, readings delivered later than the allowance, worst delay."""
    timed = readings.where(F.col("machine_id").isNotNull() & F.col("reading_timestamp").isNotNull())
    delay = _delay_seconds()
    return timed.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(delay > late_after_seconds).alias("late_readings"),
        F.max(delay).alias("max_delay_seconds"),
    )


def error_code_daily(readings: DataFrame, codes: DataFrame) -> DataFrame:
    """Per UTC day and exact fault code: occurrences, machines affected, description."""
    daily = (
        readings.where(F.col("error_code").isNotNull() & F.col("reading_timestamp").isNotNull())
        .groupBy(utc_date(F.col("reading_timestamp")).alias("reading_date"), "error_code")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("machine_id").alias("machines"))
    )
    return describe_errors(daily, codes).select(
        "reading_date", "error_code", "occurrences", "machines", F.col("error_description").alias("description"))


def glitch_rate_daily(raw: DataFrame) -> DataFrame:
    """Per machine and UTC day: how often the temperature sensor glitched or was missing."""
    ts = parse_event_time(F.col("timestamp"))
    temp = F.col("temperature_c")
    return (
        raw.where(F.col("machine_id").isNotNull() & ts.isNotNull())
        .groupBy("machine_id", utc_date(ts).alias("reading_date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(temp == F.lit(TEMPERATURE_SENTINEL)).alias("sentinel_glitches"),
            F.count_if(temp.isNull()).alias("missing_temperatures"),
        )
        .withColumn("glitch_rate", (F.col("sentinel_glitches") + F.col("missing_temperatures")) / F.col("readings"))
    )


def unregistered_machines(readings: DataFrame, raw_machines: DataFrame) -> DataFrame:
    """Machines that send readings but are missing from the register, with their activity span.

    Readings are reduced to one row per machine before the anti join.
    """
    activity = readings.where(F.col("machine_id").isNotNull()).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("reading_timestamp").alias("first_seen"),
        F.max("reading_timestamp").alias("last_seen"),
    )
    return activity.join(raw_machines.select("machine_id"), on="machine_id", how="left_anti")


def silent_register_machines(raw_readings: DataFrame, raw_machines: DataFrame) -> DataFrame:
    """Registered machines that never sent a reading."""
    reporting = raw_readings.where(F.col("machine_id").isNotNull()).select("machine_id").distinct()
    return raw_machines.join(reporting, on="machine_id", how="left_anti").select("machine_id", "site", "model")


def ingest_latency_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC reading day: exact count and approximate 50th, 95th and 99th percentile delay."""
    delays = readings.where(F.col("reading_timestamp").isNotNull())
    q = F.percentile_approx(_delay_seconds(), [0.5, 0.95, 0.99], accuracy)
    return (
        delays.groupBy(utc_date(F.col("reading_timestamp")).alias("reading_date"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("reading_date", "readings",
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
    )


def temperature_quantiles_by_model(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per exact model text: exact count and approximate 5th, 50th and 95th temperature percentile."""
    q = F.percentile_approx("temperature_c", [0.05, 0.5, 0.95], accuracy)
    return (
        readings.where(F.col("temperature_c").isNotNull())
        .groupBy("model")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("model", "readings",
                F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
    )


def distinct_machines_per_site_day(readings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per trimmed site and UTC day: exact readings and an HyperLogLog++ estimate of machines."""
    return (
        readings.where(F.col("machine_id").isNotNull() & F.col("reading_timestamp").isNotNull())
        .groupBy(stripped(F.col("site")).alias("site_key"), utc_date(F.col("reading_timestamp")).alias("reading_date"))
        .agg(F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("machine_id", rsd).alias("machines_approx"))
    )


# Specification SQL (DuckDB over the raw tables) for the exact profiles.
STATUS_PROFILE_SQL = """
SELECT status, count(*) AS readings, count(DISTINCT machine_id) AS machines,
       (status IS NULL OR status IN ('running', 'idle', 'calibrating', 'error', 'warning')) AS accepted
FROM raw_telemetry GROUP BY status"""

LATE_READINGS_REPORT_SQL = with_layers(CLEAN_READINGS_LAYER, select="""
SELECT machine_id, count(*) AS readings,
       count(*) FILTER (WHERE (epoch_us(_ingested_at) - epoch_us(reading_timestamp)) / 1000000.0 > 3600) AS late_readings,
       max((epoch_us(_ingested_at) - epoch_us(reading_timestamp)) / 1000000.0) AS max_delay_seconds
FROM clean_readings WHERE machine_id IS NOT NULL AND reading_timestamp IS NOT NULL GROUP BY machine_id""")

ERROR_CODE_DAILY_SQL = with_layers(CLEAN_READINGS_LAYER, select="""
SELECT d.reading_date, d.error_code, d.occurrences, d.machines, c.description
FROM (SELECT CAST(reading_timestamp AS DATE) AS reading_date, error_code, count(*) AS occurrences,
             count(DISTINCT machine_id) AS machines
      FROM clean_readings WHERE error_code IS NOT NULL AND reading_timestamp IS NOT NULL GROUP BY ALL) d
LEFT JOIN raw_error_codes c ON c.code = d.error_code""")

GLITCH_RATE_DAILY_SQL = f"""
SELECT machine_id, reading_date, count(*) AS readings,
       count(*) FILTER (WHERE temperature_c = -9999.0) AS sentinel_glitches,
       count(*) FILTER (WHERE temperature_c IS NULL) AS missing_temperatures,
       (count(*) FILTER (WHERE temperature_c = -9999.0) + count(*) FILTER (WHERE temperature_c IS NULL))::DOUBLE
           / count(*) AS glitch_rate
FROM (SELECT *, CAST({parsed_time_sql('"timestamp"')} AS DATE) AS reading_date FROM raw_telemetry)
WHERE machine_id IS NOT NULL AND reading_date IS NOT NULL
GROUP BY machine_id, reading_date"""

UNREGISTERED_MACHINES_SQL = with_layers(CLEAN_READINGS_LAYER, select="""
SELECT machine_id, count(*) AS readings, min(reading_timestamp) AS first_seen, max(reading_timestamp) AS last_seen
FROM clean_readings
WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM raw_machines)
GROUP BY machine_id""")

SILENT_REGISTER_MACHINES_SQL = """
SELECT machine_id, site, model FROM raw_machines
WHERE machine_id NOT IN (SELECT machine_id FROM raw_telemetry WHERE machine_id IS NOT NULL)"""
