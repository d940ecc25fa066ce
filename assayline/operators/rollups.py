"""Hourly rollups of clean readings.

``hourly_metrics`` is one hash aggregate: Spark combines partial aggregates on
the map side, so a machine holding a large share of all readings costs only one
small partial row per hour and task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.grading import is_status
from assayline.functions.texts import stripped
from assayline.functions.times import hour_start, utc_date
from assayline.functions.sqltext import with_layers
from assayline.operators.cleaning import CLEAN_MACHINES_LAYER, CLEAN_READINGS_LAYER

HOURLY_KEYS = ["machine_id", "site", "model", "hour_timestamp"]

HOURLY_COLUMNS = HOURLY_KEYS + [
    "avg_temp_c", "min_temp_c", "max_temp_c", "avg_vibration", "max_vibration",
    "avg_power_kw", "max_power_kw", "avg_throughput", "running_pct",
    "error_count", "sensor_glitch_count", "reading_count",
]


def hourly_aggregates() -> list:
    """Aggregate expressions of one hourly group, in output order."""
    status = F.col("status")
    return [
        F.avg("temperature_c").alias("avg_temp_c"),
        F.min("temperature_c").alias("min_temp_c"),
        F.max("temperature_c").alias("max_temp_c"),
        F.avg("vibration_mm_s").alias("avg_vibration"),
        F.max("vibration_mm_s").alias("max_vibration"),
        F.avg("power_draw_kw").alias("avg_power_kw"),
        F.max("power_draw_kw").alias("max_power_kw"),
        F.avg("throughput_samples_hr").alias("avg_throughput"),
        (F.count_if(is_status(status, "running")) * F.lit(100.0) / F.count(F.lit(1))).alias("running_pct"),
        F.count_if(is_status(status, "error")).alias("error_count"),
        F.count_if(F.col("temperature_c").isNull()).alias("sensor_glitch_count"),
        F.count(F.lit(1)).alias("reading_count"),
    ]


def hourly_metrics(readings: DataFrame) -> DataFrame:
    """Per machine, site, model and UTC hour: sensor statistics, availability and counts.

    NULL keys form their own groups; repeated rows count each time.
    """
    return (
        readings.groupBy(
            "machine_id", "site", "model",
            hour_start(F.col("reading_timestamp")).alias("hour_timestamp"),
        )
        .agg(*hourly_aggregates())
    )


def enrich_with_register(df: DataFrame, machines: DataFrame) -> DataFrame:
    """Left join adding install and maintenance dates by exact machine_id.

    The register grows with the fleet, so no broadcast is forced: adaptive
    execution broadcasts it when its measured size is under the threshold and
    falls back to a sort-merge join beyond it.
    """
    dates = machines.select("machine_id", "install_date", "last_maintenance")
    return df.join(dates, on="machine_id", how="left")


DASHBOARD_COLUMNS = [c for c in HOURLY_COLUMNS if c != "max_power_kw"] + ["install_date", "last_maintenance"]


def dashboard_rows(hourly: DataFrame, machines: DataFrame) -> DataFrame:
    """Hourly metrics with the register's dates, in no order."""
    return enrich_with_register(hourly, machines).select(*DASHBOARD_COLUMNS)


def hourly_dashboard(hourly: DataFrame, machines: DataFrame) -> DataFrame:
    """Hourly metrics with the register's dates, ordered by machine then hour."""
    return dashboard_rows(hourly, machines).orderBy(F.col("machine_id").asc_nulls_last(), F.col("hour_timestamp").asc_nulls_last())


def site_local_hourly_dashboard(readings: DataFrame, machines: DataFrame, sites: DataFrame) -> DataFrame:
    """The hourly dashboard by each site's own local hour, ordered by machine, then by the instant.

    The offset from UTC is part of the key, so an hour that repeats when clocks go back gives two rows.
    Sites without a known zone use UTC.
    """
    zones = sites.select(F.col("site").alias("_site"), "timezone")
    zoned = readings.join(zones, site_key() == F.col("_site"), "left")
    instant = F.col("reading_timestamp")
    local = F.from_utc_timestamp(instant, F.coalesce("timezone", F.lit("UTC")))
    keyed = zoned.withColumns({
        "local_hour": hour_start(local),
        "utc_offset_seconds": ((F.unix_micros(local) - F.unix_micros(instant)) / 1_000_000).cast("int")})
    keys = ["machine_id", "site", "model", "local_hour", "utc_offset_seconds"]
    measures = [c for c in DASHBOARD_COLUMNS if c not in HOURLY_KEYS]
    began = F.unix_seconds("local_hour") - F.col("utc_offset_seconds")
    return (
        enrich_with_register(keyed.groupBy(*keys).agg(*hourly_aggregates()), machines)
        .orderBy(F.col("machine_id").asc_nulls_last(), began.asc_nulls_last())
        .select(*[F.col(c).cast("timestamp_ntz").alias(c) if c == "local_hour" else F.col(c) for c in keys + measures])
    )


def site_key(site_col: str = "site"):
    """Site text with surrounding white space removed; NULL stays NULL."""
    return stripped(F.col(site_col))


def machine_daily_summary(readings: DataFrame) -> DataFrame:
    """Per machine and UTC day: readings, availability, error readings, glitches and temperature.

    One map-side-combined aggregate; rows without a time have no day and are left out, and a
    NULL machine_id is a machine of its own.
    """
    status = F.col("status")
    return (
        readings.where(F.col("reading_timestamp").isNotNull())
        .groupBy("machine_id", utc_date(F.col("reading_timestamp")).alias("reading_date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            (F.count_if(is_status(status, "running")) * F.lit(100.0) / F.count(F.lit(1))).alias("running_pct"),
            F.count_if(is_status(status, "error")).alias("error_readings"),
            F.count_if(F.col("temperature_c").isNull()).alias("sensor_glitches"),
            F.avg("temperature_c").alias("mean_temp"),
            F.max("temperature_c").alias("max_temp"),
        )
    )


def site_hourly_summary(readings: DataFrame) -> DataFrame:
    """Per trimmed site and UTC hour: machines reporting, readings, mean temperature, error readings."""
    return (
        readings.where(F.col("reading_timestamp").isNotNull())
        .groupBy(site_key().alias("site_key"), hour_start(F.col("reading_timestamp")).alias("hour_timestamp"))
        .agg(
            F.count_distinct("machine_id").alias("machines"),
            F.count(F.lit(1)).alias("readings"),
            F.avg("temperature_c").alias("mean_temp"),
            F.count_if(is_status(F.col("status"), "error")).alias("error_readings"),
        )
    )


def site_daily_availability(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Per trimmed site and local calendar day (the site's own zone, UTC when unknown).

    The site table is a fixed-size catalogue, so it is broadcast.
    """
    zones = sites.select(F.col("site").alias("site_key"), F.col("timezone"))
    keyed = readings.where(F.col("reading_timestamp").isNotNull()).withColumn("site_key", site_key())
    local = F.to_date(F.from_utc_timestamp(F.col("reading_timestamp"), F.coalesce(F.col("timezone"), F.lit("UTC"))))
    return (
        keyed.join(F.broadcast(zones), on="site_key", how="left")
        .groupBy("site_key", local.alias("local_date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            (F.count_if(is_status(F.col("status"), "running")) * F.lit(100.0) / F.count(F.lit(1))).alias("running_pct"),
            F.count_if(is_status(F.col("status"), "error")).alias("error_readings"),
            F.count_distinct("machine_id").alias("machines"),
        )
    )


# Specification SQL (DuckDB over the raw tables) for the hourly layer and site rollups.
HOURLY_METRICS_BODY = """
SELECT machine_id, site, model, date_trunc('hour', reading_timestamp) AS hour_timestamp,
       avg(temperature_c) AS avg_temp_c, min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c,
       avg(vibration_mm_s) AS avg_vibration, max(vibration_mm_s) AS max_vibration,
       avg(power_draw_kw) AS avg_power_kw, max(power_draw_kw) AS max_power_kw,
       avg(throughput_samples_hr)::DOUBLE AS avg_throughput,
       100.0::DOUBLE * count(*) FILTER (WHERE status = 'running') / count(*) AS running_pct,
       count(*) FILTER (WHERE status = 'error') AS error_count,
       count(*) FILTER (WHERE temperature_c IS NULL) AS sensor_glitch_count,
       count(*) AS reading_count
FROM clean_readings
GROUP BY ALL"""

HOURLY_METRICS_LAYER = ("hourly_metrics", HOURLY_METRICS_BODY)

HOURLY_METRICS_SQL = with_layers(CLEAN_READINGS_LAYER, HOURLY_METRICS_LAYER, select="SELECT * FROM hourly_metrics")

HOURLY_DASHBOARD_BODY = """
SELECT h.machine_id, h.site, h.model, h.hour_timestamp, h.avg_temp_c, h.min_temp_c, h.max_temp_c,
       h.avg_vibration, h.max_vibration, h.avg_power_kw, h.avg_throughput, h.running_pct,
       h.error_count, h.sensor_glitch_count, h.reading_count, m.install_date, m.last_maintenance
FROM hourly_metrics h LEFT JOIN clean_machines m ON h.machine_id = m.machine_id"""

HOURLY_DASHBOARD_LAYER = ("hourly_dashboard", HOURLY_DASHBOARD_BODY)

DASHBOARD_LAYERS = (CLEAN_READINGS_LAYER, CLEAN_MACHINES_LAYER, HOURLY_METRICS_LAYER, HOURLY_DASHBOARD_LAYER)

HOURLY_DASHBOARD_SQL = with_layers(*DASHBOARD_LAYERS, select="""
SELECT * FROM hourly_dashboard ORDER BY machine_id NULLS LAST, hour_timestamp NULLS LAST""")

# Current and archived readings together, in place of the current ones.
ALL_READINGS_LAYER = ("raw_telemetry", "SELECT * FROM main.raw_telemetry UNION ALL BY NAME SELECT * FROM main.raw_telemetry_archive")

SITE_LOCAL_HOURLY_DASHBOARD_SQL = with_layers(ALL_READINGS_LAYER, CLEAN_READINGS_LAYER, CLEAN_MACHINES_LAYER, ("zoned", """
SELECT r.*, reading_timestamp AT TIME ZONE 'UTC' AT TIME ZONE coalesce(s.timezone, 'UTC') AS local_time
FROM clean_readings r LEFT JOIN raw_sites s ON s.site = trim(r.site, E' \\t\\n\\r\\v\\f')"""), select="""
SELECT h.*, m.install_date, m.last_maintenance
FROM (SELECT machine_id, site, model, date_trunc('hour', local_time) AS local_hour,
             ((epoch_us(local_time) - epoch_us(reading_timestamp)) // 1000000)::INTEGER AS utc_offset_seconds,
             avg(temperature_c) AS avg_temp_c, min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c,
             avg(vibration_mm_s) AS avg_vibration, max(vibration_mm_s) AS max_vibration, avg(power_draw_kw) AS avg_power_kw,
             avg(throughput_samples_hr)::DOUBLE AS avg_throughput,
             100.0::DOUBLE * count(*) FILTER (WHERE status = 'running') / count(*) AS running_pct,
             count(*) FILTER (WHERE status = 'error') AS error_count,
             count(*) FILTER (WHERE temperature_c IS NULL) AS sensor_glitch_count, count(*) AS reading_count
      FROM zoned GROUP BY ALL) h
LEFT JOIN clean_machines m ON m.machine_id = h.machine_id""")

SITE_HOURLY_SUMMARY_SQL = with_layers(CLEAN_READINGS_LAYER, select="""
SELECT trim(site) AS site_key, date_trunc('hour', reading_timestamp) AS hour_timestamp,
       count(DISTINCT machine_id) AS machines, count(*) AS readings, avg(temperature_c) AS mean_temp,
       count(*) FILTER (WHERE status = 'error') AS error_readings
FROM clean_readings WHERE reading_timestamp IS NOT NULL
GROUP BY ALL""")

SITE_DAILY_AVAILABILITY_SQL = with_layers(CLEAN_READINGS_LAYER, select="""
SELECT site_key, CAST(timezone(coalesce(s.timezone, 'UTC'), timezone('UTC', r.reading_timestamp)) AS DATE) AS local_date,
       count(*) AS readings,
       100.0::DOUBLE * count(*) FILTER (WHERE status = 'running') / count(*) AS running_pct,
       count(*) FILTER (WHERE status = 'error') AS error_readings,
       count(DISTINCT machine_id) AS machines
FROM (SELECT *, trim(site) AS site_key FROM clean_readings WHERE reading_timestamp IS NOT NULL) r
LEFT JOIN raw_sites s ON s.site = r.site_key
GROUP BY ALL""")

MACHINE_DAILY_SUMMARY_SQL = with_layers(CLEAN_READINGS_LAYER, select="""
SELECT machine_id, CAST(reading_timestamp AS DATE) AS reading_date, count(*) AS readings,
       100.0::DOUBLE * count(*) FILTER (WHERE status = 'running') / count(*) AS running_pct,
       count(*) FILTER (WHERE status = 'error') AS error_readings,
       count(*) FILTER (WHERE temperature_c IS NULL) AS sensor_glitches,
       avg(temperature_c) AS mean_temp, max(temperature_c) AS max_temp
FROM clean_readings WHERE reading_timestamp IS NOT NULL
GROUP BY ALL""")
