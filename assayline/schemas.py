"""Declared schemas of the raw tables and of the files they are loaded from."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One reading as a device delivers it (the JSON line, before the load stamp).
READING_FIELDS = [
    StructField("timestamp", StringType()),
    StructField("machine_id", StringType()),
    StructField("site", StringType()),
    StructField("model", StringType()),
    StructField("temperature_c", DoubleType()),
    StructField("vibration_mm_s", DoubleType()),
    StructField("power_draw_kw", DoubleType()),
    StructField("throughput_samples_hr", LongType()),
    StructField("status", StringType()),
    StructField("error_code", StringType()),
]
READING_FILE = StructType(READING_FIELDS)

INGESTED_AT = StructField("_ingested_at", TimestampType())

RAW_TELEMETRY = StructType(READING_FIELDS + [INGESTED_AT])

MACHINES_FILE = StructType([
    StructField("machine_id", StringType()),
    StructField("site", StringType()),
    StructField("model", StringType()),
    StructField("install_date", StringType()),
    StructField("last_maintenance", StringType()),
])

ERROR_CODES_FILE = StructType([
    StructField("code", StringType()),
    StructField("description", StringType()),
])

SITES_FILE = StructType([
    StructField("site", StringType()),
    StructField("country", StringType()),
    StructField("timezone", StringType()),
])

# Clean readings, as every downstream job sees them.
CLEAN_READINGS = StructType([
    StructField("machine_id", StringType()),
    StructField("site", StringType()),
    StructField("model", StringType()),
    StructField("reading_timestamp", TimestampType()),
    StructField("temperature_c", DoubleType()),
    StructField("vibration_mm_s", DoubleType()),
    StructField("power_draw_kw", DoubleType()),
    StructField("throughput_samples_hr", LongType()),
    StructField("status", StringType()),
    StructField("error_code", StringType()),
    INGESTED_AT,
])

CLEAN_READING_COLUMNS = [f.name for f in CLEAN_READINGS.fields]
RAW_READING_COLUMNS = [f.name for f in RAW_TELEMETRY.fields]
