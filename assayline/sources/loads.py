"""Loading raw inputs into the warehouse's raw tables, with audits and previews."""

from __future__ import annotations

import logging
import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.schemas import ERROR_CODES_FILE, MACHINES_FILE, SITES_FILE
from assayline.sources.files import read_lookup, read_readings, replace_table, stamp_ingest_time
from assayline.sources.tables import scan_table, table_path

log = logging.getLogger(__name__)

# Input file names under a source root, and the raw table each one loads.
SOURCE_FILES = {
    "readings": ("telemetry.jsonl", "raw_telemetry"),
    "machines": ("machines.json", "raw_machines"),
    "error_codes": ("error_codes.json", "raw_error_codes"),
    "sites": ("sites.json", "raw_sites"),
}

LOOKUP_SCHEMAS = {
    "machines": MACHINES_FILE,
    "error_codes": ERROR_CODES_FILE,
    "sites": SITES_FILE,
}


def _count_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return scan_table(spark, root, table).agg(F.count(F.lit(1)).alias("row_count"))


def ingest_readings(spark: SparkSession, source: str, target_root: str) -> DataFrame:
    """Loads newline-delimited JSON readings into ``raw_telemetry`` (replacing it) and
    returns the loaded table.  One load time stamps every row of the run."""
    loaded = stamp_ingest_time(read_readings(spark, source))
    replace_table(loaded, table_path(target_root, "raw_telemetry"))
    table = scan_table(spark, target_root, "raw_telemetry")
    log.info("loaded %d readings from %s", table.count(), source)
    return table


def ingest_lookups(spark: SparkSession, sources: dict[str, str], target_root: str) -> DataFrame:
    """Loads the machine, error-code and site JSON arrays into their raw tables and
    reports each table's row count."""
    counts = None
    for name, path in sources.items():
        table = SOURCE_FILES[name][1]
        replace_table(stamp_ingest_time(read_lookup(spark, path, LOOKUP_SCHEMAS[name])), table_path(target_root, table))
        part = _count_table(spark, target_root, table).select(F.lit(table).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def _readable(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and its first rows can be read; any other trouble is raised."""
    try:
        spark.read.text(path).head(1)
        return True
    except (PySparkException, Py4JJavaError) as error:
        # Errors of tasks come without a class of their own, but name their condition.
        if re.search(r"\[(PATH_NOT_FOUND|FAILED_READ_FILE)\b", str(error)):
            return False
        raise


def choose_root(spark: SparkSession, primary: str, fallback: str) -> tuple[str, str]:
    """The primary root when all four inputs resolve there, else the fallback (which must
    hold all four).  Returns (label, root); never mixes roots."""
    for label, root in (("primary", primary), ("fallback", fallback)):
        if all(_readable(spark, f"{root.rstrip('/')}/{f}") for f, _ in SOURCE_FILES.values()):
            return label, root
    raise FileNotFoundError("neither source root holds all four inputs")


def load_from_primary_or_fallback(spark: SparkSession, primary: str, fallback: str, target_root: str) -> DataFrame:
    """Loads all four inputs from one root and reports the root used and rows loaded."""
    label, root = choose_root(spark, primary, fallback)
    base = root.rstrip("/")
    ingest_readings(spark, f"{base}/{SOURCE_FILES['readings'][0]}", target_root)
    ingest_lookups(spark, {k: f"{base}/{SOURCE_FILES[k][0]}" for k in LOOKUP_SCHEMAS}, target_root)
    report = None
    for name, (_, table) in SOURCE_FILES.items():
        part = _count_table(spark, target_root, table).select(
            F.lit(name).alias("input_name"), F.lit(label).alias("source_root"), "row_count")
        report = part if report is None else report.unionByName(part)
    return report


def load_audit(spark: SparkSession, root: str, tables=("raw_telemetry", "raw_machines", "raw_error_codes", "raw_sites")) -> DataFrame:
    """Row count of each raw table (Parquet footers answer a bare count)."""
    audit = None
    for t in tables:
        part = _count_table(spark, root, t).select(F.lit(t).alias("table_name"), "row_count")
        audit = part if audit is None else audit.unionByName(part)
    return audit


def preview(raw: DataFrame, n: int = 1) -> DataFrame:
    """A stable sample of ``n`` rows: first by arrival, then by the reading's text and values."""
    order = [F.col("_ingested_at").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in (
            "machine_id", "timestamp", "status", "error_code", "temperature_c",
            "vibration_mm_s", "power_draw_kw", "throughput_samples_hr")
    ]
    return raw.orderBy(*order).limit(n)


# Specification SQL (DuckDB over the raw tables) for the audit and the preview.
LOAD_AUDIT_SQL = """
SELECT 'raw_telemetry' AS table_name, count(*) AS row_count FROM raw_telemetry
UNION ALL SELECT 'raw_machines', count(*) FROM raw_machines
UNION ALL SELECT 'raw_error_codes', count(*) FROM raw_error_codes
UNION ALL SELECT 'raw_sites', count(*) FROM raw_sites"""

PREVIEW_READING_SQL = """
SELECT * REPLACE (timezone('UTC', _ingested_at) AS _ingested_at) FROM raw_telemetry
ORDER BY _ingested_at NULLS LAST, machine_id NULLS LAST, "timestamp" NULLS LAST, status NULLS LAST,
         error_code NULLS LAST, temperature_c NULLS LAST, vibration_mm_s NULLS LAST, power_draw_kw NULLS LAST,
         throughput_samples_hr NULLS LAST
LIMIT 1"""
