"""Data checks and validation.

Each check counts its violations; a check passes when the count is zero.  All
checks of one relation run in a single aggregate pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.config import ACCEPTED_STATUSES, HEALTH_GRADES
from assayline.functions.times import parse_event_time
from assayline.functions.sqltext import with_layers
from assayline.operators.cleaning import parsed_time_sql
from assayline.operators.health import HEALTH_LAYERS


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` seen more than once, with their counts."""
    return df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their counts."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values)).groupBy(column).count()


REPORT_COLUMNS = ["check_name", "relation", "column_name", "failures", "passed"]


def quality_report(readings: DataFrame, health: DataFrame) -> DataFrame:
    """The six declared checks; one row per check with its failure count."""
    status = F.col("status")
    on_readings = readings.agg(
        F.count_if(F.col("machine_id").isNull()).alias("a"),
        F.count_if(F.col("reading_timestamp").isNull()).alias("b"),
        F.count_distinct(F.when(~status.isin(*ACCEPTED_STATUSES), status)).alias("c"),
    )
    grade = F.col("health_status")
    dup_ids = check_unique(health, "machine_id").agg(F.count(F.lit(1)).alias("d"))
    on_health = health.agg(
        F.count_if(F.col("machine_id").isNull()).alias("e"),
        F.count_distinct(F.when(~grade.isin(*HEALTH_GRADES), grade)).alias("f"),
    )
    specs = {
        "a": ("readings_machine_id_not_null", "clean_readings", "machine_id"),
        "b": ("readings_timestamp_not_null", "clean_readings", "reading_timestamp"),
        "c": ("readings_status_accepted", "clean_readings", "status"),
        "d": ("health_machine_id_unique", "equipment_health", "machine_id"),
        "e": ("health_machine_id_not_null", "equipment_health", "machine_id"),
        "f": ("health_status_accepted", "equipment_health", "health_status"),
    }

    def as_rows(one_row: DataFrame) -> DataFrame:
        checks = [
            F.struct(F.lit(specs[k][0]).alias("check_name"), F.lit(specs[k][1]).alias("relation"),
                     F.lit(specs[k][2]).alias("column_name"), F.col(k).cast("bigint").alias("failures"))
            for k in one_row.columns
        ]
        return one_row.select(F.inline(F.array(*checks)))

    report = as_rows(on_readings).unionByName(as_rows(dup_ids)).unionByName(as_rows(on_health))
    return report.withColumn("passed", F.col("failures") == 0)


def reject_reason():
    """The first validation rule a raw reading breaks, in rule order; NULL when none."""
    machine = F.col("machine_id")
    text = F.col("timestamp")
    status = F.col("status")
    return (
        F.when(machine.isNull() | machine.rlike(r"^\s*$"), "missing_machine_id")
        .when(text.isNull(), "missing_timestamp")
        .when(parse_event_time(text).isNull(), "bad_timestamp")
        .when(status.isNotNull() & ~status.isin(*ACCEPTED_STATUSES), "bad_status")
    )


def validate_readings(raw: DataFrame) -> DataFrame:
    """Every raw reading with the first rule it breaks (NULL when valid)."""
    return raw.withColumn("reject_reason", reject_reason())


# Specification SQL (DuckDB over the raw tables) for the checks and the validation rules.
QUALITY_REPORT_SQL = with_layers(*HEALTH_LAYERS, select="""
SELECT check_name, relation, column_name, failures, failures = 0 AS passed FROM (
    SELECT 'readings_machine_id_not_null' AS check_name, 'clean_readings' AS relation, 'machine_id' AS column_name,
           (SELECT count(*) FROM clean_readings WHERE machine_id IS NULL) AS failures
    UNION ALL SELECT 'readings_timestamp_not_null', 'clean_readings', 'reading_timestamp',
           (SELECT count(*) FROM clean_readings WHERE reading_timestamp IS NULL)
    UNION ALL SELECT 'readings_status_accepted', 'clean_readings', 'status',
           (SELECT count(DISTINCT status) FROM clean_readings
            WHERE status NOT IN ('running', 'idle', 'calibrating', 'error', 'warning'))
    UNION ALL SELECT 'health_machine_id_unique', 'equipment_health', 'machine_id',
           (SELECT count(*) FROM (SELECT machine_id FROM equipment_health WHERE machine_id IS NOT NULL
                                  GROUP BY machine_id HAVING count(*) > 1))
    UNION ALL SELECT 'health_machine_id_not_null', 'equipment_health', 'machine_id',
           (SELECT count(*) FROM equipment_health WHERE machine_id IS NULL)
    UNION ALL SELECT 'health_status_accepted', 'equipment_health', 'health_status',
           (SELECT count(DISTINCT health_status) FROM equipment_health
            WHERE health_status NOT IN ('healthy', 'warning', 'critical')))""")

VALIDATE_READINGS_SQL = f"""
SELECT *,
       CASE WHEN machine_id IS NULL OR regexp_full_match(machine_id, '\\s*') THEN 'missing_machine_id'
            WHEN "timestamp" IS NULL THEN 'missing_timestamp'
            WHEN ({parsed_time_sql('"timestamp"')}) IS NULL THEN 'bad_timestamp'
            WHEN status IS NOT NULL AND status NOT IN ('running', 'idle', 'calibrating', 'error', 'warning')
                THEN 'bad_status'
       END AS reject_reason
FROM (SELECT * REPLACE (timezone('UTC', _ingested_at) AS _ingested_at) FROM raw_telemetry)"""
