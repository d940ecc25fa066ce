"""Continuously maintained hourly metrics and equipment health.

Each micro-batch is folded into the day-wise state of ``merge``, so a reading that arrives days
late still updates its hour, a batch that is replayed after a stop changes nothing, and nothing
is kept in the memory of the stream.  Health needs two things of that state: each machine's
latest hour, kept in a table of its own because a silent machine's may be long past, and the
hours of the last day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from assayline.config import HealthRules
from assayline.functions.times import minus_hours
from assayline.operators.cleaning import clean_machines
from assayline.operators.health import equipment_health, latest_bucket
from assayline.sources.files import replace_table
from assayline.streaming.merge import (
    VERSION,
    apply_batches,
    day_of,
    day_versions,
    read_hourly_days,
    read_merged_hourly,
)


def read_hourly(spark: SparkSession, table: str) -> DataFrame:
    """The stored hourly table: one row for every (machine, site, model, hour)."""
    return read_merged_hourly(spark, table)


def store_latest_hours(spark: SparkSession, table: str, version: int) -> DataFrame:
    """Writes and returns every machine's rows at its latest hour, as of ``version``.

    Only days written in this version can change them; the rest comes from the version before.
    Without one, as when health is first asked for, all days are read.
    """
    days = day_versions(spark, table, version)
    path = f"{table}/latest/{VERSION}="
    try:
        before = spark.read.parquet(f"{path}{version - 1}")
    except AnalysisException:
        hours = read_hourly_days(spark, table, days)
    else:
        changed = {day: written for day, written in days.items() if written == version}
        hours = before.where(~day_of(F.col("hour_timestamp")).isin(list(changed))).unionByName(
            read_hourly_days(spark, table, changed))
    timed = hours.where(F.col("machine_id").isNotNull() & F.col("hour_timestamp").isNotNull())
    latest_bucket(timed).write.mode("overwrite").parquet(f"{path}{version}")
    return spark.read.parquet(f"{path}{version}")


def hours_for_health(spark: SparkSession, table: str, version: int, rules: HealthRules = HealthRules()) -> DataFrame:
    """The hourly rows that health grades depend on: the fleet's last hours and each machine's latest."""
    latest = store_latest_hours(spark, table, version)
    newest = F.max("hour_timestamp")
    first_day, last_day = latest.agg(day_of(minus_hours(newest, rules.trailing_hours)), day_of(newest)).first()
    recent = {day: written for day, written in day_versions(spark, table, version).items()
              if first_day <= day <= last_day}
    return latest.where(~day_of(F.col("hour_timestamp")).isin(list(recent))).unionByName(
        read_hourly_days(spark, table, recent))


def start_hourly(raw_stream: DataFrame, table: str, checkpoint: str, machines: DataFrame | None = None,
                 health_table: str | None = None) -> StreamingQuery:
    """Starts the hourly maintenance; when ``machines`` and ``health_table`` are given, the
    health table is also replaced after every micro-batch."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = apply_batches(spark, table, batch.withColumn("batch_key", F.lit(batch_id)))
        if health_table is not None and version is not None:
            replace_table(equipment_health(hours_for_health(spark, table, version), clean_machines(machines)),
                          health_table)

    return (
        raw_stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
