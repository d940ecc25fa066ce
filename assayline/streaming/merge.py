"""Incremental maintenance of the stored hourly table from arriving batches of readings.

The stored state holds mergeable partial aggregates per hourly group (sums,
counts, minima, maxima), so a batch is folded in by re-aggregating the state
with the batch's partials: a late reading updates its old hour and never adds
a second row for a group.  State is kept per day, and a batch writes new
versions of only the days that it touches; a small table names the current
version of each day.  The keys of applied batches are logged last: batches in
the log are skipped, so applying a batch twice (as after a failure) changes
nothing, and what a failed attempt wrote is replaced by the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from assayline.functions.grading import is_status
from assayline.functions.times import hour_start
from assayline.operators.cleaning import clean_readings
from assayline.operators.rollups import HOURLY_COLUMNS, HOURLY_KEYS
from assayline.schemas import RAW_TELEMETRY

VERSION = "version"
DAY_FILES = 16              # files that a day is written in, at most


def partial_hourly(readings: DataFrame) -> DataFrame:
    """Mergeable partial aggregates per hourly group of clean readings."""
    t, v, p, q = (F.col(c) for c in ("temperature_c", "vibration_mm_s", "power_draw_kw", "throughput_samples_hr"))
    return readings.groupBy(
        "machine_id", "site", "model", hour_start(F.col("reading_timestamp")).alias("hour_timestamp"),
    ).agg(
        F.sum(t).alias("sum_t"), F.count(t).alias("n_t"), F.min(t).alias("min_t"), F.max(t).alias("max_t"),
        F.sum(v).alias("sum_v"), F.count(v).alias("n_v"), F.max(v).alias("max_v"),
        F.sum(p).alias("sum_p"), F.count(p).alias("n_p"), F.max(p).alias("max_p"),
        F.sum(q.cast("double")).alias("sum_q"), F.count(q).alias("n_q"),
        F.count_if(is_status(F.col("status"), "running")).alias("n_running"),
        F.count_if(is_status(F.col("status"), "error")).alias("n_error"),
        F.count_if(t.isNull()).alias("n_glitch"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def combine(partials: DataFrame) -> DataFrame:
    """Merges partial aggregates of the same group (NULL keys group like values)."""
    sums = ["sum_t", "n_t", "sum_v", "n_v", "sum_p", "n_p", "sum_q", "n_q", "n_running", "n_error", "n_glitch", "n_rows"]
    return partials.groupBy(*HOURLY_KEYS).agg(
        *[F.sum(c).alias(c) for c in sums],
        F.min("min_t").alias("min_t"), F.max("max_t").alias("max_t"),
        F.max("max_v").alias("max_v"), F.max("max_p").alias("max_p"),
    )


def finalize(state: DataFrame) -> DataFrame:
    """Hourly metrics from merged partial aggregates."""
    def mean(s: str, n: str):
        return F.when(F.col(n) > 0, F.col(s) / F.col(n))

    return state.select(
        *HOURLY_KEYS,
        mean("sum_t", "n_t").alias("avg_temp_c"), F.col("min_t").alias("min_temp_c"), F.col("max_t").alias("max_temp_c"),
        mean("sum_v", "n_v").alias("avg_vibration"), F.col("max_v").alias("max_vibration"),
        mean("sum_p", "n_p").alias("avg_power_kw"), F.col("max_p").alias("max_power_kw"),
        mean("sum_q", "n_q").alias("avg_throughput"),
        (F.col("n_running") * F.lit(100.0) / F.col("n_rows")).alias("running_pct"),
        F.col("n_error").alias("error_count"), F.col("n_glitch").alias("sensor_glitch_count"),
        F.col("n_rows").alias("reading_count"),
    ).select(*HOURLY_COLUMNS)


def applied_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """Keys of all applied batches with the version that each came in with, or None before the first."""
    try:
        return spark.read.parquet(f"{table}/applied")
    except AnalysisException:
        return None


def current_version(spark: SparkSession, table: str) -> int | None:
    log = applied_batches(spark, table)
    return None if log is None else log.agg(F.max(VERSION)).first()[0]


def day_versions(spark: SparkSession, table: str, version: int | None) -> dict[str, int]:
    """Version in which each day of the state was last written; one small row per day."""
    if version is None:
        return {}
    return {r["day"]: r["written"] for r in spark.read.parquet(f"{table}/days/{VERSION}={version}").collect()}


def day_of(hour: Column) -> Column:
    """Name of the day under which an hour is stored."""
    return F.coalesce(F.date_format(hour, "yyyy-MM-dd"), F.lit("untimed"))


def _state(spark: SparkSession, table: str, days: dict[str, int]) -> DataFrame:
    """The stored partial aggregates of the given days; no other day's files are listed or read."""
    if not days:
        return partial_hourly(clean_readings(spark.createDataFrame([], RAW_TELEMETRY)))
    folders = [f"{table}/state/{VERSION}={written}/day={day}" for day, written in sorted(days.items())]
    return spark.read.parquet(*folders)


def apply_batches(spark: SparkSession, table: str, raw: DataFrame, batch_key: str = "batch_key") -> int | None:
    """Folds the raw readings of batches not yet applied into the stored state.

    ``raw`` holds raw readings with a ``batch_key`` column naming the batch of
    each row.  Returns the version now current.
    """
    version = current_version(spark, table)
    fresh = raw
    if version is not None:
        fresh = raw.join(applied_batches(spark, table).select(batch_key), on=batch_key, how="left_anti")
    following = 0 if version is None else version + 1
    arrived_path = f"{table}/arrived/{VERSION}={following}"
    partial_hourly(clean_readings(fresh)).write.mode("overwrite").parquet(arrived_path)
    arrived = spark.read.parquet(arrived_path)
    day = day_of(F.col("hour_timestamp"))
    touched = [r["day"] for r in arrived.select(day.alias("day")).distinct().collect()]
    if not touched:
        return version
    days = day_versions(spark, table, version)
    stored = {d: days[d] for d in touched if d in days}
    merged = combine(arrived.unionByName(_state(spark, table, stored)) if stored else arrived)
    merged.withColumn("day", day).repartition("day", F.pmod(F.xxhash64("machine_id"), F.lit(DAY_FILES))).write.mode(
        "overwrite").partitionBy("day").parquet(f"{table}/state/{VERSION}={following}")
    days |= dict.fromkeys(touched, following)
    spark.createDataFrame(list(days.items()), "day string, written int").coalesce(1).write.mode("overwrite").parquet(
        f"{table}/days/{VERSION}={following}")
    fresh.select(batch_key).distinct().write.mode("overwrite").parquet(f"{table}/applied/{VERSION}={following}")
    return following


def read_hourly_days(spark: SparkSession, table: str, days: dict[str, int]) -> DataFrame:
    """Hourly metrics of the given days, each in the version named beside it."""
    return finalize(_state(spark, table, days))


def read_merged_hourly(spark: SparkSession, table: str) -> DataFrame:
    """The stored hourly table at its current version."""
    return read_hourly_days(spark, table, day_versions(spark, table, current_version(spark, table)))
