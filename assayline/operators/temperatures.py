"""Temperature faults that the rolling baseline of single readings misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.sqltext import with_layers
from assayline.functions.times import hour_start
from assayline.operators.cleaning import CLEAN_READINGS_LAYER
from assayline.operators.ordering import BLOCK, join_pieces, mark_pieces
from assayline.operators.rollups import ALL_READINGS_LAYER
from assayline.operators.sequences import UNIQUE_LAYERS

MIN_STUCK_READINGS = 5
OVERHEAT_DELTA = 10.0       # degrees above the mean of the day before
BASELINE_HOURS = 24


def stuck_sensor_runs(unique_readings: DataFrame, min_readings: int = MIN_STUCK_READINGS) -> DataFrame:
    """Maximal runs of at least ``min_readings`` consecutive readings of a machine with exactly one temperature.

    Readings without a temperature neither join nor end a run.
    """
    value = F.when(F.col("temperature_c") == 0, F.lit(0.0)).otherwise(F.col("temperature_c"))   # -0.0 equals 0.0
    measured = unique_readings.where("temperature_c IS NOT NULL").withColumn("temperature_c", value)
    pieces = mark_pieces(measured, "temperature_c").groupBy(BLOCK, "machine_id", "_piece", "_edge", "temperature_c").agg(
        F.min("reading_timestamp").alias("_first"), F.max("reading_timestamp").alias("_last"), F.count(F.lit(1)).alias("_n"))
    long_enough = pieces.where(F.col("_edge") | (F.col("_n") >= min_readings))
    return (
        join_pieces(long_enough, "temperature_c").groupBy("machine_id", "_home", "_run", "temperature_c")
        .agg(F.min("_first").alias("run_start"), F.max("_last").alias("run_end"), F.sum("_n").alias("readings"))
        .where(F.col("readings") >= min_readings)
        .select("machine_id", "run_start", "run_end", "temperature_c", "readings")
    )


def slow_overheat_episodes(readings: DataFrame, delta: float = OVERHEAT_DELTA) -> DataFrame:
    """Runs of hours whose mean temperature exceeds that of the machine's 24 hours before by more than ``delta``.

    Readings are reduced to hours first, so the windows hold at most one row per machine and hour.
    Hours without readings do not end an episode.
    """
    hourly = (
        readings.where("machine_id IS NOT NULL AND reading_timestamp IS NOT NULL AND temperature_c IS NOT NULL")
        .groupBy("machine_id", hour_start(F.col("reading_timestamp")).alias("_hour"))
        .agg(F.avg("temperature_c").alias("_temp"))
        .withColumn("_number", F.floor(F.unix_seconds("_hour") / 3600))
    )
    in_time = Window.partitionBy("machine_id").orderBy("_number")
    rise = F.col("_temp") - F.avg("_temp").over(in_time.rangeBetween(-BASELINE_HOURS, -1))
    graded = hourly.withColumn("_rise", rise).withColumn("_hot", F.coalesce(F.col("_rise") > delta, F.lit(False)))
    runs = graded.withColumn("_run", F.count_if(~F.col("_hot")).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.where("_hot").groupBy("machine_id", "_run").agg(
        F.min("_hour").alias("episode_start"), F.max("_hour").alias("episode_end"), F.count(F.lit(1)).alias("hot_hours"),
        F.max("_temp").alias("peak_temp"), F.max("_rise").alias("peak_rise")).drop("_run")


# Specification SQL (DuckDB over the raw tables).
STUCK_SENSOR_RUNS_SQL = with_layers(ALL_READINGS_LAYER, *UNIQUE_LAYERS, select=f"""
SELECT machine_id, min(reading_timestamp) AS run_start, max(reading_timestamp) AS run_end, temperature_c, count(*) AS readings
FROM (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY reading_timestamp)
                - row_number() OVER (PARTITION BY machine_id, temperature_c ORDER BY reading_timestamp) AS run
      FROM unique_readings WHERE temperature_c IS NOT NULL)
GROUP BY machine_id, temperature_c, run HAVING count(*) >= {MIN_STUCK_READINGS}""")

SLOW_OVERHEAT_EPISODES_SQL = with_layers(CLEAN_READINGS_LAYER, ("hours", """
SELECT machine_id, date_trunc('hour', reading_timestamp) AS h, avg(temperature_c) AS temp FROM clean_readings
WHERE machine_id IS NOT NULL AND reading_timestamp IS NOT NULL AND temperature_c IS NOT NULL GROUP BY ALL"""), ("rises", f"""
SELECT a.machine_id, a.h, a.temp, a.temp - avg(b.temp) AS rise, row_number() OVER (PARTITION BY a.machine_id ORDER BY a.h) AS place
FROM hours a LEFT JOIN hours b ON b.machine_id = a.machine_id AND b.h < a.h AND b.h >= a.h - INTERVAL {BASELINE_HOURS} HOUR
GROUP BY a.machine_id, a.h, a.temp"""), select=f"""
SELECT machine_id, min(h) AS episode_start, max(h) AS episode_end, count(*) AS hot_hours, max(temp) AS peak_temp, max(rise) AS peak_rise
FROM (SELECT *, place - row_number() OVER (PARTITION BY machine_id ORDER BY h) AS run FROM rises WHERE rise > {OVERHEAT_DELTA})
GROUP BY machine_id, run""")
