"""Temperature quantiles over any range of days, and lasting changes of a machine's level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.times import hour_start, utc_date

SKETCH_SIZE = 1_000         # keeps ranks right to about 0.3 % of the readings
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# What counts as noise in each metric.
NOISE = {"temperature_c": 1.5, "vibration_mm_s": 0.3, "power_draw_kw": 0.5}
LEVEL_HOURS = 24            # hours that a level is taken from
ALARM = 5.0                 # sum of excess deviations, in units of noise, that tells a shift


def daily_temperature_sketches(readings: DataFrame) -> DataFrame:
    """One mergeable quantile sketch of the temperatures per machine and UTC day, with their number."""
    usable = readings.where("machine_id IS NOT NULL AND reading_timestamp IS NOT NULL AND temperature_c IS NOT NULL")
    return usable.groupBy("machine_id", utc_date(F.col("reading_timestamp")).alias("usage_date")).agg(
        F.count("*").alias("readings"), F.kll_sketch_agg_double("temperature_c", SKETCH_SIZE).alias("sketch"))


def period_quantiles(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Quantiles of the ``days`` days up to each day on which a machine has readings, from the daily sketches alone."""
    ahead = sketches.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    merged = ahead.groupBy("machine_id", F.date_add("usage_date", F.col("ahead")).alias("last_day")).agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"), F.min("ahead").alias("nearest"))
    return merged.where("nearest = 0").select("machine_id", "last_day", "readings", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()))


def find_shifts(values: np.ndarray, noise: float) -> list[tuple[int, float, float]]:
    """Places at which a series moved to a new lasting level, with the levels before and after.

    Two running sums collect how far values lie above and below the level, less one unit of noise each.  When one passes the
    alarm, the shift began after that sum was last zero, and the next ``LEVEL_HOURS`` values give the new level.
    """
    found, start = [], LEVEL_HOURS
    if len(values) < LEVEL_HOURS:
        return found
    level = float(np.median(values[:LEVEL_HOURS]))
    while True:
        sums, began, shift = [0.0, 0.0], [start, start], None
        for at in range(start, len(values)):
            away = (values[at] - level) / noise
            for side, excess in enumerate((away - 1, -away - 1)):
                sums[side] = max(0.0, sums[side] + excess)
                if sums[side] == 0:
                    began[side] = at + 1
            if max(sums) > ALARM:
                shift = began[int(sums[1] > ALARM)]
                break
        if shift is None or shift + LEVEL_HOURS > len(values):
            return found
        before, level = level, float(np.median(values[shift:shift + LEVEL_HOURS]))
        if abs(level - before) > noise:
            found.append((shift, before, level))
        start = shift + LEVEL_HOURS


def lasting_shifts(readings: DataFrame) -> DataFrame:
    """Hours at which a machine's temperature, vibration or power moved to a new lasting level.

    Readings are averaged per machine and UTC hour first; missing hours are skipped.  A task then holds one machine's hours.
    """
    hourly = readings.where("machine_id IS NOT NULL AND reading_timestamp IS NOT NULL").groupBy(
        "machine_id", hour_start(F.col("reading_timestamp")).alias("hour")).agg(*(F.avg(m).alias(m) for m in NOISE))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour")
        found = []
        for metric, noise in NOISE.items():
            known = rows[rows[metric].notna()]
            for at, before, after in find_shifts(known[metric].to_numpy(), noise):
                found.append((rows["machine_id"].iloc[0], metric, known["hour"].iloc[at], before, after))
        return pd.DataFrame(found, columns=["machine_id", "metric", "shift_hour", "level_before", "level_after"])

    return hourly.groupBy("machine_id").applyInPandas(
        search, "machine_id string, metric string, shift_hour timestamp, level_before double, level_after double")
