"""Anomaly detection against each machine's own rolling baseline.

The baseline is the mean of the current reading and the 60 readings before it
(rows, not time, so it reaches across gaps).  A single window partitioned by
machine would put a machine's whole history into one task, and one machine
may hold a large share of all readings.  So machines with at most
``block_rows`` readings take one window per machine, and larger ones are
computed in bounded blocks:

1. Per (machine, hour bucket) row counts give each bucket's offset in the
   machine's order (a small aggregate and a window over buckets).
2. ``row_number`` inside each bucket plus that offset numbers every reading
   of a machine without ever gathering the machine in one task.
3. Rows are cut into blocks of ``block_rows``; the last ``preceding`` rows of
   a block are copied into the next block as context, the rolling window runs
   per (machine, block) and the copies are dropped.  The result equals the
   single-window definition exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.config import AnomalyRules
from assayline.functions.grading import alert_level, is_status
from assayline.functions.sqltext import with_layers
from assayline.operators.cleaning import CLEAN_READINGS_LAYER
from assayline.operators.ordering import hot_positions, key_names, split_hot

# Order of readings within a machine: time, arrival, then every other column.
READING_ORDER = [
    "reading_timestamp", "_ingested_at", "site", "model", "temperature_c", "vibration_mm_s",
    "power_draw_kw", "throughput_samples_hr", "status", "error_code",
]

ANOMALY_FLAG_COLUMNS = [
    "rolling_avg_temp", "rolling_avg_vibration", "is_temp_anomaly",
    "is_vibration_anomaly", "is_error_state", "anomaly_severity",
]


def _ordering() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in READING_ORDER]


def rolling_means(readings: DataFrame, preceding: int = 60, block_rows: int = 1 << 22,
                  bucket_seconds: int = 3600) -> DataFrame:
    """Adds rolling_avg_temp and rolling_avg_vibration over the current row and up to
    ``preceding`` earlier rows of the same machine (NULL machine_id is one machine).

    Machines with at most ``block_rows`` readings use one window per machine;
    larger machines are numbered, cut into blocks with ``preceding`` rows of
    context copied in, and windowed per block.
    """
    if block_rows <= preceding:
        raise ValueError("block_rows must exceed the frame length")
    machine = key_names(["machine_id"])
    tagged, counts, hot = split_hot(readings, ["machine_id"], "reading_timestamp", bucket_seconds, block_rows)

    def means(frame):
        return [F.avg("temperature_c").over(frame).alias("rolling_avg_temp"),
                F.avg("vibration_mm_s").over(frame).alias("rolling_avg_vibration")]

    whole = Window.partitionBy(*machine).orderBy(*_ordering()).rowsBetween(-preceding, 0)
    small = tagged.where(F.col("_hot").isNull()).select(*readings.columns, *means(whole))

    numbered = hot_positions(tagged.where(F.col("_hot").isNotNull()), counts, hot, ["machine_id"], _ordering(), "_idx")
    home = F.floor(F.col("_idx") / F.lit(block_rows))
    spills = F.pmod(F.col("_idx"), F.lit(block_rows)) >= F.lit(block_rows - preceding)
    blocked = numbered.select(
        "*",
        home.alias("_home"),
        F.explode(F.when(spills, F.array(home, home + 1)).otherwise(F.array(home))).alias("_blk"),
    )
    frame = Window.partitionBy(*machine, "_blk").orderBy("_idx").rowsBetween(-preceding, 0)
    big = blocked.select("*", *means(frame)).where(F.col("_blk") == F.col("_home")).select(
        *readings.columns, "rolling_avg_temp", "rolling_avg_vibration")
    return small.unionByName(big)


def rolling_means_single_window(readings: DataFrame, preceding: int = 60) -> DataFrame:
    """The same baseline as one window per machine: simplest plan, one task per machine."""
    frame = Window.partitionBy("machine_id").orderBy(*_ordering()).rowsBetween(-preceding, 0)
    return readings.select(
        "*",
        F.avg("temperature_c").over(frame).alias("rolling_avg_temp"),
        F.avg("vibration_mm_s").over(frame).alias("rolling_avg_vibration"),
    )


def flag_anomalies(with_baseline: DataFrame, rules: AnomalyRules = AnomalyRules()) -> DataFrame:
    """Adds the three flags (never NULL) and their count as anomaly_severity."""
    temp = F.coalesce(F.col("temperature_c") - F.col("rolling_avg_temp") > F.lit(rules.temp_spike_delta), F.lit(False))
    vib = F.coalesce(F.col("vibration_mm_s") > F.col("rolling_avg_vibration") * F.lit(rules.vibration_ratio), F.lit(False))
    err = is_status(F.col("status"), "error")
    return (
        with_baseline
        .withColumn("is_temp_anomaly", temp)
        .withColumn("is_vibration_anomaly", vib)
        .withColumn("is_error_state", err)
        .withColumn("anomaly_severity", (F.col("is_temp_anomaly").cast("int") + F.col("is_vibration_anomaly").cast("int")
                                         + F.col("is_error_state").cast("int")))
    )


def detect_anomalies(readings: DataFrame, rules: AnomalyRules = AnomalyRules(),
                     block_rows: int | None = 1 << 22, bucket_seconds: int = 3600) -> DataFrame:
    """Readings with a temperature that depart from their machine's rolling baseline or are in error.

    Glitched (NULL temperature) readings leave before the window, so they enter
    neither baseline.  ``block_rows=None`` uses one window per machine instead.
    """
    valid = readings.where(F.col("temperature_c").isNotNull())
    if block_rows is None:
        based = rolling_means_single_window(valid, rules.preceding_rows)
    else:
        based = rolling_means(valid, rules.preceding_rows, block_rows, bucket_seconds)
    columns = readings.columns + ANOMALY_FLAG_COLUMNS
    return flag_anomalies(based, rules).where(F.col("anomaly_severity") > 0).select(*columns)


EVENT_COLUMNS = [
    "machine_id", "site", "reading_timestamp", "temperature_c", "vibration_mm_s", "status",
    "error_code", "error_description", "is_temp_anomaly", "is_vibration_anomaly",
    "is_error_state", "anomaly_severity", "alert_level",
]


def describe_errors(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Adds error_description by exact code match.  The code catalogue is fixed-size, so broadcast."""
    catalogue = codes.select(F.col("code").alias("error_code"), F.col("description").alias("error_description"))
    return df.join(F.broadcast(catalogue), on="error_code", how="left")


def describe_events(anomalies: DataFrame, codes: DataFrame, rules: AnomalyRules = AnomalyRules()) -> DataFrame:
    """Anomalies with error descriptions and alert levels, in no order."""
    return describe_errors(anomalies, codes).withColumn(
        "alert_level", alert_level(F.col("anomaly_severity"), rules)).select(*EVENT_COLUMNS)


def anomaly_events(anomalies: DataFrame, codes: DataFrame, rules: AnomalyRules = AnomalyRules()) -> DataFrame:
    """Anomaly feed with descriptions and alert levels, newest first.

    The flagged rows are a small share of all readings but come out of the
    rolling window over all of them.  A round-robin exchange first stores them
    as shuffle output, so the global sort samples that output instead of
    running the window a second time for its range boundaries.
    """
    staged = anomalies.repartition(int(anomalies.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return describe_events(staged, codes, rules).orderBy(F.col("reading_timestamp").desc_nulls_last())


def anomaly_rate_by_model(readings: DataFrame, anomalies: DataFrame, rules: AnomalyRules = AnomalyRules()) -> DataFrame:
    """Per model: usable readings, anomalies, critical anomalies and their share.

    Both sides are aggregated per model before the join, so only one row per
    model crosses the shuffle; the join is null-safe because NULL is a model.
    """
    usable = readings.where(F.col("temperature_c").isNotNull()).groupBy("model").agg(F.count(F.lit(1)).alias("readings"))
    flagged = anomalies.groupBy(F.col("model").alias("_model")).agg(
        F.count(F.lit(1)).alias("anomalies"),
        F.count_if(F.col("anomaly_severity") >= rules.critical_at).alias("critical"),
    )
    joined = usable.join(flagged, usable["model"].eqNullSafe(flagged["_model"]), "left")
    return joined.select(
        "model", "readings",
        F.coalesce(F.col("anomalies"), F.lit(0)).alias("anomalies"),
        F.coalesce(F.col("critical"), F.lit(0)).alias("critical"),
        (F.coalesce(F.col("anomalies"), F.lit(0)) / F.col("readings")).alias("anomaly_rate"),
    )


def top_anomalous_machines(events: DataFrame, k: int = 10) -> DataFrame:
    """The k machines with the most anomaly events (a top-k report)."""
    per_machine = events.where(F.col("machine_id").isNotNull()).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("alert_level") == "critical").alias("critical_events"),
    )
    order = [F.col("events").desc(), F.col("critical_events").desc(), F.col("machine_id").asc()]
    top = per_machine.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "machine_id", "events", "critical_events",
    )


def score_readings(readings: DataFrame, rules: AnomalyRules = AnomalyRules(),
                   block_rows: int = 1 << 22) -> DataFrame:
    """Every reading with its ``anomaly_severity``; glitched readings (no baseline) score 0."""
    valid = readings.where(F.col("temperature_c").isNotNull())
    scored = flag_anomalies(rolling_means(valid, rules.preceding_rows, block_rows), rules)
    glitched = readings.where(F.col("temperature_c").isNull()).withColumn("anomaly_severity", F.lit(0))
    return scored.select(*readings.columns, "anomaly_severity").unionByName(glitched)


# Specification SQL (DuckDB over the raw tables): the baseline as one plain window per machine.
DETECT_ANOMALIES_BODY = """
SELECT machine_id, site, model, reading_timestamp, temperature_c, vibration_mm_s, power_draw_kw,
       throughput_samples_hr, status, error_code, _ingested_at, rolling_avg_temp, rolling_avg_vibration,
       is_temp_anomaly, is_vibration_anomaly, is_error_state,
       (is_temp_anomaly::INT + is_vibration_anomaly::INT + is_error_state::INT) AS anomaly_severity
FROM (
    SELECT *, coalesce(temperature_c - rolling_avg_temp > 10, false) AS is_temp_anomaly,
              coalesce(vibration_mm_s > 2 * rolling_avg_vibration, false) AS is_vibration_anomaly,
              coalesce(status = 'error', false) AS is_error_state
    FROM (
        SELECT *, avg(temperature_c) OVER w AS rolling_avg_temp, avg(vibration_mm_s) OVER w AS rolling_avg_vibration
        FROM clean_readings WHERE temperature_c IS NOT NULL
        WINDOW w AS (PARTITION BY machine_id
                     ORDER BY reading_timestamp NULLS LAST, _ingested_at NULLS LAST, site NULLS LAST,
                              model NULLS LAST, temperature_c NULLS LAST, vibration_mm_s NULLS LAST,
                              power_draw_kw NULLS LAST, throughput_samples_hr NULLS LAST, status NULLS LAST,
                              error_code NULLS LAST
                     ROWS BETWEEN 60 PRECEDING AND CURRENT ROW)))
WHERE is_temp_anomaly OR is_vibration_anomaly OR is_error_state"""

ANOMALY_EVENTS_BODY = """
SELECT a.machine_id, a.site, a.reading_timestamp, a.temperature_c, a.vibration_mm_s, a.status, a.error_code,
       c.description AS error_description, a.is_temp_anomaly, a.is_vibration_anomaly, a.is_error_state,
       a.anomaly_severity,
       CASE WHEN a.anomaly_severity >= 2 THEN 'critical' WHEN a.anomaly_severity = 1 THEN 'warning' ELSE 'info' END
           AS alert_level
FROM detect_anomalies a LEFT JOIN raw_error_codes c ON c.code = a.error_code"""

ANOMALY_LAYERS = (CLEAN_READINGS_LAYER, ("detect_anomalies", DETECT_ANOMALIES_BODY))
EVENT_LAYERS = ANOMALY_LAYERS + (("anomaly_events", ANOMALY_EVENTS_BODY),)

DETECT_ANOMALIES_SQL = with_layers(*ANOMALY_LAYERS, select="SELECT * FROM detect_anomalies")

ANOMALY_EVENTS_SQL = with_layers(*EVENT_LAYERS, select="""
SELECT * FROM anomaly_events ORDER BY reading_timestamp DESC NULLS LAST""")

ANOMALY_RATE_BY_MODEL_SQL = with_layers(*ANOMALY_LAYERS, select="""
SELECT u.model, u.readings, coalesce(a.anomalies, 0) AS anomalies, coalesce(a.critical, 0) AS critical,
       coalesce(a.anomalies, 0)::DOUBLE / u.readings AS anomaly_rate
FROM (SELECT model, count(*) AS readings FROM clean_readings WHERE temperature_c IS NOT NULL GROUP BY model) u
LEFT JOIN (SELECT model, count(*) AS anomalies, count(*) FILTER (WHERE anomaly_severity >= 2) AS critical
           FROM detect_anomalies GROUP BY model) a ON a.model IS NOT DISTINCT FROM u.model""")

TOP_ANOMALOUS_MACHINES_SQL = with_layers(*EVENT_LAYERS, select="""
SELECT (row_number() OVER (ORDER BY events DESC, critical_events DESC, machine_id))::INT AS rank,
       machine_id, events, critical_events
FROM (SELECT machine_id, count(*) AS events, count(*) FILTER (WHERE alert_level = 'critical') AS critical_events
      FROM anomaly_events WHERE machine_id IS NOT NULL GROUP BY machine_id)
ORDER BY events DESC, critical_events DESC, machine_id
LIMIT 10""")
