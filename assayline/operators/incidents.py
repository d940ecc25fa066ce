"""Incident windows joined to readings.

An incident covers ``start_ts <= t < end_ts`` of one machine (a NULL end is
still open).  Joining on machine_id alone would send all of a busy machine's
readings to one task, so each incident is expanded to the UTC days it covers
and the join keys are (machine_id, day): a reading meets each incident in at
most one day, the work spreads over days, and the range test runs after the
equi-join.  Open incidents are bounded by the last reading day (one scalar
subquery), which keeps the expansion finite without dropping any match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.config import AnomalyRules
from assayline.functions.times import hour_number, seconds_between, utc_date
from assayline.functions.sqltext import with_layers
from assayline.operators.anomalies import ANOMALY_LAYERS
from assayline.operators.cleaning import CLEAN_READINGS_LAYER

CONNECTIVITY_LOSS = "connectivity_loss"

_OPEN_END = "9999-12-31 00:00:00"


def _incident_days(incidents: DataFrame, last_day: Column, start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """One row per incident and UTC day its window covers (open windows up to ``last_day``)."""
    first = utc_date(F.col(start))
    last = F.coalesce(utc_date(F.col(end) - F.expr("INTERVAL 1 MICROSECOND")), last_day)
    days = F.when(F.col(end).isNull() | (F.col(end) > F.col(start)),
                  F.when(last >= first, F.sequence(first, last)))
    return incidents.select("*", F.explode(days).alias("_day"))


def readings_in_incidents(readings: DataFrame, incidents: DataFrame, how: str = "inner") -> DataFrame:
    """Joins readings to the incidents of their machine whose window holds the reading time.

    ``how`` is ``inner`` (one row per reading and incident) or ``left_anti``
    (readings inside no incident).  Incident columns are prefixed ``inc_``.
    """
    timed = readings.where(F.col("reading_timestamp").isNotNull())
    last_day = utc_date(timed.select(F.max("reading_timestamp")).scalar())
    windows = _incident_days(
        incidents.select(*[F.col(c).alias(f"inc_{c}") for c in incidents.columns]), last_day,
        "inc_start_ts", "inc_end_ts",
    ).withColumnRenamed("inc_machine_id", "_inc_machine")
    keyed = readings.withColumn("_day", utc_date(F.col("reading_timestamp")))
    cond = (
        (keyed["machine_id"] == windows["_inc_machine"])
        & (keyed["_day"] == windows["_day"])
        & (keyed["reading_timestamp"] >= windows["inc_start_ts"])
        & (windows["inc_end_ts"].isNull() | (keyed["reading_timestamp"] < windows["inc_end_ts"]))
    )
    joined = keyed.join(windows, cond, how)
    if how == "left_anti":
        return joined.drop("_day")
    return joined.drop(keyed["_day"]).drop(windows["_day"]).withColumnRenamed("_inc_machine", "inc_machine_id")


def tag_incidents(readings: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every (reading, incident) pair of the same machine with the reading inside the window,
    with progress = elapsed / duration in seconds (NULL for open incidents)."""
    pairs = readings_in_incidents(readings, incidents, "inner")
    progress = seconds_between(F.col("reading_timestamp"), F.col("inc_start_ts")) / seconds_between(
        F.col("inc_end_ts"), F.col("inc_start_ts"))
    return pairs.select(
        "machine_id", "reading_timestamp", "temperature_c", "vibration_mm_s", "status",
        F.col("inc_incident_id").alias("incident_id"),
        F.col("inc_incident_type").alias("incident_type"),
        progress.alias("progress"),
    )


def outages(incidents: DataFrame) -> DataFrame:
    """Connectivity-loss incidents only."""
    return incidents.where(F.col("incident_type") == CONNECTIVITY_LOSS)


def exclude_outages(readings: DataFrame, incidents: DataFrame) -> DataFrame:
    """Readings outside every connectivity-loss window of their machine."""
    return readings_in_incidents(readings, outages(incidents), "left_anti")


def _per_incident(readings: DataFrame, incidents: DataFrame, aggregates: list) -> DataFrame:
    inside = readings_in_incidents(readings, incidents, "inner").groupBy("inc_incident_id").agg(*aggregates)
    return incidents.join(inside, incidents["incident_id"] == inside["inc_incident_id"], "left").drop("inc_incident_id")


def outage_loss_counts(readings: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per connectivity-loss incident, the readings of its machine inside its window (0 when none)."""
    lost = outages(incidents)
    counted = _per_incident(readings.select("machine_id", "reading_timestamp"), lost,
                            [F.count(F.lit(1)).alias("_n")])
    return counted.select("incident_id", "machine_id", "start_ts", "end_ts",
                          F.coalesce(F.col("_n"), F.lit(0)).alias("readings_inside"))


def incident_impact(scored_readings: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per incident: readings inside, error readings, anomalies, peak temperature, mean vibration.

    ``scored_readings`` are clean readings with ``anomaly_severity`` (0 for
    unflagged and glitched rows), all of them or at least those inside incidents,
    so one interval join serves every figure.
    """
    aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.coalesce(F.col("status") == "error", F.lit(False))).alias("_errors"),
        F.count_if(F.col("anomaly_severity") > 0).alias("_anomalies"),
        F.max("temperature_c").alias("max_temperature"),
        F.avg("vibration_mm_s").alias("mean_vibration"),
    ]
    joined = _per_incident(scored_readings, incidents, aggs)
    return joined.select(
        "incident_id", "machine_id", "incident_type",
        F.coalesce(F.col("_n"), F.lit(0)).alias("readings_inside"),
        F.coalesce(F.col("_errors"), F.lit(0)).alias("error_readings"),
        F.coalesce(F.col("_anomalies"), F.lit(0)).alias("anomalies"),
        "max_temperature", "mean_vibration",
    )


def hours_for_incidents(readings: DataFrame, incidents: DataFrame, preceding: int = AnomalyRules().preceding_rows) -> DataFrame:
    """The hours of each machine (``machine_id``, ``_hour``) whose readings decide how readings inside incidents are scored.

    These are the hours that a window touches, and as many before them as hold ``preceding`` readings with a temperature.
    """
    timed = readings.where("machine_id IS NOT NULL AND reading_timestamp IS NOT NULL")
    counts = timed.groupBy("machine_id", hour_number(F.col("reading_timestamp")).alias("_hour")).agg(
        F.count("temperature_c").alias("_n"), F.lit(False).alias("_inside"))
    latest = hour_number(timed.select(F.max("reading_timestamp")).scalar())
    first, last = hour_number(F.col("start_ts")), F.coalesce(hour_number(F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND")), latest)
    inside = incidents.select("machine_id", F.explode(F.when(last >= first, F.sequence(first, last))).alias("_hour"),
                              F.lit(0).alias("_n"), F.lit(True).alias("_inside"))
    hours = counts.unionByName(inside).groupBy("machine_id", "_hour").agg(F.sum("_n").alias("_n"), F.max("_inside").alias("_inside"))
    from_latest = Window.partitionBy("machine_id").orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, 0)
    summed = hours.withColumn("_since", F.sum("_n").over(from_latest))
    next_inside = F.last(F.when(F.col("_inside"), F.col("_since")), ignorenulls=True).over(from_latest)
    return summed.withColumn("_between", F.col("_since") - F.col("_n") - next_inside).where(
        F.col("_between") < preceding).select("machine_id", "_hour")


def readings_of_hours(readings: DataFrame, hours: DataFrame) -> DataFrame:
    """Readings in the given hours of their machine."""
    return readings.withColumn("_hour", hour_number(F.col("reading_timestamp"))).join(
        hours, ["machine_id", "_hour"], "left_semi").select(*readings.columns)


def incident_detection_rate(impact: DataFrame) -> DataFrame:
    """Per incident type: how many known incidents the anomaly detector caught.

    ``impact`` is the per-incident impact table.  An incident counts as observed
    when readings fall inside its window and as detected when at least one of
    them was flagged; the rate is over observed incidents (NULL when none).
    """
    return impact.groupBy("incident_type").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("readings_inside") > 0).alias("observed"),
        F.count_if(F.col("anomalies") > 0).alias("detected"),
    ).withColumn("detection_rate", F.when(F.col("observed") > 0, F.col("detected") / F.col("observed")))


def merged_incident_windows(incidents: DataFrame) -> DataFrame:
    """Per machine, overlapping or touching windows merged transitively (gaps and islands)."""
    open_end = F.lit(_OPEN_END).cast("timestamp")
    end = F.coalesce(F.col("end_ts"), open_end)
    ordered = Window.partitionBy("machine_id").orderBy("start_ts", F.col("end_ts").asc_nulls_last(), "incident_id")
    reach = F.max("_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts_new = F.when(reach.isNull() | (F.col("start_ts") > reach), 1).otherwise(0)
    grouped = (
        incidents.withColumn("_end", end)
        .withColumn("_new", starts_new)
        .withColumn("_grp", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return grouped.groupBy("machine_id", "_grp").agg(
        F.min("start_ts").alias("window_start"),
        F.max("_end").alias("_last"),
        F.count(F.lit(1)).alias("incidents"),
        F.array_sort(F.collect_set("incident_type")).alias("incident_types"),
    ).select(
        "machine_id", "window_start",
        F.when(F.col("_last") == open_end, F.lit(None).cast("timestamp")).otherwise(F.col("_last")).alias("window_end"),
        "incidents", "incident_types",
    )


def incident_overlap_depth(incidents: DataFrame, machines: DataFrame) -> DataFrame:
    """Per site, the stretches of time in which some number of its machines were in an incident together.

    One row per ``site`` and maximal stretch with one depth above zero: ``from_ts``, ``to_ts`` (NULL while open) and
    ``machines``.  Overlapping incidents of a machine count once; machines missing from the register share the NULL site.
    """
    lasting = merged_incident_windows(incidents.where("end_ts IS NULL OR end_ts > start_ts"))
    sites = machines.groupBy("machine_id").agg(F.min("site").alias("site"))
    changes = lasting.join(sites, "machine_id", "left").select("site", F.explode(F.array(
        F.struct(F.col("window_start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("window_end").alias("at"), F.lit(-1).alias("step")))).alias("c"))
    # Where as many machines leave as enter, the depth stays and the stretch goes on.
    steps = changes.where("c.at IS NOT NULL").groupBy("site", "c.at").agg(F.sum("c.step").alias("step")).where("step <> 0")
    in_time = Window.partitionBy("site").orderBy("at")
    return steps.select("site", F.col("at").alias("from_ts"), F.lead("at").over(in_time).alias("to_ts"),
                        F.sum("step").over(in_time).alias("machines")).where("machines > 0")


# Specification SQL (DuckDB over the raw tables): plain range joins on machine_id.
INCIDENT_WINDOWS_LAYER = ("incident_windows", """
SELECT incident_id, machine_id, incident_type, timezone('UTC', start_ts) AS start_ts,
       timezone('UTC', end_ts) AS end_ts, error_code
FROM incidents""")

_INSIDE = """r.machine_id = i.machine_id AND r.reading_timestamp >= i.start_ts
             AND (i.end_ts IS NULL OR r.reading_timestamp < i.end_ts)"""

TAG_INCIDENTS_SQL = with_layers(CLEAN_READINGS_LAYER, INCIDENT_WINDOWS_LAYER, select=f"""
SELECT r.machine_id, r.reading_timestamp, r.temperature_c, r.vibration_mm_s, r.status, i.incident_id, i.incident_type,
       (epoch_us(r.reading_timestamp) - epoch_us(i.start_ts)) / (epoch_us(i.end_ts) - epoch_us(i.start_ts))::DOUBLE
           AS progress
FROM clean_readings r JOIN incident_windows i ON {_INSIDE}""")

EXCLUDE_OUTAGES_SQL = with_layers(CLEAN_READINGS_LAYER, INCIDENT_WINDOWS_LAYER, select=f"""
SELECT * FROM clean_readings r
WHERE NOT EXISTS (SELECT 1 FROM incident_windows i
                  WHERE i.incident_type = 'connectivity_loss' AND {_INSIDE})""")

OUTAGE_LOSS_COUNTS_SQL = with_layers(CLEAN_READINGS_LAYER, INCIDENT_WINDOWS_LAYER, select=f"""
SELECT i.incident_id, i.machine_id, i.start_ts, i.end_ts, count(r.machine_id) AS readings_inside
FROM incident_windows i LEFT JOIN clean_readings r ON {_INSIDE}
WHERE i.incident_type = 'connectivity_loss'
GROUP BY i.incident_id, i.machine_id, i.start_ts, i.end_ts""")

INCIDENT_IMPACT_SQL = with_layers(*ANOMALY_LAYERS, INCIDENT_WINDOWS_LAYER, select=f"""
SELECT i.incident_id, i.machine_id, i.incident_type,
       coalesce(c.readings_inside, 0) AS readings_inside, coalesce(c.error_readings, 0) AS error_readings,
       coalesce(a.anomalies, 0) AS anomalies, c.max_temperature, c.mean_vibration
FROM incident_windows i
LEFT JOIN (SELECT i.incident_id, count(*) AS readings_inside,
                  count(*) FILTER (WHERE r.status = 'error') AS error_readings,
                  max(r.temperature_c) AS max_temperature, avg(r.vibration_mm_s) AS mean_vibration
           FROM incident_windows i JOIN clean_readings r ON {_INSIDE} GROUP BY i.incident_id) c
       ON c.incident_id = i.incident_id
LEFT JOIN (SELECT i.incident_id, count(*) AS anomalies
           FROM incident_windows i JOIN detect_anomalies r ON {_INSIDE} GROUP BY i.incident_id) a
       ON a.incident_id = i.incident_id""")

MERGED_INCIDENT_WINDOWS_SQL = with_layers(INCIDENT_WINDOWS_LAYER, select="""
SELECT machine_id, min(start_ts) AS window_start,
       CASE WHEN bool_or(end_ts IS NULL) THEN NULL ELSE max(end_ts) END AS window_end,
       count(*) AS incidents, list_sort(list(DISTINCT incident_type)) AS incident_types
FROM (SELECT *, sum(CASE WHEN reach IS NULL OR start_ts > reach THEN 1 ELSE 0 END)
                    OVER (PARTITION BY machine_id ORDER BY start_ts, end_ts NULLS LAST, incident_id
                          ROWS UNBOUNDED PRECEDING) AS grp
      FROM (SELECT *, max(coalesce(end_ts, TIMESTAMP '9999-12-31')) OVER (
                          PARTITION BY machine_id ORDER BY start_ts, end_ts NULLS LAST, incident_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
            FROM incident_windows))
GROUP BY machine_id, grp""")

INCIDENT_DETECTION_RATE_SQL = f"""
SELECT incident_type, count(*) AS incidents, count(*) FILTER (WHERE readings_inside > 0) AS observed,
       count(*) FILTER (WHERE anomalies > 0) AS detected,
       CASE WHEN count(*) FILTER (WHERE readings_inside > 0) > 0
            THEN (count(*) FILTER (WHERE anomalies > 0))::DOUBLE / count(*) FILTER (WHERE readings_inside > 0) END
           AS detection_rate
FROM ({INCIDENT_IMPACT_SQL}) GROUP BY incident_type"""


INCIDENT_OVERLAP_DEPTH_SQL = """
WITH affected AS (
    SELECT m.site, i.machine_id, i.start_ts, coalesce(i.end_ts, TIMESTAMP '9999-01-01') AS end_ts
    FROM incidents i LEFT JOIN raw_machines m ON m.machine_id = i.machine_id WHERE i.end_ts IS NULL OR i.end_ts > i.start_ts),
times AS (SELECT site, start_ts AS t FROM affected UNION SELECT site, end_ts FROM affected),
depths AS (
    SELECT t.site, t.t, count(DISTINCT a.machine_id) AS machines
    FROM times t LEFT JOIN affected a ON a.site IS NOT DISTINCT FROM t.site AND a.start_ts <= t.t AND t.t < a.end_ts GROUP BY t.site, t.t),
changes AS (
    SELECT * FROM (SELECT *, lag(machines, 1, 0) OVER (PARTITION BY site ORDER BY t) AS before FROM depths) WHERE machines <> before)
SELECT site, t AS from_ts, nullif(to_ts, TIMESTAMP '9999-01-01') AS to_ts, machines
FROM (SELECT *, lead(t) OVER (PARTITION BY site ORDER BY t) AS to_ts FROM changes) WHERE machines > 0"""
