"""Equipment health: one grade per machine from its latest hour.

The grade uses fixed thresholds on the machine's latest hour.  Beside it sits a
trailing summary anchored on the fleet-wide latest hour, so a machine that has
been silent keeps its last grade and shows NULL trailing figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.config import HealthRules
from assayline.functions.grading import grade_severity, health_grade
from assayline.functions.times import minus_hours
from assayline.operators.ordering import rank_desc_within
from assayline.operators.rollups import enrich_with_register
from assayline.functions.sqltext import with_layers
from assayline.operators.cleaning import CLEAN_MACHINES_LAYER, CLEAN_READINGS_LAYER
from assayline.operators.rollups import HOURLY_METRICS_LAYER

HEALTH_COLUMNS = [
    "machine_id", "site", "model", "install_date", "last_maintenance",
    "current_temp", "current_vibration", "current_power", "current_throughput",
    "current_availability", "current_errors", "last_reading_time",
    "avg_temp_24h", "max_temp_24h", "avg_vibration_24h", "avg_power_24h",
    "avg_availability_24h", "total_errors_24h", "total_glitches_24h", "health_status",
]


def _usable(hourly: DataFrame) -> DataFrame:
    return hourly.where(F.col("machine_id").isNotNull() & F.col("hour_timestamp").isNotNull())


def latest_bucket(hourly: DataFrame) -> DataFrame:
    """Each machine's hourly rows at its latest hour; ties (a site or model change) are kept."""
    latest_first = Window.partitionBy("machine_id").orderBy(F.col("hour_timestamp").desc())
    return hourly.withColumn("_r", F.rank().over(latest_first)).where(F.col("_r") == 1).drop("_r")


def trailing_summary(hourly: DataFrame, hours: int = 24, latest_hour: Column | None = None) -> DataFrame:
    """Per machine over the hours at or after the fleet-wide latest hour minus ``hours``.

    The latest hour is an uncorrelated scalar subquery evaluated once by Spark; give it if ``hourly``
    does not hold the whole fleet.
    """
    if latest_hour is None:
        latest_hour = hourly.select(F.max("hour_timestamp")).scalar()
    anchor = minus_hours(latest_hour, hours)
    return (
        hourly.where(F.col("hour_timestamp") >= anchor)
        .groupBy("machine_id")
        .agg(
            F.avg("avg_temp_c").alias("avg_temp_24h"),
            F.max("max_temp_c").alias("max_temp_24h"),
            F.avg("avg_vibration").alias("avg_vibration_24h"),
            F.avg("avg_power_kw").alias("avg_power_24h"),
            F.avg("running_pct").alias("avg_availability_24h"),
            F.sum("error_count").alias("total_errors_24h"),
            F.sum("sensor_glitch_count").alias("total_glitches_24h"),
        )
    )


def equipment_health(hourly: DataFrame, machines: DataFrame, rules: HealthRules = HealthRules(),
                     latest_hour: Column | None = None) -> DataFrame:
    """One row per machine (two if its site or model changed within its latest hour);
    ``latest_hour`` as in ``trailing_summary``."""
    usable = _usable(hourly)
    current = latest_bucket(usable).select(
        "machine_id", "site", "model",
        F.col("avg_temp_c").alias("current_temp"),
        F.col("avg_vibration").alias("current_vibration"),
        F.col("avg_power_kw").alias("current_power"),
        F.col("avg_throughput").alias("current_throughput"),
        F.col("running_pct").alias("current_availability"),
        F.col("error_count").alias("current_errors"),
        F.col("hour_timestamp").alias("last_reading_time"),
    )
    summary = trailing_summary(usable, rules.trailing_hours, latest_hour)
    graded = (
        enrich_with_register(current.join(summary, on="machine_id", how="left"), machines)
        .withColumn("health_status", health_grade(
            F.col("current_errors"), F.col("current_temp"), F.col("current_vibration"),
            F.col("current_availability"), rules))
    )
    return graded.select(*HEALTH_COLUMNS)


def attention_list(health: DataFrame) -> DataFrame:
    """Health rows not graded healthy, critical first, then by machine, site and model."""
    return (
        health.where(F.col("health_status").isin("critical", "warning"))
        .select("machine_id", "site", "model", "health_status", "current_temp",
                "current_vibration", "current_availability", "current_errors", "last_reading_time")
        .orderBy(grade_severity(F.col("health_status")).desc(), "machine_id", "site", "model")
    )


def health_history(hourly: DataFrame, rules: HealthRules = HealthRules()) -> DataFrame:
    """Every hourly row graded with the health rules."""
    return _usable(hourly).select(
        "machine_id", "site", "model", "hour_timestamp",
        health_grade(F.col("error_count"), F.col("avg_temp_c"), F.col("avg_vibration"),
                     F.col("running_pct"), rules).alias("health_status"),
    )


def health_transitions(history: DataFrame) -> DataFrame:
    """Hours at which a machine's grade (most severe of the hour's rows) changed."""
    per_hour = (
        history.groupBy("machine_id", "hour_timestamp")
        .agg(F.max(grade_severity(F.col("health_status"))).alias("_sev"))
        .withColumn("new_status", F.element_at(F.array(F.lit("healthy"), F.lit("warning"), F.lit("critical")),
                                               F.col("_sev") + 1))
    )
    in_time = Window.partitionBy("machine_id").orderBy("hour_timestamp")
    return (
        per_hour.withColumn("previous_status", F.lag("new_status").over(in_time))
        .where(F.col("previous_status").isNotNull() & (F.col("previous_status") != F.col("new_status")))
        .select("machine_id", "hour_timestamp", "previous_status", "new_status")
    )


def site_health_summary(health: DataFrame) -> DataFrame:
    """Per site as reported: machines graded, how many at each grade, and mean trailing availability."""
    grade = F.col("health_status")
    return health.groupBy("site").agg(
        F.count(F.lit(1)).alias("machines"),
        F.count_if(grade == "healthy").alias("healthy"),
        F.count_if(grade == "warning").alias("warning"),
        F.count_if(grade == "critical").alias("critical"),
        F.avg("avg_availability_24h").alias("mean_availability_24h"),
    )


def availability_rank_within_site(health: DataFrame) -> DataFrame:
    """Machines of each site ranked by trailing availability, highest first, NULL last.

    Rows are ranked within narrow ranges of availability, so a site holding most
    of the fleet is still ranked by many tasks.
    """
    rows = health.select("site", "machine_id", "model", "avg_availability_24h")
    return rank_desc_within(rows, "site", "avg_availability_24h", "site_rank")


# Specification SQL (DuckDB over the raw tables) for the health mart and its views.
EQUIPMENT_HEALTH_BODY = """
SELECT l.machine_id, l.site, l.model, m.install_date, m.last_maintenance,
       l.avg_temp_c AS current_temp, l.avg_vibration AS current_vibration, l.avg_power_kw AS current_power,
       l.avg_throughput AS current_throughput, l.running_pct AS current_availability,
       l.error_count AS current_errors, l.hour_timestamp AS last_reading_time,
       s.avg_temp_24h, s.max_temp_24h, s.avg_vibration_24h, s.avg_power_24h, s.avg_availability_24h,
       s.total_errors_24h, s.total_glitches_24h,
       CASE WHEN l.error_count > 0 THEN 'critical'
            WHEN l.avg_temp_c > 85 THEN 'critical'
            WHEN l.avg_temp_c > 75 THEN 'warning'
            WHEN l.avg_vibration > 5 THEN 'warning'
            WHEN l.running_pct < 80 THEN 'warning'
            ELSE 'healthy' END AS health_status
FROM (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY machine_id ORDER BY hour_timestamp DESC) AS r
                     FROM hourly_metrics WHERE machine_id IS NOT NULL AND hour_timestamp IS NOT NULL)
      WHERE r = 1) l
LEFT JOIN (
    SELECT machine_id, avg(avg_temp_c) AS avg_temp_24h, max(max_temp_c) AS max_temp_24h,
           avg(avg_vibration) AS avg_vibration_24h, avg(avg_power_kw) AS avg_power_24h,
           avg(running_pct) AS avg_availability_24h, sum(error_count)::BIGINT AS total_errors_24h,
           sum(sensor_glitch_count)::BIGINT AS total_glitches_24h
    FROM hourly_metrics
    WHERE machine_id IS NOT NULL AND hour_timestamp >=
          (SELECT max(hour_timestamp) FROM hourly_metrics WHERE machine_id IS NOT NULL) - INTERVAL 24 HOUR
    GROUP BY machine_id) s ON s.machine_id = l.machine_id
LEFT JOIN clean_machines m ON m.machine_id = l.machine_id"""

HEALTH_LAYERS = (CLEAN_READINGS_LAYER, CLEAN_MACHINES_LAYER, HOURLY_METRICS_LAYER,
                 ("equipment_health", EQUIPMENT_HEALTH_BODY))

EQUIPMENT_HEALTH_SQL = with_layers(*HEALTH_LAYERS, select="SELECT * FROM equipment_health")

ATTENTION_LIST_SQL = with_layers(*HEALTH_LAYERS, select="""
SELECT machine_id, site, model, health_status, current_temp, current_vibration, current_availability,
       current_errors, last_reading_time
FROM equipment_health WHERE health_status IN ('critical', 'warning')
ORDER BY CASE health_status WHEN 'critical' THEN 0 ELSE 1 END, machine_id, site, model""")

HEALTH_HISTORY_BODY = """
SELECT machine_id, site, model, hour_timestamp,
       CASE WHEN error_count > 0 THEN 'critical'
            WHEN avg_temp_c > 85 THEN 'critical'
            WHEN avg_temp_c > 75 THEN 'warning'
            WHEN avg_vibration > 5 THEN 'warning'
            WHEN running_pct < 80 THEN 'warning'
            ELSE 'healthy' END AS health_status
FROM hourly_metrics WHERE machine_id IS NOT NULL AND hour_timestamp IS NOT NULL"""

HEALTH_HISTORY_SQL = with_layers(CLEAN_READINGS_LAYER, HOURLY_METRICS_LAYER, ("health_history", HEALTH_HISTORY_BODY),
                                 select="SELECT * FROM health_history")

HEALTH_TRANSITIONS_SQL = with_layers(CLEAN_READINGS_LAYER, HOURLY_METRICS_LAYER, ("health_history", HEALTH_HISTORY_BODY),
                                     select="""
SELECT machine_id, hour_timestamp, previous_status, new_status FROM (
    SELECT machine_id, hour_timestamp, new_status,
           lag(new_status) OVER (PARTITION BY machine_id ORDER BY hour_timestamp) AS previous_status
    FROM (SELECT machine_id, hour_timestamp,
                 CASE max(CASE health_status WHEN 'critical' THEN 2 WHEN 'warning' THEN 1 ELSE 0 END)
                     WHEN 2 THEN 'critical' WHEN 1 THEN 'warning' ELSE 'healthy' END AS new_status
          FROM health_history GROUP BY machine_id, hour_timestamp))
WHERE previous_status IS NOT NULL AND previous_status <> new_status""")

AVAILABILITY_RANK_WITHIN_SITE_SQL = with_layers(*HEALTH_LAYERS, select="""
SELECT site, machine_id, model, avg_availability_24h,
       rank() OVER (PARTITION BY site ORDER BY avg_availability_24h DESC NULLS LAST)::INT AS site_rank
FROM equipment_health""")

SITE_HEALTH_SUMMARY_SQL = with_layers(*HEALTH_LAYERS, select="""
SELECT site, count(*) AS machines, count(*) FILTER (WHERE health_status = 'healthy') AS healthy,
       count(*) FILTER (WHERE health_status = 'warning') AS warning,
       count(*) FILTER (WHERE health_status = 'critical') AS critical,
       avg(avg_availability_24h) AS mean_availability_24h
FROM equipment_health GROUP BY site""")
