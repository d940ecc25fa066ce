"""Fleet panels: filters, counts, means, trends and snapshots over the marts.

Each panel is a function of a mart and the user's choices.  A choice of
``None`` means everything; an empty list selects nothing.  Filters are plain
column predicates, so they reach the Parquet scan of a stored mart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from assayline.functions.sqltext import with_layers
from assayline.operators.anomalies import EVENT_LAYERS
from assayline.operators.health import HEALTH_LAYERS
from assayline.operators.rollups import DASHBOARD_LAYERS


def chosen(column: str, values: Sequence[str] | None) -> Column:
    """Exact-text membership; ``None`` keeps all rows, an empty list none."""
    if values is None:
        return F.lit(True)
    if len(values) == 0:
        return F.lit(False)
    return F.coalesce(F.col(column).isin(*values), F.lit(False))


def _keep(df: DataFrame, column: str, values) -> DataFrame:
    if isinstance(values, DataFrame):
        # A long choice list arrives as a one-column DataFrame: filter by semi join.
        return df.join(values.select(F.col(values.columns[0]).alias(column)).distinct(), on=column, how="left_semi")
    return df.where(chosen(column, values))


def filter_fleet(df: DataFrame, machines=None, sites=None) -> DataFrame:
    """Rows whose machine_id is among ``machines`` and whose site is among ``sites``.

    Each choice is ``None`` (everything), a list of exact values (an empty list
    selects nothing), or a one-column DataFrame of values for long lists.
    """
    return _keep(_keep(df, "machine_id", machines), "site", sites)


def fleet_overview(health: DataFrame, machines=None, sites=None) -> DataFrame:
    """Total, healthy, warning and critical counts; zeros, never NULL, when nothing is chosen."""
    status = F.col("health_status")
    return filter_fleet(health, machines, sites).agg(
        F.count(F.lit(1)).alias("total_machines"),
        F.count_if(status == "healthy").alias("healthy_count"),
        F.count_if(status == "warning").alias("warning_count"),
        F.count_if(status == "critical").alias("critical_count"),
    )


def anomaly_count(events: DataFrame, machines=None) -> DataFrame:
    """Number of anomaly events of the chosen machines; the site choice does not apply."""
    return _keep(events, "machine_id", machines).agg(F.count(F.lit(1)).alias("anomaly_events"))


def mean_throughput(hourly: DataFrame, machines=None, sites=None) -> DataFrame:
    """Per machine, the unweighted mean of hourly mean throughput."""
    return filter_fleet(hourly, machines, sites).groupBy("machine_id").agg(
        F.avg("avg_throughput").alias("mean_throughput"))


def mean_availability(hourly: DataFrame, machines=None, sites=None) -> DataFrame:
    """Per machine, the unweighted mean of hourly running percentage."""
    return filter_fleet(hourly, machines, sites).groupBy("machine_id").agg(
        F.avg("running_pct").alias("mean_availability"))


def filter_options(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-NULL values offered as a filter choice."""
    return df.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column)


def status_board(health: DataFrame, machines=None, sites=None) -> DataFrame:
    """One status line per chosen health row, ordered by machine then site."""
    return (
        filter_fleet(health, machines, sites)
        .select("machine_id", "health_status", "site", "current_temp", "current_vibration")
        .orderBy("machine_id", "site")
    )


# Guide lines drawn beside each trend series (None draws no line).
TREND_GUIDES = {
    "avg_temp_c": 80.0,
    "avg_vibration": 5.0,
    "avg_power_kw": None,
}


def trend_series(hourly: DataFrame, metric: str, guide: float | None, machines=None, sites=None) -> DataFrame:
    """Time-ordered hourly series of one metric beside a constant guide value."""
    return (
        filter_fleet(hourly, machines, sites)
        .select(
            "machine_id", "site", "model", "hour_timestamp",
            F.col(metric).alias("value"),
            F.lit(guide).cast("double").alias("guide"),
        )
        .orderBy("hour_timestamp", "machine_id")
    )


def recent_anomalies(events: DataFrame, machines=None, k: int = 50) -> DataFrame:
    """The k newest anomaly events of the chosen machines (a top-k report)."""
    return (
        _keep(events, "machine_id", machines)
        .orderBy(
            F.col("reading_timestamp").desc_nulls_last(),
            F.col("machine_id").asc(),
            F.col("temperature_c").asc_nulls_first(),
            F.col("vibration_mm_s").asc_nulls_first(),
        )
        .limit(k)
        .select("reading_timestamp", "machine_id", "site", "alert_level", "temperature_c",
                "vibration_mm_s", "error_code", "error_description")
    )


def _machine_is(machine_id: str | Column) -> Column:
    target = machine_id if isinstance(machine_id, Column) else F.lit(machine_id)
    return F.col("machine_id") == target


def machine_snapshot(health: DataFrame, machine_id: str | Column) -> DataFrame:
    """The first health row (by site, then model) of one machine."""
    return (
        health.where(_machine_is(machine_id))
        .orderBy("site", "model")
        .limit(1)
        .select("machine_id", "current_temp", "current_vibration", "current_power", "total_errors_24h")
    )


def machine_history(dashboard: DataFrame, machine_id: str | Column) -> DataFrame:
    """Every hourly dashboard row of one machine, whatever sites are chosen, in time order."""
    return dashboard.where(_machine_is(machine_id)).orderBy("hour_timestamp")


def busiest_machine(raw_readings: DataFrame) -> Column:
    """Scalar subquery: the machine_id with the most readings (ties to the smallest id)."""
    return (
        raw_readings.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id").count()
        .orderBy(F.col("count").desc(), F.col("machine_id"))
        .limit(1)
        .select("machine_id")
        .scalar()
    )


def normalize_metrics(hourly: DataFrame, machines=None, sites=None, eps: float = 0.001) -> DataFrame:
    """Scales mean temperature, vibration and power into [0, 1) against each machine's own range."""
    per_machine = Window.partitionBy("machine_id")

    def scaled(c: str) -> Column:
        lo = F.min(c).over(per_machine)
        hi = F.max(c).over(per_machine)
        return (F.col(c) - lo) / (hi - lo + F.lit(eps))

    return filter_fleet(hourly, machines, sites).select(
        "machine_id", "site", "model", "hour_timestamp",
        scaled("avg_temp_c").alias("norm_temp"),
        scaled("avg_vibration").alias("norm_vibration"),
        scaled("avg_power_kw").alias("norm_power"),
    )


# Specification SQL (DuckDB over the raw tables) for the panels, with their default choices.
_HEALTH = HEALTH_LAYERS
_DASH = DASHBOARD_LAYERS

FILTER_FLEET_SQL = with_layers(*_HEALTH, select="""
SELECT * FROM equipment_health
WHERE machine_id IN (SELECT machine_id FROM equipment_health)
  AND site IN ('Redhollow Pit, WA', 'Cinder Flats, SA')""")

FLEET_OVERVIEW_SQL = with_layers(*_HEALTH, select="""
SELECT count(*) AS total_machines,
       count(*) FILTER (WHERE health_status = 'healthy') AS healthy_count,
       count(*) FILTER (WHERE health_status = 'warning') AS warning_count,
       count(*) FILTER (WHERE health_status = 'critical') AS critical_count
FROM equipment_health""")

ANOMALY_COUNT_SQL = with_layers(*_HEALTH, *EVENT_LAYERS, select="""
SELECT count(*) AS anomaly_events FROM anomaly_events
WHERE machine_id IN (SELECT machine_id FROM equipment_health)""")

MEAN_THROUGHPUT_SQL = with_layers(*_DASH, select="""
SELECT machine_id, avg(avg_throughput) AS mean_throughput FROM hourly_dashboard GROUP BY machine_id""")

MEAN_AVAILABILITY_SQL = with_layers(*_DASH, select="""
SELECT machine_id, avg(running_pct) AS mean_availability FROM hourly_dashboard GROUP BY machine_id""")

MACHINE_OPTIONS_SQL = with_layers(*_HEALTH, select="""
SELECT DISTINCT machine_id FROM equipment_health WHERE machine_id IS NOT NULL ORDER BY machine_id""")

SITE_OPTIONS_SQL = with_layers(*_HEALTH, select="""
SELECT DISTINCT site FROM equipment_health WHERE site IS NOT NULL ORDER BY site""")

STATUS_BOARD_SQL = with_layers(*_HEALTH, select="""
SELECT machine_id, health_status, site, current_temp, current_vibration FROM equipment_health
ORDER BY machine_id, site""")


def _trend_sql(metric: str, guide: str) -> str:
    return with_layers(*_DASH, select=f"""
SELECT machine_id, site, model, hour_timestamp, {metric} AS value, {guide}::DOUBLE AS guide
FROM hourly_dashboard ORDER BY hour_timestamp, machine_id""")


TEMPERATURE_TREND_SQL = _trend_sql("avg_temp_c", "80.0")
VIBRATION_TREND_SQL = _trend_sql("avg_vibration", "5.0")
POWER_TREND_SQL = _trend_sql("avg_power_kw", "NULL")

RECENT_ANOMALIES_SQL = with_layers(*_HEALTH, *EVENT_LAYERS, select="""
SELECT reading_timestamp, machine_id, site, alert_level, temperature_c, vibration_mm_s, error_code, error_description
FROM anomaly_events WHERE machine_id IN (SELECT machine_id FROM equipment_health)
ORDER BY reading_timestamp DESC NULLS LAST, machine_id, temperature_c NULLS FIRST, vibration_mm_s NULLS FIRST
LIMIT 50""")

BUSIEST_MACHINE_SQL = """(SELECT machine_id FROM raw_telemetry WHERE machine_id IS NOT NULL
   GROUP BY machine_id ORDER BY count(*) DESC, machine_id LIMIT 1)"""

MACHINE_SNAPSHOT_SQL = with_layers(*_HEALTH, select=f"""
SELECT machine_id, current_temp, current_vibration, current_power, total_errors_24h
FROM equipment_health WHERE machine_id = {BUSIEST_MACHINE_SQL}
ORDER BY site, model LIMIT 1""")

MACHINE_HISTORY_SQL = with_layers(*_DASH, select=f"""
SELECT * FROM hourly_dashboard WHERE machine_id = {BUSIEST_MACHINE_SQL} ORDER BY hour_timestamp""")

NORMALIZE_METRICS_SQL = with_layers(*_DASH, select="""
SELECT machine_id, site, model, hour_timestamp,
       (avg_temp_c - min(avg_temp_c) OVER m) / (max(avg_temp_c) OVER m - min(avg_temp_c) OVER m + 0.001) AS norm_temp,
       (avg_vibration - min(avg_vibration) OVER m) / (max(avg_vibration) OVER m - min(avg_vibration) OVER m + 0.001)
           AS norm_vibration,
       (avg_power_kw - min(avg_power_kw) OVER m) / (max(avg_power_kw) OVER m - min(avg_power_kw) OVER m + 0.001)
           AS norm_power
FROM hourly_dashboard WINDOW m AS (PARTITION BY machine_id)""")
