"""What is due for service, and how machines behave before an incident."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.grading import grade_severity, is_status
from assayline.functions.sqltext import with_layers
from assayline.functions.times import hour_start, minus_hours, utc_date
from assayline.operators.cleaning import CLEAN_READINGS_LAYER
from assayline.operators.health import HEALTH_LAYERS
from assayline.operators.rollups import HOURLY_METRICS_LAYER

LOOKBACK_HOURS = 6          # before an incident's hour that count as leading up to it

# Hourly metric and the name of its change before incidents.
CHANGES = {
    "avg_temp_c": "temp_change", "avg_vibration": "vibration_change", "avg_power_kw": "power_change",
    "avg_throughput": "throughput_change", "running_pct": "running_pct_change",
}

# Measure and the name of the effect that a service had on it.
EFFECTS = {"temperature_c": "temp_effect", "vibration_mm_s": "vibration_effect", "power_draw_kw": "power_effect"}


@dataclass(frozen=True)
class ServicePeriods:
    """Two stretches of readings; machines serviced between the end of one and the start of the other are compared."""

    archive_from: str = "2026-03-23"
    archive_to: str = "2026-04-06"
    current_from: str = "2026-05-04"


def register_date(text: Column) -> Column:
    """A register date written yyyy-MM-dd or dd/MM/yyyy; NULL for other text."""
    day_first = F.regexp_replace(text, r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$2-$1")
    return F.when(day_first.rlike(r"^\d{4}-\d{2}-\d{2}$"), day_first.try_cast("date"))


def maintenance_due(machines: DataFrame, intervals: DataFrame, readings: DataFrame, health: DataFrame) -> DataFrame:
    """Machines of the register whose last service is longer ago than their model allows.

    ``machines`` is the raw register.  Today is the date of the fleet's latest reading; a machine that
    was never serviced counts from its installation.  The grade is the machine's worst.
    """
    today = utc_date(readings.where("machine_id IS NOT NULL").select(F.max("reading_timestamp")).scalar())
    worst = health.groupBy("machine_id").agg(F.max_by("health_status", grade_severity(F.col("health_status"))).alias("health_status"))
    dated = machines.select("machine_id", "site", "model", register_date(F.col("last_maintenance")).alias("last_maintenance"),
                            register_date(F.col("install_date")).alias("_installed"))
    age = F.date_diff(today, F.coalesce("last_maintenance", "_installed")).cast("long")
    return (
        dated.join(intervals.select("model", "interval_days"), on="model")
        .withColumn("days_since_service", age)
        .where(F.col("days_since_service") > F.col("interval_days"))
        .join(worst, on="machine_id", how="left")
        .select("machine_id", "site", "model", "last_maintenance", "interval_days", "days_since_service", "health_status")
    )


def maintenance_effect(current: DataFrame, archived: DataFrame, machines: DataFrame,
                       periods: ServicePeriods = ServicePeriods()) -> DataFrame:
    """What a service changed in a machine's running temperature, vibration and power.

    ``current`` and ``archived`` are clean readings, ``machines`` is the raw register.  A machine's change is its
    current mean less its archived one; the effect is that change less the mean change of registered machines
    without a service since before the archived readings, which takes out the season.
    """
    both = current.withColumn("_now", F.lit(True)).unionByName(archived.withColumn("_now", F.lit(False)))
    now, then = F.col("_now"), ~F.col("_now")
    changes = both.where(is_status(F.col("status"), "running")).groupBy("machine_id").agg(
        (F.bool_or(now) & F.bool_or(then)).alias("_both"),
        *((F.avg(F.when(now, F.col(c))) - F.avg(F.when(then, F.col(c)))).alias(c) for c in EFFECTS))
    served = F.col("last_maintenance")
    register = machines.select("machine_id", "model", register_date(served).alias("last_maintenance"))
    compared = register.join(changes.where("_both"), "machine_id")
    archive_from, archive_to, current_from = (F.lit(day).cast("date") for day in (
        periods.archive_from, periods.archive_to, periods.current_from))
    controls = compared.where(served.isNull() | (served < archive_from))
    usual = controls.select(F.struct(*(F.avg(c).alias(c) for c in EFFECTS))).scalar()
    return compared.where((served >= archive_to) & (served < current_from)).withColumn("_usual", usual).select(
        "machine_id", "model", "last_maintenance", *((F.col(c) - F.col(f"_usual.{c}")).alias(name) for c, name in EFFECTS.items()))


def _undisturbed(hourly: DataFrame, incidents: DataFrame) -> DataFrame:
    """Hourly rows that overlap no incident of their machine.

    Incidents and hours are merged in time order: an hour is disturbed if the latest end among the
    incidents that started before the hour's end lies after its start.
    """
    end = F.coalesce("end_ts", F.timestamp_micros(F.lit((1 << 63) - 1)))
    starts = incidents.select("machine_id", F.col("start_ts").alias("_at"), F.lit(1).alias("_kind"), end.alias("_end"))
    hours = hourly.withColumns({"_at": minus_hours(F.col("hour_timestamp"), -1), "_kind": F.lit(0)})
    before = Window.partitionBy("machine_id").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    merged = hours.unionByName(starts, allowMissingColumns=True).withColumn("_last", F.max("_end").over(before))
    return merged.where((F.col("_kind") == 0) & ~F.coalesce(F.col("_last") > F.col("hour_timestamp"), F.lit(False))).select(
        *hourly.columns)


def incident_precursors(hourly: DataFrame, incidents: DataFrame, lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Per incident type, how the hours before an incident differ from the machine's usual hours.

    Only hours outside all incidents count.  Each incident's change is the mean of the hours before it
    less the mean of the machine's hours that lead up to nothing; the changes are averaged per type.
    """
    rows = hourly.where("machine_id IS NOT NULL AND hour_timestamp IS NOT NULL").select("machine_id", "hour_timestamp", *CHANGES)
    calm = _undisturbed(rows, incidents)
    cases = incidents.groupBy("machine_id", "incident_type", hour_start(F.col("start_ts")).alias("_start")).agg(
        F.count(F.lit(1)).alias("_n"))
    hours_before = F.transform(F.sequence(F.lit(1), F.lit(lookback_hours)), lambda h: F.col("_start") - F.make_dt_interval(hours=h))
    leading = cases.withColumn("hour_timestamp", F.explode(hours_before))
    before = leading.join(calm, on=["machine_id", "hour_timestamp"]).groupBy("machine_id", "incident_type", "_start").agg(
        F.lit(True).alias("_before"), *(F.avg(c).alias(f"_before_{c}") for c in CHANGES))
    usual = calm.join(leading, on=["machine_id", "hour_timestamp"], how="left_anti").groupBy("machine_id").agg(
        F.lit(True).alias("_usual"), *(F.avg(c).alias(f"_usual_{c}") for c in CHANGES))
    compared = cases.join(before, on=["machine_id", "incident_type", "_start"], how="left").join(usual, on="machine_id", how="left")

    def mean_change(metric: str) -> Column:
        change = F.col(f"_before_{metric}") - F.col(f"_usual_{metric}")
        return F.try_divide(F.sum(change * F.col("_n")), F.sum(F.when(change.isNotNull(), F.col("_n"))))

    both = F.col("_before") & F.col("_usual")
    return compared.groupBy("incident_type").agg(
        F.sum("_n").alias("incidents"), F.sum(F.when(both, F.col("_n")).otherwise(0)).alias("compared"),
        *(mean_change(metric).alias(name) for metric, name in CHANGES.items()))


# Specification SQL (DuckDB over the raw tables).
MAINTENANCE_DUE_SQL = with_layers(*HEALTH_LAYERS, select="""
SELECT machine_id, site, model, last_maintenance, interval_days, days_since_service,
       (SELECT CASE max(CASE health_status WHEN 'critical' THEN 2 WHEN 'warning' THEN 1 ELSE 0 END)
                    WHEN 2 THEN 'critical' WHEN 1 THEN 'warning' WHEN 0 THEN 'healthy' END
        FROM equipment_health h WHERE h.machine_id = d.machine_id) AS health_status
FROM (SELECT m.machine_id, m.site, m.model, m.last_maintenance, i.interval_days,
             date_diff('day', coalesce(m.last_maintenance, m.installed),
                       (SELECT max(hour_timestamp)::DATE FROM hourly_metrics WHERE machine_id IS NOT NULL)) AS days_since_service
      FROM (SELECT machine_id, site, model,
                   coalesce(try_strptime(last_maintenance, '%Y-%m-%d'), try_strptime(last_maintenance, '%d/%m/%Y'))::DATE AS last_maintenance,
                   coalesce(try_strptime(install_date, '%Y-%m-%d'), try_strptime(install_date, '%d/%m/%Y'))::DATE AS installed
            FROM raw_machines) m
      JOIN maintenance_intervals i ON i.model = m.model) d
WHERE days_since_service > interval_days""")

MAINTENANCE_EFFECT_SQL = with_layers(
    CLEAN_READINGS_LAYER,
    ("clean_archive", CLEAN_READINGS_LAYER[1].replace("raw_telemetry", "raw_telemetry_archive")),
    ("changes", f"""
SELECT m.machine_id, m.model,
       coalesce(try_strptime(m.last_maintenance, '%Y-%m-%d'), try_strptime(m.last_maintenance, '%d/%m/%Y'))::DATE AS last_maintenance,
       {', '.join(f'c.{x} - a.{x} AS {x}' for x in EFFECTS)}
FROM raw_machines m
JOIN (SELECT machine_id, {', '.join(f'avg({x}) AS {x}' for x in EFFECTS)} FROM clean_readings
      WHERE status = 'running' GROUP BY machine_id) c ON c.machine_id = m.machine_id
JOIN (SELECT machine_id, {', '.join(f'avg({x}) AS {x}' for x in EFFECTS)} FROM clean_archive
      WHERE status = 'running' GROUP BY machine_id) a ON a.machine_id = m.machine_id"""),
    select=f"""
SELECT machine_id, model, last_maintenance,
       {', '.join(f"""{x} - (SELECT avg({x}) FROM changes WHERE last_maintenance IS NULL OR last_maintenance < DATE '2026-03-23') AS {name}"""
                  for x, name in EFFECTS.items())}
FROM changes WHERE last_maintenance >= DATE '2026-04-06' AND last_maintenance < DATE '2026-05-04'""")

INCIDENT_PRECURSORS_SQL = with_layers(
    CLEAN_READINGS_LAYER, HOURLY_METRICS_LAYER,
    ("cases", """
SELECT row_number() OVER () AS id, machine_id, incident_type, start_ts::TIMESTAMP AS start_ts, end_ts::TIMESTAMP AS end_ts
FROM incidents"""),
    ("calm", """
SELECT * FROM hourly_metrics h
WHERE hour_timestamp IS NOT NULL AND machine_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM cases c WHERE c.machine_id = h.machine_id AND c.start_ts < h.hour_timestamp + INTERVAL 1 HOUR
                            AND (c.end_ts IS NULL OR c.end_ts > h.hour_timestamp))"""),
    ("hours_before", f"""
SELECT c.id, h.* FROM cases c JOIN calm h ON h.machine_id = c.machine_id AND h.hour_timestamp < date_trunc('hour', c.start_ts)
    AND h.hour_timestamp >= date_trunc('hour', c.start_ts) - INTERVAL {LOOKBACK_HOURS} HOUR"""),
    ("before", f"SELECT id, {', '.join(f'avg({c}) AS {c}' for c in CHANGES)} FROM hours_before GROUP BY id"),
    ("usual", f"""
SELECT machine_id, {', '.join(f'avg({c}) AS {c}' for c in CHANGES)} FROM calm
WHERE (machine_id, hour_timestamp) NOT IN (SELECT (machine_id, hour_timestamp) FROM hours_before) GROUP BY machine_id"""),
    select=f"""
SELECT c.incident_type, count(*) AS incidents, count(*) FILTER (WHERE b.id IS NOT NULL AND u.machine_id IS NOT NULL) AS compared,
       {', '.join(f'avg(b.{c} - u.{c}) AS {name}' for c, name in CHANGES.items())}
FROM cases c LEFT JOIN before b ON b.id = c.id LEFT JOIN usual u ON u.machine_id = c.machine_id GROUP BY c.incident_type""")
