"""Job entry points: one function per data product, each ``(spark, root) -> DataFrame``.

``root`` is a folder holding the raw tables as Parquet (raw_telemetry,
raw_machines, raw_error_codes, raw_sites, incidents).  Each job builds one lazy
plan over those tables; the caller decides when to run it.  Panel jobs use
their default choices (all machines, all sites) unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayline.config import run_dir, shared_dir
from assayline.operators import (
    anomalies,
    cleaning,
    fleet,
    health,
    incidents,
    neighbours,
    profiling,
    quality,
    risk,
    rollups,
    sequences,
    temperatures,
    trends,
    upkeep,
    usage,
)
from assayline.plans.inputs import Warehouse
from assayline.sources import files, loads
from assayline.streaming import machine_store

# Two sites used by the fleet filter job's default choice.
EXAMPLE_SITES = ["Redhollow Pit, WA", "Cinder Flats, SA"]


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings with parsed event time and the glitch sentinel nulled."""
    return Warehouse(spark, root).readings


def clean_machines(spark: SparkSession, root: str) -> DataFrame:
    """Typed machine register."""
    return Warehouse(spark, root).machines


def hourly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rollup per machine, site, model and UTC hour."""
    return Warehouse(spark, root).hourly


def detect_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings departing from their machine's rolling baseline, or in error."""
    return Warehouse(spark, root).anomalies


def hourly_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Hourly metrics with install and maintenance dates, ordered by machine and hour."""
    return Warehouse(spark, root).dashboard


def anomaly_events(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly feed with error descriptions and alert levels, newest first."""
    return Warehouse(spark, root).events


def equipment_health(spark: SparkSession, root: str) -> DataFrame:
    """One health grade per machine from its latest hour."""
    return Warehouse(spark, root).health


def attention_list(spark: SparkSession, root: str) -> DataFrame:
    """Machines that need attention now, most severe first."""
    return health.attention_list(Warehouse(spark, root).health)


def deduplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per machine and instant: the earliest-arrived copy."""
    return Warehouse(spark, root).unique_readings


def export_readings_json(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings written as compressed JSON to the shared folder and read back."""
    target = run_dir(spark, "readings-json")
    files.write_json(Warehouse(spark, root).readings, target, compression="gzip")
    return files.read_json_table(spark, target)


def write_readings_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings stored partitioned by UTC date in the shared folder and read back."""
    target = run_dir(spark, "readings-by-date")
    files.write_readings_by_date(Warehouse(spark, root).readings, target)
    return files.read_readings_by_date(spark, target)


def merged_incident_windows(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping or touching incident windows merged per machine."""
    return incidents.merged_incident_windows(Warehouse(spark, root).incidents)


def unregistered_machines(spark: SparkSession, root: str) -> DataFrame:
    """Reporting machines missing from the register."""
    w = Warehouse(spark, root)
    return profiling.unregistered_machines(w.readings, w.raw("raw_machines"))


def silent_register_machines(spark: SparkSession, root: str) -> DataFrame:
    """Registered machines that never reported."""
    w = Warehouse(spark, root)
    return profiling.silent_register_machines(w.raw_telemetry, w.raw("raw_machines"))


def reading_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys delivered more than once and whether the copies disagree."""
    return sequences.reading_key_conflicts(Warehouse(spark, root).readings)


def status_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every status text sent, with counts and acceptance."""
    return profiling.status_profile(Warehouse(spark, root).raw_telemetry)


def late_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Late deliveries and worst delay per machine."""
    return profiling.late_readings_report(Warehouse(spark, root).readings)


def site_daily_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per site and local day: readings, availability, errors, machines."""
    w = Warehouse(spark, root)
    return rollups.site_daily_availability(w.readings, w.sites)


def site_hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per site and UTC hour: machines, readings, mean temperature, errors."""
    return rollups.site_hourly_summary(Warehouse(spark, root).readings)


def error_code_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and fault code: occurrences, machines, description."""
    w = Warehouse(spark, root)
    return profiling.error_code_daily(w.readings, w.error_codes)


def health_history(spark: SparkSession, root: str) -> DataFrame:
    """Every hourly row graded with the health rules."""
    return health.health_history(Warehouse(spark, root).hourly)


def health_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Hours at which a machine's grade changed."""
    return health.health_transitions(health.health_history(Warehouse(spark, root).hourly))


def anomaly_rate_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Share of usable readings flagged, per model."""
    w = Warehouse(spark, root)
    return anomalies.anomaly_rate_by_model(w.readings, w.anomalies)


def top_anomalous_machines(spark: SparkSession, root: str) -> DataFrame:
    """The ten machines with the most anomaly events."""
    return anomalies.top_anomalous_machines(Warehouse(spark, root).unordered_events)


def availability_rank_within_site(spark: SparkSession, root: str) -> DataFrame:
    """Machines ranked within their site by trailing availability."""
    return health.availability_rank_within_site(Warehouse(spark, root).health)


def glitch_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and UTC day, the temperature glitch rate."""
    return profiling.glitch_rate_daily(Warehouse(spark, root).raw_telemetry)


def machine_site_history(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's sites as validity intervals."""
    w = Warehouse(spark, root)
    return sequences.machine_site_history(w.unique_readings, w.machine_sizes)


def filter_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Health rows of all machines at two example sites."""
    return fleet.filter_fleet(Warehouse(spark, root).health, None, EXAMPLE_SITES)


def fleet_overview(spark: SparkSession, root: str) -> DataFrame:
    """Fleet status counts over all machines and sites."""
    return fleet.fleet_overview(Warehouse(spark, root).health)


def anomaly_count(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly events of all graded machines."""
    w = Warehouse(spark, root)
    return fleet.anomaly_count(w.unordered_events, w.reporting_machines)


def mean_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Per machine, the unweighted mean of hourly mean throughput."""
    return fleet.mean_throughput(Warehouse(spark, root).unordered_dashboard)


def mean_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per machine, the unweighted mean of hourly availability."""
    return fleet.mean_availability(Warehouse(spark, root).unordered_dashboard)


def machine_options(spark: SparkSession, root: str) -> DataFrame:
    """Sorted machines offered as filter choices."""
    return fleet.filter_options(Warehouse(spark, root).health, "machine_id")


def site_options(spark: SparkSession, root: str) -> DataFrame:
    """Sorted sites offered as filter choices."""
    return fleet.filter_options(Warehouse(spark, root).health, "site")


def status_board(spark: SparkSession, root: str) -> DataFrame:
    """One status line per machine."""
    return fleet.status_board(Warehouse(spark, root).health)


def tag_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Readings tagged with every incident window they fall in."""
    w = Warehouse(spark, root)
    return incidents.tag_incidents(w.readings, w.incidents)


def exclude_outages(spark: SparkSession, root: str) -> DataFrame:
    """Readings outside connectivity-loss windows."""
    w = Warehouse(spark, root)
    return incidents.exclude_outages(w.readings, w.incidents)


def outage_loss_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings inside each connectivity-loss window."""
    w = Warehouse(spark, root)
    return incidents.outage_loss_counts(w.readings, w.incidents)


def incident_impact(spark: SparkSession, root: str) -> DataFrame:
    """What the readings inside each incident window show."""
    w = Warehouse(spark, root)
    path = run_dir(spark, "near-incidents")
    # Stored, so that Spark knows how few the hours are before it decides how to join them, and parses readings only once more.
    files.replace_table(incidents.hours_for_incidents(w.readings, w.incidents), f"{path}/hours")
    files.replace_table(incidents.readings_of_hours(w.readings, spark.read.parquet(f"{path}/hours")), f"{path}/readings")
    return incidents.incident_impact(anomalies.score_readings(spark.read.parquet(f"{path}/readings")), w.incidents)


def mark_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Running readings in the calibration window marked calibrating."""
    return cleaning.mark_calibration(Warehouse(spark, root).readings)


def conform_measures(spark: SparkSession, root: str) -> DataFrame:
    """Measures floored at zero and rounded to the published precision."""
    return cleaning.conform_measures(Warehouse(spark, root).readings)


def build_machine_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Machine lookup derived from the readings."""
    return cleaning.build_machine_dimension(Warehouse(spark, root).readings)


def silent_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches longer than 15 minutes without readings."""
    w = Warehouse(spark, root)
    return sequences.silent_gaps(w.readings, sizes=w.machine_sizes)


def error_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive error readings per machine."""
    readings = Warehouse(spark, root).readings
    return sequences.error_episodes(sequences.unique_in_blocks(readings, ["status", "error_code"]))


def mean_time_between_failures(spark: SparkSession, root: str) -> DataFrame:
    """Episodes and mean hours between their starts, per machine."""
    return sequences.mean_time_between_failures(error_episodes(spark, root))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each raw table."""
    return loads.load_audit(spark, root)


def preview_reading(spark: SparkSession, root: str) -> DataFrame:
    """One stable sample row of the raw readings."""
    return loads.preview(Warehouse(spark, root).raw_telemetry)


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilds and stores the marts in the shared folder; returns the check report.

    The test tables are deliberately dirty, so this entry returns the report
    instead of failing; ``marts.refresh_marts`` fails by default.
    """
    from assayline.plans.marts import default_target, refresh_marts as refresh

    return refresh(spark, root, default_target(spark, root), fail_on_violation=False)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The six declared checks on clean readings and equipment health."""
    w = Warehouse(spark, root)
    return quality.quality_report(w.readings, w.health)


def validate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings stored as valid or quarantined, each with the first rule it breaks."""
    return files.store_validated(quality.validate_readings(Warehouse(spark, root).raw_telemetry), run_dir(spark, "validated"))


def temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean temperature beside the 80 °C guide."""
    return fleet.trend_series(Warehouse(spark, root).unordered_dashboard, "avg_temp_c", fleet.TREND_GUIDES["avg_temp_c"])


def vibration_trend(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean vibration beside the 5.0 mm/s guide."""
    return fleet.trend_series(Warehouse(spark, root).unordered_dashboard, "avg_vibration", fleet.TREND_GUIDES["avg_vibration"])


def power_trend(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean power, no guide line."""
    return fleet.trend_series(Warehouse(spark, root).unordered_dashboard, "avg_power_kw", fleet.TREND_GUIDES["avg_power_kw"])


def recent_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The 50 newest anomaly events of all graded machines."""
    w = Warehouse(spark, root)
    return fleet.recent_anomalies(w.unordered_events, w.reporting_machines)


def machine_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current figures of the machine with the most readings."""
    w = Warehouse(spark, root)
    busiest = fleet.busiest_machine(w.raw_telemetry)
    return fleet.machine_snapshot(w.health_of(busiest), busiest)


def machine_history(spark: SparkSession, root: str) -> DataFrame:
    """All hourly dashboard rows of the machine with the most readings."""
    w = Warehouse(spark, root)
    return fleet.machine_history(w.unordered_dashboard, fleet.busiest_machine(w.raw_telemetry))


def normalize_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means scaled into [0, 1) per machine."""
    return fleet.normalize_metrics(Warehouse(spark, root).unordered_dashboard)


def ingest_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delivery-delay percentiles per UTC day."""
    return profiling.ingest_latency_quantiles(Warehouse(spark, root).readings)


def temperature_quantiles_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Approximate temperature percentiles per model."""
    return profiling.temperature_quantiles_by_model(Warehouse(spark, root).readings)


def distinct_machines_per_site_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct machines per site and UTC day."""
    return profiling.distinct_machines_per_site_day(Warehouse(spark, root).readings)


def fault_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Sudden-fault risk of every machine-hour, trained on the earlier hours."""
    w = Warehouse(spark, root)
    return risk.fault_risk(w.hourly_stored, w.incidents)


def incident_detection_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of known incidents, per type, that the anomaly detector flagged."""
    return incidents.incident_detection_rate(incident_impact(spark, root))


def site_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """Grade counts and mean trailing availability per site."""
    return health.site_health_summary(Warehouse(spark, root).health)


def machine_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and UTC day: readings, availability, errors, glitches, temperature."""
    return rollups.machine_daily_summary(Warehouse(spark, root).readings)


def maintenance_due(spark: SparkSession, root: str) -> DataFrame:
    """Machines whose last service is longer ago than their model's interval, with their grade."""
    w = Warehouse(spark, root)
    return upkeep.maintenance_due(w.raw("raw_machines"), w.raw("maintenance_intervals"), w.readings, w.health)


def incident_precursors(spark: SparkSession, root: str) -> DataFrame:
    """Per incident type, how the hours before an incident differ from a machine's usual hours."""
    w = Warehouse(spark, root)
    return upkeep.incident_precursors(w.hourly_stored, w.incidents)


def site_local_hourly_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Hourly dashboard of current and archived readings by each site's local hour."""
    w = Warehouse(spark, root)
    return rollups.site_local_hourly_dashboard(cleaning.clean_readings(w.all_raw_telemetry), w.machines, w.sites)


def stuck_sensor_runs(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of current and archived readings that repeat exactly one temperature."""
    readings = cleaning.clean_readings(Warehouse(spark, root).all_raw_telemetry)
    return temperatures.stuck_sensor_runs(sequences.unique_in_blocks(readings, ["temperature_c"]))


def slow_overheat_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Hours far hotter than the machine's day before, joined into episodes."""
    return temperatures.slow_overheat_episodes(Warehouse(spark, root).readings)


def machine_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and UTC day: hours in each status, samples analysed and energy used."""
    w = Warehouse(spark, root)
    return usage.machine_daily_usage(w.unique_readings, sizes=w.machine_sizes)


def production_lost_to_faults(spark: SparkSession, root: str) -> DataFrame:
    """Hours down and samples lost per fault code, costliest first."""
    w = Warehouse(spark, root)
    return usage.production_lost_to_faults(w.unique_readings, w.error_codes, sizes=w.machine_sizes)


def failure_free_time(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the chance of running a number of hours without a fault."""
    readings = Warehouse(spark, root).readings
    return usage.failure_free_time(usage.fault_free_spells(sequences.unique_in_blocks(readings, ["status", "model"])))


def reading_vs_neighbour(spark: SparkSession, root: str) -> DataFrame:
    """Each temperature beside the latest one of another machine at the site."""
    return neighbours.reading_vs_neighbour(Warehouse(spark, root).unique_readings)


def incident_overlap_depth(spark: SparkSession, root: str) -> DataFrame:
    """How many machines of a site were in an incident at the same time, and when."""
    w = Warehouse(spark, root)
    return incidents.incident_overlap_depth(w.incidents, w.machines)


def period_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Temperature quantiles of the week up to each day, from stored daily summaries."""
    w, target = Warehouse(spark, root), run_dir(spark, "temperature-sketches")
    trends.daily_temperature_sketches(w.readings).write.parquet(target)
    return trends.period_quantiles(spark.read.parquet(target))


def lasting_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Hours at which a machine's temperature, vibration or power moved to a new level."""
    return trends.lasting_shifts(Warehouse(spark, root).readings)


def fault_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Which fault code tends to follow which within a day."""
    shared_dir(spark)
    return sequences.fault_sequences(error_episodes(spark, root).checkpoint())


def maintenance_effect(spark: SparkSession, root: str) -> DataFrame:
    """Change in temperature, vibration and power of recently serviced machines against the others."""
    w = Warehouse(spark, root)
    return upkeep.maintenance_effect(w.readings, cleaning.clean_readings(w.raw("raw_telemetry_archive")), w.raw("raw_machines"))


def machine_bucketed_store(spark: SparkSession, root: str) -> DataFrame:
    """Current and archived readings folded, by day of arrival, into one store laid out by machine."""
    target = run_dir(spark, "readings-by-machine")
    machine_store.fold_by_arrival(spark, target, Warehouse(spark, root).all_raw_telemetry)
    return machine_store.read_store(spark, target)
