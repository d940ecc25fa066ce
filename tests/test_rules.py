"""Hand-computed cases for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from assayline.operators.anomalies import anomaly_events, detect_anomalies, rolling_means, rolling_means_single_window
from assayline.operators.cleaning import clean_machines, clean_readings, conform_measures, mark_calibration
from assayline.operators.health import equipment_health, health_transitions, health_history
from assayline.operators.rollups import hourly_metrics
from tests.builders import T0, clean_frame, raw_frame, reading


def test_sentinel_becomes_null_and_counts_as_glitch(spark):
    raw = raw_frame(spark, [
        ("2026-03-07T00:00:00Z", "M-01", "S", "X", -9999.0, 1.0, 1.0, 1, "running", None, T0),
        ("2026-03-07T00:00:30Z", "M-01", "S", "X", None, 1.0, 1.0, 1, "running", None, T0),
        ("2026-03-07T00:01:00Z", "M-01", "S", "X", -9998.0, 1.0, 1.0, 1, "running", None, T0),
    ])
    clean = clean_readings(raw)
    assert [r.temperature_c for r in clean.orderBy("reading_timestamp").collect()] == [None, None, -9998.0]
    h = hourly_metrics(clean).collect()[0]
    assert (h.sensor_glitch_count, h.reading_count) == (2, 3)


def test_time_text_forms(spark):
    texts = ["2026-05-04T10:00:00Z", "2026-05-04T10:00:00.250Z", "2026-05-04T12:00:00+02:00",
             "2026-05-04T10:00:00", "2026-02-30T00:00:00Z", "n/a", "", None, "1970-01-01T00:00:00Z", "2026-05-04"]
    raw = raw_frame(spark, [(t, "M", "S", "X", 1.0, 1.0, 1.0, 1, "running", None, T0) for t in texts])
    got = [r.reading_timestamp for r in clean_readings(raw).collect()]
    assert got == [dt.datetime(2026, 5, 4, 10), dt.datetime(2026, 5, 4, 10, 0, 0, 250000), dt.datetime(2026, 5, 4, 10),
                   dt.datetime(2026, 5, 4, 10), None, None, None, None, dt.datetime(1970, 1, 1), None]


def test_register_dates_only_iso(spark):
    m = spark.createDataFrame([("A", "S", "X", "2025-01-02", "03/04/2025"), ("B", "S", "X", None, "2025-13-01")],
                              "machine_id string, site string, model string, install_date string, last_maintenance string")
    rows = {r.machine_id: r for r in clean_machines(m).collect()}
    assert rows["A"].install_date == dt.date(2025, 1, 2) and rows["A"].last_maintenance is None
    assert rows["B"].install_date is None and rows["B"].last_maintenance is None


def _flags(spark, rows, **kw):
    return detect_anomalies(clean_frame(spark, rows), **kw).orderBy("reading_timestamp").collect()


def test_frame_is_sixty_one_rows_including_current(spark):
    rows = [reading(0, temp=111.0)] + [reading(i, temp=50.0) for i in range(1, 62)]
    based = rolling_means_single_window(clean_frame(spark, rows)).orderBy("reading_timestamp").collect()
    assert based[0].rolling_avg_temp == 111.0
    assert abs(based[60].rolling_avg_temp - 51.0) < 1e-9
    assert based[61].rolling_avg_temp == 50.0


def test_temperature_rule_is_strict_and_one_sided(spark):
    assert _flags(spark, [reading(0, temp=50.0), reading(1, temp=70.0)]) == []
    got = _flags(spark, [reading(0, temp=50.0), reading(1, temp=70.5)])
    assert len(got) == 1 and got[0].is_temp_anomaly and got[0].anomaly_severity == 1
    assert _flags(spark, [reading(0, temp=70.0), reading(1, temp=20.0)]) == []


def test_vibration_rule(spark):
    assert _flags(spark, [reading(0), reading(1), reading(2, vib=4.0)]) == []
    got = _flags(spark, [reading(0), reading(1), reading(2, vib=4.75)])
    assert len(got) == 1 and got[0].is_vibration_anomaly and got[0].anomaly_severity == 1


def test_glitched_error_reading_skips_detection_but_counts_hourly(spark):
    rows = [reading(0, temp=None, status="error", code="E1")]
    assert _flags(spark, rows) == []
    h = hourly_metrics(clean_frame(spark, rows)).collect()[0]
    assert (h.error_count, h.sensor_glitch_count) == (1, 1)


def test_all_three_flags_and_unknown_code(spark):
    rows = [reading(0), reading(1), reading(2, temp=80.0, vib=7.0, status="error", code="ZZZ")]
    codes = spark.createDataFrame([("E101", "Motor")], "code string, description string")
    events = anomaly_events(detect_anomalies(clean_frame(spark, rows)), codes).collect()
    assert len(events) == 1
    e = events[0]
    assert e.anomaly_severity == 3 and e.alert_level == "critical" and e.error_description is None


def test_warning_status_scores_nothing(spark):
    assert _flags(spark, [reading(0, status="warning"), reading(1, status="Error")]) == []


def test_blocked_window_equals_single_window(spark, data_dir):
    from assayline.operators.cleaning import clean_readings as clean
    raw = spark.read.parquet(f"{data_dir}/odd/raw_telemetry.parquet")
    valid = clean(raw).where(F.col("temperature_c").isNotNull())
    cols = valid.columns + ["rolling_avg_temp", "rolling_avg_vibration"]
    small_blocks = rolling_means(valid, 60, block_rows=97, bucket_seconds=600).select(*cols)
    mixed = rolling_means(valid, 60, block_rows=3000, bucket_seconds=600).select(*cols)
    single = rolling_means_single_window(valid, 60).select(*cols)
    a = small_blocks.exceptAll(single).count()
    b = single.exceptAll(small_blocks).count()
    assert (a, b) == (0, 0)
    assert (mixed.exceptAll(single).count(), single.exceptAll(mixed).count()) == (0, 0)


def test_positions_match_row_number_for_hot_and_small_groups(spark, data_dir):
    from pyspark.sql import Window

    from assayline.operators.anomalies import READING_ORDER
    from assayline.operators.cleaning import clean_readings as clean
    from assayline.operators.ordering import position_in_group

    readings = clean(spark.read.parquet(f"{data_dir}/odd/raw_telemetry.parquet"))
    order = [F.col(c).asc_nulls_last() for c in READING_ORDER]
    mixed = position_in_group(readings, ["machine_id"], order, "reading_timestamp", "pos",
                              bucket_seconds=900, hot_rows=3000).drop("_k_machine_id", "_n_machine_id")
    whole = readings.withColumn("pos", F.row_number().over(Window.partitionBy("machine_id").orderBy(*order)) - 1)
    assert mixed.exceptAll(whole).count() == 0 and whole.exceptAll(mixed).count() == 0


def _hour(h, machine="M-01", **kw):
    return reading(None, machine=machine, ts=T0 + dt.timedelta(hours=h), **kw)


def test_trailing_period_covers_twenty_five_hours(spark):
    rows = [_hour(h, temp=float(h)) for h in range(30)]
    machines = spark.createDataFrame([], "machine_id string, site string, model string, install_date date, last_maintenance date")
    h = equipment_health(hourly_metrics(clean_frame(spark, rows)), machines).collect()[0]
    assert h.avg_temp_24h == sum(range(5, 30)) / 25
    assert h.max_temp_24h == 29.0 and h.last_reading_time == T0 + dt.timedelta(hours=29)


def test_silent_machine_keeps_grade_with_null_trailing(spark):
    rows = [_hour(0, machine="OLD", temp=90.0)] + [_hour(h, machine="NEW") for h in range(40)]
    machines = spark.createDataFrame([("OLD", "S", "X", dt.date(2024, 1, 1), None)],
                                     "machine_id string, site string, model string, install_date date, last_maintenance date")
    rows_by = {r.machine_id: r for r in equipment_health(hourly_metrics(clean_frame(spark, rows)), machines).collect()}
    old = rows_by["OLD"]
    assert old.health_status == "critical" and old.total_errors_24h is None and old.avg_temp_24h is None
    assert old.install_date == dt.date(2024, 1, 1) and rows_by["NEW"].install_date is None


def test_site_change_in_last_hour_gives_two_rows(spark):
    rows = [_hour(0, site="A"), reading(None, ts=T0 + dt.timedelta(minutes=30), site="B")]
    machines = spark.createDataFrame([], "machine_id string, site string, model string, install_date date, last_maintenance date")
    assert equipment_health(hourly_metrics(clean_frame(spark, rows)), machines).count() == 2


def test_health_rules_first_match(spark):
    cases = [
        (dict(status="error"), "critical"), (dict(temp=86.0), "critical"), (dict(temp=76.0), "warning"),
        (dict(vib=5.5), "warning"), (dict(status="idle"), "warning"), (dict(temp=None), "healthy"),
        (dict(temp=75.0, vib=5.0), "healthy"),
    ]
    rows = [_hour(0, machine=f"M{i}", **kw) for i, (kw, _) in enumerate(cases)]
    graded = {r.machine_id: r.health_status for r in health_history(hourly_metrics(clean_frame(spark, rows))).collect()}
    assert graded == {f"M{i}": want for i, (_, want) in enumerate(cases)}


def test_transitions_skip_missing_hours(spark):
    rows = [_hour(0), _hour(1, temp=90.0), _hour(5, temp=90.0), _hour(9)]
    got = health_transitions(health_history(hourly_metrics(clean_frame(spark, rows)))).orderBy("hour_timestamp").collect()
    assert [(r.previous_status, r.new_status) for r in got] == [("healthy", "critical"), ("critical", "healthy")]


def test_calibration_window_is_eleven_minutes(spark):
    rows = [reading(None, ts=T0 + dt.timedelta(hours=6, minutes=m, seconds=59)) for m in (10, 11)]
    rows.append(reading(None, ts=T0 + dt.timedelta(hours=7, minutes=5)))
    rows.append(reading(None, ts=T0 + dt.timedelta(hours=12, minutes=5), status="idle"))
    got = mark_calibration(clean_frame(spark, rows)).orderBy("reading_timestamp").collect()
    assert [(r.status, r.throughput_samples_hr) for r in got] == [
        ("calibrating", 0), ("running", 30), ("running", 30), ("idle", 30)]


def test_conform_rounds_half_away_and_is_idempotent(spark):
    rows = [reading(0, temp=2.675, vib=-0.5, power=1.005), reading(1, temp=-3.125, vib=None, power=2.0, thr=-4)]
    once = conform_measures(clean_frame(spark, rows))
    got = once.orderBy("reading_timestamp").collect()
    assert (got[0].temperature_c, got[0].vibration_mm_s, got[0].power_draw_kw) == (2.68, 0.0, 1.01)
    assert (got[1].temperature_c, got[1].vibration_mm_s, got[1].throughput_samples_hr) == (-3.13, None, 0)
    assert conform_measures(once).exceptAll(once).count() == 0


def test_runs_and_previous_rows_agree_on_both_paths(spark, data_dir):
    from pyspark.sql import Window

    from assayline.operators.cleaning import clean_readings as clean
    from assayline.operators.ordering import label_runs, previous_in_group

    readings = clean(spark.read.parquet(f"{data_dir}/odd/raw_telemetry.parquet")).where(
        "machine_id IS NOT NULL AND reading_timestamp IS NOT NULL").select(
        "machine_id", "reading_timestamp", F.trim("site").alias("site_key")).distinct()
    order = [F.col("reading_timestamp").asc_nulls_last()]
    w = Window.partitionBy("machine_id").orderBy(*order)
    want_prev = readings.withColumn("prev_reading_timestamp", F.lag("reading_timestamp").over(w))
    run_sizes = []
    for hot_rows in (1 << 22, 500):
        got = previous_in_group(readings, ["machine_id"], order, "reading_timestamp", ["reading_timestamp"],
                                bucket_seconds=900, hot_rows=hot_rows)
        assert got.exceptAll(want_prev).count() == 0 and want_prev.exceptAll(got).count() == 0
        runs = label_runs(readings, ["machine_id"], order, "reading_timestamp", "site_key",
                          bucket_seconds=900, hot_rows=hot_rows)
        run_sizes.append(sorted((r.machine_id, r.site_key or "", r["count"])
                                for r in runs.groupBy("machine_id", "site_key", "_run").count().collect()))
    assert run_sizes[0] == run_sizes[1]


def test_fleet_choices(spark):
    from assayline.operators.fleet import anomaly_count, filter_fleet, fleet_overview

    health = spark.createDataFrame(
        [("A", "North Pit, WA", "healthy"), ("B", "North Pit, WA ", "critical"), ("C", "South", "warning")],
        "machine_id string, site string, health_status string")
    assert filter_fleet(health, None, ["North Pit, WA"]).count() == 1
    assert filter_fleet(health, [], None).count() == 0
    ids = spark.createDataFrame([("B",), ("C",), ("C",)], "id string")
    assert sorted(r.machine_id for r in filter_fleet(health, ids).collect()) == ["B", "C"]
    empty = fleet_overview(health, [], []).first()
    assert tuple(empty) == (0, 0, 0, 0)
    assert anomaly_count(health, []).first()[0] == 0


def test_distributed_rank_equals_window_rank(spark):
    import random

    from pyspark.sql import Window

    from assayline.operators.ordering import rank_desc_within

    rng = random.Random(7)
    rows = [(rng.choice(["A", "B", None]), f"m{i}", rng.choice([None, 1.0, 2.0, 2.0, 3.5, float(i % 17)]))
            for i in range(600)]
    df = spark.createDataFrame(rows, "site string, machine_id string, v double")
    want = df.withColumn("r", F.rank().over(Window.partitionBy("site").orderBy(F.col("v").desc_nulls_last())))
    for width in (0.25, 5.0, 100.0):
        got = rank_desc_within(df.repartition(7), "site", "v", "r", width)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_validation_reasons_in_rule_order(spark):
    from assayline.operators.quality import validate_readings

    rows = [
        ("2026-05-04T00:00:00Z", "  ", "S", "X", 1.0, 1.0, 1.0, 1, "Running", None, T0),
        (None, "M", "S", "X", 1.0, 1.0, 1.0, 1, "running", None, T0),
        ("2026-02-30T00:00:00Z", "M", "S", "X", 1.0, 1.0, 1.0, 1, "running", None, T0),
        ("", "M", "S", "X", 1.0, 1.0, 1.0, 1, "running", None, T0),
        ("2026-05-04T00:00:00Z", "M", "S", "X", -9999.0, -1.0, None, 1, " running", "zz", T0),
        ("1970-01-01T00:00:00Z", "M", "S", "X", None, 1.0, 1.0, 1, None, None, T0),
    ]
    got = [r.reject_reason for r in validate_readings(raw_frame(spark, rows)).collect()]
    assert got == ["missing_machine_id", "missing_timestamp", "bad_timestamp", "bad_timestamp", "bad_status", None]


def test_site_local_day_follows_daylight_saving(spark):
    from assayline.operators.rollups import site_daily_availability

    sites = spark.createDataFrame([("North, ON", "Canada", "America/Toronto")], "site string, country string, timezone string")
    # 04:30 UTC is 23:30 local on 7 March (UTC-5) but 00:30 local on 9 March after the change (UTC-4).
    rows = [reading(None, site="North, ON ", ts=dt.datetime(2026, 3, 8, 4, 30)),
            reading(None, site="North, ON", ts=dt.datetime(2026, 3, 9, 4, 30)),
            reading(None, site="Unlisted", ts=dt.datetime(2026, 3, 9, 23, 30))]
    got = sorted((r.site_key, r.local_date, r.readings)
                 for r in site_daily_availability(clean_frame(spark, rows), sites).collect())
    assert got == [("North, ON", dt.date(2026, 3, 7), 1), ("North, ON", dt.date(2026, 3, 9), 1),
                   ("Unlisted", dt.date(2026, 3, 9), 1)]


_NO_REGISTER = "machine_id string, site string, model string, install_date date, last_maintenance date"


def test_trailing_errors_and_unweighted_means(spark):
    rows = [_hour(h, status="error") for h in range(26)]
    h = equipment_health(hourly_metrics(clean_frame(spark, rows)), spark.createDataFrame([], _NO_REGISTER)).first()
    assert h.total_errors_24h == 25
    rows = [reading(i, temp=10.0) for i in range(3)] + [_hour(1, temp=50.0)]
    h = equipment_health(hourly_metrics(clean_frame(spark, rows)), spark.createDataFrame([], _NO_REGISTER)).first()
    assert h.avg_temp_24h == 30.0


def test_normalised_hourly_means(spark):
    from assayline.operators.fleet import normalize_metrics

    rows = [_hour(i, machine="A", temp=t) for i, t in enumerate((10.0, 20.0, 30.0))]
    rows += [_hour(i, machine="B", temp=5.0) for i in range(2)]
    got = {(r.machine_id, r.hour_timestamp.hour): r.norm_temp
           for r in normalize_metrics(hourly_metrics(clean_frame(spark, rows))).collect()}
    assert got[("A", 0)] == 0.0 and abs(got[("A", 1)] - 10 / 20.001) < 1e-12
    assert abs(got[("A", 2)] - 20 / 20.001) < 1e-12 and got[("B", 0)] == 0.0 and got[("B", 1)] == 0.0


def test_empty_site_choice_keeps_anomaly_count(spark):
    from assayline.operators.fleet import anomaly_count, fleet_overview

    rows = [reading(0), reading(1), reading(2, status="error")]
    hourly = hourly_metrics(clean_frame(spark, rows))
    health = equipment_health(hourly, spark.createDataFrame([], _NO_REGISTER))
    events = detect_anomalies(clean_frame(spark, rows))
    assert tuple(fleet_overview(health, None, []).first()) == (0, 0, 0, 0)
    assert anomaly_count(events, ["M-01"]).first()[0] == 1


def test_outage_window_boundaries(spark):
    from assayline.operators.incidents import exclude_outages, tag_incidents

    base = dt.datetime(2026, 3, 7, 8, 0, 0)
    times = [base - dt.timedelta(seconds=30), base, base + dt.timedelta(minutes=30), base + dt.timedelta(hours=1)]
    readings = clean_frame(spark, [reading(None, ts=t) for t in times])
    incidents = spark.createDataFrame(
        [(1, "M-01", "connectivity_loss", base, base + dt.timedelta(hours=1), None)],
        "incident_id long, machine_id string, incident_type string, start_ts timestamp, end_ts timestamp, error_code string")
    tagged = sorted((r.reading_timestamp, r.progress) for r in tag_incidents(readings, incidents).collect())
    assert tagged == [(times[1], 0.0), (times[2], 0.5)]
    kept = sorted(r.reading_timestamp for r in exclude_outages(readings, incidents).collect())
    assert kept == [times[0], times[3]]
