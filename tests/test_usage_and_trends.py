"""Time that readings stand for, neighbours, levels and quantiles, on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from assayline.operators import incidents, neighbours, trends, usage
from assayline.operators.ordering import split_hot
from tests.builders import clean_frame, reading


def at(day: int, hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 5, day, hour, minute, second)


def test_time_is_split_at_midnight_and_limited(spark):
    rows = [reading(ts=at(4, 23, 50), status="running", thr=60, power=6.0), reading(ts=at(5, 0, 4), status="idle", thr=-5, power=None),
            reading(ts=at(5, 1), status="Running", thr=12, power=2.0), reading(ts=at(5, 1, 6), status="error"),
            reading(ts=at(4, 12), machine="M-02")]
    got = {str(r.usage_date): r for r in usage.machine_daily_usage(clean_frame(spark, rows)).collect()}
    assert sorted(got) == ["2026-05-04", "2026-05-05"]          # a machine's only reading stands for no time
    first, second = got["2026-05-04"], got["2026-05-05"]
    assert first.running_hours == pytest.approx(1 / 6) and first.samples == pytest.approx(10) and first.energy_kwh == pytest.approx(1)
    assert second.running_hours == pytest.approx(4 / 60)
    assert second.idle_hours == pytest.approx(0.25)             # 56 minutes of silence count for 15
    assert second.other_hours == pytest.approx(0.1) and second.error_hours == 0
    assert second.samples == pytest.approx(4 + 1.2) and second.energy_kwh == pytest.approx(0.4 + 0.2)


def test_held_time_of_large_machines_is_the_same(spark, monkeypatch):
    from assayline.operators import ordering

    rows = clean_frame(spark, [reading(i, status="error" if i % 7 == 0 else "running", step_s=97) for i in range(300)])
    want = sorted(map(tuple, usage.held_readings(rows, ["status"]).collect()))
    monkeypatch.setattr(ordering, "split_hot", lambda df, keys, time, bucket, hot, sizes: split_hot(df, keys, time, 3600, 50, sizes))
    assert sorted(map(tuple, usage.held_readings(rows, ["status"]).collect())) == want and len(want) == 299


def test_unfinished_spells_count_while_they_last(spark):
    hour = 3_600_000_000
    spells = spark.createDataFrame([("M", "A", 1 * hour, True), ("M", "A", 2 * hour + 5, True), ("N", "A", 2 * hour, False),
                                    ("N", "A", 4 * hour, False), ("O", None, hour - 1, True)], "machine_id string, model string, length long, failed boolean")
    got = [(r.model, r.hours, r.at_risk, round(r.survival, 6)) for r in usage.failure_free_time(spells).orderBy("hours").collect()]
    assert got == [("A", 1, 4, 0.75), ("A", 2, 3, 0.75), ("A", 3, 1, 0.375), ("A", 4, 1, 0.375)]


def test_neighbours_are_other_machines_strictly_earlier(spark):
    rows = [reading(ts=at(4, 9, 58), machine="B", temp=10.0), reading(ts=at(4, 9, 58), machine="C", temp=20.0),
            *(reading(ts=at(4, 10, m), machine="A", temp=50.0 + m) for m in range(0, 20, 2)),
            reading(ts=at(4, 10, 12), machine="B", temp=12.0, site=" North Pit, WA "), reading(ts=at(4, 10, 1), machine="D", site="Elsewhere"),
            reading(ts=at(4, 10, 1), machine="E", site=None), reading(ts=at(4, 10, 1), machine="F", temp=None)]
    got = {(r.machine_id, r.reading_timestamp.minute): r for r in neighbours.reading_vs_neighbour(clean_frame(spark, rows)).collect()}
    assert len(got) == len(rows) - 1
    assert [(got["A", m].neighbour_id, got["A", m].neighbour_time and got["A", m].neighbour_time.minute) for m in (0, 12, 14)] == [
        ("B", 58), ("B", 58), ("B", 12)]
    assert got["B", 12].neighbour_id == "A" and got["B", 12].neighbour_rise == pytest.approx(60 - 59)
    assert got["B", 58].neighbour_id is None and got["D", 1].neighbour_id is None and got["E", 1].neighbour_id is None
    assert got["A", 0].neighbour_rise == pytest.approx(-1)


def test_depth_keeps_one_row_while_machines_change(spark):
    rows = [(1, "A", "x", at(4, 1), at(4, 3), None), (2, "A", "y", at(4, 2), at(4, 4), None), (3, "B", "x", at(4, 4), at(4, 6), None),
            (4, "C", "x", at(4, 5), None, None), (5, "C", "x", at(4, 1), at(4, 1), None), (6, "Z", "x", at(4, 1), at(4, 2), None)]
    frame = spark.createDataFrame(rows, "incident_id long, machine_id string, incident_type string, start_ts timestamp, end_ts timestamp, error_code string")
    machines = spark.createDataFrame([(m, "S") for m in "ABC"], "machine_id string, site string")
    got = [(r.site, r.from_ts.hour, r.to_ts and r.to_ts.hour, r.machines)
           for r in incidents.incident_overlap_depth(frame, machines).orderBy("site", "from_ts").collect()]
    assert got == [(None, 1, 2, 1), ("S", 1, 5, 1), ("S", 5, 6, 2), ("S", 6, None, 1)]


def test_shift_begins_where_the_level_was_left():
    noise, steady = 1.0, [10.0, 10.5, 9.5] * 12
    assert trends.find_shifts(np.array(steady), noise) == []
    assert trends.find_shifts(np.array(steady + [14.0] * 24), noise) == [(36, 10.0, 14.0)]
    assert trends.find_shifts(np.array(steady + [14.0] * 23), noise) == []              # too few hours for a new level
    assert trends.find_shifts(np.array(steady + [30.0] + steady), noise) == []            # one odd hour is no new level
    back = np.array([10.0] * 24 + [4.0] * 30 + [10.0] * 24)
    assert trends.find_shifts(back, noise) == [(24, 10.0, 4.0), (54, 4.0, 10.0)]
    assert trends.find_shifts(np.array(steady[:23]), noise) == []


def test_shifts_skip_missing_hours(spark):
    hours = [h for h in range(80) if h % 10]
    rows = [reading(ts=at(4, 0) + dt.timedelta(hours=h, minutes=m), temp=50.0 + 9 * (h >= 40) + m / 30 - 1, vib=None)
            for h in hours for m in (0, 30, 59)]
    found = trends.lasting_shifts(clean_frame(spark, rows + [reading(ts=None), reading(machine=None)])).collect()
    assert [(r.metric, r.shift_hour) for r in found] == [("temperature_c", at(5, 17))]
    assert found[0].level_after - found[0].level_before == pytest.approx(9)


def test_quantiles_of_a_week_come_from_daily_sketches(spark):
    draw = np.random.default_rng(1)
    rows = spark.createDataFrame([("M", at(d, 0), float(t)) for d in (4, 5, 7, 12) for t in draw.normal(60, 9, 900 * d)],
                                 "machine_id string, reading_timestamp timestamp, temperature_c double")
    kept = {}
    for r in rows.collect():
        kept.setdefault(r.reading_timestamp.day, []).append(r.temperature_c)
    got = trends.period_quantiles(trends.daily_temperature_sketches(rows)).collect()
    assert sorted(r.last_day.day for r in got) == [4, 5, 7, 12]
    for r in got:
        values = sorted(t for d, ts in kept.items() if 0 <= r.last_day.day - d < 7 for t in ts)
        assert r.readings == len(values)
        for name, q in trends.QUANTILES.items():
            assert abs(values.index(r[name]) + 1 - math.ceil(q * len(values))) <= 0.01 * len(values)


def test_time_text_with_hour_offsets_and_line_breaks(spark):
    from pyspark.sql import functions as F

    from assayline.functions.times import parse_event_time

    texts = ["2026-05-04T10:00:00+02", "2026-05-04T10:00:00.5-02:30", "2026-05-04T10:00:00+0230", "2026-05-04T10:00:00Z\n", "2026-05-04T10:00:00", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in frame.orderBy("i").select(parse_event_time(F.col("t"))).collect()]
    assert got == [at(4, 8), dt.datetime(2026, 5, 4, 12, 30, 0, 500_000), at(4, 7, 30), None, at(4, 10), None]
