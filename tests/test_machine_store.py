"""The store laid out by machine: late copies, repeated deliveries and what its layout saves (made-up readings)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from assayline.config import run_dir
from assayline.streaming import machine_store
from assayline.streaming.machine_store import fold_delivery, read_store
from tests.builders import raw_frame

ARRIVED = dt.datetime(2026, 5, 5, 1, tzinfo=dt.timezone.utc)


def sent(minute: int, machine: str | None = "M-01", temp: float = 50.0, days: int = 0, day: str = "2026-05-04"):
    time = f"{day}T10:{minute:02d}:00Z" if minute >= 0 else "n/a"
    return (time, machine, "North Pit, WA", "Unit-X1", temp, 1.0, 12.5, 30, "running", None, ARRIVED + dt.timedelta(days=days))


def contents(spark, store):
    return sorted((r.machine_id, r.reading_timestamp.minute, r.temperature_c) for r in read_store(spark, store).collect())


def test_copies_collapse_across_deliveries_and_repeats_change_nothing(spark):
    store = run_dir(spark, "store")
    assert read_store(spark, store).count() == 0
    first = raw_frame(spark, [sent(0), sent(0, temp=70.0, days=1), sent(1), sent(2, machine=None), sent(-1)])
    fold_delivery(spark, store, first, "first", buckets=4)
    assert contents(spark, store) == [("M-01", 0, 50.0), ("M-01", 1, 50.0)]
    # A later copy adds nothing, one that arrived earlier replaces the stored one, another day stays apart.
    second = raw_frame(spark, [sent(0, temp=99.0, days=2), sent(1, temp=40.0, days=-1), sent(5, "M-02", day="2026-04-01")])
    fold_delivery(spark, store, second, "second", buckets=9)
    after = [("M-01", 0, 50.0), ("M-01", 1, 40.0), ("M-02", 5, 50.0)]
    assert contents(spark, store) == after
    fold_delivery(spark, store, raw_frame(spark, [sent(7)]), "second")
    fold_delivery(spark, store, raw_frame(spark, []), "empty")
    assert contents(spark, store) == after


def test_late_readings_are_added_without_writing_their_day_again(spark, monkeypatch):
    store = run_dir(spark, "store")
    fold_delivery(spark, store, raw_frame(spark, [sent(m) for m in range(20)]), "first", buckets=4)
    fold_delivery(spark, store, raw_frame(spark, [sent(3, temp=99.0, days=1), sent(30, days=1)]), "late")
    assert spark.read.parquet(f"{store}/readings/version=1").count() == 1
    assert contents(spark, store) == [("M-01", m, 50.0) for m in [*range(20), 30]]
    monkeypatch.setattr(machine_store, "DAY_PARTS", 2)     # from here on the day is gathered in one part
    fold_delivery(spark, store, raw_frame(spark, [sent(31, days=2)]), "later")
    assert spark.read.parquet(f"{store}/readings/version=2").count() == 22
    assert contents(spark, store) == [("M-01", m, 50.0) for m in [*range(20), 30, 31]]
    fold_delivery(spark, store, raw_frame(spark, [sent(31, days=3)]), "copies only")
    assert read_store(spark, store).count() == 22


def test_layout_spares_the_shuffle_and_most_files(spark):
    store = run_dir(spark, "store")
    fold_delivery(spark, store, raw_frame(spark, [sent(m, f"M-{k:02d}") for k in range(40) for m in range(3)]), "all", buckets=8)
    readings = read_store(spark, store)
    previous = F.lag("reading_timestamp").over(Window.partitionBy("machine_id").orderBy("reading_timestamp"))
    plan = readings.select("machine_id", previous)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Exchange" not in plan
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")    # many small tasks
    try:
        whole, one = (df.rdd.getNumPartitions() for df in (read_store(spark, store), read_store(spark, store).where("machine_id = 'M-07'")))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert 0 < one < whole / 4
