"""Approximate jobs checked against exact ranks and counts computed by brute force."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from assayline.plans import jobs


def _within_rank(values: list[float], got: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_temperature_quantiles_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = jobs.temperature_quantiles_by_model(spark, root).toPandas()
    temps = jobs.clean_readings(spark, root).where("temperature_c IS NOT NULL").select("model", "temperature_c").toPandas()
    for row in got.itertuples():
        group = temps[temps.model.isna()] if pd.isna(row.model) else temps[temps.model == row.model]
        vals = group.temperature_c.tolist()
        assert row.readings == len(vals)
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert _within_rank(vals, v, q), (row.model, q, v)


def test_latency_quantiles_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = jobs.ingest_latency_quantiles(spark, root).toPandas()
    df = jobs.clean_readings(spark, root).where("reading_timestamp IS NOT NULL").selectExpr(
        "to_date(reading_timestamp) AS d", "(unix_micros(_ingested_at) - unix_micros(reading_timestamp)) / 1e6 AS delay").toPandas()
    for row in got.itertuples():
        vals = df[df.d == row.reading_date].delay.tolist()
        assert row.readings == len(vals)
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert _within_rank(vals, v, q)


def test_distinct_machines_estimate(spark, data_dir):
    root = f"{data_dir}/odd"
    got = jobs.distinct_machines_per_site_day(spark, root)
    exact = jobs.clean_readings(spark, root).where("machine_id IS NOT NULL AND reading_timestamp IS NOT NULL") \
        .selectExpr("trim(site) AS site_key", "to_date(reading_timestamp) AS reading_date", "machine_id") \
        .groupBy("site_key", "reading_date").agg(F.count_distinct("machine_id").alias("exact"))
    e = exact.withColumnRenamed("site_key", "k").withColumnRenamed("reading_date", "d")
    cond = got["site_key"].eqNullSafe(e["k"]) & (got["reading_date"] == e["d"])
    rows = got.join(e, cond, "full").collect()
    assert all(r.machines_approx is not None and r.exact is not None for r in rows)
    errors = [abs(r.machines_approx - r.exact) / r.exact for r in rows]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
