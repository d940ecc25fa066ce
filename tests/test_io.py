"""Sinks and loads: exact JSON round trip, date partitions, fail-fast reads, replace-on-rewrite."""

from __future__ import annotations

import json
import os
import re
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from assayline.operators.cleaning import clean_readings
from assayline.plans import jobs
from assayline.schemas import READING_FIELDS
from assayline.sources import files, loads
from assayline.sources.tables import scan_table


def _scratch():
    return tempfile.mkdtemp(prefix="assayline-io-")


def test_json_round_trip_is_exact_and_rewrite_replaces(spark, data_dir):
    readings = clean_readings(scan_table(spark, f"{data_dir}/odd", "raw_telemetry"))
    target = f"{_scratch()}/out"
    files.write_json(readings, target)
    files.write_json(readings, target)
    back = files.read_json_table(spark, target)
    assert back.count() == readings.count()
    assert back.exceptAll(readings).count() == 0 and readings.exceptAll(back).count() == 0
    line = open(next(f"{target}/{n}" for n in sorted(os.listdir(target)) if n.endswith(".json"))).readline()
    record = json.loads(line)
    assert set(record) == set(readings.columns) and record["_ingested_at"].endswith("Z")


def test_date_partitions_prune_and_replace(spark, data_dir):
    readings = clean_readings(scan_table(spark, f"{data_dir}/odd", "raw_telemetry"))
    target = f"{_scratch()}/by_date"
    files.write_readings_by_date(readings, target)
    files.write_readings_by_date(readings, target)
    back = files.read_readings_by_date(spark, target)
    assert back.count() == readings.count()
    day = back.where(F.col("reading_date") == F.lit("2026-05-10").cast("date"))
    read = {r[0] for r in day.select(F.input_file_name()).distinct().collect()}
    assert read and all("reading_date=2026-05-10/" in path for path in read)
    others = spark.read.parquet(f"{target}/reading_date=2026-05-11").count()
    assert others and day.count() + others < back.count()
    filters = re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", day._jdf.queryExecution().executedPlan().toString())
    assert "2026-05-10" in filters[1] or "= 20583" in filters[1]
    want = readings.where(F.to_date("reading_timestamp") == F.lit("2026-05-10").cast("date")).count()
    assert day.count() == want
    assert back.where(F.col("reading_date").isNull()).count() == readings.where(F.col("reading_timestamp").isNull()).count()


def test_ingest_fails_on_malformed_line_and_keeps_text(spark):
    folder = _scratch()
    good = {"timestamp": "2026-05-04T00:00:00Z", "machine_id": " M-1 ", "site": "Sørvik, N", "model": "X",
            "temperature_c": None, "vibration_mm_s": 1.5, "power_draw_kw": 2.0, "throughput_samples_hr": 3,
            "status": "Running", "error_code": None, "extra": "dropped"}
    with open(f"{folder}/ok.jsonl", "w", encoding="utf-8") as out:
        out.write(json.dumps(good, ensure_ascii=False) + "\n")
        out.write(json.dumps(good, ensure_ascii=False) + "\n")
    table = loads.ingest_readings(spark, f"{folder}/ok.jsonl", f"{folder}/raw")
    table = loads.ingest_readings(spark, f"{folder}/ok.jsonl", f"{folder}/raw")
    rows = table.collect()
    assert len(rows) == 2 and rows[0].machine_id == " M-1 " and rows[0].site == "Sørvik, N"
    assert rows[0].temperature_c is None and "extra" not in table.columns
    assert table.select("_ingested_at").distinct().count() == 1
    with open(f"{folder}/bad.jsonl", "w") as out:
        out.write('{"timestamp": "x", "temperature_c": "hot"}\n{not json\n')
    with pytest.raises(Exception):
        loads.ingest_readings(spark, f"{folder}/bad.jsonl", f"{folder}/raw2").count()


def test_indented_array_lookup_loads_elements(spark):
    folder = _scratch()
    sites = [{"site": "A, WA", "country": "Australia", "timezone": "Australia/Perth"},
             {"site": "B", "country": "Chile", "timezone": "America/Santiago"}]
    with open(f"{folder}/sites.json", "w") as out:
        json.dump(sites, out, indent=2)
    report = loads.ingest_lookups(spark, {"sites": f"{folder}/sites.json"}, f"{folder}/raw").collect()
    assert [(r.table_name, r.row_count) for r in report] == [("raw_sites", 2)]
    loaded = scan_table(spark, f"{folder}/raw", "raw_sites").orderBy("site").collect()
    assert loaded[0].site == "A, WA" and loaded[1].timezone == "America/Santiago"


def test_fallback_root_is_all_or_nothing(spark):
    folder = _scratch()
    for root in ("primary", "fallback"):
        os.makedirs(f"{folder}/{root}")
    for name, (file_name, _) in loads.SOURCE_FILES.items():
        targets = ["fallback"] if name == "sites" else ["primary", "fallback"]
        for root in targets:
            path = f"{folder}/{root}/{file_name}"
            with open(path, "w") as out:
                if name == "readings":
                    out.write(json.dumps({f.name: None for f in READING_FIELDS} | {"machine_id": "M"}) + "\n")
                else:
                    json.dump([{"site": "S", "country": "C", "timezone": "UTC", "code": "E", "description": "d",
                                "machine_id": "M", "model": "X", "install_date": None, "last_maintenance": None}],
                              out, indent=2)
    assert loads.choose_root(spark, f"{folder}/primary", f"{folder}/fallback")[0] == "fallback"
    with pytest.raises(FileNotFoundError):
        loads.choose_root(spark, f"{folder}/primary", f"{folder}/missing")
    # A file whose stored checksum does not fit cannot be read.
    shutil.copytree(f"{folder}/fallback", f"{folder}/damaged")
    with open(f"{folder}/damaged/.sites.json.crc", "wb") as out:
        out.write(b"crc\0" + (512).to_bytes(4, "big") + b"\0" * 4)
    assert loads.choose_root(spark, f"{folder}/damaged", f"{folder}/fallback")[0] == "fallback"
    with pytest.raises(Exception, match="nosuch"):
        loads.choose_root(spark, "nosuch://primary", f"{folder}/fallback")


def test_command_line_lists_and_runs_jobs(spark, data_dir, capsys):
    from assayline.plans import cli

    assert "equipment_health" in cli.available() and "fault_risk_model" in cli.available()
    assert cli.main(["list"]) == 0
    out = f"{_scratch()}/health"
    assert cli.main(["run", "equipment_health", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("machine_id", "site", "model").distinct().count()


@pytest.mark.parametrize("value", ["17", "true", '{"a": 1}'])
def test_other_values_in_text_fields_fail_the_load(spark, tmp_path, value):
    (tmp_path / "in.jsonl").write_text('{"machine_id": "M", "status": null}\n{"machine_id": %s}\n' % value)
    with pytest.raises(Exception, match="machine_id holds a value that is not text"):
        loads.ingest_readings(spark, str(tmp_path / "in.jsonl"), str(tmp_path / "raw"))


def test_validated_readings_are_stored_as_two_tables(spark, tmp_path):
    judged = spark.createDataFrame([("M", None), (None, "missing_machine_id"), ("M", None)], "machine_id string, reject_reason string")
    assert files.store_validated(judged, str(tmp_path / "out")).count() == 3
    assert spark.read.parquet(str(tmp_path / "out/outcome=valid")).count() == 2
    assert files.store_validated(judged.limit(1), str(tmp_path / "out")).count() == 1


def test_a_validated_table_without_rows_can_be_read(spark, tmp_path):
    judged = spark.createDataFrame([("M", None)], "machine_id string, reject_reason string")
    assert files.store_validated(judged, str(tmp_path / "out")).count() == 1
    assert spark.read.parquet(str(tmp_path / "out/outcome=quarantined")).count() == 0


def test_white_space_around_site_names_is_removed(spark):
    from pyspark.sql import functions as F

    from assayline.functions.texts import stripped

    got = spark.createDataFrame([("\tA b \r\n",), (None,)], "s string").select(stripped(F.col("s"))).collect()
    assert [r[0] for r in got] == ["A b", None]


def test_compressed_json_is_small_and_reads_back_exactly(spark, data_dir, tmp_path):
    readings = clean_readings(scan_table(spark, f"{data_dir}/sf0.001", "raw_telemetry"))
    sizes = []
    for kind in ("none", "gzip"):
        files.write_json(readings, str(tmp_path / kind), compression=kind)
        sizes.append(sum(f.stat().st_size for f in (tmp_path / kind).glob("part-*")))
    assert 0 < sizes[1] < sizes[0] / 4
    back = files.read_json_table(spark, str(tmp_path / "gzip"))
    assert back.exceptAll(readings).count() == 0 and readings.exceptAll(back).count() == 0


def test_exported_readings_are_stored_compressed(spark, data_dir):
    exported = jobs.export_readings_json(spark, f"{data_dir}/sf0.001")
    assert all(path.endswith(".json.gz") for path in exported.inputFiles())


def test_ingest_takes_a_folder_of_compressed_files(spark, data_dir, tmp_path):
    raw = scan_table(spark, f"{data_dir}/sf0.001", "raw_telemetry").drop("_ingested_at")
    files.write_json(raw, str(tmp_path / "in"), compression="gzip")
    loaded = loads.ingest_readings(spark, str(tmp_path / "in"), str(tmp_path / "raw")).drop("_ingested_at")
    assert loaded.exceptAll(raw).count() == 0 and raw.exceptAll(loaded).count() == 0
