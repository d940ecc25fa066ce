"""Named raw tables stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("raw_telemetry", "raw_machines", "raw_error_codes", "raw_sites")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of a stored table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))
