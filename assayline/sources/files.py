"""JSON readings and lookups in, JSON and partitioned Parquet out.

Readings arrive as newline-delimited JSON and lookups as indented JSON arrays.
Both are read with a declared schema in FAILFAST mode, so a malformed line or
a wrongly typed value fails the load instead of becoming an all-NULL row.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from assayline.functions.times import utc_date
from assayline.schemas import CLEAN_READINGS, READING_FILE
from assayline.functions.sqltext import with_layers
from assayline.operators.cleaning import CLEAN_READINGS_LAYER

log = logging.getLogger(__name__)

# Time text written for every timestamp column: ISO-8601 UTC with microseconds and 'Z'.
UTC_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# A compressed file is read by one task, so each holds a bounded number of lines.
COMPRESSED_FILE_LINES = 1_000_000


def read_readings(spark: SparkSession, path: str, schema: StructType | None = READING_FILE) -> DataFrame:
    """Scans newline-delimited JSON readings; infers the schema when ``schema`` is None."""
    reader = spark.read.option("mode", "FAILFAST")
    if schema is None:
        return reader.json(path)
    return exact_texts(reader.schema(untyped_texts(schema)).json(path), schema)


def untyped_texts(schema: StructType) -> StructType:
    """``schema`` with text fields left as they come: read as text, a number or object would pass."""
    return StructType([StructField(f.name, VariantType() if f.dataType == StringType() else f.dataType) for f in schema])


def exact_texts(rows: DataFrame, schema: StructType) -> DataFrame:
    """Rows read with ``untyped_texts`` in their declared types; any other value in a text field
    fails the load."""

    def text(name: str) -> Column:
        kind = F.coalesce(F.schema_of_variant(name), F.lit("VOID"))
        wrong = F.raise_error(F.concat(F.lit(f"{name} holds a value that is not text: "), kind))
        return F.when(kind.isin("STRING", "VOID"), F.variant_get(name, "$", "string")).otherwise(wrong.cast("string"))

    return rows.select(*((text(f.name) if f.dataType == StringType() else F.col(f.name)).alias(f.name) for f in schema))


def store_validated(judged: DataFrame, path: str) -> DataFrame:
    """Stores judged readings under ``path`` as the tables ``outcome=valid`` and
    ``outcome=quarantined``, logs the number of rows per reason and returns both tables' rows.

    Each table is written by itself: one partitioned write would sort all rows of a task in memory first.
    """
    valid = F.col("reject_reason").isNull()
    replace_table(judged.where(valid), f"{path}/outcome=valid")
    replace_table(judged.where(~valid), f"{path}/outcome=quarantined")
    stored = judged.sparkSession.read.schema(judged.schema).parquet(path)
    for row in stored.groupBy("reject_reason").count().orderBy("reject_reason").collect():
        log.info("%d readings: %s", row["count"], row["reject_reason"] or "valid")
    return stored.select(*judged.columns)


def read_lookup(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scans a lookup file holding one (possibly indented) JSON array of objects."""
    reader = spark.read.option("multiLine", True).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def stamp_ingest_time(df: DataFrame, at=None) -> DataFrame:
    """Appends ``_ingested_at``: one value for the whole load (the query's start time)."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn("_ingested_at", value)


def write_json(df: DataFrame, path: str, compression: str = "none") -> None:
    """Writes newline-delimited JSON with explicit nulls and UTC 'Z' times, replacing ``path``.

    Readings as JSON text take some twenty times the room of their Parquet table; ``gzip`` saves most of it.
    """
    (
        df.write.mode("overwrite")
        .option("compression", compression)
        .option("maxRecordsPerFile", 0 if compression == "none" else COMPRESSED_FILE_LINES)
        .option("ignoreNullFields", False)
        .option("timestampFormat", UTC_TIME_FORMAT)
        .option("timeZone", "UTC")
        .json(path)
    )


def read_json_table(spark: SparkSession, path: str, schema: StructType = CLEAN_READINGS) -> DataFrame:
    """Reads back JSON written by ``write_json`` with its declared schema."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("timestampFormat", UTC_TIME_FORMAT)
        .option("timeZone", "UTC")
        .json(path)
    )


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Full refresh: the Parquet table at ``path`` is replaced, never appended to."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_readings_by_date(readings: DataFrame, path: str) -> None:
    """Stores readings partitioned by UTC reading date; NULL times share one NULL-date folder.

    Rows are range-partitioned on (date, machine, time) before the write: each
    task holds a contiguous slice of one or two dates, so it writes few files,
    and a heavy day is split across many tasks by the sampled ranges.
    """
    dated = readings.withColumn("reading_date", utc_date(F.col("reading_timestamp")))
    clustered = dated.repartitionByRange("reading_date", "machine_id", "reading_timestamp")
    replace_table(clustered, path, ["reading_date"])


def read_readings_by_date(spark: SparkSession, path: str) -> DataFrame:
    """Reads the date-partitioned table; a filter on reading_date prunes partitions."""
    return spark.read.parquet(path).withColumn("reading_date", F.col("reading_date").cast("date"))


# Specification SQL (DuckDB over the raw tables): what the written-and-read-back tables must hold.
EXPORTED_READINGS_SQL = with_layers(CLEAN_READINGS_LAYER, select="SELECT * FROM clean_readings")

READINGS_BY_DATE_SQL = with_layers(CLEAN_READINGS_LAYER, select="""
SELECT *, CAST(reading_timestamp AS DATE) AS reading_date FROM clean_readings""")
