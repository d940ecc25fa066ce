"""A long-term store of readings, laid out by machine and extended delivery by delivery.

Every delivery is cleaned and its new readings are added beside the stored ones: the earliest-arrived
copy of a reading stays, whichever delivery brought it.  A day is written anew only if a delivery brings
an earlier copy of a reading that it holds, or once it consists of many parts.  Parts are versioned and
the applied deliveries are logged last, so a delivery that failed half-way, or comes again, does no harm.

The readings of a day are bucketed by machine.  Reading one machine opens only its bucket, and windows
or joins per machine need no shuffle; a machine's readings then form one task, as in any such window.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.sqltext import with_layers
from assayline.functions.times import utc_date
from assayline.operators.cleaning import clean_readings
from assayline.operators.rollups import ALL_READINGS_LAYER
from assayline.operators.sequences import UNIQUE_LAYERS, deduplicate_readings
from assayline.schemas import CLEAN_READING_COLUMNS, CLEAN_READINGS
from assayline.streaming.merge import VERSION, applied_batches, current_version

BUCKETS = 16                # of a new store; thousands suit a fleet of millions of machines
DAY = "reading_day"
DAY_PARTS = 32              # parts that a day is kept in, at most
SLOT_HOURS = 6              # of a day's bucket that one task writes, so that a machine with very many readings is split
KEY = ["machine_id", "reading_timestamp"]


def _folder(store: str, version: int) -> str:
    return f"{store}/readings/{VERSION}={version}"


def _table_name() -> str:
    """Bucketed files are written and read through a table of the session's catalog."""
    return f"readings_by_machine_{uuid.uuid4().hex}"


def _buckets(spark: SparkSession, store: str, version: int) -> int:
    return spark.read.parquet(f"{store}/days/{VERSION}={version}").first()["buckets"]


def _day_parts(spark: SparkSession, store: str, version: int | None) -> dict[str, list[int]]:
    """Versions in which the parts of each day were written; one small row per part."""
    parts: dict[str, list[int]] = {}
    if version is not None:
        for row in spark.read.parquet(f"{store}/days/{VERSION}={version}").where("day IS NOT NULL").collect():
            parts.setdefault(row["day"], []).append(row["written"])
    return parts


def _stored(spark: SparkSession, store: str, parts: dict[str, list[int]]) -> DataFrame:
    """The readings of the given days; no other day's files are listed or read."""
    folders = [f"{_folder(store, written)}/{DAY}={day}" for day, versions in parts.items() for written in versions]
    return spark.read.schema(CLEAN_READINGS).parquet(*folders) if folders else spark.createDataFrame([], CLEAN_READINGS)


def _compare(spark: SparkSession, store: str, late: DataFrame, parts: dict[str, list[int]], version: int) -> tuple[DataFrame, list[str]]:
    """Drops readings whose stored copy arrived earlier; also returns the days that hold a copy which may have to go.

    Late readings are few beside the days that they belong to.  Both they and the copies found are written
    first: their size is then known, and small ones are sent to the stored readings instead of shuffling those.
    """
    late_path, copies_path = (f"{store}/{kind}/{VERSION}={version}" for kind in ("late", "copies"))
    deduplicate_readings(late).write.mode("overwrite").parquet(late_path)
    late = spark.read.schema(CLEAN_READINGS).parquet(late_path)
    stored = _stored(spark, store, parts).select(*KEY, F.col("_ingested_at").alias("_stored_at"))
    stays = F.coalesce(F.col("_ingested_at") > F.col("_stored_at"), F.col("_ingested_at").isNotNull())
    late.select(*KEY, "_ingested_at").join(stored, KEY).select(*KEY, stays.alias("stays")).write.mode("overwrite").parquet(copies_path)
    copies = spark.read.schema("machine_id string, reading_timestamp timestamp, stays boolean").parquet(copies_path)
    replaced = copies.where("NOT stays").select(utc_date(F.col("reading_timestamp")).cast("string").alias(DAY)).distinct()
    return late.join(copies.where("stays"), KEY, "left_anti"), [row[DAY] for row in replaced.collect()]


def fold_delivery(spark: SparkSession, store: str, raw: DataFrame, key: str, buckets: int = BUCKETS) -> None:
    """Adds the raw readings of the delivery called ``key`` to the store, unless it already holds them.

    ``buckets`` counts for the first delivery only; the store keeps its layout.
    """
    version = current_version(spark, store)
    if version is not None and not applied_batches(spark, store).where(F.col("batch_key") == key).isEmpty():
        return
    parts, following = _day_parts(spark, store, version), 0 if version is None else version + 1
    buckets = buckets if version is None else _buckets(spark, store, version)
    day = utc_date(F.col("reading_timestamp")).cast("string")
    readings = clean_readings(raw).where("machine_id IS NOT NULL AND reading_timestamp IS NOT NULL")
    touched = [row[DAY] for row in readings.select(day.alias(DAY)).distinct().collect()]
    known = {d: parts[d] for d in touched if d in parts}
    if known:
        late, replaced = _compare(spark, store, readings.where(day.isin(list(known))), known, following)
        anew = {d: parts.pop(d) for d in known if d in replaced or len(known[d]) >= DAY_PARTS}
        readings = readings.where(~day.isin(list(known))).unionByName(late).unionByName(_stored(spark, store, anew))
    if touched:
        # One shuffle serves both: copies of a reading share its day, bucket and slot, and so do the files to write.
        place = {DAY: day, "_bucket": F.pmod(F.hash("machine_id"), F.lit(buckets)),
                 "_slot": F.floor(F.hour("reading_timestamp") / F.lit(SLOT_HOURS))}
        placed = deduplicate_readings(readings.withColumns(place).repartition(*place), placed_by=list(place))
        name = _table_name()
        placed.drop("_bucket", "_slot").write.partitionBy(DAY).bucketBy(buckets, "machine_id").sortBy(*KEY).saveAsTable(
            name, format="parquet", path=_folder(store, following))
        spark.sql(f"DROP TABLE {name}")     # the definition only: its files lie outside the warehouse
        for row in spark.read.schema(f"{DAY} string").parquet(_folder(store, following)).distinct().collect():
            parts.setdefault(row[DAY], []).append(following)
    rows = [(d, written, buckets) for d, versions in parts.items() for written in versions]
    spark.createDataFrame(rows or [(None, following, buckets)], "day string, written int, buckets int").coalesce(1).write.mode(
        "overwrite").parquet(f"{store}/days/{VERSION}={following}")
    spark.createDataFrame([(key,)], "batch_key string").write.mode("overwrite").parquet(f"{store}/applied/{VERSION}={following}")


def fold_by_arrival(spark: SparkSession, store: str, raw: DataFrame) -> None:
    """Applies raw readings as one delivery per UTC date of arrival, oldest first."""
    arrived = utc_date(F.col("_ingested_at"))
    for row in raw.where("_ingested_at IS NOT NULL").select(arrived.alias("date")).distinct().orderBy("date").collect():
        start = dt.datetime.combine(row["date"], dt.time(), dt.timezone.utc)
        # A range of times, unlike a date worked out from them, lets the scan skip other days' rows.
        batch = raw.where((F.col("_ingested_at") >= start) & (F.col("_ingested_at") < start + dt.timedelta(days=1)))
        fold_delivery(spark, store, batch, row["date"].isoformat())


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The store's current readings as a table bucketed by ``machine_id``."""
    version = current_version(spark, store)
    if version is None:
        return spark.createDataFrame([], CLEAN_READINGS)
    name = _table_name()
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_READINGS)
    spark.sql(f"""CREATE TABLE {name} ({columns}, {DAY} string, {VERSION} int) USING parquet PARTITIONED BY ({DAY}, {VERSION})
                  CLUSTERED BY (machine_id) SORTED BY (machine_id, reading_timestamp)
                  INTO {_buckets(spark, store, version)} BUCKETS LOCATION '{store}/readings'""")
    places = [f"PARTITION ({DAY} = '{day}', {VERSION} = {written}) LOCATION '{_folder(store, written)}/{DAY}={day}'"
              for day, versions in sorted(_day_parts(spark, store, version).items()) for written in versions]
    spark.sql(f"ALTER TABLE {name} ADD {' '.join(places)}")
    return spark.table(name).select(*CLEAN_READING_COLUMNS)


# Specification SQL (DuckDB over the raw tables): what the store holds after all deliveries.
STORED_READINGS_SQL = with_layers(ALL_READINGS_LAYER, *UNIQUE_LAYERS, select="SELECT * FROM unique_readings")
