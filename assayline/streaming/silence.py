"""Alarms for machines that have stopped sending.

The time of arrival is the clock: while other machines' readings keep arriving, a machine whose latest reading is too
old is silent, whether or not it ever sends again.  Each batch starts from one stored row per machine (its latest reading
and open alarm) and writes the next ones to a folder of its own, so a stopped job resumes and a replayed batch repeats
no alarm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.functions.sqltext import with_layers
from assayline.operators.cleaning import CLEAN_READINGS_LAYER, clean_readings
from assayline.streaming.batches import read_batches, read_resolved, write_batch

MAX_SILENCE_SECONDS = 900
STATE = "machine_id string, latest long, raised_at long, last_reading long, upto long"      # times in microseconds
ALARM_KEYS = ["machine_id", "raised_at"]


def advance(state: DataFrame, readings: DataFrame, max_silence_seconds: int = MAX_SILENCE_SECONDS) -> tuple[DataFrame, DataFrame]:
    """The state after a batch of clean ``readings``, and the alarms that the batch raised, kept or cleared.

    Batches come in order of arrival; what arrives with an earlier stamp than the last batch's latest counts as arriving
    then.  A reading from the future counts as one of its arrival.
    """
    limit = F.lit(max_silence_seconds * 1_000_000)
    before = F.coalesce(state.select(F.max("upto")).scalar(), F.lit(-(1 << 62)))
    arrived = F.greatest(F.unix_micros("_ingested_at"), before)
    usable = readings.where("machine_id IS NOT NULL AND reading_timestamp IS NOT NULL")
    arrivals = usable.select("machine_id", arrived.alias("at"), F.least(F.unix_micros("reading_timestamp"), arrived).alias("latest")).groupBy(
        "machine_id", "at").agg(F.max("latest").alias("latest"))
    none = F.lit(None).cast("long")
    steps = state.select("machine_id", F.col("upto").alias("at"), F.lit(0).alias("step"), "latest", "raised_at", "last_reading").unionByName(
        arrivals.select("machine_id", "at", F.lit(1).alias("step"), "latest", none.alias("raised_at"), none.alias("last_reading")))
    upto = F.greatest(readings.select(F.max(F.unix_micros("_ingested_at"))).scalar(), before)

    # Between two arrivals a machine is silent from the moment its latest reading is too old.
    in_order = Window.partitionBy("machine_id").orderBy("at", "step")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    timed = steps.withColumns({"latest": F.max("latest").over(so_far), "until": F.lead("at").over(in_order)})
    begin = F.coalesce("raised_at", F.greatest("at", F.col("latest") + limit))
    judged = timed.withColumn("begin", begin).withColumn(
        "silent", F.col("raised_at").isNotNull() | (F.col("begin") < F.coalesce("until", upto + 1)))
    goes_on = F.col("silent") & (F.col("begin") == F.col("at")) & F.coalesce(F.lag("silent").over(in_order), F.lit(False))
    runs = judged.withColumn("new", (F.col("silent") & ~goes_on).cast("int")).withColumn("run", F.sum("new").over(so_far)).where("silent")
    runs = runs.withColumn("raised", F.min("begin").over(Window.partitionBy("machine_id", "run")))
    alarms = runs.groupBy("machine_id", F.col("raised").alias("raised_at")).agg(
        F.greatest(F.max("last_reading"), F.max(F.when(F.col("at") <= F.col("raised"), F.col("latest")))).alias("last_reading"),
        F.when(F.count("until") == F.count("*"), F.max("until")).alias("cleared_at"))
    current = timed.groupBy("machine_id").agg(F.max("latest").alias("latest"))
    after = current.join(alarms.where("cleared_at IS NULL").drop("cleared_at"), "machine_id", "left").withColumn("upto", upto)
    return after, alarms


def start_silence_alarm(raw_stream: DataFrame, state_table: str, alarm_table: str, checkpoint: str,
                        max_silence_seconds: int = MAX_SILENCE_SECONDS) -> StreamingQuery:
    """Keeps the alarms current with raw readings that arrive in order of ``_ingested_at``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = read_batches(spark, state_table, batch_id - 1)
        state = spark.createDataFrame([], STATE) if stored is None else stored.where(
            F.col("batch_id") == F.lit(stored.agg(F.max("batch_id")).first()[0])).drop("batch_id")
        readings = clean_readings(batch).select("machine_id", "reading_timestamp", "_ingested_at").persist()
        after, alarms = advance(state, readings, max_silence_seconds)
        write_batch(alarms, alarm_table, batch_id)
        write_batch(after, state_table, batch_id)
        readings.unpersist()

    return (
        raw_stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_alarms(spark: SparkSession, alarm_table: str) -> DataFrame:
    """One row per stretch of silence; ``cleared_at`` is NULL while it lasts."""
    # Rows of one arrival can be spread over two batches: an alarm raised between them is cleared at once and was none.
    alarms = read_resolved(spark, alarm_table, ALARM_KEYS).where("cleared_at IS NULL OR cleared_at > raised_at")
    return alarms.select("machine_id", *(F.timestamp_micros(c).alias(c) for c in ("raised_at", "last_reading", "cleared_at")))


# Specification SQL (DuckDB over the raw tables), with the whole table at hand.
SILENCE_ALARMS_SQL = with_layers(CLEAN_READINGS_LAYER, ("arrivals", """
SELECT machine_id, a, max(max(least(t, a))) OVER (PARTITION BY machine_id ORDER BY a) AS latest,
       lead(a) OVER (PARTITION BY machine_id ORDER BY a) AS until
FROM (SELECT machine_id, epoch_us(_ingested_at) AS a, epoch_us(reading_timestamp) AS t FROM clean_readings
      WHERE machine_id IS NOT NULL AND reading_timestamp IS NOT NULL)
GROUP BY machine_id, a"""), ("silences", """
SELECT *, CASE WHEN begin_at = a AND lag(until) OVER (PARTITION BY machine_id ORDER BY a) = a THEN 0 ELSE 1 END AS new
FROM (SELECT *, greatest(a, latest + 900000000) AS begin_at FROM arrivals)
WHERE begin_at < coalesce(until, (SELECT max(epoch_us(_ingested_at)) + 1 FROM raw_telemetry))"""), select="""
SELECT machine_id, make_timestamp(min(begin_at)) AS raised_at, make_timestamp(arg_min(latest, a)) AS last_reading,
       make_timestamp(CASE WHEN count(until) = count(*) THEN max(until) END) AS cleared_at
FROM (SELECT *, sum(new) OVER (PARTITION BY machine_id ORDER BY a) AS run FROM silences) GROUP BY machine_id, run""")
