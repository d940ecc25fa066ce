"""Continuous validation: each arriving reading goes once to the valid or the quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayline.operators.quality import validate_readings
from assayline.streaming.batches import read_batches, write_batch


def start_validation(raw_stream: DataFrame, valid_table: str, quarantine_table: str,
                     checkpoint: str) -> StreamingQuery:
    """Routes rows by their first broken rule; both writes are keyed by batch id, so a
    replayed batch replaces its own output instead of adding to it."""

    def route(batch: DataFrame, batch_id: int) -> None:
        judged = validate_readings(batch).persist()
        write_batch(judged.where(F.col("reject_reason").isNull()), valid_table, batch_id)
        write_batch(judged.where(F.col("reject_reason").isNotNull()), quarantine_table, batch_id)
        judged.unpersist()

    return (
        raw_stream.writeStream.foreachBatch(route)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_validated(spark: SparkSession, valid_table: str, quarantine_table: str) -> DataFrame:
    """Valid and quarantined rows together, each with its reject_reason."""
    parts = [read_batches(spark, t) for t in (valid_table, quarantine_table)]
    parts = [p.drop("batch_id") for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reason_counts(spark: SparkSession, quarantine_table: str) -> DataFrame:
    """Quarantined rows per reason."""
    return read_batches(spark, quarantine_table).groupBy("reject_reason").count()
