"""Continuous ingest of reading files into the raw readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_ingest(files: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends each new file's lines to the Parquet table at ``target``.

    ``_ingested_at`` is the time of the micro-batch that loaded the line.  The
    file sink's commit log and the checkpoint make each file load exactly once
    across stops and restarts.
    """
    stamped = files.withColumn("_ingested_at", F.current_timestamp())
    writer = (
        stamped.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
