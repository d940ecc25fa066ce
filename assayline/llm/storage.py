"""Storing intermediate tables where every executor can read them again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from assayline.config import shared_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared folder and return the stored table.

    Later steps read files instead of recomputing a lineage, so a lost executor costs only the
    tasks that it was running.  The folder is new for every call; the caller's cluster expires
    old ones, as results that are still lazy may need them.
    """
    path = f"{shared_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
