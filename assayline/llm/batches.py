"""Handing a task's rows to pandas code in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FRAME_BYTES = 1 << 22
BATCH_ROWS = 1_000


def bound_batches(df: DataFrame) -> None:
    """Let the session hand rows to Python 1,000 at a time at most: texts can be long, and both sides
    hold whole batches."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    session = df.sparkSession
    if not 0 < int(session.conf.get(name)) <= BATCH_ROWS:
        session.conf.set(name, str(BATCH_ROWS))


def map_frames(df: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Like ``mapInPandas``, with two differences: frames hold about 4 MB however long the texts are,
    and integers stay exact beside nulls."""
    columns = to_arrow_schema(StructType.fromDDL(schema))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = max(1, batch.num_rows * FRAME_BYTES // max(1, batch.nbytes))
            for start in range(0, batch.num_rows, rows):
                yield batch.slice(start, rows).to_pandas(integer_object_nulls=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in function(frames(batches)):
            yield pa.RecordBatch.from_pandas(frame, schema=columns, preserve_index=False)

    bound_batches(df)
    return df.mapInArrow(run, schema)


def whole_groups(batches: Iterable[pd.DataFrame], keys: list[str], rows: int = 100_000) -> Iterator[pd.DataFrame]:
    """Join incoming batches, sorted by ``keys``, into chunks of about ``rows`` rows, each holding
    whole groups only."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += len(batch)
        if size < rows:
            continue
        joined = pd.concat(held, ignore_index=True)
        last = (joined[keys] == joined[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = int(last.argmax())
        if cut:
            yield joined.iloc[:cut].reset_index(drop=True)
        held, size = [joined.iloc[cut:]], len(joined) - cut
    if held:
        yield pd.concat(held, ignore_index=True)
