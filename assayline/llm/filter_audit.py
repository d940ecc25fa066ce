"""What each of several document filters removes, in every order in which they can run.

Whether a text repeats an earlier one needs all texts, so a counting Bloom filter goes first: each task counts its texts'
hashes in a sketch, the sketches are added up, and a text with a counter that only it has raised is certainly unique.
Only the others are shuffled and compared in full.  Every document then has a set of filters that it fails.  Counts of
documents with the same set can be added, and what a filter removes in any order follows from them alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.batches import map_frames
from assayline.llm.storage import stored
from assayline.sources.tables import scan_table

FILTERS = "ABCDE"
MIN_WORDS = 50              # A: fewer words
MIN_DISTINCT = 65           # B: fewer distinct words in a hundred
MAX_CAPITALS = 5            # C: more capitals A-Z in a hundred code points
SYMBOLS = b"#$%&*|"         # D: any of these; E: the text of a document with a smaller id

COUNTERS = 8                # of the sketch for each document
MOST_COUNTERS = 1 << 28     # bounds the sketch, and what is sent to the tasks, to 32 MB; a fuller one clears fewer texts
HASHES = 3
SLICE = 1 << 20             # counters that are added up together

_CAPITALS = bytes(range(65, 91))
_CONTINUED = bytes(range(0x80, 0xC0))


def _counters(hashes: np.ndarray, size: int) -> np.ndarray:
    """The counters of each hash, one column each; ``size`` is a power of two."""
    steps = (hashes >> np.uint64(32)) | np.uint64(1)
    return ((hashes + steps * np.arange(HASHES, dtype=np.uint64)[:, None]) & np.uint64(size - 1)).astype(np.int64)


def possible_repeats(hashes: DataFrame, size: int) -> np.ndarray:
    """The sketch of all rows of ``hash``: for each of ``size`` counters a bit, whether it was raised twice or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [_counters(b.column(0).to_numpy().view(np.uint64), size).ravel() for b in batches if len(b)]
        if not held:
            return
        at, times = np.unique(np.concatenate(held), return_counts=True)
        edges = np.r_[np.flatnonzero(np.r_[True, np.diff(at // SLICE) > 0]), len(at)]
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array(at[edges[:-1]] // SLICE, pa.int64()),
            "at": [(at[i:j] % SLICE).astype("<u4").tobytes() for i, j in zip(edges, edges[1:])],
            "times": [np.minimum(times[i:j], 2).astype("u1").tobytes() for i, j in zip(edges, edges[1:])]})

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLICE, np.uint8)
        for batch in batches:
            for at, times in zip(batch["at"].to_pylist(), batch["times"].to_pylist()):
                at = np.frombuffer(at, "<u4")
                total[at] = np.minimum(total[at] + np.frombuffer(times, "u1"), 2)
        yield pa.RecordBatch.from_pydict({"slice": [key[0].as_py()], "again": [np.packbits(total > 1).tobytes()]})

    added = (hashes.mapInArrow(count, "slice long, at binary, times binary")
             .groupBy("slice").applyInArrow(add, "slice long, again binary"))
    again = np.zeros(max(size, SLICE) // 8, np.uint8)
    for row in added.toLocalIterator():
        start = row["slice"] * SLICE // 8
        again[start:start + SLICE // 8] = np.frombuffer(row["again"], np.uint8)
    return again


def failed_by_content(text: bytes) -> str:
    """Letters of the filters A to D that a text fails."""
    words = text.split()
    points = len(text.translate(None, _CONTINUED))
    return ("A" * (len(words) < MIN_WORDS) + "B" * (100 * len(set(words)) < MIN_DISTINCT * len(words))
            + "C" * (100 * (len(text) - len(text.translate(None, _CAPITALS))) > MAX_CAPITALS * points)
            + "D" * (len(text.translate(None, SYMBOLS)) < len(text)))


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source) and ``fails``, letters of the filters that it fails, of every document."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.cast("binary").alias("text"),
                       F.xxhash64(text).alias("hash"))
    size = SLICE
    wanted = min(MOST_COUNTERS, COUNTERS * docs.count())
    while size < wanted:
        size *= 2
    again = possible_repeats(rows.select("hash"), size)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            at = _counters(frame.pop("hash").to_numpy(np.int64).view(np.uint64), size)
            repeated = (again[at >> 3] >> (7 - (at & 7)) & 1).all(axis=0)
            frame["fails"] = [failed_by_content(t) for t in frame["text"]]
            frame["text"] = [t if r else None for t, r in zip(frame["text"], repeated)]
            yield frame

    judged = stored(map_frames(rows, judge, "doc_id long, part string, text binary, fails string"), "filter-audit")
    # Null ids come first in the order.
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))
    repeats = judged.where("text IS NOT NULL")
    first = repeats.groupBy("text").agg(F.min(place).alias("first"))
    compared = repeats.join(first, "text").withColumn("fails", F.concat("fails", F.when(place > F.col("first"), "E").otherwise("")))
    return judged.where("text IS NULL").drop("text").unionByName(compared.drop("text", "first"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count what five filters remove and lose, per source and for all 120 orders of the filters.

    A document fails A with under 50 words, B if under 65 % of its words are distinct, C if over 5 % of its characters are
    capitals A-Z, D if it holds one of ``#$%&*|``, and E if a document of smaller id has the same text.  One row per ``part``
    (the source, empty for null), ``filter_order`` and ``step``:

    * ``kept``, ``removed``: documents left after this step, and removed by it
    * ``redundant``: failing this filter, but removed by an earlier one
    * ``unique_fails``: failing this filter alone
    * ``good_lost``, ``toxic_lost``: removed here though labelled ``quality`` 1, or as ``toxic`` 1
    * ``shapley``: what the filter removes, summed over all orders

    A null text counts as empty.  Repeated rows count each and do not repeat each other.  Of several labels for a document the
    highest counts.  Other columns are ignored; an empty table gives an empty table.
    """
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("long")).alias(c) for c in ("quality", "toxic")))
    counts = failed_filters(docs).join(marks, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("quality", "toxic")))
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = (counts.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))
    steps = steps.withColumns({"fails_here": F.expr("contains(fails, substring(filter_order, step, 1))"),
                               "gone": F.expr("translate(fails, substring(filter_order, 1, step - 1), '') <> fails")})
    here = F.col("fails_here") & ~F.col("gone")

    def total(value: Column, when: Column) -> Column:
        return F.sum(F.when(when, value).otherwise(0)).cast("long")

    # Of the filters that a document fails, each comes first in an equal share of the orders.
    share = F.col("n") * (120 / F.greatest(F.length("fails"), F.lit(1))).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(F.col("n"), ~here & ~F.col("gone")).alias("kept"), total(F.col("n"), here).alias("removed"),
        total(F.col("n"), F.col("fails_here") & F.col("gone")).alias("redundant"),
        total(F.col("n"), F.col("fails_here") & (F.length("fails") == 1)).alias("unique_fails"),
        total(F.col("quality"), here).alias("good_lost"), total(F.col("toxic"), here).alias("toxic_lost"),
        total(share, F.col("fails_here")).alias("shapley"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Interactions of the filters over all documents under ``root``."""
    return audit_filters(scan_table(spark, root, "documents"), scan_table(spark, root, "labels"))
