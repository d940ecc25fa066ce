"""Looking for repeated content with tables of hashes that travel packed.

Documents are dealt into groups of bounded size.  A group sends its hashes to buckets, one row for each bucket; a bucket sees
all occurrences of a hash and tells the groups what repeats.  Content is addressed by its place in the joined texts of a group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

GROUP_BYTES = 1 << 23       # text in a group of documents, about
NO_ID = -(1 << 63)          # stands for a null doc_id, which comes first in the order
_HALF = np.uint64(32)

KEYS = "bucket int, part int, keys binary, counts binary"
REPEATED = "part int, keys binary, common binary"
REMOVED = "part int, starts binary, sizes binary"


def place_of_document(docs: DataFrame) -> Column:
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID))


def text_groups(texts: DataFrame) -> tuple[GroupedData, int]:
    """``texts`` (``doc``, ``text`` in bytes, and any others) grouped by a new column ``part``, and the number of groups.

    Steps that read the groups should follow each other in one query: Spark then shuffles the texts once for all of them.
    """
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES
    return texts.select(F.pmod(F.xxhash64("doc"), F.lit(parts)).cast("int").alias("part"), "*").groupBy("part"), parts


class Group:
    """The texts of a group of documents, in order of document, behind each other."""

    def __init__(self, rows: pa.Table):
        docs, texts = rows["doc"].to_pylist(), [text or b"" for text in rows["text"].to_pylist()]
        self.rows = sorted(range(len(docs)), key=lambda i: (docs[i], texts[i]))
        self.docs = np.array([docs[i] for i in self.rows], np.int64)
        self.texts = [texts[i] for i in self.rows]
        self.text = np.frombuffer(b"".join(self.texts), np.uint8)
        self.ends = np.cumsum([len(text) for text in self.texts], dtype=np.int64)


def joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def sizes_of(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.array([len(x) // width for x in column.to_pylist()], np.int64)


def bucket_edges(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that sorted keys fall into, and where each begins, with the end of the last."""
    bucket = ((keys >> _HALF) * np.uint64(buckets) >> _HALF).astype(np.int64)
    edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return bucket[edges], np.r_[edges, len(keys)]


def to_table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))]
    return pa.table([pa.array([row[i] for row in rows], kind) for i, (_, kind) in enumerate(fields)], schema=pa.schema(fields))


def packed_keys(part: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """A group's hashes and how often it holds each, by bucket."""
    keys, counts = np.unique(keys, return_counts=True)
    numbers, edges = bucket_edges(keys, buckets)
    return to_table([(b, part, keys[i:j].tobytes(), counts[i:j].astype("<u4").tobytes())
                     for b, i, j in zip(numbers.tolist(), edges, edges[1:])], KEYS)


def find_repeated(common: int) -> Callable:
    """Hashes that occur twice or more, told to each group that holds them, and whether over ``common`` times."""

    def run(rows: pa.Table) -> pa.Table:
        keys, counts = joined(rows["keys"], "<u8"), joined(rows["counts"], "<u4").astype(np.int64)
        _, member = np.unique(keys, return_inverse=True)
        total = np.bincount(member, counts)[member]
        out, end = [], 0
        for part, size in zip(rows["part"].to_pylist(), sizes_of(rows["keys"], 8)):
            start, end = end, end + size
            again = total[start:end] > 1
            out.append((part, keys[start:end][again].tobytes(), (total[start:end][again] > common).tobytes()))
        return to_table(out, REPEATED)

    return run


def gone_bytes(group: Group, removed: pa.Table) -> np.ndarray:
    """Which bytes of a group's texts lie in a removed range."""
    starts, sizes, n = joined(removed["starts"], "<i8"), joined(removed["sizes"], "<i4"), len(group.text)
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(starts + sizes, minlength=n + 1))[:n] > 0
