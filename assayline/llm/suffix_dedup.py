"""Removing strings that repeat an earlier document's, byte by byte, through suffix order.

Put all suffixes of the corpus in order.  The longest factor that a suffix shares with an earlier document is
shared with one of two neighbours: the nearest suffix above it, or below it, that belongs to a smaller document.
A suffix whose longest previous factor reaches ``span`` bytes begins a string that is removed.

Only the first ``span`` bytes of a suffix matter, so the order need not be one order.  Each string of ``span``
bytes holds an anchor, the part of it with the smallest hash; equal strings have equal anchors, and suffixes are
dealt out by their anchor.  Strings whose anchor occurs once are unique and stay where they are.  Tables of hashes
and strings travel packed, one row for all that a group of documents sends to a bucket of anchors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.packets import (
    KEYS,
    NO_ID,
    REMOVED,
    REPEATED,
    Group,
    bucket_edges,
    find_repeated,
    gone_bytes,
    joined,
    packed_keys,
    place_of_document,
    sizes_of,
    text_groups,
    to_table,
)
from assayline.sources.tables import scan_table

SPAN = 50                   # bytes of the shortest string that is removed
ANCHOR = 20                 # bytes of an anchor
COMMON = 100_000            # strings at an anchor from which each is dealt out by its own content
PIECE = 1 << 16             # bytes hashed together
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
_SHIFT, _HALF = np.uint64(29), np.uint64(32)
_LOW = np.uint64((1 << 32) - 1)


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray((max(0, len(text) - 7),), "<u8", text, 0, (1,))


def _mixed(total: np.ndarray, more: np.ndarray, step: int) -> np.ndarray:
    total = (total ^ (total >> _SHIFT)) + more
    return total * _ODD[step % len(_ODD)]


def anchored_strings(text: np.ndarray, ends: np.ndarray, span: int = SPAN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All places of ``text`` at which strings of ``span`` bytes begin, as ranges ``first`` to ``last`` (exclusive)
    that share the anchor with hash ``key``.

    ``ends``: where the documents in ``text`` end; no string crosses an end.
    """
    starts, places, keys = [], [], []
    width = span - ANCHOR + 1
    for piece in range(0, len(text) - span + 1, PIECE):
        words = _words(text[piece:piece + PIECE + span - 1])
        n = len(words) + 8 - ANCHOR
        total = words[:n] * _ODD[3]
        for step, at in enumerate((*range(8, ANCHOR - 8, 8), ANCHOR - 8)):
            total = _mixed(total, words[at:at + n], step)
        total ^= total >> _HALF
        # Place in the low half: of equal hashes the leftmost is the smallest.
        least = ((total * _ODD[0]) & ~_LOW) | np.arange(n, dtype=np.uint64)
        size = 1
        while size < width:
            step = min(size, width - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        place = (least & _LOW).astype(np.int64)
        new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        starts.append(new + piece)
        places.append(place[new] + piece)
        keys.append(total[place[new]])
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first, place, key = np.concatenate(starts), np.concatenate(places), np.concatenate(keys)
    new = np.r_[True, place[1:] != place[:-1]]
    first, place, key = first[new], place[new], key[new]
    doc = np.searchsorted(ends, place, side="right")
    last = np.minimum(np.r_[first[1:], len(text) - span + 1], ends[doc] - span + 1)
    first = np.maximum(first, np.r_[0, ends[:-1]][doc])
    real = first < last
    return first[real], last[real], key[real]


def string_hashes(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash of each string of at least eight bytes."""
    words, total = _words(text), sizes.astype(np.uint64) * _ODD[1]
    for step, at in enumerate(range(0, int(sizes.max(initial=0)), 8)):
        total = _mixed(total, words[starts + np.minimum(at, sizes - 8)], step)
    return total ^ (total >> _HALF)


def _shared_above(docs: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """What each suffix shares with the nearest one above it of a smaller document; ``shared``: with the next above."""
    shared, above = shared.copy(), np.arange(len(docs)) - 1
    todo = np.flatnonzero((above >= 0) & (docs[above] >= docs))
    while len(todo):
        # Whatever lies between a suffix and its pointer belongs to no smaller document, so pointers can be followed.
        over = above[todo]
        shared[todo] = np.minimum(shared[todo], shared[over])
        above[todo] = above[over]
        todo = todo[(above[todo] >= 0) & (docs[above[todo]] >= docs[todo])]
    return np.where(above >= 0, shared, 0)


def longest_previous_factors(text: np.ndarray, starts: np.ndarray, docs: np.ndarray, span: int = SPAN) -> np.ndarray:
    """Bytes, ``span`` at most, that the suffix at each of ``starts`` shares with one of a smaller document.

    ``docs``: the document that each suffix belongs to; all suffixes hold ``span`` bytes at least.
    """
    words = _words(text)
    order = np.lexsort((docs, *(words[starts + at].byteswap() for at in (span - 8, *reversed(range(0, span - 8, 8))))))
    starts, docs = starts[order], docs[order]
    shared = np.zeros(len(starts), np.int64)
    for piece in range(1, len(starts), PIECE):
        here = starts[piece:piece + PIECE]
        apart = text[here[:, None] + np.arange(span)] != text[starts[piece - 1:piece - 1 + len(here), None] + np.arange(span)]
        shared[piece:piece + PIECE] = np.where(apart.any(axis=1), apart.argmax(axis=1), span)
    below = _shared_above(docs[::-1], np.r_[0, shared[:0:-1]] if len(shared) else shared)[::-1]
    found = np.empty_like(shared)
    found[order] = np.maximum(_shared_above(docs, shared), below)
    return found


STRINGS = "bucket int, part int, keys binary, docs binary, starts binary, sizes binary, text binary, done binary"
KEPT = "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary"


def _list_anchors(buckets: int, span: int) -> Callable:
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        group = Group(rows)
        return packed_keys(key[0].as_py(), anchored_strings(group.text, group.ends, span)[2], buckets)

    return run


def _send_strings(buckets: int, span: int) -> Callable:
    """Strings around repeated anchors.  Of equal ones in the group only the first document's go on."""

    def run(key: tuple, rows: pa.Table, repeated: pa.Table) -> pa.Table:
        group = Group(rows)
        first, last, anchor = anchored_strings(group.text, group.ends, span)
        told, common = joined(repeated["keys"], "<u8"), joined(repeated["common"], "?")
        if not len(told) or not len(anchor):
            return to_table([], STRINGS)
        order = np.argsort(told)
        found = order[np.minimum(np.searchsorted(told, anchor, sorter=order), len(told) - 1)]
        again = told[found] == anchor
        first, last, anchor, common = first[again], last[again], anchor[again], common[found[again]]
        each = np.where(common, last - first, 1)
        offset = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        alone = np.repeat(common, each)
        first, last, anchor = (np.repeat(x, each) for x in (first, last, anchor))
        first = first + offset
        sizes = np.where(alone, span, last - first + span - 1)
        hashes = string_hashes(group.text, first, sizes)
        anchor = np.where(alone, hashes, anchor)
        doc = group.docs[np.searchsorted(group.ends, first, side="right")]
        order = np.lexsort((doc, hashes, anchor))
        first, sizes, hashes, anchor, doc = (x[order] for x in (first, sizes, hashes, anchor, doc))
        later = _later(anchor, hashes, doc)
        done = np.stack([first[later], sizes[later]]).tobytes()
        first, sizes, hashes, anchor, doc = (x[~later] for x in (first, sizes, hashes, anchor, doc))
        numbers, edges = bucket_edges(anchor, buckets)
        out = []
        for b, i, j in zip(numbers.tolist(), edges, edges[1:]):
            within = np.arange(sizes[i:j].sum()) + np.repeat(first[i:j] - np.cumsum(sizes[i:j]) + sizes[i:j], sizes[i:j])
            out.append((b, key[0].as_py(), anchor[i:j].tobytes(), doc[i:j].tobytes(), first[i:j].tobytes(), sizes[i:j].astype("<i4").tobytes(),
                        pa.compress(group.text[within].tobytes(), "zstd", asbytes=True), b"" if out else done))
        return to_table(out, STRINGS)

    return run


def _later(anchor: np.ndarray, hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which strings, sorted by anchor, hash and document, equal one of a smaller document."""
    if not len(doc):
        return np.zeros(0, bool)
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (hashes[1:] != hashes[:-1])]
    return doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]


def _judge_strings(span: int) -> Callable:
    """Places of all groups at which strings begin that a smaller document holds."""

    def run(rows: pa.Table) -> pa.Table:
        anchor, doc, at = joined(rows["keys"], "<u8"), joined(rows["docs"], "<i8"), joined(rows["starts"], "<i8")
        sizes, strings = joined(rows["sizes"], "<i4").astype(np.int64), sizes_of(rows["keys"], 8)
        part = np.repeat(np.arange(len(rows)), strings)
        begin, last = np.cumsum(sizes) - sizes, np.cumsum(strings)
        packed = np.diff(np.r_[0, np.cumsum(sizes)[last - 1]]).tolist()
        text = np.frombuffer(b"".join(pa.decompress(t, n, "zstd", asbytes=True) for t, n in zip(rows["text"].to_pylist(), packed)), "u1")
        hashes = string_hashes(text, begin, sizes)
        order = np.lexsort((doc, hashes, anchor))
        anchor, hashes, doc, at, sizes, part, begin = (x[order] for x in (anchor, hashes, doc, at, sizes, part, begin))
        later = _later(anchor, hashes, doc)
        # Equal strings have one place in the order: their first document stands for them.  An anchor with one
        # document left has nothing to compare.
        rest = np.flatnonzero(~later)
        new = np.r_[True, anchor[rest][1:] != anchor[rest][:-1]] if len(rest) else np.zeros(0, bool)
        group = np.cumsum(new) - 1
        head = doc[rest][new][group]
        several = np.zeros(new.sum(), bool)
        several[group[doc[rest] != head]] = True
        rest = rest[several[group]]
        each = sizes[rest] - span + 1
        owner = np.repeat(rest, each)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
        again = longest_previous_factors(text, begin[owner] + offset, doc[owner], span) >= span
        part = np.r_[part[later], part[owner[again]]]
        starts = np.r_[at[later], at[owner[again]] + offset[again]]
        sizes = np.r_[sizes[later], np.full(again.sum(), span)]
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(len(rows) + 1))
        out = []
        for number, (i, j, done) in enumerate(zip(edges, edges[1:], rows["done"].to_pylist())):
            before = np.frombuffer(done, np.int64).reshape(2, -1)
            out.append((rows["part"][number].as_py(), np.r_[before[0], starts[order[i:j]]].tobytes(),
                        np.r_[before[1], sizes[order[i:j]]].astype("<i4").tobytes()))
        return to_table(out, REMOVED)

    return run


def _cut(rows: pa.Table, removed: pa.Table) -> pa.Table:
    group, out = Group(rows), []
    gone = gone_bytes(group, removed)
    for doc, start, end in zip(group.docs.tolist(), np.r_[0, group.ends[:-1]], group.ends):
        here = gone[start:end]
        edges = np.flatnonzero(np.diff(np.r_[False, here, False].astype(np.int8)))
        out.append((doc, end - start, edges[::2], edges[1::2], group.text[start:end][~here].tobytes()))
    return to_table(out, KEPT)


def drop_repeated_strings(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """Remove from each text every byte inside a string of ``span`` bytes that also begins in a document of
    smaller doc_id.  Overlaps count, and strings are judged on the texts as they come in.

    One row per row of ``docs`` (``doc_id``, ``text``; others are ignored): ``doc_id, n_bytes``, the removed runs from
    ``starts`` to ``ends`` (in bytes of the text) and ``kept``, the bytes that are left, which need not be whole
    characters.  A null text counts as empty.  Rows with equal ids do not remove from each other; null ids come first in the
    order.  An empty table gives an empty table.
    """
    place = place_of_document(docs)
    groups, parts = text_groups(docs.select(place.alias("doc"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")))
    repeated = groups.applyInArrow(_list_anchors(parts, span), KEYS).groupBy("bucket").applyInArrow(find_repeated(COMMON), REPEATED)
    strings = groups.cogroup(repeated.groupBy("part")).applyInArrow(_send_strings(parts, span), STRINGS)
    removed = strings.groupBy("bucket").applyInArrow(_judge_strings(span), REMOVED)
    kept = groups.cogroup(removed.groupBy("part")).applyInArrow(_cut, KEPT)
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Sizes and digests of every document under ``root`` without the strings that repeat earlier ones."""
    kept = drop_repeated_strings(scan_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                       F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
