"""Removing passages that repeat an earlier document's, by winnowing over the hashes of lines.

Texts are cut into lines, and lines at punctuation and capitals, so that a passage is cut alike wherever it stands.  A
window is a run of lines just long enough to be deleted.  Its fingerprint is the line with the smallest hash; equal
windows have equal fingerprints, and neighbouring windows mostly share theirs, so few lines are selected.  Only where a
fingerprint stands elsewhere too, the match is extended to both sides: each window around it is looked up as a whole, and
goes if it stood before.  Windows begin at every line and end at every line, so together they cover whole repeated runs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.packets import (
    KEYS,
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

MIN_WORDS = 30              # shortest repeated run that is deleted; also the window
PLAIN_WORDS = 4             # shorter lines are often common phrases, and fingerprints only where a window has no others
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BREAKS = np.isin(np.arange(256), list(b".!?,;:"))


def _capital(text: np.ndarray) -> np.ndarray:
    """Whether a capital (Latin, Greek or Cyrillic) begins at each byte of UTF-8 text."""
    after = np.r_[text[1:], np.uint8(0)]
    return (((text >= 65) & (text <= 90)) | ((text == 0xC3) & (after >= 0x80) & (after <= 0x9E))
            | ((text == 0xCE) & (after >= 0x91) & (after <= 0xA9)) | ((text == 0xD0) & (after >= 0x80) & (after <= 0xAF)))


def line_starts(text: bytes) -> np.ndarray:
    """Offsets at which the lines of a text begin: after a line break, after white space behind
    punctuation and at capitalised words."""
    b = np.frombuffer(text, np.uint8)
    if not len(b):
        return np.zeros(0, np.int64)
    blank = (b == 32) | ((b >= 9) & (b <= 13))
    ended = np.r_[False, _BREAKS[b[:-1]]]
    cut = blank & ((b == 10) | ended | np.r_[_capital(b)[1:], False])
    starts = np.flatnonzero(cut) + 1
    return np.r_[0, starts[starts < len(b)]]


def line_words(text: bytes, starts: np.ndarray) -> np.ndarray:
    """Number of words that begin in each line."""
    b = np.frombuffer(text, np.uint8)
    blank = (b == 32) | ((b >= 9) & (b <= 13))
    return np.add.reduceat((~blank & np.r_[True, blank[:-1]]).astype(np.int64), starts) if len(starts) else starts


class Lines:
    """Hashes, word counts and places of the lines of several texts together."""

    def __init__(self, texts: list[bytes]):
        # Joined by line breaks, all texts are cut at once; a line that begins at such a break is none.
        joined = b"\n".join(texts)
        behind = np.cumsum([len(t) + 1 for t in texts])
        starts = line_starts(joined)
        text = np.searchsorted(behind, starts, side="right")
        real = starts < behind[text] - 1
        starts, self.text = starts[real], text[real]
        self.sizes = np.bincount(self.text, minlength=len(texts))
        self.words = line_words(joined, starts)
        ends = np.minimum(np.r_[starts[1:], len(joined)], behind[self.text] - 1)
        self.hashes = np.array([xxhash.xxh64_intdigest(joined[a:b].strip()) for a, b in zip(starts.tolist(), ends.tolist())],
                               np.uint64)
        # Places in the texts joined by nothing.
        self.starts, self.ends = starts - self.text, ends - self.text

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """First line and last line (exclusive) of every run that holds enough words, but not without its first or last line."""
        total, behind = np.r_[0, np.cumsum(self.words)], np.cumsum(self.sizes)[self.text]
        line = np.arange(len(self.words))
        until = np.searchsorted(total, total[:-1] + MIN_WORDS)
        since = np.searchsorted(total, total[1:] - MIN_WORDS, side="right") - 1
        forth, back = until <= behind, since >= behind - self.sizes[self.text]
        runs = np.unique(np.r_[line[forth] * (len(line) + 1) + until[forth], since[back] * (len(line) + 1) + line[back] + 1])
        return runs // (len(line) + 1), runs % (len(line) + 1)

    def fingerprints(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The selected line of each window: the smallest hash, the first of equal ones."""
        rank = (self.hashes >> np.uint64(33)) | ((self.words < PLAIN_WORDS).astype(np.uint64) << np.uint64(31))
        least = [(rank << np.uint64(32)) | np.arange(len(rank), dtype=np.uint64)]
        depth = np.frexp(last - first)[1] - 1
        while len(least) <= depth.max(initial=0):
            step = 1 << (len(least) - 1)
            least.append(np.r_[np.minimum(least[-1][:-step], least[-1][step:]), least[-1][len(rank) - step:]])
        table = np.stack(least) if len(rank) else np.zeros((1, 0), np.uint64)
        chosen = np.minimum(table[depth, first], table[depth, last - (1 << depth)])
        return (chosen & np.uint64((1 << 32) - 1)).astype(np.int64)

    def window_hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """One hash of all lines in each window."""
        n = len(self.words)
        powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _STEP)])
        inverse = np.cumprod(np.r_[np.uint64(1), np.full(n, _BACK)])
        total = np.r_[np.uint64(0), np.cumsum(self.hashes * powers[:n])]
        value = (total[last] - total[first]) * inverse[first]
        return (value ^ (value >> np.uint64(31))) * _STEP


WINDOWS = "bucket int, part int, prints binary, docs binary, starts binary, sizes binary, done binary"


def _list_fingerprints(buckets: int) -> Callable:
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        lines = Lines(Group(rows).texts)
        return packed_keys(key[0].as_py(), lines.hashes[np.unique(lines.fingerprints(*lines.windows()))], buckets)

    return run


def _send_windows(buckets: int) -> Callable:
    """Windows around repeated fingerprints.  Those that stood before in the group are done with."""

    def run(key: tuple, rows: pa.Table, repeated: pa.Table) -> pa.Table:
        group, told = Group(rows), np.sort(joined(repeated["keys"], "<u8"))
        lines = Lines(group.texts)
        first, last = lines.windows()
        prints = lines.hashes[lines.fingerprints(first, last)]
        if not len(told) or not len(prints):
            return to_table([], WINDOWS)
        again = told[np.minimum(np.searchsorted(told, prints), len(told) - 1)] == prints
        first, last = first[again], last[again]
        starts, ends, text = lines.starts[first], lines.ends[last - 1], lines.text[first]
        value, doc = lines.window_hashes(first, last), group.docs[text]
        within = starts - np.r_[0, group.ends][text]
        order = np.lexsort((within, doc, value))
        starts, sizes, value, doc, within = (x[order] for x in (starts, ends - starts, value, doc, within))
        new = np.r_[True, value[1:] != value[:-1]] if len(value) else np.zeros(0, bool)
        head = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (doc != doc[head]) | (within != within[head])
        done = np.stack([starts[later], sizes[later]]).tobytes()
        starts, sizes, value, doc = (x[~later] for x in (starts, sizes, value, doc))
        numbers, edges = bucket_edges(value, buckets)
        return to_table([(b, key[0].as_py(), value[i:j].tobytes(), doc[i:j].tobytes(), starts[i:j].tobytes(),
                          sizes[i:j].astype("<i4").tobytes(), b"" if i else done)
                         for b, i, j in zip(numbers.tolist(), edges.tolist(), edges[1:].tolist())], WINDOWS)

    return run


def _judge_windows(rows: pa.Table) -> pa.Table:
    """Windows of all groups that a document of smaller id holds."""
    value, doc = joined(rows["prints"], "<u8"), joined(rows["docs"], "<i8")
    order = np.lexsort((doc, value))
    new = np.r_[True, value[order][1:] != value[order][:-1]]
    later = np.zeros(len(doc), bool)
    later[order] = doc[order] > doc[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    out, end = [], 0
    for part, size, starts, sizes, done in zip(rows["part"].to_pylist(), sizes_of(rows["prints"], 8), *(
            rows[c].to_pylist() for c in ("starts", "sizes", "done"))):
        start, end = end, end + size
        gone, before = later[start:end], np.frombuffer(done, np.int64).reshape(2, -1)
        out.append((part, np.r_[before[0], np.frombuffer(starts, "<i8")[gone]].tobytes(),
                    np.r_[before[1], np.frombuffer(sizes, "<i4")[gone]].astype("<i4").tobytes()))
    return to_table(out, REMOVED)


def _shorten(rows: pa.Table, removed: pa.Table) -> pa.Table:
    group = Group(rows)
    gone, texts = gone_bytes(group, removed), rows["text"].to_pylist()
    for row, text, end in zip(group.rows, group.texts, group.ends.tolist()):
        here = gone[end - len(text):end]
        if here.any():
            texts[row] = group.text[end - len(text):end][~here].tobytes()
    return rows.drop_columns(["part", "doc"]).set_column(0, "text", pa.array(texts, pa.binary()))


def drop_repeated_runs(docs: DataFrame) -> DataFrame:
    """``docs``, all rows and columns, with passages removed from ``text`` that repeat earlier ones.

    A line goes if it lies in a run of lines of at least 30 words that also stands in a document of lower doc_id or
    further up in the same one, so one copy of everything stays.  An exact copy of a document is left with an empty text.
    Null and short texts stay as they are.  Rows that repeat both id and text count as one document and come out alike;
    rows with equal ids and other texts are ordered by where in the text a passage stands; null ids come first in the
    order.  An empty table gives an empty table.
    """
    # Numbered names, as the columns may be called anything.
    others = [c for c in docs.columns if c != "text"]
    table = docs.select(place_of_document(docs).alias("doc"), docs["text"].cast("binary").alias("text"),
                        *(docs[c].alias(f"other_{i}") for i, c in enumerate(others)))
    groups, parts = text_groups(table)
    repeated = groups.applyInArrow(_list_fingerprints(parts), KEYS).groupBy("bucket").applyInArrow(find_repeated(0), REPEATED)
    windows = groups.cogroup(repeated.groupBy("part")).applyInArrow(_send_windows(parts), WINDOWS)
    removed = windows.groupBy("bucket").applyInArrow(_judge_windows, REMOVED)
    left = groups.cogroup(removed.groupBy("part")).applyInArrow(_shorten, table.drop("doc").schema)
    names = {c: F.col(f"other_{i}") for i, c in enumerate(others)} | {"text": F.col("text").cast("string")}
    return left.select(*(names[c].alias(c) for c in docs.columns))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document under ``root`` without the passages that repeat earlier ones."""
    return drop_repeated_runs(scan_table(spark, root, "documents").select("doc_id", "text"))
