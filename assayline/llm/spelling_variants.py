"""Grouping the spelling variants of a corpus' words, found in FM-indexes of its vocabulary.

An FM-index holds the suffixes of a text in order; all that begin with one string are an interval of ranks, and one
look-up narrows it by a symbol.  With an index of the words and one of the words reversed, a search can start at either
end of a word.  A word one change away agrees on the whole first half or on the whole second half, so two searches find all: one
matches the first half exactly and goes on to the right, one matches the second half and goes on to the left, each
allowing one change on its way.  Words are dealt out by their halves, so that each index covers a part of the vocabulary.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.batches import map_frames
from assayline.llm.storage import stored
from assayline.sources.tables import scan_table

MIN_LENGTH = 5              # code points
MIN_COUNT = 3
DOMINANCE = 2               # times as frequent as a word that its form must be
TYPO_EVERY = 97             # one of so many (document, word) pairs loses a letter
INDEX_ROWS = 200_000        # words handed to one index, about
HELD_WORDS = 300_000        # distinct words counted before they are passed on
_GAP = 1                    # symbol around words, above the 0 that ends the text; letters are Latin-1 codes

_runs = re.compile("[a-zÀ-ÿ]+").findall


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; the last symbol is the smallest and occurs once."""
    rank, step = text.astype(np.int64), 1
    while True:
        key = rank * (len(text) + 256) + np.r_[rank[step:], np.zeros(min(step, len(text)), np.int64)][:len(text)]
        order = np.argsort(key, kind="stable")
        new = np.r_[0, np.cumsum(key[order][1:] != key[order][:-1])]
        rank = np.empty_like(rank)
        rank[order] = new
        if new[-1] == len(text) - 1:
            return order
        step *= 2


class FMIndex:
    """Suffix-rank intervals of the words in a text, extended to the left symbol by symbol."""

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\x01" + "\x01".join(words) + "\x01\x00").encode("latin-1"), np.uint8)
        order = suffix_order(text)
        self.size = len(text)
        self.before = text[order - 1].astype(np.int64)
        places = np.argsort(self.before, kind="stable")
        self.steps = self.before[places] * (self.size + 1) + places
        self.letters = np.unique(text[text > _GAP]).astype(np.int64)
        self.word = (np.cumsum(text == _GAP) - 1)[order]

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes that have ``symbol`` before what they had."""
        base = symbol * (self.size + 1)
        return np.searchsorted(self.steps, base + low), np.searchsorted(self.steps, base + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (interval number, letter) worth extending by."""
        wide = np.flatnonzero(high - low > len(self.letters))
        few = np.flatnonzero(high - low <= len(self.letters))
        sizes = (high - low)[few]
        at = np.arange(sizes.sum()) + np.repeat(low[few] - np.cumsum(sizes) + sizes, sizes)
        pairs = np.unique(np.repeat(few, sizes) * 256 + self.before[at])
        pairs = pairs[pairs % 256 > _GAP]
        return (np.r_[pairs // 256, np.repeat(wide, len(self.letters))],
                np.r_[pairs % 256, np.tile(self.letters, len(wide))])

    def one_change_away(self, patterns: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (pattern number, word number) that differ by one inserted, deleted or replaced symbol.

        Patterns list their symbols from right to left, as they are matched; the change lies behind the first ``exact``.
        """
        ends = np.array([len(p) for p in patterns], np.int64) + 1
        table = np.full((len(patterns), ends.max(initial=0) + 1), _GAP, np.int64)
        table[:, 1:][np.arange(1, table.shape[1]) < ends[:, None]] = np.frombuffer("".join(patterns).encode("latin-1"), np.uint8)
        none = np.zeros(0, np.int64)
        same = np.arange(len(patterns)), np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        changed, found = (none, none, none), [(none, none)]
        for at in range(table.shape[1]):
            query, low, high = same
            may_change = np.flatnonzero(at > exact[query])
            of, letter = self.letters_before(low[may_change], high[may_change])
            of = may_change[of]
            more = (query[of], *self.extend(low[of], high[of], letter))
            letter_here = at < ends[query]
            replaced = letter_here[of] & (table[query[of], at] != letter)
            deleted = may_change[letter_here[may_change]]
            # Behind an inserted symbol the pattern goes on here; behind a replaced or deleted one, at the next place.
            query, low, high = self._follow(*(np.r_[a, b] for a, b in zip(changed, more)), table[:, at])
            done = at == ends[query]
            found.append((query[done], low[done]))
            changed = tuple(np.r_[a[~done], b[replaced], c[deleted]] for a, b, c in zip((query, low, high), more, same))
            query, low, high = self._follow(*same, table[:, at])
            same = tuple(x[at < ends[query]] for x in (query, low, high))
        query, low = (np.concatenate(x) for x in zip(*found))
        pairs = np.unique(query * self.size + self.word[low])
        return pairs // self.size, pairs % self.size

    def _follow(self, query: np.ndarray, low: np.ndarray, high: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Extend by the patterns' own symbols; drops what then matches nowhere."""
        low, high = self.extend(low, high, symbols[query])
        return tuple(x[low < high] for x in (query, low, high))


def _search(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """How many near words each searched word has in this part of the vocabulary, and the most frequent of them."""
    known = rows[rows["side"] == 0].sort_values("word")
    words, counts = known["word"].tolist(), known["n"].to_numpy(np.int64)
    out = []
    for side in (1, 2) if words else ():
        asked = rows["word"][rows["side"] == side].tolist()
        half = np.array([len(w) // 2 for w in asked], np.int64)
        if side == 1:
            # Reversed, the words' first halves are matched first, to the right.
            q, found = FMIndex([w[::-1] for w in words]).one_change_away(asked, half)
        else:
            q, found = FMIndex(words).one_change_away([w[::-1] for w in asked], np.array([len(w) for w in asked], np.int64) - half)
            fresh = np.array([not words[j].startswith(asked[i][:half[i]]) for i, j in zip(q, found)], bool)
            q, found = q[fresh], found[fresh]
        # Words are numbered in order, so the smallest of the most frequent comes first.
        order = np.lexsort((found, -counts[found], q))
        q, found = q[order], found[order]
        first = np.flatnonzero(np.r_[True, q[1:] != q[:-1]]) if len(q) else q
        out.append(pd.DataFrame({"word": [asked[i] for i in q[first]], "near": [words[i] for i in found[first]],
                                 "near_n": counts[found[first]], "n_near": np.diff(np.r_[first, len(q)])}))
    return pd.concat(out) if out else pd.DataFrame({"word": [], "near": [], "near_n": [], "n_near": []})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n``: number of words one change away, and the most frequent one of them.

    ``vocabulary``: distinct ``word`` of at least four Latin-1 letters, and its count ``n``.  Words without near ones are
    left out; of equally frequent ones the smallest counts.
    """
    parts = 1 + vocabulary.count() * 6 // INDEX_ROWS
    size = F.length("word")

    def dealt(side: int, end: str, length: Column) -> Column:
        half = F.left("word", length) if end == "first" else F.right("word", length)
        return F.struct(F.pmod(F.xxhash64(F.lit(end), half), F.lit(parts)).cast("int").alias("part"), F.lit(side).alias("side"))

    # Words of one letter more or less are searched for by halves of their own length.
    places = F.array_distinct(F.array(
        *(dealt(0, "first", F.floor((size + k) / 2).cast("int")) for k in (-1, 0, 1)),
        *(dealt(0, "second", F.ceil((size + k) / 2).cast("int")) for k in (-1, 0, 1)),
        dealt(1, "first", F.floor(size / 2).cast("int")), dealt(2, "second", F.ceil(size / 2).cast("int"))))
    found = (vocabulary.select("word", "n", F.explode(places).alias("p")).select("p.part", "p.side", "word", "n")
             .groupBy("part").applyInPandas(_search, "word string, near string, near_n long, n_near long"))
    best = F.min(F.struct((-F.col("near_n")).alias("rare"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.rare")).alias("near_n"))


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[str] = Counter()
    for rows in batches:
        for doc_id, text in zip(rows["doc_id"], rows["text"]):
            start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
            for run, n in Counter(_runs((text or b"").lower().decode())).items():
                pick = zlib.crc32(run.encode(), start)
                if pick % TYPO_EVERY == 0:
                    at = pick % len(run)
                    run = run[:at] + run[at + 1:]
                counts[run] += n
        if len(counts) > HELD_WORDS:
            yield pd.DataFrame(counts.items(), columns=["word", "n"])
            counts = Counter()
    if counts:
        yield pd.DataFrame(counts.items(), columns=["word", "n"])


def count_words_with_typos(docs: DataFrame) -> DataFrame:
    """``word, n``: runs of letters (ASCII and Latin-1) in the whole texts, A-Z in lower case, of five code points and three occurrences at least.

    As the texts are clean, one in 97 pairs of document and word is misspelt on purpose: it loses a letter, chosen by the
    pair's CRC-32.  Null texts hold no words, a null doc_id counts as an empty one, repeated rows count each.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    counts = map_frames(texts, _count_runs, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where((F.length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT))


def group_variants(vocabulary: DataFrame) -> DataFrame:
    """Link each word to its standard form and follow the forms to the last.

    One row per row of ``vocabulary`` (distinct ``word`` and count ``n``): ``word``; ``form``, its most frequent near word, or null
    if that is not at least twice as frequent; ``root``, the last form, the word itself if it has none; ``n``; ``n_near``, the number of
    words one change away; ``form_n``.  An empty table gives an empty table.
    """
    near = near_words(vocabulary)
    taken = F.col("near_n") >= DOMINANCE * F.col("n")
    forms = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, F.col("near")).alias("form"), F.when(taken, F.col("near_n")).alias("form_n")), "word-forms")
    # Counts double from form to form, so chains are short; each round halves what is left of them.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents under ``root``."""
    return group_variants(stored(count_words_with_typos(scan_table(spark, root, "documents")), "vocabulary"))
