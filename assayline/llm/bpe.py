"""Byte-level BPE encoding and decoding with a given table of ranks.

Encoding replays the merges over all distinct words of a task's texts together: an inverted index
leads from each token pair to the positions where it stands, merges are applied in rank order to all
those positions at once, and only the pairs next to a merge are looked up again.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.batches import map_frames
from assayline.sources.tables import scan_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# Split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_BYTES = 1 << 21       # bytes of distinct words replayed together
HELD_WORDS = 400_000        # distinct words a task remembers before it starts afresh
FRAME_TOKENS = 1 << 22      # words split before their tokens are looked up
FRAME_ROWS = 500            # in one returned batch


def rank_file(folder: str | None = None) -> bytes:
    """Content of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def gather(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Join the runs ``values[offsets[p]:offsets[p + 1]]`` of all picks."""
    sizes = offsets[picks + 1] - offsets[picks]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(offsets[picks] - ends + sizes, sizes)]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


class BytePairs:
    """The tokens of a rank file and the pairs that merge into each of them."""

    def __init__(self, content: bytes):
        lines = (line.split() for line in content.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = max(ranks.values()) + 1
        spelled = [b""] * self.size
        for token, rank in ranks.items():
            spelled[rank] = token
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.offsets = np.r_[0, np.cumsum([len(t) for t in spelled])]
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:i]] * self.size + ranks[t[i:]], rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        keys, made = np.array(pairs, np.int64).reshape(-1, 2).T
        order = np.argsort(keys)
        self.keys, self.made = keys[order], made[order].astype(np.int32)
        # Tokens that can take part at once in a merge of lower rank than their own.
        part = np.r_[keys // self.size, keys % self.size]
        self.hasty = np.zeros(self.size, bool)
        self.hasty[part[np.r_[made, made] < part]] = True

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Token that each pair merges into, -1 for none."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.made[at], np.int32(-1))

    def decode(self, ids: np.ndarray) -> bytes:
        return gather(self.bytes, self.offsets, ids.astype(np.int64)).tobytes()

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words, joined, and the offsets at which each word's tokens begin."""
        text = np.frombuffer(b"".join(words), np.uint8)
        n = len(text)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        token = np.append(self.of_byte[text], np.int32(0))   # position n stands for "none"
        after = np.arange(1, n + 2, dtype=np.int32)
        before = np.arange(-1, n, dtype=np.int32)
        ends = np.cumsum(sizes)[sizes > 0]
        after[ends - 1] = n
        before[np.r_[0, ends[:-1]][:len(ends)]] = n
        pair = np.full(n + 1, -1, np.int32)
        inner = np.flatnonzero(after[:n] < n).astype(np.int32)
        pair[inner] = self.merged(token[inner], token[after[inner]])
        places: dict[int, list[np.ndarray]] = defaultdict(list)
        waiting: list[int] = []

        def index(at: np.ndarray) -> None:
            at = at[pair[at] >= 0]
            if not len(at):
                return
            at = at[np.argsort(pair[at], kind="stable")]
            ranks = pair[at]
            cuts = np.flatnonzero(run_starts(ranks))
            bounds = cuts.tolist()
            for rank, start, end in zip(ranks[cuts].tolist(), bounds, [*bounds[1:], len(at)]):
                if rank not in places:
                    heapq.heappush(waiting, rank)
                places[rank].append(at[start:end])

        index(inner)
        while waiting:
            rank = heapq.heappop(waiting)
            found = places.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[pair[at] == rank]
            if not len(at):
                continue
            if self.hasty[rank]:                       # leftmost in each word; the others wait their turn
                first = run_starts(word[at])
                if not first.all():
                    places[rank].append(at[~first])
                    heapq.heappush(waiting, rank)
                at = at[first]
            elif len(at) > 1:                          # of overlapping places every other one, from the left
                joined = after[at[:-1]] == at[1:]
                if joined.any():
                    number = np.arange(len(at))
                    run = np.maximum.accumulate(np.where(np.append(False, joined), 0, number))
                    at = at[(number - run) % 2 == 0]
            gone = after[at]
            beyond = after[gone]
            token[at] = rank
            after[at] = beyond
            before[beyond] = at
            pair[gone] = -1
            token[gone] = -1
            left = before[at]
            touched = np.concatenate([at, left[left < n]])
            if len(at) > 1:
                touched = np.unique(touched)
            right = after[touched]
            pair[touched] = np.where(right < n, self.merged(token[touched], token[right]), -1)
            index(touched)
        left = np.flatnonzero(token[:n] >= 0)
        counts = np.bincount(word[left], minlength=len(words)) if n else np.zeros(len(words), np.int64)
        return token[left].astype(np.int32), np.r_[0, np.cumsum(counts)]


@lru_cache(maxsize=2)
def byte_pairs(content: bytes) -> BytePairs:
    return BytePairs(content)


class WordBook:
    """Distinct words seen by a task, numbered, with their tokens."""

    def __init__(self, pairs: BytePairs, pattern: str):
        self.pairs, self.split = pairs, regex.compile(pattern).findall
        self.number: defaultdict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.tokens, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def words(self, text: str | None) -> np.ndarray:
        return np.fromiter(map(self.number.__getitem__, self.split(text or "")), np.int32)

    def learn(self) -> None:
        """Encode the words that are new since the last call."""
        new = [w.encode() for w in list(self.number)[len(self.offsets) - 1:]]
        start, size = 0, 0
        tokens, offsets = [self.tokens], [self.offsets]
        for i, word in enumerate(new, 1):
            size += len(word)
            if size >= CHUNK_BYTES or i == len(new):
                ids, at = self.pairs.encode(new[start:i])
                tokens.append(ids)
                offsets.append(at[1:] + offsets[-1][-1])
                start, size = i, 0
        self.tokens, self.offsets = np.concatenate(tokens), np.concatenate(offsets)


def encode_texts(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """``(doc_id, n_tokens, tokens)`` of every row's column ``text``; tokens are packed as
    little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens.  Each match of ``pattern`` is encoded by itself, without
    special tokens.  Other columns are ignored; repeated rows are encoded each.  With ``decoded`` the
    tokens are also turned back into bytes, in a column of that name.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(ranks)
        book, held, size = WordBook(pairs, pattern), [], 0

        def coded() -> Iterator[pd.DataFrame]:
            book.learn()
            for start in range(0, len(held), FRAME_ROWS):
                part = held[start:start + FRAME_ROWS]
                ids = [gather(book.tokens, book.offsets, words) for _, words in part]
                out = {"doc_id": [doc_id for doc_id, _ in part], "n_tokens": [len(x) for x in ids],
                       "tokens": [x.astype("<u4").tobytes() for x in ids]}
                yield pd.DataFrame(out | {"decoded": [pairs.decode(x) for x in ids]} if decoded else out, dtype=object)

        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                held.append((doc_id, book.words(text)))
                size += len(held[-1][1])
            if size >= FRAME_TOKENS:
                yield from coded()
                held, size = [], 0
                if len(book.number) > HELD_WORDS:
                    book = WordBook(pairs, pattern)
        yield from coded()

    schema = "doc_id long, n_tokens long, tokens binary" + ", decoded binary" * decoded
    return map_frames(docs.select("doc_id", "text"), scan, schema)


def decode_tokens(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, decoded)``: the bytes that column ``tokens`` of each row stands for; null for none."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(ranks)
        for rows in batches:
            texts = [pairs.decode(np.frombuffer(t or b"", "<u4")) for t in rows["tokens"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "decoded": texts})

    return map_frames(encoded.select("doc_id", "tokens"), scan, "doc_id long, decoded binary")


def tokenizer_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document under ``root``; digests of the ids and of the decoded bytes,
    to compare with another tokenizer's without moving the texts."""
    ranks = rank_file()
    coded = encode_texts(scan_table(spark, root, "documents"), ranks, decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
