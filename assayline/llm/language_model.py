"""Log-probabilities of texts under a log-bilinear neural language model.

The model predicts a word's class from the two words before it: their vectors, each scaled for its
place, add up to a prediction that is compared with the vectors of groups of classes, and then with those
of the classes in the word's group.  The most frequent words are a class each.  The others share classes by their endings, which tell much of a word's part in a
sentence; there are more of these the more words there are, and inside one a word is as likely as it is
frequent.  Partitions
train copies of the model by noise-contrastive estimation, which are then averaged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.batches import map_frames
from assayline.llm.quality_classifier import in_fold
from assayline.llm.storage import stored
from assayline.sources.tables import scan_table

END = b"\n"                 # closes every text; white space is never a word
CLASSES = 1024              # words with a class of their own
ENDING = 3                  # bytes at the end of other words that decide on their class
WIDTH = 32
CONTEXT = 2
FREQUENT_SHARE = 4e-6       # words at or above this share of all tokens are sent to every task: 250,000 at most
FIRST_ROUND = 8             # one text in so many trains the starting point of the others
BATCH = 8192
NOISE = 128
RATE = 0.1
HELD_WORDS = 300_000
CONTEXTS = 1 << 15          # contexts looked at together


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a text, A-Z in lower case, and the closing mark."""
    words = (text or b"").lower().split()
    words.append(END)
    return words


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all rows' ``text``; tasks add up their own counts before the shuffle."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for rows in batches:
            for text in rows["text"]:
                counts.update(words_of(text))
                if len(counts) > HELD_WORDS:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    return map_frames(texts, scan, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class WordClasses:
    """Classes of all words: first those of single words, then ``shared`` ones for the endings of others."""

    own: dict[bytes, int]
    shared: int

    def of(self, words: list[bytes]) -> np.ndarray:
        own, first, shared = self.own, len(self.own), self.shared
        return np.fromiter((own[w] if w in own else first + crc32(w[-ENDING:]) % shared for w in words), np.int64, len(words))

    def sizes(self, counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and distinct words of each shared class."""
        tokens, words = np.zeros(self.shared), np.zeros(self.shared)
        ending = F.crc32(F.substring("word", -ENDING, ENDING)) % self.shared
        others = counts.where(~F.col("word").isin([bytearray(w) for w in self.own]))
        for row in others.groupBy(ending.alias("k")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
            tokens[row["k"]], words[row["k"]] = row["n"], row["words"]
        return tokens, words


@dataclass
class LogBilinear:
    """Vectors of the context words, scales of their places, vectors of the classes and of their groups.

    The last number of a class or group vector is its bias, which says how likely it is anywhere.
    Classes lie in groups of ``size``, about as many as there are groups.  A class is as likely as its group,
    times its share inside: two short sums make a probability, however many classes there are.
    """

    context: np.ndarray
    places: np.ndarray
    classes: np.ndarray
    groups: np.ndarray

    @classmethod
    def start(cls, frequency: np.ndarray, seed: int = 0) -> LogBilinear:
        random = np.random.default_rng(seed)
        groups, inside = shares_in_groups(frequency)
        draw = lambda n: random.normal(0, 0.1, (n, WIDTH))
        parts = (draw(len(inside)), np.ones((CONTEXT, WIDTH)), *(np.c_[draw(len(x)), np.log(x)] for x in (inside, groups)))
        return cls(*(part.astype(np.float32) for part in parts))

    @property
    def size(self) -> int:
        return group_size(len(self.classes))

    def pack(self) -> bytes:
        return np.concatenate([p.ravel() for p in vars(self).values()]).tobytes()

    def unpack(self, values: np.ndarray) -> LogBilinear:
        cuts = np.cumsum([p.size for p in vars(self).values()])[:-1]
        return LogBilinear(*(v.reshape(p.shape).astype(np.float32) for v, p in zip(np.split(values, cuts), vars(self).values())))

    def expected(self, context: np.ndarray) -> np.ndarray:
        """Predictions from contexts, and a one behind each for the bias."""
        h = np.ones((len(context), WIDTH + 1), np.float32)
        h[:, :-1] = sum(self.context[context[:, j]] * self.places[j] for j in range(CONTEXT))
        return h

    def by_group(self, target: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
        """Rows whose target lies in a group, and where the group's classes are."""
        order, groups, first = runs(target // self.size)
        for group, rows in zip(groups, np.split(order, first[1:])):
            yield rows, slice(group * self.size, (group + 1) * self.size)

    def log10(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each target class after its context."""
        out = np.empty(len(target), np.float64)
        for start in range(0, len(target), CONTEXTS):
            some, h = target[start:start + CONTEXTS], self.expected(context[start:start + CONTEXTS])
            out[start:start + CONTEXTS] = log_share(h @ self.groups.T, some // self.size)
            for rows, inside in self.by_group(some):
                out[start + rows] += log_share(h[rows] @ self.classes[inside].T, some[rows] - inside.start)
        return out / np.log(10)


def group_size(classes: int) -> int:
    return math.isqrt(max(0, classes - 1)) + 1


def shares_in_groups(frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of each group in all words, and of each class in its group."""
    size = group_size(len(frequency))
    groups = np.add.reduceat(frequency, np.arange(0, len(frequency), size))
    return groups / groups.sum(), frequency / np.repeat(groups, size)[:len(frequency)]


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts ``keys``, the distinct keys and where each begins in that order."""
    keys = keys.astype(np.min_scalar_type(int(keys.max(initial=0))))        # short integers sort faster
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return order, keys[first].astype(np.int64), first


def log_share(scores: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Log of the share that one option of each row has in the row's exponentials."""
    scores -= scores.max(axis=1, keepdims=True)
    return scores[np.arange(len(which)), which] - np.log(np.exp(scores).sum(axis=1))


class Trainer:
    """Noise-contrastive estimation with a step size of its own for each parameter.

    A group, or a class in its group, is told from ``NOISE`` words drawn by frequency.  There are few options
    at each level, so all count by how often they would be drawn, which spares the draws and their chance.
    """

    def __init__(self, model: LogBilinear, frequency: np.ndarray, seed: int):
        self.model, self.random = model, np.random.default_rng(seed)
        self.group_noise, self.noise = ((NOISE * share).astype(np.float32) for share in shares_in_groups(frequency))
        self.log_group_noise, self.log_noise = np.log(self.group_noise), np.log(self.noise)
        self.past = {name: np.full_like(p, 1e-2) for name, p in vars(model).items()}

    def _step(self, name: str, at: np.ndarray | slice, gradient: np.ndarray) -> None:
        past = self.past[name][at] + gradient * gradient
        self.past[name][at] = past
        gradient *= RATE
        getattr(self.model, name)[at] += gradient / np.sqrt(past)

    def _contrast(self, h: np.ndarray, name: str, at: slice, noise: np.ndarray, log_noise: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Learn to tell the targets from noise among the options ``at``; returns the gradient of ``h``."""
        vectors = getattr(self.model, name)[at]
        cells = np.arange(0, len(target) * len(noise), len(noise)) + target
        slopes = log_noise - h @ vectors.T
        np.exp(np.minimum(slopes, 30, out=slopes), out=slopes)
        slopes += 1
        np.divide(-noise, slopes, out=slopes)
        # What noise pulls down by p times its frequency, the real word pulls up by 1 - p.
        flat = slopes.reshape(-1)
        pulled = flat[cells]
        flat[cells] = pulled + 1 + pulled / noise[target]
        back = slopes @ vectors
        self._step(name, at, slopes.T @ h)
        return back

    def learn(self, context: np.ndarray, target: np.ndarray) -> None:
        m = self.model
        h = m.expected(context)
        back = self._contrast(h, "groups", slice(None), self.group_noise, self.log_group_noise, target // m.size)
        for rows, at in m.by_group(target):
            back[rows] += self._contrast(h[rows], "classes", at, self.noise[at], self.log_noise[at], target[rows] - at.start)
        back = back[:, :-1]
        change = np.concatenate([back * m.places[j] for j in range(CONTEXT)])
        for j in range(CONTEXT):
            self._step("places", slice(j, j + 1), (back * m.context[context[:, j]]).sum(axis=0, keepdims=True))
        order, seen, first = runs(context.T.ravel())
        self._step("context", seen, np.add.reduceat(change[order], first, axis=0))


def _contexts(classes: np.ndarray) -> np.ndarray:
    """Classes of the words before each word of a text; the closing mark's class 0 stands before it."""
    padded = np.r_[np.zeros(CONTEXT, np.int64), classes]
    return np.stack([padded[CONTEXT - 1 - j:len(padded) - 1 - j] for j in range(CONTEXT)], axis=1)


def train(docs: DataFrame, classes: WordClasses, frequency: np.ndarray) -> LogBilinear:
    """Fit the model on every word of every text: a part first, then copies that start from its result on the rest."""
    part = F.pmod(F.xxhash64("text"), F.lit(FIRST_ROUND))
    model = LogBilinear.start(frequency)
    for texts in (docs.where(part == 0), docs.where(part != 0)):
        start = model

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = start.unpack(np.frombuffer(start.pack(), np.float32).copy())
            trainer, seen = Trainer(own, frequency, TaskContext.get().partitionId()), 0
            for rows in batches:
                held: list[tuple[np.ndarray, np.ndarray]] = []
                size = 0
                for i, text in enumerate(rows["text"], 1):
                    ids = classes.of(words_of(text))
                    held.append((_contexts(ids), ids))
                    size += len(ids)
                    if size < 1 << 20 and i < len(rows):
                        continue
                    context, target = (np.concatenate(x) for x in zip(*held))
                    order = trainer.random.permutation(size)
                    for k in range(0, size, BATCH):
                        trainer.learn(context[order[k:k + BATCH]], target[order[k:k + BATCH]])
                    seen, held, size = seen + len(order), [], 0
            if seen:
                yield pd.DataFrame({"seen": [seen], "model": [(np.frombuffer(own.pack(), np.float32) * np.float64(seen)).tobytes()]})

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen, total = 0, 0.0
            for rows in batches:
                for n, values in zip(rows["seen"], rows["model"]):
                    seen, total = seen + n, total + np.frombuffer(values)
            if seen:
                yield pd.DataFrame({"seen": [seen], "model": [total.tobytes()]})

        schema = "seen long, model binary"
        copies = map_frames(texts.select(F.col("text").cast("binary").alias("text")), scan, schema)
        sums = copies.repartition(max(1, int(copies.rdd.getNumPartitions() ** 0.5))).mapInPandas(add, schema)
        seen, total = 0, 0.0
        for row in sums.toLocalIterator():
            seen, total = seen + row["seen"], total + np.frombuffer(row["model"])
        if seen:
            model = model.unpack(total / seen)
    return model


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score the whole ``text`` of every row, learning from the rows where ``learn`` holds.

    Returns ``doc_id, n_tokens, n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by word counts plus one) and ``score`` (log10 probability by the model).  Null
    and empty texts consist of their closing mark.  Repeated rows are scored each.  Without rows to
    learn from, all words are unknown and equally likely.
    """
    training = docs.where(learn)
    counts = stored(count_words(training), "word-counts")
    n_train, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = counts.where(F.col("n") >= FREQUENT_SHARE * n_train).orderBy(F.desc("n"), "word").collect()
    frequent = {bytes(r["word"]): r["n"] for r in often}
    own = [END, *(w for w in frequent if w != END)][:CLASSES]
    classes = WordClasses({w: i for i, w in enumerate(own)}, math.isqrt(n_distinct) + 1)
    tokens, words_inside = classes.sizes(counts)
    inside = np.r_[np.zeros(len(own)), np.log10(tokens + words_inside + 1)]     # one more for words never seen
    shares = np.r_[[frequent.get(w, 0) for w in own], tokens] + 1
    model = train(training, classes, shares / shares.sum())
    spread = docs.sparkSession.sparkContext.broadcast(
        {w: float(np.log10(n + 1)) for w, n in frequent.items()})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, key = spread.value, TaskContext.get().partitionId() << 40
        for rows in batches:
            start, held, ids, rare, size = 0, [], [], [], 0
            for i, text in enumerate(rows["text"], 1):
                words = words_of(text)
                logs_n = np.fromiter(map(found.get, words, repeat(np.nan)), np.float64, len(words))
                held.append(logs_n)
                ids.append(classes.of(words))
                rare.append([words[k] for k in np.flatnonzero(np.isnan(logs_n))])
                size += len(words)
                if size < 1 << 20 and i < len(rows):
                    continue
                logs = model.log10(np.concatenate([_contexts(x) for x in ids]), np.concatenate(ids))
                begin = np.r_[0, np.cumsum([len(x) for x in ids])[:-1]]
                part = rows.iloc[start:i]
                yield pd.DataFrame({
                    "key": key + np.arange(len(held)), "doc_id": part["doc_id"].array,
                    "n_tokens": [len(x) for x in ids], "n_frequent": [len(x) - len(r) for x, r in zip(ids, rare)],
                    "log_counts": [float(np.nansum(f)) for f in held],
                    "log_inside": [float(np.nansum(f[x >= len(own)]) - inside[x].sum()) for f, x in zip(held, ids)],
                    "log_classes": np.add.reduceat(logs, begin), "rare": rare})
                key, start, held, ids, rare, size = key + len(held), i, [], [], [], 0

    scanned = stored(map_frames(
        docs.select("doc_id", F.col("text").cast("binary").alias("text")), scan,
        "key long, doc_id long, n_tokens long, n_frequent long, log_counts double, log_inside double, "
        "log_classes double, rare array<binary>"), "scored-words")
    rare = (scanned.select("key", F.explode("rare").alias("word"))
            .join(counts.where(F.col("n") < FREQUENT_SHARE * n_train), "word")
            .groupBy("key").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")))
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    return scanned.drop("rare").join(rare, "key", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("log_counts") + log_rare - F.col("n_tokens") * float(np.log10(n_train + n_distinct + 1))).alias("base_score"),
        (F.col("log_classes") + F.col("log_inside") + log_rare).alias("score"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document under ``root``; one in seven is held out of training."""
    held_out = in_fold("doc_id", 7, 2)
    scored = score_texts(scan_table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
