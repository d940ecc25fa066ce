"""Toxicity by a chain of linear classifiers.

Labels only say whether a text is toxic, so kinds of toxicity are found first: the words that mark labelled toxic texts
fall into groups that occur together, and a text is of a kind if it holds such a word.  The kinds and the verdict are the
chain's categories.  They are predicted one after the other.  Each model sees how often selected words occur and how
likely the earlier categories are; in training those likelihoods come from models that have not seen
the row, so later models learn how far to trust them.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.batches import bound_batches
from assayline.llm.storage import stored
from assayline.sources.tables import scan_table

TRAINING_ROWS = 20_000      # labelled rows that the chain is fitted on, at most about
WORDS = 256                 # words whose counts the models see
MIN_DOCUMENTS = 5           # labelled documents that a word must occur in
LEAST_Z = 5.0              # chance makes weaker words, which add up in long texts
COUNT_CAP = 3
FOLDS = 5
PENALTY = 1.0
THRESHOLD = 0.5

KINDS = 2                   # of toxicity
CATEGORIES = (*(f"kind_{i + 1}" for i in range(KINDS)), "toxic")

_words = re.compile(r"[^\W\d_]+").findall


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression with L2 penalty, the last one its intercept; Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass(frozen=True)
class ToxicityChain:
    words: dict[str, int]
    kinds: list[list[str]]      # the words that mark each kind
    models: list[np.ndarray]    # one for each of CATEGORIES

    def counts(self, texts) -> np.ndarray:
        """Occurrences of each selected word in whole texts, up to a cap."""
        found = np.zeros((len(texts), len(self.words)))
        for i, text in enumerate(texts):
            if text:
                for word, n in Counter(filter(self.words.__contains__, _words(text.lower()))).items():
                    found[i, self.words[word]] = min(n, COUNT_CAP)
        return found

    def predict(self, texts) -> np.ndarray:
        """Probability of each category for each text."""
        x = self.counts(texts)
        for model in self.models:
            x = np.column_stack([x, _sigmoid(x @ model[:-1] + model[-1])])
        return x[:, len(self.words):]


def _telling_words(labelled: DataFrame) -> list[str]:
    """Words whose presence says most about toxicity, by a z-score of the two rates."""
    totals = labelled.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    present = labelled.select("toxic", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))).alias("word"))
    seen = present.groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).where(F.col("n") >= MIN_DOCUMENTS)
    base = (totals["toxic"] or 0) / max(1, totals["n"])
    weight = F.abs(F.col("toxic") - F.col("n") * base) / F.sqrt(F.col("n") * max(base * (1 - base), 1e-9))
    return [r["word"] for r in seen.where(weight >= LEAST_Z).orderBy(weight.desc(), "word").limit(WORDS).collect()]


def group_marking_words(present: np.ndarray, toxic: np.ndarray, kinds: int = KINDS) -> list[list[int]]:
    """Columns of ``present`` (texts by words) that mark toxic texts, in groups of words that occur together.

    Each group begins with the word that most toxic texts hold among those that no earlier group's first word is in; other words join the one
    that they share most of their texts with.  Without enough marking words later groups are empty.
    """
    held = present[toxic]
    marking = np.flatnonzero(2 * held.sum(axis=0) > present.sum(axis=0))
    groups, left = [], np.ones(len(held), bool)
    for _ in range(kinds):
        counts = held[left][:, marking].sum(axis=0)
        if not counts.any():
            break
        groups.append([int(marking[counts.argmax()])])
        left &= ~held[:, groups[-1][0]]
    firsts = [g[0] for g in groups]
    for word in marking:
        if word not in firsts:
            together = [(held[:, word] & held[:, first]).sum() / np.sqrt(held[:, first].sum()) for first in firsts]
            groups[int(np.argmax(together))].append(int(word))
    return groups + [[] for _ in range(kinds - len(groups))]


def fit_toxicity_chain(labelled: DataFrame) -> ToxicityChain:
    """Fit the chain on rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1); the table is collected, so its caller bounds it.

    A category without both labels gets its overall rate, and no rows at all a chain that says 0."""
    words = _telling_words(labelled)
    chain = ToxicityChain({w: i for i, w in enumerate(words)}, [], [])

    def count(batches):
        for rows in batches:
            x = chain.counts(rows["text"].tolist()).astype(np.uint8)
            yield pd.DataFrame({"fold": rows["fold"], "toxic": rows["toxic"] == 1, "x": [r.tobytes() for r in x]})

    folded = labelled.select(F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold"), "toxic", "text")
    rows = folded.mapInPandas(count, "fold long, toxic boolean, x binary").toPandas()
    if not len(rows):
        return ToxicityChain({}, [[]] * KINDS, [np.r_[np.zeros(i), -30.0] for i in range(len(CATEGORIES))])
    x = np.frombuffer(b"".join(rows["x"]), np.uint8).reshape(len(rows), -1).astype(float)
    fold, toxic = rows["fold"].to_numpy(), rows["toxic"].to_numpy(bool)
    groups = group_marking_words(x > 0, toxic)
    chain.kinds.extend([words[i] for i in group] for group in groups)
    for y in [*(toxic & (x[:, group] > 0).any(axis=1) for group in groups), toxic]:
        y, unseen = y.astype(float), np.zeros(len(y))
        for k in np.unique(fold):
            held = fold == k
            w = fit_linear(x[~held], y[~held])
            unseen[held] = _sigmoid(x[held] @ w[:-1] + w[-1])
        chain.models.append(fit_linear(x, y))
        x = np.column_stack([x, unseen])
    return chain


def with_toxicity(docs: DataFrame, chain: ToxicityChain, column: str = "toxicity") -> DataFrame:
    """``docs`` with an array column of the probability of each category; null texts count as empty.

    A column of that name is replaced.  Repeated rows are scored each; an empty table stays empty."""

    @F.pandas_udf("array<double>")
    def predict(texts: pd.Series) -> pd.Series:
        return pd.Series(list(chain.predict(texts.tolist())), dtype=object)

    bound_batches(docs)
    return docs.withColumn(column, predict(docs["text"]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityChain:
    """The chain of all categories, ``toxic`` last, learned from about ``training_rows`` labelled documents at most.

    They are picked by a hash of their id.  Labels other than 0 and 1 are none."""
    usable = labels.where("toxic IN (0, 1)").select("doc_id", "toxic")
    share = min(1.0, training_rows / max(1, usable.count()))
    picked = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000)) < int(1_000_000 * share))
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(picked, "doc_id")
    return fit_toxicity_chain(stored(labelled, "toxicity-training"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each toxicity category and the verdict for every document under ``root``."""
    docs = scan_table(spark, root, "documents")
    scored = with_toxicity(docs.select("doc_id", "text"), learn_toxicity(docs, scan_table(spark, root, "labels")))
    last = F.col("toxicity")[len(CATEGORIES) - 1]
    return scored.select("doc_id", *(F.col("toxicity")[i].alias(f"p_{c}") for i, c in enumerate(CATEGORIES)),
                         (last >= THRESHOLD).alias("toxic"), (last < THRESHOLD).alias("kept"))
