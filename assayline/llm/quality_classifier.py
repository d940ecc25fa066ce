"""Quality scores by kernel ridge regression on document statistics.

Random Fourier features turn the statistics into coordinates whose products approximate a Gaussian
kernel.  Each partition sums its share of the normal equations; their solution scores every document,
and an isotonic fit on labelled rows kept out of the regression turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.batches import map_frames
from assayline.llm.statistics import ratios, text_statistics
from assayline.llm.storage import stored
from assayline.sources.tables import scan_table

TRAINING_ROWS = 200_000     # labelled rows that the model is fitted on, at most about
FEATURES = 256
RIDGE = 1e-4                # per row
CALIBRATION_FOLDS = 5       # one of them fits the calibration, the others the regression
CALIBRATION_PRIOR = 1.0     # pseudo-rows of the overall mean in each calibration step
SIZES = ("n_words", "n_lines", "word_chars")


@dataclass(frozen=True)
class KernelModel:
    center: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    steps: np.ndarray | None = None     # raw scores, ascending
    levels: np.ndarray | None = None    # calibrated score at each of them

    def features(self, table: np.ndarray) -> np.ndarray:
        scaled = np.clip((table - self.center) / self.scale, -8, 8)
        return np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.directions + self.phases)

    def raw(self, table: np.ndarray) -> np.ndarray:
        return self.features(table) @ self.weights

    def score(self, table: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(table), self.steps, self.levels), 0.0, 1.0)


def isotonic(scores: np.ndarray, labels: np.ndarray, prior: float = CALIBRATION_PRIOR) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: mean score and smoothed label rate of each rising block.

    Rows with equal scores are one step from the start, as no order among them means anything.
    """
    # Rounded, as equal rows of a matrix may give products that differ in their last bits.
    steps, step = np.unique(np.round(scores, 9), return_inverse=True)
    blocks: list[list[float]] = []      # weight, sum of labels, sum of scores
    for s, n, y in zip(steps, np.bincount(step), np.bincount(step, labels)):
        blocks.append([float(n), float(y), float(s * n)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            top = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], top)]
    n, ones, total = np.array(blocks).T
    mean = labels.mean()
    return total / n, np.maximum.accumulate((ones + prior * mean) / (n + prior))


def _inputs(measured: DataFrame) -> DataFrame:
    """The statistics as one array column beside doc_id."""
    values = [*ratios().values(), *(F.log1p(F.col(c)) for c in SIZES)]
    return measured.select("doc_id", F.array(*(v.cast("double") for v in values)).alias("x"))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, len(ratios()) + len(SIZES)))


def fit_quality_model(labelled: DataFrame, seed: int = 0) -> KernelModel | None:
    """Fit on rows ``x`` (statistics), ``label`` (0 or 1) and ``fold``; None without any row."""
    width = len(ratios()) + len(SIZES)
    moments = labelled.select(*(f(F.col("x")[i]).alias(f"{f.__name__}{i}") for i in range(width) for f in (F.avg, F.stddev_pop))
                              ).first()
    if moments[0] is None:
        return None
    center, scale = np.array(moments, float).reshape(width, 2).T
    random = np.random.default_rng(seed)
    model = KernelModel(center, np.where(scale > 1e-9, scale, 1.0),
                        random.normal(size=(width, FEATURES)) / np.sqrt(width), random.uniform(0, 2 * np.pi, FEATURES))

    def normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 1))
        for rows in batches:
            z = np.column_stack([model.features(_matrix(rows["x"])), rows["label"].to_numpy(float)])
            total += z.T @ z
        yield pd.DataFrame({"sums": [total.tobytes()]})

    regression = labelled.where(F.col("fold") > 0)
    rows = regression.count() or 1
    parts = regression.repartition(max(1, rows // 25_000)).mapInPandas(normal_equations, "sums binary")
    total = sum(np.frombuffer(part["sums"]).reshape(FEATURES + 1, -1) for part in parts.toLocalIterator())
    weights = np.linalg.solve(total[:-1, :-1] + RIDGE * rows * np.eye(FEATURES), total[:-1, -1])
    fitted = KernelModel(model.center, model.scale, model.directions, model.phases, weights)
    held = labelled.where(F.col("fold") == 0).orderBy("x", "label").toPandas()
    if not len(held):
        held = labelled.orderBy("x", "label").toPandas()
    steps, levels = isotonic(fitted.raw(_matrix(held["x"])), held["label"].to_numpy(float))
    return KernelModel(model.center, model.scale, model.directions, model.phases, weights, steps, levels)


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``; higher scores are likelier good.

    ``labels``: doc_id and quality (0 or 1; anything else is no label) of the documents to learn
    from, of which about ``training_rows`` at most are used, picked by a hash of their id.  Null and
    empty texts are scored like any text.  Without usable labels every score is 0.5.
    """
    measured = stored(_inputs(text_statistics(docs)), "quality-inputs")
    usable = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").alias("label"))
    share = min(1.0, training_rows / max(1, usable.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000))
    labelled = stored(measured.join(usable.where(draw < int(1_000_000 * share)), "doc_id")
                      .withColumn("fold", draw % CALIBRATION_FOLDS), "quality-training")
    model = fit_quality_model(labelled)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            scores = np.full(len(rows), 0.5) if model is None else model.score(_matrix(rows["x"]))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": scores, "predicted": (scores >= 0.5).astype(np.int32)})

    return map_frames(measured, scan, "doc_id long, score double, predicted int")


def in_fold(doc_id, folds: int, fold: int):
    """Whether the CRC-32 of the id, written as text, leaves remainder ``fold``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == fold


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document under ``root``, learned from two thirds of the labels; the
    others are held out to judge the scores by."""
    learned = scan_table(spark, root, "labels").where(~in_fold("doc_id", 3, 1))
    scored = score_quality(scan_table(spark, root, "documents"), learned)
    return scored.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", "predicted")
