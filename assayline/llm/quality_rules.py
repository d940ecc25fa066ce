"""Quality rules learned as a decision list and run as plain column conditions.

Sequential covering: each rule is a conjunction of thresholds on document statistics, grown on two
thirds of the labelled rows until it covers hardly any good document, then pruned on the other third.
Documents that a rule covers leave the training rows before the next rule is grown.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm.statistics import ratios, text_statistics
from assayline.llm.storage import stored
from assayline.sources.tables import scan_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
TRAINING_ROWS = 20_000      # labelled rows that the rules are learned from, at most about
MIN_PRECISION = 0.95        # of a rule on the rows kept for pruning
MIN_COVERED = 5
MAX_CONDITIONS = 3
MAX_RULES = 12
THRESHOLDS = 64             # tried per statistic


@dataclass(frozen=True)
class Condition:
    name: str
    at_least: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.name]
        return values >= self.threshold if self.at_least else values < self.threshold

    def column(self) -> Column:
        return F.col(self.name) >= self.threshold if self.at_least else F.col(self.name) < self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>=' if self.at_least else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray], size: int) -> np.ndarray:
    hit = np.ones(size, bool)
    for condition in rule:
        hit &= condition.holds(table)
    return hit


def _precision(hit: np.ndarray, bad: np.ndarray) -> float:
    return float((hit & bad).sum() + 1) / (hit.sum() + 2)


def _grow(table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the threshold that gains most information on the bad rows, until none gains any."""
    rule: Rule = ()
    hit = np.ones(len(bad), bool)
    while len(rule) < MAX_CONDITIONS and (hit & ~bad).any():
        before, best = np.log2(_precision(hit, bad)), (0.0, None)
        for name, values in table.items():
            cuts = np.unique(np.quantile(values[hit], np.linspace(0, 1, THRESHOLDS)))
            for condition in (Condition(name, up, float(t)) for t in (cuts[1:] + cuts[:-1]) / 2 for up in (True, False)):
                now = hit & condition.holds(table)
                gain = (now & bad).sum() * (np.log2(_precision(now, bad)) - before)
                if gain > best[0] + 1e-9:
                    best = (gain, condition)
        if best[1] is None:
            break
        rule += (best[1],)
        hit &= best[1].holds(table)
    return rule


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Drop the last conditions for as long as the rule gets no less precise on rows it has not seen."""
    while len(rule) > 1 and (_precision(_covered(rule[:-1], table, len(bad)), bad)
                             >= _precision(_covered(rule, table, len(bad)), bad)):
        rule = rule[:-1]
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, seed: int = 0) -> list[Rule]:
    """Ordered rules that mark bad rows; empty if no precise rule exists or nothing is labelled bad."""
    pruning = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and (bad & ~pruning).any():
        parts = [({k: v[part] for k, v in table.items()}, bad[part]) for part in (~pruning, pruning)]
        rule = _grow(*parts[0])
        if not rule:
            break
        rule = _prune(rule, *parts[1])
        hit = _covered(rule, table, len(bad))
        if _precision(hit[pruning], bad[pruning]) < MIN_PRECISION and _precision(hit, bad) < MIN_PRECISION or (hit & bad).sum() < MIN_COVERED:
            break
        rules.append(rule)
        table = {k: v[~hit] for k, v in table.items()}
        bad, pruning = bad[~hit], pruning[~hit]
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The first rule that a row meets, as text; null for none."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        met = F.lit(True)
        for condition in rule:
            met &= condition.column()
        found = F.when(met, " and ".join(map(str, rule))).otherwise(found)
    return found


def apply_quality_rules(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Statistics and verdict of every document: ``base_failed`` for the fixed limits on words and
    repeats, ``rule`` for the learned rule that rejects it, ``kept`` if neither does.

    ``labels``: doc_id and quality (0 bad, 1 good; null is no label).  Rules are learned from about
    ``training_rows`` labelled rows at most, picked by a hash of their id.  Without labels only the
    fixed limits decide.  Null and empty texts fail them.  Repeated rows are judged alike.
    """
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    measured = stored(text_statistics(docs).withColumn("base_failed", failed), "statistics").withColumns(ratios())
    names = list(ratios())
    labelled = (measured.where(~F.col("base_failed"))
                .join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id"))
    share = training_rows / max(1, labels.where("quality IN (0, 1)").count())
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, share))
    rows = labelled.where(picked).select("doc_id", "quality", *names).orderBy("doc_id", *names).collect()
    table = {name: np.array([r[name] for r in rows], float) for name in names}
    rules = learn_rules(table, np.array([r["quality"] == 0 for r in rows], bool))
    return (measured.withColumn("rule", F.when(~F.col("base_failed"), first_rule(rules)))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics, rejecting rule and verdict of every document under ``root``."""
    judged = apply_quality_rules(scan_table(spark, root, "documents"), scan_table(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")
