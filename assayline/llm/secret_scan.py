"""Scanning texts for secrets, with a random forest that drops false alarms.

Every string that could be a key or password is a candidate: long strings with a digit wherever they
stand, and whatever is assigned to a name such as ``password`` or ``api_key``.  What tells a secret from a checksum, an
id or a number is its make-up and its surroundings: length, changes between kinds of characters,
how much of it dictionary words cover, where the text comes from and the words before and after.
A forest learns their weight from findings that people have judged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.batches import map_frames
from assayline.llm.storage import stored

LONG = 12                   # characters from which a string with a digit is a candidate under any name
_run = re.compile(r"[A-Za-z0-9+/_=.-]{%d,}" % LONG)
_digit = re.compile("[0-9]")
_piece = re.compile(r"[^=]+(?:=+$)?")
NEAR = 48                   # characters looked at on either side
DICTIONARY_SHARE = 1e-5     # of all tokens that a word needs to enter the dictionary: 100,000 words at most
SHORTEST_WORD = 4
TREES, DEPTH = 40, 8

# Words beside a candidate and parts of its path that bear on whether it is a secret.
SECRET_WORDS = ("access", "api", "auth", "bearer", "credential", "key", "pass", "passphrase", "passwd", "password",
                "private", "pwd", "secret", "token")
OTHER_WORDS = ("checksum", "commit", "digest", "example", "id", "md5", "order", "phone", "placeholder", "sha", "uuid", "version")
SAMPLE_PATHS = ("doc", "example", "fixture", "mock", "sample", "spec", "test")

# A name that holds such a word, perhaps quoted or with a type behind it, ends before the sign of an assignment.
_sign = re.compile(r"[=:]+>?[ \t]*")
_named = re.compile(rf"""(?i)(?:{'|'.join(SECRET_WORDS)})[\w.-]*["'`\])]*[ \t]*(?::[ \t]*[\w.\[\]]+[ \t]*)?$""")
_quoted = re.compile(r"""(["'`])((?:\\.|(?!\1)[^\\])+)\1""", re.DOTALL)
_bare = re.compile(r"""(?:(?![&;,][\w.-]+=|["'`][,;:)}\]])\S)+""")
_phrase = re.compile(r"(?:(?![&;,][ \t]*[\w.-]+[ \t]*[=:])[^\r\n])+")

_letters = re.compile(r"[a-z]+").findall
_kinds = str.maketrans({**{chr(c): "a" for c in range(97, 123)}, **{chr(c): "A" for c in range(65, 91)},
                        **{chr(c): "0" for c in range(48, 58)}})


def assigned_values(text: str) -> list[tuple[int, int]]:
    """Where the values stand that are assigned to names of secrets, of any length and characters.

    A quoted value ends at its closing quote, others at white space or where the next setting begins;
    an unquoted phrase runs on to the end of its line.
    """
    spans, behind = [], 0
    for sign in _sign.finditer(text):
        if sign.start() < behind:
            continue
        name = _named.search(text[max(0, sign.start() - NEAR):sign.start()])
        if not name:
            continue
        if value := _quoted.match(text, sign.end()):
            spans.append(value.span(2))
            # A quoted text of several words may hold other assignments.
            behind = behind if re.search(r"\s", value.group()) else value.end()
        elif value := (_phrase if "phrase" in name.group().lower() else _bare).match(text, sign.end()):
            size = len(value.group().rstrip(" \t,;\"'`"))
            if size:
                spans.append((value.start(), value.start() + size))
            behind = value.end()
    return spans


def candidates(text: str) -> list[tuple[int, int]]:
    """Where the strings stand that could be secrets; each begins behind the name it is assigned to."""
    spans = assigned_values(text)
    solid = [(start, end) for start, end in spans if not re.search(r"\s", text[start:end])]
    at = 0
    for run in _run.finditer(text):
        begin = run.end() - len(run.group().lstrip("=."))
        if run.end() - begin < LONG or not _digit.search(text, begin, run.end()):
            continue
        pieces = [p.span() for p in _piece.finditer(text, begin, run.end())]
        long = [(a, b) for a, b in pieces if b - a >= LONG and _digit.search(text, a, b)]
        for start, end in long or [(pieces[1][0], run.end())]:
            while at < len(solid) and solid[at][1] <= start:
                at += 1
            if at == len(solid) or start < solid[at][0]:
                spans.append((start, end))
    return sorted(set(spans))


def masked(value: str) -> str:
    """The first four characters at most, no more than a quarter, and nothing of short values."""
    return value[:min(4, len(value) // 4) if len(value) >= LONG else 0] + "…"


def dictionary_coverage(value: str, words: frozenset[str], longest: int) -> float:
    """Share of the characters covered by dictionary words, the longest first from the left."""
    covered = 0
    for run in _letters(value.lower()):
        at = 0
        while at < len(run):
            size = next((k for k in range(min(longest, len(run) - at), SHORTEST_WORD - 1, -1) if run[at:at + k] in words), 0)
            covered += size
            at += size or 1
    return covered / max(1, len(value))


def features(value: str, before: str, after: str, path: str, words: frozenset[str], longest: int) -> list[float]:
    """What the forest sees of one candidate."""
    kinds = value.translate(_kinds)
    counts = np.unique(list(value), return_counts=True)[1] / max(1, len(value))
    beside = [set(_letters(text.lower())) for text in (before, after)]
    return [
        float(len(value)), sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, len(value) - 1),
        float(-(counts * np.log2(counts)).sum()), dictionary_coverage(value, words, longest),
        *(kinds.count(kind) / max(1, len(value)) for kind in "aA0"),
        float(not set(value.lower()) - set("0123456789abcdef")), float(before.rstrip()[-1:] in ("=", ":", '"', "'")),
        *(float(word in beside[0]) for word in (*SECRET_WORDS, *OTHER_WORDS)),
        float(bool(beside[1] & set(SECRET_WORDS))), float(bool(beside[1] & set(OTHER_WORDS))),
        float(any(part in path.lower() for part in SAMPLE_PATHS)),
    ]


def learn_findings(findings: DataFrame, dictionary: frozenset[str], seed: int = 0) -> RandomForestClassificationModel | None:
    """Fit the forest on judged findings: ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Null texts count as empty; rows without a verdict are left out.  None if no verdict is left.
    """
    longest = max(map(len, dictionary), default=0)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"label": rows["label"], "x": [features(*r, dictionary, longest) for r in zip(
                *(rows[c] for c in ("value", "before", "after", "path")))]})

    texts = (F.coalesce(c, F.lit("")).alias(c) for c in ("value", "before", "after", "path"))
    described = findings.where("is_secret IS NOT NULL").select(F.col("is_secret").cast("double").alias("label"), *texts)
    # Stored, as each level of the trees reads them again.
    training = stored(described.mapInPandas(describe, "label double, x array<double>"), "findings").select(
        "label", array_to_vector("x").alias("x"))
    if training.isEmpty():
        return None
    return RandomForestClassifier(featuresCol="x", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=seed).fit(training)


def scan_secrets(docs: DataFrame, forest: RandomForestClassificationModel | None, dictionary: frozenset[str]) -> DataFrame:
    """Every candidate in the whole texts of ``docs`` (``doc_id``, ``text``, ``path``) with its verdict.

    One row per candidate: ``doc_id, start`` and ``length`` in characters, ``masked`` (its first four
    characters, fewer or none of short values), ``probability`` and ``is_secret``.  Null texts hold none, a null path counts as empty
    and repeated rows report their findings each.  Without a forest every candidate counts as a secret.  An empty
    table has no findings; the scan takes time in proportion to a text's length.
    """
    longest = max(map(len, dictionary), default=0)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for doc_id, text, path in zip(rows["doc_id"], rows["text"], rows["path"]):
                for start, end in candidates(text or ""):
                    value = text[start:end]
                    found.append((doc_id, start, end - start, masked(value), features(
                        value, text[max(0, start - NEAR):start], text[end:end + NEAR], path or "", dictionary, longest)))
            yield pd.DataFrame(found, columns=["doc_id", "start", "length", "masked", "x"])

    found_values = map_frames(
        docs.select("doc_id", "text", "path"), find,
        "doc_id long, start long, length long, masked string, x array<double>")
    if forest is None:
        return found_values.drop("x").withColumns({"probability": F.lit(1.0), "is_secret": F.lit(True)})
    judged = forest.transform(found_values.withColumn("x", array_to_vector("x")))
    return judged.select("doc_id", "start", "length", "masked", vector_to_array("probability")[1].alias("probability"),
                         (F.col("prediction") == 1).alias("is_secret"))


def corpus_dictionary(counts: DataFrame) -> frozenset[str]:
    """Words of a corpus (``word`` in bytes and count ``n``) that are frequent and long enough."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    word = F.decode("word", "UTF-8")
    rows = counts.where(F.col("n") >= DICTIONARY_SHARE * total).select(word.alias("word")).where(
        F.col("word").rlike(f"^[a-z]{{{SHORTEST_WORD},}}$")).collect()
    return frozenset(r["word"] for r in rows)
