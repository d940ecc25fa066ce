"""Small corpora for the tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, words int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "son", "val") for b in ("ra", "ne", "dis", "po", "lum", "gri", "ta")]


def prose(seed: int, words: int, sentence: int = 8) -> str:
    """Random sentences."""
    draw = random.Random(seed)
    out = [draw.choice(WORDS) + draw.choice(WORDS) for _ in range(words)]
    return " ".join(w.capitalize() if i % sentence == 0 else w + "." * (i % sentence == sentence - 1) for i, w in enumerate(out))


def documents(spark, texts):
    """Documents from texts or (doc_id, text) pairs, with columns whose names operators use inside."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    rows = [(i, t, "en", "s", None if t is None else len(t), "other", None) for i, t in pairs]
    return spark.createDataFrame(rows, SCHEMA)


# Nulls, no words, odd characters, repeated rows and ids, and a long text.
ODD = [(0, None), (1, ""), (2, " \t\n"), (3, "a"), (3, "a"), (3, "b c"), (None, None), (None, "x y z"),
       (4, "Été 漢字 \U0001f600   =====  's"), (9007199254740993, "Z" * 3000), (6, prose(1, 20_000))]
