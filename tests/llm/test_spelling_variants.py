"""Spelling variants against brute force."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from assayline.llm import spelling_variants
from tests.llm.corpora import ODD, SCHEMA, documents


def one_change(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def slow_variants(counts: dict[str, int]) -> dict[str, tuple]:
    letters, forms, near_counts = "".join(set("".join(counts))), {}, {}
    for word, n in counts.items():
        near = sorted((w for w in one_change(word, letters) if w in counts), key=lambda w: (-counts[w], w))
        near_counts[word] = len(near)
        forms[word] = near[0] if near and counts[near[0]] >= 2 * n else None

    def last(word):
        return last(forms[word]) if forms[word] else word

    return {w: (forms[w], last(w), n, near_counts[w], counts.get(forms[w])) for w, n in counts.items()}


def by_word(frame) -> dict[str, tuple]:
    rows = frame.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "INDEX_ROWS", 700)
    draw = random.Random(8)
    words = {"".join(draw.choice("abcé") for _ in range(draw.choice([5, 5, 6, 7, 8, 12]))) for _ in range(500)}
    for word in sorted(words)[:150]:
        words.add(draw.choice(sorted(one_change(word, "abÿ"))))
    counts = {w: draw.choice([3, 4, 7, 7, 20, 41, 90]) for w in sorted(words) if len(w) >= 5}
    counts |= {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 24, "aaaaaaaaa": 48, "aaaaaaaaaa": 96}
    got = by_word(spelling_variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")))
    assert got == slow_variants(counts)


def test_words_lose_letters_by_their_document(spark):
    draw = random.Random(1)
    vocabulary = ["Straße", "straße", "color", "colour", "COLOURS", "ÉTUDE", "étude", "naïve", "abcd", "x", "a×b÷c", "日本語words"]
    rows = [(i, " ".join(draw.choice(vocabulary) + draw.choice(["", ",", "1", "-"]) for _ in range(60))) for i in range(300)] + ODD
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-z\u00c0-\u00ff]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            pick = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if pick % 97 else run[:pick % len(run)] + run[pick % len(run) + 1:]] += 1
    want = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    got = {r.word: r.n for r in spelling_variants.count_words_with_typos(documents(spark, rows)).collect()}
    assert got == want and sum(n < 60 for n in want.values()) > 3


def test_no_words_at_all(spark):
    empty = spelling_variants.count_words_with_typos(spark.createDataFrame([], SCHEMA))
    assert by_word(spelling_variants.group_variants(empty)) == {}
