"""Strings removed through suffix order against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from assayline.llm import packets, suffix_dedup
from tests.llm.corpora import ODD, SCHEMA, documents, prose


def without_repeats(rows, span):
    """(doc_id, starts, ends, kept) by looking at every string of every document."""
    first = {}
    for doc, text in rows:
        for i in range(len(text) - span + 1):
            first[text[i:i + span]] = min(doc, first.get(text[i:i + span], doc))
    out = []
    for doc, text in rows:
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - span + 1):
            if first[text[i:i + span]] < doc:
                gone[i + 1:i + 1 + span] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        out.append((doc, edges[::2], edges[1::2], bytes(b for b, g in zip(text, gone[1:]) if not g)))
    return sorted(out, key=str)


def found(frame, span=suffix_dedup.SPAN):
    rows = suffix_dedup.drop_repeated_strings(frame, span).collect()
    return sorted(((r.doc_id, r.starts, r.ends, bytes(r.kept)) for r in rows), key=str)


@pytest.mark.parametrize("common", [1, 100_000])
def test_removed_strings_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(packets, "GROUP_BYTES", 2_000)
    monkeypatch.setattr(suffix_dedup, "COMMON", common)     # 1: strings at repeated anchors are dealt out one by one
    draw = random.Random(4)
    texts = [prose(i, 60) for i in range(6)]
    for _ in range(30):
        a, b = draw.choice(texts), draw.choice(texts)
        i, j = draw.randrange(len(a)), draw.randrange(len(b))
        texts.append(a[i:i + draw.choice([48, 49, 50, 51, 70, 200])] + draw.choice(["", "é", " new "]) + b[j:j + 90])
    texts += ["ab" * 60, "xab" + "ab" * 50, "é" * 40, "z" * 49, "z" * 49, "z" * 50, "z" * 51, texts[3], texts[3], ""]
    draw.shuffle(texts)
    rows = list(enumerate(texts)) + [(5, texts[2]), (5, texts[5])]
    assert found(documents(spark, rows)) == without_repeats([(i, t.encode()) for i, t in rows], 50)


def test_factors_equal_brute_force():
    draw = np.random.default_rng(2)
    text = draw.integers(97, 99, 400).astype(np.uint8)
    starts, docs = np.arange(380), draw.integers(0, 9, 380)
    want = [max((next((k for k in range(12) if text[i + k] != text[j + k]), 12) for j in starts if docs[j] < docs[i]), default=0)
            for i in starts]
    assert suffix_dedup.longest_previous_factors(text, starts, docs, 12).tolist() == want


def test_odd_rows_come_back_whole(spark):
    got = found(documents(spark, ODD))
    assert got == sorted(((i, [], [], (t or "").encode()) for i, t in ODD), key=str)
    assert found(spark.createDataFrame([], SCHEMA)) == []
