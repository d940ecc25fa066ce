"""The audit of filters against running them one after the other."""

from __future__ import annotations

import random
from itertools import permutations

from assayline.llm import filter_audit
from tests.llm.corpora import ODD, SCHEMA, documents, prose


def run_filters(rows, labels):
    """Expected rows from (doc_id, text, part) by applying every order."""
    def fails(doc_id, text):
        text = text or ""
        words = text.encode().split()
        def low(x):
            return -1 if x is None else x
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
                 "E": any((other or "") == text and low(i) < low(doc_id) for i, other, _ in rows)}
        return {f for f, failed in tests.items() if failed}

    judged = [(i, part or "", fails(i, text)) for i, text, part in rows]
    out = {}
    for part in {p for _, p, _ in judged}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in judged if p == part]
            for step, own in enumerate(order, 1):
                gone = [(i, f) for i, f in left if own in f]
                left = [(i, f) for i, f in left if own not in f]
                shapley[own] += len(gone)
                all_failing = [f for _, p, f in judged if p == part and own in f]
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(all_failing) - len(gone), sum(f == {own} for f in all_failing),
                    sum((i, "good") in labels for i, _ in gone), sum((i, "toxic") in labels for i, _ in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def audited(frame, marks):
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return {(r.part, r.filter_order, r.step): [r[c] for c in columns] for r in filter_audit.audit_filters(frame, marks).collect()}


def test_audit_equals_running_the_filters(spark):
    draw = random.Random(6)
    texts = [t for _, t in ODD] + [prose(i, 60) for i in range(12)] + [prose(i, 60).upper() for i in range(3)]
    texts += [prose(i, 20) * 4 for i in range(4)] + [prose(i, 60) + draw.choice("#$|") for i in range(5)]
    rows = [(i, t, draw.choice(["a", "b", "", None])) for i, t in enumerate(texts + texts[5:20] + texts[9:14])]
    rows += [(None, texts[10], "a"), (None, texts[10], "b"), (3, texts[3], "a")]
    schema = "doc_id long, text string, source string, fails int, part string"
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], schema)
    marks = [(i, draw.choice([0, 1]), draw.choice([0, 1, None])) for i in range(0, 30, 2)]
    good = {(i, "good") for i, q, _ in marks if q} | {(i, "toxic") for i, _, t in marks if t}
    labels = spark.createDataFrame([*marks, *marks[:3], (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = audited(frame, labels)
    assert got == run_filters(rows, good) and len(got) == 3 * 120 * 5


def test_full_sketch_changes_nothing(spark, monkeypatch):
    frame = documents(spark, [prose(i % 40, 20) for i in range(60)])
    failed = sorted((r.doc_id, r.fails) for r in filter_audit.failed_filters(frame).collect())
    monkeypatch.setattr(filter_audit, "_counters", lambda hashes, size: (hashes & filter_audit.np.uint64(1)).astype(int)[None])
    assert sorted((r.doc_id, r.fails) for r in filter_audit.failed_filters(frame).collect()) == failed
    assert [i for i, f in failed if "E" in f] == list(range(40, 60))


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audited(spark.createDataFrame([], SCHEMA), labels) == {}
