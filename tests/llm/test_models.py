"""Learned operators: exact statistics, held-out accuracy on made-up corpora, and odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayline.llm import language_model, quality_classifier, quality_rules, secret_scan, toxicity
from assayline.llm.statistics import text_statistics
from tests.llm.corpora import ODD, SCHEMA, WORDS, documents, prose


@pytest.fixture(scope="module")
def judged(spark):
    """Prose, every third text of it with junk behind its words, and the labels."""
    texts = [prose(i, 60) if i % 3 else prose(i, 60).replace(" ", "### ") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int")
    return documents(spark, texts), labels


def slow_statistics(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_brute_force(spark):
    texts = [t for _, t in ODD] + ["a b c d e a b c d e", "x " * 12, "a b c d e f a b c d e g", "l\nl\n \n \nl # <ä>"]
    for row in text_statistics(documents(spark, texts)).collect():
        assert slow_statistics(texts[row.doc_id]) == (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)


def test_rules_reject_junk_only(spark, judged):
    docs, labels = judged
    got = quality_rules.apply_quality_rules(docs, labels.where("doc_id < 200"))
    assert got.where((F.col("doc_id") % 3 > 0) != F.col("kept")).count() == 0
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()
    odd = quality_rules.apply_quality_rules(documents(spark, ODD), labels.limit(0)).collect()
    assert len(odd) == len(ODD) and sum(r.kept for r in odd) == 1
    assert quality_rules.apply_quality_rules(docs.limit(0), labels).count() == 0


def test_quality_scores_on_held_out_texts(spark, judged):
    docs, labels = judged
    got = quality_classifier.score_quality(docs, labels.where("doc_id < 200")).where("doc_id >= 200").collect()
    assert np.mean([r.predicted == (r.doc_id % 3 > 0) for r in got]) > 0.97
    odd = quality_classifier.score_quality(documents(spark, ODD), labels.limit(0)).collect()
    assert len(odd) == len(ODD) and all(r.score == 0.5 for r in odd)
    assert quality_classifier.score_quality(docs.limit(0), labels).count() == 0


def test_isotonic_rises():
    steps, levels = quality_classifier.isotonic(np.array([0.1, 0.2, 0.3, 0.4, 0.4]), np.array([0.0, 1.0, 0.0, 1.0, 1.0]))
    assert (np.diff(steps) > 0).all() and (np.diff(levels) >= 0).all()


def test_toxic_texts_are_found(spark):
    """The abuse is made up for the test."""
    bad = [["zorg", "blarg", "fnord", "gleeb"], ["quux", "snark", "vrrm", "wibble"]]
    abuse = [" {}, {} {}".format(*(bad[i // 4 % 2][k % 4] for k in (i // 8, i // 32, i // 8 + 1))) for i in range(800)]
    texts = [prose(i, 40) + (abuse[i].upper() if i % 8 else abuse[i]) * (i % 4 == 0) for i in range(800)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(500)], "doc_id long, toxic int")
    chain = toxicity.learn_toxicity(docs, labels)
    assert sorted(map(sorted, chain.kinds)) == sorted(map(sorted, bad))
    got = toxicity.with_toxicity(docs, chain).where("doc_id >= 500").collect()
    assert np.mean([(r.toxicity[-1] >= 0.5) == (r.doc_id % 4 == 0) for r in got]) > 0.97
    assert toxicity.with_toxicity(documents(spark, ODD), chain).where("element_at(toxicity, -1) >= 0.5").count() == 0
    assert toxicity.with_toxicity(docs.limit(5), toxicity.learn_toxicity(docs, labels.limit(0))).where("toxicity[2] > 0.1").count() == 0
    # What an earlier category says changes the later ones.
    before = chain.predict([texts[4], texts[5]])
    chain.models[0][-1] += 20
    assert (np.abs(chain.predict([texts[4], texts[5]]) - before)[:, 1:] > 1e-6).all()


def test_language_model_counts_and_beats_word_frequencies(spark):
    draw = np.random.default_rng(4)

    def chain():
        at, words = 0, []
        for _ in range(200):        # each word is followed by one of two
            at = (2 * at + int(draw.integers(2)) + 1) % len(WORDS)
            words.append(WORDS[at])
        return " ".join(words)

    texts = [chain() for _ in range(400)] + ["Unseen words HERE", None, ""]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 300).collect()}
    counts = Counter(w for t in texts[:300] for w in [*t.lower().split(), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        words = [*(text or "").lower().split(), "\n"]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert rows[i].base_score == pytest.approx(base)
    assert sum(rows[i].score for i in range(300, 400)) > 0.95 * sum(rows[i].base_score for i in range(300, 400))
    assert language_model.score_texts(documents(spark, ODD), F.lit(False)).count() == len(ODD)
    assert language_model.score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_words_without_a_class_of_their_own_follow_their_context(spark, monkeypatch):
    """Behind either of two words stand words of one ending; only three words have their own classes."""
    monkeypatch.setattr(language_model, "CLASSES", 3)
    draw = np.random.default_rng(8)
    behind = {"first": "abra", "other": "istel"}
    texts = [" ".join(f"{a} {draw.integers(200)}{behind[a]}" for a in draw.choice(list(behind), 60)) for _ in range(600)]
    tests = ["first 7abra", "first 7istel", "other 7istel", "other 7abra"]
    rows = {r.doc_id: r.score for r in language_model.score_texts(documents(spark, texts + tests), F.col("doc_id") < 600).collect()}
    assert rows[600] > rows[601] + 0.3 and rows[602] > rows[603] + 0.3


@pytest.mark.parametrize("classes", [1, 2, 7, 50])
def test_probabilities_of_all_classes_add_up_to_one(classes):
    draw = np.random.default_rng(classes)
    frequency = draw.random(classes) + 0.1
    model = language_model.LogBilinear.start(frequency)
    context, target = draw.integers(classes, size=(300, 2)), draw.integers(classes, size=300)
    language_model.Trainer(model, frequency, 0).learn(context, target)
    for before in context[:5]:
        logs = model.log10(np.tile(before, (classes, 1)), np.arange(classes))
        assert (10 ** logs).sum() == pytest.approx(1, abs=1e-5)


def test_every_word_of_a_text_is_learned(spark):
    """Four words in turn: each is certain from the two before it."""
    row = language_model.score_texts(documents(spark, ["ka lo mi ter " * 50_000]), F.lit(True)).first()
    assert row.score / row.n_tokens > -0.05


def test_shared_classes_hold_every_other_word(spark):
    words = [b"a", b"ab", b"abc", b"xabc", "é".encode(), "wörter".encode(), b"own", b"\n"]
    counts = spark.createDataFrame([(bytearray(w), i + 1) for i, w in enumerate(words)], "word binary, n long")
    classes = language_model.WordClasses({b"\n": 0, b"own": 1}, 5)
    tokens, distinct = classes.sizes(counts)
    at = classes.of(words)
    assert at[-2:].tolist() == [1, 0] and at[2] == at[3]
    assert tokens.tolist() == np.bincount(at[:6] - 2, np.arange(1, 7), 5).tolist()
    assert distinct.tolist() == np.bincount(at[:6] - 2, minlength=5).tolist()


def test_class_probabilities_add_up_to_one():
    model = language_model.LogBilinear.start(np.full(50, 0.02))
    context = np.repeat([[3, 7]], 50, axis=0)
    assert (10 ** model.log10(context, np.arange(50))).sum() == pytest.approx(1, abs=1e-4)


def test_secret_scan_drops_false_alarms(spark):
    """Keys and checksums are random strings made up for the test."""
    draw = np.random.default_rng(6)
    value = lambda: "".join(draw.choice(list("0123456789abcdef"), 40))
    rows = [(value(), "the api key = " if i % 2 else "the commit ", " end", "src", bool(i % 2)) for i in range(400)]
    findings = spark.createDataFrame(rows, "value string, before string, after string, path string, is_secret boolean")
    forest = secret_scan.learn_findings(findings, frozenset(["word"]))
    docs = documents(spark, [f"the {'api key =' if i % 2 else 'commit'} {value()} end" for i in range(60)] + [None, ""])
    got = secret_scan.scan_secrets(docs.withColumn("path", F.lit(None).cast("string")), forest, frozenset(["word"])).collect()
    assert len(got) == 60 and np.mean([r.is_secret == bool(r.doc_id % 2) for r in got]) > 0.95 and {r.length for r in got} == {40}
    assert secret_scan.learn_findings(findings.limit(0), frozenset()) is None
    assert secret_scan.dictionary_coverage("Wordword12", frozenset(["word"]), 4) == 0.8


def test_assigned_secrets_of_any_form_are_candidates():
    """All credentials are made up for the test."""
    for text, want in [
        ("password=Xy12abcdefgh, then", ["Xy12abcdefgh"]), ("PASSWORD=a!B", ["a!B"]), ("pwd = p@$&w", ["p@$&w"]),
        ('{"password": "two words!", "api_key":"abcdef"}', ["two words!", "abcdef"]), ("?token=ab&user=me&key=d&f", ["ab", "d&f"]),
        ("passphrase: correct horse staple\nnext", ["correct horse staple"]), ("secret_key=abcdefghijklmnop", ["abcdefghijklmnop"]),
        ('password: str = "hunter"', ["str", "hunter"]), ("DB_PASSWORD=\nUSER=root", []), ("pin=12345678 x", ["12345678"]),
        ("serial=ab12cd34ef56gh==", ["ab12cd34ef56gh=="]), ("the commit ab12cd34ef56", ["ab12cd34ef56"]), ("a word: none", []),
    ]:
        assert [text[a:b] for a, b in secret_scan.candidates(text)] == want, text
