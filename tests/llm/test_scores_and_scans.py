"""Held-out marks, tied scores, recall of the embedding filters, long and short secrets, and the corpus pipeline."""

from __future__ import annotations

import time
import zlib

import numpy as np
import pytest

import corpus_pipeline
from assayline.llm import embedding_dedup, language_model, quality_classifier, secret_scan
from tests.llm.corpora import ODD, documents, prose


@pytest.fixture
def small_root(spark, tmp_path):
    texts = [(i, prose(i, 40)) for i in range(60)] + [(100 + i, t) for i, (_, t) in enumerate(ODD)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job, folds, fold", [(quality_classifier.quality_scores, 3, 1), (language_model.language_model_scores, 7, 2)])
def test_held_out_documents_are_marked(spark, small_root, job, folds, fold):
    rows = job(spark, small_root).collect()
    assert len(rows) == 60 + len(ODD)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in rows)
    assert {r.held_out for r in rows} == {True, False}


def test_equal_texts_score_their_share_of_good_labels(spark):
    docs = documents(spark, [(i, "The same words again. And again") for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    scores = {round(r.score, 2) for r in quality_classifier.score_quality(docs, labels).collect()}
    assert len(scores) == 1 and abs(scores.pop() - 0.75) < 0.08
    steps, levels = quality_classifier.isotonic(np.full(40, 0.3), np.arange(40) % 2)
    assert levels.tolist() == [0.5]


@pytest.mark.parametrize("width", [1, 2, 4, 8, 16, 64, 768])
@pytest.mark.parametrize("vectors", [100, 10_000, 1_000_000])
def test_vectors_at_the_limit_share_a_filter(width, vectors):
    draw, most = np.random.default_rng(3), embedding_dedup.code_size(vectors)
    found = 0
    for _ in range(200):
        u, w = draw.normal(size=(2, width))
        u /= np.linalg.norm(u)
        w -= (w @ u) * u
        v = u if width == 1 else 0.93 * u + np.sqrt(1 - 0.93 ** 2) * w / np.linalg.norm(w)
        found += bool(np.intersect1d(embedding_dedup.passed_filters(u, most), embedding_dedup.passed_filters(v, most)).size)
    assert found >= 190


def test_filters_keep_pace_with_the_vectors():
    assert [embedding_dedup.code_size(n) for n in (0, 100, 10_000, 50_000, 10 ** 9)] == [4, 8, 128, 256, 4096]


@pytest.mark.parametrize("text", ["." * 1_000_000, "a.b=" * 250_000, "-" * 999_999 + "1", "key = '" * 140_000])
def test_scan_time_follows_the_length(text):
    start = time.process_time()
    secret_scan.candidates(text)
    assert time.process_time() - start < 20


def test_short_secrets_are_not_shown(spark):
    # Passwords and keys here are made up for the test.
    text = 'password = "a!B" token = "0123456789abcdef0123" ..==abc12345678901 end'
    values = {text[a:b]: secret_scan.masked(text[a:b]) for a, b in secret_scan.candidates(text)}
    assert values == {"a!B": "…", "0123456789abcdef0123": "0123…", "abc12345678901": "abc…"}
    empty = spark.createDataFrame([], "doc_id long, text string, path string")
    assert secret_scan.scan_secrets(empty, None, frozenset()).count() == 0


def test_pipeline_returns_tokens_of_what_is_left(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = corpus_pipeline.run(spark, root).collect()
    ids = {r.doc_id for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id").collect()}
    assert {r.doc_id for r in rows} < ids and len({r.doc_id for r in rows}) > len(ids) / 3
    assert all(len(r.tokens) == 4 * r.n_tokens and r.n_bytes >= r.n_tokens for r in rows)
