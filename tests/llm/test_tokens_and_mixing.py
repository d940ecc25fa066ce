"""Token ids against the tiktoken library, and budgets against a direct computation."""

from __future__ import annotations

import base64
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from assayline.llm import bpe, mixing
from tests.llm.corpora import ODD, SCHEMA, documents, prose


@pytest.fixture(scope="module")
def reference():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, bpe.rank_file().splitlines())}
    return tiktoken.Encoding("reference", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_the_library_and_round_trips(spark, reference):
    draw = random.Random(2)
    noise = ["".join(draw.choice("aabbcdé =\n-_0019zß漢") for _ in range(draw.randint(1, 90))) for _ in range(300)]
    texts = [t for _, t in ODD] + noise + ["a" * 3000, "ab" * 999, "=" * 2001]
    rows = bpe.encode_texts(documents(spark, texts), bpe.rank_file(), decoded=True).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.tokens, "<u4").tolist() == reference.encode_ordinary(text)
        assert row.decoded == text.encode()
    assert len(rows) == len(texts)
    ids = [r.doc_id for r in bpe.encode_texts(documents(spark, ODD), bpe.rank_file()).collect()]
    assert 9007199254740993 in ids and ids.count(None) == 2
    assert bpe.encode_texts(spark.createDataFrame([], SCHEMA), bpe.rank_file()).count() == 0


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 500.0), ("b", "x", 500.0), ("b", "y", 500.0)],
                                   "domain string, lang string, capacity double")
    got = {(r.domain, r.lang): round(r.budget, 6)
           for r in mixing.share_budget(leaves, ["domain", "lang"], {("b", "x"): 3.0}, 400).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 150, ("b", "y"): 50}
    got = mixing.share_budget(leaves, ["domain", "lang"], {}, 1300).groupBy("domain").agg(F.sum("budget")).collect()
    assert {r[0]: round(r[1]) for r in got} == {"a": 510, "b": 790}


def test_mix_meets_budgets_and_repeats_itself(spark):
    docs = documents(spark, [prose(i, 20 + i % 7) for i in range(600)]).withColumn(
        "source", F.when(F.col("doc_id") % 10 == 0, "small").otherwise("large"))
    mix = lambda: mixing.mix_sources(docs, {"source": docs["source"]}, {}, 0.5, 2)
    words = {r[0]: r[1] for r in mix().groupBy("source").agg(F.sum(F.size(F.split("text", " ")))).collect()}
    total = docs.agg(F.sum(F.size(F.split("text", " ")))).first()[0]
    small = docs.where("source = 'small'").agg(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert words["small"] == 2 * small
    assert 0 <= total * 0.5 - 2 * small - words["large"] < 30
    assert mix().columns == docs.columns and mix().exceptAll(mix()).count() == 0
    shuffled = mixing.mix_sources(docs, {"source": docs["source"]}, {}, 0.5, 2, broadcast_bytes=0)
    assert shuffled.count() == mix().count() and shuffled.exceptAll(mix()).count() == 0


def test_mix_takes_odd_rows(spark):
    docs = documents(spark, ODD)
    levels = {"lang": docs["lang"], "words": docs["words"]}
    assert mixing.mix_sources(docs, levels, {}, 1.0, 1).count() == len(ODD)
    assert mixing.mix_sources(docs.limit(0), levels, {}).count() == 0
