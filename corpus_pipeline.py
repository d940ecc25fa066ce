"""Preparing a training corpus: filter, deduplicate, mix and tokenize the documents.

Every stage is a function of (session, documents, folder of the tables) and works on all that the stage
before it kept.  ``run`` applies them in order and stores each result for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.llm import bpe, line_dedup, mixing, simhash, toxicity
from assayline.llm.storage import stored
from assayline.sources.tables import scan_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity chain does not reject; it learns from the labelled ones."""
    chain = toxicity.learn_toxicity(docs, scan_table(spark, root, "labels"))
    scored = toxicity.with_toxicity(docs, chain, "__toxicity")
    return scored.where(F.element_at("__toxicity", -1) < toxicity.THRESHOLD).drop("__toxicity")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages that stand in an earlier one; n_chars follows the text."""
    return line_dedup.drop_repeated_runs(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with nearly equal SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in amounts that follow the target weights of formats, languages and sources."""
    return mixing.corpus_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, and the number of bytes that they decode to."""
    coded = bpe.encode_texts(docs, bpe.rank_file(), decoded=True)
    return coded.select("doc_id", "n_tokens", "tokens", F.length("decoded").cast("long").alias("n_bytes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("simhash_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Tokenized corpus made from the documents under ``root``."""
    docs = scan_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
