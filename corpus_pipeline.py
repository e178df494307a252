"""From raw documents to token ids: drop toxic texts, keep one of similar ones, mix sources, encode.

Every stage takes the documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm import byte_pairs, mixing, ngram_join, toxicity
from revlens.llm.jobs import default_ranks
from revlens.llm.tables import read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity machine doesn't reject."""
    machine = toxicity.learn_from_labels(docs, read(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, machine)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out, so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the text."""
    return byte_pairs.encode(docs, default_ranks()).drop("text")


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of each group of similar documents", keep_one_of_each),
    ("mix sources to their target weights", mix_sources),
    ("encode texts as byte-level BPE tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result but the last is stored on shared storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
