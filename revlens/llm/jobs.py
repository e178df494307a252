"""Corpus jobs over the tables in a folder, each ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import alignment, byte_pairs, curve_shards, fingerprints, licenses, mixing, nearest, ngram_join, perplexity, toxicity, url_filter
from revlens.llm.tables import read


def default_ranks() -> bytes:
    """The 50k-token byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts, and digests of the token ids and of the text decoded from them."""
    return byte_pairs.token_digests(read(spark, base_dir, "documents"), default_ranks())


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix(read(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.document_toxicity(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes and link counts of documents that share most of their five-word sequences."""
    return ngram_join.similar_documents(read(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    return nearest.nearest_neighbours(read(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License statements found in the documents, with their spans and changed wording."""
    return licenses.find_licenses(read(spark, base_dir, "documents"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their half-replaced texts, and how alike they are."""
    return fingerprints.edited_fingerprints(read(spark, base_dir, "documents"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which URL rule fits each page, and whether it is allowed."""
    return url_filter.corpus_verdicts(read(spark, base_dir, "pages"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, along a curve through source, language and length."""
    return curve_shards.document_shards(read(spark, base_dir, "documents"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers in the folder TOKENIZER_DIR line up in every document."""
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    aligned = alignment.aligned_documents(read(spark, base_dir, "documents"), *files)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document by a word-pair model that learns from four fifths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    scores = perplexity.document_perplexity(read(spark, base_dir, "documents"), held_out)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
