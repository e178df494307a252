"""Text features for the review models.

Tokenising and stop-word removal are MLlib transformers (JVM-side).  The
vocabulary is built here with one grouped aggregate instead of
``CountVectorizer.fit`` so that ties in term frequency are broken by the
term itself: the vocabulary is then the same under any partitioning.  Only
the vocabulary (bounded by ``size``) reaches the Spark driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, StopWordsRemover, Tokenizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import sentiment_label, strip_punctuation
from revlens.operators.filters import drop_incomplete, require_not_null


def keyed_bucket(seed: int = 42) -> Column:
    """Reproducible bucket 0..99 of a review from its identity.

    key = user_id|asin|timestamp (NULL parts empty); bucket = first 8 hex
    digits of md5('<seed>:<key>') read as an unsigned integer, modulo 100.
    Depends only on the row, never on partitioning or order.
    """
    key = F.concat_ws(
        "|",
        F.coalesce(F.col("user_id"), F.lit("")),
        F.coalesce(F.col("asin"), F.lit("")),
        F.coalesce(F.col("timestamp").cast("string"), F.lit("")),
    )
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(100)).cast("int")


def with_split(df: DataFrame, seed: int = 42, train_share: int = 80) -> DataFrame:
    """Add ``bucket`` and ``is_train`` (bucket below ``train_share``)."""
    return df.withColumn("bucket", keyed_bucket(seed)).withColumn("is_train", F.col("bucket") < F.lit(train_share))


def sentiment_rows(reviews: DataFrame, text_col: str = "text", rating_col: str = "rating") -> DataFrame:
    """Rows with text and rating (NaN passes), labelled 1 at 4 stars and above."""
    rows = require_not_null(reviews, (text_col, rating_col))
    return rows.withColumn("label", sentiment_label(rating_col))


def rating_rows(reviews: DataFrame) -> DataFrame:
    """Rows with rating, text and verified flag (no NaN rating), text cleaned of punctuation."""
    rows = drop_incomplete(reviews, ("rating", "text", "verified_purchase"))
    return rows.withColumn("clean_text", strip_punctuation("text"))


def train_test_split(df: DataFrame, train: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Keyed, reproducible split into (train, test) frames; see :func:`keyed_bucket`."""
    share = int(round(train * 100))
    marked = df.withColumn("__bucket", keyed_bucket(seed))
    return (
        marked.filter(F.col("__bucket") < share).drop("__bucket"),
        marked.filter(F.col("__bucket") >= share).drop("__bucket"),
    )


def token_stages(input_col: str, tokens_col: str = "tokens", filtered_col: str = "filtered_tokens"):
    """Tokenizer (lower case, split at each single white-space character) and
    English stop-word removal (181 words, case ignored)."""
    return [
        Tokenizer(inputCol=input_col, outputCol=tokens_col),
        StopWordsRemover(inputCol=tokens_col, outputCol=filtered_col, caseSensitive=False),
    ]


def tokenize(df: DataFrame, input_col: str, tokens_col: str = "tokens", filtered_col: str = "filtered_tokens") -> DataFrame:
    """Add model tokens and stop-word-free tokens of ``input_col``."""
    out = df
    for stage in token_stages(input_col, tokens_col, filtered_col):
        out = stage.transform(out)
    return out


def remove_stopwords(df: DataFrame, input_col: str = "tokens", output_col: str = "filtered_tokens", stopwords=None) -> DataFrame:
    """Drop stop words (default: the 181 English ones), ignoring case; order and repeats kept."""
    remover = StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False)
    if stopwords is not None:
        remover.setStopWords(list(stopwords))
    return remover.transform(df)


def term_statistics(df: DataFrame, col: str = "filtered_tokens") -> DataFrame:
    """``term, doc_count, total_count`` over the token arrays of ``df``, plus one
    row with a NULL term whose ``doc_count`` is the number of rows.

    One explode and one partially aggregated shuffle: each row emits every
    distinct term once with a document mark and every occurrence once.
    """
    tokens = F.col(col)
    docs = F.transform(F.array_distinct(tokens), lambda t: F.struct(t.alias("term"), F.lit(1).alias("d"), F.lit(0).alias("n")))
    occ = F.transform(tokens, lambda t: F.struct(t.alias("term"), F.lit(0).alias("d"), F.lit(1).alias("n")))
    row = F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(1).alias("d"), F.lit(0).alias("n")))
    exploded = df.select(F.inline(F.concat(row, docs, occ)))
    return exploded.groupBy("term").agg(
        F.sum("d").cast("bigint").alias("doc_count"), F.sum("n").cast("bigint").alias("total_count")
    )


def vocabulary_table(stats: DataFrame, size: int, min_df: int = 1) -> DataFrame:
    """``term, term_index, doc_count, total_count``: terms in at least ``min_df``
    rows, the ``size`` with the highest total count, ties by term.

    ``stats`` is read twice and should be persisted.  The first read finds the
    total count that a term of the vocabulary has at least, from the number of
    terms with each count; only terms that reach it are then ranked.
    """
    kept = stats.filter(F.col("term").isNotNull() & (F.col("doc_count") >= F.lit(min_df)))
    order = [F.col("total_count").desc(), F.col("term").asc()]
    # One row for each distinct count, a small number even for a huge corpus.
    higher = Window.orderBy(F.col("total_count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = kept.groupBy("total_count").agg(F.count(F.lit(1)).alias("terms"))
    reached = counts.filter(F.col("total_count").isNotNull()).withColumn("before", F.coalesce(F.sum("terms").over(higher), F.lit(0)))
    least = reached.filter(F.col("before") < F.lit(size)).agg(F.min("total_count")).first()[0]
    top = kept.filter(F.col("total_count") >= F.lit(least or 0)).orderBy(*order).limit(size)
    # At most ``size`` rows, already ordered.
    indexed = top.withColumn("term_index", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
    return indexed.select("term", "term_index", "doc_count", "total_count")


def idf_value(n_docs: Column | int, doc_count: Column) -> Column:
    """ln((N + 1) / (df + 1)): a term in every document weighs 0."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return F.log((n + F.lit(1)) / (doc_count + F.lit(1)))


@dataclass
class Vocabulary:
    """A fitted vocabulary: terms in index order with their document counts."""

    terms: list[str]
    doc_counts: list[int]
    n_docs: int

    def idf(self) -> list[float]:
        """ln((N + 1) / (df + 1)) per term, in index order."""
        return [math.log((self.n_docs + 1) / (d + 1)) for d in self.doc_counts]


class EmptyVocabularyError(ValueError):
    """No term met the vocabulary's document-frequency threshold."""


def fit_vocabulary(df: DataFrame, col: str = "filtered_tokens", size: int = 262_144, min_df: int = 1) -> Vocabulary:
    """Fit a vocabulary on the token arrays of ``df`` (bounded by ``size`` terms)."""
    stats = term_statistics(df, col).persist()
    try:
        rows = vocabulary_table(stats, size, min_df).collect()
        n_docs_row = stats.filter(F.col("term").isNull()).select("doc_count").collect()
    finally:
        stats.unpersist()
    n_docs = int(n_docs_row[0][0]) if n_docs_row else 0
    if not rows:
        raise EmptyVocabularyError(
            f"no term occurs in at least {min_df} of the {n_docs} training rows; the vocabulary would be empty"
        )
    return Vocabulary([r["term"] for r in rows], [int(r["doc_count"]) for r in rows], n_docs)


def feature_model(
    vocabulary: Vocabulary,
    input_col: str,
    weighted: bool = False,
    features_col: str = "features",
) -> PipelineModel:
    """A reusable feature pipeline: tokens, stop words, term counts over the
    vocabulary and, when ``weighted``, TF-IDF weights (no normalisation)."""
    counts_col = "term_counts" if weighted else features_col
    stages = token_stages(input_col)
    stages.append(
        CountVectorizerModel.from_vocabulary(vocabulary.terms, inputCol="filtered_tokens", outputCol=counts_col)
    )
    if weighted:
        stages.append(
            ElementwiseProduct(scalingVec=Vectors.dense(vocabulary.idf()), inputCol=counts_col, outputCol=features_col)
        )
    return PipelineModel(stages)


def build_vocabulary(df: DataFrame, col: str = "filtered_tokens", size: int = 262_144, min_df: int = 1) -> Vocabulary:
    """Alias of :func:`fit_vocabulary`."""
    return fit_vocabulary(df, col, size, min_df)


def count_vectors(df: DataFrame, vocabulary: Vocabulary, input_col: str = "filtered_tokens", output_col: str = "term_counts") -> DataFrame:
    """Sparse raw term counts over ``vocabulary``; unknown terms are ignored."""
    return CountVectorizerModel.from_vocabulary(vocabulary.terms, inputCol=input_col, outputCol=output_col).transform(df)


def tfidf(df: DataFrame, vocabulary: Vocabulary, input_col: str = "term_counts", output_col: str = "features") -> DataFrame:
    """Term counts times ln((N + 1) / (df + 1)); no normalisation."""
    return ElementwiseProduct(scalingVec=Vectors.dense(vocabulary.idf()), inputCol=input_col, outputCol=output_col).transform(df)


def index_category(df: DataFrame, col: str, output_col: str | None = None) -> DataFrame:
    """Category to double index: most frequent 0.0, ties alphabetical; NULL is an error."""
    from pyspark.ml.feature import StringIndexer

    out = output_col or f"{col}_index"
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc").fit(df).transform(df)


def fit_text_pipeline(df: DataFrame, input_col: str = "text", size: int = 262_144, min_df: int = 1, idf: bool = False) -> PipelineModel:
    """Fit tokens, stop words, vocabulary (and IDF weights) as one reusable pipeline."""
    vocab = fit_vocabulary(tokenize(df, input_col), size=size, min_df=min_df)
    return feature_model(vocab, input_col, weighted=idf)


def sparse_entries(vector_col: str) -> Column:
    """Array of (index, value) structs of a sparse ML vector, without densifying it."""
    v = F.unwrap_udt(F.col(vector_col))
    return F.arrays_zip(v["indices"].alias("index"), v["values"].alias("value"))
