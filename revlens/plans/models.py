"""Model jobs: labelled and tokenised training rows, the keyed split,
vocabularies and IDF weights, the sentiment classifier and the rating
regression, their scores, weights and held-out metrics."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import flag_to_string, sentiment_label
from revlens.functions.time import review_year
from revlens.operators import features, metrics, models
from revlens.sources.files import write_csv
from revlens.sources.tables import read_legacy_reviews, read_reviews

ROW_KEY = ["user_id", "asin", "timestamp"]


def _sentiment_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.with_split(features.sentiment_rows(read_reviews(spark, base_dir)))


def _rating_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.with_split(features.rating_rows(read_reviews(spark, base_dir)))


def sentiment_labelled_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the sentiment model learns from: label, tokens and stop-word-free tokens."""
    rows = features.tokenize(features.sentiment_rows(read_reviews(spark, base_dir)), "text")
    return rows.select(*ROW_KEY, "rating", "label", "tokens", "filtered_tokens")


def rating_model_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the rating regression learns from: cleaned text, tokens and stop-word-free tokens."""
    rows = features.tokenize(features.rating_rows(read_reviews(spark, base_dir)), "clean_text")
    return rows.select(*ROW_KEY, "rating", "verified_purchase", "clean_text", "tokens", "filtered_tokens")


def keyed_review_split(spark: SparkSession, base_dir: str, seed: int = 42, train_share: int = 80) -> DataFrame:
    """Reproducible train/test assignment of every review row."""
    rows = features.with_split(read_reviews(spark, base_dir), seed, train_share)
    return rows.select(*ROW_KEY, "bucket", "is_train")


KEYED_REVIEW_SPLIT_SQL = """
SELECT user_id, asin, timestamp, b AS bucket, b < 80 AS is_train FROM (
  SELECT *, (('0x' || substr(md5('42:' || coalesce(user_id, '') || '|' || coalesce(asin, '') || '|'
             || coalesce(CAST(timestamp AS VARCHAR), '')), 1, 8))::BIGINT % 100)::INTEGER AS b
  FROM reviews)
"""


def verified_flag_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category index of the verified flag (as text) among rating-model rows:
    0.0 for the most frequent text, ties by text."""
    rows = features.rating_rows(read_reviews(spark, base_dir)).withColumn(
        "flag_text", flag_to_string("verified_purchase")
    )
    indexer = StringIndexer(inputCol="flag_text", outputCol="flag_index", stringOrderType="frequencyDesc").fit(rows)
    labels = indexer.labels
    counts = rows.groupBy("flag_text").agg(F.count(F.lit(1)).alias("rows"))
    index = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("flag_text")) - F.lit(1)
    return counts.select("flag_text", "rows", index.cast("double").alias("flag_index"))


VERIFIED_FLAG_INDEX_SQL = """
SELECT flag_text, rows, (row_number() OVER (ORDER BY rows DESC, flag_text) - 1)::DOUBLE AS flag_index FROM (
  SELECT CAST(verified_purchase AS VARCHAR) AS flag_text, count(*)::BIGINT AS rows FROM reviews
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND text IS NOT NULL AND verified_purchase IS NOT NULL
  GROUP BY 1)
"""


def sentiment_vocabulary(spark: SparkSession, base_dir: str, size: int = 5000, min_df: int = 5) -> DataFrame:
    """The sentiment vocabulary from training rows: frequent non-stop-word tokens."""
    train = features.tokenize(_sentiment_rows(spark, base_dir).filter(F.col("is_train")), "text")
    # The result reads the persisted statistics, so they stay until Spark evicts them.
    vocab = features.vocabulary_table(features.term_statistics(train).persist(), size, min_df)
    if vocab.isEmpty():
        raise features.EmptyVocabularyError(f"no training term occurs in at least {min_df} rows")
    return vocab


def review_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse term counts of every labelled row over the sentiment vocabulary,
    one row per (review row, vocabulary term present)."""
    rows = _sentiment_rows(spark, base_dir)
    tokens = features.tokenize(rows.filter(F.col("is_train")), "text")
    vocab = features.fit_vocabulary(tokens, size=5000, min_df=5)
    counted = features.feature_model(vocab, "text").transform(rows)
    entries = counted.select(*ROW_KEY, "is_train", F.explode(features.sparse_entries("features")).alias("e"))
    # The vocabulary has at most 5000 terms: a bounded broadcast.
    terms = spark.createDataFrame(list(enumerate(vocab.terms)), "term_index int, term string")
    return entries.join(F.broadcast(terms), F.col("e.index") == F.col("term_index")).select(
        *ROW_KEY, "is_train", "term", "term_index", F.col("e.value").cast("bigint").alias("count")
    )


def term_idf_weights(spark: SparkSession, base_dir: str, size: int = 262_144) -> DataFrame:
    """Document frequency and IDF weight of every rating-model term (training rows)."""
    train = features.tokenize(_rating_rows(spark, base_dir).filter(F.col("is_train")), "clean_text")
    # The result reads the persisted statistics, so they stay until Spark evicts them.
    stats = features.term_statistics(train).persist()
    n_docs = stats.filter(F.col("term").isNull()).select("doc_count").first()
    n = int(n_docs[0]) if n_docs else 0
    vocab = features.vocabulary_table(stats, size, 1)
    return vocab.select("term", "term_index", "doc_count", features.idf_value(n, F.col("doc_count")).alias("idf"))


def _trained_sentiment(spark: SparkSession, base_dir: str, fit_features_on: str = "train"):
    rows = _sentiment_rows(spark, base_dir)
    fitted = models.fit_sentiment(rows, fit_features_on=fit_features_on)
    return fitted, rows


def sentiment_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored held-out rows of the sentiment classifier (features fitted on training rows)."""
    fitted, rows = _trained_sentiment(spark, base_dir)
    return models.flatten_sentiment(models.score_sentiment(fitted, rows.filter(~F.col("is_train"))))


def sentiment_classifier_reference_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sentiment classifier with its vocabulary fitted on all eligible rows before the split."""
    fitted, rows = _trained_sentiment(spark, base_dir, fit_features_on="all")
    return models.flatten_sentiment(models.score_sentiment(fitted, rows.filter(~F.col("is_train"))))


def run_sentiment_classifier(spark: SparkSession, base_dir: str, output_dir: str, fit_features_on: str = "train") -> float:
    """Train, write the scored test rows as one CSV file (replacing it) and return the test AUC."""
    fitted, rows = _trained_sentiment(spark, base_dir, fit_features_on)
    scored = models.flatten_sentiment(models.score_sentiment(fitted, rows.filter(~F.col("is_train"))))
    write_csv(scored, output_dir, mode="overwrite", single_file=True)
    return metrics.roc_auc(scored).first()["auc"]


def sentiment_batch_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive-sentiment probability of every eligible review, train and test."""
    fitted, rows = _trained_sentiment(spark, base_dir)
    scored = models.score_sentiment(fitted, rows)
    return scored.select(*ROW_KEY, "is_train", "label", "probability", "prediction")


def save_sentiment_model(spark: SparkSession, base_dir: str, model_dir: str) -> str:
    """Train the sentiment classifier once and save its whole pipeline (tokens,
    stop words, vocabulary, model) to ``model_dir`` for scoring later batches."""
    fitted, _ = _trained_sentiment(spark, base_dir)
    fitted.pipeline().write().overwrite().save(model_dir)
    return model_dir


def score_with_saved_sentiment(model_dir: str, reviews: DataFrame) -> DataFrame:
    """Score reviews (a ``text`` column) with a pipeline saved by :func:`save_sentiment_model`:
    adds ``probability`` of the positive class and ``prediction``."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    scored = PipelineModel.load(model_dir).transform(reviews)
    prob = vector_to_array(F.col("probability"))[1]
    return (
        scored.withColumn("probability", prob)
        .withColumn("prediction", F.when(F.col("probability") > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0)))
        .drop("features", "rawPrediction", "tokens", "filtered_tokens")
    )


def sentiment_auc_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out AUC of the sentiment classifier per UTC review year."""
    fitted, rows = _trained_sentiment(spark, base_dir)
    scored = models.score_sentiment(fitted, rows.filter(~F.col("is_train"))).withColumn("year", review_year("timestamp"))
    auc = metrics.roc_auc(scored, by=["year"])
    return auc.select("year", F.col("rows").alias("test_rows"), "positives", "auc")


def sentiment_term_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of each sentiment vocabulary term, and the intercept (kind 'intercept')."""
    fitted, _ = _trained_sentiment(spark, base_dir)
    rows = [(k, t, i, w) for k, t, i, _, w in models.weights_table(fitted, weighted=False)]
    return spark.createDataFrame(rows, "kind string, term string, term_index int, weight double")


def legacy_sentiment_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Older-layout reviews scored by the classifier trained on current reviews."""
    fitted, _ = _trained_sentiment(spark, base_dir)
    legacy = read_legacy_reviews(spark, base_dir).filter(
        F.col("reviewText").isNotNull() & F.col("overall").isNotNull()
    )
    rows = legacy.select(
        "asin", "reviewerID", "unixReviewTime", F.col("reviewText").alias("text"), sentiment_label("overall").alias("label")
    )
    scored = models.score_sentiment(fitted, rows)
    return scored.select("asin", "reviewerID", "unixReviewTime", "label", "probability", "prediction")


def _trained_rating(spark: SparkSession, base_dir: str, fit_features_on: str = "train"):
    rows = _rating_rows(spark, base_dir)
    return models.fit_rating(rows, fit_features_on=fit_features_on), rows


def rating_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out rating predictions of the TF-IDF regression (features fitted on training rows)."""
    fitted, rows = _trained_rating(spark, base_dir)
    return models.score_rating(fitted, rows.filter(~F.col("is_train"))).select("rating", "prediction")


def rating_regression_reference_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating regression with vocabulary and IDF fitted on all eligible rows before the split."""
    fitted, rows = _trained_rating(spark, base_dir, fit_features_on="all")
    return models.score_rating(fitted, rows.filter(~F.col("is_train"))).select("rating", "prediction")


def run_rating_regression(spark: SparkSession, base_dir: str, output_dir: str, fit_features_on: str = "train") -> float:
    """Train, show the verified-flag index, write test predictions as CSV (failing if the
    folder exists) and return the test RMSE."""
    verified_flag_index(spark, base_dir).show()
    fitted, rows = _trained_rating(spark, base_dir, fit_features_on)
    scored = models.score_rating(fitted, rows.filter(~F.col("is_train"))).select("rating", "prediction")
    write_csv(scored, output_dir, mode="errorifexists")
    return metrics.rmse(scored).first()["rmse"]


def rating_model_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of each TF-IDF term of the rating regression with its IDF, and the intercept."""
    fitted, _ = _trained_rating(spark, base_dir)
    rows = models.weights_table(fitted, weighted=True)
    return spark.createDataFrame(rows, "kind string, term string, term_index int, idf double, weight double")
