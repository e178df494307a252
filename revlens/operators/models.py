"""The two review models: a bag-of-words logistic sentiment classifier
and a TF-IDF least-squares rating regression.

Training rows are chosen by the keyed split, so the split is the same
under any partitioning.  Features are fitted on the training rows unless
``fit_features_on='all'`` asks for the older order (vocabulary and weights
from all eligible rows before the split).  The featurised training rows
are persisted while the solver iterates and released afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import join_tokens
from revlens.operators import features


@dataclass
class FittedTextModel:
    """A fitted feature pipeline with its model and vocabulary."""

    features: PipelineModel
    model: LogisticRegressionModel | LinearRegressionModel
    vocabulary: features.Vocabulary

    def pipeline(self) -> PipelineModel:
        """Feature stages and model as one reusable pipeline for new reviews."""
        return PipelineModel([*self.features.stages, self.model])


# Training rows per partition while a solver iterates.  Every iteration is
# one distributed aggregation, so tiny partitions only add task overhead;
# large inputs keep their own (larger) partition count.
ROWS_PER_TRAINING_PARTITION = 100_000


def _fit_on(train: DataFrame, estimator, feature_model: PipelineModel, cols: list[str], n_rows: int):
    prepared = feature_model.transform(train).select("features", *cols)
    wanted = max(1, -(-n_rows // ROWS_PER_TRAINING_PARTITION))
    if wanted < prepared.rdd.getNumPartitions():
        prepared = prepared.repartition(wanted)
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(prepared)
    finally:
        prepared.unpersist()


def fit_sentiment(
    rows: DataFrame,
    text_col: str = "text",
    fit_features_on: str = "train",
    vocab_size: int = 5000,
    min_df: int = 5,
    max_iter: int = 20,
    reg_param: float = 0.1,
) -> FittedTextModel:
    """Fit the sentiment classifier on rows with ``label`` and ``is_train``."""
    train = rows.filter(F.col("is_train"))
    basis = train if fit_features_on == "train" else rows
    tokens = features.tokenize(basis, text_col)
    vocab = features.fit_vocabulary(tokens, size=vocab_size, min_df=min_df)
    feats = features.feature_model(vocab, text_col)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param)
    n_train = vocab.n_docs if fit_features_on == "train" else None
    if n_train is None:
        n_train = train.count()
    model = _fit_on(train.withColumn("label", F.col("label").cast("double")), lr, feats, ["label"], n_train)
    return FittedTextModel(feats, model, vocab)


def score_sentiment(fitted: FittedTextModel, rows: DataFrame) -> DataFrame:
    """Add ``tokens``, ``filtered_tokens``, ``probability`` (positive class) and
    ``prediction`` (1.0 above 0.5) to ``rows``; other columns pass through."""
    scored = fitted.pipeline().transform(rows)
    prob = vector_to_array(F.col("probability"))[1]
    return (
        scored.withColumn("probability", prob)
        .withColumn("prediction", F.when(F.col("probability") > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0)))
        .drop("features", "rawPrediction")
    )


def flatten_sentiment(scored: DataFrame) -> DataFrame:
    """Scored rows reduced to columns a CSV file holds."""
    return scored.select(
        "text", "rating", "verified_purchase", "label", join_tokens("tokens").alias("words"), "probability", "prediction"
    )


def flatten_predictions(scored: DataFrame) -> DataFrame:
    """Alias of :func:`flatten_sentiment`."""
    return flatten_sentiment(scored)


def score(fitted: FittedTextModel, rows: DataFrame) -> DataFrame:
    """Score rows with either fitted model (classifier: probability and prediction;
    regression: the unclipped prediction)."""
    if isinstance(fitted.model, LogisticRegressionModel):
        return score_sentiment(fitted, rows)
    return score_rating(fitted, rows)


def fit_rating(
    rows: DataFrame,
    text_col: str = "clean_text",
    fit_features_on: str = "train",
    vocab_size: int = 262_144,
    max_iter: int = 100,
    reg_param: float = 0.0,
) -> FittedTextModel:
    """Fit the least-squares rating regression on TF-IDF features."""
    train = rows.filter(F.col("is_train"))
    basis = train if fit_features_on == "train" else rows
    vocab = features.fit_vocabulary(features.tokenize(basis, text_col), size=vocab_size, min_df=1)
    feats = features.feature_model(vocab, text_col, weighted=True)
    lr = LinearRegression(featuresCol="features", labelCol="rating", maxIter=max_iter, regParam=reg_param)
    n_train = vocab.n_docs if fit_features_on == "train" else train.count()
    model = _fit_on(train, lr, feats, ["rating"], n_train)
    return FittedTextModel(feats, model, vocab)


def score_rating(fitted: FittedTextModel, rows: DataFrame) -> DataFrame:
    """Add the unclipped ``prediction`` to ``rows``."""
    scored = fitted.pipeline().transform(rows)
    return scored.drop("features", "term_counts", "tokens", "filtered_tokens")


def weights_table(fitted: FittedTextModel, weighted: bool):
    """Rows (kind, term, term_index, idf, weight) of a fitted model, the intercept last."""
    coef = fitted.model.coefficients.toArray().tolist()
    idf = fitted.vocabulary.idf() if weighted else [None] * len(coef)
    rows = [("term", t, i, idf[i], float(coef[i])) for i, t in enumerate(fitted.vocabulary.terms)]
    rows.append(("intercept", None, None, None, float(fitted.model.intercept)))
    return rows
