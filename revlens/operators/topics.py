"""Topics of review texts: words that tend to occur in the same reviews, by latent Dirichlet allocation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import plain_words
from revlens.operators.features import remove_stopwords, term_statistics, vocabulary_table
from revlens.sources.tables import new_shared_folder, stored

#: Words in more than this share of all reviews say little about a topic.
COMMON = 0.5
VOCABULARY = 20_000
#: Topics are learned from about so many reviews at most, and then describe all of them.
LEARN_FROM = 2_000_000
ROUNDS = 60
SEED = 17


@dataclass(frozen=True)
class ReviewTopics:
    """Fitted topics and the words they are made of."""

    words: CountVectorizerModel
    model: LDAModel

    def leading_words(self, k: int = 10) -> DataFrame:
        """``topic, words``: the ``k`` likeliest words of each topic, likeliest first."""
        described = self.model.describeTopics(k)
        rows = [(r.topic, [self.words.vocabulary[i] for i in r.termIndices]) for r in described.collect()]
        return described.sparkSession.createDataFrame(rows, "topic int, words array<string>")

    def describe(self, reviews: DataFrame) -> DataFrame:
        """Add ``topic_shares``, how much of each review every topic takes up.

        The shares of a review add up to 1; they are NULL if it holds none of the words.
        ``reviews`` may also come from :func:`split_reviews`.
        """
        counted = self.words.transform(_with_tokens(reviews))
        shares = vector_to_array("shares")
        known = F.aggregate(shares, F.lit(0.0), lambda total, share: total + share) > 0
        return self.model.transform(counted).withColumn("topic_shares", F.when(known, shares)).drop("tokens", "counts", "shares")


def _with_tokens(reviews: DataFrame) -> DataFrame:
    if "tokens" in reviews.columns:
        return reviews
    words = reviews.withColumn("__words", F.coalesce(plain_words("text"), F.array().cast("array<string>")))
    return remove_stopwords(words, "__words", "tokens").drop("__words")


def split_reviews(reviews: DataFrame) -> DataFrame:
    """``reviews`` with their telling words, ``tokens``, in place of ``text``, stored in the shared folder.

    Topics can be learned from them and then describe them, while texts are prepared only once.
    """
    return stored(_with_tokens(reviews).drop("text"), new_shared_folder(reviews.sparkSession, "topics"), "tokens")


def learn_topics(reviews: DataFrame, topics: int = 10, min_reviews: int = 5) -> ReviewTopics:
    """Fit ``topics`` topics over the words that at least ``min_reviews`` reviews hold.

    ``reviews`` hold a ``text`` or come from :func:`split_reviews`.
    """
    split = reviews if "tokens" in reviews.columns else split_reviews(reviews.select("text"))
    tokens = split.select("tokens").filter(F.size("tokens") > 0)
    statistics = term_statistics(tokens, "tokens").persist()
    try:
        total = statistics.filter("term IS NULL").select("doc_count").first()
        total = total.doc_count if total else 0
        telling = statistics.filter(F.col("doc_count") <= F.lit(max(min_reviews, COMMON * total)))
        vocabulary = [r.term for r in vocabulary_table(telling, VOCABULARY, min_reviews).orderBy("term_index").collect()]
    finally:
        statistics.unpersist()
    if not vocabulary:
        raise ValueError(f"no word occurs in {min_reviews} reviews")
    words = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="tokens", outputCol="counts")
    # Chosen by their words, so that a rerun learns from the same reviews.
    share = min(1.0, LEARN_FROM / total)
    chosen = tokens.filter(F.pmod(F.xxhash64("tokens"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    machine = LDA(k=topics, maxIter=ROUNDS, seed=SEED, optimizer="online", featuresCol="counts", topicDistributionCol="shares", subsamplingRate=0.1)
    # Every round draws from the chosen reviews alone, with their words already counted.
    counted = words.transform(chosen).select("counts").persist()
    try:
        return ReviewTopics(words, machine.fit(counted))
    finally:
        counted.unpersist()


def main_topic(described: DataFrame, leading: DataFrame) -> DataFrame:
    """Add the topic with the largest share of each review, and that topic's leading words."""
    first = (F.array_position("topic_shares", F.array_max("topic_shares")) - 1).cast("int")
    # One row for each topic.
    return described.withColumn("topic", first).join(F.broadcast(leading), "topic", "left")
