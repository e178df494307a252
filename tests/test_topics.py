"""Topics of made-up reviews that talk about one of two things."""

import random

import pytest

from revlens.operators import topics
from revlens.plans.cleaning import cleaned_reviews
from revlens.plans.text_mining import review_topics

SOUND = "bass treble speaker volume headphones loud music".split()
POWER = "battery charger cable plug voltage adapter socket".split()


def test_topics_part_reviews_by_their_words(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["The", *rng.choices(SOUND if i % 2 else POWER, k=12)])) for i in range(400)] + [(-1, None), (-2, "the --"), (-3, "unheard")]
    reviews = spark.createDataFrame(rows, "id int, text string")
    learned = topics.learn_topics(reviews, 2)
    leading = {frozenset(r.words) for r in learned.leading_words(7).collect()}
    assert leading == {frozenset(SOUND), frozenset(POWER)}
    described = {r.id: r for r in topics.main_topic(learned.describe(reviews), learned.leading_words(7)).collect()}
    assert len(described) == len(rows)
    assert all(described[i].topic is None for i in (-1, -2, -3))
    right = sum(set(described[i].words) <= set(SOUND if i % 2 else POWER) for i in range(400))
    assert right >= 390
    assert all(sum(described[i].topic_shares) == pytest.approx(1) for i in range(400))


def test_every_review_is_described(spark, odd):
    assert review_topics(spark, odd).count() == cleaned_reviews(spark, odd).count()


def test_texts_are_prepared_once(spark, odd):
    read = review_topics(spark, odd).inputFiles()
    assert read and not any("reviews.parquet" in path for path in read)


def test_rounds_of_learning_read_kept_words(spark, monkeypatch):
    kept = []
    fit = topics.LDA.fit
    monkeypatch.setattr(topics.LDA, "fit", lambda machine, counted: (kept.append(counted.storageLevel), fit(machine, counted))[1])
    reviews = spark.createDataFrame([(" ".join(words),) for words in (SOUND, POWER) * 5], "text string")
    topics.learn_topics(reviews, 2)
    assert [level.useDisk and level.useMemory for level in kept] == [True]
