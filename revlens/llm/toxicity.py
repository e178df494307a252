"""Toxicity by a string-kernel support vector machine over words.

The kernel compares words by the three-letter subsequences that they share;
letters may have gaps between them, and count less the wider they are spread.
So an insult is still known with characters inserted or a changed ending.
Landmark words give the Nystrom features in which a linear machine is trained.

Training reads the sentences of labelled documents word by word.  Those of a clean
document are clean.  A toxic document's witnesses are words that many toxic documents
share and clean ones lack.  A text is as toxic as its worst word; marks inside a
word and blanks between its letters don't hide it.

Null and empty texts score as texts without an insult.  Without labels of both
kinds nothing can be learned, and every score is 0.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import stored

#: Labelled documents that the machine is trained on: a hashed sample of about this size.
TRAINING_DOCUMENTS = 20_000
#: Words of each kind that the machine is trained on, and landmarks among them.
TRAINING_WORDS = 6000
LANDMARKS = 256
#: A text is called toxic from this probability on.
CUT = 0.3

#: Texts judged at a time, and words whose subsequences are in memory together.
SLICE_ROWS = 1000
SLICE_WORDS = 4000

#: Subsequences: how far the three letters may spread, and the weight of each further letter.
SPREAD = 5
DECAY = 0.6
LETTERS = 64
#: Longer words are compared in overlapping windows of this length.
WINDOW = 24
OFFSETS = [(j, k) for k in range(2, SPREAD) for j in range(1, k)]


def letter_codes() -> np.ndarray:
    """A code from 1 to 63 for each code point below 0x3000, 0 for none; a-z and accented letters have their own."""
    codes = 60 + np.arange(0x3000) % 3
    codes[0] = 0
    codes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    codes[ord("0") : ord("9") + 1] = 27
    codes[0xDF:0x100] = 28 + np.arange(0x100 - 0xDF) % 32
    codes[[ord(c) for c in "!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"]] = 63
    return codes.astype(np.int32)


CODES = letter_codes()

#: Marks that may stand inside an insult to hide it, and runs of at least three single characters.
NO_MARKS = str.maketrans("", "", string.punctuation)
SPELLED = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(feature numbers, weights) of each word's letter subsequences; weights have norm 1."""
    points = np.array(words, dtype=f"U{WINDOW}").view(np.uint32).reshape(len(words), WINDOW)
    width = max(3, max(map(len, words), default=0))
    letters = CODES[np.minimum(points[:, : min(width, WINDOW)], 0x2FFF)]
    letters = np.pad(letters, ((0, 0), (0, SPREAD)))
    span = letters.shape[1] - SPREAD
    features, weights = [], []
    for j, k in OFFSETS:
        first, second, third = letters[:, :span], letters[:, j : j + span], letters[:, k : k + span]
        features.append((first * LETTERS + second) * LETTERS + third)
        weights.append(np.where((third > 0) & (first > 0), np.float32(DECAY ** (k - 2)), np.float32(0)))
    features, weights = np.concatenate(features, axis=1), np.concatenate(weights, axis=1)
    norm = np.sqrt((weights**2).sum(axis=1, keepdims=True))
    return features, weights / np.maximum(norm, 1e-6)


@dataclass(frozen=True)
class WordMachine:
    """A trained machine, its landmarks folded into one weight for each subsequence."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        """Signed distance of each word from the boundary: positive for insults."""
        out = np.full(len(words), self.bias, dtype=np.float64)
        size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        for low, high in ((3, 8), (9, 14), (15, WINDOW)):
            at = np.flatnonzero((size >= low) & (size <= high))
            for part in np.array_split(at, len(at) // SLICE_WORDS + 1):
                if len(part):
                    features, weights = subsequences([words[i] for i in part])
                    out[part] += (self.weights[features] * weights).sum(axis=1)
        for i in np.flatnonzero(size > WINDOW):
            word = words[i]
            out[i] = self.margins([word[a : a + WINDOW] for a in range(0, len(word) - WINDOW // 2, WINDOW // 2)]).max()
        return out

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def train_machine(words: list[str], toxic: np.ndarray, strength: float = 1e-3) -> WordMachine:
    """Fit a squared-hinge linear machine on Nystrom features of the words."""
    random = np.random.default_rng(3)
    pick = lambda rows, count: random.permutation(rows)[:count]
    marks = np.append(pick(np.flatnonzero(toxic), LANDMARKS // 2), pick(np.flatnonzero(~toxic), LANDMARKS // 2))
    features, weights = subsequences(words)
    # Landmarks have few of all subsequences; those get columns, and column 0 stands for the rest.
    used = np.unique(features[marks])
    column = np.zeros(LETTERS**3, dtype=np.int32)
    column[used] = np.arange(1, len(used) + 1)
    maps = np.zeros((len(marks), len(used) + 1), dtype=np.float32)
    for row, mark in enumerate(marks):
        np.add.at(maps[row], column[features[mark]], weights[mark])
    places = column[features]
    kernel = np.column_stack([(one[places] * weights).sum(axis=1) for one in maps]).astype(np.float64)
    values, vectors = np.linalg.eigh((kernel[marks] + kernel[marks].T) / 2)
    good = values > 1e-4
    whiten = vectors[:, good] / np.sqrt(values[good])
    points = np.column_stack([kernel @ whiten, np.ones(len(words))])
    sign = np.where(toxic, 1.0, -1.0)
    # Both kinds weigh alike.  Each step solves for the words on the wrong side of their margin.
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    ridge = strength * np.eye(points.shape[1])
    ridge[-1, -1] = 1e-9
    solution = np.zeros(points.shape[1])
    for _ in range(50):
        active = sign * (points @ solution) < 1
        own = points[active] * share[active][:, None]
        update = np.linalg.solve(ridge + own.T @ points[active], own.T @ sign[active])
        if np.allclose(update, solution, atol=1e-8):
            break
        solution = update
    folded = np.zeros(LETTERS**3, dtype=np.float32)
    folded[used] = ((whiten @ solution[:-1]) @ maps)[1:]
    return WordMachine(folded, float(solution[-1]))


def fit_probability(machine: WordMachine, margins: np.ndarray, toxic: np.ndarray) -> WordMachine:
    """Turn margins into probabilities by a logistic curve through the labelled texts."""
    high, low = (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2)
    target, x = np.where(toxic, high, low), np.column_stack([margins, np.ones(len(margins))])
    line = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        spread = x * (p * (1 - p))[:, None]
        step = np.linalg.solve(spread.T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * line)
        line = line + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return WordMachine(machine.weights, machine.bias, float(line[0]), float(line[1]))


def spoken_words(text: str) -> set[str]:
    """Lower-cased words, with and without ASCII marks, and those that single characters with blanks between them spell."""
    text = text.lower()
    spelled = {"".join(run.split()) for run in SPELLED.findall(text)}
    return spelled | set(text.split()) | set(text.translate(NO_MARKS).split()) or {""}


def judge(texts: list[str | None], machine: WordMachine) -> tuple[np.ndarray, list[str]]:
    """(margin, word) of the worst word of each text."""
    words = [spoken_words(t or "") for t in texts]
    distinct = list(set().union(*words))
    margin = dict(zip(distinct, machine.margins(distinct).tolist()))
    worst = [max(w, key=lambda word: (margin[word], word)) for w in words]
    return np.array([margin[w] for w in worst]), worst


def worst_words(texts: DataFrame, machine: WordMachine, text: str = "text") -> DataFrame:
    """``margin``, ``score`` and ``worst_word`` of each whole text, beside its other columns."""
    shared = texts.sparkSession.sparkContext.broadcast(machine)
    kept = [c for c in texts.columns if c not in (text, "margin", "score", "worst_word")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                rows = batch.iloc[start : start + SLICE_ROWS]
                margin, worst = judge(rows[text].tolist(), shared.value)
                yield rows[kept].assign(margin=margin, score=shared.value.probability(margin), worst_word=worst)

    fields = ", ".join(f"`{name}` {kind}" for name, kind in texts.dtypes if name in kept)
    return texts.select(*kept, text).mapInPandas(run, f"{fields}, margin double, score double, worst_word string")


def without_toxic(texts: DataFrame, machine: WordMachine, text: str = "text", cut: float = CUT) -> DataFrame:
    """The rows whose text scores below ``cut``, with all their columns."""
    shared = texts.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                margin, _ = judge(rows.column(text).to_pylist(), shared.value)
                yield rows.filter(pa.array(shared.value.probability(margin) < cut))

    return texts.mapInArrow(run, texts.schema)


def learn(labelled: DataFrame) -> WordMachine:
    """Train on rows of ``text`` and ``toxic`` (0 or 1); of equal texts one counts.

    The caller bounds the number of rows.  What reaches the driver is bounded by
    it and by ``TRAINING_WORDS``.
    """
    rows = labelled.where(F.col("toxic").isNotNull() & F.col("text").isNotNull())
    sample = stored(rows.select(F.xxhash64("text").alias("id"), "text", (F.col("toxic") > 0).alias("toxic")))
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+")))
    spoken = sample.select("id", "toxic", word.alias("word")).where(F.length("word").between(3, WINDOW)).distinct()
    stats = spoken.groupBy("word").agg(F.count_if("toxic").alias("toxic_texts"), F.count_if(~F.col("toxic")).alias("clean_texts"))
    # A toxic text's witnesses are nearly as frequent as its most frequent telling word.
    telling = stats.where((F.col("toxic_texts") >= 2) & (F.col("toxic_texts") >= 19 * F.col("clean_texts")))
    best = F.max("toxic_texts").over(Window.partitionBy("id"))
    witnesses = (
        spoken.where("toxic").join(telling, "word").withColumn("best", best).where("3 * toxic_texts >= best")
        .select("word", "toxic_texts").distinct().orderBy(F.desc("toxic_texts"), "word").limit(TRAINING_WORDS)
    )
    toxic = [row.word for row in witnesses.collect()]
    clean_words = stats.where((F.col("clean_texts") > 0) & (F.col("clean_texts") * 19 > F.col("toxic_texts")))
    common = clean_words.orderBy(F.desc("clean_texts"), "word").limit(TRAINING_WORDS // 2)
    others = clean_words.orderBy(F.xxhash64("word"), "word").limit(TRAINING_WORDS // 2)
    clean = sorted({row.word for row in common.union(others).select("word").collect()} - set(toxic))
    if not toxic or not clean:
        return WordMachine(np.zeros(LETTERS**3, dtype=np.float32), 0.0, 0.0, -30.0)
    train = lambda: train_machine(toxic + clean, np.arange(len(toxic) + len(clean)) < len(toxic))
    # Clean texts' worst words show where the first machine errs; the second one learns them too.
    for last in (False, False, True):
        machine = train()
        scored = worst_words(sample, machine).select("toxic", "margin", "worst_word").toPandas()
        if not last:
            wrong = scored[~scored["toxic"] & (scored["margin"] > -1)]["worst_word"]
            clean = sorted(set(clean) | set(wrong[wrong.str.len().between(3, WINDOW)].head(TRAINING_WORDS)) - set(toxic))
    return fit_probability(machine, scored["margin"].to_numpy(), scored["toxic"].to_numpy())


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def learn_from_labels(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> WordMachine:
    """Train on labelled documents that aren't held out: all, or a sample of about ``most`` by the hash of their ids."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = int(1_000_000 * min(1.0, most / max(usable.count(), 1)))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    # Bounded by `most`, so that the documents' texts needn't be shuffled.
    return learn(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted and worst_word of every document."""
    scored = worst_words(documents.select("doc_id", "text"), learn_from_labels(documents, labels))
    kept_back = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    return scored.select("doc_id", kept_back.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"), "worst_word")
