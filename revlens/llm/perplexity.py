"""Scores texts with an interpolated modified Kneser-Ney model of word pairs.

A text's words are runs of characters other than ASCII white space, with A-Z in
lower case; an end mark follows them, so that a null or empty text is one token.

Spark counts how often each word follows each other one.  The counts are dealt to parts by a hash
of the pair, which spreads the pairs of a common word over all parts.  Each part becomes a
file of sorted 64-bit hashes and one of their counts, in the shared folder; what is
known of single words is stored alike.  To score a text, a worker maps the files into
memory and looks its pairs up by binary search.

With c(v w) the count of a pair, a word w after v has the probability
(c(v w) - D) / c(v *) + share(v) * p(w).  D is one of three discounts, for counts of 1, 2 and
more; share(v) is what they took from the pairs of v.  p(w) is built alike from the number of
distinct words before w, and what is taken there is dealt evenly to all words and an unknown one.

Repeated rows count each time.  A row without ``doc_id`` is learned from.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm import array_files
from revlens.llm.tables import shared_dir, text_slices

#: Characters of training text for each part of the model; a task holds the pairs of one part.
PART_CHARACTERS = 6_000_000
#: Bytes of text that a worker counts at once, and that it scores at once; they bound its memory.
COUNTED_BYTES, SCORED_BYTES = 8_000_000, 4_000_000
#: Words with white space can't occur, so these stand for the start and the end of a text.
START, END = (xxhash.xxh64_intdigest(mark) for mark in (" ", "\n"))
#: What is known of a word: occurrences, distinct words before it, occurrences before another word or
#: the end, and with how many distinct words it does so once, twice, three times, four times or at all.
FACTS = ["count", "before", "total", "once", "twice", "thrice", "fourth", "after"]
STORED = np.dtype([("count", "i8"), *((name, "f4") for name in ("before", "total", "once", "twice", "after"))])


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes, and for every token of all texts its place among them and whether it ends its text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = pc.list_flatten(lists)
    filled = pc.binary_length(flat).to_numpy() > 0
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())[filled]
    coded = flat.filter(pa.array(filled)).dictionary_encode()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    ends = np.cumsum(np.bincount(text, minlength=len(texts)) + 1) - 1
    is_end = np.zeros(len(text) + len(texts), bool)
    is_end[ends] = True
    place = np.full(len(is_end), len(hashes))
    place[~is_end] = coded.indices.to_numpy()
    return np.append(hashes, np.uint64(END)), place, is_end


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for two word hashes, in this order."""
    mixed = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def pair_places(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """What the part of a pair depends on: the first word and six bits of the second.

    A common word's pairs thus fill many parts, while those of other words stay close together, where they compress well.
    """
    return pair_keys(first, second >> np.uint64(58))


def _previous(tokens: np.ndarray, is_end: np.ndarray) -> np.ndarray:
    before = np.roll(tokens, 1)
    before[np.roll(is_end, 1)] = START
    return before


def _dealt(keys: np.ndarray, parts: int, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row for each part with the arrays of all columns whose key belongs to it."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    arrays = [pa.ListArray.from_arrays(offsets, pa.array(values[order].astype(np.int64))) for values in columns.values()]
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(parts), pa.int32()), *arrays], ["part", *columns])
    yield batch.filter(pa.array(np.diff(ends, prepend=0) > 0))


def _gathered(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The joined arrays of each part, from rows sorted by part."""
    part, blocks = None, []
    joined = lambda: [np.concatenate(column) for column in zip(*blocks)]
    for batch in batches:
        for row in range(batch.num_rows):
            if batch["part"][row].as_py() != part:
                if blocks:
                    yield part, joined()
                part, blocks = batch["part"][row].as_py(), []
            blocks.append([batch[name][row].values.to_numpy() for name in names])
    if blocks:
        yield part, joined()


def _summed(keys: np.ndarray, values: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sorted distinct keys, a place where each occurs, and the sums of their values; takes one array of values at a time."""
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))[: len(keys)]
    return ordered[starts], order[starts], [np.add.reduceat(v[order], starts) if len(v) else v for v in values]


def _dealt_facts(words: np.ndarray, at: np.ndarray, sums: list[np.ndarray], parts: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows for the parts of the words; facts that aren't in ``names`` are 0."""
    known = dict(zip(names, sums))
    return _dealt(words, parts, {"word": words.view(np.int64)} | {name: known.get(name, np.zeros(len(words), np.int64)) for name in FACTS})


def _by_part(rows: DataFrame, parts: int) -> DataFrame:
    return rows.repartition(parts, "part").sortWithinPartitions("part")


def _arrays(names: list[str]) -> str:
    return ", ".join(["part int", *(f"{name} array<long>" for name in names)])


@dataclass(frozen=True)
class Model:
    """Where the arrays are, and the sums over the training texts that the formulas need."""

    folder: str
    parts: int
    tokens: int
    words: int
    befores: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    #: Share of the probability that the discounts took from single words.
    spare: float


def discounts(n: list[int]) -> tuple[float, ...]:
    """What is taken from counts of 0, 1, 2 and more, where ``n`` tells how many counts are 1, 2, 3 and 4.

    The estimate needs all four kinds, and a discount from 0 up to its count; else it is half the count (at most 1.5).
    """
    found = [0.0]
    for k in (1, 2, 3):
        d = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1] if all(n) else -1
        found.append(d if 0 <= d <= k else k / 2)
    return tuple(found)


def learn(docs: DataFrame) -> Model:
    """Count the word pairs of all texts and store the model in a new folder below the shared one."""
    spark = docs.sparkSession
    folder = os.path.join(shared_dir(spark), f"word-pairs-{uuid.uuid4().hex}")
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    parts = 1 + (texts.agg(F.sum(F.char_length("text"))).first()[0] or 0) // PART_CHARACTERS
    pair, fact = ["first", "second", "times"], ["word", *FACTS]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, COUNTED_BYTES):
            hashes, place, is_end = words_of(batch["text"])
            second = hashes[place]
            first = _previous(second, is_end)
            _, at, (times,) = _summed(pair_keys(first, second), [np.ones(len(second), np.int64)])
            order = np.argsort(first[at])
            first, second = first[at][order], second[at][order]
            columns = [first.view(np.int64), second.view(np.int64), times[order]]
            yield from _dealt(pair_places(first, second), parts, dict(zip(pair, columns)))

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (first_all, second_all, times) in _gathered(batches, pair):
            first_all, second_all = first_all.view(np.uint64), second_all.view(np.uint64)
            keys, at, (times,) = _summed(pair_keys(first_all, second_all), [times])
            first, second = first_all[at], second_all[at]
            array_files.save(f"{folder}/pair-keys-{part}.npy", keys)
            array_files.save(f"{folder}/pair-counts-{part}.npy", times.astype(np.uint32 if times.max() < 1 << 32 else np.uint64))
            del first_all, second_all
            kinds = chain([times], ((times == k).astype(np.int64) for k in (1, 2, 3, 4)), [np.ones(len(times), np.int64)])
            yield from _dealt_facts(*_summed(first, kinds), parts, FACTS[2:])
            yield from _dealt_facts(*_summed(second, (times, np.ones(len(times), np.int64))), parts, FACTS[:2])

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (words, *facts) in _gathered(batches, fact):
            words, _, facts = _summed(words.view(np.uint64), facts)
            known = dict(zip(FACTS, facts))
            values = np.empty(len(words), STORED)
            for name in STORED.names:
                values[name] = known[name]
            array_files.save(f"{folder}/word-keys-{part}.npy", words)
            array_files.save(f"{folder}/word-facts-{part}.npy", values)
            sums = [known["count"].sum(), (known["count"] > 0).sum(), known["before"].sum()]
            sums += [known[name].sum() for name in ("once", "twice", "thrice", "fourth")] + [(known["before"] == k).sum() for k in (1, 2, 3, 4)]
            yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in sums], totals)

    totals = ["tokens", "words", "befores", *(f"pairs{k}" for k in (1, 2, 3, 4)), *(f"words{k}" for k in (1, 2, 3, 4))]
    pairs = _by_part(texts.mapInArrow(count, _arrays(pair)), parts)
    facts = _by_part(pairs.mapInArrow(store_pairs, _arrays(fact)), parts)
    stored = facts.mapInArrow(store_words, ", ".join(f"{name} long" for name in totals))
    tokens, words, befores, *kinds = (x or 0 for x in stored.agg(*(F.sum(name) for name in totals)).first())
    taken = discounts(kinds[4:])
    once, twice = kinds[4:6]
    spare = (taken[1] * once + taken[2] * twice + taken[3] * (words - once - twice)) / befores if befores else 1.0
    return Model(folder, parts, tokens, words, befores, discounts(kinds[:4]), taken, spare)


class Lookup:
    """A worker's view of the stored arrays."""

    def __init__(self, model: Model, keys: str, values: str):
        self.parts = [tuple(array_files.load(f"{model.folder}/{name}-{part}.npy") for name in (keys, values)) for part in range(model.parts)]

    def find(self, keys: np.ndarray, places: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Fill ``out``, all zeros, with the values of the known keys; ``places`` tell their parts."""
        part = places % np.uint64(len(self.parts))
        order = np.lexsort((keys, part))
        ends = np.searchsorted(part[order], np.arange(len(self.parts), dtype=np.uint64), "right")
        for (known, values), low, high in zip(self.parts, [0, *ends], ends):
            if low < high and known is not None:
                at = order[low:high]
                place = np.minimum(np.searchsorted(known, keys[at]), len(known) - 1)
                right = known[place] == keys[at]
                out[at[right]] = values[place[right]]
        return out


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the log10 probability of each text, by the model and by smoothed counts of single words alone.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score``, ``score`` and ``perplexity``; drops the text.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, words = Lookup(model, "pair-keys", "pair-counts"), Lookup(model, "word-keys", "word-facts")
        taken, taken_words = np.array(model.pair_discounts), np.array(model.word_discounts)
        for batch in text_slices(batches, SCORED_BYTES):
            hashes, place, is_end = words_of(batch["text"])
            hashes = np.append(hashes, np.uint64(START))
            facts = words.find(hashes, hashes, np.zeros(len(hashes), STORED))
            before, total = facts["before"].astype(float), facts["total"].astype(float)
            more = facts["after"].astype(float) - facts["once"] - facts["twice"]
            share = np.where(total > 0, (taken[1] * facts["once"] + taken[2] * facts["twice"] + taken[3] * more) / np.maximum(total, 1), 1)
            alone = np.maximum(before - taken_words[np.minimum(before, 3).astype(int)], 0) / max(model.befores, 1) + model.spare / (model.words + 1)
            previous = np.roll(place, 1)
            previous[np.roll(is_end, 1)] = len(hashes) - 1
            first, second = hashes[previous], hashes[place]
            times = pairs.find(pair_keys(first, second), pair_places(first, second), np.zeros(len(place), np.int64))
            seen = np.maximum(times - taken[np.minimum(times, 3)], 0) / np.maximum(total[previous], 1)
            base = np.log10((facts["count"] + 0.5) / (model.tokens + 0.5 * (model.words + 1)))[place]
            starts = np.flatnonzero(np.roll(is_end, 1))
            tokens = np.diff(np.append(starts, len(place)))
            result = np.add.reduceat(np.log10(seen + share[previous] * alone[place]), starts)
            columns = [tokens, np.add.reduceat((facts["count"] > 0)[place].astype(np.int64), starts), np.add.reduceat(base, starts), result, 10 ** (-result / tokens)]
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *map(pa.array, columns)], [*kept, *added])

    added = ["n_tokens", "n_known", "base_score", "score", "perplexity"]
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    schema = ", ".join([*kept, "n_tokens long, n_known long, base_score double, score double, perplexity double"])
    return docs.withColumn("text", F.coalesce("text", F.lit(""))).mapInArrow(scored, schema)


def document_perplexity(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all documents by a model of those that aren't held out."""
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    model = learn(rows.filter(~F.col("held_out")))
    return score(rows, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
