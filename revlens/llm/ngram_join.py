"""N-gram Jaccard self-join of documents by MinHash banding.

Two documents are linked if the sets of their five-word sequences have a Jaccard
similarity of at least 0.8.  Bands and rows are chosen for a target recall at
that threshold.  Documents that share a band's hash meet in one task, which
verifies them on their full n-gram sets.

Documents with equal n-gram sets are copies: one of them stands for all, so that
copies never meet each other.  A pair that shares several bands is verified in
the first of them only.  Pairs are counted where they are verified and never
written out; large buckets are cut into blocks that meet in separate tasks.

Words are lower-cased and separated by white space.  A text of fewer than five
words has one n-gram, of all its words.  Null and empty texts have none and are
copies of each other.  Rows of equal doc_id are taken for one document, but not
by ``one_of_each``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.components import component_roots
from revlens.llm.tables import stored

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.99
#: MinHash values a document may have; more allow longer, more selective bands.
MOST_HASHES = 64
#: Documents of a bucket that meet as one block.
BLOCK = 512
SLICE_CHARS = 2_000_000
#: An odd multiplier for polynomial hashes modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest bands that find a pair at the threshold with the given probability."""
    fitting = [(1, 1)]
    for rows in range(1, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= most:
            fitting.append((bands, rows))
    return fitting[-1]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def ngram_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(document, n-gram hash) of all distinct n-grams, sorted by both."""
    parts = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
    blank = data <= 32
    starts = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    ends = np.flatnonzero(blank & np.append(False, ~blank[:-1]))
    if not len(starts):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint32)
    # A word's hash is the difference of two prefix sums, moved back to the text's start.
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data))))
    words = _mix((sums[ends] - sums[starts]) * _powers(INVERSE, len(data))[starts])
    limits = np.cumsum([len(p) + 1 for p in parts])
    document = np.searchsorted(limits, starts, side="right")
    last = np.searchsorted(document, document, side="right")
    place = np.arange(len(words))
    first = np.searchsorted(document, document, side="left")
    whole = (place + WORDS <= last) | (place == first)
    grams = np.zeros(len(words), dtype=np.uint64)
    for k in range(WORDS):
        inside = place + k < last
        grams = grams * np.uint64(BASE) + np.where(inside, words[np.minimum(place + k, len(words) - 1)], np.uint64(k))
    keys = np.unique(document[whole].astype(np.uint64) << np.uint64(32) | _mix(grams[whole]) >> np.uint64(32))
    return (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)


def _sketches(texts: list[str], bands: int, rows: int) -> Iterator[tuple[bytes, bytes, np.ndarray]]:
    """(copy key, n-gram set, band hashes) of each text."""
    document, grams = ngram_sets(texts)
    cuts = np.searchsorted(document, np.arange(len(texts) + 1))
    some = np.flatnonzero(np.diff(cuts))
    random = np.random.default_rng(7)
    found = np.zeros((len(texts), bands), dtype=np.uint64)
    keys = np.zeros((len(texts), 2), dtype=np.uint64)
    if len(some):
        at = cuts[:-1][some]
        for band in range(bands):
            value = np.full(len(some), band + 1, dtype=np.uint64)
            for _ in range(rows):
                mask, factor = random.integers(1, 2**32, 2, dtype=np.uint32)
                value = _mix(value * np.uint64(BASE) + np.minimum.reduceat((grams ^ mask) * (factor | np.uint32(1)), at))
            found[some, band] = value
        wide = grams.astype(np.uint64)
        for column in range(2):
            keys[some, column] = np.add.reduceat(_mix(wide + np.uint64(1 + (column << 33))), at)
    for i in range(len(texts)):
        yield keys[i].tobytes(), grams[cuts[i] : cuts[i + 1]].tobytes(), found[i].view(np.int64)


def sketch(documents: DataFrame, bands: int, rows: int, also: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, copy_key (equal for equal n-gram sets), grams (the set), bands (their hashes) and the long columns ``also``."""
    kept = ["doc_id", *also]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            cuts = np.cumsum([len(t) for t in texts]) // SLICE_CHARS
            for part in np.unique(cuts):
                at = np.flatnonzero(cuts == part)
                made = list(_sketches([texts[i] for i in at], bands, rows))
                yield pd.DataFrame({**{c: batch[c].array[at] for c in kept}, "copy_key": [m[0] for m in made], "grams": [m[1] for m in made], "bands": [m[2] for m in made]})

    fields = ", ".join(f"{c} long" for c in kept)
    return documents.select(*[F.col(c).cast("long") for c in kept], "text").mapInPandas(run, f"{fields}, copy_key binary, grams binary, bands array<long>")


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Runs of rows with equal keys from sorted batches; a run may go on in the next batch."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        values = rows[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, end in zip(np.append(0, cuts[:-1]), cuts):
            yield rows.iloc[start:end]
        rest = rows.iloc[cuts[-1] if len(cuts) else 0 :]
    if rest is not None and len(rest):
        yield rest


def _first_met(group: pd.DataFrame) -> np.ndarray:
    """Pairs (i < j) of a group's rows that share no earlier band and belong to this pair of blocks."""
    bands = np.stack(group["bands"].to_numpy())
    band = group["band"].iat[0]
    met = np.ones((len(group), len(group)), dtype=bool)
    for earlier in range(band):
        met &= bands[:, None, earlier] != bands[None, :, earlier]
    if group["low"].iat[0] != group["high"].iat[0]:
        block = group["block"].to_numpy()
        met &= block[:, None] != block[None, :]
    return np.triu(met, 1)


def _shared_grams(sets: list[np.ndarray], pairs: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row with partners: (row, partners, sizes of the intersections), by bit sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    place = np.cumsum(common) - 1
    used = common[column]
    bits = np.zeros((len(sets), (max(1, common.sum()) + 63) // 64 * 64), dtype=bool)
    bits[owner[used], place[column[used]]] = True
    packed = np.packbits(bits, axis=1).view(np.uint64)
    for row in np.flatnonzero(pairs.any(axis=1)):
        partners = np.flatnonzero(pairs[row])
        yield row, partners, np.bitwise_count(packed[partners] & packed[row]).sum(axis=1, dtype=np.int64)


MEETING = ["bucket", "low", "high"]


def _needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows that have a pair to verify where they stand."""
    for batch in _packed(group[(met | met.T).any(axis=1)] for group in _groups(batches, MEETING) if len(group) > 1 for met in [_first_met(group)]):
        yield batch


def _packed(frames: Iterator[pd.DataFrame], rows: int = 5000) -> Iterator[pd.DataFrame]:
    held, count = [], 0
    for frame in frames:
        held.append(frame)
        count += len(frame)
        if count >= rows:
            yield pd.concat(held, ignore_index=True)
            held, count = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def _verified(threshold: float):
    """Links of each row in its group, and the smallest row that it is connected to there."""

    def links(group: pd.DataFrame) -> pd.DataFrame:
        node = group["node"].to_numpy()
        sets = [np.frombuffer(g, dtype=np.uint32) for g in group["grams"]]
        size = np.array([len(s) for s in sets])
        count, root = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
        for row, partners, shared in _shared_grams(sets, _first_met(group)):
            similar = partners[shared >= threshold * (size[row] + size[partners] - shared) - 1e-9]
            count[row] += len(similar)
            count[similar] += 1
            joined = np.isin(root, root[np.append(similar, row)])
            root[joined] = root[joined].min()
        linked = count > 0
        return pd.DataFrame({"node": node[linked], "root": node[root[linked]], "links": count[linked]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _packed(links(group.drop_duplicates("node")) for group in _groups(batches, MEETING))

    return run


def similar_documents(documents: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, also: tuple[str, ...] = ()) -> DataFrame:
    """One row for each document: doc_id, class_id, copy_of and links, and the long columns ``also``.

    ``copy_of`` is the smallest doc_id with the same n-gram set, ``links`` the
    number of other n-gram sets at the threshold or above, and ``class_id`` the
    smallest doc_id that a chain of links leads to.
    """
    bands, rows = choose_bands(threshold, recall)
    sketched = stored(sketch(documents, bands, rows, also))
    classes = stored(sketched.groupBy("copy_key").agg(F.min("doc_id").alias("copy_of")))
    first = sketched.where(F.length("grams") > 0).join(classes.withColumnRenamed("copy_of", "doc_id"), ["copy_key", "doc_id"], "left_semi")
    placed = first.select(F.col("doc_id").alias("node"), "bands", F.posexplode("bands").alias("band", "bucket"))
    crowded = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = (
        placed.join(crowded, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "band", "node", "bands")
    )
    meet = lambda df: df.repartition(*MEETING).sortWithinPartitions(*MEETING)
    needed = meet(members).mapInPandas(_needed, members.schema)
    sets = sketched.select(F.col("doc_id").alias("node"), "grams")
    found = stored(meet(needed.join(sets, "node")).mapInPandas(_verified(threshold), "node long, root long, links long"))
    roots = component_roots(found.select("node", "root")).withColumnRenamed("node", "copy_of")
    links = found.groupBy(F.col("node").alias("copy_of")).agg(F.sum("links").alias("links"))
    described = classes.join(roots, "copy_of", "left").join(links, "copy_of", "left").select(
        "copy_key", "copy_of", F.coalesce("root", "copy_of").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )
    return sketched.select("doc_id", "copy_key", *also).join(described, "copy_key").select("doc_id", "class_id", "copy_of", "links", *also)


def one_of_each(documents: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One document of each class of similar ones: that with the smallest doc_id, null last.

    Every row is a document of its own here, whether its doc_id is null, repeated or neither.
    """
    # Rows of equal doc_id and text are copies, so these columns lead back to a document of the class.
    known = ["_none", "_id", "_low", "_high"]
    number = F.col("doc_id").cast("long")
    # None of them is null: pandas would turn a column of long numbers with nulls into floats.
    marks = [number.isNull().cast("long").alias("_none"), F.coalesce(number, F.lit(0)).alias("_id"), F.xxhash64(F.lit(1), "text").alias("_low"), F.xxhash64(F.lit(2), "text").alias("_high")]
    rows = documents.select(F.monotonically_increasing_id().alias("doc_id"), "text", *marks)
    classes = similar_documents(rows, threshold, recall, tuple(known)).groupBy("class_id")
    first = classes.agg(F.min(F.struct(*known)).alias("first")).select("first.*")
    again = Window.partitionBy(*known).orderBy(F.lit(0))
    # Kept in one column, the document's own columns may have any names.
    left = documents.select(F.struct("*").alias("document"), *marks).join(first, known, "left_semi").withColumn("_again", F.row_number().over(again))
    return left.where("_again = 1").select("document.*")
