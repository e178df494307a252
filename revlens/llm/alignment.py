"""Aligns the tokens that two tokenizers cut the same text into.

Tokenizer A is a byte-level BPE file, B a sentencepiece model.  Both cut a blank
and the text into tokens.  A byte offset where a token of A and one of B end is a
common end.  The shorter list of ends looks for its values in the longer one by
galloping: steps that double, then a binary search.  Neighbouring common ends
enclose a group: the differences of their ranks in both lists say how many
tokens of A overlap how many of B.

Neither tokenizer joins characters across a blank that follows a character other than white
space, so every distinct word is encoded once for each batch.  A text with doubled
blanks is encoded whole.

Null and empty texts have no tokens, nor have texts that the tokens of either
tokenizer don't spell byte for byte.  Repeated rows each count.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import even_slices, stored, text_slices

#: Words whose tokens are aligned at once; bounds the memory of a task.
SLICE_WORDS = 200_000
#: Bytes of text that a task takes up at once, and distinct words whose tokens it keeps for later texts.
SLICE_BYTES, KEPT_WORDS = 6_000_000, 600_000
#: Links whose counts a task looks up at once.
SLICE_LINKS = 500_000
#: Two blanks in a row, or a blank between or after other white space, where words can't be encoded alone.
UNEVEN_BLANKS = r"[\pZ\pC] [\pZ\pC]|[\pZ\pC] $|  |^ | $"
BLANK = "▁"


def first_not_below(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For every value of ``short``, the first place in ``long`` whose value isn't smaller (both ascending).

    Every eighth value is placed first; the others gallop on from there, all at once.
    """
    if len(short) > 8:
        low = np.repeat(first_not_below(short[::8], long), 8)[: len(short)]
    else:
        low = np.zeros(len(short), np.int64)
    high, step, on = low.copy(), 1, np.arange(len(short))
    while len(on):
        on = on[high[on] < len(long)]
        on = on[long[high[on]] < short[on]]
        low[on] = high[on] + 1
        high[on] = np.minimum(high[on] + step, len(long))
        step *= 2
    on = np.flatnonzero(low < high)
    while len(on):
        middle = (low[on] + high[on]) // 2
        below = long[middle] < short[on]
        low[on[below]] = middle[below] + 1
        high[on[~below]] = middle[~below]
        on = on[low[on] < high[on]]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both ascending lists hold."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    place = first_not_below(short, long)
    there = place < len(long)
    there[there] = long[place[there]] == short[there]
    mine, other = np.flatnonzero(there), place[there]
    return (mine, other) if len(a) <= len(b) else (other, mine)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes in order for those from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokens:
    """The tokens of many strings in one array, and whether they spell their string byte for byte."""

    def __init__(self, spelled: list[bytes]):
        self.spelled = spelled
        self.parts: list[tuple[np.ndarray, ...]] = []

    def add(self, lists: list[list[int]], strings: list[bytes]) -> None:
        spelled, n = self.spelled, len(lists)
        counts = np.fromiter(map(len, lists), np.int32, n)
        ids = np.fromiter(chain.from_iterable(lists), np.int32, int(counts.sum()))
        right = np.fromiter((b"".join([spelled[i] for i in x]) == s for x, s in zip(lists, strings)), bool, n)
        self.parts.append((counts, ids, right))

    def join(self) -> None:
        """Make what was added ready for use."""
        self.counts, self.ids, self.right = map(np.concatenate, zip(*self.parts))
        self.parts = [(self.counts, self.ids, self.right)]
        self.starts = np.cumsum(self.counts) - self.counts

    def of(self, strings: np.ndarray) -> np.ndarray:
        """Token ids of the strings with these numbers, one after the other."""
        counts = self.counts[strings]
        before = np.cumsum(counts) - counts
        return self.ids[np.repeat(self.starts[strings] - before, counts) + np.arange(counts.sum())].astype(np.int64)


class TokenizerPair:
    """Both tokenizers, loaded in the task that uses them."""

    def __init__(self, byte_level_json: bytes, sentencepiece_model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.a = Tokenizer.from_buffer(byte_level_json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model)
        of_byte = byte_characters()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(of_byte[c] for c in token) if all(c in of_byte for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)
        ]
        # Kept as one array: Python's own strings take several times the memory.
        self.known = pa.array([], pa.string())
        self.by_word = not any(BLANK in p.lstrip(BLANK) for p in pieces)
        self.a_length = np.array([len(x) for x in self.a_bytes])
        self.b_length = np.array([len(x) for x in self.b_bytes])
        self.written = np.array([mark + str(i) for i in range(max(len(self.a_bytes), len(pieces))) for mark in ",;|"], object)

    def units(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Strings to encode alone as one flat array, and how many each text has."""
        whole = pc.match_substring_regex(texts, UNEVEN_BLANKS).to_numpy(zero_copy_only=False) | (not self.by_word)
        parts = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        counts = pc.list_value_length(parts).to_numpy()
        flat = pc.list_flatten(parts)
        if whole.any():
            at = (np.cumsum(counts) - counts)[whole]
            mask = np.zeros(len(flat), bool)
            mask[at] = True
            flat = pc.replace_with_mask(flat, pa.array(mask), texts.filter(pa.array(whole)).cast(flat.type))
        return flat, counts

    def encode(self, strings: pa.Array) -> np.ndarray:
        """Encode a blank and each of the distinct strings by A, and by B, which adds the blank itself; their places in ``tokens``.

        Strings stay there for the next call, until ``KEPT_WORDS`` are exceeded.
        """
        place = pc.index_in(strings, value_set=self.known.cast(strings.type))
        new = strings.filter(pc.is_null(place))
        if not len(self.known) or len(self.known) + len(new) > KEPT_WORDS:
            self.known, self.tokens, new = strings[:0], (Tokens(self.a_bytes), Tokens(self.b_bytes)), strings
            place = pa.nulls(len(strings), pa.int32())
        a, b = self.tokens
        for at in range(0, max(1, len(new)), 5000):
            part = new[at : at + 5000].to_pylist()
            blank_first = [" " + s for s in part]
            expected = [s.encode() for s in blank_first]
            a.add([x.ids for x in self.a.encode_batch_fast(blank_first, add_special_tokens=False)], expected)
            b.add(self.b.encode(part, num_threads=1), expected)
        a.join()
        b.join()
        places = place.fill_null(-1).to_numpy().astype(np.int64)
        places[places < 0] = np.arange(len(self.known), len(self.known) + len(new))
        self.known = pa.concat_arrays([self.known.cast(strings.type), new])
        return places


def _aligned(pair: TokenizerPair, texts: pa.Array) -> dict[str, object]:
    """Counts, the digest of the groups and the linked id pairs of each text."""
    found = {name: np.zeros(len(texts), np.int64) for name in ("n_a", "n_b", "n_groups")}
    digests, links = [None] * len(texts), []
    flat, counts = pair.units(texts)
    coded = flat.dictionary_encode()
    words, owner = pair.encode(coded.dictionary)[coded.indices.to_numpy()], np.repeat(np.arange(len(texts)), counts)
    a, b = pair.tokens
    wrong = np.unique(owner[~(a.right & b.right)[words]])
    usable = ~np.isin(owner, wrong) & (pc.binary_length(texts).to_numpy() > 0)[owner]
    words, owner = words[usable], owner[usable]
    for at in range(0, len(words), SLICE_WORDS):
        part, part_owner = words[at : at + SLICE_WORDS], owner[at : at + SLICE_WORDS]
        ids_a, ids_b = a.of(part), b.of(part)
        end_a, end_b = common_ends(np.cumsum(pair.a_length[ids_a]), np.cumsum(pair.b_length[ids_b]))
        text_a, text_b = np.repeat(part_owner, a.counts[part]), np.repeat(part_owner, b.counts[part])
        for name, owners in (("n_a", text_a), ("n_b", text_b), ("n_groups", text_a[end_a])):
            found[name] += np.bincount(owners, minlength=len(texts))
        links.append(ids_a[end_a] << 32 | ids_b[end_b])
        _add_groups(digests, pair.written, ids_a, ids_b, end_a, end_b, text_a)
    return found | {
        "groups_sha256": ["" if d is None else d.hexdigest() for d in digests],
        "links": pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(found["n_groups"])]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *links]))
        ),
    }


def _add_groups(digests: list, words: np.ndarray, ids_a, ids_b, end_a, end_b, text_a) -> None:
    """Feed the ids of all groups, written ``a1,a2|b1;a3|b2,b3``, to the digest of their text.

    ``words`` holds each id three times: after a comma, after a semicolon and after a bar.
    """
    size_a, size_b = np.diff(end_a, prepend=-1), np.diff(end_b, prepend=-1)
    group_a, group_b = np.repeat(np.arange(len(end_a)), size_a), np.repeat(np.arange(len(end_b)), size_b)
    place_a = np.arange(len(ids_a)) + (end_b + 1 - size_b)[group_a]
    place_b = np.arange(len(ids_b)) + (end_a + 1)[group_b]
    written = np.empty(len(ids_a) + len(ids_b), np.int64)
    written[place_a], written[place_b] = ids_a * 3, ids_b * 3
    written[place_a[end_a + 1 - size_a]] += 1
    written[place_b[end_b + 1 - size_b]] += 2
    strings = words[written]
    first = np.flatnonzero(np.diff(text_a[end_a], prepend=-1))
    starts = (end_a + 1 - size_a + end_b + 1 - size_b)[first]
    for text, low, high in zip(text_a[end_a][first].tolist(), starts.tolist(), [*starts[1:].tolist(), len(written)]):
        piece = "".join(strings[low:high]).encode()
        if digests[text] is None:
            digests[text], piece = hashlib.sha256(), piece[1:]
        digests[text].update(piece)


def align(docs: DataFrame, byte_level_json: bytes, sentencepiece_model: bytes) -> DataFrame:
    """Tokens, groups and linked id pairs (id of A times 2**32 plus id of B) of every text.

    One row for each row of ``docs``: ``doc_id, n_a, n_b, n_groups, groups_sha256, links``.
    """
    columns = ["n_a", "n_b", "n_groups", "groups_sha256", "links"]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(byte_level_json, sentencepiece_model)
        for part in text_slices(parts, SLICE_BYTES):
            found = _aligned(pair, part["text"])
            yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(found[c]) for c in columns)], ["doc_id", *columns])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(batches, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>")


def link_strength(aligned: DataFrame) -> DataFrame:
    """How usual each text's links are: ``n_links``, ``n_best`` and ``count_sum`` beside the columns of ``align``.

    A link's count is how many links of the corpus hold its id pair; it is best if no other pair with its id of B counts more.

    The counts are sent to all tasks.  Their number is bounded by the vocabularies, not by the
    corpus: of two tokens that end together one ends with the other, so there are at most as many
    pairs as both vocabularies have bytes.
    """
    pairs = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count().toArrow()
    order = pc.sort_indices(pairs["pair"])
    codes, counts = pairs["pair"].take(order).to_numpy(), pairs["count"].take(order).to_numpy()
    highest = np.zeros(int((codes & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, codes & 0xFFFFFFFF, counts)
    table = aligned.sparkSession.sparkContext.broadcast((codes, counts, counts == highest[codes & 0xFFFFFFFF]))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, best = table.value
        for part in chain.from_iterable(even_slices(x, pc.list_value_length(x["links"]), SLICE_LINKS) for x in parts):
            links = part["links"]
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(links).to_numpy())])
            place = np.searchsorted(codes, pc.list_flatten(links).to_numpy())
            sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
            more = [np.diff(ends), sums(best[place].astype(np.int64)), sums(counts[place])]
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, more)], [*part.schema.names, "n_links", "n_best", "count_sum"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema)
    return aligned.mapInArrow(batches, f"{fields}, n_links long, n_best long, count_sum long")


def aligned_documents(docs: DataFrame, byte_level_json: bytes, sentencepiece_model: bytes) -> DataFrame:
    """Token groups and link strength of every document; the aligned texts are stored once and read twice."""
    return link_strength(stored(align(docs, byte_level_json, sentencepiece_model)))
