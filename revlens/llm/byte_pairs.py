"""Byte-level BPE: text to token ids and back, with DuckDB contracting the pairs inside each task.

Spark deals out the documents; a task keeps one in-process DuckDB connection.
New words become rows (word, position, token).  A recursive query joins each
token and its successor to the merge table and contracts the leftmost pair of
lowest rank in every word, until no word has a pair left.  Decoding joins ids
to the vocabulary and concatenates the bytes with an ordered aggregate.

Null text is encoded as the empty text: no tokens, no bytes.  Repeated rows are
each encoded.  An input column named like an output column is replaced.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable, Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How the rank files of byte-level vocabularies cut a text into separately encoded words.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters encoded at a time, bytes and ids given to one DuckDB query, and
#: encoded words remembered by a worker.  They bound memory, not the result.
SLICE_CHARS = 2_000_000
QUERY_BYTES = 500_000
QUERY_IDS = 1_000_000
KNOWN_WORDS = 700_000
#: Bytes from which a word counts as long: it is cut where no token can join its bytes.
LONG_WORD = 100

#: Positions are packed below the rank, so that one minimum finds the leftmost pair of lowest rank.
ENCODE_SQL = """
with recursive step as (
  select word, pos, next_pos, token, next_token, true as live from words
  union all
  select * from (
    with pairs as materialized (
      select s.*, m.merged from step s
      left join merges m on m.left_token = s.token and m.right_token = s.next_token
      where s.live),
    best as materialized (
      select word, min((merged::bigint << 32) | pos) as best from pairs group by word),
    ranked as materialized (
      select pairs.word, pos, next_pos, token, next_token,
             (best & 4294967295)::int as best_pos, (best >> 32)::int as best_token
      from pairs join best using (word)),
    absorbed as materialized (
      select a.word, b.pos as gone, b.next_pos as after_pos, b.next_token as after_token
      from ranked a join ranked b on a.word = b.word and a.next_pos = b.pos
      where a.pos = a.best_pos)
    select r.word, pos,
           case when pos = best_pos then after_pos else next_pos end,
           case when pos = best_pos then best_token else token end,
           case when pos = best_pos then after_token when next_pos = best_pos then best_token else next_token end,
           best_pos is not null
    from ranked r left join absorbed a on a.word = r.word
    where gone is null or pos <> gone)
)
select word, string_agg(token, ' ' order by pos) from step where not live group by word
"""

#: The same for long words: a step contracts all pairs of lowest rank, every other one where they
#: overlap.  In a trained vocabulary a merge never makes a pair of lower rank, so the result is the same.
ENCODE_LONG_SQL = """
with recursive step as (
  select word, pos, token, next_token, true as live from words
  union all
  select * from (
    with pairs as materialized (
      select s.word, pos, token, merged from step s
      left join merges m on m.left_token = s.token and m.right_token = s.next_token
      where s.live),
    best as materialized (
      select word, min(merged) as best from pairs group by word),
    placed as (
      select pairs.*, best,
             coalesce(merged = best, false) as fits,
             row_number() over (partition by word order by pos) as n
      from pairs join best using (word)),
    chosen as (
      select *, fits and (n - coalesce(max(case when not fits then n end) over (partition by word order by pos), 0)) % 2 = 1 as joins
      from placed),
    kept as (
      select word, pos, case when joins then best else token end as token, best is not null as live,
             coalesce(lag(joins) over (partition by word order by pos), false) as gone
      from chosen)
    select word, pos, token, lead(token) over (partition by word order by pos), live from kept where not gone)
)
select word, string_agg(token, ' ' order by pos) from step where not live group by word
"""

DECODE_SQL = "select string_agg(piece, '' order by pos) from ids join vocabulary using (token)"


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


class BytePairCoder:
    """Encodes and decodes with one vocabulary, through a DuckDB connection of its own."""

    def __init__(self, rank_lines: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        merges = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        # Ids are kept as the bytes of 32-bit numbers, so that those of a text only have to be joined.
        self.whole = {token: np.int32(rank).tobytes() for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], dtype=np.int32)
        self.lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        # Bytes that stand side by side in some token; between others a word can be cut.
        self.neighbours = np.zeros((256, 256), dtype=bool)
        data = np.frombuffer(b"".join(ranks), dtype=np.uint8)
        inside = np.ones(len(data), dtype=bool)
        inside[np.cumsum([len(token) for token in ranks]) - 1] = False
        self.neighbours[data[:-1][inside[:-1]], data[1:][inside[:-1]]] = True
        self.known: dict[str, bytes] = {}
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._load("merges", {k: np.array(v, dtype=np.int32) for k, v in zip(("left_token", "right_token", "merged"), zip(*merges))})
        # Latin-1 gives every byte one character, so that text functions can join bytes.
        self._load("vocabulary", {"token": np.array(list(ranks.values()), dtype=np.int32), "piece": [t.decode("latin-1") for t in ranks]})

    def _load(self, name: str, columns: dict) -> None:
        self.db.register("loaded", pa.table(columns))
        self.db.execute(f"create table {name} as select * from loaded")
        self.db.unregister("loaded")

    def _contract(self, words: list[bytes], query: str = ENCODE_SQL) -> Iterator[tuple[int, str]]:
        """(index, ids joined by blanks) of each non-empty word."""
        size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(size)
        tokens = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        pos = (np.arange(len(tokens)) - np.repeat(ends - size, size)).astype(np.int32)
        next_pos, next_token = pos + 1, np.append(tokens[1:], -1).astype(np.int32)
        next_pos[ends - 1] = next_token[ends - 1] = -1
        rows = {"word": np.repeat(np.arange(len(words), dtype=np.int32), size), "pos": pos, "next_pos": next_pos,
                "token": tokens, "next_token": next_token}
        self.db.register("words", pa.table(rows))
        yield from self.db.execute(query).fetchall()
        self.db.unregister("words")

    def _parts(self, word: bytes) -> list[bytes]:
        """A long word cut between bytes that no token joins; its parts are encoded by themselves."""
        data = np.frombuffer(word, dtype=np.uint8)
        cuts = np.flatnonzero(~self.neighbours[data[:-1], data[1:]]) + 1
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _learn(self, words: Iterable[str]) -> None:
        """Remember the ids of words: whole tokens by their rank, others contracted from bytes."""
        new = {}
        for word in words:
            raw = word.encode("utf-8", "replace")
            if raw in self.whole:
                self.known[word] = self.whole[raw]
            else:
                new[word] = [raw] if len(raw) < LONG_WORD else self._parts(raw)
        ids, short, long = {}, [], []
        for part in dict.fromkeys(part for parts in new.values() for part in parts):
            (short if len(part) < LONG_WORD else long).append(part)
        for query, parts in ((ENCODE_SQL, short), (ENCODE_LONG_SQL, long)):
            for start, end in _slices(parts, QUERY_BYTES):
                some = parts[start:end]
                places, found = zip(*self._contract(some, query))
                data = np.fromstring(" ".join(found), dtype=np.int32, sep=" ").tobytes()
                ends = np.cumsum([4 * (text.count(" ") + 1) for text in found]).tolist()
                ids.update((some[i], data[a:b]) for i, a, b in zip(places, [0, *ends], ends))
        self.known.update({word: b"".join([ids[part] for part in parts]) for word, parts in new.items()})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        # A blank after a non-blank always begins a word, so texts fall into chunks that are
        # encoded alike wherever they stand.  Texts with wider gaps are cut by the pattern alone.
        chunked = [self.pattern.findall(t) if "  " in t or " \n" in t or t[-1:].isspace() else _chunks(t) for t in texts]
        new = set(chain.from_iterable(chunked)).difference(self.known)
        # The pattern never cuts letters with at most one blank before them.
        parts = {chunk: [chunk] if chunk.removeprefix(" ").isalpha() else self.pattern.findall(chunk) for chunk in new}
        self._learn({word for words in parts.values() for word in words if word not in self.known})
        self.known.update({chunk: b"".join([self.known[w] for w in words]) for chunk, words in parts.items() if len(words) > 1})
        return [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), dtype=np.int32) for chunks in chunked]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        decoded = []
        for start in range(0, len(ids), QUERY_IDS):
            part = np.ascontiguousarray(ids[start : start + QUERY_IDS], dtype=np.int32)
            self.db.register("ids", pa.table({"pos": np.arange(len(part), dtype=np.int32), "token": part}))
            decoded.append((self.db.execute(DECODE_SQL).fetchall()[0][0] or "").encode("latin-1"))
            self.db.unregister("ids")
        return b"".join(decoded)

    def decode_all(self, lists: list[np.ndarray]) -> list[bytes]:
        """The bytes of several id lists, decoded together and cut by the tokens' lengths."""
        joined = np.concatenate(lists) if lists else np.zeros(0, dtype=np.int32)
        data = self.decode(joined)
        ends = np.append(0, np.cumsum(self.lengths[joined]))[np.append(0, np.cumsum([len(x) for x in lists])).astype(int)]
        return [data[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _chunks(text: str) -> list[str]:
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]] if first else [" " + word for word in rest]


@functools.lru_cache(maxsize=1)
def coder(rank_lines: bytes) -> BytePairCoder:
    """The worker's coder; tasks that follow in the same worker use it again."""
    return BytePairCoder(rank_lines)


def _slices(texts: list, limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Runs of texts that reach ``limit`` characters or bytes with their last one."""
    start = chars = 0
    for end, text in enumerate(texts, 1):
        chars += len(text)
        if chars >= limit or end == len(texts):
            yield start, end
            start, chars = end, 0


def _with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = {name: batch.column(i) for i, name in enumerate(batch.schema.names) if name not in columns}
    return pa.RecordBatch.from_pydict(kept | columns)


def _schema(df: DataFrame, added: list[T.StructField]) -> T.StructType:
    names = {field.name for field in added}
    return T.StructType([field for field in df.schema if field.name not in names] + added)


def encode(df: DataFrame, rank_lines: bytes, text: str = "text", decoded: bool = False) -> DataFrame:
    """Add ``token_ids`` (array<int>) and ``n_tokens`` (bigint) of the text column.

    With ``decoded``, the ids are also turned back: ``decoded`` (binary).
    """
    shared = df.sparkSession.sparkContext.broadcast(rank_lines)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            for start, end in _slices(texts):
                ids = own.encode(texts[start:end])
                sizes = np.array([len(x) for x in ids])
                offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
                columns = {"token_ids": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32())), "n_tokens": pa.array(sizes, pa.int64())}
                if decoded:
                    columns["decoded"] = pa.array(own.decode_all(ids), pa.binary())
                yield _with_columns(batch.slice(start, end - start), columns)

    added = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType())]
    return df.mapInArrow(run, _schema(df, added + [T.StructField("decoded", T.BinaryType())] * decoded))


def decode(df: DataFrame, rank_lines: bytes, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (binary), the bytes that the token ids stand for; null ids give no bytes."""
    shared = df.sparkSession.sparkContext.broadcast(rank_lines)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(shared.value)
        for batch in batches:
            lists = [np.array(ids or [], dtype=np.int32) for ids in batch.column(token_ids).to_pylist()]
            yield _with_columns(batch, {"decoded": pa.array(own.decode_all(lists), pa.binary())})

    return df.mapInArrow(run, _schema(df, [T.StructField("decoded", T.BinaryType())]))


def token_digests(documents: DataFrame, rank_lines: bytes) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the bytes decoded from them."""
    coded = encode(documents.select("doc_id", "text"), rank_lines, decoded=True)
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
