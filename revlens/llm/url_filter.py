"""URL rules looked up in a cascade of Bloom filters.

The first filter holds the listed keys; the next one holds the keys of the
corpus that the first takes for listed though they aren't; the third the listed
ones that the second takes for such, and so on until no key is mistaken.  Since
the filters are made over every key that occurs in the corpus, membership is
exact for all of it, and pages are judged without a join.

A rule has a host and a path prefix.  It fits its host and all subdomains, if
the URL's path starts with the rule's.  The longest fitting rule decides; a URL
that none fits is allowed.  URLs that are null or lack ``://`` have an empty host
and path, which no rule fits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import stored

#: Bits kept in a byte of a filter: seven, so that the byte is an ASCII character.
BYTE_BITS = 7
#: A filter is part of the query plan; a list that needs more is refused.
MOST_BITS = 400_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every host-and-prefix key by which a rule could fit, longest first.

    ``lengths`` are those of the rules' paths: other prefixes need no look-up.
    """
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.lit(lengths), lambda n: n <= F.char_length(path))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda n: F.concat(h, F.substring(path, F.lit(1), n)))))
    by_length = F.array_sort(F.transform(keys, lambda k: F.struct((-F.char_length(k)).alias("n"), k.alias("key"))))
    return F.when(host != "", F.transform(by_length, lambda k: k["key"])).otherwise(F.array().cast("array<string>"))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter as a binary literal, tested with SQL functions."""

    data: bytes
    bits: int
    hashes: int
    seed: int

    @staticmethod
    def positions(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(seed), F.lit(i), key), F.lit(bits)) for i in range(hashes)]

    @classmethod
    def of(cls, keys: DataFrame, count: int, mistaken: float, seed: int) -> BloomFilter:
        """A filter of the ``key`` column that takes other keys for its own at the rate ``mistaken``."""
        hashes = max(1, round(-math.log2(mistaken)))
        bits = max(BYTE_BITS, math.ceil(count * hashes / math.log(2)))
        if bits > MOST_BITS:
            raise ValueError(f"{count} listed keys need a filter of {bits} bits; the limit is {MOST_BITS}")
        place = F.explode(F.array(*cls.positions(F.col("key"), bits, hashes, seed)))
        data = bytearray(bits // BYTE_BITS + 1)
        set_bits = (
            keys.select(place.alias("bit"))
            .groupBy(F.expr(f"bit div {BYTE_BITS}").cast("int").alias("byte"))
            .agg(F.bit_or(F.expr(f"shiftleft(1, cast(bit % {BYTE_BITS} as int))")).alias("value"))
        )
        for byte, value in set_bits.toLocalIterator():
            data[byte] = value
        return cls(bytes(data), bits, hashes, seed)

    def holds(self, key: Column) -> Column:
        data, found = F.lit(self.data), F.lit(True)
        for position in self.positions(key, self.bits, self.hashes, self.seed):
            byte = F.substring(data, (F.floor(position / BYTE_BITS) + 1).cast("int"), F.lit(1))
            bit = F.call_function("shiftright", F.ascii(byte.cast("string")), (position % BYTE_BITS).cast("int"))
            found = found & (bit.bitwiseAND(F.lit(1)) == 1)
        return found


class FilterCascade:
    """Exact membership of the keys in ``universe`` in ``listed``, both DataFrames of ``key``."""

    def __init__(self, listed: DataFrame, universe: DataFrame) -> None:
        self.levels: list[BloomFilter] = []
        inside, outside = listed, universe.join(listed, "key", "left_anti")
        count, others = inside.count(), universe.count()
        while count:
            # The first filter mistakes about as many keys as it holds, however large the corpus.
            mistaken = 0.5 if self.levels else min(0.5, count / (math.sqrt(2) * max(others, 1)))
            level = BloomFilter.of(inside, count, mistaken, len(self.levels))
            self.levels.append(level)
            inside, outside = outside.where(level.holds(F.col("key"))), inside
            count = inside.count()

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the first filter that lacks it decides."""
        found = F.lit(len(self.levels) % 2 == 1)
        for depth in range(len(self.levels) - 1, -1, -1):
            found = F.when(~self.levels[depth].holds(key), F.lit(depth % 2 == 1)).otherwise(found)
        return found


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    ``rules`` has verdict ('allow' or 'block'), host and path; a key listed as both is blocked.
    """
    lengths = [n for (n,) in rules.select(F.char_length("path")).distinct().orderBy(F.char_length("path")).collect()]
    host, path = host_and_path(F.col("url"))
    parts = pages.withColumns({"host": host, "path": path})
    keys = rule_keys(F.col("host"), F.col("path"), lengths)
    universe = stored(parts.select(F.explode(keys).alias("key")).distinct())
    listed = rules.select("verdict", F.concat("host", "path").alias("key")).distinct()
    only = lambda verdict: FilterCascade(listed.where(F.col("verdict") == verdict).select("key"), universe)
    blocked, allowed = only("block"), only("allow")
    fitting = F.filter(keys, lambda key: blocked.holds(key) | allowed.holds(key))
    return parts.withColumn("rule", F.get(fitting, F.lit(0))).withColumn(
        "verdict", F.when(F.col("rule").isNotNull() & blocked.holds(F.coalesce("rule", F.lit(""))), "block").otherwise("allow")
    )


#: The rules of the corpus: verdict, host and path prefix.
CORPUS_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def corpus_verdicts(pages: DataFrame) -> DataFrame:
    """Judge every page's URL by the rules of the corpus."""
    rules = pages.sparkSession.createDataFrame(CORPUS_RULES, "verdict string, host string, path string")
    return judge(pages.select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
