"""License scans by conditional compression.

Words that speak of a license are cues.  Templates that share a run of words with
the text around a cue are laid over it, across line ends and in both directions,
so a notice may stand inside a sentence.  Those whose wording nearly agrees are
candidates.  The text under each is compressed alone and with the template as a
raw Zstandard dictionary; among the templates that save the most bytes, the one
that agrees best is reported with the exact differences.

Letter case, white space, and marks that stand alone (as at the start of comment
lines) don't count as differences.  Null and empty texts have no findings.  Whole
texts are scanned, and a text may have many findings.
"""

from __future__ import annotations

import difflib
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.license_templates import TEMPLATES

#: What opens a search.  Every template holds one of these.
GAP = "[^A-Za-z0-9]+"
CUE = f"(?i)licen[sc]e|rights{GAP}reserved|permission|free{GAP}software|public{GAP}domain|redistribution{GAP}and{GAP}use|neighbou?ring{GAP}rights|\\b[al]?gpl"
#: The share of words that must agree.
AGREEMENT = 0.85
#: Templates that save nearly as many bytes as the best are told apart by their wording.
NEARLY = 0.9
#: Words on each side of a cue in which a template must share a run, and the run's length for short and long templates.
REACH = 8
SHORT, SHORT_RUN, LONG_RUN = 20, 2, 3
#: Words of short notices that don't name a license.  All others must be there.
FILLING = frozenset("a distributed is licensed license of released terms the this under work".split())
#: Larger tables of words are first cut at runs that both sides have once.
TABLE = 40_000

WORD = re.compile(r"[^\W_](?:\S*[^\W_])?")
SCHEMA = "start int, end int, license string, size_reduction double, agreement double, differences array<string>"


def split_words(text: str) -> list[tuple[int, int, str]]:
    """(start, end, key) of each word: the span has its punctuation, the key is without and in one letter case."""
    found = ((m, WORD.search(m.group())) for m in re.finditer(r"\S+", text))
    return [(m.start(), m.end(), word.group().casefold()) for m, word in found if word]


def align(left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Ascending pairs of places with equal words."""
    cuts = []
    if len(left) * len(right) > TABLE:
        places = []
        for words in (left, right):
            runs = [tuple(words[i : i + 4].tolist()) for i in range(len(words) - 3)]
            count = Counter(runs)
            places.append({run: i for i, run in enumerate(runs) if count[run] == 1})
        cuts = _ascending([(i, places[1][run]) for run, i in places[0].items() if run in places[1]])
    pairs, a, b = [], 0, 0
    for i, j in [*cuts, (len(left), len(right))]:
        if i > a and j > b:
            matcher = difflib.SequenceMatcher(None, left[a:i].tolist(), right[b:j].tolist(), autojunk=False)
            pairs += [(a + x + k, b + y + k) for x, y, size in matcher.get_matching_blocks() for k in range(size)]
        if i < len(left):
            pairs.append((i, j))
        a, b = i + 1, j + 1
    return pairs


def _ascending(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, ordered by the first place, whose second places ascend too."""
    ends, last, before = [], [], []
    for at, (_, j) in enumerate(pairs):
        k = bisect_left(ends, j)
        before.append(last[k - 1] if k else -1)
        ends[k : k + 1], last[k : k + 1] = [j], [at]
    chain, at = [], last[-1] if last else -1
    while at >= 0:
        chain.append(pairs[at])
        at = before[at]
    return chain[::-1]


def _dense(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The part of ``pairs`` that remains when words far off on either side are left out."""
    best, gain, start, chosen = 0, 0, 0, (0, 0)
    for at, (_, j) in enumerate(pairs):
        gain -= j - pairs[at - 1][1] - 1 if at else 0
        if gain <= 0:
            gain, start = 0, at
        gain += 1
        if gain > best:
            best, chosen = gain, (start, at + 1)
    return pairs[slice(*chosen)]


class Template:
    def __init__(self, name: str, text: str, numbers: dict[str, int]) -> None:
        spans = split_words(text)
        self.name = name
        self.written = [text[a:b] for a, b, _ in spans]
        self.keys = [key for *_, key in spans]
        self.naming = {i for i, key in enumerate(self.keys) if len(self.keys) <= SHORT and key not in FILLING}
        self.words = np.array([numbers.setdefault(key, len(numbers) + 1) for key in self.keys])
        self.compressor = zstandard.ZstdCompressor(
            write_content_size=False, dict_data=zstandard.ZstdCompressionDict(" ".join(self.keys).encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        )


class LicenseScanner:
    def __init__(self, templates=TEMPLATES) -> None:
        self.cue = re.compile(CUE)
        self.plain = zstandard.ZstdCompressor(write_content_size=False)
        self.numbers: dict[str, int] = {}
        self.templates = [Template(name, text, self.numbers) for name, text in templates]
        self.counts = [np.bincount(t.words, minlength=len(self.numbers) + 1) for t in self.templates]
        self.runs = defaultdict(list)
        for number, template in enumerate(self.templates):
            size = SHORT_RUN if len(template.words) <= SHORT else LONG_RUN
            for at in range(len(template.words) - size + 1):
                self.runs[tuple(template.words[at : at + size].tolist())].append((number, at))

    def _places(self, words: np.ndarray, cue: int, done: int) -> Iterator[tuple[int, int]]:
        """(template, where its first word would stand) by the runs around a cue: the place that most runs name."""
        near = words[max(done, cue - REACH) : cue + REACH + 1].tolist()
        votes = defaultdict(Counter)
        for at in range(len(near)):
            for size in (SHORT_RUN, LONG_RUN):
                for number, place in self.runs.get(tuple(near[at : at + size]), ()):
                    votes[number][max(done, cue - REACH) + at - place] += 1
        for number, places in votes.items():
            yield number, max(places, key=lambda p: (places[p], -abs(p - cue)))

    def _judge(self, text: str, spans: list, words: np.ndarray, cue: int, done: int):
        """(first word, end word, finding) of the best template around a cue, or None."""
        found = []
        for number, place in self._places(words, cue, done):
            template = self.templates[number]
            size = len(template.words)
            # With more words added than this, too few would agree.
            slack = int(size * 2 * (1 - AGREEMENT) / AGREEMENT) + 1
            low = max(done, place - slack)
            block = words[low : max(low, place + size + slack)]
            common = np.minimum(self.counts[number], np.bincount(block, minlength=len(self.numbers) + 1))[1:].sum()
            if common < size * AGREEMENT / (2 - AGREEMENT):
                continue
            pairs = _dense(align(template.words, block))
            if not pairs or not template.naming.issubset(i for i, _ in pairs):
                continue
            first, end = low + pairs[0][1], low + pairs[-1][1] + 1
            agreement = 2 * len(pairs) / (size + end - first)
            if agreement >= AGREEMENT:
                under = " ".join(key for *_, key in spans[first:end]).encode("utf-8", "replace")
                alone = len(self.plain.compress(under))
                saved = alone - len(template.compressor.compress(under))
                found.append((saved, agreement, saved / alone, template, [(i, low + j) for i, j in pairs]))
        if not found:
            return None
        most = max(saved for saved, *_ in found)
        _, agreement, reduction, template, pairs = max((f for f in found if f[0] >= NEARLY * most), key=lambda f: (f[1], f[0], f[3].name))
        first, end = pairs[0][1], pairs[-1][1] + 1
        return first, end, (spans[first][0], spans[end - 1][1], template.name, reduction, agreement, self._differences(text, spans, template, pairs))

    def _differences(self, text: str, spans: list, template: Template, pairs: list[tuple[int, int]]) -> list[str]:
        """Changed, added and missing words, and changed punctuation between words."""
        written = lambda j: text[spans[j][0] : spans[j][1]]
        # Punctuation around the whole statement belongs to the text it stands in.
        same = [p for p in pairs if p in (pairs[0], pairs[-1]) or template.written[p[0]].casefold() == written(p[1]).casefold()]
        differences, a, b = [], 0, pairs[0][1]
        for i, j in [*same, (len(template.words), pairs[-1][1] + 1)]:
            if i > a or j > b:
                differences.append(f"{' '.join(template.written[a:i])} -> {' '.join(map(written, range(b, j)))}")
            a, b = i + 1, j + 1
        return differences

    def scan(self, text: str) -> Iterator[tuple]:
        """(start, end, license, size reduction, agreement, differences) of each license statement."""
        spans = split_words(text)
        words = np.array([self.numbers.get(key, 0) for *_, key in spans], dtype=np.int64)
        ends = [end for _, end, _ in spans]
        done = 0
        for match in self.cue.finditer(text):
            cue = bisect_left(ends, match.start() + 1)
            if cue >= done and (found := self._judge(text, spans, words, cue, done)):
                _, done, finding = found
                yield finding


@cache
def scanner() -> LicenseScanner:
    """One scanner for each Python process."""
    return LicenseScanner()


def find_licenses(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each license statement found in a text: key, span, license and differences."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(row[0], *found) for row in batch.itertuples(index=False) for found in scanner().scan(row[1])]
            yield pd.DataFrame(rows, columns=["key", "start", "end", "license", "size_reduction", "agreement", "differences"])

    # Only texts with a cue leave the JVM.
    cued = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").rlike(CUE))
    return cued.mapInPandas(run, f"key {dict(documents.dtypes)[key]}, {SCHEMA}").withColumnRenamed("key", key)
