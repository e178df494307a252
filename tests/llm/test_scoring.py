"""Token alignment, language-model scores and conversation repair on small made-up rows, against brute force."""

import hashlib
import heapq
import math
import os
import random
import re
from collections import Counter
from functools import cache

import numpy as np
from pyspark.sql import functions as F

from revlens.llm import alignment, perplexity, turn_repair


def tokenizer_files():
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            yield file.read()


def made_up_texts(n):
    """Random mixtures of words, blanks and marks that tokenizers treat in special ways."""
    pieces = ["a", "the", " ", " ", "  ", "\n", "\t", "é", "日本", "▁", "'s", "23", ".", "<s>", "<|endoftext|>", "　", "x" * 30, "\U0001f600", "\x00", "\x85"]
    rng = random.Random(1)
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 14))) for _ in range(n)]


def aligned_by_hand(pair, text):
    """Counts, written groups and linked id pairs, from the sets of token ends."""
    a, b = pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
    spelled = [b"".join(known[i] for i in ids) for ids, known in ((a, pair.a_bytes), (b, pair.b_bytes))]
    if not text or spelled != [(" " + text).encode()] * 2:
        return 0, 0, "", []
    ends = [np.cumsum([len(known[i]) for i in ids]).tolist() for ids, known in ((a, pair.a_bytes), (b, pair.b_bytes))]
    groups, links, at_a, at_b = [], [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        to_a, to_b = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append(",".join(map(str, a[at_a:to_a])) + "|" + ",".join(map(str, b[at_b:to_b])))
        links.append((a[to_a - 1], b[to_b - 1]))
        at_a, at_b = to_a, to_b
    return len(a), len(b), ";".join(groups), links


def test_token_alignment_equals_sets_of_ends(spark):
    files = list(tokenizer_files())
    texts = [None, "", " ", "plain words stay plain", *made_up_texts(400), "word " * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    got = {r.doc_id: r for r in alignment.aligned_documents(docs, *files).collect()}
    pair = alignment.TokenizerPair(*files)
    expected = [aligned_by_hand(pair, t or "") for t in texts]
    counts = Counter(link for *_, links in expected for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(links), len(links))
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert (r.n_best, r.count_sum) == (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
    assert alignment.aligned_documents(docs.limit(0), *files).count() == 0


def test_texts_longer_than_a_slice_align_alike(monkeypatch):
    import pyarrow as pa

    pair = alignment.TokenizerPair(*tokenizer_files())
    texts = pa.array(made_up_texts(300))
    whole = alignment._aligned(pair, texts)
    monkeypatch.setattr(alignment, "SLICE_WORDS", 3)
    cut = alignment._aligned(pair, texts)
    assert cut["groups_sha256"] == whole["groups_sha256"] and cut["links"] == whole["links"]


def model_by_hand(texts):
    """Probability of a word after another by the textbook formulas, from plain counters."""
    pairs = Counter()
    for text in texts:
        words = ["<s>", *re.findall(r"[^\x20\x09-\x0D]+", text.replace("W", "w")), "</s>"]
        pairs.update(zip(words, words[1:]))
    before = Counter(w for _, w in pairs)
    kinds = lambda counts: [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
    d_pair, d_word = perplexity.discounts(kinds(pairs)), perplexity.discounts(kinds(before))
    spare = sum(d_word[min(n, 3)] for n in before.values()) / len(pairs)

    @cache
    def probability(v, w):
        alone = max(before[w] - d_word[min(before[w], 3)], 0) / len(pairs) + spare / (len(before) + 1)
        after = {x: c for (u, x), c in pairs.items() if u == v}
        if not after:
            return alone
        total, taken = sum(after.values()), sum(d_pair[min(c, 3)] for c in after.values())
        return (max(after.get(w, 0) - d_pair[min(after.get(w, 0), 3)], 0) + taken * alone) / total

    return probability, before, pairs


def test_scores_follow_the_formulas_and_add_up_to_one(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "PART_CHARACTERS", 5000)
    rng = random.Random(2)
    vocabulary = [f"W{int(rng.paretovariate(0.6)) % 60}" for _ in range(400)]
    texts = [None, "", " \t", *(" ".join(rng.choices(vocabulary, k=rng.randint(1, 30))) for _ in range(600)), "W1   É unseen"]
    texts += texts[5:9]
    docs = spark.createDataFrame([(i if i != 7 else None, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    held_out = F.coalesce(F.col("doc_id") % 3 == 1, F.lit(False))
    got = perplexity.document_perplexity(docs, held_out).collect()
    probability, before, pairs = model_by_hand([t or "" for i, t in enumerate(texts) if i % 3 != 1 or i == 7])
    counts = Counter()
    for (_, w), n in pairs.items():
        counts[w] += n
    assert abs(sum(probability("w1", w) for w in [*before, "<unknown>"]) - 1) < 1e-9
    assert len(got) == len(texts)
    for r in got:
        words = ["<s>", *re.findall(r"[^\x20\x09-\x0D]+", (texts[7 if r.doc_id is None else r.doc_id] or "").replace("W", "w")), "</s>"]
        assert r.n_tokens == len(words) - 1 and r.train_tokens == sum(counts.values())
        assert r.n_known == sum(counts[w] > 0 for w in words[1:])
        assert math.isclose(r.score, sum(math.log10(probability(v, w)) for v, w in zip(words, words[1:])), rel_tol=1e-6)
        base = sum(math.log10((counts[w] + 0.5) / (r.train_tokens + 0.5 * (len(counts) + 1))) for w in words[1:])
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    assert perplexity.document_perplexity(docs.limit(0), held_out).count() == 0
    untrained = perplexity.document_perplexity(docs.limit(5), F.lit(True)).collect()
    assert len(untrained) == 5 and all(r.score == 0 and r.train_tokens == 0 for r in untrained)


def cheapest_repair(turns):
    """Least cost, its smallest audit and the repaired turns, by a search over all edits."""
    seen, faults = set(), []
    for role, text in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, kept = heapq.heappop(heap)
        state = (at, roles[-2:] if len(roles) > 2 else roles)
        if state in done:
            continue
        done.add(state)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return faults, cost, audit, "\n".join(f"{r}:{t}" for r, t in kept)
        may_start = lambda roles: re.fullmatch("s?(ua)*u?", roles)
        options = [(3, "I", at, r, "") for r in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles, kept))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                options += [(3 + more, "R", at + 1, r, text) for r in ("user", "assistant")] + [(more, "K", at + 1, role, text)] * bool(role)
        for price, edit, after, role, text in options:
            if may_start(roles + role[0]):
                heapq.heappush(heap, (cost + price, audit + edit, after, roles + role[0], (*kept, (role, text))))


def test_repairs_are_the_cheapest_ones(spark):
    """Made-up turns with every kind of fault, null and empty roles, and turn numbers that repeat or are missing."""
    rng = random.Random(4)
    roles, texts = ["system", "user", "assistant", "assistant", "user", "tool", None, ""], ["Yes.", "No", "Fine! ", "", None, "\t", "Sure?", "One.", "Two."]
    rows = {(c, t if t < 9 else None, rng.choice(roles), rng.choice(texts)) for c in range(300) for t in rng.choices(range(10), k=rng.randint(1, 8))}
    rows = [*rows, (None, 1, "user", "Hi."), (500, 1, "user", "x" * 100_000 + ".")]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    more = spark.createDataFrame([(None,), (0,), (999,)], "conv_id long").union(turns.select("conv_id"))
    got = {r.conv_id: r for r in turn_repair.repair(turns, more).collect()}
    assert set(got) == {r[0] for r in rows} | {999}
    for conv, r in got.items():
        own = sorted((-1 if t is None else t, " " if role is None else role, " " if text is None else text) for c, t, role, text in rows if c == conv)
        faults, cost, audit, repaired = cheapest_repair([x[1:] for x in own])
        numbers = {x[0] for x in own} - {-1}
        first = [x[1][:1] for x in own]
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(x + y not in ("su", "ua", "au") for x, y in zip(first, first[1:]))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == hashlib.sha256(repaired.encode()).hexdigest()
    assert turn_repair.repair(turns.limit(0)).count() == 0
