"""Mixing, joining, searching, filtering and sharding on small made-up tables, against brute force."""

import collections
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from revlens.llm import components, curve_shards, mixing, nearest, ngram_join, tables, url_filter


def test_apportionment_takes_the_highest_quotients(spark):
    votes = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.0, "e": 53.0}
    for seats in (0, 1, 2, 7, 20, 101):
        parties = spark.createDataFrame([("g", p, v, seats) for p, v in votes.items()], "g string, party string, votes double, seats long")
        got = {r.party: r.quota for r in mixing.apportion(parties, ["g"], "votes", "seats", "quota").collect()}
        quotients = sorted(((-v / (2 * k + 1), p) for p, v in votes.items() if v for k in range(seats)), key=lambda q: q)
        assert got == {p: 0 for p in votes} | collections.Counter(p for _, p in quotients[:seats])


def test_mix_meets_its_targets(spark):
    random = np.random.default_rng(1)
    rows = [(i, ("big" if i % 3 else f"s{i % 5}"), "w " * int(random.integers(1, 60)), 7) for i in range(3000)]
    rows += [(3000, None, None, 7), (3001, None, "  \t", 7), (3002, "tiny", "one two", 7)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, target int")
    mixed = mixing.mix(df).collect()
    assert len(mixed) == len(rows)
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix(df).collect()))
    total = collections.Counter()
    for r in mixed:
        assert 0 <= r.taken <= 3 * r.size
        total[r.source] += r.taken
    targets = {r.source: r.target for r in mixed}
    assert abs(sum(targets.values()) - sum(r.size for r in mixed)) < 1e-6 * len(rows)
    for source, target in targets.items():
        assert abs(total[source] - target) <= max(2 * mixing.BLOCK_TOKENS, 0.02 * target)
    assert targets["tiny"] == 6 and targets[None] == 0
    assert mixing.mix(df.limit(0)).count() == 0


def test_small_sources_reach_their_targets_beside_a_large_one(spark):
    # A made-up corpus of 50 million words, nearly all of one source.
    large = spark.range(500).select("id", F.lit("a").alias("source"), F.repeat(F.lit("w "), 100_000).alias("text"))
    small = spark.range(1000, 1100).select("id", F.lit("b").alias("source"), F.repeat(F.lit("w "), 10).alias("text"))
    taken = mixing.mix(large.union(small).withColumnRenamed("id", "doc_id")).where("source = 'b'").collect()
    assert {r.target for r in taken} == {3000.0}
    assert abs(sum(r.taken for r in taken) - 3000) <= mixing.BLOCK_TOKENS and min(r.taken for r in taken) > 0


def test_tiny_sources_get_their_words(spark):
    # A made-up corpus: 50 sources of one document of 10 words each beside a large one.
    rows = [(i, "large", "w " * 500) for i in range(400)] + [(1000 + i, f"tiny{i:02}", "w " * 10) for i in range(50)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = {r.doc_id: r for r in mixing.mix(df).collect()}
    sizes = {"large": 200_000} | {f"tiny{i:02}": 10 for i in range(50)}
    weight = dict(zip(sorted(sizes), itertools.cycle(mixing.WEIGHTS)))
    targets, free = {}, dict(weight)
    while True:  # sources above three times their size stop there, and the others share the rest
        level = (sum(sizes.values()) - sum(targets.values())) / sum(free.values()) if free else 0
        over = [s for s in free if level * weight[s] > 3 * sizes[s]]
        if not over:
            break
        for source in over:
            targets[source] = 3 * sizes[source]
            del free[source]
    targets |= {s: level * weight[s] for s in free}
    for r in mixed.values():
        assert abs(r.target - targets[r.source]) < 1e-6
        assert r.source == "large" or abs(r.taken - r.target) <= 2
    kept = collections.Counter(r.source for r in mixing.mixed_documents(df).collect())
    assert all(kept[f"tiny{i:02}"] == 3 for i in range(50))


def test_words_above_a_limit_go_to_other_shards(spark):
    rows = [("a", 0, 128, 90), ("a", 1, 64, 80), ("a", 2, 64, 100), ("b", 0, 64, 30)]
    found = mixing.within_limits(spark.createDataFrame(rows, "source string, shard int, dealt long, limit long")).collect()
    assert {(r.source, r.shard): r.quota for r in found} == {("a", 0): 90, ("a", 1): 66, ("a", 2): 100, ("b", 0): 30}


def test_documents_without_an_id_are_kept(spark):
    # Made-up rows: null ids with different texts, copies of one of them, and an id that two texts share.
    rows = [(None, "one two three"), (None, "four five six"), (None, "four five six"), (1, "seven eight"), (1, "nine ten"), (2, "one two three"), (3, None), (2**53 + 1, "eleven")]
    df = spark.createDataFrame([(i, "s", t) for i, t in rows], "doc_id long, source string, text string")
    kept = collections.Counter((r.doc_id, r.text) for r in ngram_join.one_of_each(df).collect())
    assert kept == collections.Counter([(None, "four five six"), (1, "seven eight"), (1, "nine ten"), (2, "one two three"), (3, None), (2**53 + 1, "eleven")])
    mixed = collections.Counter((r.doc_id, r.text) for r in mixing.mixed_documents(df.withColumn("text", F.repeat(F.concat("text", F.lit(" ")), 64))).collect())
    assert mixed == collections.Counter((i, (t + " ") * 64) for i, t in rows if t)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 202), (202, 200)]
    roots = {r.node: r.root for r in components.component_roots(spark.createDataFrame(edges, "node long, root long")).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)} | {201: 200, 202: 200}


def test_similar_documents_match_brute_force(spark):
    random = np.random.default_rng(2)
    word = lambda: "".join(random.choice(list("abcdefgh"), 4))
    texts = [None, "", "  ", "one two", "One  two", "one two three"]
    for _ in range(25):
        base = [word() for _ in range(120)]
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 4, 8):
            changed = list(base)
            for at in random.choice(len(base), edits, replace=False):
                changed[at] = word()
            texts.append("\n".join(changed))
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, links int")
    rows = {r.doc_id: r for r in ngram_join.similar_documents(df, recall=0.99999).collect()}
    grams = []
    for text in texts:
        words = (text or "").lower().split()
        grams.append(frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset())
    first = {}
    for i, g in enumerate(grams):
        first.setdefault(g, i)
    links, root = collections.Counter(), {i: i for i in first.values()}
    for a, b in itertools.combinations([i for g, i in first.items() if g], 2):
        if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
            links.update((a, b))
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    for i, g in enumerate(grams):
        assert (rows[i].copy_of, rows[i].links, rows[i].class_id) == (first[g], links[first[g]], root[first[g]])
    clashing = df.withColumns({name: F.lit(None).cast("string") for name in ("_id", "_none", "_low", "_high", "_again", "first", "document")})
    once = ngram_join.one_of_each(clashing)
    assert once.columns == clashing.columns
    kept = [r.doc_id for r in once.collect()]
    assert sorted(kept) == sorted({r.class_id for r in rows.values()})
    assert ngram_join.similar_documents(df.limit(0)).count() == 0


def test_neighbours_reach_the_recall_and_order_ties(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((20, 16))
    vectors = (centres[random.integers(0, 20, 3000)] + 0.4 * random.standard_normal((3000, 16))).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [None] + [1.0] * 15), (9060, [float("nan")] * 16), (9080, [float("inf")] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in nearest.nearest_neighbours(df, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    exact, hits = vectors.astype(np.float64), 0
    for query in range(0, 3000, 20):
        scores = (exact * exact[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:10]
        hits += len(set(best) & {i for i, _ in found[query]})
        assert all(score == scores[i] for i, score in found[query])
        assert found[query] == sorted(found[query], key=lambda f: (-f[1], f[0]))
    assert len(found) == 150 and hits >= 0.9 * 1500
    few = nearest.nearest_neighbours(df.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0, 10).collect()
    assert {r.vec_id for r in few} == {1, 2}
    assert nearest.nearest_neighbours(df.limit(0), F.lit(True), 10).count() == 0


def test_longest_url_rule_decides(spark):
    urls = [None, "", "no scheme", "http://", "http://Shop.COM", "http://shop.com/", "https://a.b.example.com/en/x?q=/fr/", "https://www.example.com/en/1#t",
            "http://WWW.example.com/de", "ftp://x.net/es/1", "ftp://x.net/es", "http://net/fr/", "http://notnet/fr/", "http://x.net?a=/es/"] + [f"http://h{i}.org/p{i}/" for i in range(300)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    for row in url_filter.corpus_verdicts(pages).collect():
        fits = [(len(h + p), h + p, v) for v, h, p in url_filter.CORPUS_RULES if (row.host == h or row.host.endswith("." + h)) and row.path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (row.rule, row.verdict) == (rule, verdict), urls[row.page_id]
    assert url_filter.corpus_verdicts(pages.limit(0)).count() == 0


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(5000).select(F.concat(F.lit("key"), "id").alias("key"))
    listed = universe.where(F.xxhash64("key") % 7 == 0)
    cascade = url_filter.FilterCascade(listed, universe)
    wrong = universe.where(cascade.holds(F.col("key")) != (F.xxhash64("key") % 7 == 0))
    assert len(cascade.levels) > 1 and wrong.count() == 0


def test_curve_visits_neighbouring_cells():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = sorted(itertools.product(range(1 << bits), repeat=dimensions), key=lambda c: curve_shards.curve_place(c, bits))
        assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(cells, cells[1:]))


def test_shards_are_even_gapless_and_compact(spark):
    rows = [(i, "t" * (i % 97), "en" if i % 3 else None, f"s{i % 11}", i) for i in range(5000)] + [(5000, None, None, None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int")
    found = curve_shards.document_shards(df).collect()
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(24)) and {len(s) for s in slots.values()} <= {208, 209}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sources = collections.defaultdict(set)
    for r in found:
        sources[r.shard].add(r.doc_id % 11)
    assert np.mean([len(s) for s in sources.values()]) < 6
    assert curve_shards.document_shards(df.limit(3)).count() == 3
    assert curve_shards.document_shards(df.limit(0)).count() == 0


def test_slices_hold_whole_rows_of_about_one_size():
    sizes = pa.array([4, 4, 4, 30, 1, 0])
    parts = list(tables.even_slices(pa.RecordBatch.from_arrays([sizes], ["n"]), sizes, 10))
    assert [p["n"].to_pylist() for p in parts] == [[4, 4], [4], [30, 1, 0]]
