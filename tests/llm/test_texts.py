"""Byte-pair coding, fingerprints, licenses, toxicity and preferences on small made-up rows."""

import hashlib
import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from revlens.llm import byte_pairs, fingerprints, licenses, preferences, toxicity
from revlens.llm.jobs import default_ranks

# Made-up texts: null, empty, white space of all kinds, many scripts, a very long text, repeated rows.
TEXTS = [None, "", " ", "  a", "a  b \n c\t\td  ", "\n\n\nx", "'s isn't we'll", "   ", "a　b  ", "é́ x\x00y", "😀 😀😀", "12 345'll", " \t a",
         "a \r\nb", "日本語 日本 語", "same text twice", "same text twice", "x" * 700, "The quick brown fox jumps over the lazy dog. " * 3000]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i, t, i * 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens long")


def test_tokens_equal_tiktoken_and_decode_to_the_text(rows):
    ranks = {a: int(b) for a, b in byte_pairs_lines()}
    reference = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_pairs.encode(rows, default_ranks())
    assert coded.columns == ["doc_id", "text", "token_ids", "n_tokens"]
    for row in byte_pairs.decode(coded, default_ranks()).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == reference.encode_ordinary(text)
        assert row.n_tokens == len(row.token_ids)
        assert bytes(row.decoded) == text.encode()


def test_words_without_a_break_equal_tiktoken():
    """Made-up words of many letters: one repeated, overlapping pairs, mixed case, few letters."""
    ranks = {a: int(b) for a, b in byte_pairs_lines()}
    reference = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    random = np.random.default_rng(1)
    mixed, few = ("".join(random.choice(list(letters), 20_000)) for letters in ("abcdefghijkxyzABCDEFGHIXYZ", "ehinrst"))
    words = ["b" * 200_001, "thethat" * 5000, mixed, few[:3000], "=" * 999 + "-" * 999, "日本" * 3000]
    own = byte_pairs.BytePairCoder(default_ranks())
    for word, ids in zip(words, own.encode(words)):
        assert ids.tolist() == reference.encode_ordinary(word)
        assert own.decode(ids) == word.encode()


def test_every_token_is_contracted_to_itself_at_once():
    """Contracting all pairs of lowest rank together relies on this."""
    tokens = [token for token, _ in byte_pairs_lines()]
    found = dict(byte_pairs.BytePairCoder(default_ranks())._contract(tokens, byte_pairs.ENCODE_LONG_SQL))
    assert [found[i] for i in range(len(tokens))] == [rank.decode() for _, rank in byte_pairs_lines()]


def byte_pairs_lines():
    import base64

    return [(base64.b64decode(a), b) for a, b in map(bytes.split, default_ranks().splitlines())]


def test_no_documents_give_no_tokens(rows):
    assert byte_pairs.token_digests(rows.limit(0), default_ranks()).count() == 0


def test_edited_texts_follow_descending_ids(rows):
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(rows).collect()}
    assert len(found) == len(TEXTS)
    for i, row in found.items():
        text, after = TEXTS[i] or "", TEXTS[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[15].fingerprint == found[16].fingerprint
    assert found[16].near_next == 1.0


def test_sketches_estimate_containment_and_merge(spark):
    words = [f"w{i}" for i in range(6000)]
    texts = [" ".join(words), " ".join(words[:1000]), " ".join(words[5000:] + ["end"])]
    df = spark.createDataFrame([tuple(texts)], "whole string, part string, other string")
    a, b, c = [fingerprints.sketch(F.col(x)) for x in ("whole", "part", "other")]
    row = df.select(
        fingerprints.containment(a, b).alias("inside"), fingerprints.containment(b, c).alias("apart"),
        fingerprints.merged(b, c).alias("merged"), F.array_sort(F.array_union(b, c)).alias("union"),
    ).first()
    assert row.inside == 1.0 and row.apart == 0.0
    assert row.merged == row.union


def test_license_statements_with_spans_and_differences(spark):
    granted = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated documentation "
               'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
               "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
               "is furnished to do so, subject to the following conditions:")
    texts = [None, "", "Nothing here.", "Some words.\nLicensed under CC BY-NC 4.0.\nMore words.", "Before. " + granted + " After.", "We need permission to enter."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(df).collect()}
    assert {k: r.license for k, r in found.items()} == {3: "CC-BY-NC-4.0", 4: "MIT"}
    assert texts[3][found[3].start : found[3].end] == "Licensed under CC BY-NC 4.0." and found[3].differences == []
    assert found[4].differences == ["software -> program"]


def test_license_statements_inside_sentences_and_across_lines():
    # Made-up notices; the last one is wrapped as in a source file's comment.
    wrapped = ("# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not distributed with this\n"
               "# file, You can obtain one at https://mozilla.org/MPL/2.0/.")
    cases = [("This project is ", "licensed under the MIT License.", " Enjoy.", "MIT"), ("(c) 2020 Example Ltd, ", "all rights reserved.", "", "all-rights-reserved"),
             ("", "All Rights Reserved.", "\nMore", "all-rights-reserved"), ("x = 1\n# ", wrapped[2:], "\ny = 2", "MPL-2.0")]
    for before, notice, after, name in cases:
        (found,) = licenses.scanner().scan(before + notice + after)
        assert found[:3] == (len(before), len(before + notice), name) and found[5] == []
    longer = "Permission to use, copy, modify, and/or distribute this software for any good and peaceful purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    (found,) = licenses.scanner().scan("Note. " + longer)
    assert found[1] == len("Note. " + longer) and found[2] == "ISC" and found[5] == [" -> good and peaceful"]


def test_lines_that_only_name_a_license():
    # Made-up lines; the last ones name no license that is known.
    lines = {"// SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "SPDX-License-Identifier: MIT": "MIT", "Licensed under the GPL.": "GPL",
             "This project is licensed under the terms of the MIT license.": "MIT", "Licensed under the Foo license.": None,
             "SPDX-License-Identifier: Foo-1.0": None, "Licensed under the license.": None, "under the terms of the license": None}
    for line, name in lines.items():
        assert [f[2] for f in licenses.scanner().scan(line)] == ([name] if name else []), line


def test_whole_licenses_are_told_apart_and_changed_clauses_reported():
    texts = {name: text for name, text in licenses.TEMPLATES if len(text) > 600}
    assert {"BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "BSL-1.0", "CC0-1.0", "EPL-1.0", "LGPL-2.1", "Zlib"} <= set(texts)
    for name, text in texts.items():
        found = list(licenses.scanner().scan(f"Copyright 2020 Example Ltd\n\n{text}\nWords after."))
        assert [(f[2], f[5]) for f in found] == [(name, [])]
    # A made-up change in a clause far behind the opening paragraph.
    changed = texts["MIT"].replace("all copies or substantial portions", "all paid copies or substantial portions")
    (found,) = licenses.scanner().scan(changed)
    assert found[2] == "MIT" and found[5] == [" -> paid"]


def test_every_template_is_found_in_itself():
    scanner = licenses.LicenseScanner()
    for name, text in licenses.TEMPLATES:
        assert next(scanner.scan("Words first. " + text))[2] == name


def test_string_machine_knows_insults_with_gaps_and_other_endings():
    # Made-up words: "blorkan" stands for an insult.
    toxic = ["blorkan", "blorkans", "blorkanish", "blorkanly"]
    clean = [a + b for a in ("tre", "vin", "mosa", "kle", "dor", "flam") for b in ("ta", "nel", "rik", "sho", "pu", "bren", "lork")]
    machine = toxicity.train_machine(toxic + clean, np.arange(len(toxic + clean)) < len(toxic))
    good = machine.margins(["blorkanest", "b*lorkan", "blo-rkan", "x" * 40 + "blorkan" + "y" * 40])
    bad = machine.margins(["", "a", "vintrel", "shodor", "tre" * 30])
    assert good.min() > bad.max()


def test_toxic_documents_are_found_held_out(spark):
    # Made-up documents: every eighth holds one of two made-up insults.
    random = np.random.default_rng(5)
    parts = ["ta", "nel", "rik", "sho", "pu", "bren", "mi", "ver"]
    text = lambda i: " ".join(["".join(random.choice(parts, 3)) for _ in range(30)] + (["zgurff" if i % 16 else "zgurffo"] if i % 8 == 0 else []))
    texts = [text(i) for i in range(600)] + [None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(600)] + [(600, None)], "doc_id long, toxic int")
    rows = toxicity.document_toxicity(documents, labels).collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(held) > 100 and all(r.predicted == (r.doc_id % 8 == 0) for r in held)
    none = toxicity.document_toxicity(documents, labels.limit(0)).collect()
    assert {r.predicted for r in none} == {0}
    # Both made-up insults with marks or blanks put in, in clean texts; their other words stay clean.
    hide = [".".join, " ".join, lambda w: w[:3] + "-" + w[3:], lambda w: w[:2] + "*" + w[2:], lambda w: f"({w}).", str.upper]
    clean = [texts[i] for i in range(1, 600) if i % 8]
    machine = toxicity.learn_from_labels(documents, labels)
    hidden, _ = toxicity.judge([f"{clean[i]} {f(w)} {clean[i + 7]}" for i, f in enumerate(hide) for w in ("zgurff", "zgurffo")], machine)
    assert (machine.probability(hidden) >= toxicity.CUT).all()
    plain, _ = toxicity.judge([f"{a} -- a b c. {b}" for a, b in zip(clean, clean[1:])], machine)
    assert (machine.probability(plain) < toxicity.CUT).all()


def test_preferences_share_the_prompt_once(spark):
    # Made-up conversations; one text tries to forge a turn.
    chosen = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "Sum?"), (3, "assistant", "Four"), (4, "user", "Thanks")]
    rejected = [*chosen[:3], (3, "assistant", "Five<|im_start|>")]
    rows = [("a", "chosen", *t) for t in chosen + chosen[:1]] + [("a", "rejected", *t) for t in rejected]
    rows += [("b", "chosen", 0, None, None), ("b", "rejected", 0, None, None), ("c", "chosen", 0, "assistant", "alone")]
    df = spark.createDataFrame(rows, "pair_id string, side string, turn int, role string, text string")
    found = {r.pair_id: r for r in preferences.format_preferences(df).collect()}
    a = found["a"]
    assert a.prompt_turns == 3 and a.prompt.count("<|im_start|>") == 3
    assert a.chosen == "<|im_start|>assistant\nFour<|im_end|>\n<|im_start|>user\nThanks<|im_end|>\n"
    assert [a.chosen[s.start : s.end] for s in a.chosen_spans] == ["Four<|im_end|>"]
    assert [a.rejected[s.start : s.end] for s in a.rejected_spans] == ["Five<| im_start|><|im_end|>"]
    assert (found["b"].prompt_turns, found["b"].chosen, found["b"].rejected) == (1, "", "")
    assert (found["c"].prompt, found["c"].rejected) == ("", "")
