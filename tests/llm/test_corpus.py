"""Corpus tools against plain restatements of what they promise, on texts made up for the test."""

import base64
import gzip
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxlake.llm import embedding_groups, licenses, mixing, web_archives, word_spans
from rxlake.llm.byte_pairs import (VOCABULARY_FILE, Vocabulary, decode_documents, encode_documents, token_digests,
                                   word_pieces)
from rxlake.llm.components import components
from rxlake.llm.embedding_groups import near_duplicate_vectors
from rxlake.llm.line_runs import without_repeated_lines
from rxlake.llm.ngram_join import near_duplicate_groups
from rxlake.llm.storage import saved
from rxlake.llm.toxicity import fit
from rxlake.llm.vector_search import top_products
from rxlake.llm.words import WordChunk, sequence_hashes

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=4)) for _ in range(400)]


def _text(length):
    return " ".join(RANDOM.choices(WORDS, k=length))


def _changed(text, every):
    return " ".join("new" + w if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


def _corpus():
    base, long = _text(90), _text(3000)
    texts = [base, base, base.upper(), _changed(base, 60), _changed(base, 30), _changed(base, 12), None, "", " \t\n ",
             "one two", "ONE  two", "one", _text(40), long, _changed(long, 200), base + "\n" + _text(60), "x " * 50]
    texts += [_changed(base, n) for n in range(50, 88)]
    return [(i * 3 + 1, t, "en", None if i % 4 == 0 else f"s{i % 3}") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [row + (0.5, "clash") for row in CORPUS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, score double, n_lines string").repartition(5)


CORPUS = _corpus()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _empty(df):
    return df.where("false")


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, n) for n in range(101, 120)] + [(5, 5), (200, None), (7, 6)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {n: 100 for n in range(101, 120)}


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for doc_id, text, *_ in CORPUS:
        words = _words((text or "").lower())
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_duplicate_groups(_empty(docs)).count() == 0


def test_texts_under_one_id_are_not_taken_for_each_other(spark):
    first, second = _text(90), _text(90)
    rows = [(1, first), (1, second), (2, _changed(first, 60)), (3, _changed(second, 60)), (4, _text(90))]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id")
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_passages_of_earlier_documents_are_removed(docs):
    first, texts = {}, {doc_id: _words(text) for doc_id, text, *_ in CORPUS}
    for doc_id in sorted(texts):
        for i in range(len(texts[doc_id]) - 12):
            first.setdefault(tuple(texts[doc_id][i:i + 13]), doc_id)
    expected = {}
    for doc_id, words in texts.items():
        gone = set()
        for i in range(len(words) - 12):
            if first[tuple(words[i:i + 13])] < doc_id:
                gone |= set(range(i, i + 13))
        expected[doc_id] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in word_spans.without_repeated_passages(docs).collect()}
    assert got == expected
    assert word_spans.without_repeated_passages(_empty(docs)).count() == 0


def test_texts_under_one_id_keep_their_own_passages_and_lines(spark):
    shared, own = _text(30), [_text(40) for _ in range(3)]
    texts = [shared, f"{own[0]} {shared}", own[1], f"{shared} {own[2]}", "x"]
    docs = spark.createDataFrame([(int(i > 0), text, "clash") for i, text in enumerate(texts)],
                                 "doc_id long, text string, repeated_runs string")
    got = word_spans.without_repeated_passages(docs).collect()
    assert sorted((r.n_removed, r.kept) for r in got) == sorted([(0, shared), (30, own[0]), (0, own[1]), (30, own[2]), (0, "x")])
    lined = [f"{shared}\nhere", f"{own[0]}\n{own[1]}\n{shared}", f"{own[2]}\nand more"]
    docs = spark.createDataFrame([(int(i > 0), text, "clash") for i, text in enumerate(lined)],
                                 "doc_id long, text string, repeated_runs string")
    got = without_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "repeated_runs", "n_lines", "n_removed"]
    assert sorted(r.text for r in got.collect()) == sorted([lined[0], f"{own[0]}\n{own[1]}", lined[2]])


def test_passages_are_told_apart_by_their_whole_hash(spark):
    # made up and searched for: two passages around the same five words, hashes alike in their lower half
    texts = ["delta inlet delta jetty pine jetty delta heath kelp slate inlet yarrow amber",
             "larch amber kelp north pine jetty delta heath kelp yarrow pine cliff delta"]
    words = WordChunk(pa.array(texts))
    one, other = sequence_hashes(words.hashes(), words.first, 13)[0].tolist()
    assert one != other and one % 2**32 == other % 2**32
    got = word_spans.without_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: (r.n_removed, r.kept) for r in got.collect()} == {i: (0, t) for i, t in enumerate(texts)}


def _alternating(length, first="a", second="b"):
    """A word whose letters follow the parity of set bits, which cancels out in sums of powers."""
    return "".join(second if i.bit_count() % 2 else first for i in range(length))


@pytest.mark.parametrize("length", [16, 64, 1024, 2048])
def test_words_with_swapped_letters_are_told_apart(spark, length):
    pair = [_alternating(length), _alternating(length, "b", "a")]
    assert len(set(WordChunk(pa.array(pair)).hashes().tolist())) == 2
    docs = spark.createDataFrame(list(enumerate(pair)), "doc_id long, text string")
    assert [r.component_id for r in near_duplicate_groups(docs).orderBy("doc_id").collect()] == [0, 1]
    rest = _text(12)
    longer = docs.select("doc_id", F.concat_ws(" ", "text", F.lit(rest)).alias("text"))
    assert [r.n_removed for r in word_spans.without_repeated_passages(longer).collect()] == [0, 0]
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    assert {r.doc_id: r.text for r in decode_documents(encode_documents(docs, path), path).collect()} == dict(enumerate(pair))


def test_letters_are_those_of_the_public_tokenizer():
    from tokenizers.pre_tokenizers import ByteLevel

    points = [*range(0x21, 0xD800), *range(0xE000, 0x110000)]
    texts = ["".join(f"a{chr(c)}1{chr(c)}!{chr(c)} " for c in points[i:i + 4096]) for i in range(0, len(points), 4096)]
    cut = ByteLevel(add_prefix_space=False)
    for text in texts:
        pieces = word_pieces(pa.array([text]))
        # where the pieces begin, in characters
        expected = [low for _, (low, _) in cut.pre_tokenize_str(text)]
        before = np.cumsum((pieces.data & 0xC0) != 0x80)
        assert (before[pieces.start] - 1).tolist() == expected


def test_later_runs_of_lines_are_removed(spark):
    a, b, c = _text(12), _text(8), _text(30)
    d, e, f = _text(7), _text(7), _text(7)  # too short to count alone
    rows = [(1, f"{a}\n{b}\nshort\n\n{c}"), (2, f"start\n{a}\n\n{b}\nshort\nend"), (3, a), (4, f"{c}\n{c}"), (5, None),
            (6, ""), (7, f"{b}\n{a}"), (8, f"{d}\n{e}\n{f}"), (9, f"{e}\n{d}"), (10, f"{f}\n{d}\n{e}\n{f}\nend"),
            (11, f"other\n{a}\nneighbours\n{d}")]
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text)
           for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (4, 0, rows[0][1]), 2: (5, 3, "start\nend"), 3: (1, 1, ""), 4: (2, 2, ""), 5: (0, 0, None),
                   6: (0, 0, ""), 7: (2, 2, ""), 8: (3, 0, rows[7][1]), 9: (2, 0, rows[8][1]), 10: (5, 3, f"{f}\nend"),
                   11: (4, 1, f"other\nneighbours\n{d}")}


def test_tokens_equal_the_public_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    parts = [" ", "  ", "\n", "a", "'s", "'ll", "'", "12", "é", "!", "<|endoftext|>", "日本", "😀", " ", "the", "ing"]
    texts = ["".join(RANDOM.choices(parts, k=RANDOM.randint(0, 30))) for _ in range(300)]
    texts += [None, "", "a" * 4000, "".join(RANDOM.choices("aeinrst", k=4000))]
    expected = [x.ids for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = encode_documents(docs, path)
    assert {r.doc_id: r.token_ids for r in tokens.collect()} == dict(enumerate(expected))
    assert {r.doc_id: r.text for r in decode_documents(tokens, path).collect()} == {i: t or "" for i, t in enumerate(texts)}
    sums = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in token_digests(docs, path).collect()}
    assert sums == {i: (len(e), hashlib.sha256(",".join(map(str, e)).encode()).hexdigest(),
                        hashlib.sha256((t or "").encode()).hexdigest()) for i, (e, t) in enumerate(zip(expected, texts))}


def test_long_pieces_leave_the_encoder_before_they_end():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    text = "".join(RANDOM.choices("aeinrst", k=5000)).encode()
    read = []
    stream = vocabulary.encode_piece(read.append(i) or text[i:i + 100] for i in range(0, 5000, 100))
    next(stream)
    assert read[-1] < 1500


def test_archives_round_trip_with_large_and_repeated_payloads(spark, tmp_path, monkeypatch):
    html = ["<p>a</p>", None, "", "é" * 3_000_000, "<p>a</p>", "line\r\n\r\nWARC/1.1\r\n"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x/{i}\n", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    folder = f"{tmp_path}/archives"
    paths = web_archives.write_archives(pages, folder)
    rows = sorted(web_archives.read_archives(paths, folder).collect(), key=lambda r: (r.page_id, r.chunk))
    text = {i: b"".join(r.data or b"" for r in rows if r.page_id == i).decode() for i in range(6)}
    assert text == {0: "", 1: "", 2: "", 3: html[3], 4: html[4], 5: html[5]}
    assert sum(r.page_id == 3 for r in rows) == 6
    last = {r.page_id: (r.record_type, r.refers_to, r.bytes_so_far, r.digest_so_far) for r in rows if r.last}
    digest = base64.b32encode(hashlib.sha1(b"<p>a</p>").digest()).decode()
    assert last[0] == ("revisit", 4, 8, digest) and last[4] == ("response", None, 8, digest)
    assert last[1][:3] == ("revisit", 2, 0)
    with gzip.open(paths.first().path) as file:
        assert file.readline() == b"WARC/1.1\r\n"


def test_mix_reaches_its_targets(spark):
    rows = [(i, ["a", "b", None, "c"][i % 4] if i < 390 else "d", _text(i % 40)) for i in range(400)]
    rows += [(1000, "a", None), (1001, "e", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sizes = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len(_words(text))
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:  # hand the excess on until no source is above its limit
        left = total - sum(3 * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[o] for o in order if o not in full) for s in order if s not in full}
        over = {s for s in share if share[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    target = share | {s: 3 * sizes[s] for s in full}
    got = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    assert len(got) == len(rows)
    taken = {}
    for doc_id, source, text in rows:
        r = got[doc_id]
        assert r["size"] == len(_words(text)) and r.source_size == sizes[source] and 0 <= r.taken <= 3 * r["size"]
        assert r.target == pytest.approx(target[source])
        taken[source] = taken.get(source, 0) + r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)
    again = mixing.mix_sources(docs.repartition(7))
    assert {r.doc_id: r.taken for r in again.collect()} == {i: r.taken for i, r in got.items()}
    assert mixing.mix_sources(_empty(docs)).count() == 0
    # blocks longer than a small source
    for slots in (7, 50):
        coarse = dict.fromkeys(order, 0)
        for r in mixing.mix_sources(docs, slots=slots).join(docs.select("doc_id", "source"), "doc_id").collect():
            assert 0 <= r.taken <= 3 * r["size"]
            coarse[r.source] += r.taken
        assert all(abs(coarse[s] - target[s]) <= 1 for s in order)


def test_every_stretch_of_the_mix_holds_the_sources_near_their_weights(spark):
    rows = [(i, "abc"[i % 3] if i % 5 else "d", _text(20 + i % 30)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    source = {i: s for i, s, _ in rows}
    totals = {r.doc_id: r for r in mixing.mix_sources(docs, slots=4000).collect()}
    uses = sorted(mixing.mix_order(docs, slots=4000).collect(), key=lambda r: (r.slot, r.doc_id))
    taken, first = {}, {}
    for r in uses:
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.words
        first.setdefault(r.doc_id, r.slot)
    assert taken == {i: r.taken for i, r in totals.items() if r.taken}
    assert first == {i: r.first_slot for i, r in totals.items() if r.taken}
    target = {source[i]: r.target for i, r in totals.items()}
    share = {s: words / sum(target.values()) for s, words in target.items()}
    for low in range(0, len(uses) - 400, 400):
        words = dict.fromkeys(share, 0)
        for r in uses[low:low + 400]:
            words[source[r.doc_id]] += r.words
        assert all(abs(words[s] / sum(words.values()) - share[s]) < 0.03 for s in share)


def test_license_sentences_must_follow_in_order(spark):
    bsd = licenses.RULES[next(i for i, r in enumerate(licenses.RULES) if r[0] == "BSD-2-Clause")][1]
    rows = [(1, "Text.\n" + ".\n".join(bsd) + "."), (2, f"{bsd[1]}. {bsd[0]}."), (3, bsd[0].upper().replace(" ", "\n") + ". " + bsd[1]),
            (4, "no mark here\nReleased under the MIT License."), (5, "Released under the MIT License. All rights reserved"),
            (6, None), (7, ""), (8, "I released the license under the desk.")]
    got = {(r.doc_id, r.license) for r in licenses.license_notices(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "BSD-2-Clause"), (3, "BSD-2-Clause"), (4, "MIT"), (5, "MIT"), (5, "all-rights-reserved")}


def test_license_notices_of_an_empty_table_and_a_long_text(spark):
    schema = "doc_id long, text string, license string"
    assert licenses.license_notices(spark.createDataFrame([], schema)).collect() == []
    long = "Some words without a notice. " * 100_000
    got = licenses.license_notices(spark.createDataFrame([(1, long + "Released under the MIT License.", "clash")], schema))
    assert [(r.doc_id, r.license, r.first_sentence) for r in got.collect()] == [(1, "MIT", 100_000)]


def test_standard_notices_as_files_carry_them(spark):
    apache = """Copyright 2020 Someone

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software"""
    clauses = ["""Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.""", """Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.""", """Neither the name of Someone Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""]
    head = "Redistribution and use are permitted provided that the following conditions are met:\n\n"
    gnu = """Someone's tool is free software; you can redistribute it and/or
modify it under the terms of the GNU {} General Public
License as published by the Free Software Foundation{} either
version {} of the License, or (at your option) any later version."""
    isc = """Copyright (c) 2020 Someone

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    texts = {
        "Apache-2.0": [apache, apache.replace("http:", "https:")],
        "BSD-2-Clause": [head + "\n".join(f"{i}. {c}" for i, c in enumerate(clauses[:2], 1)),
                         head + "\n".join(f"({i}) {c}" for i, c in enumerate(clauses[:2], 1))],
        "BSD-3-Clause": [head + "\n\n".join(f"{i}. {c}" for i, c in enumerate(clauses, 1)),
                         head + "\n".join(f" * {c}" for c in clauses)],
        "LGPL-2.1-or-later": [gnu.format("Lesser", ";", "2.1")], "AGPL-3.0-or-later": [gnu.format("Affero", ",", "3")],
        "ISC": [isc],
        "MIT": ["#!/bin/sh\n# SPDX-License-Identifier: MIT\n# Copyright 2020 Someone\n", "/* SPDX-License-Identifier: MIT */"],
        "GPL-2.0-only": ["import os\n// SPDX-License-Identifier: GPL-2.0-only\nint main",
                         gnu.split("GNU")[0] + "GNU General Public License version 2 as\npublished by the Free Software Foundation."],
        "MPL-2.0": ["""/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""],
        "EPL-2.0": ["""/*
 * This program and the accompanying materials are made available under the
 * terms of the Eclipse Public License 2.0 which is available at
 * https://www.eclipse.org/legal/epl-2.0/
 *
 * Contributors: Someone"""],
        "Unlicense": ["""This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any
means."""],
        "Zlib": ["""This software is provided 'as-is', without any express or implied
warranty. In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:"""],
        "BSL-1.0": ["// Distributed under the Boost Software License, Version 1.0.\n//    (See accompanying file LICENSE_1_0.txt)"]}
    rows = [(name, text) for name, some in texts.items() for text in some]
    rows += [(name, "/*\n" + "\n".join(f" * {line}".rstrip() for line in text.split("\n")) + "\n */") for name, text in rows]
    got = licenses.license_notices(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string"))
    assert sorted((r.doc_id, r.license, r.notices) for r in got.collect()) == [(i, name, 1) for i, (name, _) in enumerate(rows)]


def test_toxicity_of_unseen_spellings():
    bad = ["grumblefoot", "snotwaffle"]  # made-up abuse

    def sample(toxic, endings):
        words = _text(60).split()
        if toxic:
            for at in (5, 30, 50):
                words[at] = RANDOM.choice(bad) + RANDOM.choice(endings)
        return " ".join(words)

    labels = np.array([i % 3 == 0 for i in range(240)]).astype(int)
    model = fit(pa.array([sample(y, ["", "s", "ed"]) for y in labels]), labels)
    fresh = model.scores(pa.array([sample(y, ["ish", "y"]) for y in labels] + [None, ""]))
    assert ((fresh[:-2] >= 0.5) == (labels == 1)).mean() > 0.95
    assert fresh[-1] == fresh[-2] and 0 <= fresh[-1] <= 1
    assert fit(pa.array([], pa.string()), np.zeros(0)).scores(pa.array(["a"])).tolist() == [0.5]


def test_search_equals_brute_force(spark):
    numbers = np.random.default_rng(1).integers(-20, 20, (900, 6)).astype(float)
    rows = [(i * 2, v.tolist()) for i, v in enumerate(numbers)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = {}
    for r in top_products(vectors, vectors.where("vec_id % 100 = 0"), 7).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id, r.score
    for query, found in got.items():
        scores = numbers @ numbers[query // 2]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query // 2][:7]
        assert found == {n + 1: (2 * int(i), int(scores[i])) for n, i in enumerate(best)}
    assert len(got) == 18


def test_vector_groups_equal_all_pairs(spark):
    generator = np.random.default_rng(2)
    centres = generator.normal(size=(30, 16))
    vectors = np.concatenate([centres + generator.normal(scale=s, size=centres.shape) for s in (0, 0, .1, .2, .3)])
    rows = [(i + 1, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, [1e-200] * 16)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(len(unit))
    for _ in range(len(unit)):
        label = np.array([label[row].min() for row in near])
    assert {i: got[i] for i in range(1, 151)} == {
        i + 1: (int(near[i].sum()) - 1, int(label[i]) + 1, bool(label[i] == i)) for i in range(150)}
    assert all(got[i] == (0, i, True) for i in range(900, 905))


def test_vectors_in_many_tiles_meet_without_being_copied(spark, monkeypatch):
    generator = np.random.default_rng(4)
    centres = generator.normal(size=(60, 8))
    vectors = np.concatenate([centres + generator.normal(scale=s, size=centres.shape) for s in (0, .1, .2, .3, .4)])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(len(unit))
    for _ in range(len(unit)):
        label = np.array([label[row].min() for row in near])
    plans = {}

    def planned(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return saved(df, name)

    monkeypatch.setattr(embedding_groups, "saved", planned)
    monkeypatch.setattr(embedding_groups, "HELD_LINKS", 50)
    got = near_duplicate_vectors(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"), tile_rows=16).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        i: (int(near[i].sum()) - 1, int(label[i])) for i in range(len(unit))}
    # tiles are read again for each comparison, so the disk holds no copies of them
    assert "Exchange" not in plans["vector-links"]


def test_pipeline_keeps_columns_and_drops_copies(spark, docs):
    import corpus_pipeline as pipeline

    plain = docs.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))
    for stage in (pipeline.drop_repeated_lines, pipeline.drop_near_duplicates, pipeline.mix):
        out = stage(spark, plain, "")
        assert out.columns == plain.columns
        assert out.count() > 0
    assert pipeline.drop_near_duplicates(spark, plain, "").where("doc_id in (1, 4, 7)").count() == 1
    tokens = pipeline.encode(spark, plain, "")
    assert tokens.count() == plain.count()
