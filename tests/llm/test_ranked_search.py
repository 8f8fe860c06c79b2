"""Ranked search against scores worked out document by document."""

import math
import random
import re

import numpy as np
import pytest

from rxlake.llm import ranked_search
from rxlake.llm.ranked_search import SharedSums, ranked_documents

RANDOM = random.Random(6)
WORDS = ["".join(RANDOM.choices("abcdeñß日7", k=RANDOM.randint(1, 4))) for _ in range(250)]


def _text(longest):
    return RANDOM.choice([" ", "\n", "-", ", "]).join(w.upper() if RANDOM.random() < .1 else w
                                                      for w in RANDOM.choices(WORDS, k=RANDOM.randint(0, longest)))


def _terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def test_shared_sums_equal_plain_ones_with_fewer_additions():
    common = [set(RANDOM.sample(range(400), 12)) for _ in range(10)]
    items = [set().union(*RANDOM.sample(common, 3), RANDOM.sample(range(400), 4)) for _ in range(120)]
    sums = SharedSums.of(items, 400)
    given = np.random.default_rng(1).integers(0, 1 << 40, (400, 9))
    assert (sums.totals(given) == np.array([given[sorted(some)].sum(axis=0) for some in items])).all()
    additions = 400 + sum(len(a) for a, _ in sums.levels) + len(sums.rest)
    assert additions < sum(map(len, items)) / 2


@pytest.mark.parametrize("block", [1024, 7])
def test_ranks_equal_scores_of_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block)
    texts = [_text(120) for _ in range(700)] + [None, "", "?!", "a " * 30000]
    texts += [texts[0]] * 40
    asked = [_text(30) for _ in range(25)] + [None, "...", "unheard words"]
    docs = {i * 3: text for i, text in enumerate(texts)}
    words = {i: _terms(text) for i, text in docs.items()}
    n_docs, n_words = sum(map(bool, words.values())), sum(map(len, words.values()))
    holding = {}
    for some in words.values():
        for term in set(some):
            holding[term] = holding.get(term, 0) + 1
    expected = {}
    for item, text in enumerate(asked):
        scores = []
        for doc_id, some in words.items():
            m = 100 - 50 + (50 * len(some) * n_docs) // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1)))
                        * (1000000000 * some.count(t) // (1000 * some.count(t) + 20 * m)) for t in set(_terms(text)))
            if score > 0:
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:50], 1):
            expected[item, rank] = doc_id, -score
    table = spark.createDataFrame([(i, t, 0) for i, t in docs.items()] + [(None, "a b", 0)], "doc_id long, text string, score int")
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in ranked_documents(table.repartition(5), items).collect()}
    assert got == expected
    assert ranked_documents(table.where("false"), items).count() == 0
    assert ranked_documents(table, items.where("false")).count() == 0
