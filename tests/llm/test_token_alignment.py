"""Token alignment against both tokenizers run on whole texts, links counted one by one."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from rxlake.llm.token_alignment import (FIRST_VOCABULARY, SECOND_VOCABULARY, Aligner, LinkCounts, Vocabularies,
                                        aligned_tokens, alignment_summary)

RANDOM = random.Random(4)
PARTS = [" ", "  ", "\n", "\r", "\t", "\x0b", "\x00", "　", "\x85", "\xa0", "a", "'s", "'", "12", "é", "́", "!", "ing",
         "<|endoftext|>", "<s>", "<0x41>", "日本", "😀", "the", " the", " of", "zz", ");", "    ", ".\n\n", "unbelievable"]


@pytest.fixture(scope="module")
def given():
    return Vocabularies.read()


@pytest.fixture(scope="module")
def brute_force(given):
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, FIRST_VOCABULARY))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, SECOND_VOCABULARY))
    tokens = Aligner(given).tokens

    def align(text):
        a, b = (one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)) if text else ([], [])
        whole = (" " + text).encode() if text else b""
        if b"".join(tokens.first[i] for i in a) != whole or b"".join(tokens.second[i] for i in b) != whole:
            a = b = []
        spans = []
        for ids, table in ((a, tokens.first), (b, tokens.second)):
            at = 0
            spans.append([(i, at, at := at + len(table[i])) for i in ids])
        links = [(x, y) for x, low, high in spans[0] for y, begin, end in spans[1] if low < end and begin < high]
        ends = sorted({high for *_, high in spans[0]} & {high for *_, high in spans[1]})
        groups = [[[i for i, low, high in side if begin <= low < end] for side in spans]
                  for begin, end in zip([0, *ends], ends)]
        return len(a), len(b), links, ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    return align


def test_summary_equals_links_counted_one_by_one(spark, given, brute_force):
    texts = ["".join(RANDOM.choices(PARTS, k=RANDOM.randint(0, 14))) for _ in range(1500)]
    texts += [None, "", "▁", "a▁b c", "the end " * 900, texts[3], texts[3]]
    docs = spark.createDataFrame([(None if i == 4 else i // 2, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_a int").repartition(5)
    expected = [(None if i == 4 else i // 2, *brute_force(t)) for i, t in enumerate(texts)]
    held = Counter(pair for *_, links, _ in expected for pair in set(links))
    best = {}
    for (a, _), count in held.items():
        best[a] = max(best.get(a, 0), count)
    rows = [(-1 if i is None else i, a, b, g.count(";") + bool(g), len(links), sum(held[x] == best[x[0]] for x in links),
             sum(held[x] for x in links), g) for i, a, b, links, g in expected]
    got = alignment_summary(docs, given).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in got) == sorted(rows)
    aligned = aligned_tokens(docs, given)
    mapping = {(r.a_id, r.b_id): r.texts for r in LinkCounts.of(aligned, given).table(given).collect()}
    assert mapping == dict(held)
    assert alignment_summary(docs.where("false"), given).count() == 0
