"""Packing into sequences against the tokenizer itself and the least possible number of sequences."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxlake.llm.sequence_packing import VOCABULARY_FILE, WordEncoder, pack_documents, plan_sequences, sequences

RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choices("aeinrstéß,.'", k=RANDOM.randint(1, 7))) for _ in range(300)]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def test_words_are_encoded_as_in_the_whole_text(tokenizer):
    parts = [" ", "  ", "\n", "\t", "\x0b", "\x1c", "　", "\x85", "a", "'s", "'LL", "'", "12", "é", "é", " ́", "!",
             "<|endoftext|>", "日本", "😀", "Σ", "ΑΣ", "İ", "the", "ing", "ÀÑß",
             "ÿ", "×", "ª", "A", "\u0301", "<|endof", "text|>"]
    encoder = WordEncoder(tokenizer.to_str())
    for _ in range(2000):
        text = "".join(RANDOM.choices(parts, k=RANDOM.randint(0, 12)))
        ids = np.frombuffer(encoder.encode(text.encode()), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_fill_sequences_without_gaps_or_overlaps(spark, tokenizer):
    texts = [" ".join(RANDOM.choices(WORDS, k=RANDOM.choice([3, 10, 40, 90]))) for _ in range(400)]
    texts += [None, "", " \n", " ".join(WORDS * 9), "x" * 5000] + [texts[0]] * 150
    rows = [(None if i == 7 else i // 2, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(6)
    packed = pack_documents(docs, capacity=100)
    got = packed.collect()
    expected = []
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 100)):
            data = np.array(ids[start:start + 100], dtype="<u4").tobytes()
            expected.append((-1 if doc_id is None else doc_id, piece, start, len(data) // 4, zlib.crc32(data), data))
    assert sorted((-1 if r.doc_id is None else r.doc_id, *r[1:5], bytes(r.tokens)) for r in got) == sorted(expected)
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 100
    assert len(filled) <= -(-sum(filled.values()) // 100) + 1
    whole = {r.sequence_id: (r.length, bytes(r.tokens)) for r in sequences(packed).collect()}
    for sequence, length in filled.items():
        parts = sorted((r.offset, bytes(r.tokens)) for r in got if r.sequence_id == sequence)
        assert whole[sequence] == (length, b"".join(data for _, data in parts))
    assert pack_documents(docs.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("capacity", [1, 2, 3, 7, 40, 500])
def test_long_pieces_are_matched_as_often_as_possible(capacity):
    for seed in range(20):
        lengths = np.random.default_rng(seed).integers(capacity // 3 + 1, capacity + 1, 60)
        counts = np.bincount(lengths, minlength=capacity + 1)
        runs = plan_sequences(counts, capacity)
        used = {run.sequence + i // run.each for run in runs for i in range(run.count)}
        # most pairs: the longest piece with the shortest, if they fit
        waiting, least = sorted(lengths.tolist()), 0
        while waiting:
            if len(waiting) > 1 and waiting[0] + waiting[-1] <= capacity:
                waiting.pop(0)
            waiting.pop()
            least += 1
        assert len(used) == least
