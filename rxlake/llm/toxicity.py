"""Scoring texts for toxicity with averaged subword vectors and a linear softmax.

A word is the bag of its character n-grams, each with a vector of its own; a text is the
average of its words' vectors, and a linear softmax turns it into two probabilities.  Vectors
and softmax are trained together.  Misspelt or newly coined abuse shares most n-grams with
known abuse, so it scores alike without having been seen.

A few scattered words make a long text toxic, so the average is taken over the words that
speak most for it, in training as in scoring; all words of the text are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm.words import WordChunk, chunks, mix
from rxlake.tables import read_table

#: Lengths in bytes of a word's n-grams, counted with a mark before and after the word.
NGRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 18
DIMENSIONS = 12
#: Words that decide about a text.
TELLING_WORDS = 3
#: Labelled texts, half of them toxic where there are as many, that training uses at most.
TRAINING_TEXTS = 6000

STEP = 0.3
WHOLE_ROUNDS = 2
#: N-grams of fewer training texts than this teach nothing general and stay out.
LEAST_TEXTS = 4

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLANK = 0x20
#: Bytes of text for one training step, which bounds the driver's memory.
_TRAINING_BYTES = 1 << 17


class Subwords:
    """The different words of a chunk and their n-grams.

    ``which`` gives each word of the chunk its place among the different ones; word ``i`` has
    the n-gram buckets ``bucket[first[i]:first[i + 1]]``.
    """

    def __init__(self, words: WordChunk):
        _, at, self.which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        start, length = words.start[at], words.end[at] - words.start[at]
        # every word with one blank on each side, end to end
        place = np.concatenate([[0], np.cumsum(length + 2)])
        owner = np.repeat(np.arange(len(at)), length + 2)
        inside = np.arange(place[-1]) - place[owner] - 1
        source = np.clip(start[owner] + inside, 0, max(len(words.folded) - 1, 0))
        text = np.where((inside >= 0) & (inside < length[owner]), words.folded[source], _BLANK).astype(np.uint64)
        buckets, owners = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for size in NGRAMS:
            count = max(len(text) - size + 1, 0)
            value = np.full(count, size, dtype=np.uint64)
            for step in range(size):
                value = value * _BASE + text[step:step + count]
            keep = owner[:count] == owner[len(owner) - count:]
            buckets.append((mix(value[keep]) % np.uint64(BUCKETS)).astype(np.int32))
            owners.append(owner[:count][keep])
        owner = np.concatenate(owners)
        self.bucket = np.concatenate(buckets)[np.argsort(owner, kind="stable")]
        self.count = np.bincount(owner, minlength=len(at))
        self.first = np.concatenate([[0], np.cumsum(self.count)])

    def evidence(self, of_bucket: np.ndarray) -> np.ndarray:
        """For each word of the chunk the mean over its n-grams."""
        total = np.concatenate([[0.0], np.cumsum(of_bucket[self.bucket])])
        return ((total[self.first[1:]] - total[self.first[:-1]]) / np.maximum(self.count, 1))[self.which]


def _worst_words(evidence: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` words of each text (all, if fewer) that speak most for the toxic class.

    Returns their places and the text of each, sorted by text.
    """
    counts = np.diff(first)
    full = np.flatnonzero(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    left, chosen = evidence.astype(np.float64), []
    for turn in range(size):
        if not len(full):
            break
        best = np.maximum.reduceat(left, first[full])
        hit = np.flatnonzero(left == np.repeat(best, counts[full]))
        hit = hit[np.unique(owner[hit], return_index=True)[1]]
        hit = hit[counts[owner[hit]] > turn]
        left[hit] = -np.inf
        chosen.append(hit)
    places = np.sort(np.concatenate(chosen)) if chosen else np.zeros(0, np.int64)
    return places, owner[places]


@dataclass(frozen=True)
class ToxicityModel:
    """``evidence``: how far each n-gram bucket speaks for the toxic class (the softmax's
    margin for its vector); ``offset``: the margin of a text without words."""

    evidence: np.ndarray
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic for each text; null, empty and blank ones alike."""
        out = []
        for _, part in chunks(texts):
            words = WordChunk(part, fold_case=True)
            evidence = Subwords(words).evidence(self.evidence)
            places, text = _worst_words(evidence, words.first, TELLING_WORDS)
            count = np.maximum(np.bincount(text, minlength=len(part)), 1)
            margin = np.bincount(text, evidence[places], len(part)) / count
            out.append(1 / (1 + np.exp(-np.clip(margin + self.offset, -30, 30))))
        return np.concatenate(out) if out else np.zeros(0)


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 12, seed: int = 7) -> ToxicityModel:
    """Train vectors and softmax on labelled texts (1 toxic, 0 not).

    Without both labels there is nothing to learn; the model then gives every text the share
    of toxic ones (0.5 without texts).
    """
    share = float(np.clip(np.mean(toxic), 0.01, 0.99)) if len(toxic) else 0.5
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    parts = []
    texts_with = np.zeros(BUCKETS, dtype=np.int64)
    for row, part in chunks(texts, _TRAINING_BYTES):
        words = WordChunk(part, fold_case=True)
        subwords = Subwords(words)
        parts.append((toxic[row:row + len(part)], words.first, subwords))
        for begin, end in zip(words.first, words.first[1:]):
            texts_with[np.unique(_ngrams(subwords, np.unique(subwords.which[begin:end]))[0])] += 1
    general = texts_with >= LEAST_TEXTS
    vectors = np.where(general[:, None], rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), 0)
    softmax, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    moved_vectors, moved_softmax, moved_bias = np.full(BUCKETS, 1e-8), np.full(DIMENSIONS, 1e-8), 1e-8
    for turn in range(rounds):
        # the first rounds see whole texts, later ones the words that decide
        for y, first, subwords in parts:
            texts_here = len(first) - 1
            if turn < WHOLE_ROUNDS:
                at, text = np.arange(first[-1]), np.repeat(np.arange(texts_here), np.diff(first))
            else:
                evidence = subwords.evidence(vectors @ (softmax[:, 1] - softmax[:, 0]))
                at, text = _worst_words(evidence, first, TELLING_WORDS)
            part_of = 1 / np.bincount(text, minlength=texts_here)[text][:, None]
            used, word = np.unique(subwords.which[at], return_inverse=True)
            bucket, owner, share_of = _ngrams(subwords, used)
            word_vectors = _sums(owner, vectors[bucket] * share_of[:, None], len(used))
            mean = _sums(text, word_vectors[word] * part_of, texts_here)
            margin = mean @ (softmax[:, 1] - softmax[:, 0]) + bias[1] - bias[0]
            wrong = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y
            wrong *= np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
            pull = np.stack([-wrong, wrong], axis=1)
            word_pull = _sums(word, (pull @ softmax.T)[text] * part_of, len(used))
            touched, back = np.unique(bucket, return_inverse=True)
            change = _sums(back, word_pull[owner] * share_of[:, None], len(touched)) * general[touched][:, None]
            # adaptive steps: each part of the model by how far it has moved so far
            step_softmax, step_bias = mean.T @ pull, pull.sum(axis=0)
            moved_vectors[touched] += (change ** 2).mean(axis=1)
            vectors[touched] -= STEP * change / np.sqrt(moved_vectors[touched])[:, None]
            moved_softmax += (step_softmax ** 2).mean(axis=1)
            softmax -= STEP * step_softmax / np.sqrt(moved_softmax)[:, None]
            moved_bias += float((step_bias ** 2).mean())
            bias -= STEP * step_bias / np.sqrt(moved_bias)
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def _ngrams(subwords: Subwords, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram buckets of some different words, the word of each, and its share of the word."""
    count = subwords.count[words]
    owner = np.repeat(np.arange(len(words)), count)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + subwords.first[words][owner]
    return subwords.bucket[at], owner, 1 / count[owner]


def _sums(group: np.ndarray, rows: np.ndarray, groups: int) -> np.ndarray:
    """Sum of the rows of each group."""
    return np.stack([np.bincount(group, column, groups) for column in rows.T], axis=1)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Rows kept out of training: a fifth of the ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on labelled documents that are not held out.

    ``limit`` bounds the texts brought to the driver: up to half of it of either label,
    chosen by a hash of the id.  Null labels and null texts are left out.
    """
    known = labels.where("toxic in (0, 1)").where(~held_out()).select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id", F.lit(3))
    chosen = (known.where("toxic = 1").orderBy(order, "doc_id").limit(limit // 2)
              .unionByName(known.where("toxic = 0").orderBy(order, "doc_id").limit(limit // 2)))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").toArrow()
    rows = rows.sort_by([("doc_id", "ascending")])
    return fit(rows["text"], rows["toxic"].to_numpy().astype(np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score``, the probability that a row's ``text`` is toxic.

    Any other columns pass through, but for one already named ``score``, which is replaced.
    """
    docs = docs.drop("score")
    kept = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("score", pa.array(model.scores(batch.column("text")), pa.float64()))

    schema = docs.select(*kept, F.lit(0.0).cast("double").alias("score")).schema
    return docs.mapInArrow(score, schema)


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Train on a table folder's labels and score all its documents.

    Returns ``doc_id, held_out, score, predicted``; ``predicted`` is 1 from a score of 0.5.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, folder, "labels"))
    return (score_toxicity(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
