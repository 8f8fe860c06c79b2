"""Ranked lexical search: the best documents for each of many items, all items at once.

A document's score for an item is the sum of what the item's terms contribute.  Items share many
terms, so their sums share many parts:

1. Terms that stand in exactly the same items are added up once, as one part.
2. Two parts that occur together in several items become a new part, the most frequent pairs
   first, until no pair is shared any more.  The parts form a graph without cycles.
3. Each batch of documents gets every part once, level by level, and each item adds up the few
   parts that are left to it.

Documents are read once and reduced to their counts of the items' terms; each task keeps the best
of its documents for every item.  Scores are whole numbers, so no order of adding changes them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxlake.llm.storage import saved
from rxlake.llm.words import stretches
from rxlake.tables import read_table

TOP = 50
#: Items that are scored together; more are done in turns.
BLOCK_ITEMS = 1024
_SLICE = 512

#: Letters of terms: A-Z as a-z, digits, and all that is not ASCII; the rest parts them.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def terms(raw: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, stretch by stretch."""
    for part in stretches(raw):
        yield part.translate(_LETTERS).split()


@dataclass(frozen=True)
class SharedSums:
    """How to add up the terms of many items.

    Part ``i`` below ``n_terms`` is a term.  ``groups`` are the first sums, of terms that always
    occur together; each of ``levels`` adds two earlier parts to make a new one, ``(left, right)``
    by the order of new parts.  Item ``i`` is the sum of ``rest[first[i]:first[i + 1]]``.
    """

    n_terms: int
    groups: tuple[np.ndarray, np.ndarray]
    levels: list[tuple[np.ndarray, np.ndarray]]
    rest: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, items: Sequence[set[int]], n_terms: int) -> "SharedSums":
        """``items``: the terms of each, numbered from 0; every one needs at least one."""
        holders: dict[int, list[int]] = {}
        for item, some in enumerate(items):
            for term in some:
                holders.setdefault(term, []).append(item)
        alike: dict[tuple[int, ...], list[int]] = {}
        for term, held in sorted(holders.items()):
            alike.setdefault(tuple(held), []).append(term)
        uses = np.zeros((len(items), len(alike)), dtype=np.float32)
        for group, held in enumerate(alike):
            uses[list(held), group] = 1
        sizes = np.array([len(some) for some in alike.values()], dtype=np.int64)
        groups = np.array([t for some in alike.values() for t in some], dtype=np.int64), np.cumsum(sizes) - sizes
        levels: list[tuple[np.ndarray, np.ndarray]] = []
        while True:
            busy = np.flatnonzero(uses.sum(axis=0) >= 2)
            together = np.triu(uses[:, busy].T @ uses[:, busy], 1)
            left, right = np.nonzero(together >= 2)
            order = np.argsort(-together[left, right], kind="stable")
            taken, pairs = np.zeros(len(busy), dtype=bool), []
            for a, b in zip(left[order].tolist(), right[order].tolist()):
                if not (taken[a] or taken[b]):
                    taken[[a, b]] = True
                    pairs.append((busy[a], busy[b]))
            if not pairs:
                break
            a, b = np.array(pairs).T
            both = uses[:, a] * uses[:, b]
            uses[:, a] -= both
            uses[:, b] -= both
            uses = np.concatenate([uses, both], axis=1)
            levels.append((n_terms + a, n_terms + b))
        item, rest = np.nonzero(uses)
        return cls(n_terms, groups, levels, n_terms + rest, np.searchsorted(item, np.arange(len(items) + 1)))

    def totals(self, of_terms: np.ndarray) -> np.ndarray:
        """Items x documents from what each term gives each document (terms x documents)."""
        parts = [of_terms, np.add.reduceat(of_terms[self.groups[0]], self.groups[1], axis=0)]
        size = len(parts[0]) + len(parts[1])
        known = np.empty((size + sum(len(a) for a, _ in self.levels), of_terms.shape[1]), dtype=np.int64)
        np.concatenate(parts, out=known[:size])
        for left, right in self.levels:
            np.add(known[left], known[right], out=known[size:size + len(left)])
            size += len(left)
        return np.add.reduceat(known[self.rest], self.first[:-1], axis=0)


def _term_counts(docs: DataFrame, place: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms``, and each sought term of the document with its number of occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, found, times = [], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                size, held = 0, []
                for words in terms(text.as_buffer().to_pybytes() if text.is_valid else b""):
                    size += len(words)
                    held += [at for at in map(place.get, words) if at is not None]
                some, often = np.unique(np.array(held, dtype=np.int32), return_counts=True)
                total.append(size)
                found.append(some)
                times.append(often.astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_terms": pa.array(total, pa.int64()),
                "terms": pa.array(found, pa.list_(pa.int32())), "times": pa.array(times, pa.list_(pa.int32()))})

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<int>")


class _Best:
    """The highest scores so far for each item, ties to the smaller doc_id."""

    def __init__(self, items: int, top: int):
        self.items, self.top = items, top
        self.least = np.ones(items, dtype=np.int64)  # what a document needs to get in
        self.item, self.doc, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        item, at = np.nonzero(scores >= self.least[:, None])
        if len(item):
            self.item, self.doc = np.append(self.item, item), np.append(self.doc, docs[at])
            self.score = np.append(self.score, scores[item, at])
            order = np.lexsort((self.doc, -self.score, self.item))
            begin = np.searchsorted(self.item[order], np.arange(self.items + 1))
            rank = np.arange(len(order)) - begin[self.item[order]]
            order = order[rank < self.top]
            self.item, self.doc, self.score = self.item[order], self.doc[order], self.score[order]
            begin = np.searchsorted(self.item, np.arange(self.items + 1))
            full = np.flatnonzero(np.diff(begin) == self.top)
            self.least[full] = self.score[begin[full + 1] - 1]


def _scored(counts: DataFrame, sums: SharedSums, weight: np.ndarray, n_docs: int, n_words: int, top: int) -> DataFrame:
    """Each task's best documents: ``item, doc_id, score``, items by their place."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(sums.first) - 1, top)
        for whole in batches:
            for low in range(0, len(whole), _SLICE):
                batch = whole.slice(low, _SLICE)
                term, times = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
                row = np.repeat(np.arange(len(batch)), batch.column("terms").value_lengths().to_numpy())
                length = 50 + 50 * batch.column("n_terms").to_numpy() * n_docs // max(n_words, 1)
                given = np.zeros((len(weight), len(batch)), dtype=np.int64)
                given[term, row] = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * length[row]))
                best.add(batch.column("doc_id").to_numpy(), sums.totals(given))
        yield pa.RecordBatch.from_pydict({"item": best.item, "doc_id": best.doc, "score": best.score})

    return counts.mapInArrow(score, "item long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best rows of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Returns ``item_id, rank, doc_id, score``.  A term is a run of letters and digits, A-Z as a-z.
    Rare terms weigh more, repeats of a term add less and less, and long documents need more of
    them.  Equal scores rank by smaller doc_id; documents without a term of the item don't count.
    Texts under one item_id are one item, null ids included; null and empty texts have no terms.
    Documents without an id are left out, also from the counts of documents and words.
    """
    docs = docs.where("doc_id is not null")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    turn = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_ranked(docs, items.where(turn == block), top) for block in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _ranked(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    held: dict[int | None, set[bytes]] = {}
    for row in items.select("item_id", "text").collect():  # one block
        held.setdefault(row.item_id, set()).update(*terms((row.text or "").encode()))
    held = {item: some for item, some in held.items() if some}
    place = {term: at for at, term in enumerate(sorted(set().union(*held.values())))}
    counts = saved(_term_counts(docs, place), "term-counts")
    n_docs, n_words = counts.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weight = np.full(len(place), math.floor(1000 * math.log(2 * n_docs + 2)), dtype=np.int64)
    holding = counts.select(F.explode("terms").alias("term")).groupBy("term").count()
    for term, documents in holding.collect():  # one row per term of the block
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * documents + 1)))
    spark = docs.sparkSession
    names = spark.createDataFrame(list(enumerate(held)), "item long, item_id long")
    if not held:
        return names.selectExpr("item_id", "0 as rank", "item as doc_id", "item as score")
    sums = SharedSums.of([{place[term] for term in some} for some in held.values()], len(place))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (_scored(counts, sums, weight, n_docs, n_words, top).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).join(names, "item").select("item_id", "rank", "doc_id", "score"))


def documents_for_items(spark, folder: str) -> DataFrame:
    """The documents of a table folder that fit each benchmark item best."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
