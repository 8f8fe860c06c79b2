"""Removing word passages that an earlier document already has.

The corpus is seen as a De Bruijn graph: a window of ``width`` words is an edge, and windows
that overlap follow one another.  Building it over all words would move the whole corpus many
times over, so it is compacted as it is built:

1. Each window is filed under an anchor, the smallest hash among its short word sequences.
   Neighbouring windows mostly share one, and equal windows always do.  Anchors of a single
   document are dropped: nothing there repeats.
2. A stretch of windows around an anchor that is the same wherever the anchor occurs does not
   branch; it stays one compacted path.  Others are taken apart into their windows.
3. Paths and windows meet their first document; the coordinates they carry say which words
   of later documents go.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxlake.llm.packing import packed, unpacked
from rxlake.llm.words import WordChunk, chunks, sequence_hashes
from rxlake.tables import read_table

#: Words in a passage that counts as repeated.
PASSAGE_WORDS = 13
_ANCHOR_WORDS = 5


def _stretches(words: WordChunk, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with a common anchor: anchor, text, first window, and all windows' hashes.

    The first window is an index into the hashes, one per word of the chunk.
    """
    hashed = words.hashes()
    windows, at = sequence_hashes(hashed, words.first, width)
    short, begins = sequence_hashes(hashed, words.first, min(_ANCHOR_WORDS, width))
    if not len(at):
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64)
    by_word = np.zeros(len(hashed), dtype=np.uint64)
    by_word[begins] = short
    best, place = by_word[at], at.copy()
    for step in range(1, width - min(_ANCHOR_WORDS, width) + 1):
        other = by_word[at + step]
        less = other < best
        best, place = np.where(less, other, best), np.where(less, at + step, place)
    new = np.ones(len(at), dtype=bool)
    new[1:] = place[1:] != place[:-1]
    first = np.flatnonzero(new)
    text = np.searchsorted(words.first, at[first], side="right") - 1
    return best[first].view(np.int64), text, np.append(first, len(at)), windows.view(np.int64)


def _marks(texts: pa.Array, some: np.ndarray) -> np.ndarray:
    """A 31-bit checksum, never 0, of ``some`` of the texts, by which texts under one doc_id are told apart."""
    out = np.zeros(len(texts), dtype=np.int64)
    for at in some.tolist():
        out[at] = zlib.crc32(texts[at].as_buffer()) >> 1 | 1
    return out


def _anchors(docs: DataFrame, width: int) -> DataFrame:
    """``anchor, doc_id``, each once per document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in chunks(batch.column(1)):
                anchor, text, _, _ = _stretches(WordChunk(part), width)
                pairs = np.unique(np.stack([text, anchor]), axis=1) if len(text) else np.zeros((2, 0), np.int64)
                yield pa.RecordBatch.from_pydict({
                    "anchor": pairs[1], "doc_id": batch.column(0).take(pa.array(pairs[0] + row))})

    return docs.select("doc_id", "text").mapInArrow(find, "anchor long, doc_id long")


def _paths(docs: DataFrame, width: int) -> DataFrame:
    """Stretches around the ``anchors`` listed with each document: anchor, doc_id, place, windows.

    Windows are known by their full 64-bit hash: nothing compares their words afterwards, and a
    common anchor has far too many windows for half of it.
    """
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column(2)
            for row, part in chunks(unpacked(batch.column(1))):
                words = WordChunk(part)
                anchor, text, first, windows = _stretches(words, width)
                if not len(anchor):
                    continue
                some = listed.slice(row, len(part))
                wanted = np.concatenate([np.zeros(0, np.int64), some.flatten().to_numpy()])
                owner = np.repeat(np.arange(len(part)), pc.list_value_length(some).to_numpy())
                keys = (anchor.view(np.uint64) ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
                keep = np.flatnonzero(np.isin(
                    keys, wanted.view(np.uint64) ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))))
                count = first[keep + 1] - first[keep]
                inside = np.repeat(first[keep] - (np.cumsum(count) - count), count) + np.arange(count.sum())
                # windows of a text are numbered by their first word
                shift = np.cumsum(np.maximum(np.diff(words.first) - width + 1, 0))
                start = first[keep] - np.concatenate([[0], shift])[text[keep]]
                # only where a doc_id has several texts: zeros take no room in the shuffle
                several = np.flatnonzero(batch.column(3).slice(row, len(part)).to_numpy(zero_copy_only=False))
                place = (_marks(part, several)[text[keep]] << 32) + start
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor[keep], "doc_id": batch.column(0).take(pa.array(text[keep] + row)),
                    "place": place,
                    "windows": pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32)), pa.array(windows[inside]))})

    return docs.select("doc_id", "text", "anchors", "several").mapInArrow(
        follow, "anchor long, doc_id long, place long, windows array<long>")


def repeated_spans(docs: DataFrame, texts_by_id: DataFrame, width: int = PASSAGE_WORDS) -> DataFrame:
    """Where documents repeat an earlier one: ``doc_id, place, length``, in windows.

    The lower half of ``place`` is a word's number, the upper half tells texts under one doc_id
    apart, where there are several.  The windows that begin at this word and the ``length - 1`` after it each also occur in
    a document with a smaller doc_id.  ``texts_by_id`` are the packed ``docs`` that have a doc_id.
    """
    held = Window.partitionBy("anchor")
    shared = (_anchors(docs, width)
              .withColumn("low", F.min("doc_id").over(held)).withColumn("high", F.max("doc_id").over(held))
              .where("low < high").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")))
    texts = docs.groupBy(F.col("doc_id").alias("of")).agg((F.count("*") > 1).alias("several"))
    shared = shared.join(texts, F.col("doc_id") == F.col("of")).drop("of")
    # dealt out first, so that the hashes of whole paths are not written for the shuffle
    paths = (_paths(texts_by_id.join(shared, "doc_id"), width).repartition("anchor")
             .withColumn("path", F.xxhash64("windows"))
             .withColumn("branches", F.min("path").over(held) != F.max("path").over(held)))
    whole = F.array(F.struct("place", F.col("path").alias("key"), F.size("windows").alias("length")))
    apart = F.transform("windows", lambda window, at: F.struct(
        (F.col("place") + at).alias("place"), window.alias("key"), F.lit(1).alias("length")))
    pieces = paths.select("doc_id", F.inline(F.when(F.col("branches"), apart).otherwise(whole)))
    return (pieces.withColumn("origin", F.min("doc_id").over(Window.partitionBy("key")))
            .where("origin < doc_id").select("doc_id", "place", "length"))


def _kept_words(docs: DataFrame, width: int, digest: bool) -> DataFrame:
    """Apply the ``spans`` listed with each document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in chunks(unpacked(batch.column(1))):
                words = WordChunk(part)
                spans = batch.column(2).slice(row, len(part))
                flat = spans.flatten()
                owner = np.repeat(np.arange(len(part)),
                                  pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
                place, length = flat.field("place").to_numpy(), flat.field("length").to_numpy()
                mark = place >> 32
                own = (mark == 0) | (mark == _marks(part, np.unique(owner[mark > 0]))[owner])
                start, length = words.first[owner[own]] + (place[own] & 0xFFFFFFFF), length[own]
                covered = np.zeros(len(words.start) + 1, dtype=np.int64)
                np.add.at(covered, start, 1)
                np.add.at(covered, start + length + width - 1, -1)
                keep = np.cumsum(covered)[:-1] == 0
                data = words.data.tobytes()
                counts, removed, kept = np.diff(words.first), [], []
                for low, high in zip(words.first, words.first[1:]):
                    some = np.flatnonzero(keep[low:high]) + low
                    removed.append(high - low - len(some))
                    text = b" ".join([data[i:j] for i, j in zip(words.start[some].tolist(), words.end[some].tolist())])
                    kept.append(hashlib.sha256(text).hexdigest() if digest else text.decode())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(row, len(part)), "n_words": pa.array(counts, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    return docs.select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")


def without_repeated_passages(docs: DataFrame, width: int = PASSAGE_WORDS, digest: bool = False) -> DataFrame:
    """Remove every word covered by a passage that a document with a smaller doc_id has too.

    Returns ``doc_id, n_words, n_removed, kept`` for each row of ``docs(doc_id, text)``:
    ``kept`` holds the remaining words joined by single blanks, or its SHA-256 with
    ``digest``.  Passages are ``width`` words long and equal if their 64-bit hashes are, as they
    stand before anything is removed.  Null and empty texts have no words.  Rows with the
    same doc_id do not count as repeating each other, whether their texts are equal or not.
    """
    docs = docs.select("doc_id", "text")
    # both joins by doc_id read the same shuffled texts; those without an id need no join
    has_id = F.col("doc_id").isNotNull()
    texts = packed(docs).where(has_id)
    spans = (repeated_spans(docs, texts, width).groupBy("doc_id")
             .agg(F.collect_list(F.struct("place", "length")).alias("spans")))
    cut = texts.join(spans, "doc_id", "left")
    return _kept_words(cut.unionByName(packed(docs.where(~has_id)), allowMissingColumns=True), width, digest)


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """Checksums of a table folder's documents after removing repeated passages."""
    return (without_repeated_passages(read_table(spark, folder, "documents"), digest=True)
            .withColumnRenamed("kept", "kept_sha256"))
