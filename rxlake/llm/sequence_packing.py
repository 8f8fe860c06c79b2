"""Packing documents into training sequences of a fixed length with as little padding as possible.

Only lengths matter for where a document goes, and there are no more different lengths than a
sequence has tokens.  So the plan is made from a table of how often each length occurs, whatever
the size of the corpus:

1. Of pieces longer than a third of a sequence at most two fit together.  They are matched
   greedily, each with the longest other one that fits.
2. Shorter pieces, longest first, go where they leave the smallest gap.

The plan says which stretch of the pieces of one length goes to which sequences.  Pieces find
their place by counting the pieces of their length before them: within a task while encoding,
then over all tasks by a running sum, so no length ever meets in one task.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxlake.llm.byte_pairs import _byte_letters
from rxlake.llm.storage import saved
from rxlake.llm.words import stretches
from rxlake.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: Tokens of a sequence, and the token that ends each document.
CAPACITY = 4096
END_TOKEN = 1
#: Memory for words and their tokens that a worker uses before it starts anew, and what an entry takes beside its letters.
_REMEMBERED_BYTES = 384 << 20
_ENTRY_BYTES = 180


class WordEncoder(dict):
    """Token ids by a tokenizer that ignores case and whose tokens never cross white space.

    Every different word is encoded when it is first looked up, and then remembered.  Words of ASCII
    signs and Western European letters are cut by the tokenizer's own pattern, so a word and its
    neighbouring signs are encoded apart and known in other company.
    """

    def __init__(self, vocabulary: str):
        import regex
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        given = json.loads(vocabulary)
        self._cut = regex.compile(given["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        names = "|".join(regex.escape(token["content"]) for token in given["added_tokens"])
        self._ordinary = regex.compile(rf"(?!.*(?:{names or '$.'}))[!-~À-ÖØ-öø-ÿ]+").fullmatch
        self._letters = {byte: letter for letter, byte in _byte_letters().items()}
        self._pieces: dict[str, bytes] = {}
        self._held = 0

    def encode(self, raw: bytes) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        if self._held > _REMEMBERED_BYTES:
            self.clear()
            self._pieces.clear()
            self._held = 0
        return b"".join([b"".join(map(self.__getitem__, part.split())) for part in stretches(raw)])

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self._ordinary(text):
            ids = b"".join(map(self._piece, self._cut(text.lower())))
        else:
            ids = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self[word] = ids
        self._held += len(word) + len(ids) + _ENTRY_BYTES
        return ids

    def _piece(self, piece: str) -> bytes:
        if piece not in self._pieces:
            letters = piece.encode().decode("latin-1").translate(self._letters)  # one for each byte
            self._pieces[piece] = b"".join([token.id.to_bytes(4, "little") for token in self._tokenizer.model.tokenize(letters)])
            self._held += len(piece) + len(self._pieces[piece]) + _ENTRY_BYTES
        return self._pieces[piece]


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordEncoder(vocabulary)


def _pieces(docs: DataFrame, path: str | None, capacity: int, end: int, with_tokens: bool) -> DataFrame:
    """Documents cut to the capacity: ``doc_id, piece, start, length, ids_crc32``, and for counting
    ``part``, the task that wrote the piece, and ``nth``, the pieces of equal length before it there."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        vocabulary = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), [0] * (capacity + 1)
        encode, closing = _encoder(vocabulary).encode, np.array([end], dtype="<u4").tobytes()
        for batch in batches:
            rows, tokens, waiting = [], [], 0
            for at, text in enumerate(batch.column(1).cast(pa.large_binary())):
                ids = encode(text.as_buffer().to_pybytes() if text.is_valid else b"") + closing
                for piece, low in enumerate(range(0, len(ids), 4 * capacity)):
                    some = ids[low:low + 4 * capacity]
                    length = len(some) // 4
                    rows.append((at, piece, low // 4, length, zlib.crc32(some), before[length]))
                    before[length] += 1
                    if with_tokens:
                        tokens.append(some)
                        waiting += len(some)
                if waiting > 16 << 20:
                    yield written(batch, rows, tokens, part)
                    rows, tokens, waiting = [], [], 0
            yield written(batch, rows, tokens, part)

    def written(batch: pa.RecordBatch, rows: list, tokens: list, part: int) -> pa.RecordBatch:
        at, piece, start, length, crc, nth = np.array(rows, dtype=np.int64).reshape(-1, 6).T
        out = {"doc_id": batch.column(0).take(pa.array(at)), "piece": pa.array(piece.astype(np.int32)), "start": start,
               "length": length, "ids_crc32": crc, "part": np.full(len(at), part), "nth": nth}
        return pa.RecordBatch.from_pydict(out | ({"tokens": pa.array(tokens, pa.binary())} if with_tokens else {}))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part long, nth long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + (", tokens binary" if with_tokens else ""))


class Run(NamedTuple):
    """``count`` pieces of one length, from the ``first``-th on: ``each`` in every sequence from
    ``sequence`` on, side by side from ``offset``."""

    length: int
    first: int
    count: int
    sequence: int
    each: int
    offset: int


class _Plan:
    def __init__(self, counts: np.ndarray, capacity: int):
        self.capacity, self.left, self.total = capacity, counts.copy(), counts
        self.runs: list[Run] = []
        self.sequences = 0
        self.gaps: list[int] = []  # sorted
        self.open: dict[int, list[tuple[int, int]]] = {}  # by gap: first sequence and number

    def put(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append(Run(length, int(self.total[length] - self.left[length]), count, sequence, each, offset))
        self.left[length] -= count

    def leave(self, gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if gap not in self.open:
                insort(self.gaps, gap)
            self.open.setdefault(gap, []).append((sequence, number))

    def take(self, least: int) -> tuple[int, int, int] | None:
        """Sequences with the smallest gap of at least ``least``: gap, first sequence, number."""
        at = bisect_left(self.gaps, least)
        if at == len(self.gaps):
            return None
        gap = self.gaps[at]
        sequence, number = self.open[gap].pop()
        if not self.open[gap]:
            del self.open[gap], self.gaps[at]
        return gap, sequence, number

    def match_long(self) -> None:
        third = self.capacity // 3
        for length in range(self.capacity, third, -1):
            while waiting := int(self.left[length]):
                self.left[length] = waiting - 1  # a piece is not its own partner
                partners = np.flatnonzero(self.left[third + 1:min(length, self.capacity - length) + 1])
                self.left[length] = waiting
                first, room = self.sequences, self.capacity - length
                if not len(partners):
                    number = waiting
                    self.put(length, number, first, 1, 0)
                elif (other := third + 1 + int(partners[-1])) == length:
                    number = waiting // 2
                    self.put(length, 2 * number, first, 2, 0)
                    room -= length
                else:
                    number = min(waiting, int(self.left[other]))
                    self.put(length, number, first, 1, 0)
                    self.put(other, number, first, 1, length)
                    room -= other
                self.sequences += number
                self.leave(room, first, number)

    def fill_gaps(self) -> None:
        for length in range(self.capacity // 3, 0, -1):
            while waiting := int(self.left[length]):
                found = self.take(length)
                if found is None:
                    number = -(-waiting // (self.capacity // length))
                    found = self.capacity, self.sequences, number
                    self.sequences += number
                gap, sequence, number = found
                each, offset = gap // length, self.capacity - gap
                full = min(number, waiting // each)
                if full:
                    self.put(length, full * each, sequence, each, offset)
                    self.leave(gap - each * length, sequence, full)
                rest = min(waiting - full * each, each) if full < number else 0
                if rest:
                    self.put(length, rest, sequence + full, rest, offset)
                    self.leave(gap - rest * length, sequence + full, 1)
                self.leave(gap, sequence + full + (rest > 0), number - full - (rest > 0))


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[Run]:
    """Where the pieces go of which ``counts[length]`` have each length.

    Every step uses up a length or a stretch of equal gaps, and a gap at least halves when it is
    used, so the plan's size depends on the capacity only.
    """
    plan = _Plan(counts, capacity)
    plan.match_long()
    plan.fill_gaps()
    return plan.runs


def _placed(pieces: DataFrame, runs: list[Run]) -> DataFrame:
    """Replaces ``length_rank``, the pieces of equal length before, by ``sequence_id`` and ``offset``."""
    runs = sorted(runs)
    length, first, _, sequence, each, offset = np.array(runs, dtype=np.int64).reshape(-1, 6).T
    begins = (length << 48) + first
    kept = [name for name in pieces.columns if name != "length_rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("length_rank").to_numpy()
            run = np.searchsorted(begins, (size << 48) + rank, side="right") - 1
            inside = rank - first[run]
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in kept} | {
                "sequence_id": sequence[run] + inside // each[run], "offset": offset[run] + inside % each[run] * size})

    schema = pieces.select(*kept, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return pieces.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY, end: int = END_TOKEN,
                   with_tokens: bool = True) -> DataFrame:
    """Place every row of ``docs(doc_id, text)`` in a sequence of at most ``capacity`` tokens.

    ``path``: a tokenizers file whose tokens never cross white space, by default in the folder
    ``TOKENIZER_DIR``.  A document is its ids and then ``end``; null and empty texts are only
    that.  Longer documents are cut into whole sequences and a rest, others stay whole.
    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and,
    if asked for, ``tokens``, the ids as little-endian 32-bit numbers.  Rows with equal or null
    doc_ids are documents of their own; other columns are ignored.
    """
    pieces = saved(_pieces(docs, path, capacity, end, with_tokens), "document-pieces")
    held = pieces.groupBy("length", "part").agg(F.count("*").alias("held"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(held.withColumn("earlier", F.coalesce(F.sum("held").over(before), F.lit(0))), "length-counts")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in starts.groupBy("length").agg(F.sum("held").alias("held")).collect():  # one row per length
        counts[row.length] = row.held
    ranked = (pieces.join(starts.select("length", "part", "earlier"), ["length", "part"])
              .withColumn("length_rank", F.col("earlier") + F.col("nth")))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["tokens"] if with_tokens else [])]
    return _placed(ranked.select(*columns, "length_rank"), plan_sequences(counts, capacity))


def sequences(packed: DataFrame) -> DataFrame:
    """The filled sequences of ``pack_documents``: ``sequence_id, length, tokens``, documents end to end."""
    listed = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), listed.alias("pieces")).select(
        "sequence_id", "length", F.expr("aggregate(pieces, X'', (all, one) -> concat(all, one.tokens))").alias("tokens"))


def packed_documents(spark, folder: str) -> DataFrame:
    """Places of the documents of a table folder in training sequences, with checksums of their tokens."""
    return pack_documents(read_table(spark, folder, "documents"), with_tokens=False)
