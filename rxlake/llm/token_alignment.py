"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where tokens of both end together, a group ends; tokens of
a group whose bytes overlap are linked.  Most groups hold one token on each side.  Such a link
leads from an id to the other vocabulary's id for the same bytes, which is known beforehand, so
counting them takes one vector as long as the vocabulary.  Only links between different bytes
are counted as pairs over a shuffle.

Neither tokenizer has tokens that reach over the edge of a word, so each different word is
aligned once by a worker and then remembered.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm.byte_pairs import _byte_letters
from rxlake.llm.storage import saved
from rxlake.llm.words import chunks, gathered, stretches
from rxlake.tables import read_table

FIRST_VOCABULARY = "byte_bpe_50k.json"
SECOND_VOCABULARY = "piece_bpe_32k.model"
#: Bytes of words and their groups that a worker remembers before it starts anew.
_REMEMBERED_BYTES = 32 << 20

_BLANK = "▁"
#: A word with the white space before it, if that ends in a blank; other white space alone, its
#: last letter apart from the rest where a word follows.
_PART = re.compile(rb"(?:[\t-\r ]* )?[^\t-\r ]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]")
#: White space of more than one byte.
_WIDE_SPACE = [chr(c) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def _joined(arrays: list[np.ndarray], dtype: type = np.int64) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *arrays])


@dataclass(frozen=True)
class Vocabularies:
    """The two vocabulary files' contents."""

    first: str
    second: bytes

    @classmethod
    def read(cls, first: str | None = None, second: str | None = None) -> "Vocabularies":
        """``first``: a byte-level tokenizers file; ``second``: a sentencepiece model; both by
        default from the folder ``TOKENIZER_DIR``."""
        folder = os.environ.get("TOKENIZER_DIR", "")
        with open(first or os.path.join(folder, FIRST_VOCABULARY), encoding="utf-8") as file:
            text = file.read()
        with open(second or os.path.join(folder, SECOND_VOCABULARY), "rb") as file:
            return cls(text, file.read())


class TokenBytes:
    """What each id stands for, and for each first id the second one with the same bytes (or -1)."""

    def __init__(self, given: Vocabularies):
        import sentencepiece

        letters, model = _byte_letters(), json.loads(given.first)
        ids = model["model"]["vocab"]
        self.first = [b""] * (max([*ids.values(), *(t["id"] for t in model["added_tokens"])]) + 1)
        for name, token in ids.items():
            if all(letter in letters for letter in name):
                self.first[token] = bytes(letters[letter] for letter in name)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=given.second)
        self.second, by_bytes = [], {}
        for token in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(token)
            if self.pieces.is_byte(token):
                self.second.append(bytes([int(piece[3:-1], 16)]))
                by_bytes.setdefault(self.second[-1], token)
            elif self.pieces.is_control(token) or self.pieces.is_unknown(token):
                self.second.append(b"")
            else:
                self.second.append(piece.replace(_BLANK, " ").encode())
                by_bytes[self.second[-1]] = token  # rather than a single byte's own token
        self.same = np.array([by_bytes.get(data, -1) if data else -1 for data in self.first])


class Aligner:
    """Aligns texts word by word; what a word gives is kept in arrays by its place of arrival."""

    def __init__(self, given: Vocabularies):
        from tokenizers import Tokenizer

        self._first = Tokenizer.from_str(given.first)
        self._first.no_truncation()
        self._first.no_padding()
        self._first.encode_special_tokens = True  # their names are ordinary text
        self.tokens = TokenBytes(given)
        self._pieces = self.tokens.pieces
        self._lengths = [np.array([len(data) for data in side]) for side in (self.tokens.first, self.tokens.second)]
        self._digits = np.array([[int(d) + 48 if d != " " else 0 for d in f"{i:>9}"] + [0] for i in range(
            max(len(self.tokens.first), len(self.tokens.second)))], dtype=np.uint8)
        # a text with white space that the second vocabulary joins to other letters stays in one part
        names = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size()) if not self._pieces.is_byte(i)]
        joined = {c for name in names if len(name) > 1 for c in "\t\n\v\f\r" if c in name}
        if any(_BLANK in name.lstrip(_BLANK) for name in names):
            joined.add(" ")
        self._whole = re.compile("|".join([*joined, *_WIDE_SPACE]).encode())
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._held = 0
        self._names: list[bytes] = []  # the groups in writing, each with a semicolon at its end
        self._sizes = np.zeros((0, 4), dtype=np.int64)  # tokens of both sides, groups, links; -1: bytes differ
        self._links, self._first_link = np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)

    def parts(self, raw: bytes) -> list[bytes]:
        """A text, with a blank before it, in parts that both tokenizers encode apart from each other."""
        if not raw:
            return []
        if self._whole.search(raw):
            return [b" " + raw]
        return [part for some in stretches(b" " + raw) for part in _PART.findall(some)]

    def look_up(self, parts: list[bytes]) -> np.ndarray:
        """Places of the parts in the arrays, after learning new ones."""
        if self._held > _REMEMBERED_BYTES:
            self._forget()
        known = self._known
        unseen = [part for part in set(parts) if part not in known]
        if unseen:
            self._learn(unseen)
        return np.array([known[part] for part in parts], dtype=np.int64)

    def _learn(self, parts: list[bytes]) -> None:
        texts = [part.decode() for part in parts]
        first = [x.ids for x in self._first.encode_batch_fast(texts, add_special_tokens=False)]
        # behind a line feed nothing is joined to the word; the feed and the blank before it go again
        second = [ids[2:] for ids in self._pieces.encode(["\n" + text for text in texts], num_threads=1)]
        one, other = self.tokens.first.__getitem__, self.tokens.second.__getitem__
        right = [b"".join(map(one, a)) == part == b"".join(map(other, b)) for part, a, b in zip(parts, first, second)]
        counts = [np.array([len(ids) if ok else 0 for ids, ok in zip(side, right)]) for side in (first, second)]
        ids = [np.array([i for some, ok in zip(side, right) if ok for i in some], dtype=np.int64) for side in (first, second)]
        ends = [np.cumsum(lengths[some]) for lengths, some in zip(self._lengths, ids)]
        # every stretch between two ends, of whichever side, is one token's overlap with another
        both = np.sort(np.concatenate(ends), kind="stable")
        again = both[1:] == both[:-1]
        stops, shared = both[np.append(~again, True)[:len(both)]], both[1:][again]
        links = ids[0][np.searchsorted(ends[0], stops)] * len(self.tokens.second) + ids[1][np.searchsorted(ends[1], stops)]
        edges = np.concatenate([[0], np.cumsum([len(part) if ok else 0 for part, ok in zip(parts, right)])])
        sizes = np.stack([*counts, np.diff(np.searchsorted(shared, edges, side="right")),
                          np.diff(np.searchsorted(stops, edges, side="right"))], axis=1)
        names = self._written(ids, [np.searchsorted(shared, some) for some in ends])
        widths = np.concatenate([[0], np.cumsum(names[1])])[np.concatenate([[0], np.cumsum(counts[0] + counts[1])])]
        begin = len(self._names)
        self._names += [names[0][low:high] for low, high in zip(widths.tolist(), widths[1:].tolist())]
        self._known |= {part: begin + at for at, part in enumerate(parts)}
        self._held += sum(map(len, parts)) + widths[-1]
        self._first_link = np.concatenate([self._first_link, self._first_link[-1] + np.cumsum(sizes[:, 3])])
        self._links = np.concatenate([self._links, links])
        sizes[~np.array(right)] = -1
        self._sizes = np.concatenate([self._sizes, sizes])

    def _written(self, ids: list[np.ndarray], group: list[np.ndarray]) -> tuple[bytes, np.ndarray]:
        """All groups as ``a1,a2|b1;``, and each token's share of the letters, in this order."""
        place = np.concatenate([2 * group[0], 2 * group[1] + 1])
        order = np.argsort(place, kind="stable")
        place, rows = place[order], self._digits[np.concatenate(ids)[order]]
        last = np.append(place[1:] != place[:-1], True)[:len(place)]
        rows[:, -1] = np.where(last, np.where(place % 2, ord(";"), ord("|")), ord(","))
        return rows[rows != 0].tobytes(), (rows != 0).sum(axis=1)

    def align(self, texts: pa.Array) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
        """Per text: its groups in writing, the four sizes, and its links with their numbers."""
        parts = [self.parts(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in texts.cast(pa.large_binary())]
        places = self.look_up([part for some in parts for part in some])
        for at in np.split(places, np.cumsum(list(map(len, parts)))[:-1]):
            sizes = self._sizes[at]
            if not len(at) or (sizes < 0).any():
                yield b"", np.zeros(4, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            first = self._first_link[at]
            links, times = np.unique(gathered(self._links, first, self._first_link[at + 1] - first), return_counts=True)
            yield b"".join([self._names[i] for i in at.tolist()])[:-1], sizes.sum(axis=0), links, times


@lru_cache(maxsize=1)
def _aligner(given: Vocabularies) -> Aligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Aligner(given)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(some) for some in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(_joined(values)))


def aligned_tokens(docs: DataFrame, given: Vocabularies, digest: bool = False) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups`` and the links of each row of ``docs(doc_id, text)``.

    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2,b3``, or is its SHA-256 with
    ``digest``.  ``same`` and ``pairs`` hold each linked pair once, ``same_times`` and
    ``pair_times`` how often: pairs of equal bytes by their first id alone, others as
    ``first id * size of the second vocabulary + second id``.  Null and empty texts have no tokens,
    nor have texts that the tokens of either side don't give back letter by letter.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(given)
        width, twin = len(aligner.tokens.second), aligner.tokens.same
        for batch in batches:
            for row, part in chunks(batch.column(1)):
                names, sizes, found = [], [], ([], [], [], [])
                for name, size, links, times in aligner.align(part):
                    if digest:
                        name = hashlib.sha256(name).hexdigest() if name else ""
                    names.append(name)
                    sizes.append(size)
                    equal = twin[links // width] == links % width
                    for held, some in zip(found, (links[equal] // width, times[equal], links[~equal], times[~equal])):
                        held.append(some)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column(0).slice(row, len(part))}
                    | dict(zip(("n_a", "n_b", "n_groups", "n_links"), np.array(sizes).T))
                    | {"groups": pa.array(names, pa.string())}
                    | dict(zip(("same", "same_times", "pairs", "pair_times"), map(_lists, found))))

    return docs.select("doc_id", "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "same array<long>, same_times array<long>, pairs array<long>, pair_times array<long>")


def _same_counts(aligned: DataFrame, size: int) -> np.ndarray:
    """In how many texts each first id is linked with its twin: one vector per task, then their sum."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": used, "texts": total[used]})

    out = np.zeros(size, dtype=np.int64)
    parts = aligned.select("same").mapInArrow(count, "id long, texts long").groupBy("id").agg(F.sum("texts").alias("texts"))
    for row in parts.toArrow().to_pylist():  # one row per id of the vocabulary
        out[row["id"]] = row["texts"]
    return out


@dataclass(frozen=True)
class LinkCounts:
    """How many texts hold each linked pair of ids: ``same`` by first id for pairs of equal bytes,
    ``pairs(pair, texts)`` for all others; ``best`` is each first id's highest count."""

    same: np.ndarray
    pairs: DataFrame
    best: np.ndarray

    @classmethod
    def of(cls, aligned: DataFrame, given: Vocabularies) -> "LinkCounts":
        tokens = TokenBytes(given)
        same = _same_counts(aligned, len(tokens.first))
        pairs = saved(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts")),
                      "token-pairs")
        best = same.copy()
        highest = pairs.groupBy(F.expr(f"pair div {len(tokens.second)}").alias("id")).agg(F.max("texts").alias("texts"))
        for row in highest.toArrow().to_pylist():  # one row per id of the vocabulary
            best[row["id"]] = max(best[row["id"]], row["texts"])
        return cls(same, pairs, best)

    def table(self, given: Vocabularies) -> DataFrame:
        """The mapping between the vocabularies: ``a_id, b_id, texts``."""
        tokens, spark = TokenBytes(given), self.pairs.sparkSession
        used = np.flatnonzero(self.same)
        equal = spark.createDataFrame(pa.table({"a_id": used, "b_id": tokens.same[used], "texts": self.same[used]}))
        width = len(tokens.second)
        return equal.unionByName(self.pairs.select(
            F.expr(f"pair div {width}").alias("a_id"), (F.col("pair") % width).alias("b_id"), "texts"))


def _sums_of_same(aligned: DataFrame, counts: LinkCounts) -> DataFrame:
    """Adds ``n_best`` and ``count_sum`` over the links between equal bytes."""
    same, best = counts.same, counts.same == counts.best
    kept = [name for name in aligned.columns if not name.startswith("same")]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, times = (batch.column(name).flatten().to_numpy() for name in ("same", "same_times"))
            row = np.repeat(np.arange(len(batch)), batch.column("same").value_lengths().to_numpy())
            sums = [np.zeros(len(batch), dtype=np.int64) for _ in range(2)]
            np.add.at(sums[0], row, times * best[ids])
            np.add.at(sums[1], row, times * same[ids])
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in kept}
                                             | {"n_best": sums[0], "count_sum": sums[1]})

    schema = aligned.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema
    return aligned.mapInArrow(add, schema)


def alignment_summary(docs: DataFrame, given: Vocabularies, digest: bool = False) -> DataFrame:
    """How well two tokenizers agree on each row of ``docs(doc_id, text)``.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.  A pair of ids counts
    in how many texts it is linked; ``count_sum`` adds this up over a text's links, and ``n_best``
    are the links whose pair has the highest count of its first id.  For the rest see
    ``aligned_tokens``.  Rows with equal or null doc_ids are texts of their own.
    """
    aligned = saved(aligned_tokens(docs, given, digest).withColumn("row", F.monotonically_increasing_id()), "token-links")
    counts = LinkCounts.of(aligned, given)
    width = len(TokenBytes(given).second)
    best = docs.sparkSession.createDataFrame(pa.table({"first_id": np.arange(len(counts.best)), "highest": counts.best}))
    known = counts.pairs.join(best, F.expr(f"pair div {width}") == F.col("first_id")).select(
        F.col("pair").alias("counted"), "texts", (F.col("texts") == F.col("highest")).alias("is_best"))
    others = (aligned.select("row", F.inline(F.arrays_zip("pairs", "pair_times")))
              .join(known, F.col("pairs") == F.col("counted")).groupBy(F.col("row").alias("of_row"))
              .agg(F.sum(F.when(F.col("is_best"), F.col("pair_times")).otherwise(0)).alias("other_best"),
                   F.sum(F.col("texts") * F.col("pair_times")).alias("other_sum")))
    rows = _sums_of_same(aligned.drop("pairs", "pair_times"), counts)
    return (rows.join(others, F.col("row") == F.col("of_row"), "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                    (F.col("n_best") + F.coalesce("other_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("other_sum", F.lit(0))).alias("count_sum"), "groups"))


def aligned_documents(spark, folder: str) -> DataFrame:
    """Agreement of two public tokenizers on the documents of a table folder."""
    return (alignment_summary(read_table(spark, folder, "documents"), Vocabularies.read(), digest=True)
            .withColumnRenamed("groups", "groups_sha256"))
