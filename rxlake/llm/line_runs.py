"""Removing runs of lines that stand earlier in the corpus.

Lines are hashed.  A line with enough words is a run of its own.  Shorter ones count together
with their neighbours: for every line the shortest runs that begin and that end there and hold
at least ``least_words`` words.  A run is known by the hash of all its lines and, beside it,
the smallest line hash at its beginning.  Longer repetitions are covered by the runs inside
them.  Of each repeated run the first occurrence stays and later ones are deleted.

All occurrences of a run meet their first one by a minimum, not pair by pair, so boilerplate
in a million documents costs a million rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm.storage import saved
from rxlake.llm.words import WordChunk, chunks, mix
from rxlake.tables import read_table

#: Words that a run of repeated lines holds at least: longer than a heading or a stock phrase.
LEAST_WORDS = 20
#: Words that make a single line a run of its own, whatever stands around it.
LINE_WORDS = 8

_LINE_FEED = 0x0A


class Lines:
    """The lines with words of some neighbouring texts: hashes, word counts and places.

    ``first[i]:first[i + 1]`` are the lines of text ``i``; ``number`` counts all lines of the
    text, blank ones included.
    """

    def __init__(self, texts: pa.Array):
        words = WordChunk(texts)
        feeds = np.flatnonzero(words.data == _LINE_FEED)
        line = np.searchsorted(feeds, words.start)
        text = np.repeat(np.arange(len(texts)), np.diff(words.first))
        new = np.ones(len(line), dtype=bool)
        new[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
        at = np.flatnonzero(new)
        ends = np.append(at[1:], len(line))
        self.words = ends - at
        place = np.arange(len(line)) - np.repeat(at, self.words)
        hashed = mix(words.hashes() + mix(place))  # by place in the line, so order counts
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed, dtype=np.uint64)])
        self.hashes = mix(total[ends] - total[at])
        self.first = np.searchsorted(text[at], np.arange(len(texts) + 1))
        self.number = line[at] - np.searchsorted(feeds, words.text_start[text[at]])


def _windows(hashes: np.ndarray, words: np.ndarray, least: int, alone: int) -> list[tuple[int, int, int, int]]:
    """Fingerprint, first and last line, and hash of each smallest run with enough words.

    Every line of ``alone`` words, and for every line the shortest run of ``least`` words that
    begins there and the shortest that ends there.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    if total[-1] < min(least, alone):
        return []
    count = len(words)
    end = np.searchsorted(total, total[:-1] + least)  # one past the last line
    begin = np.searchsorted(total, total[1:] - least, side="right") - 1
    spans = {(i, int(e)) for i, e in enumerate(end) if e <= count}
    spans |= {(int(b), i + 1) for i, b in enumerate(begin) if b >= 0}
    # where every line is a run of its own, longer runs repeat only if all their lines do
    short = np.concatenate([[0], np.cumsum(words < alone)])
    spans = {(low, high) for low, high in spans if short[high] > short[low]}
    spans |= {(i, i + 1) for i in np.flatnonzero(words >= alone).tolist()}
    signed, out = hashes.view(np.int64), []
    for low, high in sorted(spans):
        smallest = int(hashes[low:min(int(end[low]), high)].min().view(np.int64))
        run = int(signed[low]) if high == low + 1 else hash(tuple(signed[low:high].tolist()))
        out.append((smallest, low, high - 1, run))
    return out


def _mark(text: pa.Scalar) -> int:
    """A 31-bit checksum by which texts under one doc_id are told apart."""
    return zlib.crc32(text.as_buffer()) >> 1


def _line_runs(docs: DataFrame, least: int, alone: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in chunks(batch.column(1)):
                lines, owner, found, mark = Lines(part), [], [], []
                for at, (low, high) in enumerate(zip(lines.first, lines.first[1:])):
                    runs = _windows(lines.hashes[low:high], lines.words[low:high], least, alone)
                    owner += [at + row] * len(runs)
                    found += runs
                    mark += [_mark(part[at])] * len(runs) if runs else []
                columns = np.array(found, dtype=np.int64).reshape(-1, 4).T
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).take(pa.array(owner, pa.int64())), "fingerprint": columns[0],
                    "from": (np.array(mark, dtype=np.int64) << 32) + columns[1], "till": pa.array(columns[2].astype(np.int32)),
                    "run": columns[3]})

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, fingerprint long, from long, till int, run long")


def _repeated_runs(docs: DataFrame, least: int, alone: int) -> DataFrame:
    """``doc_id, from, till``: runs of lines that also begin at an earlier place.

    The upper half of ``from`` is the text's mark, the lower half the line.
    """
    runs = saved(_line_runs(docs, least, alone), "line-runs")
    position = F.struct("doc_id", "from")
    # minima are taken before the shuffle, and the join can split a frequent run over many tasks
    repeated = (runs.groupBy("fingerprint", "run").agg(F.min(position).alias("origin"), F.max(position).alias("last"))
                .where("origin < last").select("fingerprint", "run", "origin"))
    return (runs.join(repeated, ["fingerprint", "run"]).where(F.col("origin") < position)
            .select("doc_id", "from", "till"))


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, line_words: int = LINE_WORDS) -> DataFrame:
    """Delete runs of lines that stand earlier: in a smaller doc_id, or further up.

    Adds ``n_lines`` (lines with words) and ``n_removed`` to the columns of
    ``docs(doc_id, text, ...)`` and replaces ``text`` by what is left; columns that already
    have these names are replaced.  A run has at least ``least_words`` words, or is a single
    line of at least ``line_words``; lines are equal if their words are.  Blank lines do not interrupt a run and go with
    the line before them.
    Texts without a repeated run stay as they are, null and empty ones too.  Different texts under
    one doc_id are documents of their own, one after the other by checksum; equal ones are one.
    """
    docs = docs.drop("n_lines", "n_removed")
    runs = (_repeated_runs(docs.where("doc_id is not null"), least_words, line_words)
            .groupBy(F.col("doc_id").alias("run_doc"))
            .agg(F.collect_set(F.struct("from", "till")).alias("runs")))
    columns = docs.columns
    joined = docs.select(F.struct("*").alias("row")).join(runs, F.col("row.doc_id") == F.col("run_doc"), "left")

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, runs = pa.RecordBatch.from_struct_array(batch.column("row")), batch.column("runs")
            texts = rows.column(columns.index("text"))
            total, removed, kept = [], [], []
            for row, part in chunks(texts):
                lines = Lines(part)
                for at, (low, high) in enumerate(zip(lines.first, lines.first[1:])):
                    total.append(int(high - low))
                    if not runs[row + at].is_valid:
                        removed.append(0)
                        kept.append(part[at].as_py())
                        continue
                    gone = np.zeros(high - low, dtype=bool)
                    mark = _mark(part[at])
                    for run in runs[row + at].as_py():
                        if run["from"] >> 32 == mark:
                            gone[run["from"] & 0xFFFFFFFF:run["till"] + 1] = True
                    text = part[at].as_py().split("\n")
                    # a line's fate holds up to the next line with words
                    fate = np.zeros(len(text), dtype=np.int64)
                    fate[lines.number[low:high]] = 1
                    fate = np.cumsum(fate)
                    keep = np.concatenate([[True], ~gone])[fate]
                    removed.append(int(gone.sum()))
                    kept.append("\n".join([line for line, stays in zip(text, keep) if stays]))
            out = dict(zip(columns, rows.columns))
            yield pa.RecordBatch.from_pydict(out | {
                "text": pa.array(kept, pa.string()), "n_lines": pa.array(total, pa.int64()),
                "n_removed": pa.array(removed, pa.int64())})

    schema = docs.withColumn("text", F.col("text").cast("string")).select(
        "*", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_removed")).schema
    return joined.select("row", "runs").mapInArrow(delete, schema)


def documents_without_repeated_lines(spark, folder: str) -> DataFrame:
    """Delete repeated runs of lines from the documents of a table folder.

    Returns ``doc_id, n_lines, n_removed, text``.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
