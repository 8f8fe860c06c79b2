"""Sets of word shingles as 64-bit hashes, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rxlake.llm.words import WordChunk, chunks, mix, sequence_hashes


def shingle_lists(texts: pa.Array, width: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """``(rows, values, owner)`` per chunk: each text's shingles, A-Z lower-cased.

    ``rows`` are the chunk's rows and ``owner`` counts from the first of them.  A text with
    fewer than ``width`` words has one shingle, its whole word sequence; one without words
    has none.
    """
    for row, part in chunks(texts):
        words = WordChunk(part, fold_case=True)
        hashed = words.hashes()
        values, at = sequence_hashes(hashed, words.first, width)
        owner = np.searchsorted(words.first, at, side="right") - 1
        counts = np.diff(words.first)
        brief = np.flatnonzero((counts > 0) & (counts < width))
        if len(brief):
            whole = counts[brief].astype(np.uint64)
            for step in range(width - 1):
                there = counts[brief] > step
                at = np.where(there, words.first[brief] + step, 0)
                whole = np.where(there, mix(whole ^ hashed[at]), whole)
            values, owner = np.concatenate([values, whole]), np.concatenate([owner, brief])
        yield slice(row, row + len(part)), values, owner


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """As ``shingle_lists``, sorted by text and value, each value once per text."""
    for rows, values, owner in shingle_lists(texts, width):
        order = np.lexsort((values, owner))
        values, owner = values[order], owner[order]
        new = np.ones(len(values), dtype=bool)
        new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        yield rows, values[new], owner[new]
