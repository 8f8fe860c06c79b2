"""Splitting and hashing the words of many texts at once with numpy.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D, which equals
the pattern ``[^\\x20\\x09-\\x0D]+`` on UTF-8 text.  All texts of a chunk are handled as one
byte array, so no Python code runs per word.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; the working arrays take about 40 times as much.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
#: Bytes of a word from which on it is hashed by itself instead of together with all others.
_LONG_WORD = 64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def _byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text starts (plus the end)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


class WordChunk:
    """The words of some neighbouring texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end`` are byte
    positions in ``data``.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        raw, self.text_start = _byte_view(texts)
        self.data = raw
        self.folded = _LOWER[raw] if fold_case else raw
        inside = ~_SPACE[raw]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        # a text's edge also parts words
        edges = np.unique(self.text_start[1:-1])
        edges = edges[(edges > 0) & (edges < len(raw))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.text_start)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes and length."""
        length = self.end - self.start
        out = mix(length)
        padded = np.concatenate([self.folded, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.folded) + 1, dtype="<u8", buffer=padded, strides=(1,))  # from every byte on
        for low in range(0, _LONG_WORD, 8):
            some = np.flatnonzero((length > low) & (length <= _LONG_WORD))
            if not len(some):
                break
            unused = np.maximum(low + 8 - length[some], 0).astype(np.uint64) * np.uint64(8)
            out[some] = mix((out[some] ^ (eight[self.start[some] + low] << unused)) * _BASE)
        for at in np.flatnonzero(length > _LONG_WORD):
            word = self.folded[self.start[at]:self.end[at]].tobytes()
            out[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return out


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into slices of about ``limit`` bytes; a longer text stands alone."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    low, held = 0, 0
    for at, size in enumerate(sizes):
        if held and held + size > limit:
            yield low, texts.slice(low, at - low)
            low, held = at, 0
        held += int(size)
    yield low, texts.slice(low)


def sequence_hashes(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words that lies within one text.

    Returns the hashes and the index of each run's first word.
    """
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(count, dtype=np.uint64)
    for step in range(length):
        value = value * _BASE + words[step:step + count]
    last = np.repeat(first[1:], np.diff(first))[:count]  # end of the text that holds the word
    at = np.flatnonzero(np.arange(count) + length <= last)
    return mix(value[at]), at


_WORD_END = re.compile(rb"[^\x09-\x0D\x20](?=\x20)")


def stretches(raw: bytes, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """A long text in parts of about ``size`` bytes; each but the first begins with a blank behind a word."""
    low = 0
    while len(raw) - low > size and (edge := _WORD_END.search(raw, low + size)):
        yield raw[low:edge.end()]
        low = edge.end()
    yield raw[low:]


def gathered(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The stretches ``values[first:first + count]``, end to end."""
    shift = first - (np.cumsum(count) - count)
    return values[np.repeat(shift, count) + np.arange(count.sum())]
