"""Byte-pair encoding and decoding as streams with bounded memory.

Encoding is a transducer over bytes.  Text that is still to come can change the last few
tokens only: a merge there can allow or prevent one further left, but each step of such a
chain needs a later merge of the list.  The longest chain gives the sufficient lookahead;
tokens that end before it are final and leave at once.  Decoding is the reverse, a state
machine that holds back at most the bytes of one unfinished character.

The vocabulary file is that of a byte-level tokenizer in the ``tokenizers`` JSON format.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxlake.llm.words import WordChunk, chunks
from rxlake.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Different words whose tokens a worker remembers before it starts anew.
REMEMBERED_WORDS = 1 << 19
_PIECE = 512

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: Characters with the Unicode property White_Space.
_WHITE_SPACE = (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
#: English endings that are split off behind an apostrophe.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    kinds = np.full(0x110000, _OTHER, dtype=np.int8)
    for low in range(0, 0x110000, 1 << 11):
        if 0xD800 <= low < 0xE000:  # halves of surrogate pairs
            continue
        text = "".join(map(chr, range(low, low + (1 << 11))))
        for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}")):
            # the tokenizer's own tables, which know other letters than those of Python
            for _, (begin, _) in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(text):
                kinds[low + begin] = kind
    kinds[list(_WHITE_SPACE)] = _SPACE
    return kinds


def word_pieces(texts: pa.Array, special: Iterable[str] = ()) -> WordChunk:
    """Cut texts into the pieces that merges never cross.

    A piece is a run of letters, of numbers or of other signs, with the blank before it; an
    English ending behind an apostrophe; or white space.  Strings in ``special`` are whole
    pieces.
    """
    out = WordChunk(texts)
    raw = out.data
    letter_at = np.flatnonzero((raw & 0xC0) != 0x80)  # where characters begin
    points = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    count = len(points)
    kind = _character_kinds()[points]
    edge = np.zeros(count + 1, dtype=bool)
    edge[np.searchsorted(letter_at, out.text_start)] = True
    edge[[0, count]] = True
    marks: list[tuple[int, int]] = []
    for name in special:
        data, sought, at = raw.tobytes(), name.encode(), -1
        while (at := data.find(sought, at + 1)) >= 0:
            low, high = np.searchsorted(letter_at, [at, at + len(sought)])
            if not edge[low + 1:high].any():
                marks.append((low, high))
                edge[[low, high]] = True
    begin = edge.copy()
    begin[1:count] |= kind[1:] != kind[:-1]
    # the last blank before a word goes with it; other white space there stands alone
    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~edge[1:count]) if count else np.zeros(0, int)
    begin[last] = True
    joined = last[points[last] == 0x20] + 1
    begin[joined] = False
    for at in np.flatnonzero((points == 0x27) & begin[:count]):
        for ending in _ENDINGS:
            end = at + 1 + len(ending)
            if end <= count and not edge[at + 1:end].any() and \
                    points[at + 1:end].tolist() == list(map(ord, ending)):
                begin[at + 1] = False
                begin[end] = True
                break
    for low, high in marks:
        begin[low + 1:high] = False
    starts = np.flatnonzero(begin[:count])
    offsets = np.append(letter_at, len(raw))
    out.start = offsets[starts]
    out.end = np.append(out.start[1:], len(raw)) if len(starts) else out.start
    out.first = np.searchsorted(out.start, out.text_start)
    return out


def _byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens and merges of a vocabulary file's text."""

    def __init__(self, text: str):
        given = json.loads(text)
        letters, ids = _byte_letters(), given["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in given["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.bytes_of: list[bytes] = [b""] * size
        for name, token in ids.items():
            self.bytes_of[token] = bytes(letters[c] for c in name if c in letters)
        for name, token in self.special.items():
            self.bytes_of[token] = name.encode()
        self.of_byte = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        #: By pair of tokens: place in the merge list (upper half) and the merged token.
        self._merge_of: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(given["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merge_of[ids[left], ids[right]] = rank << 32 | ids[left + right]
        self._no_merge = len(self._merge_of) << 32
        self.lookahead = self._sufficient_lookahead()
        self._table = np.frombuffer(b"".join(self.bytes_of), dtype=np.uint8)
        self._ends = np.concatenate([[0], np.cumsum(list(map(len, self.bytes_of)))])
        self._forget()

    def _sufficient_lookahead(self) -> int:
        """Bytes from the end of the text so far within which tokens can still change.

        A merge that depends on later text can affect a merge of its left part, or of its
        result, with the token before; only merges further down the list follow it.
        """
        reach: dict[int, int] = {}  # by right part: the longest chain from the merges seen
        for (left, right), merged in reversed(self._merge_of.items()):
            whole = merged & 0xFFFFFFFF
            length = len(self.bytes_of[left]) + max(reach.get(left, 0), reach.get(whole, 0))
            reach[right] = max(reach.get(right, 0), length)
        return max([*reach.values(), 0]) + max(map(len, self.bytes_of))

    def _merge(self, tokens: list[int]) -> list[int]:
        """Apply the merges, first those early in the list, then those further left."""
        merge, none = self._merge_of.get, self._no_merge
        ahead = [merge(pair, none) for pair in zip(tokens, tokens[1:])]
        while ahead and (best := min(ahead)) < none:
            at = ahead.index(best)
            tokens[at] = best & 0xFFFFFFFF
            del tokens[at + 1], ahead[at]
            if at:
                ahead[at - 1] = merge((tokens[at - 1], tokens[at]), none)
            if at < len(ahead):
                ahead[at] = merge((tokens[at], tokens[at + 1]), none)
        return tokens

    def encode_piece(self, parts: Iterable[bytes]) -> Iterator[int]:
        """Tokens of one piece that arrives in parts, each as soon as it is final."""
        held = b""
        for part in parts:
            for low in range(0, len(part), _PIECE):
                held += part[low:low + _PIECE]
                if len(held) > self.lookahead + _PIECE:
                    final = 0
                    for token in self._merge(list(map(self.of_byte.__getitem__, held))):
                        if final + len(self.bytes_of[token]) > len(held) - self.lookahead:
                            break
                        final += len(self.bytes_of[token])
                        yield token
                    held = held[final:]
        yield from self._merge(list(map(self.of_byte.__getitem__, held)))

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._written: list[str] = []
        self._ids, self._first = np.zeros(1 << 12, np.int32), [0]

    def _learn(self, key: int, piece: bytes) -> None:
        name = piece.decode("utf-8", "replace") if self.special else ""
        tokens = [self.special[name]] if name in self.special else list(self.encode_piece([piece]))
        end = self._first[-1] + len(tokens)
        if end > len(self._ids):
            self._ids = np.resize(self._ids, 2 * end)
        self._ids[self._first[-1]:end] = tokens
        self._known[key] = len(self._written)
        self._written.append(",".join(map(str, tokens)))
        self._first.append(end)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, str]]:
        """Per text its tokens, and the same in decimal joined by commas."""
        for _, part in chunks(texts):
            pieces = word_pieces(part, self.special)
            keys, at, back = np.unique(pieces.hashes(), return_index=True, return_inverse=True)
            if len(self._known) + len(keys) > REMEMBERED_WORDS:
                self._forget()
            data = pieces.data.tobytes()
            for key, where in zip(keys.tolist(), at.tolist()):
                if key not in self._known:
                    self._learn(key, data[pieces.start[where]:pieces.end[where]])
            known = np.array([self._known[key] for key in keys.tolist()], dtype=np.int64)[back]
            first = np.array(self._first)
            for low, high in zip(pieces.first, pieces.first[1:]):
                words = known[low:high]
                yield (_gathered(self._ids, first[words], first[words + 1] - first[words]),
                       ",".join([self._written[i] for i in words.tolist()]))

    def decode(self, tokens: Iterable[np.ndarray]) -> Iterator[str]:
        """Text of a token stream; a character that spans parts waits for its last byte."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for part in tokens:
            for low in range(0, len(part), 1 << 16):
                some = part[low:low + (1 << 16)]
                yield state.decode(_gathered(self._table, self._ends[some], self._ends[some + 1] - self._ends[some]).tobytes())
        yield state.decode(b"", True)


def _gathered(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The stretches ``values[first:first + count]``, end to end."""
    shift = first - (np.cumsum(count) - count)
    return values[np.repeat(shift, count) + np.arange(count.sum())]


@lru_cache(maxsize=1)
def vocabulary(text: str) -> Vocabulary:
    """One vocabulary per worker process, which remembers the words it has met."""
    return Vocabulary(text)


def _vocabulary_text(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` for every row of ``docs(doc_id, text)``.

    ``path``: the vocabulary file, by default in the folder ``TOKENIZER_DIR``.  Null and
    empty texts have no tokens; other columns are ignored.
    """
    given = _vocabulary_text(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, part in chunks(batch.column(1)):
                ids = [tokens for tokens, _ in vocabulary(given).encode(part)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0)[rows:rows + len(part)],
                    "n_tokens": pa.array(list(map(len, ids)), pa.int64()),
                    "token_ids": pa.array(ids, pa.list_(pa.int32()))})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, token_ids array<int>")


def decode_documents(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, text`` for every row of ``tokens(doc_id, token_ids)``; null ids give an empty text."""
    given = _vocabulary_text(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["".join(vocabulary(given).decode([np.array(ids.as_py() or [], dtype=np.int64)]))
                     for ids in batch.column(1)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "text": pa.array(texts, pa.string())})

    return tokens.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, text string")


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every row of ``docs(doc_id, text)`` and keep checksums only.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``: SHA-256 of the decimal ids
    joined by commas, and of the decoded text.
    """
    given = _vocabulary_text(path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, texts = [], [], []
            for tokens, written in vocabulary(given).encode(batch.column(1)):
                decoded = hashlib.sha256()
                for part in vocabulary(given).decode([tokens]):
                    decoded.update(part.encode())
                counts.append(len(tokens))
                ids.append(hashlib.sha256(written.encode()).hexdigest())
                texts.append(decoded.hexdigest())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(ids, pa.string()), "decoded_sha256": pa.array(texts, pa.string())})

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark, folder: str) -> DataFrame:
    """Checksums of the encoded and decoded documents of a table folder."""
    return token_digests(read_table(spark, folder, "documents"))
