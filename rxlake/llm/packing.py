"""Texts compressed for a shuffle that only carries them along."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame


def packed(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with each text as compressed bytes; null stays null."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=6).compress
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "text": pa.array(
                [press(t.as_buffer()) if t.is_valid else None for t in batch.column(1).cast(pa.large_binary())],
                pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(pack, "doc_id long, text binary")


def unpacked(texts: pa.Array) -> pa.Array:
    """The texts of a packed column."""
    restore = zstandard.ZstdDecompressor().decompress
    return pa.array([restore(t.as_buffer()).decode() if t.is_valid else None for t in texts], pa.large_string())
