"""Near-duplicate embeddings: a range join in subspaces, checked exactly.

For unit vectors a cosine bounds the squared distance.  After a random rotation the vectors
are cut into blocks of coordinates; if two vectors are close, at least one block holds no
more than its proportional share of the distance.  Vectors are dealt into tiles by ranges of
their leading coordinate, tiles within reach of each other are compared block by block, and
whatever keeps to the share in any block is checked with the full cosine.  No close pair is
lost that way, and none below the bound is linked.

A tile is one row, and tasks read the saved tiles again for every comparison instead of
sending copies of them to each other.  So the comparisons grow with the square of the number
of vectors, but what is written to disk only with the number itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm.components import components
from rxlake.llm.storage import saved
from rxlake.llm.vector_search import usable
from rxlake.tables import read_table

LEAST_COSINE = 0.9
BLOCKS = 2
TILE_ROWS = 4096
#: Vectors that a task holds of either side.
SIDE_ROWS = 1 << 17
#: Links that a task collects before it sums them up.
HELD_LINKS = 1 << 20
_STRIP = 128
#: Allowance for rounding in the filters; the cosine itself is compared as it is.
_SLACK = 1e-5


def _unit(vectors: np.ndarray) -> np.ndarray:
    unit = vectors.astype(np.float64)
    unit /= np.abs(unit).max(axis=1, keepdims=True)  # keeps squares of tiny numbers above zero
    return unit / np.linalg.norm(unit, axis=1, keepdims=True)


def _turn(size: int, seed: int = 11) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def _led(vectors: DataFrame) -> DataFrame:
    """Adds ``lead``, the first coordinate of the turned unit vector."""
    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                unit = _unit(np.stack(batch.column("embedding").to_numpy(zero_copy_only=False)))
                yield batch.append_column("lead", pa.array(unit @ _turn(unit.shape[1])[:, 0]))

    return vectors.mapInArrow(lead, vectors.withColumn("lead", F.lit(0.0)).schema)


def _tiles(led: DataFrame, tile_rows: int) -> DataFrame:
    """Neighbouring vectors as one row: ``ids``, ``copies`` and ``vectors`` as bytes, and the range of ``lead``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), tile_rows):
                part = batch.slice(low, tile_rows)
                lead = part.column("lead").to_numpy()
                vectors = np.stack(part.column("embedding").to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_pydict({
                    "ids": [part.column("vec_id").to_numpy().tobytes()],
                    "copies": [part.column("copies").to_numpy().tobytes()],
                    "vectors": [vectors.astype(np.float64).tobytes()], "from": [lead.min()], "till": [lead.max()]})

    return led.repartitionByRange("lead").sortWithinPartitions("lead").mapInArrow(
        pack, "ids binary, copies binary, vectors binary, from double, till double")


def _block_sides(turned: np.ndarray, share: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per block two matrices: one tile's first times another's second is the squared distance less the share."""
    sides = []
    for block in np.array_split(turned, BLOCKS, axis=1):
        square = (block ** 2).sum(axis=1, keepdims=True)
        one = np.ones_like(square)
        sides.append((np.hstack([-2 * block, square - share, one]).astype(np.float32),
                      np.hstack([block, one, square]).astype(np.float32)))
    return sides


def _close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of two tiles of unit vectors with a cosine of at least ``least``, strip by strip."""
    turn, share = _turn(left.shape[1]), (2 - 2 * least) / BLOCKS + _SLACK
    blocks = [(a, b) for (a, _), (_, b) in zip(_block_sides(left @ turn, share), _block_sides(right @ turn, share))]
    for low in range(0, len(left), _STRIP):
        near = np.zeros((len(left[low:low + _STRIP]), len(right)), dtype=bool)
        for a, b in blocks:
            near |= a[low:low + _STRIP] @ b.T <= 0
        a, b = np.divmod(np.flatnonzero(near), len(right))
        a += low
        for at in range(0, len(a), 1 << 16):
            x, y = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
            linked = np.einsum("ij,ij->i", left[x], right[y]) >= least
            yield x[linked], y[linked]


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each row over links a-b and those that ``label`` stands for."""
    a, b = np.concatenate([a, np.arange(len(label))]), np.concatenate([b, label])
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            return label


def _pair_links(low: dict, high: dict, least: float) -> np.ndarray:
    """Links between two tiles, or within one: rows of vector, its links, smallest vector reached."""
    same = low["tile"] == high["tile"]
    ids = low["ids"] if same else np.concatenate([low["ids"], high["ids"]])
    copies = low["copies"] if same else np.concatenate([low["copies"], high["copies"]])
    order = np.argsort(ids, kind="stable")
    place = np.argsort(order)  # by vec_id, so that the smallest row is the smallest vector
    ids, copies, shift = ids[order], copies[order], 0 if same else len(low["ids"])
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for a, b in _close_pairs(low["unit"], high["unit"], least):
        if same:
            a, b = a[a < b], b[a < b]
        if len(a):
            a, b = place[a], place[b + shift]
            links += (np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))).astype(np.int64)
            label = _joined(label, a, b)
    at = np.flatnonzero(links)
    return np.stack([ids[at], links[at], ids[label[at]]])


def _summed(found: list[np.ndarray]) -> np.ndarray:
    """One row per vector of several results of ``_pair_links``."""
    vectors, links, to = np.concatenate(found, axis=1)
    ids, at = np.unique(np.concatenate([vectors, to]), return_inverse=True)
    a, b = np.split(at, 2)
    total = np.zeros(len(ids), np.int64)
    np.add.at(total, a, links)
    return np.stack([ids, total, ids[_joined(np.arange(len(ids)), a, b)]])


def _tile_links(pairs: DataFrame, least: float) -> DataFrame:
    """Compare the two tiles of each row (or a tile with itself).

    Gives for linked vectors ``vec_id``, the ``links`` that a task found, and the smallest
    vector ``to`` that it reached there.  A vector has a row per task, not per tile it meets.
    """
    def unpacked(row: dict, side: str) -> dict:
        ids = np.frombuffer(row[f"ids{side}"], np.int64)
        return {"tile": row[f"tile{side}"], "ids": ids, "copies": np.frombuffer(row[f"copies{side}"], np.int64),
                "unit": _unit(np.frombuffer(row[f"vectors{side}"], np.float64).reshape(len(ids), -1))}

    def batch(found: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(dict(zip(("vec_id", "links", "to"), found)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros((3, 0), np.int64)]
        for rows in batches:
            for at in range(len(rows)):
                row = rows.slice(at, 1).to_pylist()[0]
                found.append(_pair_links(unpacked(row, "1"), unpacked(row, "2"), least))
                if sum(x.shape[1] for x in found) > HELD_LINKS:
                    found = [_summed(found)]
                    if found[0].shape[1] > HELD_LINKS // 2:
                        yield batch(found.pop())
                        found = [np.zeros((3, 0), np.int64)]
        yield batch(_summed(found))

    return pairs.mapInArrow(compare, "vec_id long, links long, to long")


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Link vectors with a cosine of at least ``least``: vec_id, n_links, component_id, kept.

    One row per row of ``vectors(vec_id, embedding)``.  ``component_id`` is the smallest vec_id
    reachable over links and ``kept`` marks the vector that bears it.  Null and zero vectors
    and those with null or non-finite parts link with nothing.  All others need equal lengths.
    """
    vectors = vectors.select("vec_id", "embedding")
    good = vectors.where("vec_id is not null").where(usable("embedding") & F.exists("embedding", lambda x: x != 0))
    same = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")]
    marked = good.select("vec_id", "embedding", *same)
    classes = marked.groupBy("h1", "h2").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    members = saved(marked.select("vec_id", "h1", "h2").join(classes, ["h1", "h2"])
                    .select("vec_id", "first", "copies"), "equal-vectors")
    led = saved(_led(good.join(members.where("vec_id = first").select("vec_id", "copies"), "vec_id")
                     .select("vec_id", "copies", "embedding")), "led-vectors")
    tiles = saved(_tiles(led, tile_rows).withColumn("tile", F.monotonically_increasing_id()), "vector-tiles")

    # enough parts for all cores, and more as soon as a part would not fit into a task
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    tiles = tiles.coalesce(max(-(-led.count() // SIDE_ROWS), int((2 * cores) ** 0.5) + 1))
    low, high = (tiles.select([F.col(name).alias(f"{name}{side}") for name in tiles.columns]) for side in (1, 2))
    reach = (2 - 2 * least) ** 0.5 + _SLACK
    pairs = low.join(high.hint("shuffle_replicate_nl"), (F.col("tile1") <= F.col("tile2"))
                     & (F.col("from2") <= F.col("till1") + reach) & (F.col("till2") >= F.col("from1") - reach))
    linked = saved(_tile_links(pairs, least), "vector-links")

    reached = components(linked.select(F.col("vec_id").alias("a"), F.col("to").alias("b")))
    counts = linked.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    own = (members.join(counts, "first", "left").join(reached, F.col("first") == F.col("node"), "left")
           .select(F.col("vec_id").alias("member"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                   F.coalesce("component", "first").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (vectors.select("vec_id").join(own, F.col("vec_id") == F.col("member"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))


def near_duplicate_embeddings(spark, folder: str) -> DataFrame:
    """Group the near-duplicate embeddings of a table folder."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
