"""Near-duplicate documents: an exact Jaccard join over word shingles.

Two texts link when their shingle sets are at least 80% alike.  The join never compares all
documents with each other:

1. Documents with the same set form one class; only classes are compared.
2. Sets fall into tiles by size, one per power of two.  Within a tile every set is cut into
   the same parts by hash.  Alike sets differ in few shingles, so most parts are equal; it
   is enough that each set announces its ``allowed difference + 1`` heaviest parts.  Parts
   weigh more the rarer their shingles are (counted over all documents), so shared
   boilerplate is announced last.
3. Classes that announce an equal part are compared with the most typical one among them.
   Whoever is not joined to it that way is compared with the others of the part, block by
   block: bit counts of hashed bitmaps bound the overlap from above, and only pairs that
   could still link go on to the exact intersection of their sorted arrays.

A group of thousands of copies so costs one comparison per copy, not one per pair, while
every link between different groups is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxlake.llm.components import components
from rxlake.llm.shingles import shingle_lists, shingle_sets
from rxlake.llm.storage import saved
from rxlake.llm.words import mix
from rxlake.tables import read_table

#: Words in a shingle, and the least similarity of linked documents in per cent.
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

#: Counters of the shingle frequency sketch (fixed size, whatever the corpus).
SKETCH_BITS = 18
_SKETCH_BLOCKS = 64

#: Rows of one block when the members of a large group are compared with each other.
BLOCK_ROWS = 2048

_BITMAP_BITS = 1 << 11


def _frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur over all documents, in ``2 ** SKETCH_BITS`` shared counters."""
    span = (1 << SKETCH_BITS) // _SKETCH_BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            for _, values, _ in shingle_lists(batch.column(0), width):
                total += np.bincount((values >> np.uint64(64 - SKETCH_BITS)).astype(np.int64),
                                     minlength=len(total))
        yield pa.RecordBatch.from_pydict({
            "block": pa.array(range(_SKETCH_BLOCKS), pa.int32()),
            "counts": pa.array([total[i * span:(i + 1) * span].tobytes()
                                for i in range(_SKETCH_BLOCKS)], pa.binary())})

    def add(key: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(span, dtype=np.int64)
        for batch in rows:
            for part in batch.column("counts"):
                total += np.frombuffer(part.as_py(), dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"block": pa.array([key[0].as_py()], pa.int32()),
                                          "counts": pa.array([total.tobytes()], pa.binary())})

    parts = (docs.select("text").mapInArrow(count, "block int, counts binary")
             .groupBy("block").applyInArrow(add, "block int, counts binary").collect())
    out = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
    for part in parts:
        out[part.block * span:(part.block + 1) * span] = np.frombuffer(part.counts, dtype=np.int64)
    return out


def _allowed_difference(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Most shingles by which a set of this size can differ from any set it links with."""
    largest = sizes * 100 // percent
    return (sizes + largest) * (100 - percent) // (100 + percent)


def _announced_parts(values: np.ndarray, owner: np.ndarray, weight: np.ndarray, tile: np.ndarray,
                     needed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set's heaviest parts in its tile: ``(owner, signature)``.

    ``tile`` is the power of two above the sizes of the tile, ``needed`` how many parts a
    set announces; sets that need none are skipped.
    """
    parts = np.where(needed > 0, tile * 2 // 5 + 1, 0)
    base = np.concatenate([[0], np.cumsum(parts)])
    use = needed[owner] > 0
    values, owner, weight = values[use], owner[use], weight[use]
    hashed = mix(values + np.uint64(0x632BE59BD9B4E019))
    part = base[owner] + ((hashed >> np.uint64(33)) % parts[owner].astype(np.uint64)).astype(np.int64)
    low = np.bincount(part, (hashed & np.uint64(0xFFFFFFFF)).astype(np.float64), base[-1])
    high = np.bincount(part, (hashed >> np.uint64(32)).astype(np.float64), base[-1])
    heavy = np.bincount(part, weight, base[-1]).astype(np.int64)
    holder = np.repeat(np.arange(len(parts)), parts)
    place = (np.arange(base[-1]) - base[holder]).astype(np.uint64)
    signature = mix(mix(low.astype(np.uint64) + (place << np.uint64(40))) + high.astype(np.uint64)
                    + tile[holder].astype(np.uint64))
    order = np.lexsort((signature, -heavy, holder))
    rank = np.arange(base[-1]) - base[holder]  # holders keep their places in the order
    chosen = order[rank < needed[holder]]
    return holder[chosen], signature[chosen]


def _set_classes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each whole set ``values[first[i]:first[i + 1]]``."""
    ends = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    return mix(ends[first[1:]] - ends[first[:-1]] + mix(np.diff(first))).view(np.int64)


def _bitmap(values: np.ndarray) -> bytes:
    """A set as bits, one per shingle hash; several may share a bit."""
    out = np.zeros(_BITMAP_BITS, dtype=np.uint8)
    out[(values & np.uint64(_BITMAP_BITS - 1)).astype(np.int64)] = 1
    return np.packbits(out).tobytes()


_PROFILE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("class", pa.int64()),
                      ("typical", pa.int64()), ("bitmap", pa.binary()),
                      ("parts", pa.list_(pa.int64()))])


def _profiles(docs: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """Per document: set size, class (a hash of the set), bitmap and announced parts.

    Of documents with equal sets, each task gives bitmap and parts for one only.
    """
    rarity = 48 - np.log2(np.maximum(counts, 1)).astype(np.int64)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids = batch.column(0)
            for rows, values, owner in shingle_sets(batch.column(1), width):
                total = rows.stop - rows.start
                first = np.searchsorted(owner, np.arange(total + 1))
                sizes = np.diff(first)
                group = _set_classes(values, first)
                weight = rarity[(values >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                common = np.bincount(owner, 48 - weight, total) / np.maximum(sizes, 1)
                new = np.zeros(total, dtype=bool)
                for at in np.flatnonzero(sizes):
                    if (key := int(group[at])) not in seen:
                        seen.add(key)
                        new[at] = True
                allowed = _allowed_difference(sizes, percent)
                own = 1 << np.frexp(sizes.astype(np.float64))[1].astype(np.int64)
                needed = np.where(new & (allowed > 0), allowed + 1, 0)
                above = np.where(sizes * 100 // percent >= own, needed, 0)
                found = [_announced_parts(values, owner, weight, own, needed),
                         _announced_parts(values, owner, weight, own * 2, above)]
                holder = np.concatenate([x[0] for x in found])
                order = np.argsort(holder, kind="stable")
                signatures = np.concatenate([x[1] for x in found])[order].view(np.int64)
                offsets = np.searchsorted(holder[order], np.arange(total + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    ids[rows.start:rows.stop], pa.array(sizes, pa.int64()), pa.array(group),
                    pa.array((common * 1000).astype(np.int64)),
                    pa.array([_bitmap(values[first[i]:first[i + 1]]) if new[i] else None
                              for i in range(total)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(signatures))], schema=_PROFILE)

    return docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n_shingles long, class long, typical long, bitmap binary, parts array<long>")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that never part a group of ``sig`` and ``tile``, and each row's group."""
    held: list[pa.RecordBatch] = []

    def grouped() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        sig, tile = table["sig"].to_numpy(), table["tile"].to_numpy()
        return table, np.cumsum(np.concatenate([[0], (sig[1:] != sig[:-1]) | (tile[1:] != tile[:-1])]))

    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        table, group = grouped()
        if group[-1]:
            cut = int(np.searchsorted(group, group[-1]))
            yield table.slice(0, cut), group[:cut]
            held = table.slice(cut).to_batches()
    if held:
        yield grouped()


def _possible_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of a group whose sizes and bitmaps allow a link and that are not yet joined.

    ``members``: sig, tile, side, class, joined, n_shingles, bitmap.  A tile with both sides
    compares them with each other, a tile of one side compares it with itself.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in _whole_groups(batches):
            side, ids, joined, sizes = (table[c].to_numpy() for c in ("side", "class", "joined", "n_shingles"))
            maps = np.frombuffer(b"".join(table["bitmap"].to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
            last = np.searchsorted(group, group, side="right") - 1
            both = np.maximum.reduceat(side, np.flatnonzero(np.diff(group, prepend=-1)))[group - group[0]] == 1
            left, step = np.arange(len(ids)), 0
            while len(left := left[left + step < last[left]]):
                step += 1
                right = left + step
                small, large = np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
                fit = ((joined[left] != joined[right]) & (100 * small >= percent * large)
                       & (~both[left] | (side[left] != side[right])))
                a, b = left[fit], right[fit]
                # a bit that only one map has stands for at least one shingle that the other lacks
                shared = np.minimum(sizes[a] - np.bitwise_count(maps[a] & ~maps[b]).sum(axis=1, dtype=np.int64),
                                    sizes[b] - np.bitwise_count(maps[b] & ~maps[a]).sum(axis=1, dtype=np.int64))
                fit = 100 * shared >= percent * (sizes[a] + sizes[b] - shared)
                if fit.any():
                    x, y = ids[a[fit]], ids[b[fit]]
                    yield pa.RecordBatch.from_pydict({"a": np.minimum(x, y), "b": np.maximum(x, y)})

    return (members.repartition("sig", "tile").sortWithinPartitions("sig", "tile")
            .select("sig", "tile", "side", "class", "joined", "n_shingles", "bitmap")
            .mapInArrow(compare, "a long, b long").distinct())


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sorted shingle arrays are alike enough, by exact intersection."""
    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (left, right))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(intersect, "a long, b long"))


def _set_arrays(docs: DataFrame, width: int) -> DataFrame:
    """``class, shingles`` of the texts that have the class they are listed with.

    Where doc_ids repeat, other texts may come along with the one that is wanted.
    """
    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values, owner in shingle_sets(batch.column(1), width):
                first = np.searchsorted(owner, np.arange(rows.stop - rows.start + 1))
                wanted = batch.column(0)[rows.start:rows.stop].to_numpy()
                at = np.flatnonzero(_set_classes(values, first) == wanted)
                yield pa.RecordBatch.from_pydict({
                    "class": wanted[at],
                    "shingles": pa.array([values[first[i]:first[i + 1]].tobytes() for i in at], pa.binary())})

    return docs.select("class", "text").mapInArrow(arrays, "class long, shingles binary")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS,
                          percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links, the document included.
    A text with fewer than ``width`` words counts as one shingle; a null, empty or blank one
    has none and links with nothing.  Other columns are ignored.  Rows with a null doc_id
    come back as their own (null) component.
    """
    docs = docs.select("doc_id", "text")
    profiles = saved(_profiles(docs, _frequencies(docs, width), width, percent), "shingle-profiles")
    classes = saved(profiles.where("n_shingles > 0 and doc_id is not null")
                    .groupBy("class").agg(F.min("doc_id").alias("first_doc")), "shingle-classes")

    # classes that announce an equal part; the sort of a large group spills to disk
    part = Window.partitionBy("sig")
    members = saved(
        profiles.select("class", "typical", F.explode("parts").alias("sig"))
        .withColumn("hub", F.max(F.struct("typical", "class")).over(part)["class"])
        .withColumn("low", F.min("class").over(part)).withColumn("high", F.max("class").over(part))
        .where("low <> high").select("sig", "class", "hub"), "shared-parts")

    wanted = members.select("class").distinct().join(classes, "class")
    sets = saved(_set_arrays(docs.join(wanted, F.col("doc_id") == F.col("first_doc")), width), "shingle-sets")
    hub_pairs = members.select(F.least("class", "hub").alias("a"), F.greatest("class", "hub").alias("b"))
    direct = saved(_linked(hub_pairs.where("a <> b").distinct(), sets, percent), "hub-links")

    # whoever the most typical members have joined need not be compared again
    groups = components(direct)
    joined = groups.select(F.col("node").alias("class"), F.col("component").alias("joined"))
    rest = (members.select("sig", "class").distinct().join(joined, "class", "left")
            .withColumn("joined", F.coalesce("joined", "class"))
            .withColumn("low", F.min("joined").over(part)).withColumn("high", F.max("joined").over(part))
            .withColumn("slots", F.ceil(F.count("*").over(part) / BLOCK_ROWS).cast("int"))
            .where("low <> high"))
    slot = F.pmod(F.xxhash64("class"), F.col("slots")).cast("int")
    tiles = (rest.withColumn("slot", slot).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
             .select("sig", "class", "joined", (F.least("slot", "other") * F.col("slots") + F.greatest("slot", "other")).alias("tile"),
                     (F.col("slot") > F.col("other")).cast("int").alias("side")))
    maps = profiles.where("bitmap is not null").groupBy("class").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("bitmap").alias("bitmap"))
    others = _linked(_possible_pairs(tiles.join(maps, "class"), percent), sets, percent)

    reached = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(others))
    return _smallest_documents(profiles, classes, reached)


def _smallest_documents(profiles: DataFrame, classes: DataFrame, reached: DataFrame) -> DataFrame:
    grouped = (classes.join(reached, F.col("class") == F.col("node"), "left")
               .withColumn("component", F.coalesce("component", "class")))
    lowest = grouped.groupBy("component").agg(F.min("first_doc").alias("lowest"))
    labels = grouped.join(lowest, "component").select("class", "lowest")
    return (profiles.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("class")).alias("class"))
            .join(labels, "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id")))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Group the near-duplicate documents of a table folder."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
