"""Mixing sources to target weights with an evenly spread schedule.

The mix is a sequence of slots, each filled by one block of words.  Slot ``i`` takes the
source under the point ``frac(i * golden ratio)`` of the cumulative target weights, so every
stretch of the mix holds all sources in proportion, with none of the clumps of random draws.
A source's documents are shuffled by hash and laid end to end; its slots take blocks of equal
length in that order and begin again when the documents are used up.  The last block is cut,
or a closing slot added, so that each source gives exactly its target, however long a block is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxlake.llm.storage import saved
from rxlake.tables import read_table

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (1, 2, 3)
#: How often a source may be used in full.
MAX_PASSES = 3
#: Length of the schedule at most; a block is the corpus divided by it.  Fixing this keeps
#: the schedule's cost and its relative resolution the same for every corpus.
SLOTS = 1 << 20

_GOLDEN = 0.6180339887498949
_CELLS = 4096
_SHUFFLE_BITS = 10
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Words the mix wants of each source: ``source, source_size, target``.

    ``sizes``: one row per source with its ``source_size``.  All words of the corpus are
    shared out by weight, no source above ``max_passes`` times its size; what a full source
    cannot take goes to the others by weight.
    """
    every = Window.partitionBy()
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.element_at(
        listed, (F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1).cast("int")))
    # the sources that fill up first come first; the level is the words per weight of the rest
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = (filling.rowsBetween(Window.unboundedPreceding, -1),
                     filling.rowsBetween(0, Window.unboundedFollowing))
    levels = (weighed.withColumn("limit", F.col("source_size") * F.lit(float(max_passes)))
              .withColumn("level", (F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                          / F.sum("weight").over(after)))
    # filling a source up raises the level for the rest as long as it lay above that source's limit
    return (levels.withColumn("common", F.max("level").over(every))
            .select("source", "source_size",
                    F.least(F.col("limit"), F.col("common") * F.col("weight")).alias("target")))


def schedule(targets: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The mix in order: ``slot, source, nth, block_words, first_word, words``.

    A slot takes ``words`` words of its source from ``first_word`` on, counted in the source's
    shuffled order and going on from its beginning at the end.  The words of a source's slots
    add up to its target, rounded; ``nth`` numbers them from 0.  What the evenly spread slots leave of it, a few blocks at
    most, comes in one closing slot per source at the end of the mix.
    """
    every = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    spans = (targets.where("target > 0")
             .withColumn("total", F.sum("target").over(every))
             .withColumn("high", F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, 0)) / F.col("total"))
             .withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(0.0)))
             .withColumn("high", F.when(F.lead("high").over(order).isNull(), F.lit(1.0)).otherwise(F.col("high")))
             .withColumn("block_words", F.greatest(F.lit(1), F.ceil(F.col("total") / slots)))
             .withColumn("length", F.ceil(F.col("total") / F.col("block_words")))
             .withColumn("closing_slot", F.col("length") + F.row_number().over(order) - 1))
    by_cell = spans.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * _CELLS), F.least(F.floor(F.col("high") * _CELLS), F.lit(_CELLS - 1)))))
    points = (targets.sparkSession.range(slots)
              .select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * _GOLDEN % 1.0).alias("point"))
              .withColumn("cell", F.floor(F.col("point") * _CELLS)))
    columns = ["source", "source_size", "target", "block_words", "closing_slot"]
    spread = points.join(by_cell, "cell").where("slot < length and point >= low and point < high").select("slot", *columns)
    own = Window.partitionBy("source").orderBy("slot")
    left = F.round("target").cast("long") - F.col("begin")
    return (spread.union(spans.select(F.col("closing_slot").alias("slot"), *columns))
            .withColumn("nth", F.row_number().over(own) - 1).withColumn("begin", F.col("nth") * F.col("block_words"))
            .withColumn("words", F.when(F.col("slot") == F.col("closing_slot"), left)
                        .otherwise(F.least(F.col("block_words"), left)))
            .where("words > 0")
            .select("slot", "source", "nth", "block_words", F.expr("begin % source_size").alias("first_word"), "words"))


def _laid_out(docs: DataFrame) -> DataFrame:
    """Adds ``start``: the words of the same source that come before in its shuffled order."""
    shuffled = (docs.withColumn("place", F.xxhash64("doc_id", F.lit(17)))
                .withColumn("cell", F.shiftrightunsigned("place", 64 - _SHUFFLE_BITS)))
    by_cell = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (shuffled.groupBy("source", "cell").agg(F.sum("size").alias("words"))
             .withColumn("cell_start", F.coalesce(F.sum("words").over(by_cell), F.lit(0)))
             .select(F.col("source").alias("of"), F.col("cell").alias("at"), "cell_start"))
    inside = (Window.partitionBy("source", "cell").orderBy("place", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (shuffled.withColumn("inner", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(cells, F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("at")))
            .withColumn("start", F.col("cell_start") + F.col("inner")))


def _scheduled(docs: DataFrame, weights: Sequence[int], max_passes: int, slots: int) -> tuple[DataFrame, DataFrame]:
    """Documents laid out with what their source gives, and the slots of the mix."""
    sized = saved(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                   weights, max_passes), "source-targets")
    mix = saved(schedule(targets, slots), "mix-schedule")
    drawn = mix.groupBy(F.col("source").alias("drawn")).agg(
        F.sum("words").alias("words"), F.max("nth").alias("last"), F.max("block_words").alias("block_words"))
    # one row per source, saved so that Spark knows how small it is
    sources = saved(targets.join(drawn, F.col("source").eqNullSafe(F.col("drawn")), "left").select(
        F.col("source").alias("named"), "source_size", "target", "last", "block_words",
        F.coalesce("words", F.lit(0)).alias("words")), "source-words")
    return _laid_out(sized).join(sources, F.col("source").eqNullSafe(F.col("named"))), mix


def mix_order(docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_passes: int = MAX_PASSES,
              slots: int = SLOTS) -> DataFrame:
    """The mix itself: ``slot, doc_id, copy, words, length`` for each time a document is taken.

    In the order of ``slot`` all sources run evenly side by side.  ``slot`` is where the document
    begins, ``copy`` counts its earlier uses, and ``words`` is its whole ``length`` but in a source's last
    pass, which may end within a document.
    """
    laid, mix = _scheduled(docs, weights, max_passes, slots)
    begin = F.col("start") + F.col("copy") * F.col("source_size")
    uses = (laid.where("size > 0").withColumn("copy", F.explode(F.expr(f"sequence(0, {max_passes - 1})")))
            .withColumn("taken", F.least(F.col("size"), F.col("words") - begin)).where("taken > 0")
            .withColumn("block", F.least(F.floor(begin / F.col("block_words")), F.col("last"))))
    blocks = mix.select("slot", F.col("source").alias("of_source"), "nth")
    return (uses.join(blocks, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("nth")))
            .select("slot", "doc_id", "copy", F.col("taken").cast("long").alias("words"), F.col("size").alias("length")))


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_passes: int = MAX_PASSES,
                slots: int = SLOTS) -> DataFrame:
    """How many words the mix takes of each row of ``docs(doc_id, source, text)``.

    Returns ``doc_id, size, source_size, target, taken, first_slot``: the place in the mix where the
    document first begins, null if it is left out.  ``taken`` counts repeats and is at most
    ``max_passes`` times ``size``; it does not depend on how the rows are partitioned.  Null and empty
    texts have size 0; a null source is a source of its own.  Where doc_ids repeat, their order within
    the source is arbitrary.
    """
    laid, mix = _scheduled(docs, weights, max_passes, slots)
    # a source's slots follow one another through its words: whole passes, then the first words
    passes, rest = F.expr("words div greatest(source_size, 1)"), F.expr("words % greatest(source_size, 1)")
    begun = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    taken = F.coalesce(passes * F.col("size") + begun, F.lit(0)).cast("long")
    block = F.when(F.col("taken") > 0, F.least(F.floor(F.col("start") / F.col("block_words")), F.col("last")))
    blocks = mix.select(F.col("slot").alias("first_slot"), F.col("source").alias("of_source"), "nth")
    return (laid.withColumn("taken", taken).withColumn("block", block)
            .join(blocks, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("nth")), "left")
            .select("doc_id", "size", "source_size", "target", "taken", "first_slot"))


def mixed_documents(spark, folder: str) -> DataFrame:
    """Mix the documents of a table folder."""
    return mix_sources(read_table(spark, folder, "documents"))
