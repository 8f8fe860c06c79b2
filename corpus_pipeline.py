"""From raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

Each stage takes the documents its predecessor kept and is written as a table before the next
one begins, so a lost executor costs at most the stage in flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.llm.byte_pairs import encode_documents
from rxlake.llm.line_runs import without_repeated_lines
from rxlake.llm.mixing import mix_order
from rxlake.llm.ngram_join import near_duplicate_groups
from rxlake.llm.storage import saved
from rxlake.llm.toxicity import score_toxicity, train
from rxlake.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, judged by a model of the folder's labels."""
    model = train(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).where("score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines that stand earlier; documents of which nothing is left go."""
    cleaned = without_repeated_lines(docs).where("n_removed = 0 or n_removed < n_lines")
    changed = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    surplus = near_duplicate_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights, in the order in which the mix takes them.

    The mix takes words; here a use of a document counts if at least half of it is taken.
    """
    uses = mix_order(docs).where("2 * words >= length").select("slot", "doc_id")
    return (docs.join(uses, "doc_id").repartitionByRange("slot").sortWithinPartitions("slot")
            .select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of every document."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "corpus")
    return docs
