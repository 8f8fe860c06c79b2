"""Reading large delimited files with several tasks each, without losing count of their lines.

Spark splits a text file into blocks anywhere between two lines.  A task knows neither how many
lines come before its block nor whether the block begins inside a quoted field that holds a line
break.  Both follow from two sums per block, so files of any size are read in parallel:

1. Within each block a running count says which record a line belongs to, for a block that begins
   between two records and for one that begins inside quotes.
2. Each block's quotes and records are added up over the earlier blocks of the file, which tells
   which case holds and where counting starts.
3. Records of several lines, which are rare, are put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlake.session import new_run_folder

_BLOCK = ["source_file", "block"]


def _numbered_in_blocks(lines: DataFrame) -> DataFrame:
    """Adds to each line ``quotes`` (before it in its block, odd or even), ``odd`` (its own) and the
    records begun up to it: ``outside`` if the block begins between records, else ``inside``."""
    earlier = Window.partitionBy(*_BLOCK).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*_BLOCK).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    marks = F.length("line") - F.length(F.replace("line", F.lit('"')))
    counted = lines.withColumn("odd", marks % 2).withColumn(
        "quotes", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    filled = ~F.col("line").isin("", "\r")

    def begun(quotes: int) -> Column:
        return F.count_if(filled & (F.col("quotes") == quotes)).over(so_far)

    return counted.withColumns({"outside": begun(0), "inside": begun(1)})


def _block_starts(numbered: DataFrame) -> DataFrame:
    """Per block whether it begins inside quotes, and the file's records begun before it."""
    before = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (numbered.groupBy(*_BLOCK).agg(F.sum("odd").alias("odd"), F.max("outside").alias("outside"),
                                          F.max("inside").alias("inside"))
            .withColumn("opened", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
            .withColumn("records", F.when(F.col("opened") == 0, F.col("outside")).otherwise(F.col("inside")))
            .select(*_BLOCK, "opened", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("earlier")))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``source_file, line_no, record`` for every record of the text files under ``path``.

    A record is a line, or several if a quoted field holds line breaks.  ``line_no`` counts a file's
    records from 1; blank lines between records are skipped.  A quote that is never closed joins the
    rest of its file to one record.
    """
    text = (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")))
    staged = new_run_folder(spark, "text-lines")
    _numbered_in_blocks(text).write.parquet(staged)
    numbered = spark.read.parquet(staged)
    placed = (numbered.join(_block_starts(numbered), _BLOCK)
              .withColumn("begins", F.col("quotes") == F.col("opened"))
              .withColumn("line_no", F.col("earlier") + F.when(F.col("opened") == 0, F.col("outside")).otherwise(F.col("inside"))))
    blank = F.col("begins") & F.col("line").isin("", "\r")
    whole = F.col("begins") & (F.col("odd") == 0)
    parts = (placed.where(~whole).groupBy("source_file", "line_no")
             .agg(F.sort_array(F.collect_list(F.struct("block", "at", "line"))).alias("parts"))
             .select("source_file", "line_no", F.array_join("parts.line", "\n").alias("line")))
    return (placed.where(whole & ~blank).select("source_file", "line_no", "line").unionByName(parts)
            .select("source_file", F.col("line_no").cast("int"), F.regexp_replace("line", "\r$", "").alias("record")))
