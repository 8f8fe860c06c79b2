"""Latest version per key, nth-highest distinct value, and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.operators.joins import attach_null_safe


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, columns unchanged.

    A ranked window filtered to rank 1.  Spark plans it with a partial group limit before
    the shuffle (``WindowGroupLimit``), so each task forwards at most one row per key and a
    key holding a large share of the rows is reduced map-side, not in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*[o.desc() for o in order])
    return (df.withColumn("__rank", F.row_number().over(w))
            .filter(F.col("__rank") == 1).drop("__rank"))


def nth_highest_distinct(df: DataFrame, group: str, value: str, n: int) -> DataFrame:
    """Rows whose ``value`` is the group's nth highest distinct value (nulls rank last).

    Distinct (group, value) pairs are ranked, not the detail rows, so the window sees at
    most one row per distinct value; the chosen pairs are joined back null-safely.
    """
    distinct_vals = df.select(group, value).distinct()
    w = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_last())
    chosen = (distinct_vals.withColumn("__rank", F.dense_rank().over(w))
              .filter(F.col("__rank") == n).drop("__rank"))
    return attach_null_safe(df, chosen.withColumn("__hit", F.lit(True)), [group, value]) \
        .filter(F.col("__hit")).drop("__hit")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a top-k report; the limit is the feature)."""
    return df.orderBy(*order).limit(k)
