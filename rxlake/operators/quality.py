"""Data-quality checks.  Each returns a DataFrame of offending rows, keys or counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.functions.numbers import round_ratio_half_up
from rxlake.operators.joins import attach_null_safe


def null_profile(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """field, null_count, pct_null for each listed field that has nulls.

    One aggregate counts every field's nulls in a single scan; ``pct_null`` is the field's
    share of all nulls found, rounded half up to 2 places.
    """
    counts = df.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in fields])
    total = sum((F.col(f) for f in fields[1:]), F.col(fields[0]))
    stacked = counts.select(
        total.alias("__total"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("null_count"))
                            for f in fields])).alias("__f"))
    return (stacked.select("__f.field", "__f.null_count", "__total")
            .filter(F.col("null_count") > 0)
            .select("field", "null_count",
                    round_ratio_half_up(F.col("null_count"), F.col("__total"), 2, 100)
                    .cast("decimal(5,2)").alias("pct_null")))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str) -> DataFrame:
    """Keys held by more than one row (nulls group together), with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def any_negative(cols: Sequence[str]) -> Column:
    """True when any listed column is below 0 (a null is not negative)."""
    conds = [F.coalesce(F.col(c) < 0, F.lit(False)) for c in cols]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def zscore_outliers(df: DataFrame, group: str, value: str, threshold: float = 3.0,
                    score_name: str = "z_score") -> DataFrame:
    """Rows whose value lies strictly more than ``threshold`` sample deviations from its
    group's mean, with the score.  Groups with a null or zero deviation flag nothing.

    Mean and deviation come from a grouped aggregate (partial aggregation before the
    shuffle), joined back null-safely, so a large group never sits in one window task.
    The mean is exact (decimal sum over count) before converting to double.
    """
    stats = df.groupBy(group).agg(
        (F.sum(F.col(value)).cast("double") / F.count(F.col(value))).alias("__mean"),
        F.stddev_samp(F.col(value).cast("double")).alias("__sd"))
    scored = attach_null_safe(df, stats, [group]).withColumn(
        score_name, F.try_divide(F.col(value).cast("double") - F.col("__mean"), F.col("__sd")))
    return (scored.filter((F.col("__sd") > 0) & (F.abs(F.col(score_name)) > threshold))
            .drop("__mean", "__sd"))


def thin_groups(df: DataFrame, group: str, min_rows: int, count_name: str) -> DataFrame:
    """Groups (null included) holding fewer than ``min_rows`` rows."""
    return (df.groupBy(group).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) < min_rows))
