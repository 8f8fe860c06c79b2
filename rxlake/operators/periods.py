"""Period metrics over per-key monthly series: rolling means, running totals, growth.

These windows run on already-aggregated rows (one per key and period), never on detail rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling_mean(value: str, keys: Sequence[str], order: Column, rows: int) -> Column:
    """Mean of ``value`` over this row and up to ``rows - 1`` preceding rows (nulls ignored).

    Summed exactly in the value's own type, divided once as a double.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(rows - 1), 0)
    return F.try_divide(F.sum(value).over(w).cast("double"),
                        F.count(value).over(w).cast("double"))


def running_total(value: str, keys: Sequence[str], order: Column) -> Column:
    """Running sum of ``value`` within ``keys`` in ``order``."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(value).over(w)


def group_total(value: str, keys: Sequence[str]) -> Column:
    """Sum of ``value`` over the whole ``keys`` partition."""
    return F.sum(value).over(Window.partitionBy(*keys))


def growth_vs_previous(value: str, keys: Sequence[str], order: Column) -> Column:
    """(value - previous row's value) / previous row's value; null if missing or 0."""
    prev = F.lag(value).over(Window.partitionBy(*keys).orderBy(order))
    return F.try_divide((F.col(value) - prev).cast("double"), prev.cast("double"))


