"""Full refresh: replace a table's contents so reruns never add rows.

The old contents count until the new ones are written completely and published in one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rxlake.sources import files, versions


def write_parquet_atomically(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder ``path``; no partial folder is visible on failure."""
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}.__writing-{uuid.uuid4().hex[:8]}"
    try:
        df.write.mode("errorifexists").parquet(staging)
    except Exception:
        files.remove_own(spark, staging)
        raise
    files.rename(spark, staging, path)


def full_refresh(df: DataFrame, target: str) -> DataFrame:
    """Replace the table at ``target`` with ``df`` and return it read back.

    Other readers use ``versions.read_current``.
    """
    spark, target = df.sparkSession, target.rstrip("/")
    number, _ = versions.current_state(spark, target)
    versions.publish(spark, target, number, {"folders": [versions.write_folder(df, target)]})
    return versions.read_current(spark, target)


def jdbc_refresh(df: DataFrame, url: str, table: str, properties: dict[str, str],
                 validate=None) -> None:
    """Truncate and reload an existing warehouse table, keeping its definition.

    ``validate(df)`` runs first and must raise on bad input, so a failing input never
    touches the target.  ``truncate=true`` keeps the table's columns and types.
    """
    if validate is not None:
        validate(df)
    (df.write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=properties))
