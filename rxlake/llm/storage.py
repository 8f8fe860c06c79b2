"""Tables written in the middle of a job, so that a lost executor never costs the steps before."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rxlake.session import new_run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: cuts lineage, keeps every row."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
