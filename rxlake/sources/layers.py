"""Saving workload layers as Parquet tables under one run folder.

Each saved layer is read back for the steps that follow, so later steps start from the
written table instead of recomputing (or re-shuffling) its lineage, and a lost executor
only costs the step in flight.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rxlake.session import new_run_folder
from rxlake.sources import versions
from rxlake.sources.refresh import full_refresh
from rxlake.sources.versions import read_current


class LayerStore:
    """Tables ``<root>/<layer>/<name>``; ``save`` replaces a table and returns it read back."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_name: str = "run"):
        self.spark = spark
        self.root = (root or new_run_folder(spark, run_name)).rstrip("/")
        self.saved: dict[str, str] = {}
        self._catalog_names: list[str] = []

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def save(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        path = self.path(layer, name)
        out = full_refresh(df, path)
        self.saved[f"{layer}.{name}"] = path
        return out

    def save_by(self, df: DataFrame, layer: str, name: str, key: str) -> DataFrame:
        """Save a table in buckets of ``key``, so that later steps group and join by it without a shuffle.

        Only Spark's catalog knows the buckets: the returned table is registered there under a
        name of its own until ``forget_buckets``.  ``read`` returns the same rows as a plain table.
        """
        path, folder = self.path(layer, name), f"data-{uuid.uuid4().hex}"
        number, _ = versions.current_state(self.spark, path)
        table = f"{name}_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self._catalog_names.append(table)
        (df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", f"{path}/{folder}")
         .saveAsTable(table, format="parquet"))
        versions.publish(self.spark, path, number, {"folders": [folder]})
        self.saved[f"{layer}.{name}"] = path
        return self.spark.table(table)

    def forget_buckets(self) -> None:
        """Take this run's bucketed tables out of the catalog; their files stay."""
        while self._catalog_names:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._catalog_names.pop()}")

    def read(self, layer: str, name: str) -> DataFrame:
        return read_current(self.spark, self.path(layer, name))
