"""Tables that change in one step: data first, then one small file that makes it count.

New data goes to a fresh folder under the table.  A numbered file in ``_published`` then lists
the folders that make up the table, with anything else that must change together with them,
such as finished batches.  Readers follow the highest number.  A stop at any point leaves
either the old or the new contents; folders that no number lists are never read.  Older
versions stay on disk until a retention job removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from rxlake.sources import files

_LOG = "_published"


def current_state(spark: SparkSession, target: str) -> tuple[int, dict]:
    """Number and contents of the version that counts; ``(0, {})`` for a new table."""
    numbers = [int(name) for name in files.list_names(spark, f"{target}/{_LOG}") if name.isdigit()]
    if not numbers:
        return 0, {}
    return max(numbers), json.loads(files.read_text(spark, f"{target}/{_LOG}/{max(numbers):012d}"))


def publish(spark: SparkSession, target: str, after: int, state: dict) -> None:
    """Make ``state`` the contents after version ``after``; fails if another writer was faster."""
    draft = f"{target}/{_LOG}/.draft-{uuid.uuid4().hex}"
    files.write_text(spark, draft, json.dumps(state))
    files.rename(spark, draft, f"{target}/{_LOG}/{after + 1:012d}")


def write_folder(df: DataFrame, target: str, *partitions: str) -> str:
    """Write ``df`` to a new folder of the table, not part of it yet; returns its name."""
    name = f"data-{uuid.uuid4().hex}"
    df.write.partitionBy(*partitions).parquet(f"{target}/{name}")
    return name


def read_folders(spark: SparkSession, target: str, names: list[str]) -> DataFrame:
    return spark.read.parquet(*[f"{target}/{name}" for name in names])


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The table as last published."""
    number, state = current_state(spark, target)
    if not number:
        raise FileNotFoundError(f"nothing was published at {target}")
    return read_folders(spark, target, state["folders"])
