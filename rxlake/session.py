"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write (layers, staging folders, stream checkpoints) put their output under the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting must name a shared
file system; the library never falls back to a machine-local folder there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "rxlake") -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    partitions = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written layers.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a local-mode
    session without either gets a fresh temporary folder, which is then set as its
    checkpoint folder so later calls agree.
    """
    root = spark.conf.get(_ROOT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{_ROOT_KEY} is not set; point it at a shared folder (HDFS, object store) "
            "so written layers and stream checkpoints survive executor loss")
    root = tempfile.mkdtemp(prefix="rxlake-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared root (not created yet)."""
    return f"{shared_root(spark)}/rxlake/{name}-{uuid.uuid4().hex[:12]}"
