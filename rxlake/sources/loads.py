"""The patient and provider file load: stage, validate, full refresh, audit.

Files with any unparseable value are rejected whole; the other files replace the target
table's contents.  The target is swapped only after all accepted rows are written, so a
failed run keeps the old contents.  One audit row per file is appended.
"""

from __future__ import annotations

import datetime as dt
import warnings
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.sources.audit import append_audit, file_outcomes
from rxlake.sources.patient_files import (PATIENT_HCP_FIELDS, read_lines_by_position,
                                          typed_with_check)
from rxlake.sources.refresh import full_refresh, write_parquet_atomically


class RejectedFilesError(RuntimeError):
    """Raised when a load rejected one or more files."""


@dataclass
class LoadResult:
    table: DataFrame
    audit: DataFrame
    rejected: list[str] = field(default_factory=list)

    def raise_if_rejected(self) -> None:
        if self.rejected:
            raise RejectedFilesError(f"{len(self.rejected)} file(s) rejected: "
                                     + ", ".join(self.rejected))


def load_patient_files(spark: SparkSession, source: str, target: str, audit_path: str,
                       staging: str, first_load_id: int, load_time: dt.datetime,
                       raise_on_reject: bool = False) -> LoadResult:
    """Load the headed CSV files under ``source`` into the Parquet table ``target``."""
    lines = typed_with_check(read_lines_by_position(spark, source))
    # Stage the parsed lines once; validation and the load both read the staged copy.
    write_parquet_atomically(lines, staging)
    staged = spark.read.parquet(staging)
    outcomes = file_outcomes(staged, first_load_id, load_time)
    write_parquet_atomically(outcomes, f"{staging}.__outcomes")
    outcomes = spark.read.parquet(f"{staging}.__outcomes")
    accepted = staged.join(outcomes.filter(F.col("status") == "LOADED")
                           .select(F.col("file_name").alias("source_file")),
                           "source_file", "left_semi")
    table = full_refresh(accepted.select(*PATIENT_HCP_FIELDS), target)
    append_audit(outcomes, audit_path)
    # The rejected list is one name per file: bounded by the number of files in the load.
    rejected = [r.file_name for r in
                outcomes.filter(F.col("status") == "FAILED").select("file_name").collect()]
    result = LoadResult(table, spark.read.parquet(audit_path), rejected)
    if raise_on_reject:
        result.raise_if_rejected()
    if rejected:
        warnings.warn("rejected files: " + ", ".join(rejected), stacklevel=2)
    return result
