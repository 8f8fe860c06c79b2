"""Merging arriving claim versions into a table of each claim's latest, or of all versions.

Claims are spread over buckets by a hash of claim_id, each in a folder of its own and of about the
same size however large the table is, so a batch rewrites little beside its own claims.  A batch
rewrites the buckets it touches and then publishes, in one step, the folder of every bucket
together with the batches merged so far.  A stop at any point so leaves the table as it was
before the batch, and a restart resumes after the last merged batch.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlake.plans.claims import BRONZE_COLUMNS, latest_versions, stage
from rxlake.session import new_run_folder
from rxlake.sources import versions
from rxlake.sources.incremental import in_range
from rxlake.tables import Tables


#: Claims of a bucket on average, when the table is begun.
BUCKET_CLAIMS = 50_000


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("claim_id"), F.lit(buckets)).cast("int")


def version_history(staged: DataFrame) -> DataFrame:
    """Every version of each claim, numbered, with the day the next one replaced it.

    Versions follow one another by claim_date, then record_id.  A row that arrives twice is
    one version; one replaced on its own date was never current for a day.
    """
    versions_of = Window.partitionBy("claim_id").orderBy("claim_date", "record_id")
    following = F.lead("record_id").over(versions_of)
    return staged.dropDuplicates(["claim_id", "record_id"]).withColumns({
        "version_no": F.row_number().over(versions_of), "valid_to": F.lead("claim_date").over(versions_of),
        "is_current": following.isNull().cast("int")})


def merge_batch(batch: DataFrame, target: str, buckets: int, number: int | None = None,
                settle: Callable[[DataFrame], DataFrame] = latest_versions) -> None:
    """Merge staged ``batch`` rows into ``target``; ``settle`` says what a bucket's rows become.

    By default the latest version per claim stays.  ``number`` marks the batch as merged.  The number of buckets is fixed by the first merge.
    """
    spark = batch.sparkSession
    version, state = versions.current_state(spark, target)
    state = state or {"buckets": buckets, "folder_of": {}, "merged": []}
    keyed = batch.select(*BRONZE_COLUMNS).withColumn("bucket", _bucket(state["buckets"]))
    # at most one value per bucket comes back
    touched = [r["bucket"] for r in keyed.select("bucket").distinct().collect()]
    if touched:
        old = [state["folder_of"][str(b)] for b in touched if str(b) in state["folder_of"]]
        pieces = keyed
        if old:
            current = versions.read_folders(spark, target, old).select(*BRONZE_COLUMNS)
            pieces = current.withColumn("bucket", _bucket(state["buckets"])).unionByName(keyed)
        merged = settle(pieces)
        folder = f"data-{uuid.uuid4().hex}"
        merged.write.partitionBy("bucket").parquet(f"{target}/{folder}")
        state["folder_of"] |= {str(b): f"{folder}/bucket={b}" for b in touched}
    if number is not None:
        state["merged"].append(number)
    versions.publish(spark, target, version, state)


def read_claims(spark: SparkSession, target: str) -> DataFrame | None:
    """The claims merged so far, as ``settle`` left them; None before the first."""
    folders = sorted(versions.current_state(spark, target)[1].get("folder_of", {}).values())
    return versions.read_folders(spark, target, folders).drop("bucket") if folders else None


def upsert_in_batches(bronze: DataFrame, target: str, batch_count: int = 4,
                      buckets: int | None = None,
                      settle: Callable[[DataFrame], DataFrame] = latest_versions) -> DataFrame:
    """Merge ``bronze`` into ``target`` in record_id order, ``batch_count`` fixed-width
    record_id ranges; rows lacking claim_date or quantity are ignored.

    ``buckets``: by default as many as ``bronze`` fills with ``BUCKET_CLAIMS`` each."""
    spark = bronze.sparkSession
    bounds = bronze.agg(F.min("record_id").alias("lo"), F.max("record_id").alias("hi"), F.count("*").alias("rows")).first()
    buckets = buckets or bounds["rows"] // BUCKET_CLAIMS + 1
    if bounds["lo"] is not None:
        width = max(1, math.ceil((bounds["hi"] - bounds["lo"] + 1) / batch_count))
        done = versions.current_state(spark, target)[1].get("merged", [])
        for i in range(batch_count):
            if i not in done:
                lo = bounds["lo"] + i * width
                batch = stage(bronze.filter(in_range("record_id", lo, lo + width - 1, True)))
                merge_batch(batch, target, buckets, i, settle)
    claims = read_claims(spark, target)
    if claims is None:
        return settle(bronze.limit(0).select(*BRONZE_COLUMNS, _bucket(buckets).alias("bucket"))).drop("bucket")
    return claims


def claims_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge claims_bronze into a fresh claims table in record_id batches."""
    root = new_run_folder(spark, "claims-upsert")
    return upsert_in_batches(Tables(spark, folder).claims_bronze, f"{root}/claims")


def claims_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history of all claim versions in a fresh table, in record_id batches."""
    root = new_run_folder(spark, "claims-history")
    return upsert_in_batches(Tables(spark, folder).claims_bronze, f"{root}/claims", settle=version_history)


# DuckDB reference SQL: the merged table equals deduplicating the staged rows at once.
LATEST_CLAIMS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY claim_date DESC, record_id DESC) AS rn
  FROM claims_bronze WHERE claim_date IS NOT NULL AND quantity IS NOT NULL)
WHERE rn = 1"""

VERSION_HISTORY_SQL = """
SELECT *, row_number() OVER versions_of AS version_no, lead(claim_date) OVER versions_of AS valid_to,
       (row_number() OVER versions_of = count(*) OVER (PARTITION BY claim_id))::INT AS is_current
FROM claims_bronze WHERE claim_date IS NOT NULL AND quantity IS NOT NULL
WINDOW versions_of AS (PARTITION BY claim_id ORDER BY claim_date, record_id)"""
