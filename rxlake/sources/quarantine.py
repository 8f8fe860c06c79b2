"""Landing a feed so that the table keeps its declared rules; every other row is quarantined.

A row lands if its key is complete, its text fits, and no other row disagrees with it about the
same key.  Of rows that are repeated unchanged one lands.  All others go to a second table with the
reason, so nothing is lost and the sender can be asked.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.session import new_run_folder
from rxlake.sources import versions
from rxlake.sources.audit import append_audit
from rxlake.sources.landing import SALES_LANDING, Declared, conform, over_length, write_counted
from rxlake.tables import Tables

SALES_KEY = ("patient_id", "txn_date", "drug_name")
#: Copies of one row that a task makes at a time.
_COPIES = 1000


def with_reasons(rows: DataFrame, spec: Sequence[Declared], key: Sequence[str] = SALES_KEY) -> DataFrame:
    """Every row with the first ``reason`` that keeps it out, null for rows that may land.

    Equal rows are counted instead of numbered, and copies are made again at the end, so a row
    that is repeated a billion times is one row until then.
    """
    columns = rows.columns
    incomplete = reduce(lambda a, b: a | b, [F.col(name).isNull() for name in key])
    long = reduce(lambda a, b: a | b, [F.coalesce(cond, F.lit(False)) for _, cond in over_length(spec)], F.lit(False))
    checked = rows.withColumn("reason", F.when(incomplete, "missing_key").when(long, "too_long"))
    different = checked.where("reason is null").groupBy(*columns).agg(F.count("*").alias("copies"))
    kinds = different.groupBy(*key).agg(F.count("*").alias("kinds"))
    batch = F.explode(F.expr(f"sequence(0L, (copies - 1) div {_COPIES})"))
    copy = F.explode(F.expr(f"sequence(batch * {_COPIES}, least(copies, (batch + 1) * {_COPIES}) - 1)"))
    compared = (different.join(kinds, list(key)).withColumn("batch", batch).withColumn("copy", copy)
                .withColumn("reason", F.when(F.col("kinds") > 1, "conflicting_key").when(F.col("copy") > 0, "repeated_row")))
    return checked.where("reason is not null").unionByName(compared.select(*columns, "reason"))


def quarantine_load(feed: DataFrame, spec: Sequence[Declared], key: Sequence[str], root: str, load_id: int,
                    file_name: str, load_time: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace the tables ``<root>/landed`` and ``<root>/quarantine`` by what ``feed`` holds.

    Both are logged in ``<root>/loads`` with the rows that were written.  Returns both tables.
    """
    spark = feed.sparkSession
    load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    staged = new_run_folder(spark, "classified-feed")
    with_reasons(conform(feed, spec, load_time), spec, key).write.parquet(staged)
    rows = spark.read.parquet(staged)
    tables, log = [], []
    for name, some in (("landed", rows.where("reason is null").drop("reason")), ("quarantine", rows.where("reason is not null"))):
        target = f"{root}/{name}"
        folder, counts = write_counted(some, target, {"rows": F.count("*")})
        tables.append((target, folder))
        log.append((load_id, f"{file_name}: {name}", load_time, counts["rows"], "LOADED"))
    for target, folder in tables:
        versions.publish(spark, target, versions.current_state(spark, target)[0], {"folders": [folder]})
    append_audit(spark.createDataFrame(log, "load_id long, file_name string, load_date timestamp_ntz, row_count long, "
                                            "status string"), f"{root}/loads")
    landed, quarantined = (versions.read_current(spark, target) for target, _ in tables)
    return landed, quarantined


def sales_quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """Land the sales feed or quarantine it; returns both tables' rows with their reasons."""
    landed, quarantined = quarantine_load(Tables(spark, folder).rx_sales_raw, SALES_LANDING, SALES_KEY,
                                          new_run_folder(spark, "sales-quarantine"), 1, "rx_sales_raw.parquet")
    return landed.withColumn("reason", F.lit(None).cast("string")).unionByName(quarantined)


QUARANTINE_SQL = """
WITH checked AS (
  SELECT *, CASE WHEN patient_id IS NULL OR drug_name IS NULL OR txn_date IS NULL THEN 'missing_key'
                 WHEN length(patient_id) > 50 OR length(drug_name) > 100 OR length(npi) > 20 OR length(region) > 50
                 THEN 'too_long' END AS early
  FROM rx_sales_raw),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY early, patient_id, txn_date, drug_name) AS nth,
         count(DISTINCT (trx, nrx, cbnrx, sales_value, npi, region)) OVER (PARTITION BY early, patient_id, txn_date, drug_name) AS kinds
  FROM checked)
SELECT * EXCLUDE (early, nth, kinds),
       CASE WHEN early IS NOT NULL THEN early WHEN kinds > 1 THEN 'conflicting_key' WHEN nth > 1 THEN 'repeated_row' END AS reason
FROM numbered"""
