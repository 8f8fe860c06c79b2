"""Therapy KPIs from a saved layer with one row per month, drug, provider state and patient.

The layer is small beside the claims and can be added up: over states, quarters and years, and
with what a later load brings.  So wider patient counts stay exact without reading claims again,
and a load changes only the months that it touches.

A load touches the months of its claims.  It also touches the month from which it takes a new
start: a late claim that precedes a patient's first one moves the start to its own month.  The
first claim of every patient and drug is therefore kept beside the layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.functions.numbers import ratio
from rxlake.plans.therapy import clean_claims, with_state
from rxlake.session import new_run_folder
from rxlake.sources import versions
from rxlake.sources.refresh import full_refresh
from rxlake.tables import Tables

_GROUP = ["year", "month", "drug_name", "state"]
_CELL = [*_GROUP, "patient_id"]
_PAIR = ["patient_id", "drug_name"]
#: Folders of first claims that are read side by side before they are folded into one.
_MOST_FOLDERS = 8


def patient_months(raw: DataFrame, drug_master: DataFrame, geography: DataFrame) -> DataFrame:
    """Year, month, drug, state and patient of usable claims, with ``claims`` and their ``first`` one.

    Drugs are named by exact package code, none giving a null name; nulls are groups of their own.
    """
    names = drug_master.select(F.col("ndc_code").alias("drug_ndc"), "drug_name").distinct()
    facts = with_state(clean_claims(raw).join(names, "drug_ndc", "left"), geography)
    return (facts.withColumns({"year": F.year("fill_date"), "month": F.month("fill_date")}).groupBy(*_CELL)
            .agg(F.count("*").alias("claims"),
                 F.min(F.struct("fill_date", "claim_id", "created_at", "provider_id")).alias("first")))


def _period() -> Column:
    return F.coalesce(F.format_string("%04d-%02d", "year", "month"), F.lit("none"))


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    out = F.lit(True)
    for key in keys:
        out = out & left[key].eqNullSafe(right[key])
    return out


def _first_claims(spark: SparkSession, target: str, folders: list[str]) -> DataFrame:
    """The first claim of each patient and drug so far, with its month and state."""
    log = versions.read_folders(spark, target, folders)
    return log.groupBy(*_PAIR).agg(F.min("first").alias("first"), F.min_by("place", "first").alias("place"))


def _kpis(cells: DataFrame) -> DataFrame:
    refills = F.col("total_claims") - F.col("new_patient_starts")
    return (cells.groupBy(*_GROUP)
            .agg(F.sum("claims").alias("total_claims"), F.count("*").alias("unique_patients"),
                 F.sum("starts").alias("new_patient_starts"))
            .withColumn("refill_rate", ratio(refills, "total_claims")))


def merge_load(cells: DataFrame, target: str, until: str | None = None) -> list[str]:
    """Merge the patient months of newly loaded claims into the KPI tables at ``target``.

    Only months that change are written, as new folders; they count together with ``until``, the
    mark of how far claims are loaded, in one step.  Returns the changed months.
    """
    spark = cells.sparkSession
    version, state = versions.current_state(spark, target)
    state = state or {"cells": {}, "kpis": {}, "starts": []}
    work = new_run_folder(spark, "kpi-load")
    cells.write.parquet(f"{work}/cells")
    cells = spark.read.parquet(f"{work}/cells")

    place = F.struct("year", "month", "state")
    arrived = cells.groupBy(*_PAIR).agg(F.min("first").alias("first"), F.min_by(place, "first").alias("place"))
    if state["starts"]:
        known = _first_claims(spark, target, state["starts"]).withColumnsRenamed({"first": "old_first", "place": "old_place"})
        arrived = (arrived.join(known, _same(arrived, known, _PAIR), "left")
                   .select(arrived["patient_id"], arrived["drug_name"], "first", "place", "old_first", "old_place")
                   .where("old_first is null or first < old_first"))
    else:
        arrived = arrived.withColumn("old_place", F.lit(None).cast(arrived.schema["place"].dataType))
    arrived.select(*_PAIR, "first", "place", "old_place").write.parquet(f"{work}/starts")
    moved = spark.read.parquet(f"{work}/starts")

    def started(where: str, number: int) -> DataFrame:
        return moved.where(f"{where} is not null").select(
            f"{where}.year", f"{where}.month", "drug_name", f"{where}.state", "patient_id",
            F.lit(0).cast("long").alias("claims"), F.lit(number).cast("long").alias("starts"))

    changes = (cells.select(*_CELL, "claims", F.lit(0).cast("long").alias("starts"))
               .unionByName(started("place", 1)).unionByName(started("old_place", -1)))
    months = sorted(r[0] for r in changes.select(_period()).distinct().collect())  # a few per year
    old = [state["cells"][m] for m in months if m in state["cells"]]
    if old:
        changes = changes.unionByName(versions.read_folders(spark, target, old).select(changes.columns))
    merged = changes.groupBy(*_CELL).agg(F.sum("claims").alias("claims"), F.sum("starts").alias("starts"))
    _write_months(merged, target, state["cells"], months)
    if months:
        layer = versions.read_folders(spark, target, [state["cells"][m] for m in months])
        _write_months(_kpis(layer), target, state["kpis"], months)
    state["starts"].append(versions.write_folder(moved.select(*_PAIR, "first", "place"), target))
    if len(state["starts"]) > _MOST_FOLDERS:
        state["starts"] = [versions.write_folder(_first_claims(spark, target, state["starts"]), target)]
    versions.publish(spark, target, version, state | {"until": until})
    return months


def _write_months(rows: DataFrame, target: str, folder_of: dict[str, str], months: list[str]) -> None:
    """Write one folder per month and note where each lies."""
    if months:
        folder = versions.write_folder(rows.withColumn("period", _period()), target, "period")
        folder_of |= {month: f"{folder}/period={month}" for month in months}


def refresh_kpis(raw: DataFrame, drug_master: DataFrame, geography: DataFrame, target: str,
                 batch: str = "year") -> DataFrame:
    """Bring the monthly KPI table at ``target`` up to date with the claims loaded since the last run.

    Claims are merged in order of ``created_at``, those without one first, a calendar ``batch``
    (year, quarter, month) at a time.  A run that was stopped goes on after its last finished batch;
    claims already merged are not merged again.  Returns the whole table.
    """
    spark = raw.sparkSession
    _, state = versions.current_state(spark, target)
    loaded = F.col("created_at")
    after = F.lit(state["until"]).cast("timestamp_ntz") if state.get("until") else None
    fresh = raw.where(loaded > after) if after is not None else raw.where(loaded.isNotNull()) if state else raw
    edges = (fresh.groupBy(F.trunc(loaded.cast("date"), batch).alias("period"))
             .agg(F.max(loaded).cast("string").alias("until")).orderBy(F.col("period").asc_nulls_first()).collect())
    for edge in edges:
        some = F.trunc(loaded.cast("date"), batch).eqNullSafe(F.lit(edge.period))
        merge_load(patient_months(fresh.where(some), drug_master, geography), target, edge.until)
    return read_kpis(spark, target)


def read_kpis(spark: SparkSession, target: str) -> DataFrame:
    """The KPI table as last refreshed: a row per year, month, drug and provider state."""
    folders = sorted(versions.current_state(spark, target)[1].get("kpis", {}).values())
    if not folders:
        return spark.createDataFrame([], "year int, month int, drug_name string, state string, total_claims long, "
                                         "unique_patients long, new_patient_starts long, refill_rate double")
    return versions.read_folders(spark, target, folders)


def roll_up(cells: DataFrame) -> DataFrame:
    """Claims and distinct patients per month, quarter and year, by state and for all states together.

    ``cells``: the saved layer, a row per year, month, drug, state and patient with ``claims``.
    """
    start = F.make_date("year", "month", F.lit(1))

    def counted(kind: str, all_states: int) -> Column:
        return F.struct(F.lit(kind).alias("period_type"), F.trunc(start, kind).alias("period_start"),
                        F.lit(all_states).alias("all_states"),
                        (F.lit(None).cast("string") if all_states else F.col("state")).alias("state"))

    wider = F.inline(F.array(*[counted(kind, every) for kind in ("month", "quarter", "year") for every in (0, 1)]))
    group = ["period_type", "period_start", "drug_name", "all_states", "state"]
    return (cells.select("drug_name", "patient_id", "claims", wider).groupBy(*group, "patient_id")
            .agg(F.sum("claims").alias("claims"))
            .groupBy(*group).agg(F.sum("claims").alias("claims"), F.count("*").alias("patients")))


# ---------------------------------------------------------------- jobs over a folder

def rx_kpi_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly KPI table load by load in a fresh place."""
    t = Tables(spark, folder)
    return refresh_kpis(t.rx_claims_raw, t.drug_master, t.geography_master, f"{new_run_folder(spark, 'kpi-refresh')}/kpis")


def rx_patient_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Save the monthly patient layer and roll it up."""
    t = Tables(spark, folder)
    cells = patient_months(t.rx_claims_raw, t.drug_master, t.geography_master).drop("first")
    return roll_up(full_refresh(cells, f"{new_run_folder(spark, 'patient-rollup')}/patient_months"))


# ---------------------------------------------------------------- DuckDB reference SQL

_FACTS = """
WITH names AS (SELECT DISTINCT ndc_code, drug_name FROM drug_master),
facts AS (
  SELECT c.*, n.drug_name, g.state FROM rx_claims_raw c
  LEFT JOIN names n ON n.ndc_code = c.drug_ndc
  LEFT JOIN geography_master g ON g.provider_id = c.provider_id
  WHERE c.patient_id IS NOT NULL AND c.provider_id IS NOT NULL AND c.drug_ndc IS NOT NULL AND c.quantity > 0)"""

REFRESHED_KPI_SQL = _FACTS + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, drug_name ORDER BY fill_date NULLS FIRST, claim_id NULLS FIRST,
                               created_at NULLS FIRST, provider_id) AS nth FROM facts)
SELECT year(fill_date)::INTEGER AS year, month(fill_date)::INTEGER AS month, drug_name, state,
       count(*) AS total_claims, count(DISTINCT patient_id) AS unique_patients,
       count(*) FILTER (nth = 1) AS new_patient_starts, count(*) FILTER (nth > 1) / count(*)::DOUBLE AS refill_rate
FROM ordered GROUP BY ALL"""

PATIENT_ROLLUP_SQL = _FACTS + """
SELECT p.period_type, date_trunc(p.period_type, fill_date)::DATE AS period_start, drug_name, a.all_states,
       CASE WHEN a.all_states = 0 THEN state END AS state, count(*) AS claims, count(DISTINCT patient_id) AS patients
FROM facts, (VALUES ('month'), ('quarter'), ('year')) p(period_type), (VALUES (0), (1)) a(all_states)
GROUP BY ALL"""
