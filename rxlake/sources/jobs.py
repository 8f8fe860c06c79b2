"""Jobs over a table folder for the load, landing and append workloads.

Jobs that write put their tables in a fresh folder under the shared root
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.functions.dates import parse_date_formats
from rxlake.session import new_run_folder
from rxlake.sources.incremental import append_in_batches, load_daily_batches
from rxlake.sources.layers import LayerStore
from rxlake.sources.refresh import full_refresh
from rxlake.plans.claims import latest_versions, stage
from rxlake.sources.landing import (CLAIMS_LANDING, CLAIMS_RULES, DRUG_MASTER_RULES,
                                    SALES_LANDING, SALES_RULES, constraint_report, land,
                                    land_with_log)
from rxlake.sources.patient_files import (PATIENT_HCP_FIELDS, read_staged_text,
                                          stage_text_files)
from rxlake.tables import Tables

PUNCH_TABLE_SCHEMA = "id bigint, employee_id bigint, punch_time timestamp, status string"


def io_parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    feed = Tables(spark, folder).patient_hcp_feed
    return feed.select("source_file", "line_no", "treatment_start",
                       parse_date_formats("treatment_start").alias("start_date"))


def io_stage_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the feed's 17 text fields as headed CSV files and read them back."""
    feed = Tables(spark, folder).patient_hcp_feed
    dest = stage_text_files(feed.select(*PATIENT_HCP_FIELDS),
                            new_run_folder(spark, "patient-staging"))
    return read_staged_text(spark, dest)


def io_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the feed as CSV files, then load them into a table by full refresh."""
    feed = Tables(spark, folder).patient_hcp_feed.select(*PATIENT_HCP_FIELDS)
    root = new_run_folder(spark, "feed-refresh")
    staged = stage_text_files(feed, f"{root}/staging/patient_hcp")
    target = f"{root}/warehouse/patient_hcp"
    return full_refresh(read_staged_text(spark, staged), target)


def io_materialize_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Save the latest claim versions in the silver layer (created if missing)."""
    store = LayerStore(spark, run_name="layers")
    fact = latest_versions(stage(Tables(spark, folder).claims_bronze))
    return store.save(fact, "silver", "claims_dedup_latest")


def io_land_typed(spark: SparkSession, folder: str) -> DataFrame:
    target = f"{new_run_folder(spark, 'sales-landing')}/sales"
    return land(Tables(spark, folder).rx_sales_raw, SALES_LANDING, target)


def io_check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return (constraint_report(t.rx_sales_raw, "rx_sales_raw", SALES_RULES)
            .unionByName(constraint_report(t.rx_claims_raw, "rx_claims_raw", CLAIMS_RULES))
            .unionByName(constraint_report(t.drug_master, "drug_master", DRUG_MASTER_RULES)))


def rx_claims_landing(spark: SparkSession, folder: str, load_id: int = 1,
                      load_time: dt.datetime | None = None) -> DataFrame:
    root = new_run_folder(spark, "claims-landing")
    return land_with_log(spark, Tables(spark, folder).rx_claims_raw, CLAIMS_LANDING,
                         CLAIMS_RULES, "rx_claims_raw", f"{root}/landing/claims",
                         f"{root}/quality/landing_checks", f"{root}/audit/loads",
                         load_id, "rx_claims_raw.parquet", load_time)


def rx_claims_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "claims-daily")
    return load_daily_batches(Tables(spark, folder).rx_claims_raw, "created_at",
                              f"{root}/landing/rx_claims")


def punch_log_append(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "punch-table")
    punches = Tables(spark, folder).punch_log.select(
        F.col("id").cast("long"), F.col("employee_id").cast("long"),
        F.col("punch_time").cast("timestamp"), F.col("status").cast("string"))
    return append_in_batches(punches, f"{root}/punch_log", "id", PUNCH_TABLE_SCHEMA)


# ---------------------------------------------------------------- DuckDB reference SQL

PARSED_START_DATES_SQL = """
SELECT source_file, line_no, treatment_start,
  COALESCE(
    CASE WHEN regexp_full_match(treatment_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(treatment_start, '%Y-%m-%d')::DATE END,
    CASE WHEN regexp_full_match(treatment_start, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN try_strptime(treatment_start, '%m/%d/%Y')::DATE END,
    CASE WHEN regexp_full_match(lower(treatment_start),
                                '[0-9]{2}-(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}')
         THEN try_strptime(treatment_start, '%d-%b-%Y')::DATE END) AS start_date
FROM patient_hcp_feed"""
STAGED_FEED_TEXT_SQL = """
SELECT patient_id, age, gender, diagnosis_code, diagnosis_desc, treatment_start, drug_name,
       line_of_therapy, outcome, hcp_id, hcp_name, specialty, affiliation_hospital, location,
       no_of_patients, avg_lines_treated, years_experience
FROM patient_hcp_feed"""
LANDED_SALES_SQL = "SELECT * FROM rx_sales_raw"
LANDED_CLAIMS_SQL = "SELECT * FROM rx_claims_raw"
PUNCH_TABLE_SQL = """
SELECT id, employee_id, punch_time, status FROM punch_log"""
CONSTRAINT_REPORT_SQL = """
WITH sales_keys AS (
  SELECT count(*) AS n, bool_or(patient_id IS NULL OR txn_date IS NULL OR drug_name IS NULL) AS has_null
  FROM rx_sales_raw GROUP BY patient_id, txn_date, drug_name),
claim_keys AS (SELECT count(*) AS n, bool_or(claim_id IS NULL) AS has_null
               FROM rx_claims_raw GROUP BY claim_id),
drug_keys AS (SELECT count(*) AS n, bool_or(drug_id IS NULL) AS has_null
              FROM drug_master GROUP BY drug_id),
ndc_keys AS (SELECT count(*) AS n FROM drug_master WHERE ndc_code IS NOT NULL GROUP BY ndc_code)
SELECT 'rx_sales_raw' AS table_name, 'not_null(patient_id)' AS rule,
       (SELECT count(*) FROM rx_sales_raw WHERE patient_id IS NULL) AS violations
UNION ALL SELECT 'rx_sales_raw', 'not_null(drug_name)',
       (SELECT count(*) FROM rx_sales_raw WHERE drug_name IS NULL)
UNION ALL SELECT 'rx_sales_raw', 'not_null(txn_date)',
       (SELECT count(*) FROM rx_sales_raw WHERE txn_date IS NULL)
UNION ALL SELECT 'rx_sales_raw', 'primary_key(patient_id,txn_date,drug_name)',
       (SELECT coalesce(sum(n), 0) FROM sales_keys WHERE has_null OR n > 1)
UNION ALL SELECT 'rx_sales_raw', 'max_length(patient_id,50)',
       (SELECT count(*) FROM rx_sales_raw WHERE length(patient_id) > 50)
UNION ALL SELECT 'rx_sales_raw', 'max_length(drug_name,100)',
       (SELECT count(*) FROM rx_sales_raw WHERE length(drug_name) > 100)
UNION ALL SELECT 'rx_sales_raw', 'max_length(npi,20)',
       (SELECT count(*) FROM rx_sales_raw WHERE length(npi) > 20)
UNION ALL SELECT 'rx_sales_raw', 'max_length(region,50)',
       (SELECT count(*) FROM rx_sales_raw WHERE length(region) > 50)
UNION ALL SELECT 'rx_claims_raw', 'primary_key(claim_id)',
       (SELECT coalesce(sum(n), 0) FROM claim_keys WHERE has_null OR n > 1)
UNION ALL SELECT 'rx_claims_raw', 'max_length(drug_ndc,20)',
       (SELECT count(*) FROM rx_claims_raw WHERE length(drug_ndc) > 20)
UNION ALL SELECT 'rx_claims_raw', 'max_length(service_code,20)',
       (SELECT count(*) FROM rx_claims_raw WHERE length(service_code) > 20)
UNION ALL SELECT 'drug_master', 'primary_key(drug_id)',
       (SELECT coalesce(sum(n), 0) FROM drug_keys WHERE has_null OR n > 1)
UNION ALL SELECT 'drug_master', 'unique(ndc_code)',
       (SELECT coalesce(sum(n), 0) FROM ndc_keys WHERE n > 1)"""
