"""Claims revenue: stage, deduplicate, enrich and price bronze claims, then report.

Layers: bronze -> staged (date and quantity present) -> latest version per claim ->
enriched with drug and diagnosis attributes -> paid (status exactly PAID, active drug)
with revenue = quantity x price.  Order matters: a claim whose latest staged version is
not paid disappears even if an older version was paid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlake.functions.numbers import ratio, round_ratio_half_up
from rxlake.operators.ranking import latest_per_key, top_k
from rxlake.sources.layers import LayerStore
from rxlake.tables import Tables

BRONZE_COLUMNS = ["record_id", "patient_id", "claim_id", "claim_date", "drug_code", "icd_code",
                  "quantity", "price", "doctor_id", "hospital_id", "payment_status"]
DRUG_ATTRIBUTES = ["drug_name", "ndc_code", "active_flag", "pdrp_flag"]
DIAGNOSIS_ATTRIBUTES = ["disease_name", "oncology_flag"]
ENRICHED_COLUMNS = BRONZE_COLUMNS + DRUG_ATTRIBUTES + DIAGNOSIS_ATTRIBUTES


# ---------------------------------------------------------------- layer transforms

def is_complete() -> Column:
    """Whether a bronze row has the claim_date and quantity that later layers need."""
    return F.col("claim_date").isNotNull() & F.col("quantity").isNotNull()


def stage(bronze: DataFrame) -> DataFrame:
    """Bronze rows with claim_date and quantity present; everything else unchanged."""
    return bronze.filter(is_complete())


def latest_versions(staged: DataFrame) -> DataFrame:
    """Per claim_id the row with the latest claim_date, ties to the larger record_id."""
    return latest_per_key(staged, ["claim_id"], [F.col("claim_date"), F.col("record_id")])


def enrich(fact: DataFrame, drugs: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Add drug attributes by drug_code and diagnosis attributes by icd_code.

    Exact text match; no match gives nulls.  Both masters hold one row per code.
    """
    d = drugs.select("drug_code", *DRUG_ATTRIBUTES)
    i = diagnoses.select("icd_code", *DIAGNOSIS_ATTRIBUTES)
    return (fact.join(d, "drug_code", "left").join(i, "icd_code", "left")
            .select(*ENRICHED_COLUMNS))


def paid(enriched: DataFrame) -> DataFrame:
    """Paid claims of active drugs with revenue = quantity x price (null if price is null)."""
    return (enriched.filter((F.col("payment_status") == "PAID") & (F.col("active_flag") == 1))
            .withColumn("revenue", F.col("quantity") * F.col("price")))


def paid_with_totals(paid_rows: DataFrame) -> DataFrame:
    """Paid rows plus overall revenue and the row's drug revenue on every row.

    Totals come from a per-drug aggregate (one row per drug) joined back; the global sum
    is a window over those few aggregated rows only, never over detail rows.
    """
    per_drug = paid_rows.groupBy("drug_name").agg(F.sum("revenue").alias("drug_revenue"))
    per_drug = per_drug.withColumn("total_revenue",
                                   F.sum("drug_revenue").over(Window.partitionBy()))
    return (paid_rows.join(per_drug, "drug_name", "left")
            .select(*ENRICHED_COLUMNS, "revenue", "total_revenue", "drug_revenue"))


def drug_league(paid_rows: DataFrame) -> DataFrame:
    """Per drug: claims, revenue, mean revenue, exact share of all revenue and rank."""
    per_drug = paid_rows.groupBy("drug_name").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("revenue").alias("avg_revenue"))
    everything = Window.partitionBy()
    return per_drug.select(
        "drug_name", "total_claims", "total_revenue",
        F.col("avg_revenue").cast("double").alias("avg_revenue"),
        round_ratio_half_up(F.col("total_revenue"), F.sum("total_revenue").over(everything), 2, 100)
        .cast("decimal(5,2)").alias("contribution_pct"),
        F.rank().over(everything.orderBy(F.col("total_revenue").desc_nulls_last()))
        .alias("rank"))


class ClaimsFlow:
    """The lazy layers of one claims run over given bronze and master DataFrames."""

    def __init__(self, bronze: DataFrame, drugs: DataFrame, diagnoses: DataFrame):
        self.bronze = bronze
        self.staged = stage(bronze)
        self.fact = latest_versions(self.staged)
        self.enriched = enrich(self.fact, drugs, diagnoses)
        self.paid = paid(self.enriched)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "ClaimsFlow":
        t = Tables(spark, folder)
        return cls(t.claims_bronze, t.drug_ref, t.icd_ref)


def _count(df: DataFrame):
    return df.select(F.count(F.lit(1))).scalar()


# ---------------------------------------------------------------- jobs over a folder

def claims_stage(spark: SparkSession, folder: str) -> DataFrame:
    return stage(Tables(spark, folder).claims_bronze)


def claims_dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    return latest_versions(stage(Tables(spark, folder).claims_bronze))


def claims_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return ClaimsFlow.from_folder(spark, folder).enriched


def claims_paid_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return paid_with_totals(ClaimsFlow.from_folder(spark, folder).paid)


def claims_drug_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Drug revenue league table (no layers written)."""
    return drug_league(ClaimsFlow.from_folder(spark, folder).paid)


def claims_qc_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    flow = ClaimsFlow.from_folder(spark, folder)
    return flow.bronze.agg(F.count(F.lit(1)).alias("bronze")).select(
        "bronze", _count(flow.fact).alias("fact"))


def claims_qc_orphans(spark: SparkSession, folder: str) -> DataFrame:
    e = ClaimsFlow.from_folder(spark, folder).enriched
    return e.filter(F.col("drug_name").isNull() | F.col("disease_name").isNull())


def status_rule_violations(df: DataFrame, expected: str = "PAID") -> DataFrame:
    """Rows whose payment_status differs exactly from ``expected``; null is not reported."""
    return df.filter(F.col("payment_status") != F.lit(expected))


def claims_qc_status_rule(spark: SparkSession, folder: str) -> DataFrame:
    return status_rule_violations(claims_dedup_latest(spark, folder))


def claims_total_count(spark: SparkSession, folder: str) -> DataFrame:
    return ClaimsFlow.from_folder(spark, folder).paid.agg(
        F.count(F.lit(1)).alias("total_claims"))


def claims_total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return ClaimsFlow.from_folder(spark, folder).paid.agg(
        F.sum("revenue").alias("total_revenue"))


def claims_avg_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return ClaimsFlow.from_folder(spark, folder).paid.agg(
        F.avg("revenue").cast("double").alias("avg_revenue"))


def claims_oncology_split(spark: SparkSession, folder: str) -> DataFrame:
    return ClaimsFlow.from_folder(spark, folder).paid.groupBy("oncology_flag").agg(
        F.sum("revenue").alias("total_revenue"))


def claims_status_share(spark: SparkSession, folder: str) -> DataFrame:
    counts = claims_dedup_latest(spark, folder).groupBy("payment_status").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select(
        "payment_status",
        (F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("pct"))


def claims_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean unit price per drug (not weighted by quantity), exact half-up to 2 places."""
    return ClaimsFlow.from_folder(spark, folder).paid.groupBy("drug_name").agg(
        round_ratio_half_up(F.sum("price"), F.count("price"), 2).cast("double")
        .alias("avg_price"))


def claims_top_hospitals(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    per = ClaimsFlow.from_folder(spark, folder).paid.groupBy("hospital_id").agg(
        F.sum("revenue").alias("revenue"))
    return top_k(per, [F.col("revenue").desc_nulls_last(), F.col("hospital_id").asc()], k)


def revenue_by_doctor(paid_rows: DataFrame) -> DataFrame:
    """Paid claims and revenue per hospital and doctor, with the share of the hospital's revenue."""
    per = paid_rows.groupBy("hospital_id", "doctor_id").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("revenue").alias("revenue"))
    hospital = F.sum("revenue").over(Window.partitionBy("hospital_id"))  # one row per doctor
    return per.withColumn("hospital_share_pct", F.try_divide(
        F.col("revenue").cast("double") * 100, hospital.cast("double")))


def claims_revenue_by_doctor(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_doctor(ClaimsFlow.from_folder(spark, folder).paid)


def claims_top_patients(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    per = ClaimsFlow.from_folder(spark, folder).paid.groupBy("patient_id").agg(
        F.sum("revenue").alias("total_spend"))
    return top_k(per, [F.col("total_spend").desc_nulls_last(), F.col("patient_id").asc()], k)


def claims_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    p = ClaimsFlow.from_folder(spark, folder).paid
    return (p.groupBy(F.trunc("claim_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("claims"), F.sum("revenue").alias("revenue"))
            .orderBy("month"))


def claims_data_loss(spark: SparkSession, folder: str) -> DataFrame:
    flow = ClaimsFlow.from_folder(spark, folder)
    return flow.bronze.agg(F.count(F.lit(1)).alias("__b")).select(
        ((F.lit(1.0) - ratio(_count(flow.paid), F.col("__b"))) * 100).alias("data_loss_pct"))


def claims_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).claims_bronze.agg(
        (F.count(F.lit(1)) - F.count_distinct("claim_id")).alias("duplicate_count"))


def claims_layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts through the layers in one row; bronze >= staged >= dedup >= paid.

    One aggregate per claim id counts every layer but the last.
    """
    flow = ClaimsFlow.from_folder(spark, folder)
    per_claim = flow.bronze.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("__bronze"), F.count_if(is_complete()).alias("__staged"))
    counts = per_claim.agg(
        F.coalesce(F.sum("__bronze"), F.lit(0)).alias("bronze_rows"),
        F.coalesce(F.sum("__staged"), F.lit(0)).alias("staged_rows"),
        F.count_if(F.col("__staged") > 0).alias("dedup_rows"), F.count("claim_id").alias("__ids"))
    # one row each
    return counts.join(flow.paid.agg(F.count(F.lit(1)).alias("paid_rows"))).select(
        "bronze_rows", "staged_rows", "dedup_rows", "paid_rows",
        (F.col("bronze_rows") - F.col("__ids")).alias("duplicate_count"),
        ((F.lit(1.0) - ratio("paid_rows", "bronze_rows")) * 100).alias("data_loss_pct"))


def claims_revenue_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the claims flow, saving each layer, and return the drug revenue league table.

    Each layer is written and read back before the next step, so the deduplication
    shuffle runs once and later layers start from stored tables.  The row-count, orphan
    and status checks are saved in a quality layer; they report and never block.
    """
    t = Tables(spark, folder)
    store = LayerStore(spark, root, "claims-run")
    staged = store.save(stage(t.claims_bronze), "bronze", "claims_stage")
    fact = store.save(latest_versions(staged), "silver", "claims_dedup_latest")
    enriched = store.save(enrich(fact, t.drug_ref, t.icd_ref), "silver", "claims_enrich")
    paid_rows = store.save(paid_with_totals(paid(enriched)), "silver", "claims_paid_revenue")
    store.save(t.claims_bronze.agg(F.count(F.lit(1)).alias("bronze"))
               .select("bronze", _count(fact).alias("fact")), "quality", "claims_qc_row_counts")
    store.save(enriched.filter(F.col("drug_name").isNull() | F.col("disease_name").isNull()),
               "quality", "claims_qc_orphans")
    store.save(status_rule_violations(fact), "quality", "claims_qc_status_rule")
    return store.save(drug_league(paid_rows), "gold", "claims_drug_kpi")


# ---------------------------------------------------------------- DuckDB reference SQL

PAID_LAYERS_SQL = """
WITH staged AS (
  SELECT * FROM claims_bronze WHERE claim_date IS NOT NULL AND quantity IS NOT NULL),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id
                                 ORDER BY claim_date DESC, record_id DESC) AS rn
    FROM staged) WHERE rn = 1),
enriched AS (
  SELECT d.*, r.drug_name, r.ndc_code, r.active_flag, r.pdrp_flag,
         i.disease_name, i.oncology_flag
  FROM dedup d LEFT JOIN drug_ref r ON d.drug_code = r.drug_code
               LEFT JOIN icd_ref i ON d.icd_code = i.icd_code),
paid AS (
  SELECT *, quantity * price AS revenue FROM enriched
  WHERE payment_status = 'PAID' AND active_flag = 1)
"""

STAGED_CLAIMS_SQL = PAID_LAYERS_SQL + "SELECT * FROM staged"
LATEST_CLAIMS_SQL = PAID_LAYERS_SQL + "SELECT * FROM dedup"
ENRICHED_CLAIMS_SQL = PAID_LAYERS_SQL + "SELECT * FROM enriched"
PAID_WITH_TOTALS_SQL = PAID_LAYERS_SQL + """
SELECT *, CAST(sum(revenue) OVER () AS BIGINT) AS total_revenue,
       CAST(sum(revenue) OVER (PARTITION BY drug_name) AS BIGINT) AS drug_revenue
FROM paid"""
LAYER_ROW_COUNTS_SQL = PAID_LAYERS_SQL + """
SELECT (SELECT count(*) FROM claims_bronze) AS bronze, (SELECT count(*) FROM dedup) AS fact"""
ORPHAN_CLAIMS_SQL = PAID_LAYERS_SQL + """
SELECT * FROM enriched WHERE drug_name IS NULL OR disease_name IS NULL"""
STATUS_RULE_SQL = PAID_LAYERS_SQL + "SELECT * FROM dedup WHERE payment_status <> 'PAID'"
PAID_CLAIM_COUNT_SQL = PAID_LAYERS_SQL + "SELECT count(*) AS total_claims FROM paid"
PAID_REVENUE_SQL = PAID_LAYERS_SQL + \
    "SELECT CAST(sum(revenue) AS BIGINT) AS total_revenue FROM paid"
PAID_AVG_REVENUE_SQL = PAID_LAYERS_SQL + \
    "SELECT avg(revenue)::DOUBLE AS avg_revenue FROM paid"
ONCOLOGY_SPLIT_SQL = PAID_LAYERS_SQL + """
SELECT oncology_flag, CAST(sum(revenue) AS BIGINT) AS total_revenue
FROM paid GROUP BY oncology_flag"""
STATUS_SHARE_SQL = PAID_LAYERS_SQL + """
SELECT payment_status, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM dedup GROUP BY payment_status"""
AVG_PRICE_SQL = PAID_LAYERS_SQL + """
SELECT drug_name,
       CAST(round(CAST(sum(price) AS DECIMAL(38,4)) / count(price), 2) AS DOUBLE) AS avg_price
FROM paid GROUP BY drug_name"""
TOP_HOSPITALS_SQL = PAID_LAYERS_SQL + """
SELECT hospital_id, CAST(sum(revenue) AS BIGINT) AS revenue FROM paid
GROUP BY hospital_id ORDER BY revenue DESC NULLS LAST, hospital_id ASC LIMIT 5"""
TOP_PATIENTS_SQL = PAID_LAYERS_SQL + """
SELECT patient_id, CAST(sum(revenue) AS BIGINT) AS total_spend FROM paid
GROUP BY patient_id ORDER BY total_spend DESC NULLS LAST, patient_id ASC LIMIT 10"""
MONTHLY_TREND_SQL = PAID_LAYERS_SQL + """
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month, count(*) AS claims,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM paid GROUP BY 1 ORDER BY 1"""
DATA_LOSS_SQL = PAID_LAYERS_SQL + """
SELECT (1 - (SELECT count(*) FROM paid)::DOUBLE
          / NULLIF((SELECT count(*) FROM claims_bronze), 0)) * 100 AS data_loss_pct"""
DUPLICATE_COUNT_SQL = """
SELECT count(*) - count(DISTINCT claim_id) AS duplicate_count FROM claims_bronze"""
LAYER_RECONCILIATION_SQL = PAID_LAYERS_SQL + """
SELECT (SELECT count(*) FROM claims_bronze) AS bronze_rows,
       (SELECT count(*) FROM staged) AS staged_rows,
       (SELECT count(*) FROM dedup) AS dedup_rows,
       (SELECT count(*) FROM paid) AS paid_rows,
       (SELECT count(*) - count(DISTINCT claim_id) FROM claims_bronze) AS duplicate_count,
       (1 - (SELECT count(*) FROM paid)::DOUBLE
          / NULLIF((SELECT count(*) FROM claims_bronze), 0)) * 100 AS data_loss_pct"""
DRUG_LEAGUE_SQL = PAID_LAYERS_SQL + """
, per AS (SELECT drug_name, count(*) AS total_claims, CAST(sum(revenue) AS BIGINT) AS total_revenue,
                 avg(revenue)::DOUBLE AS avg_revenue FROM paid GROUP BY drug_name)
SELECT drug_name, total_claims, total_revenue, avg_revenue,
       CAST(round(CAST(total_revenue AS DECIMAL(38,6)) * 100 / sum(total_revenue) OVER (), 2)
            AS DECIMAL(5,2)) AS contribution_pct,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM per"""
CLAIMS_REVENUE_RUN_SQL = DRUG_LEAGUE_SQL
