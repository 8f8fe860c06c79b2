"""Prescription sales: clean the feed, check its quality, build monthly facts, provider
ranks, rolling metrics, masters and the monthly KPI table.

Every window here runs on aggregated rows (one per month, drug and region, or per
provider, drug and region), never on the detail feed.  Per-drug statistics for the
outlier check come from a grouped aggregate joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlake.functions.dates import month_start
from rxlake.functions.text import clean_key
from rxlake.operators.periods import (group_total, growth_vs_previous, rolling_mean,
                                      running_total)
from rxlake.operators.quality import (any_negative, duplicate_keys, null_profile,
                                      thin_groups, zscore_outliers)
from rxlake.sources.layers import LayerStore
from rxlake.tables import Tables

SALES_COLUMNS = ["patient_id", "drug_name", "trx", "nrx", "cbnrx", "sales_value", "txn_date",
                 "npi", "region"]
TEXT_KEYS = ["patient_id", "drug_name", "npi", "region"]
MEASURES = ["trx", "nrx", "cbnrx", "sales_value"]
QC_NULL_FIELDS = ["patient_id", "drug_name", "sales_value", "region", "txn_date"]
SALES_KEY = ["patient_id", "txn_date", "drug_name"]
# Drugs reported as TARGET; every other drug is a COMPETITOR.
DEFAULT_TARGETS = ("ORVANTIB", "VELUTRA")


def _measure_sums(prefix: str = "total_") -> list:
    return [F.sum("trx").alias(f"{prefix}trx"), F.sum("nrx").alias(f"{prefix}nrx"),
            F.sum("cbnrx").alias(f"{prefix}cbnrx"), F.sum("sales_value").alias("total_sales")]


# ---------------------------------------------------------------- transforms

def clean(raw: DataFrame) -> DataFrame:
    """Upper-case and space-trim the four text keys; drops no row."""
    return raw.select([clean_key(c).alias(c) if c in TEXT_KEYS else F.col(c)
                       for c in SALES_COLUMNS])


def daily_totals(raw: DataFrame) -> DataFrame:
    """Daily sums per drug and region exactly as stored (no cleaning)."""
    return raw.groupBy("txn_date", "drug_name", "region").agg(*_measure_sums())


def monthly_fact(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(month_start("txn_date").alias("month"), "drug_name", "region") \
        .agg(*_measure_sums())


def provider_fact(cleaned: DataFrame) -> DataFrame:
    """All-time provider totals per drug and region with volume and sales ranks."""
    per = cleaned.groupBy("npi", "drug_name", "region").agg(
        *_measure_sums("provider_"))
    w = Window.partitionBy("region", "drug_name")
    return per.select(
        "npi", "drug_name", "region", "provider_trx", "provider_nrx", "provider_cbnrx",
        F.rank().over(w.orderBy(F.col("provider_trx").desc_nulls_last())).alias("rank_trx"),
        F.row_number().over(w.orderBy(F.col("total_sales").desc_nulls_last(),
                                      F.col("npi").asc_nulls_first())).alias("rank_sales"))


_SERIES = ["drug_name", "region"]


def _month_order():
    return F.col("month").asc_nulls_last()


def rolling_metrics(monthly: DataFrame, ytd_name: str = "ytd") -> DataFrame:
    """Monthly rows with 3- and 6-row rolling means, running and whole-year totals."""
    year = ["drug_name", "region", "__year"]
    return (monthly.withColumn("__year", F.year("month"))
            .withColumns({
                "r3m": rolling_mean("total_sales", _SERIES, _month_order(), 3),
                "r6m": rolling_mean("total_sales", _SERIES, _month_order(), 6),
                ytd_name: running_total("total_sales", year, _month_order()),
                "year_total": group_total("total_sales", year)})
            .drop("__year"))


def drug_type(targets: Sequence[str] = DEFAULT_TARGETS) -> Column:
    return F.when(F.col("drug_name").isin(list(targets)), "TARGET").otherwise("COMPETITOR")


def drug_master(cleaned: DataFrame, targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    return cleaned.select("drug_name").distinct().withColumn("drug_type", drug_type(targets))


def business_view(rolling: DataFrame, providers: DataFrame,
                  targets: Sequence[str] = DEFAULT_TARGETS) -> DataFrame:
    """Rolling rows with drug type, repeated once per provider of the drug and region.

    Both tables come from the same feed, so every named drug and region has provider rows;
    rows with a null drug or region match nothing and stay once.  The monthly side (bounded by
    the calendar) is small enough to broadcast.  The provider side grows with the data, and each
    of its rows becomes one per month, so it is dealt by provider over all shuffle partitions
    first: small itself, it would otherwise lie in few tasks, uneven by drug and region.
    """
    monthly = rolling.select(
        "month", "drug_name", "region", "total_trx", "total_nrx", "total_cbnrx", "total_sales",
        "r3m", "r6m", "ytd", "year_total",
        F.when(F.col("drug_name").isNotNull(), drug_type(targets)).alias("drug_type"))
    parts = int(providers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranks = providers.select("drug_name", "region", "npi", "rank_trx", "rank_sales") \
        .repartition(parts, "npi")
    matched = monthly.join(ranks, ["drug_name", "region"]).select(*monthly.columns, "npi", "rank_trx", "rank_sales")
    alone = monthly.where(F.col("drug_name").isNull() | F.col("region").isNull())
    return matched.unionByName(alone, allowMissingColumns=True)


def portfolio_summary(monthly: DataFrame, drugs: DataFrame) -> DataFrame:
    per = monthly.groupBy("drug_name").agg(
        F.sum("total_trx").alias("total_trx"), F.sum("total_nrx").alias("total_nrx"),
        F.sum("total_cbnrx").alias("total_cbnrx"), F.sum("total_sales").alias("total_sales"))
    return per.join(drugs, "drug_name", "left").select(
        "drug_name", "drug_type", "total_trx", "total_nrx", "total_cbnrx", "total_sales")


def monthly_kpis(monthly: DataFrame) -> DataFrame:
    """The monthly KPI table: volumes, rolling means, YTD, share, rank and growth."""
    m = monthly.withColumnsRenamed({"total_trx": "trx", "total_nrx": "nrx",
                                    "total_cbnrx": "cbnrx"})
    cell = Window.partitionBy("month", "region")
    return rolling_metrics(m, "ytd_sales").select(
        "month", "drug_name", "region", "trx", "nrx", "cbnrx", "total_sales", "r3m", "r6m",
        "ytd_sales", "year_total",
        F.try_divide(F.col("total_sales").cast("double"),
                     F.sum("total_sales").over(cell).cast("double")).alias("market_share"),
        F.rank().over(cell.orderBy(F.col("total_sales").desc_nulls_last())).alias("rank"),
        growth_vs_previous("total_sales", _SERIES, _month_order()).alias("mom_growth"))


# quality checks on cleaned rows

def qc_nulls(cleaned: DataFrame) -> DataFrame:
    return null_profile(cleaned, QC_NULL_FIELDS)


def qc_duplicates(cleaned: DataFrame) -> DataFrame:
    return duplicate_keys(cleaned, SALES_KEY, "dup_count")


def qc_negatives(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(any_negative(MEASURES))


def qc_outliers(cleaned: DataFrame, threshold: float = 3.0) -> DataFrame:
    return zscore_outliers(cleaned, "drug_name", "sales_value", threshold)


def qc_missing_npi(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("npi").isNull())


def qc_region_coverage(cleaned: DataFrame, min_rows: int = 10) -> DataFrame:
    return thin_groups(cleaned, "region", min_rows, "records")


def quality_scorecard(cleaned: DataFrame, threshold: float = 3.0,
                      min_rows: int = 10) -> DataFrame:
    """One violation count per check, zero included, in one small table."""
    row_checks = cleaned.agg(
        sum((F.count_if(F.col(f).isNull()) for f in QC_NULL_FIELDS[1:]),
            F.count_if(F.col(QC_NULL_FIELDS[0]).isNull())).alias("null_values"),
        F.count_if(any_negative(MEASURES)).alias("negative_rows"),
        F.count_if(F.col("npi").isNull()).alias("missing_npi_rows"))
    stacked = row_checks.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).alias("violations"))
        for n in ("null_values", "negative_rows", "missing_npi_rows")])).alias("c")) \
        .select("c.*")

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check_name"), "violations")

    return (stacked
            .unionByName(counted("duplicate_keys", qc_duplicates(cleaned)))
            .unionByName(counted("outlier_rows", qc_outliers(cleaned, threshold)))
            .unionByName(counted("thin_regions", qc_region_coverage(cleaned, min_rows))))


# ---------------------------------------------------------------- jobs over a folder

def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return clean(Tables(spark, folder).rx_sales_raw)


def sales_daily_agg(spark, folder):
    return daily_totals(Tables(spark, folder).rx_sales_raw)


def sales_clean(spark, folder):
    return _cleaned(spark, folder)


def sales_qc_nulls(spark, folder):
    return qc_nulls(_cleaned(spark, folder))


def sales_qc_duplicates(spark, folder):
    return qc_duplicates(_cleaned(spark, folder))


def sales_qc_negatives(spark, folder):
    return qc_negatives(_cleaned(spark, folder))


def sales_qc_outliers(spark, folder):
    return qc_outliers(_cleaned(spark, folder))


def sales_qc_missing_npi(spark, folder):
    return qc_missing_npi(_cleaned(spark, folder))


def sales_qc_region_coverage(spark, folder):
    return qc_region_coverage(_cleaned(spark, folder))


def sales_quality_scorecard(spark, folder):
    return quality_scorecard(_cleaned(spark, folder))


def sales_monthly_fact(spark, folder):
    return monthly_fact(_cleaned(spark, folder))


def sales_provider_fact(spark, folder):
    return provider_fact(_cleaned(spark, folder))


def sales_rolling_metrics(spark, folder):
    return rolling_metrics(monthly_fact(_cleaned(spark, folder)))


def sales_drug_master(spark, folder):
    return drug_master(_cleaned(spark, folder))


def sales_region_master(spark, folder):
    return _cleaned(spark, folder).select("region").distinct()


def sales_provider_master(spark, folder):
    return _cleaned(spark, folder).select("npi").distinct()


def sales_business_view(spark, folder):
    cleaned = _cleaned(spark, folder)
    return business_view(rolling_metrics(monthly_fact(cleaned)), provider_fact(cleaned))


def sales_portfolio_summary(spark, folder):
    cleaned = _cleaned(spark, folder)
    return portfolio_summary(monthly_fact(cleaned), drug_master(cleaned))


def sales_kpi_monthly(spark, folder):
    """The monthly KPI table, computed lazily without saving layers."""
    return monthly_kpis(monthly_fact(_cleaned(spark, folder)))


def sales_analytics_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the layered sales flow, saving every layer, and return the monthly KPI table.

    Quality tables are written for review and never block the run.  Steps read the saved
    cleaned and monthly tables rather than recomputing them.
    """
    raw = Tables(spark, folder).rx_sales_raw
    store = LayerStore(spark, root, "sales-run")
    store.save(daily_totals(raw), "staging", "sales_daily_agg")
    cleaned = store.save(clean(raw), "staging", "sales_clean")
    store.save(qc_nulls(cleaned), "quality", "sales_qc_nulls")
    store.save(qc_duplicates(cleaned), "quality", "sales_qc_duplicates")
    store.save(qc_negatives(cleaned), "quality", "sales_qc_negatives")
    store.save(qc_outliers(cleaned), "quality", "sales_qc_outliers")
    store.save(qc_missing_npi(cleaned), "quality", "sales_qc_missing_npi")
    store.save(qc_region_coverage(cleaned), "quality", "sales_qc_region_coverage")
    monthly = store.save(monthly_fact(cleaned), "fact", "sales_monthly_fact")
    providers = store.save(provider_fact(cleaned), "fact", "sales_provider_fact")
    rolling = store.save(rolling_metrics(monthly), "intermediate", "sales_rolling_metrics")
    drugs = store.save(drug_master(cleaned), "master", "sales_drug_master")
    store.save(cleaned.select("region").distinct(), "master", "sales_region_master")
    store.save(cleaned.select("npi").distinct(), "master", "sales_provider_master")
    store.save(business_view(rolling, providers), "business", "sales_business_view")
    store.save(portfolio_summary(monthly, drugs), "business", "sales_portfolio_summary")
    return store.save(monthly_kpis(monthly), "reporting", "sales_kpi_monthly")


# ---------------------------------------------------------------- DuckDB reference SQL

CLEANED_SALES_SQL = """
WITH cleaned AS (
  SELECT upper(trim(patient_id, ' ')) AS patient_id, upper(trim(drug_name, ' ')) AS drug_name,
         trx, nrx, cbnrx, sales_value, txn_date,
         upper(trim(npi, ' ')) AS npi, upper(trim(region, ' ')) AS region
  FROM rx_sales_raw),
monthly AS (
  SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, drug_name, region,
         sum(trx) AS total_trx, sum(nrx) AS total_nrx, sum(cbnrx) AS total_cbnrx,
         sum(sales_value) AS total_sales
  FROM cleaned GROUP BY ALL),
rolling AS (
  SELECT *,
    avg(total_sales) OVER (PARTITION BY drug_name, region ORDER BY month ASC NULLS LAST
                           ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS r3m,
    avg(total_sales) OVER (PARTITION BY drug_name, region ORDER BY month ASC NULLS LAST
                           ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS r6m,
    sum(total_sales) OVER (PARTITION BY drug_name, region, year(month) ORDER BY month ASC NULLS LAST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd,
    sum(total_sales) OVER (PARTITION BY drug_name, region, year(month)) AS year_total
  FROM monthly),
drugs AS (
  SELECT DISTINCT drug_name,
         CASE WHEN drug_name IN ('ORVANTIB', 'VELUTRA') THEN 'TARGET' ELSE 'COMPETITOR' END
           AS drug_type
  FROM cleaned),
providers AS (
  SELECT npi, drug_name, region, sum(trx) AS provider_trx, sum(nrx) AS provider_nrx,
         sum(cbnrx) AS provider_cbnrx,
         CAST(rank() OVER (PARTITION BY region, drug_name ORDER BY sum(trx) DESC NULLS LAST) AS INTEGER) AS rank_trx,
         CAST(row_number() OVER (PARTITION BY region, drug_name
                            ORDER BY sum(sales_value) DESC NULLS LAST, npi ASC NULLS FIRST) AS INTEGER) AS rank_sales
  FROM cleaned GROUP BY npi, drug_name, region),
stats AS (
  SELECT drug_name, avg(sales_value::DOUBLE) AS mean, stddev_samp(sales_value::DOUBLE) AS sd
  FROM cleaned GROUP BY drug_name),
outliers AS (
  SELECT c.*, (c.sales_value::DOUBLE - s.mean) / s.sd AS z_score
  FROM cleaned c JOIN stats s ON c.drug_name IS NOT DISTINCT FROM s.drug_name
  WHERE s.sd > 0 AND abs((c.sales_value::DOUBLE - s.mean) / s.sd) > 3)
"""

DAILY_TOTALS_SQL = """
SELECT txn_date, drug_name, region, sum(trx) AS total_trx, sum(nrx) AS total_nrx,
       sum(cbnrx) AS total_cbnrx, sum(sales_value) AS total_sales
FROM rx_sales_raw GROUP BY ALL"""
CLEAN_SALES_SQL = CLEANED_SALES_SQL + "SELECT * FROM cleaned"
MONTHLY_SALES_SQL = CLEANED_SALES_SQL + "SELECT * FROM monthly"
PROVIDER_SALES_SQL = CLEANED_SALES_SQL + "SELECT * FROM providers"
ROLLING_SALES_SQL = CLEANED_SALES_SQL + "SELECT * FROM rolling"
SALES_DRUGS_SQL = CLEANED_SALES_SQL + "SELECT * FROM drugs"
SALES_REGIONS_SQL = CLEANED_SALES_SQL + "SELECT DISTINCT region FROM cleaned"
SALES_PROVIDERS_SQL = CLEANED_SALES_SQL + "SELECT DISTINCT npi FROM cleaned"
BUSINESS_VIEW_SQL = CLEANED_SALES_SQL + """
SELECT r.month, r.drug_name, r.region, r.total_trx, r.total_nrx, r.total_cbnrx, r.total_sales,
       r.r3m, r.r6m, r.ytd, r.year_total, d.drug_type, p.npi, p.rank_trx, p.rank_sales
FROM rolling r LEFT JOIN drugs d ON r.drug_name = d.drug_name
LEFT JOIN providers p ON r.drug_name = p.drug_name AND r.region = p.region"""
PORTFOLIO_SQL = CLEANED_SALES_SQL + """
SELECT m.drug_name, d.drug_type, sum(total_trx) AS total_trx, sum(total_nrx) AS total_nrx,
       sum(total_cbnrx) AS total_cbnrx, sum(total_sales) AS total_sales
FROM monthly m LEFT JOIN drugs d ON m.drug_name = d.drug_name
GROUP BY m.drug_name, d.drug_type"""
SALES_KPI_SQL = CLEANED_SALES_SQL + """
SELECT month, drug_name, region, total_trx AS trx, total_nrx AS nrx, total_cbnrx AS cbnrx,
       total_sales, r3m, r6m, ytd AS ytd_sales, year_total,
       total_sales::DOUBLE / NULLIF(sum(total_sales) OVER (PARTITION BY month, region), 0)::DOUBLE
         AS market_share,
       CAST(rank() OVER (PARTITION BY month, region ORDER BY total_sales DESC NULLS LAST) AS INTEGER)
         AS rank,
       (total_sales - lag(total_sales) OVER w)::DOUBLE
         / NULLIF(lag(total_sales) OVER w, 0)::DOUBLE AS mom_growth
FROM rolling
WINDOW w AS (PARTITION BY drug_name, region ORDER BY month ASC NULLS LAST)"""
NULL_PROFILE_SQL = CLEANED_SALES_SQL + """
, counts AS (
  SELECT 'patient_id' AS field, count(*) FILTER (WHERE patient_id IS NULL) AS null_count FROM cleaned
  UNION ALL SELECT 'drug_name', count(*) FILTER (WHERE drug_name IS NULL) FROM cleaned
  UNION ALL SELECT 'sales_value', count(*) FILTER (WHERE sales_value IS NULL) FROM cleaned
  UNION ALL SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM cleaned
  UNION ALL SELECT 'txn_date', count(*) FILTER (WHERE txn_date IS NULL) FROM cleaned)
SELECT field, null_count,
       CAST(round(null_count::DECIMAL(38,6) * 100 / sum(null_count) OVER (), 2) AS DECIMAL(5,2))
         AS pct_null
FROM counts QUALIFY null_count > 0"""
DUPLICATE_SALES_KEYS_SQL = CLEANED_SALES_SQL + """
SELECT patient_id, txn_date, drug_name, count(*) AS dup_count FROM cleaned
GROUP BY ALL HAVING count(*) > 1"""
NEGATIVE_SALES_SQL = CLEANED_SALES_SQL + """
SELECT * FROM cleaned WHERE trx < 0 OR nrx < 0 OR cbnrx < 0 OR sales_value < 0"""
OUTLIER_SALES_SQL = CLEANED_SALES_SQL + "SELECT * FROM outliers"
MISSING_NPI_SQL = CLEANED_SALES_SQL + "SELECT * FROM cleaned WHERE npi IS NULL"
THIN_REGIONS_SQL = CLEANED_SALES_SQL + """
SELECT region, count(*) AS records FROM cleaned GROUP BY region HAVING count(*) < 10"""
SCORECARD_SQL = CLEANED_SALES_SQL + """
SELECT 'null_values' AS check_name,
       (SELECT count(*) FILTER (WHERE patient_id IS NULL) + count(*) FILTER (WHERE drug_name IS NULL)
             + count(*) FILTER (WHERE sales_value IS NULL) + count(*) FILTER (WHERE region IS NULL)
             + count(*) FILTER (WHERE txn_date IS NULL) FROM cleaned) AS violations
UNION ALL SELECT 'negative_rows', (SELECT count(*) FROM cleaned
       WHERE trx < 0 OR nrx < 0 OR cbnrx < 0 OR sales_value < 0)
UNION ALL SELECT 'missing_npi_rows', (SELECT count(*) FROM cleaned WHERE npi IS NULL)
UNION ALL SELECT 'duplicate_keys', (SELECT count(*) FROM (SELECT 1 FROM cleaned
       GROUP BY patient_id, txn_date, drug_name HAVING count(*) > 1))
UNION ALL SELECT 'outlier_rows', (SELECT count(*) FROM outliers)
UNION ALL SELECT 'thin_regions', (SELECT count(*) FROM (SELECT 1 FROM cleaned
       GROUP BY region HAVING count(*) < 10))"""
SALES_ANALYTICS_RUN_SQL = SALES_KPI_SQL
