"""Sales decisions on hand-built rows (made up for these tests) and invariants."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rxlake.plans import sales as s
from rxlake.sources.layers import LayerStore
from tests.compare import assert_same

RAW = ("patient_id string, drug_name string, trx decimal(10,2), nrx decimal(10,2), "
       "cbnrx decimal(10,2), sales_value decimal(12,2), txn_date date, npi string, region string")
D = dt.date
M = Decimal


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_clean_is_idempotent_and_keeps_rows(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/rx_sales_raw.parquet")
    once = s.clean(raw)
    assert once.count() == raw.count()
    assert once.exceptAll(s.clean(once)).isEmpty()


def test_monthly_totals_conserve_sales(spark, sf001):
    cleaned = s.clean(spark.read.parquet(f"{sf001}/rx_sales_raw.parquet"))
    monthly = s.monthly_fact(cleaned)
    assert monthly.agg(F.sum("total_sales")).first()[0] == cleaned.agg(F.sum("sales_value")).first()[0]
    portfolio = s.portfolio_summary(monthly, s.drug_master(cleaned))
    assert portfolio.agg(F.sum("total_sales")).first()[0] == cleaned.agg(F.sum("sales_value")).first()[0]


def test_market_share_sums_to_one(spark, sf001):
    kpi = s.sales_kpi_monthly(spark, sf001)
    sums = kpi.groupBy("month", "region").agg(F.sum("market_share").alias("t")) \
        .filter(F.col("t").isNotNull()).collect()
    assert sums and all(abs(r.t - 1.0) < 1e-9 for r in sums)


def test_rolling_skips_empty_months_and_year_breaks(spark):
    rows = [("p", "ORVANTIB", M(1), M(1), M(0), M(v), d, "N1", "EAST") for v, d in [
        (10, D(2023, 11, 3)), (20, D(2023, 12, 3)), (40, D(2024, 2, 3)), (0, D(2024, 3, 3))]]
    kpi = s.monthly_kpis(s.monthly_fact(s.clean(_raw(spark, rows)))).orderBy("month").collect()
    assert [r.r3m for r in kpi] == [10.0, 15.0, (10 + 20 + 40) / 3, (20 + 40 + 0) / 3]
    assert [r.ytd_sales for r in kpi] == [M(10), M(30), M(40), M(40)]
    assert [r.year_total for r in kpi] == [M(30), M(30), M(40), M(40)]
    assert [r.mom_growth for r in kpi] == [None, 1.0, 1.0, -1.0]


def test_growth_after_zero_is_null(spark):
    rows = [("p", "X", M(1), M(1), M(0), M(v), d, "N", "R") for v, d in [
        (0, D(2024, 1, 1)), (5, D(2024, 2, 1))]]
    kpi = s.monthly_kpis(s.monthly_fact(_raw(spark, rows))).orderBy("month").collect()
    assert [r.mom_growth for r in kpi] == [None, None]


def test_quality_checks_find_planted_defects(spark):
    rows = [
        (" p1", "orvantib", M(1), M(1), M(1), M(10), D(2024, 1, 1), " ", "east"),
        ("P1", "ORVANTIB ", M(-1), M(1), M(1), M(10), D(2024, 1, 1), None, "EAST"),
        ("P2", None, M(1), M(1), M(1), None, None, "N2", None),
    ]
    cleaned = s.clean(_raw(spark, rows))
    assert [r.npi for r in cleaned.collect()][0] == ""
    assert s.qc_duplicates(cleaned).first().dup_count == 2
    assert s.qc_negatives(cleaned).count() == 1
    assert s.qc_missing_npi(cleaned).count() == 1
    nulls = {r.field: (r.null_count, float(r.pct_null)) for r in s.qc_nulls(cleaned).collect()}
    assert nulls == {"drug_name": (1, 25.0), "sales_value": (1, 25.0), "region": (1, 25.0),
                     "txn_date": (1, 25.0)}
    card = {r.check_name: r.violations for r in s.quality_scorecard(cleaned).collect()}
    assert card == {"null_values": 4, "negative_rows": 1, "missing_npi_rows": 1,
                    "duplicate_keys": 1, "outlier_rows": 0, "thin_regions": 2}


def test_outliers_constant_group_flags_nothing(spark):
    rows = [("p", "A", M(1), M(1), M(1), M(5), D(2024, 1, 1), "N", "R")] * 5
    assert s.qc_outliers(s.clean(_raw(spark, rows))).count() == 0
    spread = [("p", "B", M(1), M(1), M(1), M(10), D(2024, 1, 1), "N", "R")] * 20 + \
        [("p", "B", M(1), M(1), M(1), M(1000), D(2024, 1, 1), "N", "R")]
    out = s.qc_outliers(s.clean(_raw(spark, spread))).collect()
    assert len(out) == 1 and out[0].z_score > 3


def test_business_view_one_row_per_provider_month(spark):
    rows = [("p", "A", M(t), M(1), M(0), M(5), d, n, "R")
            for t, d, n in [(3, D(2024, 1, 1), "N1"), (1, D(2024, 1, 2), "N2"),
                            (2, D(2024, 2, 1), "N1")]]
    cleaned = s.clean(_raw(spark, rows))
    view = s.business_view(s.rolling_metrics(s.monthly_fact(cleaned)), s.provider_fact(cleaned))
    assert view.count() == 4
    ranks = {(r.npi, r.rank_trx) for r in view.collect()}
    assert ranks == {("N1", 1), ("N2", 2)}


def test_business_view_of_one_drug_and_region_is_dealt_over_tasks(spark):
    rows = [("p", "A", M(1), M(1), M(0), M(5), D(2024, m, 1), f"N{n}", "R")
            for n in range(400) for m in (1, 2, 3)]
    cleaned = s.clean(_raw(spark, rows))
    view = s.business_view(s.rolling_metrics(s.monthly_fact(cleaned)), s.provider_fact(cleaned))
    sizes = [r["count"] for r in view.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1200 and max(sizes) < 400


def test_layered_run_saves_what_the_single_jobs_return(spark, sf001, tmp_path):
    assert_same(s.sales_analytics_run(spark, sf001, str(tmp_path)), sf001, s.SALES_KPI_SQL, tol=1e-7)
    store = LayerStore(spark, str(tmp_path))
    for layer, job, sql in (
            ("staging", "sales_daily_agg", s.DAILY_TOTALS_SQL), ("staging", "sales_clean", s.CLEAN_SALES_SQL),
            ("quality", "sales_qc_nulls", s.NULL_PROFILE_SQL),
            ("quality", "sales_qc_duplicates", s.DUPLICATE_SALES_KEYS_SQL),
            ("quality", "sales_qc_negatives", s.NEGATIVE_SALES_SQL),
            ("quality", "sales_qc_outliers", s.OUTLIER_SALES_SQL),
            ("quality", "sales_qc_missing_npi", s.MISSING_NPI_SQL),
            ("quality", "sales_qc_region_coverage", s.THIN_REGIONS_SQL),
            ("fact", "sales_monthly_fact", s.MONTHLY_SALES_SQL), ("fact", "sales_provider_fact", s.PROVIDER_SALES_SQL),
            ("intermediate", "sales_rolling_metrics", s.ROLLING_SALES_SQL),
            ("master", "sales_drug_master", s.SALES_DRUGS_SQL), ("master", "sales_region_master", s.SALES_REGIONS_SQL),
            ("master", "sales_provider_master", s.SALES_PROVIDERS_SQL),
            ("business", "sales_business_view", s.BUSINESS_VIEW_SQL),
            ("business", "sales_portfolio_summary", s.PORTFOLIO_SQL)):
        assert_same(store.read(layer, job), sf001, sql, tol=1e-7)
