"""Physical-plan properties the jobs rely on at scale."""

import pytest

from rxlake.plans import claims, sales, therapy


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_rows_before_the_shuffle(spark, sf001):
    plan = claims.claims_dedup_latest(spark, sf001)._jdf.queryExecution().executedPlan() \
        .toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_masters_are_broadcast_and_scans_pruned(spark, sf001):
    df = claims.claims_total_revenue(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("BroadcastExchange") >= 2
    assert "SortMergeJoin" not in text
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
            if "claims_bronze" in line and "ReadSchema" in line]
    assert scan and "doctor_id" not in scan[0] and "patient_id" not in scan[0]


@pytest.mark.parametrize("job,table,most", [
    (therapy.rx_claims_fact, "rx_claims_raw", 1), (therapy.rx_patient_drug_summary, "rx_claims_raw", 1),
    (therapy.rx_kpi_weekly, "rx_claims_raw", 2), (therapy.rx_kpi_monthly_trends, "rx_claims_raw", 1),
    (therapy.rx_kpi_monthly, "rx_claims_raw", 3), (therapy.rx_claims_quality_summary, "rx_claims_raw", 2),
    (sales.sales_business_view, "rx_sales_raw", 3),
    (claims.claims_layer_reconciliation, "claims_bronze", 2)], ids=lambda x: getattr(x, "__name__", None))
def test_main_table_is_read_few_times(spark, sf001, job, table, most):
    scans = [line for line in _plan(job(spark, sf001)).splitlines() if "FileScan" in line and table in line]
    assert 1 <= len(scans) <= most
