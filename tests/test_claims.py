"""Claims flow decisions on hand-built rows (made up for these tests)."""

import datetime as dt

from pyspark.sql import functions as F

from rxlake.plans import claims as c
from rxlake.sources.layers import LayerStore
from tests.compare import assert_same

BRONZE = ("record_id bigint, patient_id string, claim_id string, claim_date date, drug_code string, "
          "icd_code string, quantity bigint, price bigint, doctor_id string, hospital_id string, "
          "payment_status string")
D = dt.date


def _flow(spark, rows):
    bronze = spark.createDataFrame(rows, BRONZE)
    drugs = spark.createDataFrame([("RX1", "Alpha", "n1", 1, 0), ("RX2", "Beta", "n2", 0, 1)],
                                  "drug_code string, drug_name string, ndc_code string, "
                                  "active_flag int, pdrp_flag int")
    icd = spark.createDataFrame([("C1", "Onc", 1), ("E1", "Other", 0)],
                                "icd_code string, disease_name string, oncology_flag int")
    return c.ClaimsFlow(bronze, drugs, icd)


def test_latest_rejected_version_hides_older_paid(spark):
    flow = _flow(spark, [
        (1, "P1", "A", D(2024, 1, 1), "RX1", "C1", 2, 10, "d", "H1", "PAID"),
        (2, "P1", "A", D(2024, 1, 5), "RX1", "C1", 2, 10, "d", "H1", "REJECTED"),
        (3, "P2", "B", D(2024, 1, 1), "RX1", "C1", 1, 7, "d", "H1", "PAID"),
        (4, "P2", "B", D(2024, 1, 1), "RX1", "C1", 3, 7, "d", "H1", "PAID"),   # tie: larger id wins
        (5, "P3", "C", D(2024, 1, 9), "RX1", "E1", None, 7, "d", "H2", "PAID"),  # no quantity
        (6, "P3", "C", D(2024, 1, 2), "RX1", "E1", 1, None, "d", "H2", "PAID"),  # null price
        (7, "P4", "D", D(2024, 2, 2), "RX2", "Z9", 1, 5, "d", "H2", "PAID"),   # inactive drug
        (8, "P5", "E", None, "rx1", "C1", 1, 5, "d", "H2", "paid"),
    ])
    latest = {r.claim_id: r.record_id for r in flow.fact.collect()}
    assert latest == {"A": 2, "B": 4, "C": 6, "D": 7}
    paid = {r.claim_id: r.revenue for r in flow.paid.collect()}
    assert paid == {"B": 21, "C": None}
    league = c.drug_league(flow.paid).collect()
    assert [(r.drug_name, r.total_claims, r.total_revenue, float(r.contribution_pct), r.rank)
            for r in league] == [("Alpha", 2, 21, 100.0, 1)]


def test_reconciliation_law(spark, sf001):
    r = c.claims_layer_reconciliation(spark, sf001).first()
    assert r.bronze_rows >= r.staged_rows >= r.dedup_rows >= r.paid_rows > 0
    assert abs(r.data_loss_pct - (1 - r.paid_rows / r.bronze_rows) * 100) < 1e-9


def test_status_share_sums_to_100(spark, sf001):
    total = c.claims_status_share(spark, sf001).agg(F.sum("pct")).first()[0]
    assert abs(total - 100.0) < 1e-9


def test_top_k_ties_go_to_smaller_id(spark):
    flow = _flow(spark, [
        (1, "P1", "A", D(2024, 1, 1), "RX1", "C1", 1, 10, "d", "H2", "PAID"),
        (2, "P2", "B", D(2024, 1, 1), "RX1", "C1", 1, 10, "d", "H1", "PAID"),
        (3, "P3", "C", D(2024, 1, 1), "RX1", "C1", 1, 5, "d", "H3", "PAID"),
    ])
    per = flow.paid.groupBy("hospital_id").agg(F.sum("revenue").alias("revenue"))
    from rxlake.operators.ranking import top_k
    got = top_k(per, [F.col("revenue").desc_nulls_last(), F.col("hospital_id").asc()], 2).collect()
    assert [r.hospital_id for r in got] == ["H1", "H2"]


def test_empty_bronze(spark):
    flow = _flow(spark, [])
    assert flow.paid.count() == 0
    assert c.drug_league(flow.paid).count() == 0


def test_revenue_by_doctor_shares_its_hospital(spark):
    rows = [("H1", "D1", 30), ("H1", "D1", None), ("H1", "D2", 10), ("H2", "D1", None), ("H3", "D3", 0)]
    got = {(r.hospital_id, r.doctor_id): (r.claims, r.revenue, r.hospital_share_pct)
           for r in c.revenue_by_doctor(spark.createDataFrame(
               rows, "hospital_id string, doctor_id string, revenue bigint")).collect()}
    assert got == {("H1", "D1"): (2, 30, 75.0), ("H1", "D2"): (1, 10, 25.0),
                   ("H2", "D1"): (1, None, None), ("H3", "D3"): (1, 0, None)}


def test_layered_run_saves_what_the_single_jobs_return(spark, sf001, tmp_path):
    assert_same(c.claims_revenue_run(spark, sf001, str(tmp_path)), sf001, c.DRUG_LEAGUE_SQL, tol=1e-7)
    store = LayerStore(spark, str(tmp_path))
    for layer, job, sql in (
            ("bronze", "claims_stage", c.STAGED_CLAIMS_SQL), ("silver", "claims_dedup_latest", c.LATEST_CLAIMS_SQL),
            ("silver", "claims_enrich", c.ENRICHED_CLAIMS_SQL), ("silver", "claims_paid_revenue", c.PAID_WITH_TOTALS_SQL),
            ("quality", "claims_qc_row_counts", c.LAYER_ROW_COUNTS_SQL),
            ("quality", "claims_qc_orphans", c.ORPHAN_CLAIMS_SQL),
            ("quality", "claims_qc_status_rule", c.STATUS_RULE_SQL)):
        assert_same(store.read(layer, job), sf001, sql, tol=1e-7)
