"""Therapy decisions on hand-built claims (made up for these tests) and invariants."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rxlake.plans import therapy as t
from rxlake.sources.layers import LayerStore
from tests.compare import assert_same

RAW = ("claim_id bigint, patient_id bigint, provider_id bigint, payer_id bigint, drug_ndc string, "
       "fill_date date, days_supply int, quantity int, cost decimal(18,2), service_code string, "
       "created_at timestamp_ntz")
D = dt.date
TS = dt.datetime(2025, 1, 1)


def _flow(spark, rows):
    raw = spark.createDataFrame(
        [(cid, pid, 7, 1, ndc, d, sup, 1, Decimal("1.00"), None, TS)
         for cid, pid, ndc, d, sup in rows], RAW)
    master = spark.createDataFrame(
        [(1, "ORVANTIB", "Orvantib", "O1"), (2, "KELMARIB", "Kelmarib", "K1"),
         (3, "KELMARIB", "Kelmarib", "K1"), (4, "TRESOLIB", None, "T1")],
        "drug_id bigint, drug_name string, brand_name string, ndc_code string")
    return t.TherapyFlow(raw, master)


def test_new_start_once_per_patient_drug(spark, sf001):
    fact = t.rx_claims_fact(spark, sf001)
    per = fact.groupBy("patient_id", "drug_name").agg(
        F.count_if(F.col("claim_type") == "New").alias("n"))
    assert per.filter(F.col("n") != 1).count() == 0


def test_spans_single_fill_and_same_day(spark):
    flow = _flow(spark, [
        (1, 1, "O1", D(2024, 1, 1), 30), (2, 1, "O1", D(2024, 3, 30), 30),   # 89 days
        (3, 2, "O1", D(2024, 1, 1), 30), (4, 2, "O1", D(2024, 3, 31), 30),   # 90 days
        (5, 3, "O1", D(2024, 1, 1), 30),                                     # single fill
        (6, 4, "O1", D(2024, 1, 1), 30), (7, 4, "O1", D(2024, 1, 1), 30),    # same day
        (8, 5, "XX", D(2024, 1, 1), 30),                                     # unmapped
        (9, 5, "K1", None, 30),                                              # null date
    ])
    stats = {(r.patient_id, r.drug_name): (r.pdc, r.persistent_flag)
             for r in t.patient_drug_stats(flow.mapped).collect()}
    assert stats[(1, "ORVANTIB")] == (60 / 89, 0)
    assert stats[(2, "ORVANTIB")] == (60 / 90, 1)
    assert stats[(3, "ORVANTIB")] == (None, 0)
    assert stats[(4, "ORVANTIB")] == (None, 0)
    assert stats[(5, None)] == (None, 0)
    assert stats[(5, "KELMARIB")] == (None, 0)
    kinds = {r.claim_id: r.claim_type for r in flow.fact.collect()}
    assert sum(1 for k in (6, 7) if kinds[k] == "New") == 1
    # one master row per code and name: the KELMARIB code listed twice maps once
    assert flow.mapped.filter(F.col("claim_id") == 9).count() == 1


def test_switch_needs_strictly_earlier_competitor(spark):
    flow = _flow(spark, [
        (1, 1, "K1", D(2024, 1, 1), 30), (2, 1, "O1", D(2024, 1, 1), 30),   # same day
        (3, 1, "O1", D(2024, 2, 1), 30),                                     # after
        (4, 2, "O1", D(2024, 1, 1), 30), (5, 2, "T1", D(2024, 2, 1), 30),   # competitor later
        (6, 3, "O1", None, 30), (7, 3, "K1", D(2023, 1, 1), 30),            # null target date
    ])
    flags = {r.claim_id: r.switched for r in t.switch_flags(flow.mapped).collect()}
    assert flags == {2: 0, 3: 1, 4: 0, 6: 0}


def test_kpi_counts_conserved_and_rates_in_range(spark, sf001):
    fact_rows = t.rx_claims_fact(spark, sf001).count()
    vol = t.rx_kpi_monthly_volume(spark, sf001)
    assert vol.agg(F.sum("total_claims")).first()[0] == fact_rows
    out = t.rx_kpi_monthly_outcomes(spark, sf001)
    bad = out.filter((F.col("persistence_rate") < 0) | (F.col("persistence_rate") > 1)
                     | (F.col("switch_rate") < 0) | (F.col("switch_rate") > 1))
    assert bad.count() == 0
    weekly = t.rx_kpi_weekly(spark, sf001)
    assert weekly.agg(F.sum("total_claims")).first()[0] == fact_rows


def test_approximate_patients_within_five_percent(spark, sf001):
    est = t.rx_unique_patients_approx(spark, sf001)
    exact = t.TherapyFlow.from_folder(spark, sf001).mapped.groupBy(
        F.year("fill_date").alias("year"), F.month("fill_date").alias("month"), "drug_name") \
        .agg(F.count_distinct("patient_id").alias("n"), F.count(F.lit(1)).alias("c"))
    joined = est.join(exact, [est.year.eqNullSafe(exact.year), est.month.eqNullSafe(exact.month),
                              est.drug_name.eqNullSafe(exact.drug_name)])
    assert joined.count() == est.count() == exact.count()
    assert joined.filter(F.abs(F.col("patients_est") - F.col("n")) > 0.05 * F.col("n")).count() == 0
    assert joined.filter(F.col("claims") != F.col("c")).count() == 0


def test_result_stable_under_repartition(spark, sf001):
    a = t.rx_kpi_monthly_volume(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/rx_claims_raw.parquet").repartition(3)
    master = spark.read.parquet(f"{sf001}/drug_master.parquet")
    geo = spark.read.parquet(f"{sf001}/geography_master.parquet")
    b = t.TherapyKpis(t.TherapyFlow(raw, master), geo).volume()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_layered_run_saves_what_the_single_jobs_return(spark, sf001, tmp_path):
    assert_same(t.rx_therapy_run(spark, sf001, str(tmp_path)), sf001, t.KPI_WEEKLY_SQL, tol=1e-7)
    store = LayerStore(spark, str(tmp_path))
    for layer, name, sql in (
            ("staging", "rx_drug_mapping", t.DRUG_MAPPING_SQL), ("fact", "rx_claims_fact", t.CLAIMS_FACT_SQL),
            ("quality", "rx_qc_duplicate_claims", t.DUPLICATE_CLAIM_IDS_SQL),
            ("intermediate", "rx_switch_flag", t.SWITCH_FLAG_SQL),
            ("reporting", "rx_kpi_monthly_outcomes", t.KPI_OUTCOMES_SQL)):
        assert_same(store.read(layer, name), sf001, sql, tol=1e-7)
    assert [r.status for r in spark.read.parquet(store.path("audit", "loads")).collect()] == ["LOADED"]


def test_monthly_and_weekly_measures_of_a_few_claims(spark):
    flow = _flow(spark, [
        (1, 1, "K1", D(2024, 1, 1), 30), (2, 1, "O1", D(2024, 1, 10), 30), (3, 1, "O1", D(2024, 4, 20), 40),
        (4, 2, "O1", D(2024, 1, 11), 30), (5, 2, "O1", D(2024, 2, 5), 30), (6, 3, "O1", D(2025, 1, 5), 30)])
    flow.mapped = flow.mapped.withColumn("payer_id", F.when(F.col("claim_id") == 4, 2).otherwise(1))
    geography = spark.createDataFrame([(7, "TX")], "provider_id bigint, state string")
    payers = spark.createDataFrame([(1, "Commercial"), (2, "Medicare")], "payer_id bigint, payer_type string")
    kpis = t.TherapyKpis(flow, geography, payers, spark.range(4))

    def target(df, *keys):
        return {tuple(r[k] for k in keys): r for r in df.where("drug_name = 'ORVANTIB'").collect()}

    mix = target(kpis.payer_mix(), "year", "month")[2024, 1]
    assert (mix.payer_commercial_pct, mix.payer_medicare_pct, mix.payer_medicaid_pct) == (50, 50, 0)

    for trends in (target(kpis.trends(), "year", "month"), target(kpis.monthly(), "year", "month")):
        assert {m: (r.r3m_claims_avg, r.r6m_claims_avg, r.yoy_patient_growth, r.mom_patient_growth)
                for m, r in trends.items()} == {
            (2024, 1): (2, 2, None, None), (2024, 2): (1.5, 1.5, None, -0.5),
            (2024, 4): (4 / 3, 4 / 3, None, 0), (2025, 1): (1, 1.25, -0.5, 0)}
        assert {r.provider_adoption_rate for r in trends.values()} == {0.25}

    week = target(kpis.weekly(), "year", "week")[2024, 2]
    assert (week.total_claims, week.unique_patients, week.new_patient_starts, week.refill_rate) == (2, 2, 2, 0)
    assert abs(week.adherence_pdc - (70 / 101 + 60 / 25) / 2) < 1e-12
    assert (week.persistence_rate, week.switch_rate) == (0.5, 0.5)

    counts = target(t.rolling_monthly_counts(flow.mapped, 3), "month_start")
    assert {m: (r.claims_r3m, r.rolling_r3m_avg) for (m,), r in counts.items()} == {
        D(2024, 1, 1): (2, 2), D(2024, 2, 1): (1, 1.5), D(2024, 4, 1): (1, 4 / 3), D(2025, 1, 1): (1, 1)}


def test_patient_layers_need_no_shuffle_after_the_mapping_is_saved(spark, sf001, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    flow = t.TherapyFlow.from_folder(spark, sf001)
    rows = sorted(map(str, flow.mapped.collect()))
    flow.mapped = store.save_by(flow.mapped, "staging", "mapped", "patient_id")
    usual_limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for layer in (flow.fact, t.patient_summary(flow.mapped), t.patient_drug_stats(flow.mapped),
                      t.switch_flags(flow.mapped)):
            assert "Exchange" not in layer._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual_limit)
    assert sorted(map(str, flow.mapped.collect())) == rows
    store.forget_buckets()
    assert sorted(map(str, store.read("staging", "mapped").collect())) == rows
    assert not [table for table in spark.catalog.listTables() if table.name.startswith("mapped_")]
