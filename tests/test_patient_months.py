"""The saved patient layer: refreshed month by month, and rolled up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxlake.plans import patient_months as p
from rxlake.sources import versions
from rxlake.tables import Tables
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [(p.rx_kpi_refresh, p.REFRESHED_KPI_SQL), (p.rx_patient_rollup, p.PATIENT_ROLLUP_SQL)],
                         ids=["refresh", "rollup"])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_equals_one_run_over_all_claims(spark, request, job, sql, tables):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), folder, sql)


def _claim(number, patient, day, loaded, provider=1):
    return (number, patient, provider, "n1", dt.date.fromisoformat(day), 1, dt.datetime.fromisoformat(loaded))


def test_a_load_writes_only_the_months_that_it_changes(spark, tmp_path, monkeypatch):
    schema = "claim_id long, patient_id long, provider_id long, drug_ndc string, fill_date date, quantity int, created_at timestamp_ntz"
    drugs = spark.createDataFrame([("n1", "D")], "ndc_code string, drug_name string")
    places = spark.createDataFrame([(1, "NY")], "provider_id long, state string")
    target = str(tmp_path / "kpis")
    first = [_claim(1, 7, "2024-03-05", "2024-03-06"), _claim(2, 7, "2024-04-05", "2024-04-06"),
             _claim(3, 8, "2024-05-05", "2024-05-06")]

    def refresh(rows):
        table = p.refresh_kpis(spark.createDataFrame(rows, schema), drugs, places, target, "month")
        return {(r.year, r.month): (r.total_claims, r.unique_patients, r.new_patient_starts) for r in table.collect()}

    assert refresh(first) == {(2024, 3): (1, 1, 1), (2024, 4): (1, 1, 0), (2024, 5): (1, 1, 1)}
    before = versions.current_state(spark, target)[1]["kpis"]
    # a late claim from February takes the new start from March; April and May stay as they are
    late = first + [_claim(4, 7, "2024-02-01", "2024-06-01")]
    expected = {(2024, 2): (1, 1, 1), (2024, 3): (1, 1, 0), (2024, 4): (1, 1, 0), (2024, 5): (1, 1, 1)}
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(versions, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        refresh(late)
    for _ in range(2):  # after the stop, and once more without news
        assert refresh(late) == expected
    after = versions.current_state(spark, target)[1]["kpis"]
    assert {m for m in after if after[m] != before.get(m)} == {"2024-02", "2024-03"}


def test_wider_counts_read_no_claims(spark, sf001):
    plan = p.rx_patient_rollup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "rx_claims_raw" not in plan
    total = p.clean_claims(Tables(spark, sf001).rx_claims_raw).count()
    sums = p.rx_patient_rollup(spark, sf001).groupBy("period_type", "all_states").agg(F.sum("claims").alias("n"))
    assert {r.n for r in sums.collect()} == {total}
