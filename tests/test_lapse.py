"""Lapse risks: the rows and outcomes on fills made up for the test, and the ranking on claims."""

import datetime as dt
import os

import pytest

from rxlake.plans import lapse
from rxlake.plans.therapy import TherapyFlow

LAST = dt.date(2024, 12, 31)


def _fills(spark, rows):
    return spark.createDataFrame([(patient, "A", LAST - dt.timedelta(back)) for patient, back in rows],
                                 "patient_id bigint, drug_name string, fill_date date")


def test_rows_and_outcomes(spark):
    fills = _fills(spark, [
        (1, 0), (1, 0), (1, 90),   # refills on the 90th day
        (2, 59), (2, 149),         # 59 days before either date
        (3, 60), (3, 150),         # 60 days before either date
        (4, 100)])                 # never again
    got = {(r.as_of, r.patient_id): r for r in lapse.lapse_risks(fills).collect()}
    check = LAST - dt.timedelta(90)
    assert {key: r.lapsed for key, r in got.items()} == {
        (LAST, 1): None, (LAST, 2): None, (check, 1): 0, (check, 2): 0, (check, 4): 1}
    assert all(0 <= r.lapse_risk <= 1 for r in got.values())


def test_later_fills_do_not_change_the_checked_risk(spark):
    early = [(p, 90 + (7 * p + 31 * n) % 250) for p in range(60) for n in range(1 + p % 5)]
    def checked(later):
        return {r.patient_id: r.lapse_risk for r in lapse.lapse_risks(_fills(spark, early + later)).collect()
                if r.as_of < LAST}
    assert checked([(0, 0)]) == pytest.approx(checked([(p, p % 80) for p in range(60)]))


def test_no_fills_give_no_rows(spark):
    assert lapse.lapse_risks(_fills(spark, [])).collect() == []
