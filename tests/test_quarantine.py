"""Quarantined and landed rows together are the feed, and landed keys are unique."""

import datetime as dt

import pytest

from rxlake.sources import quarantine
from rxlake.sources.versions import read_current
from tests.compare import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reasons_of_every_row(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(quarantine.sales_quarantine_load(spark, folder), folder, quarantine.QUARANTINE_SQL)
