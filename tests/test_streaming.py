"""Incremental merges and streams: late versions, replays and restarts (made-up rows)."""

import datetime as dt

from rxlake.plans import claims
from rxlake.streaming.upsert import (VERSION_HISTORY_SQL, claims_version_history
                                     )
from tests.compare import assert_same

D = dt.date


def _row(rid, cid, day, status="PAID", qty=1):
    return (rid, "P1", cid, day, "RX101", "C1", qty, 10, "DR1", "H1", status)


ROWS = [_row(1, "A", D(2024, 1, 5)), _row(2, "B", D(2024, 1, 1)), _row(3, "B", D(2024, 1, 3)),
        _row(4, "A", D(2024, 1, 2)),                        # older version arriving late
        _row(5, "C", D(2024, 1, 1), qty=None),              # ignored: no quantity
        _row(6, "B", D(2024, 1, 3), status="REJECTED")]     # same date, larger id wins


def test_history_of_small_tables(spark, sf001):
    assert_same(claims_version_history(spark, sf001), sf001, VERSION_HISTORY_SQL)
