"""Visits from streamed punches equal those of all punches at once, however they arrive."""

import datetime as dt

from pyspark.sql import functions as F
from rxlake.streaming.office_visits import VISITS_SQL, stream_visits
from tests.compare import assert_same


def _run(spark, tmp_path, batches):
    source = str(tmp_path / "in")
    for batch in batches:
        batch.write.mode("append").parquet(source)
        table = stream_visits(spark, source, str(tmp_path / "check"), str(tmp_path / "log"))
        yield table


def test_restarts_equal_the_batch_result(spark, sf001, tmp_path):
    punches = spark.read.parquet(f"{sf001}/punch_log.parquet")
    middle = punches.approxQuantile("id", [0.4], 0.01)[0]
    *_, table = _run(spark, tmp_path, [punches.where(F.col("id") <= middle), punches.where(F.col("id") > middle)])
    assert_same(table, sf001, VISITS_SQL)
