"""Office visits from a stream of punches, some of which arrive days late.

A visit is an IN punch directly followed by an OUT punch.  A late punch can end, shorten or undo a
visit that was reported before, but only between its neighbours in time.  The state keeps each
employee's punches by day, so a new punch reads its own day and the nearest days with punches.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from rxlake.streaming.changelog import current_table, read_parquet_stream, run_to_changelog
from rxlake.streaming.jobs import PUNCH_SCHEMA

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DAY = 86_400_000_000
_CHANGES = T.StructType([
    T.StructField("in_id", T.LongType()), T.StructField("employee_id", T.LongType()),
    T.StructField("begin", T.LongType()), T.StructField("end", T.LongType())])


class VisitProcessor(StatefulProcessor):
    """Gives every IN punch around new ones with its visit's end, null where there is no visit now."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._days = handle.getMapState("days", "day long", "times array<long>, ids array<long>, statuses array<string>")

    def _punches(self, day: int) -> list[tuple[int, int, str | None]]:
        held = self._days.getValue((day,)) if self._days.containsKey((day,)) else None
        return list(zip(*held)) if held else []

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        arrived: dict[int, list[tuple[int, int, str | None]]] = {}
        for row in rows:
            arrived.setdefault(row.at // _DAY, []).append((row.at, row.id, row.status))
        for day, some in arrived.items():
            some = sorted(self._punches(day) + some, key=lambda punch: punch[:2])
            self._days.updateValue((day,), tuple(map(list, zip(*some))))
            arrived[day] = some
        days = sorted(day for day, in self._days.keys())
        for at, day in enumerate(days):
            if day in arrived:
                before = self._punches(days[at - 1])[-1:] if at and days[at - 1] not in arrived else []
                after = self._punches(days[at + 1])[:1] if at + 1 < len(days) else []
                around = [*before, *arrived[day], *after]
                following = [*around[1:], (None, None, None)]
                for (begin, punch, status), (end, _, then) in zip(around[:len(around) - len(after)], following):
                    if status == "IN":
                        yield Row(in_id=punch, employee_id=key[0], begin=begin, end=end if then == "OUT" else None)

    def close(self) -> None:
        pass


def stream_visits(spark: SparkSession, source: str, checkpoint: str, changelog: str) -> DataFrame:
    """Every employee's visits as punches stream in: employee_id, in_id, in_time, out_time, hours.

    Punches follow one another by time, then id, and none is dropped for lateness.  State is kept by
    RocksDB, on local disk and in the checkpoint.
    """
    stream = read_parquet_stream(spark, source, PUNCH_SCHEMA)
    changes = (stream.select("employee_id", "id", "status", F.unix_micros("punch_time").alias("at")).groupBy("employee_id")
               .transformWithState(VisitProcessor(), _CHANGES, "Update", "None"))
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        run_to_changelog(changes, changelog, checkpoint)
    finally:
        spark.conf.set(_PROVIDER, before)
    return (current_table(spark, changelog, ["in_id"], _CHANGES).where("end is not null")
            .select("employee_id", "in_id", F.timestamp_micros("begin").alias("in_time"),
                    F.timestamp_micros("end").alias("out_time"),
                    ((F.col("end") - F.col("begin")) / 3_600_000_000).alias("hours")))


#: Each employee's punches in order, as a list, cut into pairs of neighbours.
VISITS_SQL = """
WITH histories AS (
  SELECT employee_id, list({'at': punch_time, 'id': id, 'status': status} ORDER BY punch_time, id) AS punches
  FROM punch_log GROUP BY employee_id),
pairs AS (SELECT employee_id, unnest(list_zip(punches[:-2], punches[2:])) AS pair FROM histories),
visits AS (
  SELECT employee_id, pair[1] AS entry, pair[2] AS leaving FROM pairs
  WHERE pair[1].status = 'IN' AND pair[2].status = 'OUT')
SELECT employee_id, entry.id AS in_id, entry.at AS in_time, leaving.at AS out_time,
       (epoch_us(leaving.at) - epoch_us(entry.at)) / 3600000000 AS hours
FROM visits"""
