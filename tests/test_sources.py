"""Sources and sinks: atomic writes, CSV round trips, typed landing, loads and audit.

Every row here is made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxlake.sources import files, versions
from rxlake.sources.loads import RejectedFilesError, load_patient_files
from rxlake.sources.patient_files import (PATIENT_HCP_FIELDS, read_lines_by_position,
                                          read_staged_text, stage_text_files, typed_with_check)
from rxlake.sources.refresh import full_refresh
from rxlake.sources.versions import read_current


def _failing(df):
    return df.select(*[F.when(F.col(df.columns[0]).isNotNull(), F.raise_error(F.lit("boom")))
                       .otherwise(F.col(c)).alias(c) for c in df.columns])


def test_full_refresh_keeps_old_contents_when_write_fails(spark, tmp_path):
    target = str(tmp_path / "t")
    v1 = spark.createDataFrame([(1, "a")], "k int, v string")
    full_refresh(v1, target)
    with pytest.raises(Exception):
        full_refresh(_failing(spark.createDataFrame([(2, "b")], "k int, v string")), target)
    assert [tuple(r) for r in read_current(spark, target).collect()] == [(1, "a")]
    full_refresh(spark.createDataFrame([(3, "c"), (3, "c")], "k int, v string"), target)
    assert read_current(spark, target).count() == 2


def test_stage_round_trip_with_awkward_values(spark, tmp_path):
    long_text = "x" * 20000
    row = ["P1", " 41", " F", "C1.1", 'says "hi", then, leaves', "2024-01-01", "Drüg",
           "1L", "", "H1", "Dr. Ñame Ström", "Onc", "Clinic, East Campus", long_text, "12",
           "2", "10 "]
    rows = [tuple(row), tuple(row), tuple(["P2"] + [""] * 16)]
    df = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in PATIENT_HCP_FIELDS))
    dest = stage_text_files(df, str(tmp_path / "staged"))
    back = read_staged_text(spark, dest)
    assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()
    with pytest.raises(Exception):
        stage_text_files(_failing(df), str(tmp_path / "never"))
    assert not (tmp_path / "never").exists()
    assert [p for p in os.listdir(tmp_path) if p.startswith("never")] == []


def _write_csv(folder, name, lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\r\n".join(lines) + "\r\n", encoding="utf-8")


HEADER = ",".join(f.title() for f in PATIENT_HCP_FIELDS)


def _line(pid, age="50", start="2024-01-02", avg="2.5", hospital="Clinic"):
    return ",".join([pid, age, "F", "C1", "Desc", start, "Drug", "1L", "Ok", "H1", "Dr A",
                     "Onc", hospital, "Town", "100", avg, "12"])


def test_positional_read_types_and_flags(spark, tmp_path):
    src = tmp_path / "in"
    _write_csv(src, "a.csv", [HEADER, _line("P1", hospital='"Clinic, East"'),
                              _line("P2", age="", start="03/04/2024", avg="3"),
                              _line("P3", age="unknown", start="05-Mar-2024")])
    got = {r.patient_id: r for r in
           typed_with_check(read_lines_by_position(spark, str(src))).collect()}
    assert got["P1"].line_no == 2 and got["P1"].affiliation_hospital == "Clinic, East"
    assert got["P2"].age is None and got["P2"].parse_ok and got["P2"].line_no == 3
    assert got["P2"].treatment_start == dt.date(2024, 3, 4)
    assert got["P2"].avg_lines_treated == Decimal("3.0")
    assert got["P3"].age is None and not got["P3"].parse_ok
    assert got["P3"].treatment_start == dt.date(2024, 3, 5)


def test_load_rejects_bad_files_and_audit_appends(spark, tmp_path):
    src = tmp_path / "in"
    _write_csv(src, "good.csv", [HEADER, _line("P1"), _line("P1")])
    _write_csv(src, "bad.csv", [HEADER, _line("P2"), _line("P3", start="N/A")])
    target, audit = str(tmp_path / "wh"), str(tmp_path / "audit")
    load_time = dt.datetime(2026, 1, 1)
    for run in range(2):
        result = load_patient_files(spark, str(src), target, audit, str(tmp_path / f"stg{run}"),
                                    first_load_id=10 * run + 1, load_time=load_time)
        assert sorted(r.patient_id for r in result.table.collect()) == ["P1", "P1"]
        assert result.rejected == ["bad.csv"]
    with pytest.raises(RejectedFilesError):
        result.raise_if_rejected()
    log = sorted((r.load_id, r.file_name, r.row_count, r.status)
                 for r in spark.read.parquet(audit).collect())
    assert log == [(1, "bad.csv", 2, "FAILED"), (2, "good.csv", 2, "LOADED"),
                   (11, "bad.csv", 2, "FAILED"), (12, "good.csv", 2, "LOADED")]


def _stop_after(monkeypatch, steps):
    """Let the n-th file operation from now on fail, as a killed job would."""
    left = [steps]
    for module, name in ((versions, "write_folder"), (files, "write_text"), (files, "rename")):
        def step(*args, _run=getattr(module, name)):
            left[0] -= 1
            if left[0] < 0:
                raise KeyboardInterrupt
            return _run(*args)
        monkeypatch.setattr(module, name, step)


def test_stopped_refresh_keeps_one_whole_version(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "t")
    full_refresh(spark.createDataFrame([(1,)], "k int"), target)
    for steps in range(3):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            _stop_after(patch, steps)
            full_refresh(spark.createDataFrame([(2,), (3,)], "k int"), target)
        assert [r.k for r in read_current(spark, target).collect()] == [1]


def test_numbers_with_leading_zeros_load(spark):
    line = {f: None for f in PATIENT_HCP_FIELDS} | {"age": "00000000050", "avg_lines_treated": "007.5"}
    df = spark.createDataFrame([tuple(line.values())], ", ".join(f"{f} string" for f in line))
    row = typed_with_check(df.select(F.lit("f").alias("source_file"), F.lit(2).alias("line_no"), "*")).first()
    assert (row.age, float(row.avg_lines_treated), row.parse_ok) == (50, 7.5, True)
