"""Patient and provider delimited files: read by position, type, validate, stage.

A file is a header line followed by data lines; fields are comma-separated and a field
holding a comma is quoted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlake.functions.dates import parse_date_formats
from rxlake.sources import files
from rxlake.sources.csv_records import read_records

PATIENT_HCP_FIELDS = [
    "patient_id", "age", "gender", "diagnosis_code", "diagnosis_desc", "treatment_start",
    "drug_name", "line_of_therapy", "outcome", "hcp_id", "hcp_name", "specialty",
    "affiliation_hospital", "location", "no_of_patients", "avg_lines_treated",
    "years_experience",
]
INTEGER_FIELDS = ["age", "no_of_patients", "years_experience"]
ONE_PLACE_DECIMAL_FIELDS = ["avg_lines_treated"]
DATE_FIELDS = ["treatment_start"]

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def text_schema(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


def read_lines_by_position(spark: SparkSession, path: str,
                           fields: list[str] = PATIENT_HCP_FIELDS) -> DataFrame:
    """Every data line of the CSV files under ``path`` as text, with file name and line.

    Fields are assigned by position (the header is skipped, not used for names); empty
    fields are null.  ``line_no`` counts from 2, the header being line 1.  A large file is
    read by several tasks.
    """
    options = {k: v for k, v in _CSV_OPTIONS.items() if k in ("quote", "escape")} | {
        "multiLine": "true", "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    parsed = F.from_csv("record", F.lit(text_schema(fields).toDDL()), options)
    return (read_records(spark, path).where("line_no > 1")
            .select("source_file", "line_no", parsed.alias("fields")).select("source_file", "line_no", "fields.*"))


def _integer(c: Column) -> Column:
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


def _one_place_decimal(c: Column) -> Column:
    return F.when(c.rlike(r"^[+-]?[0-9]+(\.[0-9])?$"), c.try_cast("decimal(3,1)"))


def typed_with_check(lines: DataFrame) -> DataFrame:
    """Typed fields plus ``parse_ok``: false when a nonempty value does not parse."""
    converted, bad = {}, []
    for f in PATIENT_HCP_FIELDS:
        c = F.col(f)
        if f in INTEGER_FIELDS:
            v = _integer(c)
        elif f in ONE_PLACE_DECIMAL_FIELDS:
            v = _one_place_decimal(c)
        elif f in DATE_FIELDS:
            v = parse_date_formats(c)
        else:
            converted[f] = c
            continue
        converted[f] = v
        bad.append((c.isNotNull() & (c != "")) & v.isNull())
    ok = ~F.greatest(*[F.coalesce(b, F.lit(False)) for b in bad]) if len(bad) > 1 else ~bad[0]
    keep = [c for c in lines.columns if c not in PATIENT_HCP_FIELDS]
    return lines.select(*keep, *[converted[f].alias(f) for f in PATIENT_HCP_FIELDS],
                        ok.alias("parse_ok"))


def stage_text_files(df: DataFrame, dest: str, fields: list[str] = PATIENT_HCP_FIELDS) -> str:
    """Write ``fields`` as headed CSV files into the new folder ``dest``.

    Empty strings are written as ``""`` and read back as empty strings; leading and
    trailing spaces are kept.  The files appear only once the write has succeeded.
    """
    spark = df.sparkSession
    dest = dest.rstrip("/")
    staging = f"{dest}.__writing-{uuid.uuid4().hex[:8]}"
    try:
        (df.select(*fields).write.mode("errorifexists").options(**_CSV_OPTIONS)
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("quoteAll", "false")
         .csv(staging))
    except Exception:
        files.remove_own(spark, staging)
        raise
    files.rename(spark, staging, dest)
    return dest


def read_staged_text(spark: SparkSession, path: str,
                     fields: list[str] = PATIENT_HCP_FIELDS) -> DataFrame:
    """Read files written by ``stage_text_files`` back as the same text fields.

    A quoted empty field is an empty string; no written value is read as null.
    """
    return (spark.read.schema(text_schema(fields)).options(**_CSV_OPTIONS)
            .option("multiLine", "true").option("nullValue", "\u0001")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
