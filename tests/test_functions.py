import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rxlake.functions import (clean_key, factorial_upto_20, is_palindrome, parse_date_formats,
                              round_ratio_half_up, sunday_week)


def test_sunday_week_calendar(spark):
    days = [("2023-01-01", 1), ("2023-01-07", 1), ("2023-01-08", 2), ("2024-12-30", 53),
            ("2022-01-01", 1), ("2022-01-02", 2), ("2024-01-06", 1), ("2024-01-07", 2)]
    df = spark.createDataFrame([(dt.date.fromisoformat(d), w) for d, w in days], "d date, w int")
    got = df.select(sunday_week("d").alias("g"), "w").collect()
    assert all(r.g == r.w for r in got)


def test_factorial_bounds(spark):
    df = spark.createDataFrame([(-1,), (0,), (1,), (5,), (20,), (21,), (None,)], "q bigint")
    got = [r.f for r in df.select(factorial_upto_20("q").alias("f")).collect()]
    assert got == [None, 1, 1, 120, 2432902008176640000, None, None]


def test_palindromes(spark):
    df = spark.createDataFrame([(12321,), (10,), (7,), (None,)], "n bigint")
    assert [r.p for r in df.select(is_palindrome("n").alias("p")).collect()] == \
        [True, False, True, None]


def test_round_half_up_is_exact(spark):
    # 1.005 * 100 and 2/3 style values that binary rounding gets wrong
    df = spark.createDataFrame([(201, 20000, 2), (1, 3, 2), (2, 3, 2), (-1, 8, 2), (1, 8, 1),
                                (5, 0, 2), (None, 3, 2)], "n bigint, d bigint, p int")
    got = [r.r for r in df.select(round_ratio_half_up("n", "d", 2).alias("r")).collect()]
    assert got == [Decimal("0.01"), Decimal("0.33"), Decimal("0.67"), Decimal("-0.13"),
                   Decimal("0.13"), None, None]
    pct = df.select(round_ratio_half_up("n", "d", 1, 100).alias("r")).collect()
    assert [r.r for r in pct][:5] == [Decimal("1.0"), Decimal("33.3"), Decimal("66.7"),
                                     Decimal("-12.5"), Decimal("12.5")]


def test_clean_key_trims_spaces_only(spark):
    df = spark.createDataFrame([(" orvantib ",), ("\tx ",), ("   ",), (None,), ("straße",)], "s string")
    got = [r.c for r in df.select(clean_key("s").alias("c")).collect()]
    assert got[:4] == ["ORVANTIB", "\tX", "", None]
    assert got[4] == "STRASSE"


def test_parse_dates_formats(spark):
    rows = ["2024-02-29", "02/29/2024", "27-Aug-2025", "27-aug-2025", "02/30/2024", " 2024-01-01",
            "N/A", "", "2024-1-01", "1/02/2024", None]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r.d for r in df.select(parse_date_formats("t").alias("d")).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 2, 29), dt.date(2025, 8, 27),
                   dt.date(2025, 8, 27), None, None, None, None, None, None, None]
