"""Calendar helpers: month start, Sunday-start weeks and multi-format date parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date spellings in the order they are tried: (whole-text pattern, Spark format).
# The regular expression pins the exact shape so that surrounding spaces or extra
# characters never parse, and the format then rejects impossible calendar dates.
# Month abbreviations are English and matched without regard to case.
DEFAULT_DATE_FORMATS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
    (r"^[0-9]{2}-(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}$", "dd-MMM-yyyy"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(date: Column | str) -> Column:
    """First day of the date's month, as a date (null stays null)."""
    return F.trunc(_col(date), "month")


def sunday_week(date: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday and 1 January always in week 1."""
    d = _col(date)
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")


def parse_date_formats(text: Column | str,
                       formats: Sequence[tuple[str, str]] = DEFAULT_DATE_FORMATS) -> Column:
    """The date given by the first format whose shape matches the whole text, else null."""
    t = _col(text)
    return F.coalesce(*[F.when(t.rlike(shape), F.try_to_date(t, fmt))
                         for shape, fmt in formats])
