"""Column expressions shared by the workloads; all are built-in Spark expressions."""

from rxlake.functions.dates import month_start, parse_date_formats, sunday_week
from rxlake.functions.numbers import (factorial_upto_20, is_palindrome, ratio,
                                      round_ratio_half_up)
from rxlake.functions.text import clean_key

__all__ = [
    "clean_key", "factorial_upto_20", "is_palindrome", "month_start", "parse_date_formats",
    "ratio", "round_ratio_half_up", "sunday_week",
]
