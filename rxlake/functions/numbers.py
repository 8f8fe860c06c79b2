"""Numeric helpers: safe ratios, exact half-up rounding, factorial and digit palindromes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; null when either side is null or the divisor is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_ratio_half_up(num: Column | str, den: Column | str, places: int,
                        scale: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero to ``places`` decimals, exactly.

    ``num`` and ``den`` must be integral.  The quotient is formed with integer arithmetic on
    38-digit decimals, so no binary rounding happens before the half-up step.  Returns a
    ``decimal(38, places)``; null when an input is null or ``den`` is 0.
    """
    n, d = _col(num), _col(den)
    big = "decimal(38,0)"
    a = F.abs(n.cast(big)) * F.lit(2 * scale * 10 ** places).cast(big) + F.abs(d.cast(big))
    b = F.abs(d.cast(big)) * F.lit(2).cast(big)
    units = ((a - F.pmod(a, b)) / b).cast(big)
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    value = (signed / F.lit(10 ** places)).cast(f"decimal(38,{places})")
    return F.when(n.isNull() | d.isNull() | (d == 0), F.lit(None)).otherwise(value)


def factorial_upto_20(value: Column | str) -> Column:
    """n! for integers 0-20 (0! = 1); null for null, negative or larger values."""
    v = _col(value)
    return F.when(v.between(0, 20), F.factorial(v.cast("int")))


def is_palindrome(value: Column | str) -> Column:
    """True when the value written as text equals its reverse (case-sensitive); null in, null out."""
    s = _col(value).cast("string")
    return s == F.reverse(s)
