"""Text key standardisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_key(col: Column | str) -> Column:
    """Upper-case (Unicode rules) and strip leading and trailing space characters.

    Only the space character is stripped, so tabs stay and an all-space value becomes the
    empty string, not null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))
