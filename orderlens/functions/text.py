"""Missing-value markers in landed text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value" once surrounding spaces are trimmed.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL")


def is_missing(c: Column) -> Column:
    """True when the value is null or its trimmed text is a missing marker; never null."""
    return c.isNull() | F.trim(c).isin(*MISSING_MARKERS)


def null_if_missing(c: Column) -> Column:
    """The value as stored, or null when it is missing."""
    return F.when(~is_missing(c), c)
