"""Strict parsers for date and number texts.

Both parsers are pure column expressions: a regular expression decides
which format applies and a `try_` conversion rejects impossible values
(February 30th, month 13), so a bad value becomes null instead of failing
the job.  Nothing depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts: ISO date, ISO date with time, and month-first US dates.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)$"
MONTH_FIRST_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"

# A plain decimal number: optional sign, digits with an optional fraction or
# a fraction alone, optional exponent.  No currency, percent or separators.
PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _date_as_ts(text: Column, fmt: str) -> Column:
    return F.try_to_date(text, fmt).cast("timestamp_ntz")


def parse_timestamp(c: Column) -> Column:
    """Parse a date text into TIMESTAMP_NTZ; unknown layouts and invalid dates give null."""
    t = F.trim(c)
    day_part = F.regexp_extract(t, ISO_DATETIME, 1)
    clock = F.make_dt_interval(
        F.lit(0),
        F.regexp_extract(t, ISO_DATETIME, 2).cast("int"),
        F.regexp_extract(t, ISO_DATETIME, 3).cast("int"),
        F.regexp_extract(t, ISO_DATETIME, 4).cast("decimal(8,6)"),
    )
    return (
        F.when(t.rlike(ISO_DATE), _date_as_ts(t, "yyyy-MM-dd"))
        .when(t.rlike(ISO_DATETIME), _date_as_ts(day_part, "yyyy-MM-dd") + clock)
        .when(t.rlike(MONTH_FIRST_DATE), _date_as_ts(t, "M/d/yyyy"))
        .cast("timestamp_ntz")
    )


def parse_decimal(c: Column) -> Column:
    """Parse a plain decimal text into a finite double; anything else gives null."""
    t = F.trim(c)
    v = F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)
