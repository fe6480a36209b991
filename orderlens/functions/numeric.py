"""Exact money arithmetic and rounding.

Sums of doubles depend on the order in which partitions are combined, so a
rounded total could change with the partitioning.  Money that is reported
rounded is therefore summed as DECIMAL(38,10): the total is exact for inputs
with up to ten decimals, and rounding it half-to-even is deterministic.  Only
values too large for such a decimal are summed as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(38,10)"
LARGEST_EXACT = 1e15


def _decimal(c: Column) -> Column:
    """A value as a decimal; null when it is too large for exact sums."""
    return F.when(F.abs(c) < LARGEST_EXACT, F.coalesce(c.try_cast(DECIMAL_TYPE), F.lit(0).cast(DECIMAL_TYPE)))


def _large_sum(c: Column) -> Column:
    """Sum of the values that are too large for a decimal, as a double (null when there are none)."""
    return F.sum(F.when(F.abs(c) >= LARGEST_EXACT, c.cast("double")))


def exact_sum(c: Column) -> Column:
    """Order-independent sum as a double (null when there are no values).

    Values from 10^15 on are summed as doubles and added at the end.
    """
    return joined_sum(*sum_parts(c))


def sum_parts(c: Column) -> tuple[Column, Column]:
    """The sums behind :func:`exact_sum`, of ordinary and of very large values.

    Sums of parts, such as running totals, add up each by itself.
    """
    return F.sum(_decimal(c)), _large_sum(c)


def joined_sum(ordinary: Column, large: Column) -> Column:
    """One double from the two sums of :func:`sum_parts`."""
    exact = ordinary.cast("double")
    return F.when(large.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + large)


def exact_avg(c: Column) -> Column:
    """Order-independent mean as a double: the exact decimal sum, as a double,
    divided by the count (null when there are no values)."""
    return F.try_divide(exact_sum(c), F.count(c).cast("double"))


def round2(c: Column) -> Column:
    """Round to two places half-to-even, as a double.

    The value scaled by 100 goes to the nearest integer, ties to even (the
    usual floating-point convention); use ``round2_sum`` for exact sums.
    """
    return F.rint(c.cast("double") * 100) / 100


def round2_sum(c: Column) -> Column:
    """Round an exact decimal sum to two places half-to-even, as a double."""
    return F.coalesce(F.bround(c.try_cast(DECIMAL_TYPE), 2).cast("double"), round2(c))


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is zero or either side is null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
