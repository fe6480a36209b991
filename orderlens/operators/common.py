"""Small helpers shared by the report operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows by ``order`` with their 1-based rank.

    The limit runs first (a distributed top-k), so the ranking window only
    ever sees n rows.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_groups(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Rank every row of a grouped report.

    Only for results with one row per dimension value (categories, regions,
    segment names, months): they stay small however many lines feed them.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def not_null(*cols: str) -> Column:
    """All the given columns are non-null (grouped reports skip null keys)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def arg_best(df: DataFrame, key: str, measure: str, largest: bool = True) -> Column:
    """Aggregate picking the key with the largest (or smallest) measure.

    Ties go to the smallest key; rows with a null measure are expected to be
    filtered out beforehand.
    """
    score = -F.col(measure) if largest else F.col(measure)
    return F.min_by(F.col(key), F.struct(score, F.col(key)))
