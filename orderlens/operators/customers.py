"""Customer-level features: RFM, attributes and a value score.

All per-customer measures come out of a single group-by on customer_id.
Every aggregate is partial (map-side), including the most-frequent category,
so a customer holding a large share of all lines does not overload one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import exact_avg, exact_sum, round2, round2_sum
from orderlens.operators.common import top_n

# Weights of the customer value score: total sales, total profit, frequency.
VALUE_SCORE_WEIGHTS = (0.4, 0.4, 0.2)

RFM_COLUMNS = [
    "customer_id", "frequency", "last_order_date", "total_sales", "avg_sales",
    "total_profit", "avg_profit", "total_quantity", "avg_quantity", "avg_discount",
    "avg_profit_margin", "recency", "monetary",
]
ATTRIBUTE_COLUMNS = ["customer_id", "segment", "region", "category"]
FEATURE_COLUMNS = RFM_COLUMNS + ["segment", "region", "category", "customer_value_score"]


def default_as_of(tx: DataFrame) -> dt.datetime | None:
    """Latest order date plus one day (a one-row aggregate), or None without dates."""
    latest = tx.agg(F.max("order_date")).first()[0]
    return None if latest is None else latest + dt.timedelta(days=1)


def _first_seen(c: str) -> Column:
    """Value on the smallest-row_id line where the column is not null."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("row_id")))


def _rfm_aggs() -> list[Column]:
    return [
        F.count("order_date").alias("frequency"),
        F.max("order_date").alias("last_order_date"),
        round2_sum(F.coalesce(exact_sum(F.col("sales")), F.lit(0))).alias("total_sales"),
        round2(exact_avg(F.col("sales"))).alias("avg_sales"),
        round2_sum(F.coalesce(exact_sum(F.col("profit")), F.lit(0))).alias("total_profit"),
        round2(exact_avg(F.col("profit"))).alias("avg_profit"),
        round2_sum(F.coalesce(exact_sum(F.col("quantity")), F.lit(0))).alias("total_quantity"),
        round2(exact_avg(F.col("quantity"))).alias("avg_quantity"),
        round2(exact_avg(F.col("discount"))).alias("avg_discount"),
        round2(exact_avg(F.col("profit_margin"))).alias("avg_profit_margin"),
    ]


def _attribute_aggs() -> list[Column]:
    return [
        _first_seen("segment").alias("segment"),
        _first_seen("region").alias("region"),
        F.mode(F.col("category"), deterministic=True).alias("category"),
    ]


def _finish_rfm(df: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    recency = (
        F.timestamp_diff("DAY", F.col("last_order_date"), F.lit(as_of).cast("timestamp_ntz"))
        if as_of is not None
        else F.lit(None)
    )
    return df.withColumns(
        {"recency": recency.cast("bigint"), "monetary": F.col("total_sales")}
    )


def value_score(weights: tuple[float, float, float] = VALUE_SCORE_WEIGHTS) -> Column:
    """w_sales * total_sales + w_profit * total_profit + w_freq * frequency."""
    ws, wp, wf = weights
    return F.col("total_sales") * ws + F.col("total_profit") * wp + F.col("frequency") * wf


def customer_rfm(tx: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Recency, frequency, monetary and ten rounded aggregates per customer."""
    as_of = as_of if as_of is not None else default_as_of(tx)
    agg = tx.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*_rfm_aggs())
    return _finish_rfm(agg, as_of).select(*RFM_COLUMNS)


def customer_attributes(tx: DataFrame) -> DataFrame:
    """First-seen segment and region, and most frequent category, per customer."""
    return (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*_attribute_aggs())
        .select(*ATTRIBUTE_COLUMNS)
    )


def customer_features(
    tx: DataFrame,
    as_of: dt.datetime | None = None,
    weights: tuple[float, float, float] = VALUE_SCORE_WEIGHTS,
    extra_metrics: dict[str, Column] | None = None,
) -> DataFrame:
    """RFM, attributes and value score per customer in one aggregation.

    ``extra_metrics`` adds caller-defined aggregates (name -> aggregate
    column) to the same group-by.
    """
    as_of = as_of if as_of is not None else default_as_of(tx)
    extra = [agg.alias(name) for name, agg in (extra_metrics or {}).items()]
    agg = (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*_rfm_aggs(), *_attribute_aggs(), *extra)
    )
    out = _finish_rfm(agg, as_of).withColumn("customer_value_score", value_score(weights))
    return out.select(*FEATURE_COLUMNS, *(extra_metrics or {}).keys())


def most_valuable_customers(features: DataFrame, n: int = 20) -> DataFrame:
    """The n customers with the largest value score (ties by customer_id), ranked."""
    order = [F.desc("customer_value_score"), F.asc("customer_id")]
    return top_n(features, order, n).select(
        "customer_id", "rank", "customer_value_score", "total_sales", "total_profit",
        "frequency", "recency", "region",
    )
