"""Jobs over landed order lines: parsing, cleaning, quality reports.

Every job takes the Spark session and the folder holding the source tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import is_missing, null_if_missing, parse_decimal, parse_timestamp
from orderlens.operators import cleaning as clean_ops
from orderlens.operators import customers as customer_ops
from orderlens.operators import quality
from orderlens.plans import context
from orderlens.session import settings
from orderlens.sources import read_cleaned, star_schema_lines
from orderlens.sources.star_schema import STAR_SCHEMA_TABLES


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and ship date texts next to their parsed timestamps, for every landed line."""
    lines = context.order_lines(spark, data_dir)
    return lines.select(
        "row_id",
        "order_date",
        parse_timestamp(null_if_missing(F.col("order_date"))).alias("order_date_ts"),
        "ship_date",
        parse_timestamp(null_if_missing(F.col("ship_date"))).alias("ship_date_ts"),
    )


def drop_incomplete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that have a customer, a sales and a profit value (as stored)."""
    lines = context.order_lines(spark, data_dir)
    keep = ~is_missing(F.col("customer_id")) & ~is_missing(F.col("sales")) & ~is_missing(F.col("profit"))
    return lines.where(keep).select("row_id", "order_id", "customer_id", "sales", "profit")


def dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept line of each group of re-delivered copies, with the group size."""
    lines = context.order_lines(spark, data_dir)
    complete = clean_ops.drop_incomplete(clean_ops.parse_dates(clean_ops.mark_missing(lines)))
    return clean_ops.collapse_copies(complete, told_by=clean_ops.LINE_MARKS).select(
        "row_id", "order_id", F.col("copies").cast("bigint").alias("copies")
    )


def parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, quantity, discount and profit of every landed line as doubles."""
    lines = context.order_lines(spark, data_dir)
    return lines.select(
        "row_id", *[parse_decimal(F.col(c)).alias(c) for c in clean_ops.MEASURE_COLUMNS]
    )


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed lines and store them; returns the stored cleaned lines."""
    return context.cleaned(spark, data_dir).tx


def sales_outlier_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact fences of sales and then profit used by cleaning, with rows removed."""
    return context.cleaned(spark, data_dir).fences


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each cleaning step."""
    return context.cleaned(spark, data_dir).audit


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and profit fences from mergeable quantile sketches (one pass each)."""
    staged = clean_ops.typed_unique_lines(context.order_lines(spark, data_dir)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        with settings(spark, clean_ops.PARSE_SETTINGS):
            sales, profit, _, _ = clean_ops.chained_fences(staged, approximate=True)
    finally:
        staged.unpersist()
    return clean_ops.fence_frame(spark, [sales, profit])


def reload_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored cleaned lines back with their fixed schema."""
    run = context.cleaned(spark, data_dir)
    return read_cleaned(spark, run.path).select(
        "row_id", "order_id", "order_date", "customer_id", "sales", "profit",
        "order_year", "order_month", "profit_margin",
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every landed column."""
    return quality.profile_columns(context.order_lines(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and missing markers per landed column."""
    return quality.null_counts(context.order_lines(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric columns of the cleaned lines."""
    return quality.describe_numeric(context.tx(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the cleaned lines."""
    return quality.dataset_summary(context.tx(spark, data_dir))


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five landed lines in file order."""
    return quality.preview(
        context.order_lines(spark, data_dir),
        5,
        ["row_id", "ingested_at", "order_id", "order_date", "customer_id", "sales", "profit"],
    )


def _star_schema_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        result = clean_ops.clean_typed_lines(star_schema_lines(spark, data_dir))
        tx = result.tx.persist(StorageLevel.MEMORY_AND_DISK)
        tx.count()
        result.release()
        return tx

    return context._memo(spark, data_dir, "star_tx", build, STAR_SCHEMA_TABLES)


def star_schema_clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines built from the star schema, cleaned and summarised."""
    tx = _star_schema_tx(spark, data_dir)
    return tx.agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("total_profit"),
        F.avg("profit_margin").alias("avg_profit_margin"),
    )


def star_schema_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features over lines built from the star schema."""
    feats = customer_ops.customer_features(_star_schema_tx(spark, data_dir))
    return feats.select(
        "customer_id", "frequency", "recency", "total_sales", "total_profit",
        "customer_value_score", "region",
    )

