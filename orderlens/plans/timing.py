"""Jobs on order timing over the cleaned lines of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import timing as ops
from orderlens.plans import context


def ship_delay_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ship_delay_by_mode(context.tx(spark, data_dir))


def late_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_landing_report(context.tx(spark, data_dir), context.order_lines(spark, data_dir))


def segment_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.segment_retention_by_cohort(context.tx(spark, data_dir), context.segments(spark, data_dir))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_monthly_customers(context.tx(spark, data_dir))
