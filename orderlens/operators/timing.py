"""When orders ship, land and come back: shipping delays, late lines, cohorts and monthly reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from orderlens.operators.common import not_null


def ship_delay_by_mode(tx: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode and region.

    The means, median and maximum cover lines shipped on or after the order
    date; ``early_lines`` counts those dated before it and ``undated_lines``
    those that lack a date.  A group's delays are few different numbers, so
    its exact median needs no more than their counts.
    """
    days = F.date_diff(F.to_date("ship_date"), F.to_date("order_date"))
    late = F.when(F.col("days") >= 0, F.col("days"))
    return (
        tx.where(not_null("ship_mode", "region"))
        .select("ship_mode", "region", days.alias("days"))
        .groupBy("ship_mode", "region")
        .agg(
            F.count(late).alias("lines"),
            F.avg(late).alias("avg_days"),
            F.percentile(late, F.lit(0.5)).alias("median_days"),
            F.max(late).alias("max_days"),
            F.count(F.when(F.col("days") < 0, 1)).alias("early_lines"),
            F.count(F.when(F.col("days").isNull(), 1)).alias("undated_lines"),
        )
    )


def late_landing_report(tx: DataFrame, landed: DataFrame) -> DataFrame:
    """Lines, sales and profit per order month and landing delay.

    ``landed`` gives the ``ingested_at`` of every ``row_id``.  ``band`` is the
    number of days from order to landing.
    """
    days = F.date_diff(F.to_date("ingested_at"), F.to_date("order_date"))
    band = F.when(days < 0, "<0").when(days < 7, "0-6").when(days < 30, "7-29").when(days < 90, "30-89").otherwise("90+")
    bands = (
        tx.where(not_null("order_date"))
        .select("row_id", "order_date", "order_year", "order_month", "sales", "profit")
        .join(landed.select("row_id", "ingested_at"), "row_id")
        .groupBy("order_year", "order_month", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    )
    month = F.sum("sales").over(Window.partitionBy("order_year", "order_month"))
    return bands.withColumn("pct_of_month_sales", F.try_divide(F.col("sales") * 100, month))


def segment_retention_by_cohort(tx: DataFrame, lookup: DataFrame) -> DataFrame:
    """Customers per segment and year of first order, and how many ordered again in the next year.

    What followed the latest order year is unknown, so its figures are null.
    """
    years = tx.where(not_null("customer_id", "order_date")).select("customer_id", F.year("order_date").alias("year")).distinct()
    first = years.groupBy("customer_id").agg(F.min("year").alias("cohort_year"))
    again = years.select("customer_id", (F.col("year") - 1).alias("cohort_year"), F.lit(1).alias("came_back"))
    groups = (
        first.join(again, ["customer_id", "cohort_year"], "left")
        .join(lookup.where(not_null("segment_name")).select("customer_id", "segment_name"), "customer_id")
        .groupBy("segment_name", "cohort_year")
        .agg(F.count(F.lit(1)).alias("customers"), F.count("came_back").alias("returned"))
    )
    latest = years.agg(F.max("year")).first()[0]
    returned = F.when(F.col("cohort_year") < F.lit(latest), F.col("returned"))
    return groups.select("segment_name", "cohort_year", "customers", returned.alias("returned"), (returned / F.col("customers") * 100).alias("returned_pct"))


def approx_monthly_customers(tx: DataFrame, error: float = 0.015) -> DataFrame:
    """Approximate distinct customers and orders per calendar month, from sketches of fixed size."""
    return tx.where(not_null("order_date")).groupBy("order_year", "order_month").agg(
        F.approx_count_distinct("customer_id", error).alias("customers"), F.approx_count_distinct("order_id", error).alias("orders")
    )
