"""Portfolio jobs: product, regional, temporal, growth-share and ranking reports,
advice, the insights document and the executive summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import baskets
from orderlens.operators import insights as insight_ops
from orderlens.operators import portfolio as ops
from orderlens.operators import rankings
from orderlens.operators import slices as slice_ops
from orderlens.plans import context
from orderlens.sources import read_segment_assignments, segment_lookup
from orderlens.sources.storage import write_table


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_metrics(context.tx(spark, data_dir))


def product_custom_kpis(spark: SparkSession, data_dir: str, kpis: dict[str, Column] | None = None) -> DataFrame:
    """Product groups with KPIs of the caller; by default sales per unit and the share of lines sold at a loss."""
    kpis = kpis or {"sales_per_unit": ops.sales_per_unit(), "loss_line_pct": ops.loss_line_pct()}
    metrics = ops.product_metrics(context.tx(spark, data_dir), kpis)
    return metrics.select("category", "sub_category", "total_sales", "order_count", *kpis)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.bought_together(context.tx(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_performance(ops.product_metrics(context.tx(spark, data_dir)))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.regional_performance(context.tx(spark, data_dir))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_totals(context.tx(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_trends(ops.monthly_totals(context.tx(spark, data_dir)))


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.seasonality(context.tx(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_performance(context.tx(spark, data_dir))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_growth(context.tx(spark, data_dir))


def sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_share(context.tx(spark, data_dir))


def portfolio_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.portfolio_matrix(context.tx(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.executive_kpis(context.tx(spark, data_dir))


def ranked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = context.tx(spark, data_dir)
    lookup = context.segments(spark, data_dir)
    attached = slice_ops.attach_segments(tx, lookup) if lookup is not None else None
    return rankings.ranked_totals(tx, attached)


def top_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_subcategories(context.tx(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_customers(context.tx(spark, data_dir))


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.peak_months(context.tx(spark, data_dir))


def product_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.product_leaders(context.tx(spark, data_dir))


def regional_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.regional_leaders(context.tx(spark, data_dir))


def low_margin_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return insight_ops.low_margin_categories(context.tx(spark, data_dir))


def underperforming_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return insight_ops.underperforming_regions(context.tx(spark, data_dir))


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    has_segments = context.segments(spark, data_dir) is not None
    return insight_ops.recommendations(context.tx(spark, data_dir), has_segments)


def insights(spark: SparkSession, data_dir: str) -> DataFrame:
    has_segments = context.segments(spark, data_dir) is not None
    return insight_ops.insights(context.tx(spark, data_dir), has_segments)


def store_portfolio_results(
    spark: SparkSession, tx: DataFrame, lookup: DataFrame | None, out_dir: str
) -> dict[str, str]:
    """Write the portfolio tables and the insights JSON under ``out_dir``.

    The segment-by-category table is written only when a lookup exists.
    Returns table name -> path.
    """
    tables = {
        "product_performance": ops.product_performance(ops.product_metrics(tx)),
        "regional_performance": ops.regional_performance(tx),
        "monthly_trends": ops.monthly_trends(ops.monthly_totals(tx)),
        "seasonality": ops.seasonality(tx),
        "portfolio_matrix": ops.portfolio_matrix(tx),
    }
    if lookup is not None:
        tables["segment_portfolio"] = slice_ops.segment_portfolio(slice_ops.attach_segments(tx, lookup))
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out_dir}/{name}"
        write_table(df.coalesce(1), paths[name])
    paths["insights"] = f"{out_dir}/insights"
    insight_ops.write_insights(insight_ops.insights(tx, lookup is not None), paths["insights"])
    return paths


def portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, build and store every portfolio table and the insights JSON;
    returns the stored insights document read back."""
    tx = context.tx(spark, data_dir)
    lookup = context.segments(spark, data_dir)
    out_dir = context.output_path(spark, data_dir, "portfolio")
    paths = store_portfolio_results(spark, tx, lookup, out_dir)
    return insight_ops.read_insights(spark, paths["insights"])


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executive summary rows, stored as a table and returned."""
    tx = context.tx(spark, data_dir)
    assignments = read_segment_assignments(spark, context.table_path(data_dir, "segment_assignments"))
    lookup = segment_lookup(assignments) if assignments is not None else None
    doc = insight_ops.insights(tx, lookup is not None)
    recs = insight_ops.recommendations(tx, lookup is not None)
    rows = insight_ops.summary_rows(tx, lookup, doc, recs)
    path = context.output_path(spark, data_dir, "summary_report")
    write_table(rows.coalesce(1), path)
    return spark.read.parquet(path).orderBy(
        F.when(F.col("section") == "overview", 1).when(F.col("section") == "segments", 2)
        .when(F.col("section") == "findings", 3).otherwise(4),
        "position",
    )
