"""Product, regional, temporal and growth-share analyses of cleaned lines.

Every report is a group-by over ``tx`` whose result has one row per
dimension value (product group, region and state, month, category), so the
windows that compare a row with the whole result (maxima, shares, medians,
previous month) run over a few hundred rows at most, whatever the size of
``tx``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import exact_avg, exact_sum, month_abbrev, round2, round2_sum, safe_div
from orderlens.operators.common import not_null, rank_groups

# Weights of the product performance score: sales, profit, margin, line count.
PERFORMANCE_WEIGHTS = (0.3, 0.3, 0.2, 0.2)

PRODUCT_METRICS = [
    "total_sales", "avg_sales", "order_count", "total_profit", "avg_profit", "total_quantity",
    "avg_discount", "avg_profit_margin", "revenue_per_order", "profit_per_order",
]

# Quadrant names of the growth-share matrix.
STARS, CASH_COWS, QUESTION_MARKS, DOGS = "Stars", "Cash Cows", "Question Marks", "Dogs"


def total(c: str) -> Column:
    """Exact sum of a measure as a double (0 for no values)."""
    return F.coalesce(exact_sum(F.col(c)), F.lit(0)).cast("double")


def mean(c: str) -> Column:
    """Exact mean of a measure as a double (null for no values)."""
    return exact_avg(F.col(c)).cast("double")


def product_metrics(tx: DataFrame, extra_metrics: dict[str, Column] | None = None) -> DataFrame:
    """Rounded aggregates per (category, sub_category); per-line ratios from the rounded values.

    ``extra_metrics`` adds aggregates of the caller (name -> aggregate column
    over the lines of a group) to the same group-by, after all other columns.
    A name that a product metric or group already has raises a ``ValueError``.
    """
    extra = extra_metrics or {}
    taken = {"category", "sub_category", *PRODUCT_METRICS} & set(extra)
    if taken:
        raise ValueError(f"product metrics already have {', '.join(sorted(taken))}")
    agg = (
        tx.where(not_null("category", "sub_category"))
        .groupBy("category", "sub_category")
        .agg(
            round2_sum(F.coalesce(exact_sum(F.col("sales")), F.lit(0))).alias("total_sales"),
            round2(exact_avg(F.col("sales"))).alias("avg_sales"),
            F.count(F.lit(1)).cast("bigint").alias("order_count"),
            round2_sum(F.coalesce(exact_sum(F.col("profit")), F.lit(0))).alias("total_profit"),
            round2(exact_avg(F.col("profit"))).alias("avg_profit"),
            round2_sum(F.coalesce(exact_sum(F.col("quantity")), F.lit(0))).alias("total_quantity"),
            round2(exact_avg(F.col("discount"))).alias("avg_discount"),
            round2(exact_avg(F.col("profit_margin"))).alias("avg_profit_margin"),
            *[metric.alias(name) for name, metric in extra.items()],
        )
    )
    ratios = agg.withColumns(
        {
            "revenue_per_order": safe_div(F.col("total_sales"), F.col("order_count")),
            "profit_per_order": safe_div(F.col("total_profit"), F.col("order_count")),
        }
    )
    return ratios.select("category", "sub_category", *PRODUCT_METRICS, *extra)


def sales_per_unit() -> Column:
    """Sales divided by quantity over lines with a quantity; null when the quantities add up to 0."""
    sales = F.when(F.col("quantity").isNotNull(), F.col("sales"))
    return safe_div(exact_sum(sales), exact_sum(F.col("quantity")))


def loss_line_pct() -> Column:
    """Lines sold at a loss, as a percent of all lines."""
    return safe_div(F.count_if(F.col("profit") < 0) * 100, F.count(F.lit(1)))


def product_performance(
    metrics: DataFrame, weights: tuple[float, float, float, float] = PERFORMANCE_WEIGHTS
) -> DataFrame:
    """Weighted score of max-normalised sales, profit, margin and line count, ranked."""
    everything = Window.partitionBy()
    ws, wp, wm, wc = weights

    def term(c: str, w: float) -> Column:
        return safe_div(F.col(c), F.max(c).over(everything)) * w

    scored = metrics.withColumn(
        "performance_score",
        (term("total_sales", ws) + term("total_profit", wp) + term("avg_profit_margin", wm)
         + term("order_count", wc)) * 100,
    )
    ranked = rank_groups(
        scored,
        [F.desc_nulls_last("performance_score"), F.asc("category"), F.asc("sub_category")],
    )
    return ranked.select(
        "category", "sub_category", "total_sales", "total_profit", "avg_profit_margin",
        "order_count", "performance_score", "rank",
    )


def regional_performance(tx: DataFrame) -> DataFrame:
    """Rounded sales and profit, distinct customers and orders per (region, state)."""
    agg = (
        tx.where(not_null("region", "state"))
        .groupBy("region", "state")
        .agg(
            round2_sum(F.coalesce(exact_sum(F.col("sales")), F.lit(0))).alias("total_sales"),
            round2(exact_avg(F.col("sales"))).alias("avg_sales"),
            round2_sum(F.coalesce(exact_sum(F.col("profit")), F.lit(0))).alias("total_profit"),
            round2(exact_avg(F.col("profit"))).alias("avg_profit"),
            F.count_distinct("customer_id").cast("bigint").alias("unique_customers"),
            F.count_distinct("order_id").cast("bigint").alias("total_orders"),
            round2(exact_avg(F.col("profit_margin"))).alias("avg_profit_margin"),
        )
    )
    return agg.withColumns(
        {
            "sales_per_customer": safe_div(F.col("total_sales"), F.col("unique_customers")),
            "orders_per_customer": safe_div(F.col("total_orders"), F.col("unique_customers")),
        }
    )


def monthly_totals(tx: DataFrame) -> DataFrame:
    """Rounded sales and profit, distinct orders and customers per order month."""
    return (
        tx.where(F.col("order_date").isNotNull())
        .groupBy("order_year", "order_month")
        .agg(
            round2_sum(F.coalesce(exact_sum(F.col("sales")), F.lit(0))).alias("monthly_sales"),
            round2_sum(F.coalesce(exact_sum(F.col("profit")), F.lit(0))).alias("monthly_profit"),
            F.count_distinct("order_id").cast("bigint").alias("monthly_orders"),
            F.count_distinct("customer_id").cast("bigint").alias("monthly_customers"),
        )
    )


def monthly_trends(totals: DataFrame) -> DataFrame:
    """Month-over-month growth in percent against the previous month present."""
    by_month = Window.orderBy("order_year", "order_month")

    def growth(c: str) -> Column:
        return (safe_div(F.col(c), F.lag(c).over(by_month)) - 1) * 100

    return totals.withColumns(
        {"sales_growth": growth("monthly_sales"), "profit_growth": growth("monthly_profit")}
    ).orderBy("order_year", "order_month")


def seasonality(tx: DataFrame) -> DataFrame:
    """Mean line sales and profit and line count per month of the year."""
    return (
        tx.where(F.col("order_month").isNotNull())
        .groupBy("order_month")
        .agg(
            round2(exact_avg(F.col("sales"))).alias("avg_monthly_sales"),
            round2(exact_avg(F.col("profit"))).alias("avg_monthly_profit"),
            F.count("order_id").cast("bigint").alias("avg_monthly_orders"),
        )
        .select(
            "order_month",
            month_abbrev(F.col("order_month")).alias("month_name"),
            "avg_monthly_sales",
            "avg_monthly_profit",
            "avg_monthly_orders",
        )
    )


def category_performance(tx: DataFrame) -> DataFrame:
    """Sales and profit sums and distinct orders per category."""
    return (
        tx.where(not_null("category"))
        .groupBy("category")
        .agg(
            total("sales").alias("sales"),
            total("profit").alias("profit"),
            F.count_distinct("order_id").cast("bigint").alias("order_count"),
        )
    )


def year_span(tx: DataFrame) -> tuple[int | None, int | None]:
    """Smallest and largest non-null order year of the table (one-row aggregate)."""
    row = tx.agg(F.min("order_year"), F.max("order_year")).first()
    return row[0], row[1]


def _growth_columns(first_year, last_year) -> list[Column]:
    def year_sum(y):
        if y is None:
            return F.lit(None).cast("double")
        return exact_sum(F.when(F.col("order_year") == y, F.col("sales"))).cast("double")

    return [year_sum(first_year).alias("first_sales"), year_sum(last_year).alias("last_sales")]


def growth_rate(first_year, last_year) -> Column:
    """Growth in percent of last-year over first-year sales, with the zero and null rules."""
    fs, ls = F.col("first_sales"), F.col("last_sales")
    one_year = F.lit(first_year is not None and first_year == last_year)
    return (
        F.when(one_year, F.lit(0.0))
        .when(fs.isNull() & ls.isNull(), F.lit(None))
        .when(fs.isNull() | ls.isNull(), F.lit(0.0))
        .when((fs == 0) & (ls == 0), F.lit(0.0))
        .when(fs == 0, F.lit(None))
        .otherwise((ls - fs) / fs * 100)
        .cast("double")
    )


def category_growth(tx: DataFrame) -> DataFrame:
    """Each category's sales growth between the first and last order year of the table."""
    first_year, last_year = year_span(tx)
    agg = tx.where(not_null("category")).groupBy("category").agg(*_growth_columns(first_year, last_year))
    return agg.select(
        "category",
        F.lit(first_year).cast("int").alias("first_year"),
        F.lit(last_year).cast("int").alias("last_year"),
        "first_sales",
        "last_sales",
        growth_rate(first_year, last_year).alias("growth_rate"),
    )


def sales_share(tx: DataFrame, dimensions: tuple[str, ...] = ("category", "region")) -> DataFrame:
    """Each group's percent of the sales of its dimension (null keys left out).

    All dimensions come from one scan: a grouping set per dimension.
    """
    sets = [[d] for d in dimensions]
    grouped = tx.groupingSets(sets, *dimensions).agg(
        total("sales").alias("sales"), F.grouping_id().alias("_gid")
    )
    n = len(dimensions)
    parts = []
    for i, d in enumerate(dimensions):
        gid = sum(1 << (n - 1 - j) for j in range(n) if j != i)
        parts.append(
            grouped.where((F.col("_gid") == gid) & F.col(d).isNotNull()).select(
                F.lit(d).alias("dimension"), F.col(d).alias("value"), "sales"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    per_dim = Window.partitionBy("dimension")
    return out.withColumn("share", safe_div(F.col("sales"), F.sum("sales").over(per_dim)) * 100)


def portfolio_matrix(tx: DataFrame) -> DataFrame:
    """Growth-share matrix: share and growth per category, split at their medians.

    Sales, profit, distinct orders and both end-year sums come from one
    group-by; share and the medians are windows over the category rows.
    """
    first_year, last_year = year_span(tx)
    agg = (
        tx.where(not_null("category"))
        .groupBy("category")
        .agg(
            total("sales").alias("sales"),
            total("profit").alias("profit"),
            F.count_distinct("order_id").cast("bigint").alias("order_count"),
            *_growth_columns(first_year, last_year),
        )
    )
    everything = Window.partitionBy()
    scored = agg.withColumns(
        {
            "market_share": safe_div(F.col("sales"), F.sum("sales").over(everything)) * 100,
            "growth_rate": growth_rate(first_year, last_year),
        }
    ).withColumns(
        {
            "_share_median": F.median("market_share").over(everything),
            "_growth_median": F.median("growth_rate").over(everything),
        }
    )
    high_share = F.col("market_share") >= F.col("_share_median")
    high_growth = F.col("growth_rate") >= F.col("_growth_median")
    quadrant = (
        F.when(high_share & high_growth, STARS)
        .when(high_share & (F.col("growth_rate") < F.col("_growth_median")), CASH_COWS)
        .when(~high_share & high_growth, QUESTION_MARKS)
        .otherwise(DOGS)
    )
    return scored.select(
        "category", "sales", "profit", "order_count", "market_share", "growth_rate",
        quadrant.alias("portfolio_category"),
    )


def executive_kpis(tx: DataFrame) -> DataFrame:
    """Company-wide sales, profit, mean margin, customers, orders and sales per order."""
    return tx.agg(
        total("sales").alias("total_sales"),
        total("profit").alias("total_profit"),
        F.avg("profit_margin").alias("avg_profit_margin"),
        F.count_distinct("customer_id").cast("bigint").alias("total_customers"),
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
    ).withColumn("avg_order_value", safe_div(F.col("total_sales"), F.col("total_orders")))
