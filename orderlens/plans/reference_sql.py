"""DuckDB SQL that states what several jobs return, used to test them.

Each constant is a complete query over the source tables registered as views
under their names (``order_lines``, ``segment_assignments``, ...).  The
cleaned-lines query is the shared prefix: a ``WITH`` list ending in ``tx``.
"""

from __future__ import annotations

from orderlens.functions.text import MISSING_MARKERS
from orderlens.sources.order_lines import TEXT_COLUMNS

_MARKERS = ", ".join("'" + m + "'" for m in MISSING_MARKERS)
_MARKED = ",\n    ".join(
    f"CASE WHEN {c} IS NULL OR trim({c}) IN ({_MARKERS}) THEN NULL ELSE {c} END AS {c}" for c in TEXT_COLUMNS
)


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN try_strptime(trim({c}), '%Y-%m-%d') "
        f"WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}} ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d') "
        f"THEN try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match(trim({c}), '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
        f"THEN try_strptime(trim({c}), '%m/%d/%Y') END"
    )


def _number(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)) THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    )


_KEYS = ", ".join(TEXT_COLUMNS)

# The cleaned line table ``tx``: markers, dates, completeness, copies, numbers, two chained fences.
CLEANED_LINES_CTE = f"""
WITH marked AS (
  SELECT row_id, ingested_at,
    {_MARKED}
  FROM order_lines
),
dated AS (
  SELECT * REPLACE ({_date('order_date')} AS order_date, {_date('ship_date')} AS ship_date) FROM marked
),
complete AS (
  SELECT * FROM dated WHERE customer_id IS NOT NULL AND sales IS NOT NULL AND profit IS NOT NULL
),
deduped AS (
  SELECT min(row_id) AS row_id, {_KEYS} FROM complete GROUP BY {_KEYS}
),
typed AS (
  SELECT * REPLACE ({_number('sales')} AS sales, {_number('quantity')} AS quantity,
                    {_number('discount')} AS discount, {_number('profit')} AS profit)
  FROM deduped
),
sales_q AS (SELECT quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.75) AS q3 FROM typed),
after_sales AS (
  SELECT typed.* FROM typed, sales_q
  WHERE sales BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
),
profit_q AS (SELECT quantile_cont(profit, 0.25) AS q1, quantile_cont(profit, 0.75) AS q3 FROM after_sales),
tx AS (
  SELECT after_sales.*,
         CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(month(order_date) AS INTEGER) AS order_month,
         CASE WHEN sales = 0 THEN NULL ELSE profit / sales * 100 END AS profit_margin
  FROM after_sales, profit_q
  WHERE profit BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
)
"""

CLEANED_LINES_SQL = CLEANED_LINES_CTE + """
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, segment, region, state, city,
       product_id, category, sub_category, product_name, sales, quantity, discount, profit,
       order_year, order_month, profit_margin
FROM tx
"""

DATASET_SUMMARY_SQL = CLEANED_LINES_CTE + """
SELECT count(*) AS lines, count(DISTINCT customer_id) AS customers,
       min(order_date) AS first_order, max(order_date) AS last_order,
       sum(sales) AS total_sales, sum(profit) AS total_profit, avg(profit_margin) AS avg_profit_margin
FROM tx
"""

EXECUTIVE_KPIS_SQL = CLEANED_LINES_CTE + """
SELECT sum(sales) AS total_sales, sum(profit) AS total_profit, avg(profit_margin) AS avg_profit_margin,
       count(DISTINCT customer_id) AS total_customers, count(DISTINCT order_id) AS total_orders,
       sum(sales) / nullif(count(DISTINCT order_id), 0) AS avg_order_value
FROM tx
"""

PRODUCT_METRICS_SQL = CLEANED_LINES_CTE + """
SELECT category, sub_category,
       round_even(sum(CAST(sales AS DECIMAL(38,10))), 2)::DOUBLE AS total_sales,
       round_even(sum(CAST(sales AS DECIMAL(38,10)))::DOUBLE / count(sales), 2) AS avg_sales,
       count(*) AS order_count,
       round_even(sum(CAST(profit AS DECIMAL(38,10))), 2)::DOUBLE AS total_profit,
       round_even(sum(CAST(profit AS DECIMAL(38,10)))::DOUBLE / count(profit), 2) AS avg_profit,
       round_even(coalesce(sum(CAST(quantity AS DECIMAL(38,10))), 0), 2)::DOUBLE AS total_quantity,
       round_even(sum(CAST(discount AS DECIMAL(38,10)))::DOUBLE / count(discount), 2) AS avg_discount,
       round_even(sum(CAST(profit_margin AS DECIMAL(38,10)))::DOUBLE / count(profit_margin), 2) AS avg_profit_margin,
       round_even(sum(CAST(sales AS DECIMAL(38,10))), 2)::DOUBLE / count(*) AS revenue_per_order,
       round_even(sum(CAST(profit AS DECIMAL(38,10))), 2)::DOUBLE / count(*) AS profit_per_order
FROM tx WHERE category IS NOT NULL AND sub_category IS NOT NULL
GROUP BY category, sub_category
"""

MONTHLY_TOTALS_SQL = CLEANED_LINES_CTE + """
SELECT order_year, order_month,
       round_even(sum(CAST(sales AS DECIMAL(38,10))), 2)::DOUBLE AS monthly_sales,
       round_even(sum(CAST(profit AS DECIMAL(38,10))), 2)::DOUBLE AS monthly_profit,
       count(DISTINCT order_id) AS monthly_orders, count(DISTINCT customer_id) AS monthly_customers
FROM tx WHERE order_date IS NOT NULL
GROUP BY order_year, order_month
"""

REGION_SUMMARY_SQL = CLEANED_LINES_CTE + """
SELECT region, sum(sales) AS sales, sum(profit) AS profit, count(DISTINCT customer_id) AS customers
FROM tx WHERE region IS NOT NULL GROUP BY region
"""

TOP_CUSTOMERS_SQL = CLEANED_LINES_CTE + """
SELECT customer_id, sales, CAST(row_number() OVER (ORDER BY sales DESC, customer_id) AS INTEGER) AS rank
FROM (SELECT customer_id, sum(sales) AS sales FROM tx WHERE customer_id IS NOT NULL GROUP BY customer_id)
QUALIFY rank <= 10
"""

HIGH_DISCOUNT_MARGIN_SQL = CLEANED_LINES_CTE + """
SELECT count(*) FILTER (WHERE discount > 0.5) AS lines,
       avg(profit_margin) FILTER (WHERE discount > 0.5) AS avg_profit_margin
FROM tx
"""

CUSTOMER_FEATURES_SQL = CLEANED_LINES_CTE + """
, as_of AS (SELECT max(order_date) + INTERVAL 1 DAY AS t FROM tx),
cat_counts AS (
  SELECT customer_id, category, count(*) AS n FROM tx
  WHERE customer_id IS NOT NULL AND category IS NOT NULL GROUP BY customer_id, category
),
top_cat AS (
  SELECT customer_id, arg_min(category, (-n, category)) AS category FROM cat_counts GROUP BY customer_id
),
agg AS (
  SELECT customer_id,
         count(order_date) AS frequency,
         max(order_date) AS last_order_date,
         round_even(coalesce(sum(CAST(sales AS DECIMAL(38,10))), 0), 2)::DOUBLE AS total_sales,
         round_even(sum(CAST(sales AS DECIMAL(38,10)))::DOUBLE / count(sales), 2) AS avg_sales,
         round_even(coalesce(sum(CAST(profit AS DECIMAL(38,10))), 0), 2)::DOUBLE AS total_profit,
         round_even(sum(CAST(profit AS DECIMAL(38,10)))::DOUBLE / count(profit), 2) AS avg_profit,
         round_even(coalesce(sum(CAST(quantity AS DECIMAL(38,10))), 0), 2)::DOUBLE AS total_quantity,
         round_even(sum(CAST(quantity AS DECIMAL(38,10)))::DOUBLE / count(quantity), 2) AS avg_quantity,
         round_even(sum(CAST(discount AS DECIMAL(38,10)))::DOUBLE / count(discount), 2) AS avg_discount,
         round_even(sum(CAST(profit_margin AS DECIMAL(38,10)))::DOUBLE / count(profit_margin), 2) AS avg_profit_margin,
         arg_min(segment, row_id) FILTER (WHERE segment IS NOT NULL) AS segment,
         arg_min(region, row_id) FILTER (WHERE region IS NOT NULL) AS region
  FROM tx WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT agg.customer_id, frequency, last_order_date, total_sales, avg_sales, total_profit, avg_profit,
       total_quantity, avg_quantity, avg_discount, avg_profit_margin,
       CAST(floor(epoch(as_of.t - last_order_date) / 86400) AS BIGINT) AS recency,
       total_sales AS monetary, segment, region, top_cat.category,
       total_sales * 0.4 + total_profit * 0.4 + frequency * 0.2 AS customer_value_score
FROM agg CROSS JOIN as_of LEFT JOIN top_cat USING (customer_id)
"""

SEASONALITY_SQL = CLEANED_LINES_CTE + """
SELECT order_month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][order_month] AS month_name,
       round_even(sum(CAST(sales AS DECIMAL(38,10)))::DOUBLE / count(sales), 2) AS avg_monthly_sales,
       round_even(sum(CAST(profit AS DECIMAL(38,10)))::DOUBLE / count(profit), 2) AS avg_monthly_profit,
       count(order_id) AS avg_monthly_orders
FROM tx WHERE order_month IS NOT NULL GROUP BY order_month
"""

CATEGORY_PERFORMANCE_SQL = CLEANED_LINES_CTE + """
SELECT category, sum(sales) AS sales, sum(profit) AS profit, count(DISTINCT order_id) AS order_count
FROM tx WHERE category IS NOT NULL GROUP BY category
"""

SALES_TREND_SQL = CLEANED_LINES_CTE + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales) AS sales
FROM tx WHERE order_date IS NOT NULL GROUP BY 1
"""

LOW_MARGIN_CATEGORIES_SQL = CLEANED_LINES_CTE + """
SELECT category, avg(profit_margin) AS avg_profit_margin
FROM tx WHERE category IS NOT NULL GROUP BY category HAVING avg(profit_margin) < 10
"""

UNDERPERFORMING_REGIONS_SQL = CLEANED_LINES_CTE + """
SELECT region, sales, mean_region_sales FROM (
  SELECT region, sum(sales) AS sales, avg(sum(sales)) OVER () AS mean_region_sales
  FROM tx WHERE region IS NOT NULL GROUP BY region
) WHERE sales < mean_region_sales
"""

PEAK_MONTHS_SQL = CLEANED_LINES_CTE + """
SELECT order_month, avg_sales, CAST(row_number() OVER (ORDER BY avg_sales DESC, order_month) AS INTEGER) AS rank
FROM (SELECT order_month, avg(sales) AS avg_sales FROM tx WHERE order_month IS NOT NULL GROUP BY order_month)
QUALIFY rank <= 3
"""

PRODUCT_CUSTOM_KPIS_SQL = CLEANED_LINES_CTE + """
SELECT category, sub_category,
       round_even(sum(CAST(sales AS DECIMAL(38,10))), 2)::DOUBLE AS total_sales,
       count(*) AS order_count,
       sum(sales) FILTER (WHERE quantity IS NOT NULL) / nullif(sum(quantity), 0) AS sales_per_unit,
       100.0 * count(*) FILTER (WHERE profit < 0) / count(*) AS loss_line_pct
FROM tx WHERE category IS NOT NULL AND sub_category IS NOT NULL
GROUP BY category, sub_category
"""

CUSTOMER_HISTORY_SQL = CLEANED_LINES_CTE + """
, quarters AS (
  SELECT DISTINCT CAST(date_trunc('quarter', order_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end
  FROM tx WHERE order_date IS NOT NULL
),
totals AS (
  SELECT quarter_end, customer_id,
         CAST(quarter_end - CAST(max(order_date) AS DATE) + 1 AS BIGINT) AS recency, count(*) AS frequency,
         round_even(sum(CAST(sales AS DECIMAL(38,10))), 2)::DOUBLE AS monetary,
         round_even(sum(CAST(profit AS DECIMAL(38,10))), 2)::DOUBLE AS total_profit
  FROM quarters JOIN tx ON CAST(order_date AS DATE) <= quarter_end
  WHERE customer_id IS NOT NULL GROUP BY quarter_end, customer_id
)
SELECT *, 0.4 * monetary + 0.4 * total_profit + 0.2 * frequency AS customer_value_score FROM totals
"""

BOUGHT_TOGETHER_SQL = CLEANED_LINES_CTE + """
, baskets AS (SELECT DISTINCT order_id, product_id FROM tx WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
single AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM baskets)::DOUBLE / (a.orders * b.orders) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
"""

RFM_SCORES_SQL = "WITH features AS (" + CUSTOMER_FEATURES_SQL + """),
scores AS (
  SELECT customer_id, recency, frequency, monetary,
         CASE WHEN recency IS NOT NULL THEN 1 + 5 * (rank() OVER (ORDER BY recency DESC NULLS LAST) - 1) // count(recency) OVER () END AS r_score,
         CASE WHEN frequency IS NOT NULL THEN 1 + 5 * (rank() OVER (ORDER BY frequency NULLS LAST) - 1) // count(frequency) OVER () END AS f_score,
         CASE WHEN monetary IS NOT NULL THEN 1 + 5 * (rank() OVER (ORDER BY monetary NULLS LAST) - 1) // count(monetary) OVER () END AS m_score
  FROM features
)
SELECT *, r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_cell FROM scores
"""
