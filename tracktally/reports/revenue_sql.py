"""DuckDB reference queries that define the expected output of the revenue reports."""

from tracktally.plans.shared_sql import (
    LATEST_DATE,
    PURCHASES,
    location_revenue_sql,
    monthly_sales_sql,
    rounded,
    rounded_mean,
)

REVENUE_BY_LOCATION = location_revenue_sql("invoice")

TOP_CITIES = """
SELECT billing_country, billing_city, sum(total) AS total_revenue, count(*) AS number_of_invoices
FROM invoice GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, number_of_invoices,
         billing_country NULLS FIRST, billing_city NULLS FIRST
LIMIT 10
"""

REVENUE_LOCATION_ROLLUP = " UNION ALL BY NAME ".join(
    f"""
    SELECT '{level}' AS level, {columns} sum(total) AS total_revenue,
           count(*) AS number_of_invoices, count(DISTINCT customer_id) AS buyers
    FROM invoice GROUP BY ALL HAVING count(*) > 0"""
    for level, columns in [
        ("city", "billing_country, billing_state, billing_city,"),
        ("state", "billing_country, billing_state,"),
        ("country", "billing_country,"),
        ("all", ""),
    ]
)

MONTHLY_SALES = monthly_sales_sql("invoice")

MONTHLY_ORDER_TRENDS = f"""
WITH dated AS (
    SELECT *, date_trunc('month', invoice_date)::DATE AS month_start FROM invoice
    WHERE billing_country IS NOT NULL AND invoice_date IS NOT NULL
),
grid AS (
    SELECT billing_country, unnest((
        SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM dated
    ))::DATE AS month_start
    FROM (SELECT DISTINCT billing_country FROM dated)
),
months AS (
    SELECT billing_country, month_start, count(invoice_id) AS invoices,
           count(DISTINCT customer_id) AS buyers, coalesce(sum(total), 0) AS revenue,
           {rounded_mean("total")} AS avg_order_value
    FROM grid LEFT JOIN dated USING (billing_country, month_start)
    GROUP BY billing_country, month_start
)
SELECT months.*, CASE WHEN earlier.revenue > 0 THEN
       {rounded("100 * (months.revenue - earlier.revenue)", "earlier.revenue", precision=38)}
       END AS growth_percent
FROM months LEFT JOIN months AS earlier
  ON earlier.billing_country = months.billing_country
 AND earlier.month_start = months.month_start - INTERVAL 12 MONTH
"""

REVENUE_BRIDGE = f"""
WITH spending AS (
    SELECT customer_id, year(invoice_date)::INT AS year, coalesce(sum(total), 0) AS amount
    FROM {PURCHASES} GROUP BY ALL
),
compared AS (
    SELECT year, amount, prior, min(year) OVER (PARTITION BY customer_id) AS first_year
    FROM spending
    FULL JOIN (SELECT customer_id, year + 1 AS year, amount AS prior FROM spending)
    USING (customer_id, year)
)
SELECT year, coalesce(sum(prior), 0) AS prior_revenue,
       coalesce(sum(amount) FILTER (year = first_year), 0) AS "new",
       coalesce(sum(amount) FILTER (year > first_year AND prior IS NULL), 0) AS returned,
       coalesce(sum(amount - prior) FILTER (amount > prior), 0) AS grown,
       coalesce(sum(amount - prior) FILTER (amount < prior), 0) AS shrunk,
       coalesce(sum(-prior) FILTER (amount IS NULL), 0) AS lost,
       coalesce(sum(amount), 0) AS revenue
FROM compared WHERE year <= year({LATEST_DATE}) GROUP BY year
"""
