"""DuckDB reference queries that compute revenue streams' expected results from static tables."""

from tracktally.plans.shared_sql import (
    CORRECTED_INVOICES,
    location_revenue_sql,
    monthly_sales_sql,
)

STREAM_DAILY_REVENUE = """
SELECT invoice_date::DATE AS sale_date, billing_country, count(*) AS number_of_invoices,
       sum(total) AS total_revenue
FROM invoice WHERE invoice_date IS NOT NULL GROUP BY ALL
"""

STREAM_MONTHLY_SALES = monthly_sales_sql("invoice")

STREAM_CORRECTED_LOCATION_REVENUE = location_revenue_sql(CORRECTED_INVOICES)
