"""DuckDB reference query that computes the churn stream's expected result from static invoices."""

from tracktally.plans.shared_sql import LIFETIMES

STREAM_CHURN_STATUS = f"""
SELECT customer_id, max(invoice_date) AS last_purchase, first_churn_date,
       max(invoice_date) + INTERVAL 3 MONTH < (SELECT max(invoice_date) FROM invoice) AS inactive
FROM {LIFETIMES} JOIN invoice USING (customer_id) GROUP BY customer_id, first_churn_date
"""
