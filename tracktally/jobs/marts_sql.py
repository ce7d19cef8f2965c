"""DuckDB reference queries for the data marts."""

from tracktally.plans.shared_sql import BUYERS, LATEST_DATE, PURCHASES, CATALOGUED_LINES

SALES_FACT_TABLE = f"""
SELECT invoice_line_id, invoice_id, customer_id, invoice_date, billing_country, track_id,
       track_name, album_id, title, artist_id, artist_name, genre_id, genre_name, revenue
FROM {CATALOGUED_LINES}
"""

CUSTOMER_VALUE_TABLE = f"SELECT * FROM {BUYERS} WHERE customer_id IS NOT NULL"

CUSTOMER_LIFETIME_SNAPSHOTS = f"""
WITH years AS (
    SELECT unnest(generate_series(year(min(invoice_date)), year(max(invoice_date)))) AS year
    FROM invoice
), snapshots AS (
    SELECT least(make_date(year, 12, 31), {LATEST_DATE}) AS snapshot_date FROM years
), seen AS (
    SELECT *, coalesce(invoice_id IN (SELECT invoice_id FROM invoice_line), false) AS has_lines,
           (invoice_date::DATE + INTERVAL 12 MONTH)::DATE < coalesce(lead(invoice_date::DATE) OVER (
               PARTITION BY snapshot_date, customer_id ORDER BY invoice_date
           ), snapshot_date) AS lapsed
    FROM snapshots JOIN {PURCHASES} ON invoice_date::DATE <= snapshot_date
)
SELECT snapshot_date, customer_id, min(invoice_date) FILTER (has_lines) AS first_purchase,
       max(invoice_date) FILTER (has_lines) AS last_purchase,
       count(*) FILTER (has_lines) AS invoices, sum(total) FILTER (has_lines) AS clv,
       max(lapsed)::INT AS churned
FROM seen GROUP BY ALL HAVING invoices > 0
"""
