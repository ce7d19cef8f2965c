"""DuckDB reference queries that compute the line streams' expected results from static tables."""

from tracktally.plans.shared_sql import PRICED_LINES

STREAM_DEDUP_INVOICE_LINES = """
SELECT min(invoice_line_id) AS invoice_line_id, invoice_id, track_id, unit_price, quantity,
       count(*) AS postings
FROM invoice_line GROUP BY ALL
"""

STREAM_INVOICE_BASKETS = f"""
SELECT invoice_id, customer_id, total AS spending, count(*) AS total_track,
       sum(revenue) AS line_revenue
FROM invoice JOIN {PRICED_LINES} USING (invoice_id) GROUP BY ALL
"""
