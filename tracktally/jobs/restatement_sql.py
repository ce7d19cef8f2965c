"""DuckDB reference query for a release's reconciliation, computed at invoice line level."""

from tracktally.plans.shared_sql import CORRECTED_INVOICES, PRICED_LINES

_RECONCILIATION_KEY = "{'month_start': date_trunc('month', invoice_date)::DATE, 'country': billing_country}"

PUBLISH_RESTATED_SALES = f"""
WITH fates AS (
    SELECT coalesce(revenue, 0) AS amount, old, new, invoice_line_id = min(invoice_line_id) OVER (
        PARTITION BY invoice_id, track_id, unit_price, quantity) AS kept
    FROM {PRICED_LINES}
    LEFT JOIN (SELECT invoice_id, {_RECONCILIATION_KEY} AS old FROM invoice) USING (invoice_id)
    LEFT JOIN (SELECT invoice_id, {_RECONCILIATION_KEY} AS new FROM {CORRECTED_INVOICES}) USING (invoice_id)
), bookings(cell, raw, repeated, deleted, moved_out, moved_in, published) AS (
    SELECT old, amount, if(kept, 0, amount), if(kept AND new IS NULL, amount, 0),
           if(kept AND new IS NOT NULL AND new IS DISTINCT FROM old, amount, 0), 0, 0
    FROM fates WHERE old IS NOT NULL
    UNION ALL
    SELECT new, 0, 0, 0, 0, if(new IS DISTINCT FROM old, amount, 0), amount
    FROM fates WHERE kept AND new IS NOT NULL
)
SELECT cell.month_start AS month_start, cell.country AS billing_country, sum(raw) AS raw_revenue,
       sum(repeated) AS repeated_revenue, sum(deleted) AS deleted_revenue,
       sum(moved_out) AS moved_out_revenue, sum(moved_in) AS moved_in_revenue,
       sum(published) AS published_revenue
FROM bookings GROUP BY ALL
"""
