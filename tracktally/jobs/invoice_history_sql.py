"""DuckDB reference query for the invoice history table."""

from tracktally.plans.shared_sql import VALIDATED_CHANGES

INVOICE_VERSION_HISTORY = f"""
WITH events AS (
    SELECT NULL::TIMESTAMP AS valid_from, true AS present, * FROM invoice
    UNION ALL
    SELECT changed_at, op <> 'D', invoice_id, customer_id, try_cast(invoice_date AS TIMESTAMP),
           billing_country, billing_state, billing_city, try_cast(total AS DECIMAL(12, 2))
    FROM {VALIDATED_CHANGES} WHERE status = 'ok'
    QUALIFY change_id = max(change_id) OVER (PARTITION BY invoice_id, changed_at)
), states AS (
    SELECT *, if(present, struct_pack(
        customer_id, invoice_date, billing_country, billing_state, billing_city, total), NULL) AS s
    FROM events
), turns AS (
    SELECT * FROM states QUALIFY s IS DISTINCT FROM
        lag(s) OVER (PARTITION BY invoice_id ORDER BY valid_from NULLS FIRST)
)
SELECT invoice_id, sum(present::INT) OVER history::INT AS version, customer_id, invoice_date,
       billing_country, billing_state, billing_city, total, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM turns
WINDOW history AS (PARTITION BY invoice_id ORDER BY valid_from NULLS FIRST)
QUALIFY present
"""
