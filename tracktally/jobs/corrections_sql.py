"""DuckDB reference queries for the change feed jobs."""

from tracktally.plans.shared_sql import VALIDATED_CHANGES, CORRECTED_INVOICES

VALIDATE_INVOICE_CHANGES = f"""
SELECT change_id, deliveries, status,
       if(status = 'ok' AND op <> 'D', invoice_date, NULL)::TIMESTAMP AS invoice_date,
       if(status = 'ok' AND op <> 'D', total, NULL)::DECIMAL(12, 2) AS total
FROM {VALIDATED_CHANGES}
"""

MERGE_INVOICE_CHANGES = f"SELECT * FROM {CORRECTED_INVOICES}"
