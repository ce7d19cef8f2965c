"""DuckDB reference query for the monthly refresh: a full rebuild from corrected invoices."""

from tracktally.plans.shared_sql import CORRECTED_INVOICES, monthly_sales_sql

REFRESH_MONTHLY_SALES = monthly_sales_sql(CORRECTED_INVOICES)
