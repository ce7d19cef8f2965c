"""DuckDB reference queries for the churn reports."""

from tracktally.plans.shared_sql import (
    FIRST_LAPSE,
    FULL_NAME,
    LATEST_DATE,
    LIFETIMES,
    PURCHASES,
    TIMELINE,
    rounded,
    rounded_mean,
)

_YEARS = """(
    SELECT DISTINCT year(invoice_date)::INT AS year FROM invoice WHERE invoice_date IS NOT NULL
)"""

_IS_ACTIVE = (
    "year(first_date) < year AND coalesce(year(first_churn_date) >= year, true)"
)

PURCHASE_TIMELINE = f"SELECT * EXCLUDE (billing_country) FROM {TIMELINE}"

FIRST_CHURN_DATES = f"""
SELECT customer_id, first_churn_date,
       min(invoice_date::DATE) FILTER (invoice_date::DATE > first_churn_date) AS return_date
FROM {LIFETIMES} JOIN invoice USING (customer_id) WHERE first_churn_date IS NOT NULL
GROUP BY customer_id, first_churn_date
"""

WIN_BACK_BY_YEAR = f"""
SELECT year(first_churn_date)::INT AS year, count(*) AS churned_customers,
       count(return_date) AS returned_customers,
       {rounded("100 * count(return_date)", "count(*)")} AS return_percent,
       {rounded_mean("return_date - first_churn_date")} AS mean_days_to_return
FROM ({FIRST_CHURN_DATES}) GROUP BY year
"""

ACTIVE_BASE_BY_YEAR = f"""
SELECT year, count(*) FILTER ({_IS_ACTIVE}) AS active_customers,
       count(*) FILTER (year(first_date) = year) AS new_customers,
       count(*) FILTER (year(first_churn_date) = year) AS churned_customers
FROM {_YEARS} LEFT JOIN {LIFETIMES} ON year(first_date) <= year GROUP BY year
"""

YEARLY_CHURN = f"""
SELECT year, {rounded("100 * churned_customers", "active_customers")} AS churn_rate
FROM ({ACTIVE_BASE_BY_YEAR}) WHERE active_customers > 0 AND churned_customers > 0
"""

REGIONAL_CHURN = f"""
WITH members AS (
    SELECT billing_country, first_date, {FIRST_LAPSE} AS first_churn_date
    FROM {TIMELINE} GROUP BY customer_id, billing_country, first_date
),
base AS (
    SELECT year, billing_country, count(*) AS active,
           count(billing_country) FILTER (year(first_churn_date) = year) AS churned
    FROM {_YEARS} JOIN members ON {_IS_ACTIVE} GROUP BY year, billing_country
)
SELECT year, billing_country, {rounded("100 * churned", "active")} AS churn_rate FROM base
"""

INACTIVE_CUSTOMERS = f"""
SELECT customer_id, {FULL_NAME} AS full_name FROM invoice JOIN store_customer USING (customer_id)
GROUP BY customer_id, full_name
QUALIFY max(invoice_date) + INTERVAL 3 MONTH < max(max(invoice_date)) OVER ()
"""

CHURN_SURVIVAL_CURVE = f"""
WITH spells AS (
    SELECT country, first_churn_date,
           (coalesce(first_churn_date, {LATEST_DATE}) - first_date)::INT AS duration_days
    FROM {LIFETIMES} JOIN store_customer USING (customer_id)
),
steps AS (
    SELECT country, duration_days,
           sum(count(*)) OVER (PARTITION BY country ORDER BY duration_days DESC)::BIGINT AS at_risk,
           count(first_churn_date) AS churned
    FROM spells GROUP BY country, duration_days
)
SELECT *, product(1 - churned / at_risk) OVER (
    PARTITION BY country ORDER BY duration_days) AS survival
FROM steps WHERE churned > 0
"""

SPENDING_DECLINE_RISK = f"""
WITH spending AS (
    SELECT customer_id, coalesce(sum(total) FILTER (NOT recent), 0) AS prior_spend,
           coalesce(sum(total) FILTER (recent), 0) AS recent_spend
    FROM (SELECT *, invoice_date::DATE > {LATEST_DATE} - INTERVAL 12 MONTH AS recent
          FROM {PURCHASES} WHERE invoice_date::DATE > {LATEST_DATE} - INTERVAL 24 MONTH)
    GROUP BY customer_id HAVING bool_or(recent)
)
SELECT *,
       {rounded("100 * (prior_spend - recent_spend)", "prior_spend", 2, 38)} AS decline_percent
FROM spending WHERE prior_spend > 0 AND 2 * recent_spend <= prior_spend
"""
