"""DuckDB reference queries for the buying behavior reports."""

from tracktally.plans.shared_sql import (
    BASKETS,
    MEAN_BEHAVIOR_METRICS,
    PURCHASES,
    TIMELINE,
    rounded,
    rounded_mean,
    tenure,
)

_BASKETS_WITH_LIFECYCLE_STAGE = f"""(
    SELECT *, min(invoice_date) OVER (PARTITION BY customer_id) AS first_purchase,
           CASE WHEN invoice_date < first_purchase + INTERVAL 12 MONTH THEN 'new'
                ELSE 'old' END AS classify
    FROM {BASKETS}
)"""

INVOICE_BASKETS = f"""
SELECT invoice_id, customer_id, total_track, total AS spending, first_purchase, classify
FROM {_BASKETS_WITH_LIFECYCLE_STAGE}
"""

NEW_VS_OLD_BEHAVIOR = f"""
SELECT customer_id, classify, {rounded("count(*)", tenure("invoice_date::DATE"), 4)} AS frequency,
       {rounded_mean("total_track")} AS avg_basket_size, {rounded_mean("total")} AS avg_amount
FROM {_BASKETS_WITH_LIFECYCLE_STAGE} GROUP BY customer_id, classify
"""

LIFECYCLE_SUMMARY = f"""
SELECT classify, count(*) AS customers, {MEAN_BEHAVIOR_METRICS}
FROM ({NEW_VS_OLD_BEHAVIOR}) WHERE customer_id IS NOT NULL GROUP BY classify
"""

REGIONAL_BEHAVIOR = f"""
SELECT billing_country, count(customer_id) AS total_customers,
       {rounded_mean("pace", 3)} AS country_freq, {rounded_mean("basket")} AS country_basket,
       {rounded_mean("amount")} AS country_spent
FROM (
    SELECT customer_id, billing_country, {rounded("count(*)", tenure("invoice_date"), 4)} AS pace,
           {rounded_mean("total_track")} AS basket, {rounded_mean("total")} AS amount
    FROM {BASKETS} GROUP BY customer_id, billing_country
)
GROUP BY billing_country
"""

PURCHASE_GAPS_BY_COUNTRY = f"""
SELECT country, count(*) AS gaps, {rounded_mean("gap")} AS mean_days,
       list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_days,
       list(gap ORDER BY gap)[(9 * count(*) + 9) // 10] AS p90_days
FROM (SELECT customer_id, (next_purchase_date - purchase_date)::INT AS gap FROM {TIMELINE})
JOIN store_customer USING (customer_id)
WHERE gap > 0 GROUP BY country
"""

COHORT_RETENTION = f"""
WITH members AS (
    SELECT customer_id, date_trunc('month', min(invoice_date))::DATE AS cohort_month
    FROM {PURCHASES} GROUP BY customer_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month),
activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, invoice_date)::INT AS months_since,
           count(DISTINCT customer_id) AS buyers, coalesce(sum(total), 0) AS revenue
    FROM {PURCHASES} JOIN members USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, buyers,
       {rounded("100 * buyers", "cohort_size")} AS retention_percent, revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue
FROM activity JOIN sizes USING (cohort_month)
"""
