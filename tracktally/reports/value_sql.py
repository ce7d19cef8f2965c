"""DuckDB reference queries for the segmentation and customer lifetime value reports."""

from tracktally.plans.shared_sql import BUYERS, MEAN_BEHAVIOR_METRICS, rounded_mean

SEGMENT_CHURN = f"""
SELECT freq_segment, value_segment, count(*) AS total_customers,
       count(*) FILTER (churned = 1) AS churned_customers
FROM {BUYERS} GROUP BY ALL
"""

CUSTOMER_LIFETIMES = f"""
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       count(*) AS purchases, clv, churned
FROM invoice SEMI JOIN invoice_line USING (invoice_id) JOIN {BUYERS} USING (customer_id)
GROUP BY ALL
"""

CLV_BY_CHURN = f"""
SELECT churned, if(churned = 1, 'churn', 'active') AS churn_segment,
       {rounded_mean("clv", 6, 38)} AS avg_clv
FROM {BUYERS} WHERE customer_id IS NOT NULL GROUP BY churned
"""

HABITS_BY_CHURN = f"""
SELECT churned, count(*) AS customers, {rounded_mean("tenure")} AS tenure, {MEAN_BEHAVIOR_METRICS}
FROM {BUYERS} WHERE customer_id IS NOT NULL GROUP BY churned
"""

CLV_BY_FREQUENCY = f"""
SELECT freq_segment, {rounded_mean("clv", 6, 38)} AS avg_clv
FROM {BUYERS} WHERE customer_id IS NOT NULL GROUP BY freq_segment
"""
