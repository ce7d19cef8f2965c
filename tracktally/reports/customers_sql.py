"""DuckDB reference queries for the customer reports."""

from tracktally.plans.shared_sql import FULL_NAME, PRICED_LINES, rounded, rounded_mean

CUSTOMERS_BY_COUNTRY = (
    "SELECT country, count(*) AS customer_count FROM store_customer GROUP BY ALL"
)

TOP_CUSTOMERS_BY_COUNTRY = f"""
SELECT billing_country, customer_id, {FULL_NAME} AS full_name, sum(total) AS revenue,
       rank() OVER (
           PARTITION BY billing_country ORDER BY sum(total) DESC NULLS LAST)::INT AS ranking
FROM invoice JOIN store_customer USING (customer_id)
GROUP BY billing_country, customer_id, full_name QUALIFY ranking <= 5
"""


def _top_ranked_tracks_sql(sort_order: str) -> str:
    return f"""
    SELECT {FULL_NAME} AS full_name, track.name AS track_name, sum(revenue) AS revenue,
           rank() OVER (PARTITION BY customer_id ORDER BY sum(revenue) {sort_order})::INT AS rnk
    FROM {PRICED_LINES} JOIN invoice USING (invoice_id) JOIN store_customer USING (customer_id)
    JOIN track USING (track_id)
    GROUP BY customer_id, full_name, track_id, track_name QUALIFY rnk = 1
    """


CUSTOMER_TOP_TRACK = _top_ranked_tracks_sql("DESC NULLS LAST")

CUSTOMER_BOTTOM_TRACK = _top_ranked_tracks_sql("ASC NULLS FIRST")

MULTI_GENRE_CUSTOMERS = f"""
SELECT customer_id, {FULL_NAME} AS full_name FROM store_customer
WHERE customer_id IN (
    SELECT customer_id FROM invoice_line JOIN invoice USING (invoice_id) JOIN track USING (track_id)
    GROUP BY customer_id HAVING count(DISTINCT genre_id) >= 3)
"""

COUNTRY_CUSTOMER_VALUE = f"""
SELECT country, count(*) AS customer_count,
       {rounded_mean("revenue", precision=38)} AS cust_avg_amount,
       {rounded_mean("tracks")} AS cust_avg_basket
FROM store_customer JOIN (
    SELECT customer_id, sum(revenue) AS revenue, count(track_id) AS tracks
    FROM {PRICED_LINES} JOIN invoice USING (invoice_id) GROUP BY customer_id
) USING (customer_id)
GROUP BY country
"""

CUSTOMER_REVENUE_CONCENTRATION = f"""
WITH ranked AS (
    SELECT *, row_number() OVER best AS ranking, sum(revenue) OVER best AS so_far,
           count(*) OVER () AS customers, sum(revenue) OVER () AS whole
    FROM (SELECT customer_id, coalesce(sum(total), 0) AS revenue FROM invoice
          WHERE customer_id IS NOT NULL GROUP BY customer_id)
    WINDOW best AS (ORDER BY revenue DESC, customer_id)
)
SELECT customer_id, revenue, ranking, (1 + 10 * (ranking - 1) // customers)::INT AS decile,
       {rounded("100 * so_far", "whole")} AS cumulative_percent
FROM ranked
"""
