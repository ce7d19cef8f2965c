"""DuckDB reference queries that compute the chart streams' expected results from static tables."""

from tracktally.plans.shared_sql import CATALOGUED_LINES, PRICED_LINES

STREAM_WEEKLY_TRACK_CHART = f"""
SELECT week_start,
       row_number() OVER (
           PARTITION BY week_start ORDER BY revenue DESC NULLS LAST, track_id)::INT AS ranking,
       track_id, revenue
FROM (
    SELECT date_trunc('week', invoice_date)::DATE AS week_start, track_id, sum(revenue) AS revenue
    FROM {PRICED_LINES} JOIN invoice USING (invoice_id) JOIN track USING (track_id)
    WHERE billing_country = 'USA' AND invoice_date IS NOT NULL GROUP BY ALL
)
QUALIFY ranking <= 10
"""

STREAM_GENRE_PAIRS = f"""
WITH held AS (SELECT DISTINCT invoice_id, genre_id FROM {CATALOGUED_LINES})
SELECT low.genre_id, high.genre_id AS genre_id2, count(*) AS pairs_count
FROM held AS low JOIN held AS high USING (invoice_id) WHERE low.genre_id < high.genre_id
GROUP BY ALL
"""
