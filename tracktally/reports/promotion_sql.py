"""DuckDB reference queries for the promotion reports."""

from tracktally.plans.shared_sql import GENRE_LINES, PRICED_LINES

PROMOTION_CANDIDATES_BY_MARKET = f"""
WITH sales AS (SELECT * FROM {GENRE_LINES} WHERE billing_country IS NOT NULL),
favourites AS (
    SELECT billing_country, genre_id FROM sales GROUP BY billing_country, genre_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY billing_country ORDER BY sum(revenue) DESC NULLS LAST, genre_id)
),
unsold AS (
    SELECT billing_country, album_id FROM favourites JOIN track USING (genre_id)
    EXCEPT SELECT billing_country, album_id FROM sales
),
earnings AS (
    SELECT album_id, title, sum(revenue) AS revenue
    FROM {PRICED_LINES} JOIN track USING (track_id) JOIN album USING (album_id) GROUP BY ALL
)
SELECT billing_country,
       row_number() OVER (
           PARTITION BY billing_country ORDER BY revenue DESC NULLS LAST, album_id)::INT AS ranking,
       album_id, title, revenue
FROM unsold JOIN earnings USING (album_id) QUALIFY ranking <= 3
"""

ALBUMS_TO_PROMOTE = f"""
SELECT album_id, title, revenue FROM ({PROMOTION_CANDIDATES_BY_MARKET})
WHERE billing_country = 'USA'
"""

CUSTOMER_ALBUM_OFFERS = """
WITH held AS (
    SELECT DISTINCT invoice_id, customer_id, album_id
    FROM invoice_line JOIN invoice USING (invoice_id) JOIN track USING (track_id)
    JOIN album USING (album_id)
),
partners AS (
    SELECT a.album_id AS owned_id, b.album_id, count(*) AS affinity
    FROM held AS a JOIN held AS b USING (invoice_id) WHERE a.album_id <> b.album_id
    GROUP BY a.album_id, b.album_id
    QUALIFY row_number() OVER (PARTITION BY a.album_id ORDER BY affinity DESC, b.album_id) <= 10
),
owned AS (SELECT DISTINCT customer_id, album_id FROM held WHERE customer_id IS NOT NULL),
scores AS (
    SELECT customer_id, partners.album_id, sum(affinity)::BIGINT AS score
    FROM owned JOIN partners ON owned.album_id = owned_id GROUP BY ALL
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, album_id)::INT AS ranking,
       album_id, score
FROM scores ANTI JOIN owned USING (customer_id, album_id) QUALIFY ranking <= 3
"""
