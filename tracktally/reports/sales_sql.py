"""DuckDB reference queries that define the expected output of the sales reports."""

from tracktally.plans.shared_sql import (
    CATALOGUED_LINES,
    GENRE_LINES,
    PRICED_LINES,
    rounded,
)

_DOMESTIC_LINES = f"(SELECT * FROM {CATALOGUED_LINES} WHERE billing_country = 'USA')"

_DOMESTIC_GENRES = f"""(
    SELECT DISTINCT genre_name, sum(revenue) AS genre_revenue, sum(sum(revenue)) OVER () AS whole
    FROM {_DOMESTIC_LINES} GROUP BY genre_id, genre_name
)"""


def _best_seller_sql(entity: str) -> str:
    return f"""
    SELECT {entity}_name, sum(revenue) AS {entity}_revenue FROM {_DOMESTIC_LINES}
    GROUP BY {entity}_id, {entity}_name ORDER BY {entity}_revenue DESC NULLS LAST, {entity}_id LIMIT 1
    """


TOP_TRACK = _best_seller_sql("track")

TOP_ARTIST = _best_seller_sql("artist")

TOP_GENRE = _best_seller_sql("genre")

TOP_TRACK_GENRES = f"""
SELECT row_number() OVER (ORDER BY sum(revenue) DESC NULLS LAST, track_id)::INT AS ranking,
       track_id, track_name, artist_name, genre_id, genre_name, sum(revenue) AS track_revenue
FROM {_DOMESTIC_LINES} GROUP BY track_id, track_name, artist_name, genre_id, genre_name
QUALIFY ranking <= 10
"""

TOP_ARTIST_GENRES = f"""
SELECT artist_id, artist_name, genre_id, genre_name, sum(revenue) AS revenue,
       rank() OVER (ORDER BY sum(revenue) DESC NULLS LAST)::INT AS ranking
FROM {_DOMESTIC_LINES}
WHERE artist_id = (
    SELECT artist_id FROM {_DOMESTIC_LINES}
    GROUP BY artist_id ORDER BY sum(revenue) DESC NULLS LAST, artist_id LIMIT 1)
GROUP BY artist_id, artist_name, genre_id, genre_name
"""

GENRE_SHARE = f"""
SELECT genre_name, {rounded("100 * genre_revenue", "whole")} AS genre_percent FROM {_DOMESTIC_GENRES}
"""

ARTIST_SHARE = f"""
SELECT artist_id, artist_name, revenue, {rounded("100 * revenue", "whole")} AS artist_percent
FROM (SELECT artist_id, artist_name, sum(revenue) AS revenue, sum(sum(revenue)) OVER () AS whole
      FROM {_DOMESTIC_LINES} GROUP BY artist_id, artist_name)
"""

GENRE_RANK = f"""
SELECT genre_name, genre_revenue,
       rank() OVER (ORDER BY genre_revenue DESC NULLS LAST)::INT AS ranking
FROM {_DOMESTIC_GENRES}
"""

TOP_GENRE_ABROAD = f"""
SELECT billing_country AS country, genre_id, genre_name, sum(revenue) AS revenue,
       rank() OVER (
           PARTITION BY billing_country ORDER BY sum(revenue) DESC NULLS LAST)::INT AS ranking
FROM {GENRE_LINES} WHERE billing_country <> 'USA'
GROUP BY billing_country, genre_id, genre_name QUALIFY ranking = 1
"""

GENRE_MIX_BY_MARKET = f"""
WITH sums AS (
    SELECT billing_country, genre_id, sum(revenue) AS revenue,
           sum(sum(revenue)) OVER (PARTITION BY billing_country) AS whole
    FROM {GENRE_LINES} WHERE billing_country IS NOT NULL GROUP BY billing_country, genre_id
),
shares AS (SELECT * EXCLUDE (whole), {rounded("100 * revenue", "whole")} AS genre_percent FROM sums)
SELECT shares.*, home.genre_percent AS home_percent
FROM shares LEFT JOIN shares AS home
  ON home.genre_id = shares.genre_id AND home.billing_country = 'USA'
"""

TOP_ARTISTS_BY_GENRE = f"""
SELECT billing_country, genre_id, artist_id, artist_name, sum(revenue) AS revenue,
       rank() OVER (PARTITION BY billing_country, genre_id
                    ORDER BY sum(revenue) DESC NULLS LAST)::INT AS ranking
FROM {CATALOGUED_LINES}
GROUP BY billing_country, genre_id, artist_id, artist_name QUALIFY ranking <= 5
"""

MEDIA_TYPE_REVENUE = f"""
SELECT media_type_id, media_type.name AS media_name, sum(revenue) AS revenue
FROM {PRICED_LINES} JOIN track USING (track_id) JOIN media_type USING (media_type_id) GROUP BY ALL
"""
