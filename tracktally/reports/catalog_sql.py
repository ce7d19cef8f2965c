"""DuckDB reference queries for the catalog reports."""

from tracktally.plans.shared_sql import PRICED_LINES, rounded

_ALBUM_LINES = f"""(
    SELECT invoice_id, customer_id, billing_country, track_id, album_id, album_size, revenue
    FROM {PRICED_LINES} JOIN invoice USING (invoice_id) JOIN track USING (track_id)
    JOIN album USING (album_id)
    JOIN (SELECT album_id, count(*) AS album_size FROM track GROUP BY ALL) USING (album_id)
)"""

WHOLE_ALBUM_SALES = f"""
WITH purchases AS (
    SELECT billing_country, count(DISTINCT track_id) = album_size AS whole, sum(revenue) AS earned
    FROM {_ALBUM_LINES} WHERE album_size > 1
    GROUP BY invoice_id, billing_country, album_id, album_size
),
markets AS (
    SELECT billing_country, count(*) FILTER (whole) AS whole_albums,
           count(*) FILTER (NOT whole) AS partial_albums,
           coalesce(sum(earned) FILTER (whole), 0) AS whole_album_revenue,
           coalesce(sum(earned), 0) AS revenue
    FROM purchases GROUP BY billing_country
)
SELECT *, {rounded("100 * whole_album_revenue", "revenue")} AS whole_album_percent FROM markets
"""

ALBUM_COMPLETION_OFFERS = f"""
SELECT customer_id, album_id, count(DISTINCT track_id) AS owned_tracks,
       album_size - count(DISTINCT track_id) AS missing_tracks
FROM {_ALBUM_LINES} WHERE customer_id IS NOT NULL
GROUP BY customer_id, album_id, album_size HAVING missing_tracks BETWEEN 1 AND owned_tracks
"""

UNSOLD_TRACKS_BY_GENRE = f"""
WITH uses AS (
    SELECT genre_id,
           NOT EXISTS (SELECT * FROM invoice_line AS l WHERE l.track_id = t.track_id) AS unsold,
           EXISTS (SELECT * FROM playlist_track AS p WHERE p.track_id = t.track_id) AS listed
    FROM track AS t
)
SELECT genre_id, count(*) AS tracks, count(*) FILTER (unsold) AS unsold_tracks,
       count(*) FILTER (unsold AND listed) AS unsold_on_playlists,
       {rounded("100 * count(*) FILTER (unsold)", "count(*)")} AS unsold_percent
FROM uses GROUP BY genre_id
"""
