"""DuckDB reference queries for the similarity reports, comparing every overlapping pair."""

from tracktally.plans.shared_sql import CATALOGUED_LINES, connected_components_sql

_NEAR_DUPLICATE_PAIRS = """
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY playlist_id) AS n
    FROM (SELECT DISTINCT * FROM playlist_track) SEMI JOIN playlist USING (playlist_id)
)
SELECT a.playlist_id, b.playlist_id FROM entries AS a JOIN entries AS b USING (track_id)
GROUP BY a.playlist_id, b.playlist_id, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
"""

NEAR_DUPLICATE_PLAYLISTS = f"""
SELECT node AS playlist_id, root AS keep_playlist_id, size AS family_size
FROM {connected_components_sql("SELECT playlist_id FROM playlist", _NEAR_DUPLICATE_PAIRS)}
"""

LOOKALIKE_CUSTOMERS = f"""
WITH tastes AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS n
    FROM (SELECT DISTINCT customer_id, artist_id FROM {CATALOGUED_LINES}) QUALIFY n >= 5
)
SELECT a.customer_id, b.customer_id AS customer_id2, count(*) AS shared_artists,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM tastes AS a JOIN tastes AS b USING (artist_id) WHERE a.customer_id < b.customer_id
GROUP BY a.customer_id, b.customer_id, a.n, b.n HAVING similarity >= 0.5
"""
