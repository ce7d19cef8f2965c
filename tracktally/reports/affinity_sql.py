"""DuckDB reference queries for the affinity reports."""

from tracktally.plans.shared_sql import ARTIST_BASKETS, ARTIST_LINKS, CATALOGUED_LINES


def _top_pairs_sql(key: str, name: str) -> str:
    return f"""
    WITH held AS (SELECT DISTINCT invoice_id, {key} AS id, {name} AS name FROM {CATALOGUED_LINES})
    SELECT low.name AS {name}, high.name AS {name}2, count(*) AS pairs_count
    FROM held AS low JOIN held AS high USING (invoice_id) WHERE low.id < high.id
    GROUP BY low.id, high.id, low.name, high.name ORDER BY pairs_count DESC, low.id, high.id LIMIT 5
    """


GENRE_PAIRS = _top_pairs_sql("genre_id", "genre_name")

ALBUM_PAIRS = _top_pairs_sql("album_id", "title")

ARTIST_PAIRS = _top_pairs_sql("artist_id", "artist_name")

TRACK_PAIR_COUNTS = """
SELECT low.track_id, high.track_id AS track_id2, count(DISTINCT invoice_id) AS pairs_count
FROM invoice_line AS low JOIN invoice_line AS high USING (invoice_id)
WHERE low.track_id < high.track_id GROUP BY ALL HAVING pairs_count >= 2
"""

ARTIST_CROSS_SELL_RULES = f"""
SELECT artist_id, artist_id2, pairs_count, pairs_count / baskets AS support,
       pairs_count / n AS confidence, (pairs_count / n) / (n2 / baskets) AS lift
FROM (SELECT *, (SELECT count(DISTINCT invoice_id) FROM {ARTIST_BASKETS}) AS baskets
      FROM {ARTIST_LINKS})
WHERE pairs_count >= 5 AND pairs_count * baskets > n * n2
"""

FREQUENT_GENRE_SETS = f"""
WITH RECURSIVE held AS MATERIALIZED (SELECT DISTINCT invoice_id, genre_id FROM {CATALOGUED_LINES}),
needed AS (SELECT greatest(5, (count(DISTINCT invoice_id) + 999) // 1000) AS n FROM held),
grown(invoice_id, genres) AS (
    SELECT invoice_id, [genre_id] FROM held
    UNION ALL
    SELECT invoice_id, list_append(genres, genre_id)
    FROM grown JOIN held USING (invoice_id) WHERE genre_id > genres[-1]
    QUALIFY count(*) OVER (PARTITION BY genres, genre_id) >= (SELECT n FROM needed)
)
SELECT array_to_string(genres, ',') AS genre_ids, len(genres)::INT AS set_size, count(*) AS invoices
FROM grown WHERE len(genres) >= 2 GROUP BY genres
"""
