"""DuckDB reference queries for the data quality reports."""

from tracktally.plans.shared_sql import (
    PRICED_LINES,
    normalize_name,
    location_revenue_sql,
)
from tracktally.sources.schemas import FOREIGN_KEYS, STORE_TABLES

MISSING_VALUE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_count
    FROM {table}""" for table, schema in STORE_TABLES.items() for column in schema.names
)

DUPLICATE_ROW_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
           count(*) AS duplicate_groups, coalesce(sum(n - 1), 0)::BIGINT AS extra_rows,
           coalesce(max(n), 0) AS largest_group
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {", ".join(schema.names[1:])} HAVING n > 1)"""
    for table, schema in STORE_TABLES.items()
    if table != "playlist_track"
)

ORPHAN_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS table_name, '{key}' AS column_name, count(*) AS row_count,
           count(*) FILTER (child.{key} IS NULL) AS null_rows,
           count(child.{key}) FILTER (parent.{key} IS NULL) AS orphan_rows,
           count(DISTINCT child.{key}) FILTER (parent.{key} IS NULL) AS orphan_ids
    FROM {child} AS child LEFT JOIN {parent} AS parent ON child.{key} = parent.{key}"""
    for child, key, parent in FOREIGN_KEYS
)

REVENUE_LOST_TO_BROKEN_LINKS = f"""
SELECT CASE WHEN invoice.invoice_id IS NULL THEN 'invoice'
            WHEN track.track_id IS NULL THEN 'track'
            WHEN genre.genre_id IS NULL THEN 'genre'
            WHEN album.album_id IS NULL THEN 'album'
            WHEN artist.artist_id IS NULL THEN 'artist'
            ELSE 'nothing' END AS missing,
       count(*) AS lines, sum(revenue) AS revenue
FROM {PRICED_LINES} LEFT JOIN invoice USING (invoice_id) LEFT JOIN track USING (track_id)
LEFT JOIN genre USING (genre_id) LEFT JOIN album USING (album_id) LEFT JOIN artist USING (artist_id)
GROUP BY ALL
"""

INVOICE_TOTAL_RECONCILIATION = f"""
WITH billed AS (SELECT invoice_id, sum(revenue) AS line_revenue FROM {PRICED_LINES} GROUP BY ALL),
once AS (
    SELECT invoice_id, sum(revenue) AS dedup_revenue
    FROM (SELECT DISTINCT * EXCLUDE (invoice_line_id) FROM {PRICED_LINES}) GROUP BY ALL
)
SELECT invoice.invoice_id, total, line_revenue, dedup_revenue,
       CASE WHEN billed.invoice_id IS NULL THEN 'no_lines'
            WHEN total IS NULL OR line_revenue IS NULL THEN 'unknown'
            WHEN total = dedup_revenue THEN 'repeated_lines'
            ELSE 'mismatch' END AS status
FROM invoice LEFT JOIN billed USING (invoice_id) LEFT JOIN once USING (invoice_id)
WHERE (total = line_revenue) IS NOT TRUE
"""

DEDUP_INVOICE_LINES = """
SELECT * FROM invoice_line
QUALIFY 1 = row_number() OVER (
    PARTITION BY invoice_id, track_id, unit_price, quantity ORDER BY invoice_line_id)
"""

DEDUP_PLAYLISTS = """
SELECT * FROM playlist QUALIFY 1 = row_number() OVER (PARTITION BY name ORDER BY playlist_id)
"""

PRUNE_PLAYLIST_TRACKS = """
SELECT * FROM playlist_track WHERE playlist_id NOT IN (
    SELECT playlist_id FROM playlist QUALIFY playlist_id > min(playlist_id) OVER (PARTITION BY name)
)
"""

MISSPELT_LOCATIONS = f"""
SELECT billing_country, billing_state, billing_city, total_revenue, number_of_invoices,
       first_value(billing_country) OVER spellings AS usual_country,
       first_value(billing_state) OVER spellings AS usual_state,
       first_value(billing_city) OVER spellings AS usual_city
FROM ({location_revenue_sql("invoice")})
WINDOW spellings AS (
    PARTITION BY {normalize_name("billing_country")}, {normalize_name("billing_state")}, {normalize_name("billing_city")}
    ORDER BY number_of_invoices DESC, billing_country, billing_state, billing_city
)
QUALIFY row_number() OVER spellings > 1
"""
