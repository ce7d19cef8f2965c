"""DuckDB reference queries for the cleanup jobs."""

from tracktally.plans.shared_sql import normalize_name
from tracktally.reports.quality_sql import (
    DEDUP_INVOICE_LINES,
    DEDUP_PLAYLISTS,
    PRUNE_PLAYLIST_TRACKS,
)

CLEAN_STORE_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
           (SELECT count(*) FROM {table}) - count(*) AS rows_deleted, count(*) AS rows_after
    FROM ({cleanup_query})"""
    for table, cleanup_query in [
        ("invoice_line", DEDUP_INVOICE_LINES),
        ("playlist", DEDUP_PLAYLISTS),
        ("playlist_track", PRUNE_PLAYLIST_TRACKS),
    ]
)

MERGE_SAME_NAME_PLAYLISTS = f"""
SELECT min(playlist_id) AS playlist_id, first(name ORDER BY playlist_id) AS name,
       count(DISTINCT playlist_id) AS playlists, count(DISTINCT track_id) AS track_count
FROM playlist LEFT JOIN playlist_track USING (playlist_id)
GROUP BY {normalize_name("playlist.name")}
"""
