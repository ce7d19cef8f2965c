"""DuckDB reference queries for the release year jobs."""

ALBUM_WITH_RELEASE_YEAR = "SELECT *, NULL::INT AS ReleaseYear FROM album"

BACKFILL_RELEASE_YEAR = """
SELECT *, (
    SELECT release_year FROM album_release AS report
    WHERE report.album_id = album.album_id AND reported_at IS NOT NULL
      AND release_year BETWEEN 1900 AND 2100
    ORDER BY reported_at DESC, release_year LIMIT 1
) AS ReleaseYear
FROM album
"""
