"""DuckDB reference query for the artist affinity groups report."""

from tracktally.plans.shared_sql import (
    ARTIST_BASKETS,
    ARTIST_LINKS,
    connected_components_sql,
)

_ARTISTS = f"SELECT DISTINCT artist_id FROM {ARTIST_BASKETS}"

_STRONG_LINKS = f"""
SELECT artist_id, artist_id2 FROM {ARTIST_LINKS}
WHERE pairs_count >= 5 AND 20 * pairs_count >= n AND 20 * pairs_count >= n2
"""

ARTIST_AFFINITY_GROUPS = f"""
SELECT node AS artist_id, root AS group_id, size AS group_size
FROM {connected_components_sql(_ARTISTS, _STRONG_LINKS)}
"""
