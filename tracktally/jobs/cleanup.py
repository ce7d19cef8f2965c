"""Jobs that deduplicate invoice lines and playlists and write the cleaned tables.

Both jobs commit ``playlist_track`` before ``playlist``. If an in-place cleanup is interrupted
between the two commits, a retry can still identify the duplicates from ``playlist``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tracktally.functions.text import folded_name
from tracktally.operators.joins import lookup, union_all
from tracktally.reports.quality import (
    dedup_invoice_lines,
    dedup_playlists,
    prune_playlist_tracks,
)
from tracktally.sources.scratch import materialize, output_folder
from tracktally.sources.store import Source, Store
from tracktally.sources.stored_table import StoredTable

_CLEANERS = {
    "invoice_line": dedup_invoice_lines,
    "playlist_track": prune_playlist_tracks,
    "playlist": dedup_playlists,
}


def clean_store_tables(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete duplicate invoice lines, same-name playlists and their entries; return row counts.

    Invoice totals are not adjusted. A deleted playlist's tracks are dropped with it; use
    `merge_same_name_playlists` to preserve them.
    """
    store = Store.open(spark, source)
    output = output_folder(spark, output_dir)

    def clean_table(name: str) -> DataFrame:
        rows_before = lit(store[name].count()).cast("long")
        table = StoredTable(spark, output / name)
        table.replace(_CLEANERS[name](spark, store))
        return table.read().agg(
            lit(name).alias("table_name"),
            rows_before.alias("rows_before"),
            (rows_before - count("*")).alias("rows_deleted"),
            count("*").alias("rows_after"),
        )

    return union_all([clean_table(name) for name in _CLEANERS])


def merge_same_name_playlists(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge playlists whose names differ only in case, accents or leading and trailing spaces.

    Each group's tracks are reassigned to the playlist with the lowest id. Returns the retained
    playlists with the number of ``playlists`` merged into each and their ``track_count``.
    """
    store = Store.open(spark, source)
    output = output_folder(spark, output_dir)
    normalized = materialize(
        store["playlist"].select("playlist_id", folded_name("name").alias("key"))
    )
    groups = normalized.groupBy("key").agg(
        F.min("playlist_id").alias("survivor"), count("*").alias("playlists")
    )
    id_mapping = lookup(normalized, groups, "key", nulls_match=True).select(
        "playlist_id", "survivor"
    )
    id_mapping = id_mapping.where(col("playlist_id") != col("survivor"))
    canonical_ids = groups.select(col("survivor").alias("playlist_id"), "playlists")

    playlist_tracks = StoredTable(spark, output / "playlist_track")
    playlist_tracks.replace(
        lookup(store["playlist_track"], id_mapping, "playlist_id", "left")
        .select(coalesce("survivor", "playlist_id").alias("playlist_id"), "track_id")
        .distinct()
    )
    playlists = StoredTable(spark, output / "playlist")
    playlists.replace(store["playlist"].join(canonical_ids, "playlist_id", "left_semi"))

    track_counts = (
        playlist_tracks.read()
        .groupBy("playlist_id")
        .agg(count("*").alias("track_count"))
    )
    merged = (
        playlists.read()
        .join(canonical_ids, "playlist_id")
        .join(track_counts, "playlist_id", "left")
    )
    return merged.fillna({"track_count": 0})
