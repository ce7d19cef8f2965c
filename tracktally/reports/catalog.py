"""Catalog reports on whole-album purchases, partial-album purchases and unsold tracks."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from tracktally.functions.arithmetic import money_sum_or_zero, percent, meets_min_share
from tracktally.operators.joins import lookup
from tracktally.plans.sales import album_tracks, invoiced_lines_for_tracks
from tracktally.sources.scratch import materialize_for_reuse
from tracktally.sources.store import Source, Store
from tracktally.sources.task_sizes import in_bounded_tasks


@in_bounded_tasks("invoice_line", "invoice", "track")
def whole_album_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return whole and partial album purchase counts and whole-album revenue per market.

    A purchase is whole if one invoice contains every track on the album. This shows where
    licensing only an album's best tracks would lose revenue. Single-track albums are excluded
    because they cannot be partially purchased.
    """
    store = Store.open(spark, source)
    purchases = (
        invoiced_lines_for_tracks(
            store, _multi_track_album_tracks(store), "billing_country"
        )
        .groupBy("invoice_id", "billing_country", "album_id", "album_size")
        .agg(
            count_distinct("track_id").alias("tracks"),
            F.sum("revenue").alias("revenue"),
        )
    )
    is_whole_album = col("tracks") == col("album_size")
    market_totals = purchases.groupBy("billing_country").agg(
        count_if(is_whole_album).alias("whole_albums"),
        count_if(~is_whole_album).alias("partial_albums"),
        money_sum_or_zero(when(is_whole_album, col("revenue"))).alias(
            "whole_album_revenue"
        ),
        money_sum_or_zero("revenue").alias("revenue"),
    )
    return market_totals.withColumn(
        "whole_album_percent", percent("whole_album_revenue", "revenue")
    )


@in_bounded_tasks("invoice_line", "invoice", "track")
def album_completion_offers(
    spark: SparkSession, source: Source, min_share: Fraction = Fraction("0.5")
) -> DataFrame:
    """Find albums to upsell where a customer owns at least ``min_share`` of tracks but not all."""
    store = Store.open(spark, source)
    return (
        invoiced_lines_for_tracks(
            store, _multi_track_album_tracks(store), "customer_id"
        )
        .where(col("customer_id").isNotNull())
        .groupBy("customer_id", "album_id", "album_size")
        .agg(count_distinct("track_id").alias("owned_tracks"))
        .where(meets_min_share("owned_tracks", "album_size", min_share))
        .withColumn("missing_tracks", col("album_size") - col("owned_tracks"))
        .where(col("missing_tracks") > 0)
        .drop("album_size")
    )


def unsold_tracks_by_genre(spark: SparkSession, source: Source) -> DataFrame:
    """Count tracks with no invoice lines per ``genre_id``, and how many of those are on playlists.

    Those on playlists have listeners and may need promotion; the others may not be worth keeping.
    """
    store = Store.open(spark, source)

    def flag_tracks_in(table: str, flag_column: str) -> DataFrame:
        return (
            store[table]
            .select("track_id")
            .distinct()
            .withColumn(flag_column, lit(True))
        )

    is_unsold = col("sold").isNull()
    return (
        store["track"]
        .join(flag_tracks_in("invoice_line", "sold"), "track_id", "left")
        .join(flag_tracks_in("playlist_track", "listed"), "track_id", "left")
        .groupBy("genre_id")
        .agg(
            count("*").alias("tracks"),
            count_if(is_unsold).alias("unsold_tracks"),
            count_if(is_unsold & col("listed")).alias("unsold_on_playlists"),
        )
        .withColumn("unsold_percent", percent("unsold_tracks", "tracks"))
    )


def _multi_track_album_tracks(store: Store) -> DataFrame:
    """Return `album_tracks` with ``album_size``, for albums with at least two tracks."""
    tracks = materialize_for_reuse(album_tracks(store))
    album_sizes = tracks.groupBy("album_id").agg(count("*").alias("album_size"))
    return lookup(tracks, album_sizes.where(col("album_size") > 1), "album_id")
