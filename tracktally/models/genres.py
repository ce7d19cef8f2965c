"""Impute missing genres from tracks that share an album, artist or playlist."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    min_by,
    struct,
    transform,
    when,
)

from tracktally.functions.arithmetic import floor_div
from tracktally.operators.joins import lookup, union_all
from tracktally.sources.scratch import materialize_for_reuse
from tracktally.sources.store import Source, Store
from tracktally.sources.task_sizes import in_bounded_tasks

# Vote weight per group, by group type. Integers keep the sums independent of aggregation order.
_ALBUM_WEIGHT = 1_000_000
_ARTIST_WEIGHT = 1_000_000
_PLAYLIST_WEIGHT = 100_000


@in_bounded_tasks("track", "playlist_track", fan_out=4)
def genre_imputation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each track's known genre, predicted genre, and the first non-null of the two.

    The prediction is a weighted vote of the other tracks with the same album, artist or playlist,
    falling back to the most frequent genre. A track's own label is always excluded (leave-one-out),
    so comparing known and predicted genres estimates the accuracy on unlabelled tracks.
    """
    store = Store.open(spark, source)
    labels = store["genre"].select("genre_id", col("genre_id").alias("known"))
    tracks = lookup(store["track"], labels, "genre_id", "left")
    tracks = lookup(
        tracks, store["album"].select("album_id", "artist_id"), "album_id", "left"
    )
    tracks = materialize_for_reuse(
        tracks.select("track_id", "known", "album_id", "artist_id")
    )
    entries = lookup(
        store["playlist_track"], tracks.select("track_id", "known"), "track_id"
    )
    # Deduplicate playlist entries so a track's own label cannot leak into its prediction.
    entries = materialize_for_reuse(entries.distinct())

    votes = [
        _compute_genre_votes(tracks, "album_id", _ALBUM_WEIGHT),
        _compute_genre_votes(tracks, "artist_id", _ARTIST_WEIGHT),
        _compute_genre_votes(entries, "playlist_id", _PLAYLIST_WEIGHT),
    ]
    top_genres = (
        union_all(votes)
        .groupBy("track_id", "genre")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("track_id")
        .agg(min_by("genre", struct(-col("votes"), "genre")).alias("elected"))
    )
    predicted = coalesce("elected", _leave_one_out_mode("leaders"))
    return (
        tracks.join(top_genres, "track_id", "left")
        .withColumn("leaders", _top_two_labels(tracks))
        .select(
            "track_id",
            col("known").alias("known_genre_id"),
            predicted.alias("predicted_genre_id"),
            coalesce("known", predicted).alias("filled_genre_id"),
        )
    )


def _compute_genre_votes(tracks: DataFrame, group_col: str, weight: int) -> DataFrame:
    """For each track, split ``weight`` across the genres of its group's other labelled tracks.

    The denominator is smoothed by one, so a small group counts less than a large, unanimous one.
    """
    tracks = tracks.where(col(group_col).isNotNull())
    genre_counts = (
        tracks.where(col("known").isNotNull())
        .groupBy(group_col, col("known").alias("genre"))
        .count()
        .withColumn("labelled", F.sum("count").over(Window.partitionBy(group_col)))
    )
    support = _leave_one_out_count(col("count"), col("genre"))
    denominator = col("labelled") - col("known").isNotNull().cast("int") + 1
    return (
        lookup(tracks, genre_counts, group_col)
        .where(support > 0)
        .select(
            "track_id", "genre", floor_div(support * weight, denominator).alias("votes")
        )
    )


def _top_two_labels(tracks: DataFrame) -> Column:
    """Return the two most frequent genres with counts; a leave-one-out mode needs no others."""
    counts = (
        tracks.where(col("known").isNotNull())
        .groupBy(col("known").alias("genre"))
        .count()
    )
    top_labels = counts.orderBy(desc("count"), "genre").limit(2)
    return top_labels.agg(collect_list(struct("genre", "count"))).scalar()


def _leave_one_out_mode(top_labels_col: str) -> Column:
    def sort_key(label: Column) -> Column:
        support = _leave_one_out_count(label["count"], label["genre"])
        return when(support > 0, struct(-support, label["genre"].alias("genre")))

    return array_min(transform(top_labels_col, sort_key))["genre"]


def _leave_one_out_count(count: Column, genre: Column) -> Column:
    return count - col("known").eqNullSafe(genre).cast("int")
