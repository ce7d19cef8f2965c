"""Jaccard similarity reports: near-duplicate playlists and lookalike customers."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracktally.operators.components import label_components
from tracktally.operators.joins import lookup
from tracktally.operators.set_similarity import spanning_edges, similar_pairs
from tracktally.plans.sales import catalogued_lines
from tracktally.sources.scratch import materialize, materialize_for_reuse
from tracktally.sources.store import Source, Store
from tracktally.sources.task_sizes import in_bounded_tasks


def near_duplicate_playlists(
    spark: SparkSession, source: Source, threshold: Fraction = Fraction("0.8")
) -> DataFrame:
    """Assign each playlist to a cluster of near duplicates, ignoring playlist names.

    Two playlists are near duplicates if their track sets have a Jaccard similarity of at least
    ``threshold``. Each cluster is a connected component; its lowest id is the playlist to keep.
    """
    store = Store.open(spark, source)
    playlists = store["playlist"].select("playlist_id")
    entries = lookup(store["playlist_track"], playlists, "playlist_id", "left_semi")
    edges = spanning_edges(
        materialize(entries.toDF("owner", "item").distinct()), threshold
    )
    return label_components(playlists, edges).toDF(
        "playlist_id", "keep_playlist_id", "family_size"
    )


@in_bounded_tasks("invoice_line", "invoice", "track")
def lookalike_customers(
    spark: SparkSession,
    source: Source,
    threshold: Fraction = Fraction("0.5"),
    min_artists: int = 5,
) -> DataFrame:
    """Return customer pairs whose artist sets have a Jaccard similarity of at least ``threshold``.

    Customers who bought from fewer than ``min_artists`` artists are excluded, because small sets
    match by chance.
    """
    lines = catalogued_lines(Store.open(spark, source), "customer_id")
    customer_artists = lines.select("customer_id", "artist_id").toDF("owner", "item")
    customer_artists = materialize(
        customer_artists.where(col("owner").isNotNull()).distinct()
    )
    eligible = (
        customer_artists.groupBy("owner").count().where(col("count") >= min_artists)
    )
    pairs = similar_pairs(
        materialize_for_reuse(lookup(customer_artists, eligible, "owner", "left_semi")),
        threshold,
    )
    return pairs.select(
        col("owner").alias("customer_id"),
        col("owner2").alias("customer_id2"),
        col("shared").alias("shared_artists"),
        (col("shared") / col("either")).alias("similarity"),
    )
