"""Track recommendations based on customer purchase history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tracktally.models.history import holdout_cutoff, until
from tracktally.operators.charts import RankedLists
from tracktally.operators.joins import lookup
from tracktally.operators.ranking import first_per_group
from tracktally.plans.buyers import purchases
from tracktally.plans.sales import invoiced_lines_for_tracks
from tracktally.sources.scratch import materialize
from tracktally.sources.store import Source, Store
from tracktally.sources.task_sizes import in_bounded_tasks

# Weight of the global popularity prior, as a pseudo-count of a customer's own tracks.
_POPULARITY_WEIGHT = 2.0


@in_bounded_tasks("invoice_line", "invoice", "track")
def track_recommender(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return each customer's top ``k`` unpurchased tracks as of the holdout cutoff.

    The final year of purchases is held out for evaluation. For current recommendations, call
    `recommend_tracks` on all purchases.
    """
    store = Store.open(spark, source)
    store = store.replacing(invoice=until(purchases(store), holdout_cutoff(store)))
    tracks = store["track"].select("track_id", "album_id")
    return recommend_tracks(invoiced_lines_for_tracks(store, tracks, "customer_id"), k)


def recommend_tracks(purchased_tracks: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` tracks per customer among those purchased only by other customers.

    Each customer is a mixture model with one component per album, weighted by the tracks they own
    from it, plus a global popularity component. Within a component, a track's probability is
    proportional to its buyer count. That order is the same for every customer, so the exact top
    ``k`` can be found from the top candidates of each of the customer's components.
    """
    owned = materialize(
        purchased_tracks.select("customer_id", "track_id", "album_id").distinct()
    )
    tracks = materialize(
        owned.groupBy("track_id", "album_id").agg(count("*").alias("buyers"))
    )
    popularity_order = [desc("buyers")]
    prior = lit(_POPULARITY_WEIGHT / max(owned.count(), 1))

    album_sales = tracks.groupBy("album_id").agg(F.sum("buyers").alias("sales"))
    album_affinity = owned.groupBy("customer_id", "album_id").count()
    album_affinity = materialize(
        lookup(album_affinity, album_sales, "album_id", keys_like=owned).select(
            "customer_id",
            "album_id",
            (col("count") / col("sales") + prior).alias("pull"),
        )
    )
    album_rankings = RankedLists(
        tracks.dropna(), "track_id", popularity_order, by=["album_id"]
    )
    album_candidates = album_rankings.first_unowned(
        album_affinity, owned, "customer_id", k
    )

    customers = materialize(owned.select("customer_id").distinct()).withColumn(
        "pull", prior
    )
    global_ranking = RankedLists(tracks, "track_id", popularity_order)
    global_candidates = global_ranking.first_unowned(
        customers, owned, "customer_id", k
    ).join(album_affinity, ["customer_id", "album_id"], "left_anti")
    candidates = album_candidates.unionByName(global_candidates).select(
        "customer_id", "track_id", (col("pull") * col("buyers")).alias("score")
    )
    top_k = first_per_group(candidates, ["customer_id"], [desc("score"), "track_id"], k)
    return top_k.select("customer_id", "ranking", "track_id")
