"""Reports on the artist co-purchase graph, whose edges connect artists on the same invoice."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from tracktally.functions.arithmetic import meets_min_share
from tracktally.operators.centrality import co_purchase_rank
from tracktally.operators.communities import basket_communities
from tracktally.operators.components import label_components
from tracktally.plans.co_purchases import artist_baskets, counted_pairs
from tracktally.sources.store import Source, Store
from tracktally.sources.task_sizes import in_bounded_tasks


@in_bounded_tasks("invoice_line", "invoice", "track")
def artist_affinity_groups(
    spark: SparkSession,
    source: Source,
    min_count: int = 5,
    min_share: Fraction = Fraction("0.05"),
) -> DataFrame:
    """Find connected components of artists over strong edges, for bundles and joint campaigns.

    An edge is strong if both artists co-occur in at least ``min_count`` baskets and in at least
    ``min_share`` of each artist's baskets. The group id is the lowest artist id in the group.
    """
    basket_items = artist_baskets(Store.open(spark, source))
    is_strong = meets_min_share(
        "pairs_count", greatest("baskets", "baskets2"), min_share
    )
    edges = (
        counted_pairs(basket_items, min_count).where(is_strong).select("item", "item2")
    )
    components = label_components(basket_items.select("item").distinct(), edges)
    return components.toDF("artist_id", "group_id", "group_size")


def artist_influence_rank(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Score co-purchased artists by PageRank, normalized to a mean of 1, to pick anchor artists."""
    basket_items = artist_baskets(Store.open(spark, source))
    return co_purchase_rank(basket_items, damping).toDF("artist_id", "score")


def artist_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster all artists with sales into communities that are mostly purchased together.

    Unlike `artist_affinity_groups`, this uses every weighted edge and needs no threshold. A
    community's id is its lowest artist id; an artist with no co-purchases forms a singleton.
    """
    basket_items = artist_baskets(Store.open(spark, source))
    return basket_communities(basket_items).toDF(
        "artist_id", "community_id", "community_size"
    )
