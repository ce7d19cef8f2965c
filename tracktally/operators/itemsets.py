"""Frequent itemset mining over a small number of distinct items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, posexplode, size

from tracktally.operators.joins import lookup, union_all
from tracktally.sources.scratch import materialize


def frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return each sorted set of ``items`` in at least ``min_count`` baskets, with its ``count``.

    ``baskets`` has one row per distinct sorted ``items`` array, with its ``count``. Each iteration
    extends every prefix by one item from its remaining suffix. Identical (prefix, suffix) pairs are
    aggregated, so work is partitioned by those pairs and does not grow with duplicate baskets.
    """
    empty_prefix = F.slice("items", 1, 0).alias("items")
    prefixes = baskets.select(empty_prefix, col("items").alias("rest"), "count")
    frequent = []
    while True:
        candidates = prefixes.select(
            "*", posexplode("rest").alias("index", "item")
        ).groupBy(
            array_append("items", col("item")).alias("items"),
            F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        )
        candidates = materialize(candidates.agg(F.sum("count").alias("count")))
        support_counts = candidates.groupBy("items").agg(F.sum("count").alias("count"))
        frequent.append(support_counts.where(col("count") >= min_count))
        if candidates.isEmpty():
            return union_all(frequent)
        prefixes = lookup(candidates, frequent[-1], "items", "left_semi")
