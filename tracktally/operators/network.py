"""Item co-occurrence graph, with edges weighted by the number of baskets containing both items.

The representation is exact, yet uses space linear in the baskets. Small baskets are aggregated into
edges between their items. Large baskets are stored as member lists, because the weight between any
two groups of items in a basket is the product of their item counts.
"""

import math
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, pmod, when, xxhash64

from tracktally.operators.joins import block_join, lookup, repeated_lookup
from tracktally.operators.pairs import basket_pairs, both_directions, count_pairs
from tracktally.operators.tiles import (
    EdgeBlock,
    Tiles,
    held_in_tiles,
    run_starts,
    tile_count,
)
from tracktally.sources.scratch import materialize
from tracktally.sources.sizes import input_bytes
from tracktally.sources.task_sizes import bounded_tasks

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this size, a basket is cheaper to process in each pass as edges than as a member list.
LINKED_SIZE = 16

# Estimated edges per member of a small basket. Only used to size tasks.
_LINKS_PER_MEMBER = 4


class Network(NamedTuple):
    """A graph whose ``links`` has ``(node, node2, weight)`` both ways, plus any other measures.

    ``baskets`` has each large ``basket`` with its ``size`` and, per ``node``, the number of
    ``members`` that node represents. Weights are doubles because products can overflow a bigint.
    """

    links: DataFrame
    baskets: DataFrame

    @staticmethod
    def of(members: DataFrame, linked_size: int = LINKED_SIZE) -> "Network":
        """Build the graph from distinct ``(basket, item)`` rows, one node per connected item."""
        with bounded_tasks(
            members.sparkSession, input_bytes(members), _LINKS_PER_MEMBER
        ):
            sizes = members.groupBy("basket").agg(count("*").alias("size"))
            large_baskets = materialize(sizes.where(col("size") > linked_size))
            pairs = count_pairs(
                basket_pairs(lookup(members, large_baskets, "basket", "left_anti"))
            )
            edges = both_directions(pairs).toDF("node", "node2", "weight")
            baskets = lookup(members, large_baskets, "basket").withColumnRenamed(
                "item", "node"
            )
            return Network(
                materialize(edges.withColumn("weight", col("weight").cast("double"))),
                materialize(baskets.withColumn("members", lit(1.0))),
            )

    def nodes(self) -> DataFrame:
        """Return each node's weighted degree (``strength``) and self-loop weight (``inner``)."""
        weight = col("weight")
        members = col("members")
        self_loop_weight = when(col("node") == col("node2"), weight).otherwise(0.0)
        from_edges = self.links.select("node", weight, self_loop_weight)
        from_baskets = self.baskets.select(
            "node", members * (col("size") - 1), members * (members - 1)
        )
        return _sum_by_node(from_edges.union(from_baskets), "strength", "inner")

    def spelled_out(self) -> DataFrame:
        """Expand the graph into an edge list, with separate edges for each large ``basket``.

        Self-loops are kept with zero weight so that every node has a row.
        """
        neighbours = self.baskets.select("basket", "node", "members").toDF(
            "basket", "node2", "others"
        )
        pairs = block_join(self.baskets.drop("size"), neighbours, ["basket"])
        weight = (col("members") * col("others")).alias("weight")
        edges = pairs.select("node", "node2", weight, "basket").unionByName(
            self.links.select("node", "node2", "weight"), allowMissingColumns=True
        )
        is_self_loop = col("node") == col("node2")
        return edges.withColumn(
            "weight", when(is_self_loop, 0.0).otherwise(col("weight"))
        )

    @contextmanager
    def in_place(self) -> Iterator["PlacedNetwork"]:
        """Partition and cache the graph once, so that later passes shuffle only node values.

        Nodes are hashed into buckets, and each tile holds the edges between two buckets. A node's
        value is therefore replicated to no more tiles than there are buckets, whatever its degree.
        """
        min_tiles = tile_count(self.links.sparkSession, self.links.count())
        num_buckets = math.ceil(math.sqrt(2 * min_tiles - 1))
        buckets = [pmod(xxhash64(name), lit(num_buckets)) for name in ("node", "node2")]
        edges = self.links.withColumn(
            "tile", least(*buckets) * num_buckets + greatest(*buckets)
        )
        with (
            held_in_tiles(edges, num_buckets * (num_buckets + 1) // 2) as tiles,
            repeated_lookup(self.baskets, "node") as join_by_node,
            repeated_lookup(self.baskets, "basket") as join_by_basket,
        ):
            yield PlacedNetwork(tiles, join_by_node, join_by_basket)

    def merged(self, groups: DataFrame) -> "Network":
        """Contract the graph by ``(node, group)``; edges within a group become its self-loop."""
        src_groups = groups.toDF("node", "group")
        dst_groups = groups.toDF("node2", "group2")
        edges = lookup(
            lookup(self.links, src_groups, "node"),
            dst_groups,
            "node2",
            keys_like=self.links,
        )
        edges = edges.groupBy("group", "group2").sum(*self.links.columns[2:])
        baskets = lookup(self.baskets, src_groups, "node").groupBy(
            "basket", "size", "group"
        )
        return Network(
            materialize(edges.toDF(*self.links.columns)),
            materialize(
                baskets.sum("members").toDF("basket", "size", "node", "members")
            ),
        )


class PlacedNetwork(NamedTuple):
    """Cached edge tiles, and functions joining a table to the baskets on ``node`` or ``basket``."""

    tiles: Tiles
    baskets_of: Callable[[DataFrame], DataFrame]
    members_of: Callable[[DataFrame], DataFrame]

    def spread(self, values: DataFrame) -> DataFrame:
        """Return, per ``node``, the weighted sum of its neighbours' ``value`` as ``received``."""
        value, members = col("value"), col("members")
        from_edges = self.tiles.visit(
            self.tiles.deal(values), _aggregate_messages, values.schema
        )
        member_values = self.baskets_of(values)
        basket_totals = member_values.groupBy("basket").agg(
            F.sum(value * members).alias("pool")
        )
        from_baskets = self.members_of(basket_totals).select(
            "node", col("pool") * members
        )
        self_correction = member_values.select("node", -value * members)
        return _sum_by_node(
            from_edges.union(from_baskets).union(self_correction), "received"
        )


def _aggregate_messages(nodes: pa.Table, parcels: Iterator[EdgeBlock]) -> pa.Table:
    """Return, per ``node``, the weighted sum of its neighbours' ``value`` within one tile."""
    values = nodes["value"].to_numpy()
    sums = np.zeros(len(nodes))
    for src, dst, weights in parcels:
        starts = run_starts(src)
        sums[src[starts]] = np.add.reduceat(values[dst] * weights, starts)
    return pa.table({"node": nodes["node"], "value": sums})


def _sum_by_node(df: DataFrame, *names: str) -> DataFrame:
    """Group by the first column, ``node``, and sum the remaining columns as ``names``."""
    return (
        df.toDF("node", *names).groupBy("node").agg(*(F.sum(n).alias(n) for n in names))
    )
