"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step
is a per-node minimum and a join, so adjacency lists are never collected, the number of edges
never grows, and a chain of n nodes takes about log n steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tracktally.operators.joins import lookup
from tracktally.sources.scratch import materialize


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the lowest node in its component.

    Root nodes themselves are omitted.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = materialize(edges.where(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def label_components(nodes: DataFrame, edge_list: DataFrame) -> DataFrame:
    """Add the component's ``root`` and ``size`` to each row of the single-column ``nodes``."""
    roots = component_roots(edge_list)
    sizes = roots.groupBy("root").agg((count("*") + 1).alias("size"))
    labelled = nodes.toDF("node").join(roots, "node", "left")
    labelled = labelled.withColumn("root", coalesce("root", "node"))
    return lookup(labelled, sizes, "root", "left", keys_like=roots).fillna({"size": 1})


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the lowest neighbour of its lower endpoint."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its lowest neighbour."""
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = lookup(edges, _lowest_neighbours(edges), "node")
    return joined.select(child.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where((col("points") == 1) & (col("edges") > 1)).isEmpty()
