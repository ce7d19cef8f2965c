"""Louvain community detection on the co-purchase network.

This follows Blondel et al., "Fast unfolding of communities in large networks" (2008): nodes move
to the neighbouring community with the highest modularity gain, communities are merged into the
nodes of a smaller network, and this repeats while modularity improves. Here nodes move in parallel.

A node's candidates are all communities it shares a basket with, regardless of basket size, and
each gain is computed exactly. A community's *volume* is the total strength of its nodes.
"""

import sys
from collections.abc import Iterator
from contextlib import AbstractContextManager
from functools import partial
from itertools import count
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tracktally.operators.joins import lookup
from tracktally.operators.network import LINKED_SIZE, Network
from tracktally.operators.tiles import (
    EdgeBlock,
    Tiles,
    held_in_tiles,
    run_starts,
    sum_edge_weights,
    tile_count,
)
from tracktally.sources.scratch import keeps_only_its_result, materialize
from tracktally.sources.sizes import input_bytes
from tracktally.sources.task_sizes import bounded_tasks

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE_COLUMNS = ["node", "strength", "inner", "parts"]

# A node's edges are split across tiles in ``parts``, sized so that this many fit in one tile.
_PARTS_PER_TILE = 8

Values = TypeVar("Values", Column, np.ndarray)


@keeps_only_its_result
def basket_communities(
    members: DataFrame, tolerance: float = 1e-3, linked_size: int = LINKED_SIZE
) -> DataFrame:
    """Label each ``item`` of distinct (basket, item) rows with its community's min item and size.

    Both the local-move sweeps and the aggregation levels repeat until modularity converges to
    within ``tolerance``. ``linked_size`` affects how the network is stored, not the result.
    """
    network = Network.of(members, linked_size)
    items = members.select("item").distinct().withColumn("node", col("item"))
    total = network.nodes().agg(F.sum("strength")).first()[0]
    while total:
        assignments, gain = _move_nodes(network, total, tolerance)
        assigned = lookup(items, assignments, "node", "left")
        items = materialize(
            assigned.select("item", coalesce("community", "node").alias("node"))
        )
        if gain <= tolerance:
            break
        with bounded_tasks(members.sparkSession, input_bytes(network.links)):
            network = network.merged(assignments)

    labels = items.groupBy("node").agg(
        F.min("item").alias("label"), F.count("*").alias("size")
    )
    return lookup(items, labels, "node").drop("node")


def _move_nodes(
    network: Network, total: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Run local moves from singletons; return each node's ``community`` and the modularity gain.

    Each sweep materialises only the proposed moves, and observes its metrics during that write.
    """
    edges = network.spelled_out()
    nodes, n_tiles = _with_part_counts(network.nodes(), edges)
    nodes = nodes.withColumns({"community": col("node"), "own_volume": col("strength")})
    score = (col("inner") + col("at_home")) * total - col("strength") * col(
        "own_volume"
    )
    metrics = (F.sum(score) / total**2).alias("modularity"), F.count("target").alias(
        "wishes"
    )
    history, best, was_stable = [], None, True
    with _partition_edges(edges, nodes, n_tiles) as tiles:
        for sweep in count():
            observation = Observation()
            proposals = _propose_moves(
                nodes, tiles, n_tiles, total, downwards=sweep % 2 == 0
            )
            proposals = materialize(proposals.observe(observation, *metrics))
            modularity, is_stable = (
                observation.get["modularity"],
                not observation.get["wishes"],
            )
            if not history or modularity > history[-1]:
                best = proposals
            history.append(max([modularity, *history]))
            # The allowed move direction alternates, so confirming convergence takes two sweeps.
            if (is_stable and was_stable) or (
                sweep > 1 and history[-1] - history[-3] <= tolerance
            ):
                return best.select("node", "community"), history[-1] - history[0]
            nodes, was_stable = _apply_moves(proposals), is_stable


def _with_part_counts(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialised nodes with their number of edge ``parts``, and the tile count."""
    nodes = materialize(nodes.join(edges.groupBy("node").count(), "node"))
    n_edges = nodes.agg(F.sum("count")).first()[0]
    n_tiles = tile_count(nodes.sparkSession, n_edges)
    parts = least(
        ceil(col("count") / n_edges * n_tiles * _PARTS_PER_TILE), lit(n_tiles)
    )
    return nodes.withColumn("parts", parts).select(_NODE_COLUMNS), n_tiles


def _partition_edges(
    edges: DataFrame, nodes: DataFrame, n_tiles: int
) -> AbstractContextManager[Tiles]:
    """Hash-partition edges into tiles by node, salting hub nodes across consecutive tiles."""
    # Safe to broadcast: there are fewer than _PARTS_PER_TILE hubs per tile on average.
    hubs = broadcast(nodes.where(col("parts") > 1).select("node", "parts"))
    salt = coalesce(pmod(xxhash64("node2", "basket"), "parts"), lit(0))
    tile = (_first_tile(n_tiles) + salt) % n_tiles
    return held_in_tiles(
        edges.join(hubs, "node", "left").withColumn("tile", tile), n_tiles
    )


def _first_tile(n_tiles: int) -> Column:
    return pmod(xxhash64("node"), lit(n_tiles))


def _is_move_allowed(
    downwards: bool,
    strength: Values,
    current: Values,
    current_volume: Values,
    candidate: Values,
    volume: Values,
) -> Values:
    """Check whether a node may move to ``candidate``, preventing pairwise community swaps.

    A singleton may only join a larger community. Other nodes may only move to lower ids in one
    sweep and to higher ids in the next.
    """
    is_larger = (volume > current_volume) | (
        (volume == current_volume) & (candidate < current)
    )
    in_direction = candidate < current if downwards else candidate > current
    is_singleton = current_volume == strength
    return (is_singleton & is_larger) | (~is_singleton & in_direction)


def _propose_moves(
    nodes: DataFrame, tiles: Tiles, n_tiles: int, total: float, downwards: bool
) -> DataFrame:
    """Add each node's intra-community weight ``at_home``, and any ``target`` with its gain.

    The gain, ``advantage``, is scaled by the total weight so it stays integral and sums exactly.
    """
    candidates = _neighbour_community_weights(nodes, tiles, n_tiles, total, downwards)
    is_current = col("option") == col("community")
    strength = col("strength")
    loss = strength * col("volume") - col("weight") * total
    move_cols = map(col, ["community", "own_volume", "option", "volume"])
    # Break ties by lowest id so equivalent nodes pick the same community instead of forming chains.
    move = when(
        _is_move_allowed(downwards, strength, *move_cols),
        struct(loss.alias("loss"), "option"),
    )
    internal_weight = F.sum(when(is_current, col("weight")).otherwise(0.0))
    best_moves = candidates.groupBy(nodes.columns).agg(
        F.min(move).alias("offer"), internal_weight.alias("at_home")
    )
    current_loss = strength * (col("own_volume") - strength) - col("at_home") * total
    gain = current_loss - col("offer.loss")
    target = when(gain > 0, col("offer.option")).alias("target")
    return best_moves.select(*nodes.columns, "at_home", target, gain.alias("advantage"))


def _neighbour_community_weights(
    nodes: DataFrame, tiles: Tiles, n_tiles: int, total: float, downwards: bool
) -> DataFrame:
    """Sum the edge ``weight`` from each node to its current and shortlisted communities."""
    # Tiles where a node appears only as a neighbour need just its community columns.
    has_edges = pmod(col("tile") - _first_tile(n_tiles), lit(n_tiles)) < col("parts")
    masked_cols = {
        name: when(has_edges, col(name)).otherwise(0) for name in _NODE_COLUMNS[1:]
    }
    extra_cols = {
        "option": col("community"),
        "volume": col("own_volume"),
        "weight": lit(0.0),
    }
    weights = tiles.visit(
        tiles.deal(nodes).withColumns(masked_cols),
        partial(_select_candidate_communities, total=total, downwards=downwards),
        nodes.withColumns(extra_cols).schema,
    )
    return weights.groupBy(*nodes.columns, "option", "volume").agg(
        F.sum("weight").alias("weight")
    )


def _select_candidate_communities(
    nodes: pa.Table, parcels: Iterator[EdgeBlock], total: float, downwards: bool
) -> pa.Table:
    """Score all candidates in a tile, keeping each node's current community and best candidate.

    A node split across tiles keeps all its candidates, because their weights are partial sums.
    """
    strength, volume, parts = (
        nodes[n].to_numpy() for n in ("strength", "own_volume", "parts")
    )
    community = (
        pc.rank(nodes["community"], tiebreaker="dense").to_numpy().astype(np.int32)
    )
    results = []
    for edges in parcels:
        src, dst, weight = sum_edge_weights(edges, community[edges[1]])
        current = community[src]
        candidate = community[dst]
        allowed = _is_move_allowed(
            downwards, strength[src], current, volume[src], candidate, volume[dst]
        )
        loss = np.where(allowed, strength[src] * volume[dst] - weight * total, np.inf)
        starts = run_starts(src)
        min_loss = np.repeat(
            np.minimum.reduceat(loss, starts), np.diff(starts, append=len(src))
        )
        best_idx = np.flatnonzero(loss == min_loss)
        keep_mask = (candidate == current) | (parts[src] > 1)
        keep_mask[best_idx[run_starts(src[best_idx])]] = True
        results.append((src[keep_mask], dst[keep_mask], weight[keep_mask]))
    src, dst, weight = map(np.concatenate, zip(*results))
    return (
        nodes.drop_columns("tile")
        .take(src)
        .append_column("option", nodes["community"].take(dst))
        .append_column("volume", pa.array(volume[dst]))
        .append_column("weight", pa.array(weight))
    )


def _apply_moves(proposals: DataFrame) -> DataFrame:
    """Apply the proposed moves, limiting simultaneous moves into one community to avoid overshoot.

    A move is accepted if it would still gain after all other proposed moves to the same target, or
    if its gain per unit of strength is at least the average for that target.
    """
    unit_gain = col("advantage") / col("strength")
    avg_gain = least(F.sum("advantage") / F.sum("strength"), F.max(unit_gain))
    inflows = proposals.groupBy("target").agg(
        F.sum("strength").alias("rush"), avg_gain.alias("average")
    )
    is_accepted = unit_gain >= least(col("rush") - col("strength"), "average")
    community = when(is_accepted, col("target")).otherwise(col("community"))
    updated = lookup(proposals, inflows, "target", "left").select(
        *_NODE_COLUMNS, community.alias("community")
    )
    volumes = updated.groupBy("community").agg(F.sum("strength").alias("own_volume"))
    candidate_keys = proposals.select(
        explode(array("community", "target")).alias("community")
    )
    return lookup(updated, volumes, "community", keys_like=candidate_keys)
