"""Edge partitions (tiles) cached in serialized form, so that only node values are shuffled.

Joining edges to node values would process one row per edge in each pass. Here a pass processes one
row per node of a tile, and each task scans that tile's edges as arrays.
"""

import math
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, explode
from pyspark.sql.types import StructType

from tracktally.operators.joins import repeated_lookup
from tracktally.sources.scratch import materialize

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_LINKS = 4 << 20

# Tiles are deserialized in blocks of about this many edges, and are sized for at least two blocks.
_PARCEL_LINKS = 1 << 16

# Tiles are hash-partitioned, so extra partitions are needed to keep collisions rare.
_PARTITIONS_PER_TILE = 3

# Edges as the indices of ``node`` and ``node2`` within the tile's nodes, and their weights.
EdgeBlock = tuple[np.ndarray, np.ndarray, np.ndarray]


class Tiles(NamedTuple):
    """Each ``tile``'s edge blocks, and a function that joins a table to each node's ``tiles``."""

    parcels: DataFrame
    tiles_of: Callable[[DataFrame], DataFrame]

    def deal(self, values: DataFrame) -> DataFrame:
        """Replicate each node's row to all its tiles. Every ``node`` must have exactly one row."""
        return self.tiles_of(values).select(
            *values.columns, explode("tiles").alias("tile")
        )

    def visit(
        self,
        tile_values: DataFrame,
        visitor: Callable[[pa.Table, Iterator[EdgeBlock]], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Apply ``visitor`` to each tile's ``tile_values`` rows and edge blocks.

        Each block is sorted by ``node`` and contains all of its nodes' outgoing edges in the tile.
        """

        def process_tile(blocks: pa.Table, nodes: pa.Table) -> pa.Table:
            return visitor(
                nodes.sort_by("node"), map(_deserialize_block, blocks["parcel"])
            )

        cogrouped = self.parcels.groupBy("tile").cogroup(tile_values.groupBy("tile"))
        return cogrouped.applyInArrow(process_tile, schema.toNullable())


def tile_count(spark: SparkSession, links: int) -> int:
    """Return a tile count that caps tiles at about `TILE_LINKS` edges and keeps the cores busy."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, links // (2 * _PARCEL_LINKS)
    )
    return max(1, parallelism, math.ceil(links / TILE_LINKS))


@contextmanager
def held_in_tiles(links: DataFrame, count: int) -> Iterator[Tiles]:
    """Cache ``(tile, node, node2, weight)`` rows as ``count`` tiles until the context exits.

    Duplicate edges are allowed. Lost cache partitions are recomputed from ``links``.
    """
    num_partitions = (count - 1) * _PARTITIONS_PER_TILE + 2
    links = links.select(col("tile").cast("int"), "node", "node2", "weight")
    schema = f"tile int, nodes array<{dict(links.dtypes)['node']}>, parcel binary"
    blocks = (
        links.repartition(num_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(_pack_edge_blocks, schema)
    )
    blocks = (
        blocks.repartition(num_partitions, "tile")
        .sortWithinPartitions("tile")
        .persist()
    )
    try:
        node_tiles = blocks.select(explode("nodes").alias("node"), "tile")
        routing_table = materialize(
            node_tiles.groupBy("node").agg(collect_list("tile").alias("tiles"))
        )
        with repeated_lookup(routing_table, "node") as join_tiles:
            yield Tiles(blocks.select("tile", "parcel"), join_tiles)
    finally:
        blocks.unpersist()


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a non-empty array."""
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))


def sum_edge_weights(links: EdgeBlock, groups: np.ndarray) -> EdgeBlock:
    """Return one edge per source node and group, sorted in that order, with weights summed."""
    src, dst, weights = links
    keys = src.astype(np.int64) << 32 | groups
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    first_indices = order[starts]
    return (
        src[first_indices],
        dst[first_indices],
        np.add.reduceat(weights[order], starts),
    )


def _pack_edge_blocks(links: pa.Table) -> pa.Table:
    """Pack a tile into edge blocks, splitting its nodes across the same rows to keep rows small."""
    nodes = pc.unique(
        pa.chunked_array(links["node"].chunks + links["node2"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(links[name], nodes).to_numpy() for name in ("node", "node2")
    )
    columns = sum_edge_weights((src, dst, links["weight"].to_numpy()), dst)
    starts = run_starts(columns[0])
    bounds = [*starts[run_starts(starts // _PARCEL_LINKS)], len(columns[0])]
    blocks = [
        _serialize_block([column[a:b] for column in columns])
        for a, b in pairwise(bounds)
    ]
    node_offsets = np.linspace(0, len(nodes), len(bounds)).astype(np.int32)
    return pa.table(
        {
            "tile": pa.repeat(links["tile"][0], len(blocks)),
            "nodes": pa.ListArray.from_arrays(node_offsets, nodes),
            "parcel": blocks,
        }
    )


def _serialize_block(columns: list[np.ndarray]) -> bytes:
    batch = pa.record_batch(columns, ["end", "end2", "weight"])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_block(parcel: pa.BinaryScalar) -> EdgeBlock:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(parcel.as_buffer(), options=options).read_next_batch()
    return tuple(column.to_numpy() for column in batch.columns)
