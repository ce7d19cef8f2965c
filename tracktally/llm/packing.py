"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Implements best-fit decreasing bin packing in bulk-synchronous steps. Each step range-sorts the
pending pieces together with the gaps (free space) in open sequences, largest first, and pairs them
by bracket matching: a gap opens a bracket and a piece closes the most recent open one, which is the
smallest free gap it fits. Pieces competing for a gap are therefore assigned in rank order. Matching
rows share a nesting depth, computed as a prefix sum, so pairing takes one shuffle. Gap sizes are
then updated for the next step. The maximum pending length drops quickly, so about a dozen steps are
typical at any scale.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lag,
    lit,
    monotonically_increasing_id,
    raise_error,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tracktally.llm.batches import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_blocks,
)
from tracktally.llm.corpus import disable_broadcast, unique_column_name, sanitised_text
from tracktally.llm.encoding import Encoder, broadcast_encoder
from tracktally.sources.scratch import keeps_only_its_result, materialize

# The final steps have few rows. Up to this many are kept in a single partition to avoid shuffles.
RANGE_ROWS = 32_768

_PLACED, _PIECE, _GAP = 0, 1, 2


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``; ``piece``, its index; ``start``, its token offset in the
    document; ``length``; and ``ids``, as little-endian unsigned 32-bit integers. Other columns are
    dropped. A null or empty text produces one piece containing only ``end_id``. Duplicate rows and
    rows with a null id each get their own pieces.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                yield _tokenize_batch(encoder.get(), batch[block], capacity, end_id)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", sanitised_text().alias("text")).mapInArrow(
        tokenize_partition, schema
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of `tokenize_into_pieces` a ``sequence_id`` and an ``offset`` within it.

    Sequences are filled contiguously from offset 0, up to ``capacity``. Ties in length are broken
    by a hash of ``doc_id`` and ``piece``, so the grouping is deterministic. Only those columns and
    ``length`` are required; all others pass through.
    """
    join_key = unique_column_name(pieces, "_piece")
    keyed_pieces = materialize(
        pieces.withColumn(join_key, monotonically_increasing_id())
    )
    is_valid_length = col("length").between(1, capacity)
    length_error = raise_error(f"a piece's length must be from 1 to {capacity}")
    sizes = keyed_pieces.select(
        col(join_key).alias("id"),
        F.hash("doc_id", "piece").alias("tie"),
        when(is_valid_length, col("length").cast("int"))
        .otherwise(length_error)
        .alias("size"),
    )
    assignments = _assign_sequences(sizes, capacity).withColumnRenamed("id", join_key)
    return (
        keyed_pieces.drop("sequence_id", "offset")
        .join(disable_broadcast(assignments), join_key)
        .drop(join_key)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate `pack_best_fit` output into one row per sequence, with ``ids`` and ``length``.

    ``doc_ids`` and ``offsets`` give the document boundaries needed to build an attention mask.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _tokenize_batch(
    encoder: Encoder, docs: pa.RecordBatch, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(docs["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(docs)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": binary_array(ids, lengths_to_offsets(lengths)),
        }
    )


class _Runs(NamedTuple):
    """Run-length encoding of the sorted state: at most one run per partition plus two per size."""

    range: np.ndarray
    first: np.ndarray
    size: np.ndarray
    kind: np.ndarray
    rows: np.ndarray

    def where(self, mask: np.ndarray) -> "_Runs":
        return _Runs(*(column[mask] for column in self))


@keeps_only_its_result
def _assign_sequences(sizes: DataFrame, capacity: int) -> DataFrame:
    """Return the ``sequence_id`` and ``offset`` for each piece ``id``.

    A piece longer than half the capacity starts a new sequence immediately. Those sequences get
    even ids, and sequences created in later steps get odd ids.
    """
    size = col("size")
    large_pieces = sizes.where(2 * size > capacity).withColumn(
        "sequence_id", 2 * col("id")
    )
    assignments = large_pieces.select(
        "id", "sequence_id", lit(0).cast("long").alias("offset")
    )
    gaps = _to_gap_rows(
        large_pieces.where(size < capacity), col("sequence_id"), "tie", capacity - size
    )
    state = (
        sizes.where(2 * size <= capacity)
        .withColumn("kind", lit(_PIECE))
        .unionByName(gaps)
    )
    state = _range_sort(state, sizes.count())
    n_opened = 0
    while (runs := _summarise(state)) is not None:
        n_new = _min_additional_sequences(runs, capacity)
        new_ids = state.sparkSession.range(n_opened, n_opened + n_new)
        n_rows = int(runs.rows.sum()) + n_new
        state = _range_sort(
            _fill_gaps(
                _compute_bracket_depths(state, runs, new_ids, n_opened, capacity),
                capacity,
            ),
            n_rows,
        )
        assignments = assignments.union(
            state.where(col("kind") == _PLACED).select(*assignments.columns)
        )
        n_opened += n_new
    return assignments


def _to_gap_rows(
    df: DataFrame, sequence_id: Column, tiebreaker: Column | str, size: Column
) -> DataFrame:
    return df.select(sequence_id, tiebreaker, size, lit(_GAP)).toDF(
        "id", "tie", "size", "kind"
    )


def _range_sort(state: DataFrame, rows: int) -> DataFrame:
    """Sort by descending size, gaps first, and materialize with each row's position as ``place``."""
    order = [desc("size"), desc("kind"), "tie", "id"]
    partitioned = (
        state.repartitionByRange(*order) if rows > RANGE_ROWS else state.coalesce(1)
    )
    partitioned = partitioned.sortWithinPartitions(*order).withColumn(
        "range", spark_partition_id()
    )
    return materialize(partitioned.withColumn("place", monotonically_increasing_id()))


def _summarise(state: DataFrame) -> _Runs | None:
    """Return the runs of pending pieces and of gaps that fit one, or None if none is pending."""
    summary = (
        state.where(col("kind") != _PLACED)
        .groupBy("range", "size", "kind")
        .agg(F.min("place").alias("first"), count("*").alias("rows"))
        .toArrow()
        .sort_by("first")
    )
    runs = _Runs(*(summary[name].to_numpy().astype(np.int64) for name in _Runs._fields))
    pending_sizes = runs.size[runs.kind == _PIECE]
    return runs.where(runs.size >= pending_sizes.min()) if len(pending_sizes) else None


def _min_additional_sequences(runs: _Runs, capacity: int) -> int:
    """Return a lower bound on the new sequences needed for pieces at least half the longest.

    Opening only that many saves the shorter pieces for the gaps that the longer ones will leave.
    """
    pieces = runs.where(runs.kind == _PIECE)
    gaps = runs.where(runs.kind == _GAP)
    longest = pieces.size[0]
    excess_tokens = np.cumsum(
        np.where(runs.kind == _PIECE, 1, -1) * runs.size * runs.rows
    )
    token_bound = -(-excess_tokens[2 * runs.size >= longest].max() // capacity)

    per_sequence = capacity // longest
    size_class = pieces.where(capacity // pieces.size == per_sequence)
    free_slots = (gaps.size // size_class.size[-1] * gaps.rows).sum()
    count_bound = -(-(size_class.rows.sum() - free_slots) // per_sequence)
    return int(max(token_bound, count_bound, 0))


def _compute_bracket_depths(
    state: DataFrame, runs: _Runs, new_ids: DataFrame, n_opened: int, capacity: int
) -> DataFrame:
    """Compute the nesting ``depth`` of each piece and gap ``slot``, with new sequences first.

    A gap gets one slot for each time the longest piece fits into it, so a single step can fill it
    even when the pieces are very short.
    """
    longest = int(runs.size[runs.kind == _PIECE][0])
    depth_deltas = np.where(runs.kind == _GAP, np.maximum(runs.size // longest, 1), -1)
    run_depths = {
        **runs._asdict(),
        "step": depth_deltas,
        "before": lengths_to_offsets(depth_deltas * runs.rows)[:-1],
    }
    run_depths = state.sparkSession.createDataFrame(pa.table(run_depths))
    depth_before = col("before") + (col("place") - col("first")) * col("step")
    with_depths = state.join(
        broadcast(run_depths), ["range", "size", "kind"]
    ).withColumn("before", depth_before)

    n_slots = capacity // longest
    new_gaps = _to_gap_rows(
        new_ids, 2 * col("id") + 1, F.hash("id"), lit(capacity)
    ).withColumns(
        {
            "place": lit(-1),
            "step": lit(n_slots),
            "before": (n_opened - 1 - shiftright("id", 1)) * n_slots,
        }
    )
    brackets = with_depths.select(*new_gaps.columns).union(new_gaps)
    if runs.rows.sum() <= RANGE_ROWS:
        brackets = brackets.coalesce(1)
    slot = explode(sequence(lit(1), F.abs("step")))
    depth = col("before") + when(col("kind") == _GAP, col("slot")).otherwise(0)
    return brackets.withColumn("slot", slot).withColumn("depth", depth)


def _fill_gaps(brackets: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece to the gap whose bracket it closes, and update the gap sizes.

    Each depth has at most one gap and one piece per size, and each sequence has at most
    ``capacity`` pieces, so the partitions of both windows are small.
    """
    size = col("size")
    is_gap = col("kind") == _GAP
    prev_gap_id = lag(when(is_gap, col("id"))).over(
        Window.partitionBy("depth").orderBy("place")
    )
    matched = brackets.withColumn(
        "sequence_id", when(is_gap, col("id")).otherwise(prev_gap_id)
    )

    is_placed = ~is_gap & col("sequence_id").isNotNull()
    sequence_window = Window.partitionBy(
        coalesce("sequence_id", -1 - col("id"))
    ).orderBy("place")
    free_space = F.sum(when(is_gap, size).otherwise(-size))
    free_space_before = free_space.over(
        sequence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled = matched.where(col("slot") == 1).select(
        "id",
        "tie",
        when(is_gap, free_space.over(full_window))
        .when(is_placed, 0)
        .otherwise(size)
        .alias("size"),
        when(is_placed, _PLACED).otherwise(col("kind")).alias("kind"),
        "sequence_id",
        (capacity - free_space_before).alias("offset"),
    )
    return filled.where(~is_gap | (size > 0))
