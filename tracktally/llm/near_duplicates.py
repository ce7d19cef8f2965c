"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

A single scan computes a MinHash signature per text, and identical shingle sets are deduplicated. An
LSH forest generates candidate pairs from each set's longest-common-prefix neighbours, with an exact
search as the fallback for regions too dense to cover that way. Every pair is verified on the full
shingle sets, which are built for candidates only, then merged into connected components.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    greatest,
    least,
    lit,
    size,
)

from tracktally.llm.batches import binary_array, list_array, map_texts, struct_array
from tracktally.llm.corpus import NumberedRows, disable_broadcast, with_struct_fields
from tracktally.llm.crowds import PARITY_WORDS, PrefixIndex, meets_similarity_threshold
from tracktally.llm.forest import Forest
from tracktally.llm.shingles import shingle_sets
from tracktally.operators.components import component_roots
from tracktally.operators.joins import salted_join
from tracktally.sources.scratch import materialize, releasing_shuffles

# Each task first contracts about this many edges into star graphs, to reduce shuffle iterations.
LINKS_PER_TASK = 500_000


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    region_size: int = 4,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Adds ``n_shingles``; ``component_id``, the lowest
    document id in the connected component; and ``kept``, which is true for that document.

    ``miss_rate`` is the false negative rate for pairs exactly at the threshold; it is much lower
    for more similar pairs. ``region_size`` only affects which search finds a pair.

    Texts without words, including nulls, have no shingles and match nothing. Duplicate rows that
    contain words match each other, and at most one of them is kept.
    """
    if shingle_words < 1 or region_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles and regions must not be empty, and 0 < threshold <= 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    forest = Forest.for_threshold(threshold, miss_rate, region_size)
    numbered = NumberedRows(docs)

    with releasing_shuffles(docs.sparkSession):
        sketches = materialize(
            _compute_sketches(numbered.texts(), shingle_words, forest.signature_length)
        )
        canonical_map = materialize(
            _link_identical_sets(sketches.where(col("n_shingles") > 0))
        )
        is_duplicate = col("row") != col("other")
        neighbours = materialize(forest.neighbours(canonical_map.where(~is_duplicate)))

        candidate_texts = numbered.texts().join(
            disable_broadcast(_candidates(neighbours)), "row"
        )
        sets = materialize(_compute_shingle_sets(candidate_texts, shingle_words))
        prefix_index = PrefixIndex(sets.where("crowded"), exact_threshold)
        candidate_pairs = neighbours.select("row", "other").union(
            prefix_index.likely_pairs()
        )
        roots = _connected_components(
            _verify_candidate_pairs(candidate_pairs, sets, exact_threshold)
        )
        remaining_edges = _verify_candidate_pairs(
            prefix_index.open_pairs(roots), sets, exact_threshold
        )
        duplicate_edges = canonical_map.where(is_duplicate).select("row", "other")
        roots = _connected_components(
            roots.union(remaining_edges).union(duplicate_edges)
        )

    results = sketches.join(
        roots.withColumnRenamed("node", "row"), "row", "left"
    ).select(
        "row",
        "n_shingles",
        coalesce("root", "row").alias("component_id"),
        col("root").isNull().alias("kept"),
    )
    return numbered.attach(numbered.to_ids(results, "component_id"))


def _compute_sketches(texts: DataFrame, shingle_words: int, length: int) -> DataFrame:
    def sketch_block(block: pa.Array) -> pa.Array:
        sets = shingle_sets(block, shingle_words)
        signatures = sets.signatures(length).ravel()
        return struct_array(
            n_shingles=sets.sizes,
            digest=sets.digests(),
            signature=binary_array(signatures, np.arange(len(block) + 1) * length),
        )

    schema = "n_shingles long, digest binary, signature binary"
    return with_struct_fields(texts, map_texts(col("text"), sketch_block, schema)).drop(
        "text"
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_block(block: pa.Array) -> pa.Array:
        sets = shingle_sets(block, shingle_words)
        parities = sets.parities(PARITY_WORDS)
        return struct_array(
            shingles=list_array(sets.hashes.view(np.int64), sets.offsets),
            parity=list_array(parities, np.arange(len(block) + 1) * PARITY_WORDS),
        )

    schema = "shingles array<long>, parity array<long>"
    return with_struct_fields(
        texts, map_texts(col("text"), shingle_block, schema)
    ).drop("text")


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return each ``row``, its ``signature``, and the lowest row with the same set as ``other``."""
    canonical_rows = sketches.groupBy("digest").agg(F.min("row").alias("other"))
    return salted_join(sketches, disable_broadcast(canonical_rows), ["digest"]).select(
        "row", "other", "signature"
    )


def _candidates(neighbours: DataFrame) -> DataFrame:
    """Return each distinct ``row`` that appears in a candidate pair, with its ``crowded`` flag."""
    endpoints = neighbours.select("row", "crowded").union(
        neighbours.select("other", lit(False))
    )
    return endpoints.groupBy("row").agg(F.max("crowded").alias("crowded"))


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold."""
    ordered = pairs.select(greatest("row", "other"), least("row", "other")).toDF(
        "row", "other"
    )
    pairs = materialize(ordered.where(col("row") != col("other")).distinct())
    sets = disable_broadcast(sets.select("row", "shingles"))
    with_row_set = salted_join(pairs, sets, ["row"])
    with_both_sets = salted_join(
        with_row_set, sets.toDF("other", "theirs"), ["other"], keys_like=pairs
    )
    overlap = size(array_intersect("shingles", "theirs"))
    total_size = size("shingles") + size("theirs")
    return with_both_sets.where(
        meets_similarity_threshold(overlap, total_size, threshold)
    ).select("row", "other")


def _connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest node in its connected component."""
    edges = materialize(edges.toDF("node", "root"))
    partitioned = edges.repartitionByRange(
        edges.count() // LINKS_PER_TASK + 1, "root", "node"
    )
    return component_roots(
        partitioned.mapInArrow(_contract_local_components, "node long, root long")
    )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each node to the lowest in its local component."""
    endpoints = [
        np.array([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        edges = roots[edges]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
