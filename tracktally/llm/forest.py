"""An LSH forest (Bawa, Condie and Ganesan, 2005), stored as sort orders of MinHash signatures.

Each tree takes its labels from a different offset in the signatures and range-sorts them, so that a
subtree is a contiguous range of rows and the rows with the longest common prefix are adjacent.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, shiftleft, substring, when

# Labels with a common prefix of this many digits belong to the same region (LSH bucket) of a tree.
_REGION_DEPTH = 5
_LABEL_DIGITS = 24

# Probability that one tree misses a similar pair because too few remaining label digits match.
_DISAGREEMENT_RATE = 1e-3

_NEIGHBOURS_SCHEMA = "row long, other long, depth int, crowded boolean"


class Forest(NamedTuple):
    """LSH forest parameters. Regions with more than ``region_size`` rows are marked ``crowded``."""

    trees: int
    min_agreement: int
    region_size: int

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float, region_size: int
    ) -> "Forest":
        """Size a forest to miss a pair at the threshold with probability at most ``miss_rate``."""
        tree_recall = threshold**_REGION_DEPTH * (1 - _DISAGREEMENT_RATE)
        suffix_length = _LABEL_DIGITS - _REGION_DEPTH
        binomial_pmf = [
            math.comb(suffix_length, k)
            * threshold**k
            * (1 - threshold) ** (suffix_length - k)
            for k in range(suffix_length + 1)
        ]
        min_agreement = _REGION_DEPTH + int(
            np.searchsorted(np.cumsum(binomial_pmf), _DISAGREEMENT_RATE)
        )
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-tree_recall)),
            min_agreement,
            region_size,
        )

    @property
    def signature_length(self) -> int:
        return (self.trees - 1) * _REGION_DEPTH + _LABEL_DIGITS

    def neighbours(self, signatures: DataFrame) -> DataFrame:
        """Return candidate pairs (``row``, ``other``) among rows that have a ``signature``.

        The search depth adapts to the region. In a sparse region, all of a row's neighbours are
        candidates. In a ``crowded`` one, a row is paired only with the neighbour that has the
        longest common prefix in any tree. So every similar pair is either a candidate or has two
        crowded rows, and the number of candidates per row is bounded.
        """
        trees = signatures.withColumn("tree", explode(lit(list(range(self.trees)))))
        label = substring("signature", col("tree") * _REGION_DEPTH + 1, _LABEL_DIGITS)
        sort_keys = ["tree", "label", "row"]
        leaves = trees.select("tree", label.alias("label"), "row").repartitionByRange(
            *sort_keys
        )
        candidates = leaves.sortWithinPartitions(*sort_keys).mapInArrow(
            self._walk, _NEIGHBOURS_SCHEMA
        )
        sparse_key = when(~col("crowded"), col("other")).alias("each")
        deepest_match = max_by(
            "other", shiftleft(col("depth").cast("long"), 32) + F.hash("other")
        )
        return (
            candidates.groupBy("row", "crowded", sparse_key)
            .agg(deepest_match.alias("other"))
            .drop("each")
        )

    def _walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan one sorted partition, overlapping batches to cover regions that span them.

        The first and last regions may extend into adjacent partitions, so they count as crowded.
        """
        overlap = None
        for batch in batches:
            if overlap is None:
                yield from self._candidates(batch, open_end=0)
            else:
                batch = pa.concat_batches([overlap, batch])
                yield from self._candidates(batch)
            overlap = batch[-self.region_size :]
        if overlap is not None:
            yield from self._candidates(overlap, open_end=-1)

    def _candidates(
        self, leaves: pa.RecordBatch, open_end: int | None = None
    ) -> Iterator[pa.RecordBatch]:
        rows = leaves["row"].to_numpy()
        trees = leaves["tree"].to_numpy()
        labels = b"".join(leaves["label"].to_numpy(zero_copy_only=False))
        labels = np.frombuffer(labels, np.uint8).reshape(len(rows), _LABEL_DIGITS)
        prefix_lengths = np.logical_and.accumulate(
            labels[1:] == labels[:-1], axis=1
        ).sum(axis=1)
        depths = np.r_[0, np.where(trees[1:] == trees[:-1], prefix_lengths, 0), 0]
        regions = np.cumsum(depths[:-1] < _REGION_DEPTH)
        is_crowded = np.bincount(regions)[regions] > self.region_size
        if open_end is not None:
            is_crowded |= regions == regions[open_end]

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            labels_agree = (labels[left] == labels[right]).sum(
                axis=1
            ) >= self.min_agreement
            return labels_agree & (regions[left] == regions[right]) & (left != right)

        def build_pairs(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "row": rows[left],
                    "other": pa.array(rows[right], mask=~is_candidate(left, right)),
                    "depth": np.maximum(depths[left], depths[left + 1]).astype(
                        np.int32
                    ),
                    "crowded": is_crowded[left],
                }
            )

        for lag in range(1, min(self.region_size, len(rows))):
            indices = (
                np.flatnonzero(~is_crowded[lag:] & (regions[lag:] == regions[:-lag]))
                + lag
            )
            indices = indices[is_candidate(indices, indices - lag)]
            yield build_pairs(indices, indices - lag)
        indices = np.flatnonzero(is_crowded)
        yield build_pairs(
            indices,
            np.maximum(
                indices + np.where(depths[indices + 1] > depths[indices], 1, -1), 0
            ),
        )
