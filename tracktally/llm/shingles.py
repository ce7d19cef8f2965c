"""Word shingle sets and MinHash signatures for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tracktally.llm.batches import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    word_hashes,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes: ``hashes[offsets[i]:offsets[i + 1]]`` per text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each shingle set."""
        sets = np.split(self.hashes, self.offsets[1:-1])
        return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Return each set's 8-bit MinHash values under ``num_hashes`` fixed permutations."""
        non_empty = self.sizes > 0
        elements = self.hashes.astype(np.uint32)
        starts = self.offsets[:-1][non_empty]
        multipliers = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        min_hashes = np.zeros((num_hashes, len(starts)), np.uint64)
        for i, multiplier in enumerate(multipliers):
            min_hashes[i] = np.minimum.reduceat(elements * multiplier, starts)
        signatures = np.zeros((len(non_empty), num_hashes), np.uint8)
        signatures[non_empty] = mix64(min_hashes).astype(np.uint8).T
        return signatures

    def parities(self, num_words: int) -> np.ndarray:
        """Return a parity bitmap of ``num_words`` 64-bit words for each set.

        Each element flips one bit, so the Hamming distance between two bitmaps is a lower bound
        on the size of the sets' symmetric difference.
        """
        word_indices = np.repeat(np.arange(len(self.sizes)) * num_words, self.sizes)
        word_indices += ((self.hashes >> 6) % num_words).astype(np.int64)
        parities = np.zeros(len(self.sizes) * num_words, np.uint64)
        np.bitwise_xor.at(parities, word_indices, np.uint64(1) << (self.hashes & 63))
        return parities.view(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the distinct hashed shingles of ``width`` words for each text.

    A non-empty text with fewer words yields a single shingle. Texts are ASCII-lowercased and split
    on ASCII whitespace.
    """
    words = split_words(pc.ascii_lower(texts))
    counts = words.counts
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    starts = lengths_to_offsets(counts + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = word_hashes(words.distinct)[
        words.codes
    ]
    rolling_hashes = padded[:-width]
    for step in range(1, width):
        rolling_hashes = rolling_hashes * _HASH_MULTIPLIER + padded[step : step - width]
    counts = np.maximum(counts - width + 1, counts > 0)
    hashes = mix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)

    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return ShingleSets(
        hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
    )
