"""Arrow and NumPy helpers for vectorized text processing within a Spark task."""

from collections.abc import Callable, Iterator
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Intermediate arrays are many times larger than the text, so split batches into blocks this size.
BLOCK_BYTES = 2 << 20

T = TypeVar("T")


class WorkerSingleton(Generic[T]):
    """An object that is built lazily once per Python worker and reused across tasks.

    The arguments are broadcast, so their size must be bounded.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., T], *args):
        payload = cloudpickle.dumps((factory, args))
        self._shared = spark.sparkContext.broadcast({"recipe": payload})

    def get(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            factory, args = cloudpickle.loads(cache["recipe"])
            cache["built"] = factory(*args)
        return cache["built"]


def map_texts(
    texts: Column, func: Callable[[pa.Array], pa.Array], schema: str
) -> Column:
    """Apply ``func`` to blocks of non-null texts. It must return one value per text."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[block]) for block in iter_text_blocks(batch)]
        )

    # Mark as nondeterministic, or Catalyst inlines the UDF into later filters and runs it twice.
    return arrow_udf(apply, schema).asNondeterministic()(texts)


def iter_text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``max_bytes`` bytes, without splitting any text.

    Unused Arrow memory is released after each block, since the worker competes with the JVM for it.
    """
    for block in iter_blocks(pc.binary_length(texts).to_numpy(), max_bytes):
        yield block
        pa.default_memory_pool().release_unused()


def iter_blocks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total size up to ``limit``. Larger items get a slice each."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class Words(NamedTuple):
    """Dictionary-encoded words of a block of texts.

    Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``. Values that depend only on the
    word are computed once per entry of ``distinct``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def keep(self, vocab_mask: np.ndarray) -> "Words":
        """Filter the words by a boolean mask over ``distinct``."""
        word_mask = vocab_mask[self.codes]
        codes = (np.cumsum(vocab_mask) - 1)[self.codes[word_mask]]
        return Words(
            self.distinct.filter(vocab_mask),
            codes,
            lengths_to_offsets(word_mask)[self.offsets],
        )


def split_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace: space, and tab through carriage return."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )
    return words.keep(pc.binary_length(words.distinct).to_numpy() > 0)


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all words as a flat array, and the word boundary offsets."""
    joined = pc.binary_join(
        list_array(words, np.array([0, len(words)])), pa.scalar("", words.type)
    )
    codepoints = np.frombuffer(joined[0].as_py().encode("utf-32-le"), "<u4")
    return codepoints, lengths_to_offsets(pc.utf8_length(words).to_numpy())


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_numpy_mask(values: pa.Array) -> np.ndarray:
    """Convert a non-null boolean Arrow array to a NumPy mask."""
    return values.to_numpy(zero_copy_only=False)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices ``data[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
