"""Exact token counts for documents of any length.

Long texts are split into overlapping chunks that are encoded by separate tasks. Tokenization is
unreliable near chunk edges, so adjacent chunks are spliced at a stable word boundary in their
overlap. A boundary is stable if both chunks produce the same tokens at the same offsets for the
complete words on either side, and those words are further from both edges than the length of the
longest special token. The tokenizer encodes each word independently, so the left chunk is correct
up to that boundary and the right chunk from there on. If any overlap has no stable boundary, the
document is retried with a larger overlap.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    get,
    lead,
    lit,
    map_keys,
    octet_length,
    posexplode,
    when,
)

from tracktally.llm.batches import WorkerSingleton, map_texts
from tracktally.llm.corpus import NumberedRows, sanitised_text
from tracktally.llm.encoding import Encoder, Tokens, broadcast_encoder
from tracktally.operators.joins import shuffle_partitions, union_all
from tracktally.sources.scratch import materialize

_GROWTH_FACTOR = 8

# For each overlap, head and tail map the tokens around a word boundary to its token index.
_ENCODED_CHUNK_SCHEMA = (
    "row long, chunk int, tokens long, head map<binary, long>, tail map<binary, long>"
)
_BOUNDARIES_TYPE = pa.map_(pa.binary(), pa.int64())


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_size: int = 32_768, overlap: int = 256
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without adding special tokens.

    Texts of up to ``chunk_size`` bytes are encoded whole. Longer texts are split every
    ``chunk_size`` characters, with ``overlap`` extra characters per chunk. Neither parameter
    affects the result.

    Null and empty texts have zero tokens. Duplicate rows each get the same count.
    """
    if min(chunk_size, overlap) < 1:
        raise ValueError("chunks and overlaps must hold at least one character")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    is_long = coalesce(octet_length(col("text").cast("string")), lit(0)) > chunk_size
    token_count = map_texts(
        sanitised_text(), lambda texts: _count_unchunked(encoder.get(), texts), "long"
    )
    short_docs = (
        docs.where(~is_long).drop("n_tokens").withColumn("n_tokens", token_count)
    )

    long_docs = NumberedRows(materialize(docs.where(is_long)))
    pending, completed = long_docs.texts(), []
    while True:
        counts = materialize(
            _count_chunked(pending, encoder, max(chunk_size, overlap), overlap)
        )
        completed.append(counts.where(col("n_tokens").isNotNull()))
        failed = counts.where(col("n_tokens").isNull())
        if failed.isEmpty():
            return short_docs.union(long_docs.attach(union_all(completed)))
        pending = long_docs.texts().join(failed, "row", "left_semi")
        overlap *= _GROWTH_FACTOR


def _count_unchunked(encoder: Encoder, texts: pa.Array) -> pa.Array:
    _, offsets = encoder.encode(texts)
    return pa.array(np.diff(offsets))


def _count_chunked(
    texts: DataFrame, encoder: WorkerSingleton[Encoder], stride: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``row``, or null if any adjacent chunks share no stable boundary."""
    chunk_array = map_texts(
        col("text"),
        lambda batch: _split_into_chunks(batch, stride, overlap),
        "array<string>",
    )
    chunks = texts.withColumn("cut", chunk_array).select(
        "row", posexplode("cut").alias("chunk", "text")
    )
    encoded = chunks.repartition(shuffle_partitions(texts), "row", "chunk").mapInArrow(
        lambda batches: _encode_chunks(batches, encoder, stride, overlap),
        _ENCODED_CHUNK_SCHEMA,
    )
    next_head = lead("head").over(Window.partitionBy("row").orderBy("chunk"))
    chunk_pairs = encoded.withColumn("following", next_head)
    splice_key = get(array_intersect(map_keys("tail"), map_keys("following")), 0)
    # Count tokens up to the splice, minus the next chunk's tokens before it. Count the last in full.
    net_tokens = col("tail")[splice_key] - col("following")[splice_key]
    net_tokens = when(col("following").isNull(), col("tokens")).otherwise(net_tokens)
    total = when(count("gained") == count("*"), F.sum("gained"))
    return (
        chunk_pairs.withColumn("gained", net_tokens)
        .groupBy("row")
        .agg(total.alias("n_tokens"))
    )


def _split_into_chunks(texts: pa.Array, stride: int, overlap: int) -> pa.Array:
    chunks = [
        [
            text[start : start + stride + overlap]
            for start in range(0, max(len(text) - overlap, 1), stride)
        ]
        for text in texts.to_pylist()
    ]
    return pa.array(chunks, pa.list_(pa.string()))


def _encode_chunks(
    batches: Iterator[pa.RecordBatch],
    shared_encoder: WorkerSingleton[Encoder],
    stride: int,
    overlap: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoder = shared_encoder.get()
        margin = encoder.longest_special
        counts, heads, tails = [], [], []
        for text in batch["text"]:
            tokens = encoder.with_offsets(text.as_py())
            counts.append(len(tokens.ids))
            heads.append(_boundaries(tokens, margin, overlap - margin))
            tails.append(
                _boundaries(tokens, stride + margin, stride + overlap - margin)
            )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "chunk": batch["chunk"],
                "tokens": pa.array(counts, pa.int64()),
                "head": pa.array(heads, _BOUNDARIES_TYPE),
                "tail": pa.array(tails, _BOUNDARIES_TYPE),
            }
        )


def _boundaries(tokens: Tokens, start: int, end: int) -> list[tuple[bytes, int]]:
    """Return the packed tokens and boundary index of each complete word pair in ``start:end``."""
    word_starts = np.flatnonzero(
        tokens.opens_word & (tokens.starts > start) & (tokens.starts < end)
    )
    ids_and_offsets = np.column_stack([tokens.ids, tokens.starts - start]).astype("<i4")
    # One character can expand to several words at the same offset, which cannot confirm a boundary.
    return [
        (ids_and_offsets[before:after].tobytes(), boundary)
        for before, boundary, after in zip(
            word_starts, word_starts[1:], word_starts[2:]
        )
        if tokens.starts[before] < tokens.starts[boundary] < tokens.starts[after]
    ]
