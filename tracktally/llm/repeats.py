"""Remove substrings that appear in an earlier document, using a distributed suffix array.

Splitters sampled from the corpus range-partition the suffixes by prefix into evenly sized buckets.
Each bucket is sorted within its task, making identical substrings adjacent. Suffixes whose prefix
equals a splitter, as with all copies of a very common substring, are spread over the surrounding
buckets and then compared across those boundaries. Comparisons use the raw bytes, never hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    inline_outer,
    length,
    lit,
    make_valid_utf8,
    shiftright,
    substring,
    transform,
    try_validate_utf8,
    when,
)

from tracktally.llm import spans
from tracktally.llm.batches import binary_array, iter_blocks, list_array, mix64
from tracktally.llm.corpus import NumberedRows, sanitised_text
from tracktally.llm.suffixes import (
    Anchors,
    ContextLayout,
    Suffixes,
    find_anchors,
    equal_run_offsets,
    longest_common_prefixes,
    multikey_quicksort,
)
from tracktally.operators.joins import lookup, union_all
from tracktally.sources.scratch import materialize, releasing_shuffles

_SAMPLES_PER_BUCKET = 16

# Limits the size of each wave's collected sample and broadcast splitters.
_MAX_BUCKETS_PER_WAVE = 1 << 18

_SUFFIX_BATCH_SCHEMA = (
    "bucket int, rows array<long>, places array<int>, contexts binary"
)

# A repeated span or, if `window` is set, a window still to be compared across bucket boundaries.
_MATCHES_SCHEMA = "row long, start int, end int, window binary"


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, bucket_size: int = 200_000, waves: int = 2
) -> DataFrame:
    """Find the bytes covered by any substring of ``min_bytes`` that appears in an earlier document.

    Adds ``repeats``, the maximal spans of such bytes in the UTF-8 text, and ``kept_bytes``, the
    remaining bytes. Documents are ordered by id. Matching uses the original input, so the first
    document containing a substring keeps all its occurrences. Matches never cross documents.

    Each task sorts about ``bucket_size`` suffixes at a time. To limit peak disk usage, the shuffle
    runs in ``waves`` sequential passes, or more for a very large corpus. Neither setting affects
    the result.

    Null and empty texts have no repeats. Among duplicate rows, one is treated as the earliest.
    """
    if not 1 <= min_bytes < 1 << 16:
        raise ValueError("min_bytes must be from 1 to 65,535")
    layout = ContextLayout(min_bytes)
    numbered = NumberedRows(docs)
    texts = numbered.texts()
    sample_interval = max(bucket_size // _SAMPLES_PER_BUCKET, 1)
    sample = materialize(
        texts.mapInArrow(
            lambda batches: _sample_suffixes(batches, layout, sample_interval),
            "hash long, lead binary",
        )
    )
    waves = max(
        waves, sample.count() // (_SAMPLES_PER_BUCKET * _MAX_BUCKETS_PER_WAVE) + 1
    )
    with releasing_shuffles(docs.sparkSession):
        matches = union_all(
            [_sort_wave(texts, sample, layout, n, waves) for n in range(waves)]
        )

    boundary_windows = matches.where(col("window").isNotNull())
    earliest_rows = boundary_windows.groupBy("window").agg(
        F.min("row").alias("earliest")
    )
    boundary_repeats = lookup(boundary_windows, earliest_rows, "window").where(
        col("row") > col("earliest")
    )
    repeats = matches.where(col("window").isNull()).unionByName(
        boundary_repeats.drop("earliest")
    )
    # Merge within 64 KiB segments first, so the collected lists stay short for any text length.
    merged_spans = spans.merged(collect_list("start"), collect_list("end")).alias(
        "repeats"
    )
    repeats = repeats.groupBy("row", shiftright("start", 16)).agg(merged_spans)
    repeats = (
        repeats.select("row", inline_outer("repeats")).groupBy("row").agg(merged_spans)
    )
    marked = numbered.attach(materialize(repeats))
    marked = marked.withColumn("repeats", coalesce("repeats", spans.empty_spans()))
    return marked.withColumn(
        "kept_bytes", array_join(_retained_segments(), "").cast("binary")
    )


def remove_repeated_spans(marked: DataFrame) -> DataFrame:
    """Remove the ``repeats`` found by `find_repeated_spans`, including any character they split."""
    valid_segments = transform(
        _retained_segments(),
        lambda segment: coalesce(
            try_validate_utf8(segment), btrim(make_valid_utf8(segment), lit("�"))
        ),
    )
    return marked.withColumn(
        "text", when(col("text").isNotNull(), array_join(valid_segments, ""))
    )


def _retained_segments() -> Column:
    """Return the segments between repeated spans, as strings that may not be valid UTF-8."""

    def extract_segments(data: Column) -> Column:
        return spans.between(
            col("repeats"),
            length(data),
            lambda pos, n: substring(data, pos, n).cast("string"),
        )

    return spans.evaluate_once(sanitised_text().cast("binary"), extract_segments)


def _sort_wave(
    texts: DataFrame, sample: DataFrame, layout: ContextLayout, wave: int, waves: int
) -> DataFrame:
    """Partition and sort one wave of suffixes. Suffixes with the same prefix share a wave."""
    wave_sample = (
        sample.where(col("hash") % waves == wave).select("lead").toArrow()["lead"]
    )
    prefixes = np.sort(np.array(wave_sample.to_pylist(), f"S{layout.lead}"))
    splitters = prefixes[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]
    broadcast_splitters = texts.sparkSession.sparkContext.broadcast(splitters)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for anchors in _iter_anchors(batches, layout):
            selected_idx = np.flatnonzero(anchors.hashes % waves == wave)
            yield _pack_by_bucket(
                anchors.suffixes(selected_idx), broadcast_splitters.value
            )

    def sort_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket = key[0].as_py()
        bounds = broadcast_splitters.value[max(bucket - 1, 0) : bucket + 1]
        return _sort_bucket(
            _unpack_suffixes(pa.Table.from_batches(batches), layout), bounds
        )

    buckets = texts.mapInArrow(partition_suffixes, _SUFFIX_BATCH_SCHEMA).groupBy(
        "bucket"
    )
    return materialize(buckets.applyInArrow(sort_group, _MATCHES_SCHEMA))


def _iter_anchors(
    batches: Iterator[pa.RecordBatch], layout: ContextLayout
) -> Iterator[Anchors]:
    for batch in batches:
        yield from find_anchors(layout, batch["row"].to_numpy(), batch["text"])


def _sampling_hashes(positions: Anchors | Suffixes) -> np.ndarray:
    """Return a pseudorandom number for each suffix that is deterministic across task retries."""
    return (
        mix64(
            mix64(positions.rows.astype(np.uint64)) + positions.places.astype(np.uint64)
        )
        >> 1
    ).astype(np.int64)


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], layout: ContextLayout, sample_interval: int
) -> Iterator[pa.RecordBatch]:
    for anchors in _iter_anchors(batches, layout):
        sample_idx = np.flatnonzero(_sampling_hashes(anchors) % sample_interval == 0)
        prefixes = binary_array(
            anchors.suffixes(sample_idx).leads, np.arange(len(sample_idx) + 1)
        )
        yield pa.record_batch({"hash": anchors.hashes[sample_idx], "lead": prefixes})


def _pack_by_bucket(suffixes: Suffixes, splitters: np.ndarray) -> pa.RecordBatch:
    """Assign suffixes to buckets and pack them into one row per non-empty bucket."""
    prefixes = suffixes.leads
    buckets = np.searchsorted(splitters, prefixes)
    if len(splitters):
        tied = np.flatnonzero(splitters.take(buckets, mode="clip") == prefixes)
        n_eligible_buckets = (
            np.searchsorted(splitters, prefixes[tied], "right") - buckets[tied] + 1
        )
        buckets[tied] += _sampling_hashes(suffixes.take(tied)) % n_eligible_buckets
    order = np.argsort(buckets, kind="stable")
    bucketed = suffixes.take(order)
    starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    offsets = np.r_[starts, len(order)]
    contexts = [
        pa.compress(bucketed.contexts[start:end].ravel(), "zstd", asbytes=True)
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int32),
            "rows": list_array(bucketed.rows, offsets),
            "places": list_array(bucketed.places, offsets),
            "contexts": pa.array(contexts, pa.binary()),
        }
    )


def _unpack_suffixes(table: pa.Table, layout: ContextLayout) -> Suffixes:
    sizes = pc.list_value_length(table["rows"]).to_pylist()
    contexts = b"".join(
        pa.decompress(compressed.as_buffer(), size * layout.width, "zstd", asbytes=True)
        for compressed, size in zip(table["contexts"], sizes)
    )
    rows, positions = (
        pc.list_flatten(table[name]).to_numpy() for name in ("rows", "places")
    )
    return Suffixes(
        layout,
        rows,
        positions,
        np.frombuffer(contexts, np.uint8).reshape(len(rows), -1),
    )


def _sort_bucket(suffixes: Suffixes, splitters: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sort the bucket bounded by ``splitters`` and yield its repeated spans and boundary windows.

    Among suffixes with an identical context, all but those from the earliest text are full repeats.
    The rest can only match on windows that end within the prefix they share with a neighbour in
    sort order, so only those windows are compared individually.
    """
    window = suffixes.layout.window
    anchor = suffixes.layout.anchor
    suffixes = suffixes.take(
        multikey_quicksort(np.roll(suffixes.contexts, -anchor, axis=1))
    )
    run_offsets = equal_run_offsets(suffixes.contexts)
    is_repeat = _has_earlier_row(suffixes.rows, run_offsets)
    before, after = suffixes.before, suffixes.after
    starts = suffixes.places - before
    ends = suffixes.places + after
    yield _build_match_batch(
        suffixes.rows[is_repeat], starts[is_repeat], ends[is_repeat]
    )

    at_boundary = np.isin(suffixes.leads, splitters)
    lcp_lengths = np.repeat(
        longest_common_prefixes(suffixes.contexts[run_offsets[:-1], anchor:]),
        np.diff(run_offsets),
    )
    counts = (
        before
        + np.where(at_boundary, after, np.minimum(after, lcp_lengths))
        - window
        + 1
    )
    is_candidate = ~is_repeat & (counts > 0)
    for mask, compare in (
        (~at_boundary, _repeated_windows),
        (at_boundary, _boundary_windows),
    ):
        selected_idx = np.flatnonzero(is_candidate & mask)
        if len(selected_idx):
            yield from compare(
                suffixes.take(selected_idx), counts[selected_idx], len(is_repeat)
            )


def _repeated_windows(
    suffixes: Suffixes, counts: np.ndarray, at_once: int
) -> Iterator[pa.RecordBatch]:
    """Find repeats among the first ``counts`` windows of sorted suffixes, batched by prefix."""
    layout = suffixes.layout
    prefix_offsets = equal_run_offsets(
        suffixes.contexts[:, layout.anchor : layout.anchor + layout.lead]
    )
    for block in iter_blocks(np.add.reduceat(counts, prefix_offsets[:-1]), at_once):
        chunk = slice(prefix_offsets[block.start], prefix_offsets[block.stop])
        suffix_idx, starts, windows = suffixes.take(chunk).windows(counts[chunk])
        rows = suffixes.rows[chunk][suffix_idx]
        order = multikey_quicksort(windows)
        repeat_idx = np.sort(
            order[_has_earlier_row(rows[order], equal_run_offsets(windows[order]))]
        )
        # Every window of a suffix contains its anchor, so its repeated windows form a single span.
        first = repeat_idx[np.diff(suffix_idx[repeat_idx], prepend=-1) != 0]
        last = repeat_idx[np.diff(suffix_idx[repeat_idx], append=-1) != 0]
        yield _build_match_batch(
            rows[first], starts[first], starts[last] + layout.window
        )


def _boundary_windows(
    suffixes: Suffixes, counts: np.ndarray, at_once: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_blocks(counts, at_once):
        suffix_idx, starts, windows = suffixes.take(chunk).windows(counts[chunk])
        width = windows.shape[1]
        window_bytes = binary_array(
            windows.ravel(), np.arange(len(windows) + 1) * width
        )
        yield _build_match_batch(
            suffixes.rows[chunk][suffix_idx], starts, starts + width, window_bytes
        )


def _has_earlier_row(rows: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
    return rows > np.repeat(
        np.minimum.reduceat(rows, run_offsets[:-1]), np.diff(run_offsets)
    )


def _build_match_batch(
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    windows: pa.Array | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "row": rows,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            "window": pa.nulls(len(rows), pa.binary()) if windows is None else windows,
        }
    )
