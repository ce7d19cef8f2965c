"""Detect and remove benchmark passages in training text, using only built-in Spark functions.

The benchmark's word windows (n-grams) are hashed and broadcast. Every document window is looked up
in that set during the scan, and hits are verified word by word to rule out hash collisions. Only
hits are shuffled.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    translate,
    when,
    xxhash64,
)

from tracktally.llm import spans
from tracktally.llm.corpus import NumberedRows, sanitised_text
from tracktally.operators.joins import union_all
from tracktally.sources.scratch import materialize

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"

# Texts are scanned in chunks of this many windows to bound the row size for long documents.
_CHUNK_WORDS = 1024


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Mark the words of each document that match a window of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and any
    non-ASCII characters, compared after lowercasing A-Z. A window is ``window`` consecutive words
    of an item, or the whole item if it is shorter. If the windows exceed ``broadcast_bytes``, they
    are broadcast in shards of that size, with one scan of the documents per shard.

    Adds ``n_words``; ``hit_spans``, the spans of matched words; ``n_hit``, their total length;
    ``item_ids``, the matched items; and ``contaminated``, true if at least one word and at least
    ``min_percent`` percent of all words match.

    A null or empty text has no words, in either table. Duplicate items count once, and an item with
    a null id still matches but is not listed. Duplicate documents each get the same result.
    """
    if window < 1:
        raise ValueError("a window must hold at least one word")
    numbered = NumberedRows(docs)
    windows = materialize(_benchmark_windows(benchmark, window))
    lengths, total_bytes = windows.agg(
        collect_set(size("window")), F.sum(_window_bytes())
    ).first()
    num_shards = (total_bytes or 0) // broadcast_bytes + 1
    doc_windows = _document_windows(numbered.texts(), sorted(lengths) or [window])
    shard_hits = [
        _find_verified_hits(doc_windows, windows.where(pmod("key", num_shards) == i))
        for i in range(num_shards)
    ]
    # Materialize the shards one at a time so that they are never all in memory at once.
    hits = union_all([*map(materialize, shard_hits[:-1]), shard_hits[-1]])
    results = hits.groupBy("row").agg(
        F.max("n_words").cast("long").alias("n_words"),
        spans.merged(collect_list("start"), collect_list("end")).alias("hit_spans"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    results = results.withColumn("n_hit", spans.total_span_length(col("hit_spans")))
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_percent * col("n_words")
    )
    return numbered.attach(
        materialize(results.withColumn("contaminated", is_contaminated))
    )


def remove_contaminated_words(marked: DataFrame) -> DataFrame:
    """Remove the words flagged by `mark_contamination`, along with their trailing separators."""
    leading_separators = regexp_extract("text", f"^[{_SEPARATORS}]*", 0)

    def join_clean_words(words: Column) -> Column:
        clean_slices = spans.between(
            col("hit_spans"), size(words), lambda start, n: F.slice(words, start, n)
        )
        return array_join(flatten(clean_slices), "")

    words = regexp_extract_all("text", lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    cleaned = concat(leading_separators, spans.evaluate_once(words, join_clean_words))
    return marked.withColumn(
        "text", when(col("n_hit") > 0, cleaned).otherwise(col("text"))
    )


def _words(text: Column) -> Column:
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _hash_window(words_col: str, start: Column | int, length: int) -> Column:
    # Out-of-bounds indices return null, and xxhash64 skips nulls.
    return xxhash64(*(get(words_col, start + offset) for offset in range(length)))


def _split_into_chunks(texts: DataFrame, key: str, window: int) -> DataFrame:
    """Split each text into overlapping chunks of ``words``.

    ``skipped`` is the chunk's word offset, and ``n_words`` is the word count of the whole text.
    """
    tokenized = texts.select(key, _words(col("text")).alias("words"))
    last_index = greatest(size("words") - 1, lit(0))
    starts = tokenized.withColumn(
        "skipped", explode(sequence(lit(0), last_index, lit(_CHUNK_WORDS)))
    )
    chunk = F.slice("words", col("skipped") + 1, _CHUNK_WORDS + window - 1)
    return starts.select(
        key, "skipped", size("words").alias("n_words"), chunk.alias("words")
    )


def _explode_window_starts(chunks: DataFrame) -> DataFrame:
    """Return one row per window start position (``at``), and at least one row per chunk."""
    last_index = greatest(least(size("words"), lit(_CHUNK_WORDS)) - 1, lit(0))
    return chunks.withColumn("at", explode(sequence(lit(0), last_index)))


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct ``window`` with its hash (``key``) and the items that contain it."""
    items = benchmark.select("item_id", sanitised_text().alias("text"))
    positions = _explode_window_starts(_split_into_chunks(items, "item_id", window))
    is_complete = col("skipped") + col("at") <= greatest(
        col("n_words") - window, lit(0)
    )
    return (
        positions.where(is_complete & (col("n_words") > 0))
        .groupBy(F.slice("words", col("at") + 1, window).alias("window"))
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("key", _hash_window("window", 0, window))
    )


def _window_bytes() -> Column:
    """Return an upper bound on the memory that a window uses in a broadcast table."""
    content = concat_ws("", "window", col("item_ids").cast("array<string>"))
    return 128 + 16 * (size("window") + size("item_ids")) + octet_length(content)


def _document_windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Compute a ``hash`` for each window length at every position of every text."""
    positions = _explode_window_starts(_split_into_chunks(texts, "row", max(lengths)))
    hashes = [_hash_window("words", col("at"), length) for length in lengths]
    return positions.withColumn(
        "hash", explode(array(*hashes)) if hashes[1:] else hashes[0]
    )


def _find_verified_hits(
    doc_windows: DataFrame, benchmark_windows: DataFrame
) -> DataFrame:
    """Return the verified hits, plus each text's first position to preserve its word count."""
    words_match = F.slice("words", col("at") + 1, size("window")) == col("window")
    joined = doc_windows.join(
        broadcast(benchmark_windows), (col("hash") == col("key")) & words_match, "left"
    )
    position = col("skipped") + col("at")
    is_hit = col("key").isNotNull()
    return joined.where(is_hit | (position == 0)).select(
        "row",
        "n_words",
        "item_ids",
        when(is_hit, position).alias("start"),
        when(is_hit, position + size("window")).alias("end"),
    )
