"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tracktally.sources.scratch import materialize
from tracktally.sources.sizes import input_bytes, is_broadcastable, is_table_scan

# Approximate input bytes sampled per shuffle partition to detect hot keys. The detected keys
# affect only the balance of a join, never its result.
_PROBE_BYTES = 8 << 10

# Approximate maximum number of matches per row within one task of a many-to-many join.
_BLOCK_ROWS = 256


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row, or a few, per join key.

    ``table`` must not have more rows than its source tables. It is broadcast if those pass the
    session's size check; otherwise this falls back to `salted_join`.
    """
    _validate_join_type(how)
    keys = [keys] if isinstance(keys, str) else list(keys)
    if is_broadcastable(table):
        return join_on(rows, broadcast(table), keys, how, nulls_match=nulls_match)
    return salted_join(
        rows, table, keys, how, nulls_match=nulls_match, keys_like=keys_like
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join by salting the hot keys in ``rows`` and replicating their ``table`` rows per salt.

    Hot key detection scans ``rows`` once per session. If ``rows`` is expensive to compute, pass
    a cheaper DataFrame with the same key distribution as ``keys_like``.
    """
    _validate_join_type(how)
    num_salts = shuffle_partitions(rows)
    hot_hashes = (
        []
        if is_broadcastable(rows)
        else _find_hot_keys(rows if keys_like is None else keys_like, keys, num_salts)
    )
    if not hot_hashes:
        return join_on(rows, table, keys, how, nulls_match=nulls_match)
    is_hot = _key_hash(keys).isin(hot_hashes)
    salted = _add_salt(rows, is_hot, num_salts)
    replicated = _replicate_hot_rows(table, is_hot, num_salts)
    return join_on(
        salted, replicated, [*keys, "_salt"], how, nulls_match=nulls_match
    ).drop("_salt")


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the materialized ``rows`` to any table, like `lookup`.

    The rows are shuffled once and cached, sorted, until the context exits, so an iterative job
    shuffles only its lookup tables. Lost cache partitions are reread from storage.
    """
    if is_broadcastable(rows):
        yield partial(lookup, rows, keys=key)
        return
    num_salts = shuffle_partitions(rows)
    keys = [key, "_salt"]
    is_hot = _key_hash([key]).isin(_find_hot_keys(rows, [key], num_salts))
    salted = (
        _add_salt(rows, is_hot, num_salts)
        .repartition(num_salts, *keys)
        .sortWithinPartitions(*keys)
    )

    def join(table: DataFrame) -> DataFrame:
        if not salted.is_cached:
            # The planner only uses a cache's partitioning and ordering once it is populated.
            salted.persist().count()
        return join_on(
            salted, _replicate_hot_rows(table, is_hot, num_salts), keys
        ).drop("_salt")

    try:
        yield join
    finally:
        salted.unpersist()


def block_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many join in blocks to spread each key's cross product across tasks.

    ``right`` is read twice and must not have map columns.
    """
    block_counts = right.groupBy(*keys).agg(
        ceil(count("*") / _BLOCK_ROWS).alias("_blocks")
    )
    block_counts = materialize(block_counts.where(col("_blocks") > 1))
    if block_counts.isEmpty():
        return lookup(left, right, keys)
    num_blocks = coalesce("_blocks", lit(1))
    block_keys = [*keys, "_block"]
    block_id = pmod(xxhash64(*right.columns), num_blocks)
    right = (
        lookup(right, block_counts, keys, "left")
        .withColumn("_block", block_id)
        .drop("_blocks")
    )
    all_block_ids = explode(sequence(lit(0), num_blocks - 1))
    replicated = (
        lookup(left, block_counts, keys, "left")
        .withColumn("_block", all_block_ids)
        .drop("_blocks")
    )
    # Fix the partition count, or AQE would coalesce partitions before the join multiplies the rows.
    repartitioned = replicated.repartition(
        shuffle_partitions(left), *replicated.columns
    )
    return lookup(repartitioned, right, block_keys, keys_like=replicated).drop("_block")


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, optionally null-safe, keeping the left side's key columns."""
    right_keys = {key: f"_other_{key}" for key in keys}
    condition = [
        (
            col(key).eqNullSafe(col(right_key))
            if nulls_match
            else col(key) == col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def has_hot_key(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> Column:
    """Return a predicate matching keys that are too frequent in ``rows`` for a single task."""
    hot_hashes = (
        []
        if is_broadcastable(rows)
        else _find_hot_keys(rows, keys, num_partitions or shuffle_partitions(rows))
    )
    return _key_hash(keys).isin(hot_hashes)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``df``."""
    conf = df.sparkSession.conf
    initial = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or conf.get("spark.sql.shuffle.partitions"))


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of a copied table"
        )


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string so that both sides hash equally even if their key types differ in width.
    return xxhash64(*(col(key).cast("string") for key in keys))


def _add_salt(rows: DataFrame, is_hot: Column, num_salts: int) -> DataFrame:
    # The partition ID, unlike a random number, is stable across task retries.
    return rows.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )


def _replicate_hot_rows(table: DataFrame, is_hot: Column, num_salts: int) -> DataFrame:
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    return table.withColumn("_salt", explode(sequence(lit(0), max_salt)))


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> list[int]:
    """Return hashes of the keys that would each fill over half of an average shuffle partition.

    A table is likely to be joined on its other ID columns too, so one pass samples all of them.
    """
    size_bytes = input_bytes(rows)
    key_set = tuple(keys)
    app_id = rows.sparkSession.sparkContext.applicationId
    cache = _get_hot_key_cache(
        app_id, rows.semanticHash(), tuple(rows.columns), size_bytes, num_partitions
    )
    if key_set not in cache:
        id_keys = (
            [(name,) for name in rows.columns if name.endswith("_id")]
            if is_table_scan(rows)
            else []
        )
        fraction = min(1.0, _PROBE_BYTES * num_partitions / max(size_bytes, 1))
        cache.update(
            _sample_hot_keys(
                rows, list({key_set, *id_keys} - cache.keys()), fraction, num_partitions
            )
        )
    return cache[key_set]


@lru_cache(maxsize=1024)
def _get_hot_key_cache(*identity) -> dict[tuple[str, ...], list[int]]:
    """Return the mutable hot key cache shared by DataFrames with the same plan and input."""
    return {}


def _sample_hot_keys(
    rows: DataFrame,
    key_sets: list[tuple[str, ...]],
    fraction: float,
    num_partitions: int,
) -> dict[tuple[str, ...], list[int]]:
    sample = rows.select(*sorted({key for keys in key_sets for key in keys})).sample(
        fraction, 0
    )
    hash_cols = [f"hash{i}" for i in range(len(key_sets))]
    hashes = sample.select(*map(_key_hash, key_sets)).toDF(*hash_cols)
    counts = hashes.groupingSets(
        [[], *([name] for name in hash_cols)], *hash_cols
    ).count()
    # The grand total sorts first. Fewer than two keys per partition can be hot, so none is missed.
    top_rows = counts.orderBy(desc("count")).take(
        2 * num_partitions * len(key_sets) + 1
    )
    hot_rows = [
        row
        for row in top_rows
        if row["count"] * 2 * num_partitions > top_rows[0]["count"]
    ]
    return {
        keys: [row[name] for row in hot_rows if row[name] is not None]
        for name, keys in zip(hash_cols, key_sets)
    }
