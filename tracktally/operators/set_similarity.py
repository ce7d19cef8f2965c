"""Exact Jaccard set similarity join that avoids comparing all pairs.

Identical sets are deduplicated first. Candidates then come from prefix filtering (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008): with items in a global order,
rarest first, two sets that need ``a`` common items must share two among their first
``size - a + 2``. Only those candidates are compared, and very frequent items, which sort last,
generate almost none. Where even the rarest items of many sets are frequent, the sets are joined on
composite keys of two or more items instead.

Both functions take distinct, non-null ``(owner, item)`` rows, which they read several times.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    rank,
    struct,
    when,
    xxhash64,
)

from tracktally.functions.arithmetic import ceil_div
from tracktally.operators.components import component_roots
from tracktally.operators.joins import block_join, join_on, lookup, union_all
from tracktally.sources.scratch import materialize

_EDGE_COLUMNS = ["owner", "owner2"]

_PREFIX_MATCHES = 2

# Items are ordered by tier: a frequency band, then a hash bucket within the band.
_BANDS_PER_DOUBLING = 4
_SLICES_PER_BAND = 256

# Maximum size of a set whose items are ranked within a single task.
_RANKED_SIZE = 4096

# A prefix item shared by more sets than this suggests a large cluster of near-duplicates.
HOT_ITEM_THRESHOLD = 200

# Generating or storing a key costs about this many prefix comparisons, so it must save more.
_MEETINGS_PER_KEY = 16

# The first batch has about this many of the hottest item's sets; later batches grow geometrically.
_INITIAL_BATCH_SIZE = 4
_BATCH_GROWTH_FACTOR = 16


def similar_pairs(
    members: DataFrame, threshold: Fraction, hot_threshold: int = HOT_ITEM_THRESHOLD
) -> DataFrame:
    """Return all pairs ``owner < owner2`` with similarity at or above ``threshold``.

    ``shared`` is the size of the intersection and ``either`` is the size of the union.
    """
    canonical_map, sets = _deduplicate_sets(members)
    smaller, larger = _split_join_sides(
        _build_prefixes(sets, threshold, hot_threshold), threshold
    )
    candidates = _candidates(block_join(larger, smaller, ["item"]), threshold)
    similar = _verify_candidates(candidates, sets, threshold)
    identical = (
        canonical_map.where(col("copy") != col("owner"))
        .select("owner", "size")
        .distinct()
    )
    identical = identical.select("owner", "owner", "size", "size").toDF(
        *similar.columns
    )

    pairs = lookup(
        materialize(similar.unionByName(identical)), canonical_map.drop("size"), "owner"
    )
    pairs = lookup(pairs, _rename_as_right_side(canonical_map.drop("size")), "owner2")
    return pairs.where(
        (col("owner") != col("owner2")) | (col("copy") < col("copy2"))
    ).select(
        least("copy", "copy2").alias("owner"),
        greatest("copy", "copy2").alias("owner2"),
        "shared",
        "either",
    )


def spanning_edges(
    members: DataFrame, threshold: Fraction, hot_threshold: int = HOT_ITEM_THRESHOLD
) -> DataFrame:
    """Return ``(owner, owner2)`` edges that span each connected component of the similarity graph.

    A cluster of n near-duplicates has up to n * n similar pairs but needs only n edges. Sets that
    share a hot prefix item are therefore compared with a single hub set first, then with the others
    in growing batches. Sets that are already connected are not compared again.
    """
    canonical_map, sets = _deduplicate_sets(members)
    prefixes = _build_prefixes(sets, threshold, hot_threshold)
    hubs = _select_hot_item_hubs(prefixes, hot_threshold)
    if max_sets_per_item := hubs.agg(F.max("sets")).first()[0]:
        hub_pairs = lookup(prefixes, hubs, "item").select(
            "owner", "size", "owner2", "size2"
        )
        roots = component_roots(
            _verify_candidates(hub_pairs.distinct(), sets, threshold).select(
                _EDGE_COLUMNS
            )
        )
        edges = _connect_in_batches(roots, prefixes, sets, threshold, max_sets_per_item)
    else:
        smaller, larger = _split_join_sides(prefixes, threshold)
        candidates = _candidates(block_join(larger, smaller, ["item"]), threshold)
        edges = _verify_candidates(candidates, sets, threshold).select(_EDGE_COLUMNS)
    return canonical_map.select("owner", "copy").union(edges).toDF(*_EDGE_COLUMNS)


def _deduplicate_sets(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Map each ``copy`` to the lowest ``owner`` of the same set, and keep only those owners' rows.

    Sets are identified by their size and an order-independent 128-bit fingerprint.
    """
    hashes = [
        bit_xor(xxhash64(lit(seed), "item")).alias(f"half{seed}") for seed in (1, 2)
    ]
    fingerprints = members.groupBy(col("owner").alias("copy")).agg(
        F.count("*").alias("size"), *hashes
    )
    dedup_keys = ["size", "half1", "half2"]
    min_owners = fingerprints.groupBy(*dedup_keys).agg(F.min("copy").alias("owner"))
    canonical_map = materialize(
        lookup(fingerprints, min_owners, dedup_keys).select("copy", "owner", "size")
    )
    canonical_owners = canonical_map.where(col("copy") == col("owner")).drop("copy")
    return canonical_map, materialize(lookup(members, canonical_owners, "owner"))


def _build_prefixes(
    sets: DataFrame, threshold: Fraction, hot_threshold: int
) -> DataFrame:
    """Return each set's prefix items, with ``before`` counting the set's items in earlier tiers.

    Counting by tier can only underestimate an item's position, which lengthens a prefix but loses
    no pairs. It lets a large set be aggregated by tier first, which keeps the window small.

    A set so small that one more item would make it dissimilar can only match exact duplicates. It
    gets no prefix, which would hold all its items and join to every such set on a frequent item.
    """
    sets = sets.where(col("size") >= _ceil_fraction(col("size") + 1, threshold))
    band = floor(log2(F.count("*")) * _BANDS_PER_DOUBLING)
    tier = band * _SLICES_PER_BAND + pmod(xxhash64("item"), lit(_SLICES_PER_BAND))
    tiered = materialize(
        lookup(sets, sets.groupBy("item").agg(tier.alias("tier")), "item")
    )
    tier_window = Window.partitionBy("owner").orderBy("tier")
    is_large = col("size") > _RANKED_SIZE
    rank_cols = {
        "before": rank().over(tier_window) - 1,
        "matches": lit(_PREFIX_MATCHES),
    }
    small_sets = tiered.where(~is_large).withColumns(rank_cols)
    large_sets = tiered.where(is_large)
    running_count = F.sum("count").over(tier_window)
    tier_offsets = (
        large_sets.groupBy("owner", "size", "tier")
        .count()
        .withColumns(
            {"before": running_count - col("count"), "matches": lit(_PREFIX_MATCHES)}
        )
        .drop("count")
    )
    in_prefix = _in_prefix("before", "size", _ceil_fraction(col("size"), threshold))
    prefixes, ranked_items = (
        join_on(
            large_sets, tier_offsets.where(predicate).drop("size"), ["owner", "tier"]
        )
        .unionByName(small_sets.where(predicate))
        .drop("tier")
        for predicate in (in_prefix, lit(True))
    )
    prefixes = _shorten_hot_prefixes(materialize(prefixes), threshold, hot_threshold)
    return _extend_prefix_keys(prefixes, ranked_items, threshold)


def _extend_prefix_keys(
    prefixes: DataFrame, ranked_items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Replace each ``item`` with a join key, extended with more items while that saves comparisons.

    Two sets that share a key also share its extension by their next common item, or by an
    end-of-set marker if they have none. ``before`` then counts the items a key has skipped, so the
    same prefix rule applies to composite keys and single items, and no pair is lost.
    """
    keys = prefixes.withColumns(
        {"last": struct("before", "item"), "item": xxhash64("item")}
    )
    finalized, length = [], 1
    comparisons = col("meetings")
    growth = col("growth")
    # The first extension ranks every set in full, so it must pay off net of the new keys' cost.
    net_savings = comparisons - _MEETINGS_PER_KEY * growth
    while True:
        costs = _estimate_key_costs(keys, threshold)
        is_costly = comparisons > 2 * growth
        savings = (
            when(net_savings > 2 * growth, net_savings)
            if length == 1
            else when(is_costly, comparisons)
        )
        total_savings, num_rows = costs.agg(F.sum(savings), F.sum("sets")).first()
        if (total_savings or 0) <= _MEETINGS_PER_KEY * (num_rows or 0):
            return union_all([df.select(prefixes.columns) for df in (*finalized, keys)])
        if length == 1:
            ranked_items = materialize(
                ranked_items.select("owner", struct("before", "item").alias("next"))
            )
        costly_keys = materialize(costs.where(is_costly))
        extended_keys = _extended(
            lookup(keys, costly_keys, "item", "left_semi"), ranked_items, length
        )
        max_unmatched = col("size") - _ceil_fraction(col("size"), threshold)
        extended_keys = materialize(
            extended_keys.where(col("before") < max_unmatched + _PREFIX_MATCHES)
        )

        # Near-duplicates share their extended keys too, so the shorter key is cheaper for them.
        new_costs = (
            _estimate_key_costs(extended_keys, threshold, "parent")
            .groupBy("parent")
            .sum("meetings")
        )
        new_costs = new_costs.toDF("item", "remaining").join(costly_keys, "item")
        improved_keys = materialize(
            new_costs.where(2 * col("remaining") < comparisons).select("item")
        )
        finalized.append(materialize(lookup(keys, improved_keys, "item", "left_anti")))
        keys = materialize(
            lookup(extended_keys, improved_keys.toDF("parent"), "parent", "left_semi")
        )
        length += 1


def _estimate_key_costs(keys: DataFrame, threshold: Fraction, *by: str) -> DataFrame:
    """Count each key's ``sets``, comparisons (``meetings``) and likely extensions (``growth``)."""
    size = col("size")
    smaller_side_count = count_if(
        _in_prefix("before", "size", _min_overlap(size * 2, threshold))
    )
    prefix_length = size - _ceil_fraction(size, threshold) + _PREFIX_MATCHES
    return keys.groupBy("item", *by).agg(
        F.count("*").alias("sets"),
        (F.count("*").cast("double") * smaller_side_count).alias("meetings"),
        F.sum(prefix_length - col("before")).alias("growth"),
    )


def _extended(keys: DataFrame, ranked_items: DataFrame, length: int) -> DataFrame:
    """Extend each key of ``length`` items by each later item in its set, and by an end marker."""
    keys = keys.withColumn("parent", col("item"))
    terminal_keys = keys.withColumns(
        {"item": xxhash64("item"), "before": col("size") - length, "last": lit(None)}
    )
    successors = lookup(ranked_items, keys, "owner").where(col("next") > col("last"))
    extended_cols = {
        "item": xxhash64("item", "next.item"),
        "before": col("next.before") - length,
        "last": col("next"),
    }
    return successors.withColumns(extended_cols).drop("next").unionByName(terminal_keys)


def _shorten_hot_prefixes(
    prefixes: DataFrame, threshold: Fraction, hot_threshold: int
) -> DataFrame:
    """Lower a set's ``matches`` to one if requiring two would add a hot item to its prefix."""
    max_unmatched = col("size") - _min_overlap(col("size") * 2, threshold)
    hot_items = prefixes.groupBy("item").count().where(col("count") > hot_threshold)
    hot_extras = lookup(
        prefixes.where(col("before") == max_unmatched + 1),
        hot_items,
        "item",
        "left_semi",
    )
    overrides = materialize(
        hot_extras.select("owner", lit(1).alias("fewer")).distinct()
    )
    if overrides.isEmpty():
        return prefixes
    flagged = lookup(prefixes, overrides, "owner", "left")
    return materialize(
        flagged.withColumn("matches", coalesce("fewer", "matches")).drop("fewer")
    )


def _split_join_sides(
    prefixes: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return prefixes for the smaller set of a pair, which needs fewer items, and the larger."""
    min_overlap = _min_overlap(col("size") * 2, threshold)
    return prefixes.where(
        _in_prefix("before", "size", min_overlap)
    ), _rename_as_right_side(prefixes, keep="item")


def _select_hot_item_hubs(prefixes: DataFrame, hot_threshold: int) -> DataFrame:
    """Select a hub per hot item: the likely original, the largest set with fewest rarer items."""
    hub = F.min(struct("before", -col("size"), "owner", "size"))
    return materialize(
        prefixes.groupBy("item")
        .agg(
            F.count("*").alias("sets"),
            hub["owner"].alias("owner2"),
            hub["size"].alias("size2"),
        )
        .where(col("sets") > hot_threshold)
    )


def _connect_in_batches(
    roots: DataFrame,
    prefixes: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    num_buckets: int,
) -> DataFrame:
    """Complete ``roots`` by comparing each batch of sets with all sets that are still pending."""
    bucket = pmod(xxhash64("owner"), lit(num_buckets))
    start, end = 0, _INITIAL_BATCH_SIZE
    while start < num_buckets:
        pending = prefixes.where(bucket >= start)
        pending = lookup(pending, roots.toDF("owner", "root"), "owner", "left")
        pending = materialize(pending.withColumn("root", coalesce("root", "owner")))
        # With so few sets outside the largest cluster, the pair count is linear: use one batch.
        if (
            _max_sets_outside_largest_cluster(pending)
            <= _INITIAL_BATCH_SIZE * _BATCH_GROWTH_FACTOR
        ):
            end = num_buckets
        prefix_matches = _cross_cluster_candidates(
            pending.withColumn("now", bucket < end), threshold
        )
        verified = _verify_candidates(
            _candidates(prefix_matches, threshold), sets, threshold
        )
        roots = component_roots(roots.union(verified.select(_EDGE_COLUMNS)))
        start, end = end, end * _BATCH_GROWTH_FACTOR
    return roots


def _max_sets_outside_largest_cluster(prefixes: DataFrame) -> int:
    """Return the maximum number of sets that share an item but are outside its largest cluster."""
    cluster_sizes = prefixes.groupBy("item", "root").count()
    items = cluster_sizes.groupBy("item").agg(
        (F.sum("count") - F.max("count")).alias("outsiders")
    )
    return items.agg(F.max("outsiders")).first()[0] or 0


def _cross_cluster_candidates(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Join the current batch (``now``) to all prefixes without generating same-cluster pairs."""

    def join_across_clusters(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        cluster_matches = block_join(
            larger, smaller.select("item", "root").distinct(), ["item"]
        )
        return block_join(
            cluster_matches.where(col("root") != col("root2")),
            smaller,
            ["item", "root"],
        )

    smaller, larger = _split_join_sides(prefixes, threshold)
    in_batch = col("now")
    return join_across_clusters(smaller.where(in_batch), larger).union(
        join_across_clusters(smaller.where(~in_batch), larger.where("now2"))
    )


def _candidates(prefix_matches: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate pairs that pass the size, position and prefix match count filters."""
    min_overlap = _min_overlap(col("size") + col("size2"), threshold)
    size, size2 = col("size"), col("size2")
    return (
        prefix_matches.where(
            (size < size2) | ((size == size2) & (col("owner") < col("owner2")))
        )
        .where(size >= min_overlap)
        .where(
            _in_prefix("before", "size", min_overlap)
            & _in_prefix("before2", "size2", min_overlap)
        )
        .groupBy("owner", "size", "owner2", "size2", "matches")
        .count()
        .where(col("count") >= least(min_overlap, "matches"))
        .drop("count", "matches")
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep pairs that meet ``threshold``, counting overlap by joins so no set must fit in a row."""
    items = sets.select("owner", "item")
    candidate_items = lookup(items, materialize(candidates), "owner")
    return (
        join_on(
            candidate_items,
            _rename_as_right_side(items, keep="item"),
            ["owner2", "item"],
            "left_semi",
        )
        .groupBy("owner", "owner2", (col("size") + col("size2")).alias("sizes"))
        .agg(F.count("*").alias("shared"))
        .where(col("shared") >= _min_overlap(col("sizes"), threshold))
        .select(
            "owner", "owner2", "shared", (col("sizes") - col("shared")).alias("either")
        )
    )


def _rename_as_right_side(df: DataFrame, keep: str | None = None) -> DataFrame:
    """Rename columns for use as the second set of a pair."""
    return df.withColumnsRenamed(
        {name: f"{name}2" for name in df.columns if name != keep}
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    return ceil_div(count * fraction.numerator, fraction.denominator)


def _min_overlap(total_size: Column, threshold: Fraction) -> Column:
    return _ceil_fraction(total_size, threshold / (1 + threshold))


def _in_prefix(before: str, size: str, min_overlap: Column) -> Column:
    return col(before) < col(size) - min_overlap + col("matches")
