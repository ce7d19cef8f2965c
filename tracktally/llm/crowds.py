"""Exact similarity join within dense clusters of sets, without an all-pairs comparison.

Uses prefix and positional filtering: with shingles ordered by ascending frequency, two similar sets
must share a shingle in their prefixes, early enough that the remaining shingles can reach the
required overlap (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
Texts that only share boilerplate have no such shingle. Nearly all variants of a text match its most
representative version, after which only sets in different connected components need comparing.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
)

from tracktally.llm.corpus import disable_broadcast
from tracktally.operators.joins import lookup, salted_join
from tracktally.sources.scratch import materialize

PARITY_WORDS = 16

# Approximate size of each side of a task's comparison. Holders are the sets that contain a shingle;
# outsiders are the holders outside the shingle's largest component.
HOLDERS_PER_TASK = 512
OUTSIDERS_PER_TASK = 65_536


def meets_similarity_threshold(
    overlap: Column, sizes: Column, threshold: Fraction
) -> Column:
    """Check whether two sets reach the Jaccard threshold, given their overlap and summed sizes."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        overlap.cast("long") * (numerator + denominator)
        >= sizes.cast("long") * numerator
    )


class PrefixIndex:
    """Inverted index of the rarest shared shingles of each set.

    ``sets`` must have the columns ``row``, ``shingles`` and ``parity``.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction):
        self._threshold = threshold
        exploded = sets.select(
            "row", size("shingles").alias("size"), explode("shingles").alias("shingle")
        )
        counts = disable_broadcast(
            exploded.groupBy("shingle").count().where(col("count") > 1)
        )
        frequency_window = Window.partitionBy("row").orderBy(desc("count"), "shingle")
        shared = salted_join(exploded, counts, ["shingle"])
        ranked = shared.withColumn("rest", row_number().over(frequency_window))
        # Upper bound: the best possible match consists of this shingle and all more frequent ones.
        remaining = col("rest")
        prefixes = ranked.where(
            meets_similarity_threshold(remaining, col("size") + remaining, threshold)
        )
        entry = struct("rest", "row", "size", "parity").alias("entry")
        self._entries = materialize(
            prefixes.join(sets.select("row", "parity"), "row").select("shingle", entry)
        )

    def likely_pairs(self) -> DataFrame:
        """Pair each set with the nearest representative of its shingles, by Hamming distance.

        A shingle's representative is the set with the most shingles remaining after it.
        """
        representatives = self._entries.groupBy("shingle").agg(
            F.max("entry").alias("partner")
        )
        candidates = lookup(self._entries, representatives, "shingle").where(
            self._may_link()
        )
        closest = F.min(struct(_hamming_distance(), col("partner.row")))["row"]
        return candidates.groupBy("entry.row").agg(closest.alias("other"))

    def open_pairs(self, roots: DataFrame) -> DataFrame:
        """Return all candidate pairs across components; ``roots`` has ``node`` and ``root``."""
        entries = self._entries.join(
            roots, col("entry.row") == col("node"), "left"
        ).select("shingle", "entry", coalesce("root", "entry.row").alias("component"))
        component_stats = entries.groupBy("shingle", "component").agg(
            count("*").alias("holders"), F.min("entry.size").alias("smallest")
        )
        shingle_stats = component_stats.groupBy("shingle").agg(
            F.max(struct("holders", "component"))["component"].alias("largest"),
            ceil(F.sum("holders") / HOLDERS_PER_TASK).alias("parts"),
            ceil((F.sum("holders") - F.max("holders")) / OUTSIDERS_PER_TASK).alias(
                "turns"
            ),
            F.min("smallest").alias("smallest"),
        )
        shingle_stats = shingle_stats.where(col("turns") > 0)
        sizes = col("entry.size") + col("smallest")
        entries = lookup(entries, shingle_stats, "shingle", keys_like=self._entries)
        entries = materialize(
            entries.where(
                meets_similarity_threshold(col("entry.rest"), sizes, self._threshold)
            )
        )

        outsiders = _salt_and_replicate(
            entries.where(col("component") != col("largest")), "turn", "part"
        )
        partners = _salt_and_replicate(entries, "part", "turn").withColumnsRenamed(
            {"entry": "partner", "component": "theirs"}
        )
        candidates = outsiders.join(partners, ["shingle", "part", "turn"])
        candidates = candidates.where(
            (col("component") != col("theirs")) & self._may_link()
        )
        return candidates.select("entry.row", col("partner.row").alias("other"))

    def _may_link(self) -> Column:
        """Build the candidate filter for ``entry`` and ``partner``.

        Distinct rows are rejected only if they are not similar or share a rarer shingle.
        """
        sizes = col("entry.size") + col("partner.size")
        return (
            (col("entry.row") != col("partner.row"))
            & meets_similarity_threshold(
                least("entry.rest", "partner.rest"), sizes, self._threshold
            )
            & meets_similarity_threshold(
                (sizes - _hamming_distance()) / 2, sizes, self._threshold
            )
        )


def _salt_and_replicate(
    entries: DataFrame, salt_col: str, replica_col: str
) -> DataFrame:
    """Hash each entry to one ``salt_col`` bucket and copy it to every ``replica_col`` bucket."""
    return entries.select(
        "shingle",
        "entry",
        "component",
        pmod(F.hash("entry.row"), col(f"{salt_col}s")).alias(salt_col),
        explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(replica_col),
    )


def _hamming_distance() -> Column:
    left = col("entry.parity")
    right = col("partner.parity")
    return sum(bit_count(left[i].bitwiseXOR(right[i])) for i in range(PARITY_WORDS))
